"""Multi-line record files cut at a custom separator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.session import read_table
from quay.sources.text import split_records

# The record separator (one space) and the suffix appended to each record (five spaces).
SEPARATOR = "009 00000"
SUFFIX = "009     00000"


def split_files(spark: SparkSession, base_dir: str, separator: str = SEPARATOR, suffix: str = SUFFIX) -> DataFrame:
    """One row per record: ``path``, its 0-based ``record_no`` and the record plus suffix."""
    files = read_table(spark, base_dir, "record_files")
    parts = files.select("path", F.posexplode(split_records("content", separator)).alias("record_no", "_rec"))
    return parts.select("path", F.col("record_no").cast("int"), F.concat("_rec", F.lit(suffix)).alias("text"))


# ---------------------------------------------------------------- results stated in SQL (DuckDB)

SPLIT_FILES_SQL = """
WITH p AS (
  SELECT path, content, string_split(content, '009 00000') AS parts FROM record_files),
q AS (
  SELECT path, CASE WHEN suffix(content, '009 00000') THEN parts[1:len(parts) - 1] ELSE parts END AS parts FROM p)
SELECT path, CAST(i - 1 AS INTEGER) AS record_no, parts[i] || '009     00000' AS text
FROM q, range(1, len(parts) + 1) r(i)
"""
