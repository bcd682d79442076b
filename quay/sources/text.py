"""Text inputs: custom record separators and headerless CSV lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_delimited_records(spark: SparkSession, path: str, separator: str, suffix: str = "") -> DataFrame:
    """Read text files whose records end with ``separator`` instead of a line break.

    Records keep their inner line breaks; ``suffix`` is appended to each.
    """
    df = spark.read.option("lineSep", separator).text(path)
    return df.select(F.concat(F.col("value"), F.lit(suffix)).alias("value"))


def split_records(content: Column | str, separator: str) -> Column:
    """The records of a text cut at every exact ``separator``.

    Empty records between separators are kept; a text ending with the
    separator yields no empty record after it.
    """
    c = F.col(content) if isinstance(content, str) else content
    parts = F.split(c, "\\Q" + separator.replace("\\E", "\\E\\\\E\\Q") + "\\E", -1)
    ends = c.endswith(separator)
    return F.when(ends, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def parse_csv_lines(lines: DataFrame, column: str, names: list[str], delimiter: str = ",", keep: list[str] | None = None) -> DataFrame:
    """Parse headerless CSV text lines into named string columns.

    Double quotes protect delimiters and are removed, doubled ones give one; empty or missing fields
    are NULL; values are not trimmed; fields beyond ``names`` are ignored.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    opts = {"sep": delimiter, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = F.from_csv(F.col(column), ddl, opts).alias("_r")
    return lines.select(*[F.col(k) for k in (keep or [])], parsed).select(
        *[F.col(k) for k in (keep or [])], *[F.col(f"_r.`{n}`").alias(n) for n in names]
    )


def safe_name(s: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", s)
