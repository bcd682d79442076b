"""Processing a key space in fixed-width slices.

Instead of launching one job per key range, a single job tags every row with
its slice and groups by it; for a remote SQL table the slices become one read
predicate each, so every slice is one input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def key_slice(column: str | Column, width: int) -> Column:
    """The slice number ``k`` of ``[k*width, (k+1)*width)``; a bound belongs to the upper slice."""
    c = F.col(column) if isinstance(column, str) else column
    return F.call_function("div", c - F.pmod(c, F.lit(width)), F.lit(width)).cast("bigint")


def range_predicates(column: str, lo: int, hi: int, step: int) -> list[str]:
    """Half-open SQL predicates covering ``[lo, hi)`` in slices of ``step``."""
    preds = []
    start = lo
    while start < hi:
        end = min(start + step, hi)
        preds.append(f"{column} >= {start} AND {column} < {end}")
        start = end
    return preds


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lo: int,
    hi: int,
    step: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a remote SQL table as one partition per key slice of ``[lo, hi)``.

    JDBC ``lowerBound``/``upperBound`` only shape partitions and do not filter,
    so explicit predicates are passed; rows outside ``[lo, hi)`` are not read.
    """
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, step), properties=properties or {})
