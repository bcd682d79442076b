"""Runs of neighbouring rows with equal values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def equal_runs(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """The longest runs of rows with one ``value`` in the ``order`` of their ``key``.

    Nulls equal each other.  Result: ``key``, ``value``, ``run`` (numbers that rise in order),
    ``first`` (the least ``order`` of the run) and ``n`` (its rows).
    """
    ordered = Window.partitionBy(key).orderBy(order)
    # The flag of a first row: nothing comes before it.
    begins = F.row_number().over(ordered).eqNullSafe(1) | ~F.lag(value).over(ordered).eqNullSafe(F.col(value))
    rows = df.withColumn("_begins", begins.cast("int")).withColumn("run", F.sum("_begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy(key, "run", value).agg(F.min(order).alias("first"), F.count("*").alias("n"))
