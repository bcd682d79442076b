"""As-of joins and lookups with a default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_known(df: DataFrame, facts: DataFrame, key: str, time: str, newest: Sequence[str], slot_s: int = 600) -> DataFrame:
    """Attach to every row the greatest fact of its key that was known at its time.

    ``facts`` have ``key`` and ``time``, when they became known; one known at the very time of
    a row counts.  The greatest by the columns ``newest`` wins, nulls lowest.  The result has the
    columns of ``df`` and ``known``, a struct of the other columns of ``facts``, or null.

    The running maximum is taken within slots of ``slot_s`` seconds, and then over the maxima of
    whole slots, so a busy key is dealt over as many tasks as it has slots.
    """
    values = [*newest, *(c for c in facts.columns if c not in (key, time, *newest))]
    fact = facts.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*values).alias("_fact"), F.lit(0).alias("_is_row"))
    row = df.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*df.columns).alias("_row"), F.lit(1).alias("_is_row"))
    both = fact.unionByName(row, allowMissingColumns=True).withColumn("_slot", F.floor(F.unix_seconds("_time") / slot_s))
    slots = both.groupBy("_key", "_slot").agg(F.max("_fact").alias("_whole"))
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("_key").alias("_k"), F.col("_slot").alias("_s"), F.max("_whole").over(before).alias("_before"))
    within = Window.partitionBy("_key", "_slot").orderBy("_time", "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_now", F.max("_fact").over(within)).where("_is_row = 1")
    found = found.join(slots, F.col("_key").eqNullSafe(F.col("_k")) & F.col("_slot").eqNullSafe(F.col("_s")), "left")
    known = F.when(F.col("_key").isNotNull(), F.greatest("_now", "_before"))
    return found.select("_row.*", known.alias("known"))


def map_get(entries: Column, key: Column, default: Column) -> Column:
    """The value of ``key`` in a map, or ``default`` where the map lacks it."""
    return F.coalesce(F.try_element_at(entries, key), default)


def json_entry(key: Column, value: Column) -> Column:
    """A JSON object with one field; null without a key."""
    return F.when(key.isNotNull(), F.to_json(F.create_map(F.coalesce(key, F.lit("")), value)))
