"""Sliding-window sums of a stream, with lateness decided by arrival time.

Spark decides which rows are late when a micro-batch starts, so a slow day with large
batches accepts rows that a quick one drops.  Here a row is late for a window if records
of earlier arrival slots (say, minutes) had already passed the window's end by the allowed
delay.  The greatest event time of each slot is kept in a small table, the slot clock.
Spark's own watermark closes the windows and frees their state.  It never runs ahead of the
slot clock, so it drops nothing that counts, and neither batch sizes nor restarts change a
result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quay.streaming import jobs


def seconds(n: int) -> Column:
    return F.make_dt_interval(secs=F.lit(n))


def slot_of(arrival: str, slot_s: int) -> Column:
    """The start of the arrival slot of a row."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(arrival) / slot_s) * slot_s)


def slot_maxima(events: DataFrame, time: str, slot: str = "slot") -> DataFrame:
    """The greatest event time of each slot."""
    return events.where(F.col(time).isNotNull()).groupBy(slot).agg(F.max(time).alias("latest"))


def slot_clock(maxima: DataFrame, delay_s: int, slot: str = "slot") -> DataFrame:
    """``closed``: up to when windows are closed for rows that arrive in a slot.

    ``maxima`` may have several rows for a slot.  One row a slot goes through one task.
    """
    earlier = Window.orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    latest = maxima.groupBy(slot).agg(F.max("latest").alias("latest"))
    return latest.select(slot, (F.max("latest").over(earlier) - seconds(delay_s)).alias("closed"))


def with_windows(events: DataFrame, clock: DataFrame, time: str, size_s: int, slide_s: int, slot: str = "slot") -> DataFrame:
    """Each event once for each ``window`` that holds it, with ``late`` true if it came after the window closed."""
    rows = events.where(F.col(time).isNotNull()).join(clock, slot)
    rows = rows.withColumn("window", F.window(time, f"{size_s} seconds", f"{slide_s} seconds"))
    return rows.withColumn("late", F.coalesce(F.col("window.end") <= F.col("closed"), F.lit(False)))


def keep_events(stream: DataFrame, time: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Store all rows that have arrived below ``root``: a stream of them, and the greatest times of their slots.

    Both are read from the stored rows, so that costly columns of ``stream`` are made once.
    """
    spark = stream.sparkSession
    rows, maxima = f"{root}/events", jobs.table_of_batches(slot_maxima(stream, time), f"{root}/slots")
    jobs.table_of_batches(stream, rows)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{rows}/batch_id={batch_id}")
        stored = spark.read.schema(stream.schema).parquet(f"{rows}/batch_id={batch_id}")
        slot_maxima(stored, time).write.mode("overwrite").parquet(f"{root}/slots/batch_id={batch_id}")

    stream.writeStream.option("checkpointLocation", f"{root}/events-checkpoint").foreachBatch(store).trigger(availableNow=True).start().awaitTermination()
    return jobs.record_stream(spark, f"{rows}/batch_id=*", stream.schema), maxima().drop("batch_id")


def window_sums(stream: DataFrame, maxima: DataFrame, keys: Sequence[str], time: str, size_s: int, slide_s: int, delay_s: int, values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` by key and window: ``keys, start_ts, end_ts, sum_<value>...``.

    ``stream`` has its arrival slot in ``slot``, and ``maxima`` covers all its slots.  In append
    mode, a window comes once, when it has closed; in update mode, after every change.
    """
    rows = with_windows(stream.withWatermark(time, f"{delay_s} seconds"), slot_clock(maxima, delay_s), time, size_s, slide_s)
    sums = rows.where(~F.col("late")).groupBy(*keys, "window").agg(*[F.sum(v).alias(f"sum_{v}") for v in values])
    return sums.select(*keys, F.col("window.start").alias("start_ts"), F.col("window.end").alias("end_ts"), *[f"sum_{v}" for v in values])


def append_previous_slot(
    stream: DataFrame, root: str, summarise: Callable[[DataFrame], DataFrame], attach: Callable[[DataFrame, DataFrame], DataFrame]
) -> StreamingQuery:
    """Summarise each arrival slot alone, and look its rows up in the slot before.

    ``summarise(rows)`` gives rows by ``slot``, ``attach(rows, slots)`` adds what the slot before
    holds; ``slots`` has ``slot`` and ``previous``.  Results go to JSON files in ``<root>/out``, one
    folder a batch.  The last slot of each batch is kept in ``<root>/state``, so that the next batch
    finds it, also after a restart.  A slot must arrive within one batch.  Batches without a row to
    summarise are skipped.
    """

    state = jobs.table_of_batches(summarise(stream), f"{root}/state")

    def run(batch: DataFrame, batch_id: int) -> None:
        new = summarise(batch).persist()
        try:
            if new.isEmpty():
                return
            # A batch that runs again must not see its own state.
            stored = state().where(F.col("batch_id") < batch_id)
            last = stored.where(F.col("batch_id") == stored.select(F.max("batch_id")).scalar()).drop("batch_id")
            known = new.unionByName(last)
            slots = known.select("slot").distinct().withColumn("previous", F.lag("slot").over(Window.orderBy("slot")))
            out = attach(known, slots).join(new.select("slot").distinct(), "slot", "left_semi")
            out.write.mode("overwrite").json(f"{root}/out/batch_id={batch_id}")
            new.where(F.col("slot") == new.select(F.max("slot")).scalar()).write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
        finally:
            new.unpersist()

    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(run)
    return writer.trigger(availableNow=True).start()

