"""Structured Streaming jobs: record streams in, files out, progress in checkpoints.

Sources are file streams (a folder where record files land, read oldest first);
a Kinesis- or Kafka-style source plugs in the same way through
``spark.readStream.format(...)`` where its connector is installed.  Every sink
keeps its progress in a checkpoint folder, so a restarted query neither loses
nor repeats input.  ``foreachBatch`` sinks are written to be replay-safe: a
batch writes to a folder named by its batch id, with overwrite.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


# Round-trip options for CSV sinks: full timestamp precision and NULL kept apart
# from the empty string.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


#: How many tasks look up files at most; by default there is one for each file, up to 10,000.
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Let streams that run meanwhile look up many files in a task, which takes far longer to start than a look."""
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING, before)


def record_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of Parquet record files landing under ``path``, oldest first.

    ``path`` may also name files by a glob; ``base_path`` is then the folder
    they live in.  Micro-batches are limited by files or by bytes, not by both.
    """
    reader = spark.readStream.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def exact_file_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    A file stream over a non-glob path takes that path as its folder; naming a
    single recorded file (rather than a landing folder) needs a glob.
    """
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files landing anywhere below ``path``, as ``value``."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def _start(writer, available_now: bool, interval: str | None) -> StreamingQuery:
    if interval:
        writer = writer.trigger(processingTime=interval)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sink_files(
    df: DataFrame,
    fmt: str,
    out_dir: str,
    checkpoint: str,
    options: dict | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to ``json``, ``csv``, ``text`` or ``parquet`` files."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
    )
    return _start(writer, available_now, interval)


def table_of_batches(like: DataFrame, path: str) -> Callable[[], DataFrame]:
    """Create a table with the columns of ``like`` where there is none yet; the result reads it."""
    spark = like.sparkSession
    spark.createDataFrame([], like.schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    schema = StructType([*like.schema.fields, StructField("batch_id", LongType())])
    return lambda: spark.read.schema(schema).parquet(path)


def sink_batches(
    df: DataFrame,
    out_dir: str,
    checkpoint: str,
    mode: str = "append",
    available_now: bool = True,
    interval: str | None = None,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch to ``<out_dir>/batch_id=<n>`` (overwrite, so replays are safe).

    Empty batches write nothing.  Works for every output mode, including
    ``update``, which file sinks refuse.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                out = transform(batch, batch_id) if transform else batch
                out.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(writer, available_now, interval)


def latest_per_key(spark: SparkSession, out_dir: str, keys: Sequence[str]) -> DataFrame:
    """The last emitted row per key from ``sink_batches`` output (update mode's final view)."""
    from quay.operators.keyed import pick_per_key

    rows = spark.read.parquet(out_dir)
    cols = [c for c in rows.columns if c != "batch_id"]
    return pick_per_key(rows, keys, [F.col("batch_id")]).select(*cols)
