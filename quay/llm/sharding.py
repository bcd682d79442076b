"""Hilbert-curve sharding: documents alike in several metadata columns share files.

Each metadata column is quantised at its quantiles, the cell of a row gets its
index on a Hilbert curve, and the table is sorted along the curve.  Shards are
consecutive runs of that order, so the minimum and maximum of every column in a
file's footer span a small box, and a filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quay.llm.scratch import Scratch
from quay.session import read_table


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, a point with coordinates of ``bits`` bits."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):  # undo the turns of the larger cubes
        low = (1 << level) - 1
        for i in range(n):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | (x[i] >> level) & 1
    return index


def _as_number(df: DataFrame, name: str) -> Column:
    """A number in the column's own order: strings count by their first six bytes."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).cast("double")
    head = F.rpad(F.hex(F.substring(F.col(name).cast("string").cast("binary"), 1, 6)), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def hilbert_shards(df: DataFrame, dims: list[str], ties: list[str], shards: int, bits: int = 5) -> DataFrame:
    """Lay a table out along a Hilbert curve over ``dims`` and cut it into equal runs.

    Returns all columns of ``df`` and ``hilbert``, ``shard`` (0 to ``shards - 1``)
    and ``slot`` (place in the shard, from 0); these replace input columns of the
    same names.  Shards differ by one row at most.  ``ties`` orders rows of one
    cell and lets a crowded cell spread over many tasks.  A null sorts into the
    lowest cell of its column; an empty table gives an empty table.

    The sorted table is written once below ``spark.checkpoint.dir``: its files
    are the runs that readers prune.
    """
    spark = df.sparkSession
    df = df.drop("hilbert", "shard", "slot", "_file", "_row")
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(_as_number(df, c), share, 10_000).alias(f"c{i}") for i, c in enumerate(dims)]).first()
    cell = [
        F.coalesce(sum((_as_number(df, c) > F.lit(v)).cast("int") for v in sorted(set(cuts[i] or [0.0]))), F.lit(0))
        for i, c in enumerate(dims)
    ]

    @F.arrow_udf("long")
    def curve(*columns: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.column_stack([c.to_numpy(zero_copy_only=False) for c in columns]), bits))

    order = ["hilbert", *ties]
    laid = df.withColumn("hilbert", curve(*cell)).repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    laid = laid.select("*", F.shiftright(place, 33).alias("_file"), place.bitwiseAND((1 << 33) - 1).alias("_row"))
    laid = Scratch(spark, "hilbert").keep(laid, "table")

    # One row per file: where each starts in the whole order.
    files = laid.groupBy("_file").count().toPandas().sort_values("_file")
    total = int(files["count"].sum())
    files["_start"] = files["count"].cumsum() - files["count"]
    starts = spark.createDataFrame(files[["_file", "_start"]], "_file long, _start long")
    at = F.col("_start") + F.col("_row")
    first = F.expr(f"(shard * {total}L) div {shards}")
    shard = F.expr(f"cast(((_start + _row + 1) * {shards}L - 1) div {max(total, 1)}L as int)")
    return (
        laid.join(F.broadcast(starts), "_file")
        .withColumn("shard", shard)
        .withColumn("slot", at - first)
        .drop("_file", "_row", "_start")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 8 shards along language, source and length, with size and checksum of each text."""
    docs = read_table(spark, base_dir, "documents")
    laid = hilbert_shards(docs, ["lang", "source", "n_chars"], ["doc_id"], 8)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return laid.select(
        "doc_id",
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hilbert",
    )
