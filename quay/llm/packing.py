"""Packs tokenised documents into fixed-length training sequences, each as full as possible.

Minimum bin slack: take the largest piece left, then find by subset-sum dynamic
programming over a bitset the lengths that leave the least room, and remove them.
Only the number of pieces of each length matters for that, so the search runs
over a histogram no longer than a sequence; Spark then deals the pieces out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch
from quay.llm.token_ids import encoder, tokenizer_file, with_end
from quay.session import read_table


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """Lengths, each with a number of pieces, that fill ``room`` best; ``counts[n]`` pieces have length n."""
    reach, steps, goal, mask = 1, [], 1 << room, (2 << room) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        for _ in range(min(int(counts[length]), room // length)):
            steps.append((length, reach))
            reach |= reach << length & mask
        if reach & goal:
            break
    left, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> left & 1:
            left -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(counts: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """Where the pieces of each length go.

    Returns rows (length, first rank, first sequence, pieces a sequence, first
    offset), sorted by length and rank, and the number of sequences.
    """
    counts, rank = counts.copy(), np.zeros(size + 1, np.int64)
    rows, sequence = [], 0
    while counts.any():
        largest = int(np.flatnonzero(counts)[-1])
        counts[largest] -= 1
        chosen = fullest(counts, size - largest)
        counts[largest] += 1
        chosen[largest] = chosen.get(largest, 0) + 1
        times = min(int(counts[n]) // k for n, k in chosen.items())
        offset = 0
        for length, k in chosen.items():
            rows.append((length, rank[length], sequence, k, offset))
            rank[length] += k * times
            counts[length] -= k * times
            offset += k * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5), sequence


def pieces(df: DataFrame, path: str, size: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut so that only the first piece is short.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            done = 0
            for ids, bounds in encoder(path).encode(batch.column(1)):
                ids, bounds = with_end(ids, bounds, end_id)
                total = np.diff(bounds)
                many = -(-total // size)
                doc = np.repeat(np.arange(len(total)), many)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
                short = total - (many - 1) * size
                start = np.where(number == 0, 0, short[doc] + (number - 1) * size)
                length = np.where(number == 0, short[doc], size)
                order = np.argsort(length, kind="stable")
                groups, first, n = np.unique(length[order], return_index=True, return_counts=True)
                nth = np.empty(len(length), np.int64)
                nth[order] = np.arange(len(length)) - np.repeat(first, n) + np.repeat(seen[groups], n)
                seen[groups] += n
                cuts = np.append(bounds[doc] + start, bounds[-1]) * 4
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + done)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), data, pa.array(np.full(len(doc), part)), pa.array(nth)],
                    names=["id", "piece", "start", "length", "ids", "part", "nth"],
                )
                done += len(total)

    schema = f"id {dict(df.dtypes)[id_col]}, piece int, start long, length long, ids binary, part long, nth long"
    return df.select(id_col, F.col(text_col).cast("string")).mapInArrow(cut, schema)


def pack(df: DataFrame, path: str, size: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as the search finds.

    Returns one row per piece: the id, ``piece``, ``start`` in its document,
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` there.  Only documents longer than a sequence are cut, with the
    remainder first.  A null or empty text is its end id alone; an empty table
    gives no rows.  ``path`` is a vocabulary file of the ``tokenizers`` library.
    """
    scratch = Scratch(df.sparkSession, "packing")
    cut = scratch.keep(pieces(df, path, size, end_id, id_col, text_col), "pieces")
    tasks = cut.groupBy("part", "length").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    # Spark knows the size of a written table, and sends this one instead of all ids where it is small.
    tasks = scratch.keep(tasks.select("part", "length", before.alias("before")), "ranks")
    counts = np.zeros(size + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():  # one row for each length up to size
        counts[length] = n
    plan, _ = plan_sequences(counts, size)
    spread = int(counts.max()) + 1
    keys = plan[:, 0] * spread + plan[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        _, first, sequence, k, offset = plan[np.searchsorted(keys, length * spread + rank, "right") - 1].T
        turn, within = np.divmod(rank - first, k)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + within * length)], ["sequence_id", "offset"])

    placed = cut.join(tasks, ["part", "length"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level BPE tokens, with a checksum of each piece's ids."""
    path = vocabulary or tokenizer_file("byte_bpe_50k.json")
    packed = pack(read_table(spark, base_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
