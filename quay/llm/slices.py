"""Finds hash codes that occur in more than one place, a slice of the code space per task.

Rows carry many codes each, packed as bytes, so a shuffle moves a few large rows
instead of one for every code, and a code reaches its slice once from each row
however often it occurs there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 32 << 20
#: Bits of a filter for each key, and bits at most (32 MB); with more keys, more other rows pass.
KEY_BITS, MOST_BITS = 32, 1 << 28


def slice_bits(df: DataFrame, text_col: str) -> int:
    """Leading bits that number the slices: about one slice for ``SLICE_BYTES`` of text."""
    size = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(3, int(size // SLICE_BYTES).bit_length())


def cut(codes: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """Slice number, begin and end of each part of sorted ``codes``."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    bounds = [0, *np.searchsorted(codes, edges).tolist(), len(codes)]
    return ((i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a)


def count_codes(groups: DataFrame, bits: int) -> DataFrame:
    """For each row of ``groups``, how often its codes occur in all rows together.

    ``groups`` has ``gid`` (unique), ``codes`` (sorted, each once, 64-bit) and
    ``counts`` (how often each occurs there, 32-bit).  Returns ``gid`` and
    ``totals``, parts that joined hold a 32-bit number for each code.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gid, codes, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                codes = np.frombuffer(codes, np.uint64)
                rows = [(i, gid, codes[a:b].tobytes(), counts[4 * a : 4 * b]) for i, a, b in cut(codes, bits)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["slice", "gid", "codes", "counts"])

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        codes = np.frombuffer(b"".join(rows["codes"]), np.uint64)
        _, at = np.unique(codes, return_inverse=True)
        totals = np.bincount(at, np.frombuffer(b"".join(rows["counts"]), np.uint32))[at].astype(np.uint32)
        ends = np.cumsum(rows["counts"].str.len()) // 4
        rows = rows[["gid", "slice"]].copy()
        rows["totals"] = [totals[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        return rows

    dealt = groups.select("gid", "codes", "counts").mapInArrow(deal, "slice long, gid long, codes binary, counts binary")
    found = dealt.groupBy("slice").applyInPandas(total, "gid long, slice long, totals binary")
    return found.groupBy("gid").agg(_in_order(F.struct("slice", "totals")).alias("totals"))


def once(codes: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Sorted codes, how often each occurs, and the place of each input code among them."""
    code, at, n = np.unique(codes, return_inverse=True, return_counts=True)
    return code.tobytes(), n.astype(np.uint32).tobytes(), at.astype(np.int32).tobytes()


def joined_totals(parts: list[bytes] | None) -> np.ndarray:
    """Totals of one row's codes."""
    return np.frombuffer(b"".join(parts or ()), np.uint32)


def group_numbers() -> Iterator[int]:
    """Ids for the groups of a task that no other task gives."""
    at = TaskContext.get().partitionId() << 32
    while True:
        yield at
        at += 1


def _in_order(parts: Column) -> Column:
    """A row's parts in slice order, as an array."""
    return F.transform(F.array_sort(F.collect_list(parts)), lambda p: p["totals"])


def likely_in(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` with a ``key`` that ``wanted`` has, nulls too, and a few others.

    The keys go to the tasks as a bitmap of their hashes, so ``df`` isn't shuffled.
    """
    bits = min(MOST_BITS, max(1 << 15, 1 << (KEY_BITS * wanted.count()).bit_length()))
    place = F.xxhash64(key).bitwiseAND(F.lit(bits - 1))
    wanted = wanted.select(place.alias("place"))
    maps = wanted.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, at.bitwiseAND(F.lit(7)).cast("int")) == 1
    return df.join(F.broadcast(maps), (F.bitmap_bucket_number(place) == F.col("bucket")) & held, "left_semi")
