"""Removes long passages that occur more than once, by locally consistent recompression.

Words get symbols, and in each round neighbouring symbols of unlike kind merge
into one named after the pair.  Whether two symbols merge depends on their names
alone, so equal passages get equal symbols inside, whatever stands around them.
High-level symbols that occur twice reveal the passages; the windows of words
around them are then compared.

Names are 64-bit hashes of what they stand for, so all tasks give the same name
without asking each other.  Equal neighbours never merge: the name of a long run
of one word would depend on where the run ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch
from quay.llm.slices import count_codes, group_numbers, joined_totals, once, slice_bits
from quay.llm.words import Words, mix, ranges, runs, word_groups
from quay.session import read_table


def rounds_for(window: int) -> int:
    """How often symbols may merge so that any window keeps two of them whole.

    Round r makes symbols of up to 2**r words, and a window loses one of those
    before it at either end: 1, 2, 4 and so on.
    """
    return ((window + 2) // 4).bit_length() - 1


def recompress(words: Words, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, first words and lengths of the symbols after all rounds; none crosses documents."""
    name, begin = words.code, np.arange(len(words))
    size = np.ones(len(name), np.int64)
    last = np.zeros(len(name) + 1, bool)
    last[words.first[1:] - 1] = True  # without words, this marks a place that isn't used
    for number in range(1, rounds + 1):
        kind = mix(name + np.uint64(number)) & np.uint64(1)
        join = (kind[:-1] == 0) & (kind[1:] == 1) & ~last[begin[:-1] + size[:-1] - 1]
        left = np.flatnonzero(join)
        name, size = name.copy(), size.copy()
        name[left] = mix(name[left] * np.uint64(0xD6E8FEB86659FD93) + name[left + 1])
        size[left] += size[left + 1]
        keep = np.ones(len(name), bool)
        keep[left + 1] = False
        name, begin, size = name[keep], begin[keep], size[keep]
    return name, begin, size


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbol pairs that mark every window: two equal windows hold an equal one at the same place.

    Among the pairs inside each stretch from a symbol's start that a window is sure
    to keep, the longest is taken.  Returns names, first words and lengths.
    """
    rounds = rounds_for(window)
    name, begin, size = recompress(words, rounds)
    if len(name) < 2:
        return name[:0], begin[:0], size[:0]
    reach, left = window + 2 - (2 << rounds), words.left()[begin]
    pair = mix(name[:-1] * np.uint64(0xA0761D6478BD642F) + name[1:])
    end = begin[1:] + size[1:]
    rank = (end - begin[:-1]).astype(np.uint64) << np.uint64(56) | pair >> np.uint64(8)
    start = np.flatnonzero(left[:-1] >= reach)
    stop = np.searchsorted(end, begin[start] + reach, "right")  # pairs start .. stop - 1 end in reach
    best = [np.arange(len(pair))]
    while 2 << len(best) - 1 <= reach:
        old, step = best[-1], 1 << len(best) - 1
        a, b = old[:-step], old[step:]
        best.append(np.where(rank[a] >= rank[b], a, b) if len(old) > step else old[:0])
    width = np.log2(stop - start).astype(int)
    chosen = np.zeros(len(pair), bool)
    for level in np.unique(width):
        own = width == level
        a, b = best[level][start[own]], best[level][stop[own] - (1 << level)]
        chosen[np.where(rank[a] >= rank[b], a, b)] = True
    at = np.flatnonzero(chosen)
    return pair[at], begin[at], end[at] - begin[at]


def _joined(words: Words, doc: int, keep: np.ndarray | None = None) -> str:
    """SHA-256 of a document's kept words with one space between."""
    a, b = words.first[doc], words.first[doc + 1]
    begin, end = words.begin[a:b], words.end[a:b]
    if keep is not None:
        begin, end = begin[keep[a:b]], end[keep[a:b]]
    if not len(begin):
        return hashlib.sha256(b"").hexdigest()
    size = end - begin + 1
    text = words.data[np.minimum(ranges(begin, size), len(words.data) - 1)]
    text[np.cumsum(size) - 1] = 0x20
    return hashlib.sha256(text[:-1].tobytes()).hexdigest()


def _mark(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = group_numbers()
        for batch in batches:
            row = 0
            for words in word_groups(batch.column(1)):
                name, begin, size = anchors(words, window)
                docs = len(words.first) - 1
                codes, counts, at = once(name)
                doc = np.searchsorted(words.first, begin, "right") - 1
                table = [
                    [next(number)], [codes], [counts], [at], [doc.astype(np.int32).tobytes()],
                    [(begin - words.first[doc]).astype(np.int32).tobytes()], [size.astype(np.uint8).tobytes()],
                    [batch.column(0).slice(row, docs).to_pylist()], [np.diff(words.first).tolist()], [[_joined(words, d) for d in range(docs)]],
                ]
                row += docs
                kinds = [pa.int64(), *[pa.binary()] * 6, pa.list_(batch.column(0).type), pa.list_(pa.int64()), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(table, kinds, strict=True)], names=MARKS)

    return run


MARKS = ["gid", "codes", "counts", "at", "doc", "begin", "size", "key", "n_words", "sha"]


def _candidates(window: int):
    """Runs of windows that hold a shared anchor, for each document that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shared = joined_totals(row["totals"]) > 1
                hit = shared[np.frombuffer(row["at"], np.int32)] if len(shared) else np.zeros(0, bool)
                doc, begin = (np.frombuffer(row[c], np.int32)[hit] for c in ("doc", "begin"))
                size = np.frombuffer(row["size"], np.uint8)[hit]
                docs, first = np.unique(doc, return_index=True)
                spans = np.stack([np.maximum(0, begin + size - window), begin + 1], 1).astype(np.int32)
                spans = dict(zip(docs.tolist(), np.split(spans, first[1:]), strict=True)) if len(docs) else {}
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["key"], batch.schema.field("key").type.value_type),
                        pa.array(row["n_words"], pa.int64()),
                        pa.array(row["sha"], pa.string()),
                        pa.array([spans[d].tobytes() if d in spans else None for d in range(len(row["key"]))], pa.binary()),
                    ],
                    names=["key", "n_words", "sha", "spans"],
                )

    return run


def _windows(window: int):
    """Codes of all candidate windows, some documents a row, with their texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = group_numbers()
        for batch in batches:
            row = 0
            for words in word_groups(batch.column(1), limit=4 << 20):
                docs = len(words.first) - 1
                edge = np.zeros(len(words) + 1, np.int64)
                for d in range(docs):
                    spans = np.frombuffer(batch.column(2)[row + d].as_py(), np.int32).reshape(-1, 2) + words.first[d]
                    np.add.at(edge, spans[:, 0], 1)
                    np.add.at(edge, np.minimum(spans[:, 1], len(words)), -1)
                start = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & (words.left() >= window))
                codes, counts, at = once(runs(words.code, window)[start])
                keys, texts = (batch.column(i).slice(row, docs) for i in (0, 1))
                kinds = [pa.int64(), *[pa.binary()] * 4, pa.list_(keys.type), pa.list_(pa.string())]
                table = [next(number), codes, counts, at, start.astype(np.int32).tobytes(), keys.to_pylist(), texts.to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(table, kinds, strict=True)], names=WINDOWS)
                row += docs

    return run


WINDOWS = ["gid", "codes", "counts", "at", "start", "key", "text"]


def _remove(window: int):
    """Cover the shared windows and describe what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shared = joined_totals(row["totals"]) > 1
                at, start = (np.frombuffer(row[c], np.int32) for c in ("at", "start"))
                start = start[shared[at]] if len(at) else start
                for words in word_groups(pa.array(row["text"], pa.string()), limit=1 << 62):
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + window, -1)
                    keep = np.cumsum(edge[:-1]) == 0
                    gone = np.concatenate([[0], np.cumsum(~keep)])[words.first]
                    docs = len(words.first) - 1
                    spans = [np.flatnonzero(np.diff(np.concatenate([[True], keep[a:b], [True]]))).tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["key"], batch.schema.field("key").type.value_type),
                            pa.array(np.diff(gone)),
                            pa.array([_joined(words, d, keep) for d in range(docs)]),
                            pa.array(spans, pa.list_(pa.int64())),
                        ],
                        names=["key", "n_removed", "kept", "removed"],
                    )

    return run


def remove_repeats(df: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the words of every run of ``window`` words that also starts anywhere else.

    Returns per row: the id, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    other words with one space between) and ``removed`` (first word and the word
    after the last of each removed stretch, in turn).  Words are split at ASCII
    white space and compared as they are.  Null and empty texts have no words.
    Rows that repeat an id and a text each count.  ``window`` is 2 at least.
    """
    scratch = Scratch(df.sparkSession, "repeats")
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("tell"))
    docs = df.select(key.alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    bits, kind = slice_bits(docs, "text"), f"struct<id: {dict(df.dtypes)[id_col]}, tell: long>"
    schema = f"gid long, codes binary, counts binary, at binary, doc binary, begin binary, size binary, key array<{kind}>, n_words array<long>, sha array<string>"
    marks = scratch.keep(docs.mapInArrow(_mark(window), schema), "marks")
    flagged = marks.drop("codes", "counts").join(count_codes(marks, bits), "gid", "left")
    found = scratch.keep(flagged.mapInArrow(_candidates(window), f"key {kind}, n_words long, sha string, spans binary"), "found")
    scratch.drop("marks")

    # Rows that repeat id and text have the same spans.
    spans = found.where("spans is not null").groupBy("key").agg(F.first("spans").alias("spans"))
    schema = f"gid long, codes binary, counts binary, at binary, start binary, key array<{kind}>, text array<string>"
    windows = scratch.keep(docs.join(spans, "key").mapInArrow(_windows(window), schema), "windows")
    flagged = windows.drop("codes", "counts").join(count_codes(windows, bits), "gid", "left")
    changed = flagged.mapInArrow(_remove(window), f"key {kind}, n_removed long, kept string, removed array<long>")
    changed = scratch.keep(changed.where("n_removed > 0").dropDuplicates(["key"]), "changed")
    scratch.drop("windows")
    return found.join(changed, "key", "left").select(
        F.col("key.id").alias(id_col),
        "n_words",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept", "sha").alias("kept_sha256"),
        F.coalesce("removed", F.array().cast("array<long>")).alias("removed"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 35 and more words that occur more than once in all documents."""
    return remove_repeats(read_table(spark, base_dir, "documents")).drop("removed")
