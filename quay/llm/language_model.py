"""Scores texts with an n-gram model kept in a log-frequency Bloom filter.

Counts of words and word pairs are quantised on a logarithmic scale, and an
n-gram of level q is in the filter q times, once with each number up to q.
Probing 1, 2, 3 and so on until one is missing gives the level back, never too low.

Every n-gram belongs to one slice by its hash.  The filter grows with the corpus,
so no worker and no driver holds it whole: texts send each n-gram that they have
to its slice once, and get the level back.  That reads the texts a fixed number of
times, whatever the size of the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quay.llm.scratch import Scratch
from quay.llm.slices import cut, group_numbers, slice_bits
from quay.llm.words import Words, mix, runs, text_groups, word_groups
from quay.session import read_table

LEVEL_BASE = 1.3
PAIR_WEIGHT = 0.1
FILTER_BITS = 16
#: Text bytes that are looked up together.
GROUP_BYTES = 4 << 20
END = np.uint64(0x5DEECE66D)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words with an end after each document, codes of pairs, and where documents begin.

    The pair at a token joins it to the one before; a first word follows an end.
    """
    code = np.insert(words.code, words.first[1:], END)
    return code, runs(np.concatenate([[END], code]), 2), words.first + np.arange(len(words.first))


def _count(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column(0), fold_case=True):
                code, pair, _ = _tokens(words)
                for order, grams in ((1, code), (2, pair)):
                    gram, n = np.unique(grams, return_counts=True)
                    cuts = np.searchsorted(gram, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
                    parts = [(gram[a:b].tobytes(), n[a:b].astype(np.uint32).tobytes()) for a, b in zip(cuts, [*cuts[1:], len(gram)], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(1 << bits)), pa.array(np.full(1 << bits, order)), *(pa.array(c, pa.binary()) for c in zip(*parts, strict=True))],
                        names=["slice", "order", "gram", "n"],
                    )

    return run


def level(count: np.ndarray) -> np.ndarray:
    """Level of a count: 1 for a single one, one more for each factor ``LEVEL_BASE``."""
    return (np.log(count) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64) + 1


def level_count(levels: np.ndarray) -> np.ndarray:
    """The smallest count of a level; 0 for level 0."""
    return np.where(levels > 0, LEVEL_BASE ** (levels - 1.0), 0.0)


def _bits(gram: np.ndarray, number: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for the filter word, and the five bits that stand for (n-gram, number) in it."""
    h = mix(gram + np.asarray(number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    mask = np.zeros_like(h)
    for i in range(5):
        mask |= np.uint64(1) << (h >> np.uint64(6 * i) & np.uint64(63))
    return h >> np.uint64(32), mask


def _build(parts: pd.DataFrame) -> pd.DataFrame:
    """Counts of one slice and its part of the filter."""
    grams, levels, words = [], [], None
    for order in (1, 2):
        own = parts[parts["order"] == order]
        gram, at = np.unique(np.frombuffer(b"".join(own["gram"]), np.uint64), return_inverse=True)
        n = np.bincount(at, np.frombuffer(b"".join(own["n"]), np.uint32), len(gram)).astype(np.int64)
        words = (gram, n) if order == 1 else words
        grams.append(gram)
        levels.append(level(n))
    gram, levels_all = np.concatenate(grams), np.concatenate(levels)
    table = np.zeros(int(levels_all.sum()) * FILTER_BITS // 64 + 1, np.uint64)
    number = 1
    while len(gram):
        place, mask = _bits(gram, number)
        np.bitwise_or.at(table, (place % np.uint64(len(table))).astype(np.int64), mask)
        keep = levels_all > number
        gram, levels_all, number = gram[keep], levels_all[keep], number + 1
    gram, n = words
    return pd.DataFrame(
        {
            "slice": [int(parts["slice"].iloc[0])],
            "word": [gram.tobytes()],
            "n": [n.tobytes()],
            "filter": [table.tobytes()],
            "tokens": [int(n.sum())],
            "distinct": [len(n)],
            "once": [int((n == 1).sum())],
            "mass": [float(level_count(levels[0]).sum())],
        }
    )


def _levels(table: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Levels of n-grams by membership probes in the filter of their slice."""
    out = np.zeros(len(gram), np.uint8)
    alive = np.arange(len(gram) if len(table) else 0)
    number = 1
    while len(alive) and number < 256:
        place, mask = _bits(gram[alive], number)
        alive = alive[table[(place % np.uint64(len(table))).astype(np.int64)] & mask == mask]
        out[alive] = number
        number += 1
    return out


def _counts(known: np.ndarray, n: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Exact counts of words; 0 for words that are not among the sorted ``known``."""
    if not len(known):
        return np.zeros(len(word), np.int64)
    at = np.minimum(np.searchsorted(known, word), len(known) - 1)
    return np.where(known[at] == word, n[at], 0)


def _pack(column: int):
    """Groups of whole rows, each in one binary value, so that they come back together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = group_numbers()
        for batch in batches:
            for begin, end, _, _ in text_groups(batch.column(column), GROUP_BYTES):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(begin, end - begin))
                yield pa.RecordBatch.from_arrays([pa.array([next(number)]), pa.array([out.getvalue().to_pybytes()])], names=["gid", "rows"])

    return run


def _group_tokens(rows: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all rows of one group."""
    return _tokens(next(word_groups(rows.column(column), fold_case=True, limit=1 << 62)))


def _ask(bits: int, column: int):
    """Send every word and word pair of a group to its slice, once each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gid, rows in zip(*batch.columns, strict=True):
                code, pair, _ = _group_tokens(pa.ipc.open_stream(rows.as_buffer()).read_next_batch(), column)
                for order, gram in ((1, np.unique(code)), (2, np.unique(pair))):
                    parts = [(i, gid.as_py(), order, gram[a:b].tobytes()) for i, a, b in cut(gram, bits)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts, strict=True)], names=["slice", "gid", "order", "gram"])

    return run


def _answer(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
    """Levels of all n-grams sent to one slice, and exact counts of the words among them."""
    word, n, table = (np.frombuffer(part[c].iloc[0] if len(part) else b"", t) for c, t in (("word", np.uint64), ("n", np.int64), ("filter", np.uint64)))
    rows = []
    for gid, number, order, gram in asked[["gid", "slice", "order", "gram"]].itertuples(index=False):
        gram = np.frombuffer(gram, np.uint64)
        rows.append((gid, order, number, _levels(table, gram).tobytes(), _counts(word, n, gram).tobytes() if order == 1 else b""))
    return pd.DataFrame(rows, columns=["gid", "order", "slice", "level", "n"])


class Model:
    """An n-gram model over lower-cased words, with one end token a document."""

    def __init__(self, slices: DataFrame, bits: int):
        self.slices, self.bits = slices, bits
        row = slices.agg(*[F.sum(c).alias(c) for c in ("tokens", "distinct", "once", "mass")]).first()
        self.tokens, self.distinct, self.once, self.mass = row.tokens or 0, row.distinct or 0, row.once or 0, row.mass or 0.0

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lm``: ``n_tokens``, ``n_known``, ``log_counts`` (sum of log10(count + 1)) and ``score``.

        ``score`` is the log10 probability of the text.  All words never seen in
        training are one event.  A null or empty text is its end token alone.  An
        ``lm`` column of the input is replaced.
        """
        scratch = Scratch(df.sparkSession, "language-model")
        df = df.drop("lm")
        column = df.columns.index(text_col)
        groups = scratch.keep(df.mapInArrow(_pack(column), "gid long, rows binary"), "groups")
        asked = groups.mapInArrow(_ask(self.bits, column), "slice long, gid long, order long, gram binary")
        filters = self.slices.select("slice", "word", "n", "filter")
        found = asked.groupBy("slice").cogroup(filters.groupBy("slice")).applyInPandas(_answer, "gid long, order long, slice long, level binary, n binary")
        found = scratch.keep(found, "found")  # ends the shuffle of all n-grams before the next
        found = found.groupBy("gid").agg(F.array_sort(F.collect_list(F.struct("order", "slice", "level", "n"))).alias("found"))
        found = found.select("gid", *[F.col(f"found.{c}").alias(c) for c in ("level", "n")])
        schema = T.StructType([*df.schema, T.StructField("lm", T.StructType.fromDDL(SCORES))])
        return groups.join(found, "gid").mapInArrow(self._smooth(column), schema)

    def _smooth(self, column: int):
        """Unpack groups of rows and score them by the levels of their n-grams."""
        unseen, mass = (self.once + 1) / (self.tokens + 2), self.mass or 1.0

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed, level, n in zip(*batch.columns[1:], strict=True):
                    rows = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
                    code, pair, first = _group_tokens(rows, column)
                    level, n = (np.frombuffer(b"".join(x.as_py()), t) for x, t in ((level, np.uint8), (n, np.int64)))
                    (words, at), (_, pair_at) = (np.unique(x, return_inverse=True) for x in (code, pair))
                    n, word, both = n[at], level[at].astype(np.int64), level[len(words) :][pair_at].astype(np.int64)
                    alone = np.where(word > 0, (1 - unseen) * level_count(word) / mass, unseen)
                    # The token before; every document begins after an end, which is also the last token.
                    before = np.concatenate([word[-1:], word[:-1]])
                    after = np.minimum(level_count(both) / np.maximum(LEVEL_BASE**before, 1.0), 1.0)
                    add = lambda x, first=first: np.add.reduceat(x, first[:-1])
                    scores = [np.diff(first), add((n > 0).astype(np.int64)), add(np.log10(n + 1.0)), add(np.log10((1 - PAIR_WEIGHT) * alone + PAIR_WEIGHT * after))]
                    lm = pa.StructArray.from_arrays([pa.array(x) for x in scores], ["n_tokens", "n_known", "log_counts", "score"])
                    yield pa.RecordBatch.from_arrays([*rows.columns, lm], names=[*rows.schema.names, "lm"])

        return run


SCORES = "n_tokens long, n_known long, log_counts double, score double"


def train(df: DataFrame, text_col: str = "text") -> Model:
    """Count all words and word pairs of ``df`` and build the filter."""
    texts = df.select(text_col)
    bits = slice_bits(texts, text_col)
    parts = texts.mapInArrow(_count(bits), "slice long, order long, gram binary, n binary")
    schema = "slice long, word binary, n binary, filter binary, tokens long, distinct long, once long, mass double"
    slices = parts.groupBy("slice").applyInPandas(_build, schema)
    return Model(Scratch(df.sparkSession, "language-model").keep(slices, "slices"), bits)


def base_score(log_counts: Column, n_tokens: Column, model: Model) -> Column:
    """Log10 probability with add-one smoothing of exact word counts."""
    return log_counts - n_tokens * F.log10(F.lit(float(model.tokens + model.distinct + 1)))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document; rows whose crc32 of the id leaves 2 modulo 7 aren't learned from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "lm.n_tokens",
        "lm.n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base_score(F.col("lm.log_counts"), F.col("lm.n_tokens"), model).alias("base_score"),
        "lm.score",
    )
