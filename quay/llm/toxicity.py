"""Toxicity by multiple-instance learning: labels of whole documents teach a scorer of sentences.

A document is toxic if at least one of its sentences is.  Each sentence gets a
logistic score from the character runs in it, the noisy-or of these scores is the
document's, and the weights are fitted so that it matches the labels.  The
sentence scores then show where the offence stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch
from quay.llm.words import _LOWER, mix, text_groups
from quay.session import read_table

RUN = 5
BUCKETS = 1 << 20
#: Bytes of text at hand at once; its character runs take some forty times as much.
GROUP = 2 << 20
_LOWER_BYTES = _LOWER.astype(np.uint8)
_STOPS = np.zeros(256, bool)
_STOPS[[*b".!?\n"]] = True


class Sentences:
    """Sentence bounds and character-run features of several documents."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = _LOWER_BYTES[data]
        starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(_STOPS[data]) + 1]))
        self.starts = starts[starts < len(data)]
        self.first = np.searchsorted(self.starts, offsets)
        run = np.zeros(max(0, len(data) - RUN + 1), np.uint64)
        for i in range(RUN):
            run = run << np.uint64(8) | data[i : i + len(run)]
        self.bucket = (mix(run) & np.uint64(BUCKETS - 1)).astype(np.int32)

    def features(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sentence and feature, each once; ``number`` has a bucket's feature, or -1."""
        feature = number[self.bucket]
        at = np.flatnonzero(feature >= 0)
        sentence = np.searchsorted(self.starts, at, "right") - 1
        # Runs across two sentences belong to neither.
        inside = np.append(self.starts, len(self.bucket) + RUN)[sentence + 1] >= at + RUN
        pairs = np.unique(sentence[inside] << 32 | feature[at[inside]])
        return pairs >> 32, pairs & 0xFFFFFFFF


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a task have each feature."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for row, last, data, offsets in text_groups(batch.column(0), GROUP):
            bucket = Sentences(data, offsets).bucket
            for label, a, b in zip(toxic[row:last], offsets[:-1], offsets[1:], strict=True):
                counts[int(label), np.unique(bucket[a : max(a, b - RUN + 1)])] += 1
    seen = np.flatnonzero(counts.any(0))
    for at in np.array_split(seen, len(seen) // 50_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[1, at]), pa.array(counts[0, at])], names=["bucket", "toxic", "other"])


def fit(df: DataFrame, label_col: str, text_col: str = "text", features: int = 2000, steps: int = 400) -> np.ndarray:
    """Weights of all buckets and, last, the bias of a sentence.

    ``df`` is a bounded set of labelled documents (0 or 1); the feature lists of
    their sentences go to one place for the fit, the texts don't.
    """
    known = df.where(F.col(label_col).isNotNull()).select(F.coalesce(text_col, F.lit("")), F.col(label_col).cast("int"))
    known = Scratch(df.sparkSession, "toxicity").keep(known, "labelled")
    toxic, other = F.sum("toxic"), F.sum("other")
    total = known.groupBy(known.columns[1]).count().collect()
    n = {r[0]: r[1] for r in total}
    weights = np.zeros(BUCKETS + 1)
    if not n.get(0) or not n.get(1):
        weights[-1] = 10.0 if n.get(1) else -10.0
        return weights
    rates = known.mapInArrow(_count_features, "bucket long, toxic long, other long").groupBy("bucket").agg(toxic.alias("t"), other.alias("o"))
    p, q = F.col("t") / n[1], F.col("o") / n[0]
    gap = (p - q) * (p - q) / (p / n[1] + q / n[0] + 1 / n[1] ** 2)
    best = [r[0] for r in rates.where("t + o >= 3").orderBy(gap.desc(), "bucket").limit(features).collect()]
    number = np.full(BUCKETS, -1, np.int64)
    number[best] = np.arange(len(best))

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, last, data, offsets in text_groups(batch.column(0), GROUP):
                s = Sentences(data, offsets)
                sentence, feature = s.features(number)
                bounds = np.searchsorted(sentence, s.first)
                size = np.diff(s.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(row, last - row),
                        pa.array(size),
                        pa.array([(sentence[a:b] - f).astype(np.int32).tobytes() for a, b, f in zip(bounds, bounds[1:], s.first[:-1], strict=False)], pa.binary()),
                        pa.array([feature[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary()),
                    ],
                    names=["label", "sentences", "sentence", "feature"],
                )

    rows = known.mapInArrow(compact, "label int, sentences long, sentence binary, feature binary").toPandas()
    label = rows["label"].to_numpy(float)
    size = rows["sentences"].to_numpy(np.int64)
    base = np.cumsum(size) - size
    per_doc = [np.frombuffer(b, np.int32) for b in rows["sentence"]]
    sentence = np.concatenate([s + b for s, b in zip(per_doc, base, strict=True)])
    feature = np.concatenate([np.frombuffer(b, np.int32) for b in rows["feature"]])
    fitted = _noisy_or_fit(label, np.repeat(np.arange(len(size)), size), sentence, feature, len(best), steps)
    weights[best], weights[-1] = fitted[:-1], fitted[-1]
    return weights


def _noisy_or_fit(label, doc, sentence, feature, features: int, steps: int) -> np.ndarray:
    """Adam on the log loss of the documents' noisy-or, with a small penalty on large weights."""
    # Sentences without any feature only differ in their document, so they count together.
    held, at = np.unique(sentence, return_inverse=True)
    bare = np.bincount(doc, minlength=len(label)) - np.bincount(doc[held], minlength=len(label))
    doc = doc[held]
    w = np.zeros(features + 1)
    w[-1] = -5.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(at, w[feature], len(held))
        miss = np.bincount(doc, np.logaddexp(0, z), len(label)) + bare * np.logaddexp(0, w[-1])
        toxic = -np.expm1(-miss)
        pull = np.where(label == 1, -(1 - toxic) / np.maximum(toxic, 1e-9), 1.0)
        slope = pull[doc] / (1 + np.exp(-z))
        grad = np.append(np.bincount(feature, slope[at], features), slope.sum() + (pull * bare).sum() / (1 + np.exp(-w[-1])))
        grad = grad / len(label) + 1e-4 * np.append(w[:-1], 0)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Score a text by fitted ``weights``.

    The result has ``score`` (0 to 1; that of a document) and, for its worst
    sentence, ``worst`` (its score), ``begin`` and ``size`` in UTF-8 bytes.  A null
    or empty text has no sentence and the score 0.
    """
    used = np.flatnonzero(weights[:-1])
    value, bias = weights[used], weights[-1]

    @F.arrow_udf("struct<score: double, worst: double, begin: long, size: long>")
    def score(texts: pa.Array) -> pa.Array:
        number = np.full(BUCKETS, -1, np.int32)
        number[used] = np.arange(len(used))
        parts = []
        for _, _, data, offsets in text_groups(texts, GROUP):
            s = Sentences(data, offsets)
            sentence, feature = s.features(number)
            z = bias + np.bincount(sentence, value[feature], len(s.starts))
            miss = np.concatenate([[0], np.cumsum(np.logaddexp(0, z))])
            ends = np.append(s.starts[1:], len(data))
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(s.first))
            order = np.lexsort((z, doc))
            has = np.diff(s.first) > 0
            worst = np.zeros(len(has), np.int64)
            worst[has] = order[s.first[1:][has] - 1]
            pick = lambda x: np.where(has, x[worst], 0) if len(x) else np.zeros(len(has), x.dtype)
            parts.append(
                (
                    np.clip(-np.expm1(miss[s.first[:-1]] - miss[s.first[1:]]), 0, 1),
                    pick(1 / (1 + np.exp(-z))),
                    pick(s.starts) - np.where(has, offsets[:-1], 0),
                    pick(ends - s.starts),
                )
            )
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0), np.zeros(0), *[np.zeros(0, int)] * 2]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["score", "worst", "begin", "size"])

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> np.ndarray:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    Rows whose crc32 of the id leaves 2 modulo 4 are held out for measuring.
    """
    train = labels.where((F.crc32(F.col("doc_id").cast("string")) % 4 != 2) & F.col("toxic").isNotNull())
    train = train.select("doc_id", F.col("toxic").alias("_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return fit(docs.select("doc_id", "text").join(F.broadcast(train), "doc_id"), "_toxic")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, and its worst sentence; 0.3 and more counts as toxic."""
    docs = read_table(spark, base_dir, "documents")
    weights = fit_on_labels(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", toxicity(F.col("text"), weights).alias("t"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "t.score",
        (F.col("t.score") >= 0.3).cast("int").alias("predicted"),
        F.col("t.begin").alias("worst_begin"),
        F.col("t.size").alias("worst_size"),
    )
