"""Text quality by a factorisation machine over hashed words, structure and metadata.

Every feature has a weight and a short vector, and each pair of features of a document
adds the product of their vectors, so that, say, many capitals can count for little in a
short text and for much in a long one.  The sum over all pairs takes linear time, since
it is half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.words import WHITE_SPACE, Words, mix, text_groups
from quay.session import read_table

WORDS = 1 << 16
TAGS = 1 << 12
#: Steps into which each structure statistic falls.
STEPS = 16
STATISTICS = ["size", "words", "capitals", "digits", "marks", "wide letters", "lines", "word size", "different words", "words that end in a mark"]
FEATURES = WORDS + TAGS + STEPS * len(STATISTICS)

_KINDS = np.zeros((5, 256), bool)
_KINDS[0, 0x41:0x5B] = True
_KINDS[1, 0x30:0x3A] = True
_KINDS[2, 0x21:0x7F] = True
_KINDS[2, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
_KINDS[3, 0x80:] = True
_KINDS[4, 0x0A] = True


class Machine(NamedTuple):
    """A fitted factorisation machine: the bias, and a weight and a vector for each feature."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def raw(self, first: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of documents that own the features ``first[d]`` to ``first[d + 1]``, and their vector sums."""
        scaled = self.vector[feature] * value[:, None]
        sums = np.add.reduceat(scaled, first[:-1])
        squares = np.add.reduceat((scaled**2).sum(1), first[:-1])
        return self.bias + np.add.reduceat(self.weight[feature] * value, first[:-1]) + ((sums**2).sum(1) - squares) / 2, sums


def features(texts: pa.Array, tags: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features of several documents at a time: where each one's begin, their numbers and their values.

    The different words of a document share a length of one, each statistic and tag has the value one.
    """
    tags = tags.combine_chunks() if isinstance(tags, pa.ChunkedArray) else tags
    for row, last, data, offsets in text_groups(texts):
        n = last - row
        words = Words(data, offsets, WHITE_SPACE, True)
        per_doc = np.diff(words.first)
        doc, word = np.divmod(np.unique(np.repeat(np.arange(n), per_doc) * WORDS + (words.code & np.uint64(WORDS - 1)).astype(np.int64)), WORDS)
        different = np.bincount(doc, minlength=n)

        size = np.diff(offsets)
        share = lambda found, whole: found / np.maximum(whole, 1)
        between = lambda flags, at: np.diff(np.append(0, np.cumsum(flags))[at])
        kinds = [share(between(kind[data], offsets), size) for kind in _KINDS]
        marked = between(_KINDS[2][data[words.end - 1]], words.first) if len(words) else np.zeros(n)
        length = share(between(words.end - words.begin, words.first), per_doc)
        steps = [np.log2(size + 1) / 2, np.log2(per_doc + 1), *(np.sqrt(k) * STEPS for k in kinds), length, share(different, per_doc) * STEPS, share(marked, per_doc) * STEPS]
        steps = np.clip(np.stack(steps, 1).astype(np.int64), 0, STEPS - 1) + np.arange(len(STATISTICS)) * STEPS + WORDS + TAGS

        mine = tags.slice(row, n)
        codes = [sum(b << (8 * i) for i, b in enumerate((t or "").encode()[-8:])) + 31 * len(t or "") for t in mine.flatten().to_pylist()]
        tag = (mix(np.array(codes, np.uint64)) & np.uint64(TAGS - 1)).astype(np.int64) + WORDS
        tag_doc = np.repeat(np.arange(n), np.diff(mine.offsets.to_numpy()))

        owner = np.concatenate([doc, np.repeat(np.arange(n), len(STATISTICS)), tag_doc])
        feature = np.concatenate([word, steps.ravel(), tag])
        value = np.concatenate([1 / np.sqrt(different[doc]), np.ones(steps.size + len(tag))])
        order = np.argsort(owner, kind="stable")
        yield np.searchsorted(owner[order], np.arange(n + 1)), feature[order], value[order]


def _inputs(text: Column, tags: list[Column]) -> list[Column]:
    named = [F.concat(F.lit(f"{i}="), F.coalesce(t.cast("string"), F.lit("none"))) for i, t in enumerate(tags)]
    return [F.coalesce(text, F.lit("")), F.array(*named).cast("array<string>")]


def fit(df: DataFrame, label: Column, text: Column, tags: list[Column] = (), rank: int = 4, rounds: int = 12, seed: int = 7) -> Machine:
    """Fit on a bounded set of documents, labelled 0 or 1; rows without a label don't count.

    Only features go to the place of the fit, no texts.  With fewer than two kinds of
    labels, every document gets nearly the score of the one kind, or 0.5 without any.
    """

    def compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for first, feature, value in features(batch.column(0), batch.column(1)):
                docs = batch.column(2).slice(row, len(first) - 1)
                row += len(docs)
                cut = lambda x, kind: pa.array([x[a:b].astype(kind).tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary())
                yield pa.RecordBatch.from_arrays([docs, cut(feature, np.int32), cut(value, np.float32)], names=["label", "feature", "value"])

    known = df.select(*_inputs(text, tags), label.cast("int").alias("label")).where("label IS NOT NULL")
    rows = known.mapInArrow(compact, "label int, feature binary, value binary").toPandas()
    label = rows["label"].to_numpy(float)
    machine = Machine(0.0, np.zeros(FEATURES), np.random.default_rng(seed).normal(0, 0.01, (FEATURES, rank)))
    if len(set(label)) < 2:
        return machine._replace(bias=20 * label[0] - 10 if len(label) else 0.0, vector=np.zeros((FEATURES, rank)))
    feature = [np.frombuffer(b, np.int32) for b in rows["feature"]]
    value = [np.frombuffer(b, np.float32) for b in rows["value"]]
    # The order of rows depends on Spark's tasks; the fit must not.
    order = sorted(range(len(label)), key=lambda i: (rows["feature"][i], label[i]))
    return _descend(machine, label[order], [feature[i] for i in order], [value[i] for i in order], rounds, seed)


def _descend(machine: Machine, label: np.ndarray, feature: list, value: list, rounds: int, seed: int, batch: int = 256) -> Machine:
    """AdaGrad on the log loss; each step touches only features of its documents."""
    bias, weight, vector = machine
    rng = np.random.default_rng(seed)
    seen = [1e-6, np.full(weight.shape, 1e-6), np.full(vector.shape, 1e-6)]
    for _ in range(rounds):
        for docs in np.array_split(rng.permutation(len(label)), len(label) // batch + 1):
            size = [len(feature[d]) for d in docs]
            f, x = np.concatenate([feature[d] for d in docs]), np.concatenate([value[d] for d in docs])
            z, sums = Machine(bias, weight, vector).raw(np.cumsum([0, *size]), f, x)
            slope = (1 / (1 + np.exp(-z)) - label[docs]) / len(docs)
            pull = np.repeat(slope, size) * x
            used, at = np.unique(f, return_inverse=True)
            add = lambda g: np.bincount(at, g, len(used))
            of_vector = np.repeat(sums, size, 0) - vector[f] * x[:, None]
            grad = add(pull) + 1e-5 * weight[used]
            grads = np.stack([add(pull * v) for v in of_vector.T], 1) + 1e-5 * vector[used]
            seen[0] += slope.sum() ** 2
            seen[1][used] += grad**2
            seen[2][used] += grads**2
            bias -= 0.1 * slope.sum() / np.sqrt(seen[0])
            weight[used] -= 0.1 * grad / np.sqrt(seen[1][used])
            vector[used] -= 0.03 * grads / np.sqrt(seen[2][used])
    return Machine(float(bias), weight, vector)


def quality(machine: Machine, text: Column, tags: list[Column] = ()) -> Column:
    """The chance, from 0 to 1, that a text has label 1; ``tags`` as in the fit.

    Null texts score as empty ones, by what the labelled empty and short texts taught.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
        parts = [machine.raw(*found)[0] for found in features(texts, tags)]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -50, 50))) if parts else np.zeros(0))

    return score(*_inputs(text, tags))


def document_quality(spark: SparkSession, base_dir: str, max_rows: int = 10_000) -> DataFrame:
    """Quality of every document; 0.3 and more counts as good.

    The fit takes at most ``max_rows`` labelled documents, chosen by a hash of their ids.
    Ids with a crc32 that 5 divides are held out for measuring.
    """
    docs = read_table(spark, base_dir, "documents")
    tags = [F.floor(F.log2(F.col("n_chars") + 1))]
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = read_table(spark, base_dir, "labels").where(~held_out & F.col("quality").isNotNull())
    known = known.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    train = docs.select("doc_id", "text", "n_chars").join(F.broadcast(known), "doc_id")
    machine = fit(train, F.col("quality"), F.col("text"), tags)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(machine, F.col("text"), tags).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
