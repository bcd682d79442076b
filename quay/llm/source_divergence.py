"""Compares the vocabulary of text sources within each language.

Terms travel as 64-bit digests.  Their texts are joined back for the terms that the
report names, and to prove that no digest that counts stands for two terms: where the
smallest and the largest text of a digest differ, its terms get other digests and are
counted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch
from quay.llm.words import _LOWER, PUNCTUATION, Words, ranges, signed, text_groups
from quay.session import read_table

#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Digits and all of ASCII but letters separate terms.
NO_LETTERS = PUNCTUATION.copy()
NO_LETTERS[0x30:0x3A] = True
_LOWER_BYTES = _LOWER.astype(np.uint8)
#: Entries of the term-by-source matrix that a task holds at once.
_MATRIX = 1 << 21


class Terms:
    """Digests of the terms of several texts; terms in ``split`` digests get new ones from their text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, split: np.ndarray, bits: int):
        self.data = _LOWER_BYTES[data]
        self.words = Words(self.data, offsets, NO_LETTERS, False)
        self.code = signed(self.words.code >> np.uint64(64 - bits))
        for at in np.flatnonzero(np.isin(self.code, split)) if len(split) else ():
            self.code[at] = int.from_bytes(sha256(self.text(at)).digest()[:8], "little", signed=True)

    def text(self, at: int) -> bytes:
        return self.data[self.words.begin[at] : self.words.end[at]].tobytes()

    def named(self) -> tuple[np.ndarray, pa.Array]:
        """Every digest with its term; one that stands for several terms here comes with each."""
        begin, size = self.words.begin, self.words.end - self.words.begin
        _, first, group = np.unique(self.code, return_index=True, return_inverse=True)
        like = first[group]
        other = size != size[like]
        # Compare eight bytes at a time; bytes past the end of a term are shifted out.
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        rest, done = np.flatnonzero(~other & (like != np.arange(len(like)))), 0
        while len(rest):
            spare = np.uint64(8) * np.maximum(0, 8 - (size[rest] - done)).astype(np.uint64)
            differs = (eight[begin[rest] + done] << spare) != (eight[begin[like[rest]] + done] << spare)
            other[rest[differs]] = True
            done += 8
            rest = rest[~differs & (size[rest] > done)]
        pick = np.concatenate([first, np.flatnonzero(other)])
        ends = np.concatenate([[0], np.cumsum(size[pick])]).astype(np.int32)
        text = self.data[ranges(begin[pick], size[pick])]
        return self.code[pick], pa.StringArray.from_buffers(len(pick), pa.py_buffer(ends), pa.py_buffer(text))


def _counts(df: DataFrame, numbers: dict[tuple[str, str], int], split: np.ndarray, bits: int) -> DataFrame:
    """How often each group uses each term, and in how many documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.array([numbers[k] for k in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)], np.int64)
            for row, last, data, offsets in text_groups(batch.column(2)):
                terms = Terms(data, offsets, split, bits)
                if not len(terms.code):
                    continue
                code, at = np.unique(terms.code, return_inverse=True)
                # Documents in order of their group, so that one sort brings both together.
                order = np.argsort(number[row:last], kind="stable")
                place = np.empty_like(order)
                place[order] = np.arange(len(order))
                key, n = np.unique(at * len(order) + np.repeat(place, np.diff(terms.words.first)), return_counts=True)
                at, group = key // len(order), number[row:last][order][key % len(order)]
                starts = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (np.diff(group) != 0)))
                columns = [group[starts], code[at[starts]], np.add.reduceat(n, starts), np.diff(np.append(starts, len(at)))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["group", "code", "n", "docs"])

    found = df.mapInArrow(count, "group long, code long, n long, docs long")
    return found.groupBy("group", "code").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _names(df: DataFrame, kept: DataFrame, split: np.ndarray, bits: int) -> DataFrame:
    """The smallest and the largest text of every kept digest."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_groups(batch.column(0), 4 << 20):
                code, text = Terms(data, offsets, split, bits).named()
                yield pa.RecordBatch.from_arrays([pa.array(code), text], names=["code", "term"])

    texts = df.select("text").mapInArrow(name, "code long, term string")
    return texts.join(kept.select("code").distinct(), "code", "left_semi").groupBy("code").agg(F.min("term").alias("term"), F.max("term").alias("last"))


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * count / total) for counts up to their total, without leaving 64 bits."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(kept: DataFrame, sources: dict[int, np.ndarray], totals: dict[int, np.ndarray], top: int) -> DataFrame:
    """Parts of the divergence of every two sources, and each source's most telling terms of a task.

    ``kept`` has a term a row, with its counts by source.  ``other`` is null for terms and ``code`` for pairs.
    """
    schema = "group long, other long, code long, value long"

    def rows(*columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["group", "other", "code", "value"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(s), len(s)), np.int64) for lang, s in sources.items()}
        for batch in batches:
            langs = batch.column(0).to_numpy()
            for lang in np.unique(langs):
                own, total = sources[lang], totals[lang]
                mine = batch.filter(pa.array(langs == lang))
                step = max(1, _MATRIX // len(own))
                for part in (mine.slice(i, step) for i in range(0, len(mine), step)):
                    code, entries = part.column(1).to_numpy(), part.column(2)
                    n = np.zeros((len(part), len(own)), np.int64)
                    row = np.repeat(np.arange(len(part)), np.diff(entries.offsets.to_numpy()))
                    group, count = (c.to_numpy() for c in entries.flatten().flatten())
                    n[row, np.searchsorted(own, group)] = count
                    p, q = shares(n + 2, total[:-1]), shares(n.sum(1) + 2, total[-1])
                    for i in range(len(own)):
                        sums[lang][i, i + 1 :] += _gap(p[:, i + 1 :], p[:, i : i + 1]).sum(0)
                        more = np.flatnonzero((n[:, i] > 0) & (p[:, i] > q))
                        value = _gap(p[more, i], q[more])
                        if len(value) > top:
                            best = value >= np.partition(value, -top)[-top]
                            more, value = more[best], value[best]
                        yield rows(np.full(len(more), own[i]), [None] * len(more), code[more], value)
        for lang, own in sources.items():
            if sums[lang].any():
                a, b = np.triu_indices(len(own), 1)
                yield rows(own[a], own[b], [None] * len(a), sums[lang][a, b])

    return kept.mapInArrow(compare, schema)


def source_divergence(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = 10, top: int = 10, bits: int = 64) -> DataFrame:
    """How far the sources of each language differ in their use of terms.

    A term is a run of letters, its ASCII letters in lower case.  A language keeps the
    terms in at least ``least`` of its documents.  With ``n`` uses of V kept terms, a
    term used ``c`` times has the share ``1 + floor(PARTS * (c + 2) / (n + 2 * V))``, and
    two shares p and q differ by ``floor((p - q)**2 / (p + q))``.

    Result: ``lang, source, part, item, value, rank``.  Rows of part ``pair`` sum the
    differences to each other source of the language over all kept terms.  Rows of part
    ``term`` are the ``top`` terms that the source uses more than its language does.
    Ranks go by value, greatest first, then by item.

    Null texts, languages and sources count as empty.  A source without terms has pairs,
    an empty table gives no rows, and other columns are ignored.  The list of sources is
    held in memory everywhere; the result has a row for every two of one language.
    ``bits`` shortens the digests, for tests.
    """
    scratch = Scratch(df.sparkSession, "divergence")
    docs = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    pairs = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    numbers = {pair: i for i, pair in enumerate(pairs)}
    groups = df.sparkSession.createDataFrame([(i, *pair) for pair, i in numbers.items()], "group long, lang string, source string")
    langs = {name: i for i, name in enumerate(sorted({x for x, _ in pairs}))}
    lang_of = df.sparkSession.createDataFrame([(i, langs[x]) for (x, _), i in numbers.items()], "group long, lang long")

    split, attempt = np.zeros(0, np.int64), 0
    while True:
        counted = _counts(docs, numbers, split, bits).join(F.broadcast(lang_of), "group")
        kept = counted.groupBy("lang", "code").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("group", "n")).alias("uses"))
        kept = scratch.keep(kept.where(F.col("docs") >= least).select("lang", "code", "uses"), f"kept-{attempt}")
        names = scratch.keep(_names(docs, kept, split, bits), f"names-{attempt}")
        mixed = [r.code for r in names.where("term != last").select("code").collect()]
        if not mixed:
            break
        split, attempt = np.append(split, mixed), attempt + 1

    uses = {r[0]: r[1] for r in kept.select(F.explode("uses").alias("u")).groupBy("u.group").agg(F.sum("u.n")).collect()}
    terms = {r[0]: r[1] for r in kept.groupBy("lang").count().collect()}
    own = {i: np.array([numbers[p] for p in pairs if p[0] == name]) for name, i in langs.items()}
    totals = {}
    for i, members in own.items():
        n = [uses.get(g, 0) for g in members]
        totals[i] = np.array([*n, sum(n)]) + 2 * terms.get(i, 0)
    found = scratch.keep(_compare(kept, own, totals, top), "found")

    half = found.where("other IS NOT NULL").groupBy("group", "other").agg(F.sum("value").alias("value"))
    value = half.union(half.select("other", "group", "value"))
    others = groups.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    pair = groups.join(others, "lang").where("group != other").join(value, ["group", "other"], "left")
    pair = pair.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    best = Window.partitionBy("group").orderBy(F.desc("value"))
    term = found.where("other IS NULL").withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top)
    term = term.join(names, "code").join(groups, "group")
    term = term.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    return _ranked(pair).union(_ranked(term).where(F.col("rank") <= top))


def _ranked(df: DataFrame) -> DataFrame:
    order: list[Column] = [F.desc("value"), F.asc("item")]
    return df.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, by language."""
    return source_divergence(read_table(spark, base_dir, "documents"))


DOCUMENT_SOURCES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT d) >= 10),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
langs AS (SELECT lang, count(*) AS v, sum(n) AS n FROM kept GROUP BY lang),
totals AS (SELECT s.lang, s.source, coalesce(sum(c.n), 0) AS n FROM sources s LEFT JOIN counts c USING (lang, source) GROUP BY ALL),
shares AS (
    SELECT k.lang, t.source, k.term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 2) // (t.n + 2 * l.v)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (k.n + 2) // (l.n + 2 * l.v)::HUGEINT AS q
    FROM kept k JOIN langs l USING (lang) JOIN totals t USING (lang) LEFT JOIN counts c USING (lang, source, term)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source != b.source GROUP BY ALL),
rows AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(p.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM rows QUALIFY part = 'pair' OR rank <= 10
"""
