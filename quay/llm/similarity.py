"""Joins documents whose word n-grams overlap, by T-occurrence search over inverted lists.

A document with n shingles is similar only to documents that occur on at least T
of its shingles' lists.  DivideSkip merges the short lists and looks the
candidates up in the long ones by binary search, so frequent shingles are never
read through.

Similar documents first meet by signatures.  The range of shingle hashes is cut
into more parts than two similar documents of a size can differ in, so they agree
in one part at least, and a part's content is a signature.  Most documents share
none and are done.  The others' shingles are counted; two similar documents share
one of their n - T + 1 rarest, and those who do are searched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.components import components
from quay.llm.scratch import Scratch
from quay.llm.slices import count_codes, cut, group_numbers, joined_totals, likely_in, once, slice_bits
from quay.llm.words import Words, mix, ranges, runs, signed, word_groups
from quay.session import read_table

#: Sizes of one level differ by this factor at most.
LEVEL = 1.4
#: Shingles searched in one task; a larger bundle is cut into blocks, and each pair of blocks is a task.
BLOCK = 1_000_000
#: Bytes of text whose words are held at a time; a worker's memory grows with it.
GROUP = 2 << 20
#: Texts sent to a worker at a time.
BATCH = 1000


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each document; a shorter text is one shingle."""
    codes = runs(words.code, length)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= length:
            yield np.unique(codes[a : b - length + 1])
        else:
            yield runs(words.code[a:b], b - a) if b > a else codes[:0]


def set_code(shingles: np.ndarray) -> int:
    """One code for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles)))[0]) if len(shingles) else 0


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Codes of a set, and how many of them any set with a Jaccard similarity of ``percent`` or more shares at least."""
    n, out, least_shared = len(shingles), [], []
    level = int(np.log(n) / np.log(LEVEL))
    above = int(np.ceil(np.log(100 / percent) / np.log(LEVEL)))  # levels up to the largest similar set
    for level in range(max(0, level - 1), level + above + 2):
        least, most = int(np.ceil(LEVEL**level)), int(np.ceil(LEVEL ** (level + 1))) - 1
        if not (n <= most and 100 * n >= percent * least):
            continue
        differ = (100 - percent) * 2 * most // (100 + percent)
        if not differ:
            continue  # only equal sets are similar
        parts = differ + 2 + differ // 2
        part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        content = np.zeros(parts, np.uint64)  # parts may agree in being empty
        content[part[first]] = np.add.reduceat(mix(shingles), first)
        out.append(mix(content + np.uint64(level << 40) + np.arange(parts, dtype=np.uint64) * np.uint64(0x8CB92BA72F3D8DD7)))
        least_shared.append(parts - differ)
    return (np.concatenate(out), min(least_shared)) if out else (shingles[:0], 0)


def _describe(length: int):
    def run(texts: pa.Array) -> pa.Array:
        sets = [(len(s), set_code(s)) for words in word_groups(texts, fold_case=True, limit=GROUP) for s in shingle_sets(words, length)]
        n, code = zip(*sets, strict=True) if sets else ((), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(signed(np.array(code, np.uint64)))], ["n", "code"])

    return F.arrow_udf(run, "struct<n: long, code: long>")


def _dealt(found: list[tuple[np.ndarray, int, int]], bits: int) -> Iterator[pa.RecordBatch]:
    """Codes of several sets by slice, with the sets they belong to (a place in ``sets``).

    ``found`` has the codes of each set, the set's own code and how many codes it
    must share.  A slice gets only the sets that have a code there.
    """
    code = np.concatenate([np.zeros(0, np.uint64), *(s for s, _, _ in found)])
    owner = np.repeat(np.arange(len(found)), [len(s) for s, _, _ in found])
    order = np.argsort(code)
    code, owner = code[order], owner[order]
    sets, least = np.array([c for _, c, _ in found], np.uint64), np.array([n for _, _, n in found], np.uint32)
    rows = []
    for i, a, b in cut(code, bits):
        here, at = np.unique(owner[a:b], return_inverse=True)
        rows.append((i, code[a:b].tobytes(), at.astype(np.uint32).tobytes(), sets[here].tobytes(), least[here].tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["slice", "codes", "owners", "sets", "least"])


DEALT = "slice long, codes binary, owners binary, sets binary, least binary"


def _deal_signatures(length: int, percent: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_groups(batch.column(0), fold_case=True, limit=GROUP):
                found = [(signatures(s, percent), set_code(s)) for s in shingle_sets(words, length) if len(s)]
                yield from _dealt([(codes, code, least) for (codes, least), code in found], bits)

    return run


def _parts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[list[np.ndarray]]:
    """The sets of the texts in the first column, some at a time."""
    held, n = [], 0
    for batch in batches:
        for words in word_groups(batch.column(0), fold_case=True, limit=GROUP):
            for s in shingle_sets(words, length):
                if not len(s):
                    continue
                held.append(s)
                n += len(s)
                if n >= BLOCK // 4:
                    yield held
                    held, n = [], 0
    if held:
        yield held


def _group_sets(length: int):
    """Some sets a row, with their distinct shingles and how often these occur there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = group_numbers()
        for held in _parts(batches, length):
            own = signed(np.array([set_code(s) for s in held], np.uint64))
            table = [next(number), *once(np.concatenate(held)), own, [len(s) for s in held]]
            kinds = [pa.int64(), *[pa.binary()] * 3, *[pa.list_(pa.int64())] * 2]
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(table, kinds, strict=True)], names=["gid", "codes", "counts", "at", "owners", "sizes"])

    return run


def _sets_of(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Each set of a group by its code: the sorted places of its shingles among the group's."""
    at, begin = np.frombuffer(row["at"], np.int32), 0
    for owner, n in zip(row["owners"], row["sizes"], strict=True):
        yield owner, np.sort(at[begin : begin + n])
        begin += n


def _single_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each set of the groups, with the set's code."""
    for batch in batches:
        for row in batch.to_pylist():
            codes = np.frombuffer(row["codes"], np.uint64)
            columns = [pa.array(row["owners"], pa.int64()), pa.array([codes[own].tobytes() for _, own in _sets_of(row)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["code", "shingles"])


def _deal_rarest(percent: int, bits: int):
    """The rarest shingles of each set: of two similar sets, one of them at least is shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, totals, found = np.frombuffer(row["codes"], np.uint64), joined_totals(row["totals"]), []
                for owner, own in _sets_of(row):
                    n = len(own)
                    own = own[np.argsort(totals[own], kind="stable")][: n - -(-percent * n // 100) + 1]
                    found.append((codes[own[totals[own] > 1]], owner % (1 << 64), 1))
                yield from _dealt(found, bits)

    return run


def _owned(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets that have each code of a slice, once each; where each code begins, and how many sets have it."""
    code = np.frombuffer(b"".join(rows["codes"]), np.uint64)
    owner = np.concatenate([np.frombuffer(s, np.int64)[np.frombuffer(o, np.uint32)] for s, o in zip(rows["sets"], rows["owners"], strict=True)])
    order = np.lexsort((owner, code))
    code, owner = code[order], owner[order]
    once_each = np.concatenate([[True], (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])])
    code, owner = code[once_each], owner[once_each]
    first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
    return owner, first, np.diff(np.append(first, len(code)))


def _meet(rows: pd.DataFrame) -> pd.DataFrame:
    """Join all sets with one code to the first of them."""
    owner, first, size = _owned(rows)
    least = np.repeat(owner[first], size)
    edges = np.unique(np.stack([owner, least], 1)[owner != least], axis=0)
    return pd.DataFrame({"a": edges[:, 0], "b": edges[:, 1]})


def _count_shared(bits: int):
    """How many codes of a slice each set shares with others, dealt by the set's own code."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        owner, _, size = _owned(rows)
        own, n = np.unique(owner[np.repeat(size > 1, size)].view(np.uint64), return_counts=True)
        sets, at = np.unique(np.frombuffer(b"".join(rows["sets"]), np.uint64), return_index=True)
        least = np.frombuffer(b"".join(rows["least"]), np.uint32)[at[np.searchsorted(sets, own)]]
        n = n.astype(np.uint32)
        dealt = [(i, own[a:b].tobytes(), n[a:b].tobytes(), least[a:b].tobytes()) for i, a, b in cut(own, bits)]
        return pd.DataFrame(dealt, columns=["part", "own", "n", "least"])

    return run


def _share_enough(rows: pd.DataFrame) -> pd.DataFrame:
    """Sets that share as many codes as two similar ones do."""
    own, first, at = np.unique(np.frombuffer(b"".join(rows["own"]), np.int64), return_index=True, return_inverse=True)
    n = np.bincount(at, np.frombuffer(b"".join(rows["n"]), np.uint32))
    return pd.DataFrame({"own": own[n >= np.frombuffer(b"".join(rows["least"]), np.uint32)[first]]})


class Links:
    """Which documents are joined so far."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return int(x)

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self.up[max(a, b)] = min(a, b)


def divide_skip(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one it is joined with by links between similar sets."""
    size = np.array([len(s) for s in sets])
    links = Links(len(sets))
    owner = np.repeat(np.arange(len(sets)), size)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    lists, long = owner[order], np.bincount(code)
    start = np.cumsum(long) - long
    keys = code[order] * len(sets) + lists  # sorted: for binary search in any list
    for me, (a, n) in enumerate(zip(np.cumsum(size) - size, size, strict=True)):
        own = code[a : a + n]
        own = own[long[own] > 1]
        need = -(-percent * int(n) // 100)
        if len(own) < need:
            continue
        own = own[np.argsort(long[own], kind="stable")]
        short, rest = own[: len(own) - need + 1], own[len(own) - need + 1 :]
        other, seen = np.unique(lists[ranges(start[short], long[short])], return_counts=True)
        fits = (other > me) & (seen + len(rest) >= -(-percent * (n + size[other]) // (100 + percent)))
        for she, count in zip(other[fits].tolist(), seen[fits].tolist(), strict=True):
            if links.root(me) == links.root(she):
                continue
            want = rest * len(sets) + she
            at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            count += int((keys[at] == want).sum())
            if 100 * count >= percent * (int(n) + int(size[she]) - count):
                links.join(me, she)
    return np.array([links.root(i) for i in range(len(sets))])


def _search(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("code", ignore_index=True)
        root = divide_skip([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        joined = root != np.arange(len(root))
        return pd.DataFrame({"a": rows["code"][joined].to_numpy(), "b": rows["code"].to_numpy()[root[joined]]})

    return run


def similar_documents(df: DataFrame, length: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are split at ASCII white space, with A to Z lower-cased; a document's set
    holds its runs of ``length`` words, or all words of a shorter one.  Returns one
    row per input row: the id, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.  A document without words is linked with nothing.  A null id
    doesn't name a component unless it has no other.
    """
    scratch = Scratch(df.sparkSession, "similarity")
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = scratch.keep(texts.select("id", _describe(length)("text").alias("s")).select("id", "s.n", "s.code"), "rows", BATCH)

    bits = slice_bits(texts, "text")
    # Signatures take more room than single codes, with the sets they belong to: half as many a slice.
    dealt = texts.select("text").mapInArrow(_deal_signatures(length, percent, bits + 1), DEALT)
    shared = dealt.groupBy("slice").applyInPandas(_count_shared(bits), "part long, own binary, n binary, least binary")
    near = scratch.keep(shared.groupBy("part").applyInPandas(_share_enough, "own long"), "near", BATCH)

    # One text of each set that shares a signature; a few more pass, which links nothing that isn't similar.
    one = scratch.keep(rows.where("n > 0").groupBy("code").agg(F.min("id").alias("id")).join(near, F.col("code") == F.col("own")).select("id"), "one")
    schema = "gid long, codes binary, counts binary, at binary, owners array<long>, sizes array<long>"
    groups = scratch.keep(likely_in(texts, one, "id").select("text").mapInArrow(_group_sets(length), schema), "groups", BATCH)
    totals = scratch.keep(count_codes(groups, bits), "totals")  # ends the shuffle of all codes before the next
    counted = groups.drop("counts").join(totals, "gid")
    edges = counted.mapInArrow(_deal_rarest(percent, bits), DEALT).groupBy("slice").applyInPandas(_meet, "a long, b long")
    bundles = components(edges, scratch, "bundle").select(F.col("node").alias("code"), F.col("root").alias("bundle"))
    sets = groups.select("codes", "at", "owners", "sizes").mapInArrow(_single_sets, "code long, shingles binary")
    held = scratch.keep(sets.join(bundles, "code").dropDuplicates(["code"]), "sets")
    scratch.drop("near", "one", "groups", "totals")

    size = held.groupBy("bundle").agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * BLOCK)).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("code"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    held = held.join(size, "bundle").select("code", "shingles", "bundle", mine.alias("mine"), other.alias("other"))
    pair = (F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
    links = held.groupBy("bundle", *pair).applyInPandas(_search(percent), "a long, b long")
    joined = components(links, scratch, "links").withColumnRenamed("node", "code")
    scratch.drop("sets")

    rows = rows.join(joined, "code", "left").withColumn("root", F.coalesce("root", "code"))
    least = rows.where("n > 0").groupBy("root").agg(F.min("id").alias("component_id"))
    return rows.join(least, "root", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def drop_near_duplicates(df: DataFrame, length: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row of each component of similar documents, that of the smallest id.

    Ids must be unique; rows with a null id stay.
    """
    found = similar_documents(df, length, percent, id_col, text_col)
    return df.join(found.where(F.col("component_id") != F.col(id_col)).select(id_col), id_col, "left_anti").select(df.columns)


def document_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents: 4-word shingles, Jaccard similarity of 0.85 and more."""
    return similar_documents(read_table(spark, base_dir, "documents"), 4, 85)
