"""Finds and removes benchmark text in documents with a suffix automaton of the test items.

The automaton accepts every run of words of any item.  Streaming a document
through it gives, at each word, the longest run of item words that ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quay.llm.words import PUNCTUATION, Words, word_groups
from quay.session import read_table

#: Words of test items in one automaton; more items go into further ones.
MAX_WORDS = 200_000


class Automaton:
    """Generalised suffix automaton over word codes; each state stands for some runs of words and links to shorter ones."""

    def __init__(self, items: list[tuple[object, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Items by the state of a whole window, with the window's length.
        self.ends: dict[int, dict[int, set]] = {}
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for name, words in items:
            if words:
                self._mark(name, words)
        self.marked = self._marked_links()
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.shortest = min([window, *(len(words) for _, words in items if words)])

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of exactly the runs that reach ``target`` from ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _mark(self, name: object, words: list[int]) -> None:
        size, state, held = min(self.window, len(words)), 0, 0
        for word in words:
            state, held = self.next[state][word], held + 1
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            held = min(held, size)
            if held == size:
                self.ends.setdefault(state, {}).setdefault(size, set()).add(name)

    def _marked_links(self) -> list[int]:
        """For each state, the nearest one on its way to the root, itself included, that ends a window."""
        out = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            out[state] = state if state in self.ends else out[self.link[state]] if state else -1
        return out

    def scan(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Windows that end in ``words``: the place after the last word, the window's length, its items."""
        state = held = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                held = self.length[state]
            if word in self.next[state]:
                state, held = self.next[state][word], held + 1
            found = self.marked[state]
            while found >= 0:
                for size, names in self.ends[found].items():
                    if size <= held:
                        yield at, size, names
                found = self.marked[self.link[found]] if found else -1

    def known_runs(self, words: Words) -> Iterator[tuple[int, int]]:
        """Stretches of item words long enough to hold a window."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.code), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.code
        known = np.concatenate([[False], known, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        # Cut at document starts.
        for begin, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            cuts = words.first[np.searchsorted(words.first, begin, "right") : np.searchsorted(words.first, end)].tolist()
            for a, b in zip([begin, *cuts], [*cuts, end], strict=True):
                if b - a >= self.shortest:
                    yield a, b


#: Marks a cut in a text.
CUT = " \u2026 "


def overlaps(df: DataFrame, items: DataFrame, item_id: str, item_text: str, window: int = 10, text_col: str = "text") -> DataFrame:
    """Add ``overlap`` to ``df``: which of its words stand in a window of a test item.

    Words are runs of letters and digits, with A to Z lower-cased.  A window is
    ``window`` consecutive words of an item, or all of a shorter one.  ``overlap``
    has ``n_words``, ``n_hit``, ``spans`` (first byte and length in UTF-8 of each
    hit stretch) and ``items`` (their ids as strings, sorted).  Null or empty texts
    and an empty item table give zeros and empty lists.  An ``overlap`` column of
    the input is replaced.

    Each automaton holds at most ``MAX_WORDS`` item words (or one item), so what a
    worker receives is bounded; with more items the documents pass several.
    """
    sized = items.select(F.col(item_id).cast("string").alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // (4 * MAX_WORDS) + 1
    result = "struct<n_words: long, covered: array<struct<begin: long, size: long, first: long, words: long>>, items: array<string>>"
    found = []
    for part in range(parts):
        rows = sized.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        words = [w for w in word_groups(pa.array([r.text for r in rows], pa.string()), PUNCTUATION, True)]
        codes = [w.code[a:b].tolist() for w in words for a, b in zip(w.first[:-1], w.first[1:], strict=True)]
        shared = df.sparkSession.sparkContext.broadcast(([r.id for r in rows], codes))
        found.append(_scanner(shared, window, result)(text_col))
    df = df.withColumn("overlap", F.array(*found))
    spans = F.flatten(F.transform("overlap", lambda o: o["covered"]))
    merged = found_stretches(spans) if parts > 1 else spans
    return df.withColumn(
        "overlap",
        F.struct(
            F.get("overlap", F.lit(0))["n_words"].alias("n_words"),
            F.aggregate(merged, F.lit(0).cast("long"), lambda n, s: n + s["words"]).alias("n_hit"),
            F.transform(merged, lambda s: F.struct(s["begin"], s["size"])).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("overlap", lambda o: o["items"])))).alias("items"),
        ),
    )


def found_stretches(spans):
    """Join stretches of several automata that overlap or touch."""

    def add(done, s):
        last = F.element_at(done, -1)
        words = F.greatest(last["first"] + last["words"], s["first"] + s["words"]) - last["first"]
        size = F.greatest(last["begin"] + last["size"], s["begin"] + s["size"]) - last["begin"]
        joined = F.struct(last["begin"].alias("begin"), size.alias("size"), last["first"].alias("first"), words.alias("words"))
        apart = (F.size(done) == 0) | (s["first"] > F.try_element_at(done, F.lit(-1))["first"] + F.try_element_at(done, F.lit(-1))["words"])
        return F.when(apart, F.concat(done, F.array(s))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.array_sort(spans), F.filter(spans, lambda s: F.lit(False)), add)


def _scanner(shared, window: int, result: str):
    built: list[Automaton] = []

    @F.arrow_udf(result)
    def scan(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Automaton(list(zip(*shared.value, strict=True)), window))
        automaton, out = built[0], []
        for words in word_groups(texts, PUNCTUATION, True):
            hit, names = np.zeros(len(words) + 1, np.int64), {}
            for a, b in automaton.known_runs(words) if len(automaton.vocabulary) else ():
                doc = int(np.searchsorted(words.first, a, "right")) - 1
                for at, size, items in automaton.scan(words.code[a:b].tolist()):
                    hit[a + at - size] += 1
                    hit[a + at] -= 1
                    names.setdefault(doc, set()).update(items)
            covered = np.cumsum(hit[:-1]) > 0
            for doc, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                spans = []
                if doc in names:
                    edge = np.flatnonzero(np.diff(np.concatenate([[False], covered[a:b], [False]]))).reshape(-1, 2) + a
                    origin = words.offsets[doc]
                    spans = [{"begin": int(words.begin[x] - origin), "size": int(words.end[y - 1] - words.begin[x]), "first": x - a, "words": y - x} for x, y in edge.tolist()]
                out.append({"n_words": b - a, "covered": spans, "items": sorted(names.get(doc, ()))})
        return pa.array(out, scan_type)

    word = pa.struct([(n, pa.int64()) for n in ("begin", "size", "first", "words")])
    scan_type = pa.struct([("n_words", pa.int64()), ("covered", pa.list_(word)), ("items", pa.list_(pa.string()))])
    return scan


def remove_overlaps(df: DataFrame, max_words: int, max_share: float, text_col: str = "text") -> DataFrame:
    """Cut hit stretches out of the texts of a frame with ``overlap``.

    Texts with at most ``max_words`` hit words and at most ``max_share`` of their
    words hit stay whole.  An ellipsis stands where text was cut out between two parts;
    it counts as a word, so that the words around it don't form a new window.
    """
    data, spans = F.col(text_col).cast("binary"), F.col("overlap.spans")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["begin"] + s["size"]))
    ends = F.concat(F.transform(spans, lambda s: s["begin"]), F.array(F.octet_length(text_col).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    over = (F.col("overlap.n_hit") > max_words) | (F.col("overlap.n_hit") > max_share * F.col("overlap.n_words"))
    return df.withColumn(text_col, F.when(over & (F.size(spans) > 0), F.array_join(F.filter(kept, lambda part: F.trim(part) != ""), CUT)).otherwise(F.col(text_col)))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in a benchmark item, in windows of 10 words."""
    docs, items = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    found = overlaps(docs, items, "item_id", "text")
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )
