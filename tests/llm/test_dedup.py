import hashlib
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quay.llm.components import components
from quay.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from quay.llm.repeats import remove_repeats
from quay.llm.scratch import Scratch
from quay.llm.similarity import _deal_signatures, divide_skip, drop_near_duplicates, signatures, similar_documents
from quay.llm.slices import likely_in
from quay.llm.words import word_groups
from tests.llm.rows import frame, texts

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower(text):
    return (text or "").translate(CAPITALS)


def words(text):
    return (text or "").replace("\t", " ").replace("\n", " ").split(" ")


def split(text):
    return [w for w in words(text) if w]


def test_exact_duplicates_match_grouping(spark):
    rows = texts()
    groups = defaultdict(list)
    for i, t in rows:
        groups[lower(t)].append(i)
    want = Counter()
    for i, t in rows:
        own = [x for x in groups[lower(t)] if x is not None]
        keep = max(own) if own and len(groups[lower(t)]) > 1 else i
        want[i, keep, len(groups[lower(t)]), i == keep, hashlib.sha256(lower(t).encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(frame(spark, rows)).collect())) == want


def test_one_row_of_each_text_stays(spark):
    df = frame(spark, texts())
    left = drop_exact_duplicates(df)
    assert left.columns == df.columns
    got = [lower(r.text) for r in left.collect()]
    assert len(got) == len(set(got)) == len({lower(t) for _, t in texts()})


def shingles(text, n):
    w = split(lower(text))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def linked(sets, percent):
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(sets))]


@pytest.mark.parametrize(("n", "percent", "block"), [(4, 85, 1_000_000), (2, 70, 300)])
def test_similar_documents_match_all_pairs(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr("quay.llm.similarity.BLOCK", block)
    rows = [(i, t) for i, t in texts(120, seed=n) if i is not None]
    rows = sorted(dict(rows).items())
    sets = [shingles(t, n) for _, t in rows]
    want = {rows[i][0]: (len(s), rows[r][0]) for i, (s, r) in enumerate(zip(sets, linked(sets, percent), strict=True))}
    got = similar_documents(frame(spark, rows), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == len(rows)


def test_divide_skip_matches_all_pairs():
    rng = np.random.default_rng(0)
    base = [np.unique(rng.integers(0, 300, rng.integers(5, 60)).astype(np.uint64)) for _ in range(30)]
    sets = base + [np.unique(np.append(s[rng.random(len(s)) > 0.08], rng.integers(0, 300, 1).astype(np.uint64))) for s in base * 3]
    assert divide_skip(sets, 80).tolist() == linked([set(s.tolist()) for s in sets], 80)


def test_near_copies_leave_one_document(spark):
    rows = [(i, t) for i, t in texts() if i is not None]
    left = drop_near_duplicates(frame(spark, sorted(dict(rows).items())))
    sets = [s for s in (shingles(r.text, 5) for r in left.collect()) if s]
    assert linked(sets, 80) == list(range(len(sets)))


def test_texts_stay_in_their_tasks(spark, monkeypatch):
    plans, keep = [], Scratch.keep

    def noted(self, df, name, *rest):
        plans.append(df._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
        return keep(self, df, name, *rest)

    monkeypatch.setattr(Scratch, "keep", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more documents than Spark sends to all tasks
    try:
        similar_documents(frame(spark, texts()).localCheckpoint(), 4, 85).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [part for plan in plans for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert moved
    assert not [part for part in moved if "text#" in part]


def test_rows_with_wanted_keys_pass(spark):
    df = spark.range(100_000).selectExpr("IF(id % 1000 = 7, NULL, id) AS id", "id AS n")
    wanted = df.where("n % 1000 < 8").select("id")
    found = {r.n for r in likely_in(df, wanted, "id").collect()}
    assert found >= {n for n in range(100_000) if n % 1000 < 8}
    assert len(found) < 800 + 5_000
    assert likely_in(df, wanted.limit(0), "id").count() == 0


def test_components_of_a_chain(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test"), "chain").collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeats_match_counting_all_windows(spark):
    rows = texts()
    seen = Counter(tuple(w[j : j + 20]) for _, t in rows for w in [split(t)] for j in range(len(w) - 19))
    want = Counter()
    for i, t in rows:
        w = split(t)
        gone = {k for j in range(len(w) - 19) if seen[tuple(w[j : j + 20])] > 1 for k in range(j, j + 20)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    got = remove_repeats(frame(spark, rows), 20)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got.collect()) == want


def test_empty_tables(spark):
    df = frame(spark, texts(5)).limit(0)
    for result in (exact_duplicates(df), similar_documents(df, 4, 85), remove_repeats(df), drop_exact_duplicates(df), drop_near_duplicates(df)):
        assert result.count() == 0


@pytest.mark.parametrize("percent", [20, 30, 40, 50, 85])
def test_similar_sets_share_enough_signatures(percent):
    rng = np.random.default_rng(percent)
    for _ in range(150):
        shared = int(rng.integers(1, 400))
        # As different as two similar sets can be, with the others dealt to both in any way.
        others = shared * (100 - percent) // percent
        codes = np.unique(rng.integers(0, 2**63, shared + others, dtype=np.uint64))
        cut = int(rng.integers(0, others + 1))
        one, two = np.sort(np.delete(codes, np.s_[:cut])), np.sort(codes[: len(codes) - (others - cut)])
        if len(np.intersect1d(one, two)) * 100 < percent * len(codes) or np.array_equal(one, two):
            continue
        (a, least_a), (b, least_b) = signatures(one, percent), signatures(two, percent)
        assert len(np.intersect1d(a, b)) >= max(least_a, least_b, 1)


def test_signatures_hold_few_words_at_a_time():
    text = " ".join(f"word{i}" for i in range(600))
    texts = pa.RecordBatch.from_arrays([pa.array([f"{i} {text}" for i in range(2_000)])], names=["text"])
    tracemalloc.start()
    try:
        for _ in _deal_signatures(4, 85, 3)(iter([texts])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_hashing_words_takes_little_memory():
    column = pa.array(["word " * 400] * 1000)
    tracemalloc.start()
    try:
        assert sum(len(words) for words in word_groups(column)) == 400_000
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
