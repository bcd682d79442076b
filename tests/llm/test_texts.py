import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_text
from quay.llm.decontamination import overlaps, remove_overlaps
from quay.llm.language_model import base_score, train
from quay.llm.pseudonyms import pseudonymise, pseudonymised_documents
from quay.llm.toxicity import fit, toxicity
from tests.llm.rows import frame, texts
from tests.llm.test_dedup import lower, split

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_overlap(text, items, window):
    w, hit, names = LETTERS.findall(lower(text)), set(), set()
    for name, item in items:
        v = LETTERS.findall(lower(item))
        n = min(window, len(v))
        runs = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if v else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in runs:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(w), len(hit), sorted(names)


def test_overlaps_match_comparing_all_windows(spark, monkeypatch):
    rows = texts()
    items = [(i, " ".join(t.split()[3:20]).upper()) for i, t in rows[:9]] + [(20, "same SAME same"), (21, ""), (22, None), (20, rows[3][1])]
    want = Counter((i, *map(str, brute_overlap(t, items, 6))) for i, t in rows)
    table = spark.createDataFrame(items, "item long, body string")
    for limit in (200_000, 20):  # one automaton, and several
        monkeypatch.setattr("quay.llm.decontamination.MAX_WORDS", limit)
        got = overlaps(frame(spark, rows), table, "item", "body", 6).collect()
        assert Counter((r.doc_id, str(r.overlap.n_words), str(r.overlap.n_hit), str(r.overlap["items"])) for r in got) == want
    assert overlaps(frame(spark, rows), table.limit(0), "item", "body").where("overlap.n_hit > 0").count() == 0


def test_hit_stretches_are_cut_out(spark):
    df = spark.createDataFrame([("Añb one two three four cé end",), ("one two",), (None,)], "text string")
    items = spark.createDataFrame([("i", "two three four")], "id string, t string")
    cut = remove_overlaps(overlaps(df, items, "id", "t", 3), 2, 0.9)
    assert [r.text for r in cut.collect()] == ["Añb one  …  cé end", "one two", None]


def test_documents_only_lose_their_benchmark_passages(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(12))
    own = " ".join(f"own{i}" for i in range(40))
    spark.createDataFrame([("a", item), ("b", "short one")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{own} {item} end"), (2, f"{own} a short one"), (3, f"mostly {item}"), (4, own), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    got = {r.doc_id: (r.text, r.n_chars) for r in drop_benchmark_text(spark, docs, str(tmp_path)).collect()}
    want = {1: f"{own}  …  end", 2: f"{own} a ", 4: own, 5: None}
    assert got == {i: (t, t and len(t)) for i, t in want.items()}


def test_cuts_make_no_new_passage(spark):
    first, second = [f"a{i}" for i in range(12)], [f"b{i}" for i in range(12)]
    items = spark.createDataFrame([("1", " ".join(first)), ("2", " ".join(second))], "id string, t string")
    df = spark.createDataFrame([(" ".join(["own", *first[:6], *second, *first[6:], "end"]),)], "text string")
    cut = remove_overlaps(overlaps(df, items, "id", "t"), 0, 0.0)
    assert overlaps(cut, items, "id", "t").first().overlap.n_hit == 0


def test_language_model_counts_and_normalises(spark, monkeypatch):
    rows = texts()
    df = frame(spark, rows)
    model = train(df.where("doc_id % 3 != 0"))
    seen = Counter(w for i, t in rows if i is not None and i % 3 for w in [*split(lower(t)), None])
    n, v = seen.total(), len(seen)
    assert (model.tokens, model.distinct) == (n, v)
    scored = model.score(df).select("text", "lm.*", base_score(F.col("lm.log_counts"), F.col("lm.n_tokens"), model).alias("base")).collect()
    for r in scored:
        w = [*split(lower(r.text)), None]
        assert (r.n_tokens, r.n_known) == (len(w), sum(x in seen for x in w))
        assert math.isclose(r.base, sum(math.log10((seen[x] + 1) / (n + v + 1)) for x in w), rel_tol=1e-9)
    # One word after another known one: all next words together have a probability of 1 at most.
    word = rows[0][1].split()[0]
    nexts = spark.createDataFrame([(f"{word} {w}",) for w in [*(x for x in seen if x), "unseenword"]], "text string")
    alone = {r.text: r.lm.score for r in model.score(nexts).collect()}
    short = model.score(spark.createDataFrame([(word,)], "text string")).first().lm.score
    assert 0 < sum(10 ** (s - short) for s in alone.values()) < 10
    # Small groups of rows give the same scores.
    monkeypatch.setattr("quay.llm.language_model.GROUP_BYTES", 1000)
    key = lambda rows: sorted((str(r[0]), r.n_tokens, r.n_known, round(r.score, 9)) for r in rows)
    assert key(model.score(df).select("text", "lm.*").collect()) == key(scored)


def test_language_model_takes_empty_tables(spark):
    df = spark.createDataFrame([(1, "alpha bravo"), (2, None)], "id int, text string")
    model = train(df.limit(0))
    assert [(r.id, r.lm.n_tokens, r.lm.n_known) for r in model.score(df).orderBy("id").collect()] == [(1, 3, 0), (2, 1, 0)]
    assert train(df).score(df.limit(0)).count() == 0


def test_word_pairs_seen_once_count(spark):
    model = train(spark.createDataFrame([("alpha bravo",), ("charlie delta",)], "text string"))
    df = spark.createDataFrame([("alpha bravo",), ("alpha delta",)], "text string")
    seen, unseen = (r.lm.score for r in model.score(df).orderBy("text").collect())
    assert seen > unseen


def test_toxicity_learns_from_document_labels(spark):
    # Made up for the test: "grumblewort" marks the toxic documents.
    rng = np.random.default_rng(5)
    common = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot"]
    rows = []
    for i in range(400):
        sentences = [" ".join(rng.choice(common, 6)) for _ in range(rng.integers(1, 9))]
        toxic = int(i % 4 == 0)
        if toxic:
            sentences[-1] += " grumblewort"
        rows.append((". ".join(sentences), toxic))
    df = spark.createDataFrame([*rows, (None, 0), ("", 0), ("alpha", None)], "text string, toxic int")
    weights = fit(df.limit(300), "toxic")
    scored = df.select("text", "toxic", toxicity(F.col("text"), weights).alias("t")).collect()
    assert all((r.t.score >= 0.5) == bool(r.toxic) for r in scored)
    for r in scored[300:400]:
        if r.toxic:
            assert "grumblewort" in r.text.encode()[r.t.begin : r.t.begin + r.t["size"]].decode()
    one_kind = fit(df.where("toxic = 0"), "toxic")
    assert df.select(toxicity(F.col("text"), one_kind)["score"].alias("s")).where("s > 0.1").count() == 0


def luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def test_pseudonyms_keep_format_and_links(spark):
    # Invented personal data.
    card = "4539 1488 0343 6467"
    lines = [
        f"a.b7@example.org and {card}, born 1985-02-28 at 10.0.0.255.",
        f"{card} +1 (269) 555-3296 31/12/1999 12.05.2001",
        "4539 1488 0343 6468 2001-02-30 300.1.1.1 1.2.3.4.5 words 12345",
        "",
        None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = [r.p for r in df.select("i", pseudonymise(F.col("t"), "key").alias("p")).orderBy("i").collect()]
    assert got[2:] == lines[2:]
    shape = lambda t: re.sub("[a-z]", "a", re.sub(r"\d", "9", t))
    assert shape(got[1]) == shape(lines[1])
    found = [re.search(r"4(?:[ ]?\d){15}", t)[0] for t in got[:2]]
    assert found[0] == found[1] != card
    assert luhn(found[0]) == luhn(card) == 0
    for value in ("a.b7@", "1985-02-28", "10.0.0.255", "555-3296", "31/12/1999"):
        assert value not in "".join(got[:2])
    other = df.select(pseudonymise(F.col("t"), "other").alias("p")).first().p
    assert other != got[0]


def test_phone_numbers_with_any_area_code_are_replaced(spark):
    # Invented numbers.
    lines = ["+1 (017) 555-7713", "+1 (132) 555-1352", "call 117-055-7713.", "1 269 155 3296"]
    got = [r.p for r in spark.createDataFrame([(t,) for t in lines], "t string").select(pseudonymise(F.col("t"), "key").alias("p")).collect()]
    for old, new in zip(lines, got, strict=True):
        assert new != old and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
    assert got[0].startswith("+1 (") and got[3].startswith("1 ")


def test_cards_between_other_numbers_are_replaced(spark):
    # Invented card numbers.
    card, spaced = "4539148803436467", "4539 1488 0343 6467"
    lines = [card, spaced, f"{card} 123", f"12 {card}", f"2024 {spaced} 17", f"{card}-12345", f"{card} {card} 99", f"{card} 269-555-3296", f"{card} 1985-02-28 x", f"{card} 12a"]
    df = spark.createDataFrame(list(enumerate([*lines, "7 " * 3000])), "i int, t string")
    got = [r.p for r in df.select("i", pseudonymise(F.col("t"), "key").alias("p")).orderBy("i").collect()]
    assert card != got[0] and spaced != got[1] and luhn(got[0]) == luhn(got[1]) == 0
    new = [t.replace(card, got[0]).replace(spaced, got[1]) for t in lines]
    assert got[:7] == new[:7] and got[9] == new[9]
    assert got[7].startswith(f"{got[0]} ") and "555-3296" not in got[7]
    assert got[8].startswith(f"{got[0]} ") and "1985-02-28" not in got[8]


def test_numbers_keep_their_pseudonym_however_spaced(spark):
    # Invented numbers.
    cards = ["4539148803436467", "4539 1488 0343 6467", "4539-1488-0343-6467"]
    phones = ["+1 (269) 555-3296", "269.555.3296", "1-269-555-3296", "269 555 3296"]
    df = spark.createDataFrame(list(enumerate(cards + phones)), "i int, t string")
    got = [r.p for r in df.select("i", pseudonymise(F.col("t"), "key").alias("p")).orderBy("i").collect()]
    digits = [re.sub(r"\D", "", t) for t in got]
    assert len(set(digits[:3])) == 1 and len({t[-10:] for t in digits[3:]}) == 1
    assert [re.sub(r"\d", "9", t) for t in got[:3]] == [re.sub(r"\d", "9", t) for t in cards]


def test_pseudonyms_are_secret_without_a_key(spark, tmp_path):
    # An invented number.
    spark.createDataFrame([(1, "269-555-3296"), (2, "269-555-3296")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, other = ([r.text for r in pseudonymised_documents(spark, str(tmp_path)).collect()] for _ in range(2))
    assert one[0] == one[1] and other[0] == other[1] and one != other


def test_pseudonyms_are_a_permutation(spark):
    dates = spark.sql("select explode(sequence(date'2020-01-01', date'2023-12-31')) d").select(F.col("d").cast("string").alias("t"))
    assert dates.select(pseudonymise(F.col("t"), "k").alias("p")).distinct().count() == dates.count()
