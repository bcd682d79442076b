import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quay.llm.source_divergence import DOCUMENT_SOURCES_SQL, document_sources, source_divergence
from tests.conftest import assert_same_rows, data_dir
from tests.llm.rows import frame, texts
from tests.llm.test_dedup import lower



def brute(rows, least, top):
    """The same report from dictionaries; ``rows`` has language, source and text."""
    split = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    docs, uses, groups = Counter(), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, words = lang or "", source or "", split(lower(text))
        groups[lang].add(source)
        uses[lang, source].update(words)
        docs.update((lang, w) for w in set(words))
    out = set()
    for lang, sources in groups.items():
        kept = sorted(w for (x, w), n in docs.items() if x == lang and n >= least)
        whole = Counter()
        for s in sources:
            whole.update(uses[lang, s])

        def share(n):
            total = sum(n[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (n[w] + 2) // total for w in kept}

        p, q = {s: share(uses[lang, s]) for s in sources}, share(whole)
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pair = [(-sum(gap(p[s][w], p[o][w]) for w in kept), o) for o in sources if o != s]
            term = [(-gap(p[s][w], q[w]), w) for w in kept if uses[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out.update((lang, s, part, item, -value, i) for i, (value, item) in enumerate(found, 1))
    return out


@pytest.mark.parametrize("bits", [64, 7])
def test_divergence_matches_counting_in_dictionaries(spark, bits):
    """Also with digests so short that most stand for several terms."""
    df = frame(spark, texts()).withColumn("rank", F.lit(1))
    want = brute([(r.lang, r.source, r.text) for r in df.collect()], 3, 4)
    got = source_divergence(df, least=3, top=4, bits=bits).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert source_divergence(df.limit(0)).count() == 0
    assert {r.value for r in source_divergence(df, least=1000).collect()} == {0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_sources_match_sql(spark, scale):
    assert_same_rows(document_sources(spark, data_dir(scale)), DOCUMENT_SOURCES_SQL, data_dir(scale))
