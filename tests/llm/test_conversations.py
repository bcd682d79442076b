import itertools
import random
import re
from collections import defaultdict

import pytest

from quay.llm.conversations import KINDS, cheapest_repair, repair_conversations

GOOD = re.compile("(s?(ua)+)?")


def brute(kinds):
    """Cost and letters of the cheapest of all repairs with up to two inserted messages in a row."""
    gaps = ["", "u", "a", "ua"]
    rows = []
    for k in kinds:
        role, more = "suax"[KINDS.index(k) % 4], 5 * k.isupper()
        stay = [] if k.isdigit() else [("K", role, more), ("R", "u", 1 + more), ("R", "a", 1 + more)]
        rows.append([("D", "", 2), *stay])
    found = []
    for edits in itertools.product(*rows):
        for new in itertools.product(gaps, repeat=len(kinds) + 1):
            roles = "".join(n + e[1] for n, e in zip(new, [*edits, ("", "")], strict=True))
            if GOOD.fullmatch(roles):
                letters = "".join("I" * len(n) + e[0] for n, e in zip(new, [*edits, ("", "")], strict=True))
                found.append((sum(e[2] for e in edits) + 5 * letters.count("I"), letters))
    return min(found)


@pytest.mark.parametrize("block", [16, 1])
def test_repairs_are_the_cheapest_of_all(monkeypatch, block):
    monkeypatch.setattr("quay.llm.conversations._BLOCK", block)
    rng = random.Random(2)
    short = ["".join(k) for n in (0, 1, 2) for k in itertools.product(KINDS, repeat=n)]
    for kinds in [*short, *("".join(rng.choices("suaxSUA0", k=3)) for _ in range(40))]:
        assert cheapest_repair(kinds)[:2] == brute(kinds), kinds


def test_block_size_does_not_change_long_repairs(monkeypatch):
    rng = random.Random(4)
    rows = ["".join(rng.choices(KINDS, k=300)) for _ in range(5)]
    want = [cheapest_repair(k) for k in rows]
    monkeypatch.setattr("quay.llm.conversations._BLOCK", 7)
    assert [cheapest_repair(k) for k in rows] == want


def expected(rows):
    """Report and repaired messages of one conversation, in plain Python."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns = {t for known, t, _, _ in rows if known}
    kinds, faults, seen = "", [], set()
    for _, _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        i = "suax".index(role[:1] if role[:1] in ("s", "u", "a") else "x")
        kinds += KINDS[i + {"": 0, "truncated": 4}.get(fault, 8)]
        faults.append(fault)
    cost, audit, _ = cheapest_repair(kinds)
    out, left = [], iter(rows)
    follow = lambda: "assistant" if out and out[-1][0][:1] == "u" else "user"
    for letter in audit:
        if letter == "I":
            out.append((follow(), ""))
            continue
        _, _, role, text = next(left)
        if letter != "D":
            out.append((role if letter == "K" else follow(), text))
    roles = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


@pytest.mark.parametrize("bits", [12, 1])
def test_conversations_are_repaired(spark, monkeypatch, bits):
    """Made-up chats with every fault, and one long chat; also with parts of two messages."""
    monkeypatch.setattr("quay.llm.conversations._PART_BITS", bits)
    rng = random.Random(6)
    texts = ["Hello.", "Why?", "Well", "", " \n", None, "É!", "So. ", "Ends here\n"]
    rows = [
        (conv, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice([*texts, f"Say {rng.random()}."]))
        for conv in [None, *range(30), *[99] * 40]
        for _ in range(rng.randint(1, 9))
    ]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn int, role string, text string, place int, kind string")
    by_conv = defaultdict(list)
    for conv, *row in rows:
        by_conv[conv].append(row)
    want = {conv: expected(r) for conv, r in by_conv.items()}
    report, messages = repair_conversations(df)
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == {c: w[0] for c, w in want.items()}
    got = defaultdict(list)
    for r in sorted(messages.collect(), key=lambda r: r.place):
        got[r.conv_id].append((r.role, r.text))
    assert got == {c: w[1] for c, w in want.items() if w[1]}
    assert [x.count() for x in repair_conversations(df.limit(0))] == [0, 0]
