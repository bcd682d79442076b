"""Repairs the order of roles in conversations at the least cost.

A good conversation is empty or has an optional system message and then pairs of a user
and an assistant message.  Ways to repair one are paths through a lattice, with a node for
each message and each role written last.  The auction algorithm finds the cheapest: a path
grows from the start along the cheapest arc and shrinks where a node's price has to rise.
When it reaches the end, arcs on cheapest paths are those whose cost is exactly the
difference of their prices, and the first of them in letter order is taken at every node.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quay.llm.scratch import Scratch

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
WHITE_SPACE = " \t\n\x0b\f\r"

#: Messages by the initial of their role; x is any other.  Capitals are truncated, digits have to go.
KINDS = "suaxSUAX0123"
_ROLE = {kind: "suax"[i % 4] for i, kind in enumerate(KINDS)}
#: What was written last: nothing, a system, a user or an assistant message.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_LEADS = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}, "x": {}}
#: The role that a repair may write next, and where it leads.
_NEXT = [("u", _USER), ("u", _USER), ("a", _ASSISTANT), ("u", _USER)]
_LEGAL = {"su", "ua", "au"}
_END = "$"
#: Messages in one lattice.  Longer conversations are a chain of lattices, solved from the last on.
_BLOCK = 16
#: Rows of a sorted task that are joined to one row are at most 2 to this power.
_PART_BITS = 12


def _arcs(kinds: str, exits: tuple[int, ...]) -> list[list[tuple[str, str, int, int]]]:
    """Arcs of every node in letter order: letter, step, cost and node; the last node is the destination.

    A step has capitals for inserted messages, and k, u, a or d for one that is kept, gets a role, or goes.
    """
    arcs = []
    for i, kind in enumerate(kinds):
        for last, (role, then) in enumerate(_NEXT):
            insert = ("I", role.upper(), INSERT, 4 * i + then)
            if kind == _END:
                arcs.append([("", "", 0, 4 * i + 4), insert] if last in (_NOTHING, _ASSISTANT) else [insert])
                continue
            found = [("D", "d", DELETE, 4 * i + 4 + last), insert]
            if not kind.isdigit():
                more = TRUNCATED * kind.isupper()
                leads = _LEADS[_ROLE[kind]].get(last)
                if leads is not None:
                    found.append(("K", "k", KEEP + more, 4 * i + 4 + leads))
                found.append(("R", role, REROLE + more, 4 * i + 4 + then))
            arcs.append(found)
    return arcs + [[("", "", cost, 4 * len(kinds) + 4)] for cost in exits]


def _auction(arcs: list, price: list[int], origin: int) -> None:
    """Raise prices until that of ``origin`` is its distance to the destination, the last node."""
    path = [origin]
    while path[-1] != len(arcs):
        node = path[-1]
        least, then = min((cost + price[to], to) for _, _, cost, to in arcs[node])
        if price[node] == least:
            path.append(then)
            continue
        price[node] = least
        if len(path) > 1:
            path.pop()


def _trace(arcs: list, price: list[int], origin: int) -> list[tuple[str, str, int, int]]:
    """The cheapest path with the least letters.  Tight arcs can lead astray, so dead ends are left again."""
    path, rest, dead = [], [iter(arcs[origin])], set()
    node = origin
    while node != len(arcs):
        arc = next((a for a in rest[-1] if price[node] == a[2] + price[a[3]] and a[3] not in dead), None)
        if arc is None:
            dead.add(node)
            rest.pop()
            path.pop()
            node = path[-1][3] if path else origin
        else:
            path.append(arc)
            node = arc[3]
            rest.append(iter(arcs[node]) if node < len(arcs) else iter(()))
    return path


@lru_cache(1 << 14)
def _solve(kinds: str, exits: tuple[int, ...]) -> tuple[tuple[int, str, tuple[str, ...], int], ...]:
    """For each role before a block: cost up to the end, letters, a step for each message, and the role after it.

    ``exits`` are the costs from the end of the block on, by the role written last.
    """
    arcs, out = _arcs(kinds, exits), []
    price = [0] * (len(arcs) + 1)
    for origin in range(4):
        _auction(arcs, price, origin)
        steps, at = [""] * len(kinds), 0
        path = _trace(arcs, price, origin)
        for _, step, _, to in path:
            if at < len(kinds):
                steps[at] += step
            at = to // 4
        out.append((price[origin], "".join(a[0] for a in path), tuple(steps), (path[-2][3] if len(path) > 1 else origin) % 4))
    return tuple(out)


def cheapest_repair(kinds: str) -> tuple[int, str, list[str]]:
    """Cost, letters (K, R, D, I) and steps of the cheapest repair of messages given by ``KINDS``."""
    chain = kinds + _END
    blocks, exits, cost = [], (0, 0, 0, 0), 0
    for at in reversed(range(0, len(chain), _BLOCK)):
        blocks.append((chain[at : at + _BLOCK], exits))
        found = [entry[0] for entry in _solve(*blocks[-1])]
        cost += min(found)
        exits = tuple(c - min(found) for c in found)
    letters, steps, last = [], [], _NOTHING
    for block in reversed(blocks):
        _, letter, step, last = _solve(*block)[last]
        letters.append(letter)
        steps += step
    end = steps.pop()
    if end:
        steps[-1] += end
    return cost + exits[_NOTHING], "".join(letters), steps


_RESULT = "struct<gaps: long, illegal: long, cost: long, audit: string, edits: array<struct<place: long, step: string>>>"


def _repair(parts: pa.Array) -> pa.Array:
    """Repair conversations given as lists of parts in order."""
    out = []
    for parts_of_one in parts.to_pylist():
        kinds = "".join(p["kinds"] for p in parts_of_one)
        turns = [p for p in parts_of_one if p["turns"]]
        distinct = sum(p["turns"] for p in turns) - sum(a["last"] == b["first"] for a, b in pairwise(turns))
        gaps = turns[-1]["last"] - turns[0]["first"] + 1 - distinct if turns else 0
        illegal = sum(a + b not in _LEGAL for a, b in pairwise(_ROLE[k] for k in kinds))
        cost, audit, steps = cheapest_repair(kinds)
        places = (p["place"] + i for p in parts_of_one for i in range(len(p["kinds"])))
        edits = [{"place": place, "step": step} for place, step in zip(places, steps, strict=True) if step != "k"]
        out.append({"gaps": gaps, "illegal": illegal, "cost": cost, "audit": audit, "edits": edits})
    place = pa.struct([("place", pa.int64()), ("step", pa.string())])
    kind = pa.struct([("gaps", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(place))])
    return pa.array(out, kind)


class Repaired(NamedTuple):
    """``report`` has a row for each conversation, ``messages`` one for each message after repair."""

    report: DataFrame
    messages: DataFrame


def repair_conversations(df: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    """Find the faults of conversations and repair them at the least cost.

    Messages are taken by turn, nulls first; those of one turn by role and text.  A message
    is blank without anything but white space, a duplicate if its role and text came before
    in the conversation, and truncated if it doesn't end in ``.``, ``!`` or ``?``; its first
    fault counts.  Keeping a message is free, another role costs 1, deleting it 2 and an
    inserted empty one 5.  Blank messages and duplicates have to go; a truncated one that
    stays costs 5.  Of equally cheap repairs, the one with the least letters is taken.

    ``report``: ``conv``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles don't follow each other), ``cost``
    and ``audit`` (a letter for each edit: K, R, D or I).
    ``messages``: ``conv``, ``place`` (orders them), ``role`` and ``text``.

    Null roles and texts count as empty, all rows with a null id are one conversation, and
    an empty table gives empty results.  Other columns are ignored.  A long conversation is
    sorted and searched for duplicates by many tasks; its repair takes a byte a message, as
    ``audit`` does.
    """
    scratch = Scratch(df.sparkSession, "conversations")
    rows = df.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    rows = rows.repartitionByRange("conv", "turn", F.substring("role", 1, 8), F.substring("text", 1, 16)).sortWithinPartitions("conv", "turn", "role", "text")
    rows = scratch.keep(rows.withColumn("place", F.monotonically_increasing_id()), "sorted")

    said = F.sha2("text", 256)
    again = rows.groupBy("conv", "role", said.alias("said")).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").alias("again")
    same = F.col("rows.conv").eqNullSafe(F.col("again.conv")) & (F.col("rows.role") == F.col("again.role")) & (said == F.col("again.said"))
    found = rows.alias("rows").join(again, same, "left").select("rows.conv", "turn", "rows.place", *_faults("rows.role", "text"))

    one = F.struct("place", "kind", "turn")
    part = found.groupBy("conv", F.shiftright("place", _PART_BITS).alias("part")).agg(
        F.array_sort(F.collect_list(one)).alias("all"),
        *(F.sum(F.col("fault").eqNullSafe(name).cast("long")).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    turns = F.array_distinct(F.filter(F.col("all.turn"), lambda t: t.isNotNull()))
    part = part.select(
        "conv",
        *("blank", "duplicate", "truncated"),
        F.struct(
            F.col("all")[0]["place"].alias("place"),
            F.array_join("all.kind", "").alias("kinds"),
            F.size(turns).alias("turns"),
            F.array_min(turns).alias("first"),
            F.array_max(turns).alias("last"),
        ).alias("part"),
    )
    whole = part.groupBy("conv").agg(F.array_sort(F.collect_list("part")).alias("parts"), *(F.sum(n).alias(n) for n in ("blank", "duplicate", "truncated")))
    solved = scratch.keep(whole.withColumn("r", F.arrow_udf(_repair, _RESULT)("parts")).drop("parts"), "repaired")
    report = solved.select(F.col("conv").alias(conv), "r.gaps", "blank", "duplicate", "truncated", "r.illegal", "r.cost", "r.audit")

    edits = solved.select(F.explode("r.edits").alias("e")).select("e.*")
    steps = rows.join(edits, "place", "left").withColumn("step", F.coalesce("step", F.lit("k"))).where("step != 'd'")
    steps = steps.select("conv", "place", "role", "text", F.posexplode(F.split("step", "")).alias("i", "step")).where("step NOT IN ('d', '')")
    new_role = F.when(F.lower("step") == "u", "user").when(F.lower("step") == "a", "assistant").otherwise(F.col("role"))
    new_text = F.when(F.col("step").isin("U", "A"), "").otherwise(F.col("text"))
    # A message has at most four inserted ones beside it.
    place = F.col("place") * 8 + F.col("i")
    return Repaired(report, steps.select(F.col("conv").alias(conv), place.alias("place"), new_role.alias("role"), new_text.alias("text")))


def _faults(role: str, text: str) -> list[Column]:
    """The first fault of a message and its letter in ``KINDS``."""
    trimmed = F.rtrim(F.col(text), F.lit(WHITE_SPACE))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("rows.place") > F.col("again.first"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.substring(role, 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(fault.isin("blank", "duplicate"), F.translate(initial, "suax", "0123")).when(fault == "truncated", F.upper(initial)).otherwise(initial)
    return [fault.alias("fault"), kind.alias("kind")]
