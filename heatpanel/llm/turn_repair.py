"""Repair of conversations whose turns don't alternate, with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing.  While it is read it is in one of four states: at its
start, after the system, after a user, after an assistant turn.  Turns may be kept,
given another role, deleted or inserted, each at a cost.

The cheapest edits are found by divide and conquer.  Costs from the start forward
and from the end backward meet in the middle of a conversation, the best state to
cross there is chosen, and both halves are solved alone.  Among equally cheap edits
the first in alphabetical order wins, so forward costs carry the order of their
edits.  A conversation may be longer than a task can hold: parts of it are summed
up as costs from every state to every other, and crossed in the same way.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SPACE = " \t\n\x0b\f\r"
PART_BITS = 12
PARTS = "conv_id bigint, part bigint, costs array<int>, orders array<int>"
CROSSINGS = "conv_id bigint, part bigint, enter int, leave int, ends boolean"
EDITS = "at bigint, edits string, before array<string>, role_now string, after array<string>"
REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string, repaired_sha256 string")


@lru_cache(maxsize=None)
def _moves(kind: str) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, edits) past one turn, with turns inserted before it as needed.

    ``kind`` is the first letter of the role, upper-case for a truncated turn, or x
    for a turn that must go.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state = start
        for n in range(3):
            ways = [(state, DELETE, "D")]
            if kind != "x":
                extra = TRUNCATED * kind.isupper()
                ways.append((NEXT[state], REROLE + extra, "R"))
                if kind.lower() == ROLES[NEXT[state]][0]:
                    ways.append((NEXT[state], extra, "K"))
                if kind.lower() == "s" and state == START:
                    ways.append((SYSTEM, extra, "K"))
            for to, cost, edit in ways:
                way = (INSERT * n + cost, "I" * n + edit)
                best[start, to] = min(way, best.get((start, to), way))
            state = NEXT[state]
    return [(a, b, *way) for (a, b), way in best.items()]


def _ending(state: int) -> int:
    """Turns to insert after the last one."""
    return {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state]


def forward(kinds: str, enter: int) -> list[tuple[float, int]]:
    """Cost of reaching each state past ``kinds``, and the alphabetical order of the four ways there."""
    now = [(inf, 0)] * 4
    now[enter] = (0, 0)
    for kind in kinds:
        best = [(inf, 0, "")] * 4
        for a, b, cost, edits in _moves(kind):
            best[b] = min(best[b], (now[a][0] + cost, now[a][1], edits))
        order = sorted(range(4), key=lambda s: best[s][1:])
        now = [(best[s][0], order.index(s)) for s in range(4)]
    return now


def backward(kinds: str, leave: int) -> list[float]:
    """Cost from each state, past ``kinds``, to the state ``leave``."""
    now = [inf] * 4
    now[leave] = 0
    for kind in reversed(kinds):
        best = [inf] * 4
        for a, b, cost, _ in _moves(kind):
            best[a] = min(best[a], cost + now[b])
        now = best
    return now


@lru_cache(maxsize=1 << 14)
def cheapest_edits(kinds: str, enter: int, leave: int) -> tuple[str, ...]:
    """The edits at each turn that lead from one state to the other."""
    if len(kinds) == 1:
        return min((cost, edits) for a, b, cost, edits in _moves(kinds) if (a, b) == (enter, leave))[1],
    middle = len(kinds) // 2
    ahead, behind = forward(kinds[:middle], enter), backward(kinds[middle:], leave)
    cross = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return cheapest_edits(kinds[:middle], enter, cross) + cheapest_edits(kinds[middle:], cross, leave)


@lru_cache(maxsize=1 << 14)
def _summed_up(kinds: str) -> tuple[list[int | None], list[int]]:
    ways = [way for enter in range(4) for way in forward(kinds, enter)]
    return [None if cost == inf else cost for cost, _ in ways], [order for _, order in ways]


def _runs(table: pa.Table):
    """(conv_id, kinds, positions) of each conversation in a part of the sorted turns."""
    table = table.sort_by("at")
    rows = zip(*(table[c].to_pylist() for c in ("conv_id", "kind", "at")))
    for conv_id, run in groupby(rows, key=lambda r: r[0]):
        _, kinds, at = zip(*run)
        yield conv_id, "".join(kinds), at


def _sum_up_part(key: tuple, part: pa.Table) -> pa.Table:
    rows = [{"conv_id": c, "part": key[0].as_py()} | dict(zip(("costs", "orders"), _summed_up(kinds))) for c, kinds, _ in _runs(part)]
    return pa.Table.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("costs", pa.list_(pa.int32())),
                                                 ("orders", pa.list_(pa.int32()))]))


def _conversations(batches):
    """Rows of each conversation, from batches in which they follow each other."""
    rows = (row for b in batches for row in b.to_pylist())
    return groupby(rows, key=lambda r: r["conv_id"])


def _batches(rows, schema: pa.Schema, size: int = 4096):
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _cross_parts(batches):
    """The states in which each conversation enters and leaves its parts."""

    def crossings():
        for conv_id, parts in _conversations(batches):
            parts = list(parts)  # one row for thousands of turns
            behind = [[INSERT * _ending(s) for s in range(4)]]
            ways = [[[(inf if c is None else c, o) for c, o in zip(p["costs"][4 * e:4 * e + 4], p["orders"][4 * e:4 * e + 4])]
                     for e in range(4)] for p in parts]
            for way in reversed(ways[1:]):
                behind.append([min(cost + b for (cost, _), b in zip(way[e], behind[-1])) for e in range(4)])
            enter = START
            for i, (p, way) in enumerate(zip(parts, ways)):
                rest = behind[len(parts) - 1 - i]
                leave = min(range(4), key=lambda s: (way[enter][s][0] + rest[s], way[enter][s][1]))
                yield {"conv_id": conv_id, "part": p["part"], "enter": enter, "leave": leave, "ends": i == len(parts) - 1}
                enter = leave

    yield from _batches(crossings(), pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("enter", pa.int32()),
                                                ("leave", pa.int32()), ("ends", pa.bool_())]))


def _edit_part(turns: pa.Table, crossings: pa.Table) -> pa.Table:
    ends = {c["conv_id"]: c for c in crossings.to_pylist()}
    rows = []
    for conv_id, kinds, at in _runs(turns):
        crossed = ends[conv_id]
        state = crossed["enter"]

        def inserted(n):
            nonlocal state
            for _ in range(n):
                state = NEXT[state]
                yield ROLES[state]

        for kind, position, edits in zip(kinds, at, cheapest_edits(kinds, state, crossed["leave"])):
            row = {"at": position, "edits": edits, "before": list(inserted(len(edits) - 1)), "role_now": None, "after": []}
            if edits[-1] == "R":
                row["role_now"], = inserted(1)
            elif edits[-1] == "K":
                state = SYSTEM if kind.lower() == "s" else NEXT[state]
            rows.append(row)
        if crossed["ends"]:
            rows[-1]["after"] = list(inserted(_ending(state)))
    roles = pa.list_(pa.string())
    return pa.Table.from_pylist(rows, pa.schema([("at", pa.int64()), ("edits", pa.string()), ("before", roles),
                                                 ("role_now", pa.string()), ("after", roles)]))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text) with what becomes of it.

    Adds ``at``, which orders the rows within a conversation; ``fault``: blank (no
    text but white space), duplicate (role and text seen before), truncated (the
    last letter is no full stop, exclamation or question mark) or null; ``edits``:
    inserted turns before it (I), then K for kept, R for another role or D for
    deleted, then inserted turns after the last row; and ``repaired``, the turns
    that take its place, as (role, text).

    Rows are taken by turn, nulls first, then by role and text.  Null roles and
    texts count as one space, so such texts are blank and such roles must change.
    Rows without a conv_id are one conversation.  An empty table gives no rows.
    """
    def filled(name: str):
        return F.coalesce(name, F.lit(" ")).alias(name)

    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        filled("role"), filled("text"))
    rows = stored(rows.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text")
                  .withColumn("at", F.monotonically_increasing_id()), "sorted-turns")
    first_at = (rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("at").alias("at"))
                .select("at", F.lit(True).alias("is_first")))
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    seen = rows.select("conv_id", "at", last.alias("last"), initial.alias("initial")).join(first_at, "at", "left")
    fault = (F.when(F.col("last") == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial"))
            .otherwise(F.col("initial")))
    kinds = stored(seen.withColumn("fault", fault).select(
        "conv_id", "at", "fault", kind.alias("kind"), F.shiftright("at", PART_BITS).alias("part")), "turn-kinds")

    narrow = kinds.select("conv_id", "at", "kind", "part")
    parts = narrow.groupBy("part").applyInArrow(_sum_up_part, PARTS)
    crossings = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_cross_parts, CROSSINGS)
    edits = narrow.groupBy("part").cogroup(crossings.groupBy("part")).applyInArrow(_edit_part, EDITS)

    def empty(roles: str):
        return F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))

    itself = F.when(F.col("edits").endswith("D"), F.array()).otherwise(
        F.array(F.struct(F.coalesce("role_now", "role").alias("role"), "text")))
    return (rows.join(edits, "at").join(kinds.select("at", "fault"), "at")
            .select("conv_id", "at", "turn", "role", "text", "fault",
                    F.concat("edits", F.repeat(F.lit("I"), F.size("after"))).alias("edits"),
                    F.concat(empty("before"), itself, empty("after")).alias("repaired")))


def _report(batches):
    """One row per conversation; texts are hashed as they pass."""

    def reports():
        for conv_id, rows in _conversations(batches):
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            turns, illegal, cost, audit, digest = [], 0, 0, [], hashlib.sha256()
            n_turns, role_before, joint = 0, None, b""
            for row in rows:
                if row["turn"] is not None and row["turn"] != (turns or [None])[-1]:
                    turns, n_turns = [*turns[:1], row["turn"]], n_turns + 1
                if row["fault"]:
                    faults[row["fault"]] += 1
                illegal += role_before is not None and role_before[:1] + row["role"][:1] not in ("su", "ua", "au")
                role_before = row["role"]
                audit.append(row["edits"])
                cost += (DELETE * row["edits"].count("D") + INSERT * row["edits"].count("I") + REROLE * row["edits"].count("R")
                         + TRUNCATED * (row["fault"] == "truncated" and "D" not in row["edits"]))
                for turn in row["repaired"]:
                    digest.update(joint + f"{turn['role']}:{turn['text']}".encode("utf-8", "surrogatepass"))
                    joint = b"\n"
            yield {"conv_id": conv_id, "gaps": turns[-1] - turns[0] + 1 - n_turns if turns else 0, **faults, "illegal": illegal,
                   "cost": cost, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    numbers = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    yield from _batches(reports(), pa.schema([*((c, pa.int64()) for c in numbers), ("audit", pa.string()),
                                              ("repaired_sha256", pa.string())]))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conv_id of ``conversations``: faults, cost and edits of its ``turns``, and a digest.

    gaps counts missing turn numbers, illegal adjacent roles that may not follow each
    other; the digest is the SHA-256 of the repaired turns as role:text lines.  A
    conversation without turns has no faults and needs no edits.
    """
    found = (repair_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "at")
             .select("conv_id", "turn", "role", "fault", "edits", "repaired").mapInArrow(_report, REPORT))
    ids = conversations.select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return joined.select(F.col("id").alias("conv_id"), *[F.coalesce(c, nothing.get(c, F.lit(0).cast("bigint"))).alias(c)
                                                         for c in found.columns[1:]])
