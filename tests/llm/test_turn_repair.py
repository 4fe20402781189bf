"""Conversation repair against a search through all edits."""

import hashlib
import random
import re

import pytest

from heatpanel.llm import turn_repair


def cheapest(kinds):
    """(cost, edits) of the first among the cheapest ways to mend a short conversation."""
    found, most = [], 4 * len(kinds)

    def go(i, roles, cost, edits):
        if cost > most or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if i == len(kinds) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        for r in "ua":
            go(i, roles + r, cost + 3, edits + "I")
        if i < len(kinds):
            late = 3 * kinds[i].isupper()
            go(i + 1, roles, cost + 4, edits + "D")
            if kinds[i] != "x":
                if kinds[i] != "o":
                    go(i + 1, roles + kinds[i].lower(), cost + late, edits + "K")
                for r in "ua":
                    go(i + 1, roles + r, cost + 3 + late, edits + "R")

    go(0, "", 0, "")
    return min(found)


# made-up turns of one word: the role by its first letter, upper-case for a text without a full stop, x for a blank one
def turns(kinds, conv_id=1):
    names = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    return [(conv_id, i, names[k.lower()], "" if k == "x" else f"word{i}" + "." * k.islower()) for i, k in enumerate(kinds)]


@pytest.mark.parametrize("part_bits", [12, 1])
def test_equals_search_through_all_edits(spark, monkeypatch, part_bits):
    monkeypatch.setattr(turn_repair, "PART_BITS", part_bits)  # with one bit, conversations cross many parts
    pick = random.Random(part_bits)
    kinds = ["".join(pick.choice("suauaoxSUA") for _ in range(pick.randint(1, 5))) for _ in range(150)]
    rows = spark.createDataFrame([r for i, k in enumerate(kinds) for r in turns(k, i)], "conv_id int, turn int, role string, text string")
    got = {r["conv_id"]: (r["cost"], r["audit"]) for r in turn_repair.repair_report(rows, rows).collect()}
    assert got == {i: cheapest(k) for i, k in enumerate(kinds)}


def test_repaired_turns_and_digest(spark):
    # made-up turns
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "So it is"), (1, 5, "user", "Oh.")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    got, = turn_repair.repair_report(df, df).collect()
    kept = "system:Be brief.\nuser:Why?\nassistant:So it is\nuser:Oh.\nassistant:"
    assert got.asDict() == {"conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 1, "illegal": 1, "cost": 10,
                            "audit": "KKDKKI", "repaired_sha256": hashlib.sha256(kept.encode()).hexdigest()}
    becomes = [[tuple(t) for t in r["repaired"]] for r in turn_repair.repair_turns(df).orderBy("at").collect()]
    assert becomes[2] == [] and becomes[-1] == [("user", "Oh."), ("assistant", "")]


def test_nulls_ties_and_conversations_without_turns(spark):
    schema = "conv_id int, turn int, role string, text string, fault int"
    rows = spark.createDataFrame([(None, None, None, "Hm.", 1), (None, 3, "user", None, 1), (2, None, "user", "B.", 1),
                                  (2, None, "assistant", "A.", 1), (2, 0, "assistant", "x" * 100_000 + "!", 1)], schema)
    ids = rows.select("conv_id").union(spark.createDataFrame([(3,)], "conv_id int"))
    got = {r["conv_id"]: r for r in turn_repair.repair_report(rows, ids).collect()}
    assert set(got) == {None, 2, 3}
    assert (got[None]["blank"], got[None]["gaps"], got[None]["cost"], got[None]["audit"]) == (1, 0, 8, "DD")
    assert (got[2]["audit"], got[2]["cost"], got[2]["illegal"], got[2]["gaps"]) == ("IKKK", 3, 0, 0)
    assert got[3]["audit"] == "" and got[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert turn_repair.repair_report(rows.limit(0), rows.limit(0)).count() == 0
