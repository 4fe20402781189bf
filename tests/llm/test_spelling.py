"""Spelling variants against all pairs of words."""

import random

import pytest
from pyspark.sql import functions as F

from heatpanel.llm import spelling


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced letter parts two words."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def expected(counts, times=10):
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    rows = {}
    for w, n in words.items():
        near = sorted((x for x in words if one_edit(w, x)), key=lambda x: (-words[x], x))
        form = near[0] if near and words[near[0]] >= times * n else None
        rows[w] = (form, n, len(near), words[form] if form else None)
    root = {}
    for w in rows:
        end = w
        while rows[end][0]:
            end = rows[end][0]
        root[w] = end
    return {w: (form, root[w], n, near, form_n) for w, (form, n, near, form_n) in rows.items()}


def found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n int") \
        .select("word", F.explode(F.sequence(F.lit(1), "n"))).select("word")
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(words).collect()}


def test_equals_comparison_of_all_pairs(spark):
    # made-up words of few letters, so that runs of one letter and near words abound
    pick = random.Random(5)
    counts = {"".join(pick.choice("aabé") for _ in range(pick.randint(6, 10))): pick.choice([1, 2, 3, 25, 400])
              for _ in range(700)}
    assert found(spark, counts) == expected(counts)


def test_chain_of_forms_and_very_long_words(spark):
    long = "ab" * 700
    counts = {"kitchens": 2000, "kitchenz": 200, "kitchezz": 20, "kitchzzz": 2,
              long: 50, long[:900] + long[901:]: 2, long[:300] + "c" + long[301:]: 3}
    got = found(spark, counts)
    assert got == expected(counts)
    assert got["kitchzzz"][1] == "kitchens"


def test_odd_tables(spark):
    assert found(spark, {}) == {}
    rows = spark.createDataFrame([(1, None, 3), (2, "", 3), (None, "Straßen×÷ÀÉ x Abcdefg abcdefg", 3)], "doc_id int, text string, word int")
    runs = spelling.letter_runs(rows)
    assert sorted(r["word"] for r in runs.collect()) == ["abcdefg", "abcdefg", "straßen×÷ÀÉ", "x"]
    got = spelling.spelling_variants(runs.union(spark.createDataFrame([(1, None)], "doc_id int, word string"))).collect()
    assert [tuple(r) for r in got] == [("abcdefg", None, "abcdefg", 2, 0, None)]


@pytest.mark.parametrize("words", [["aab", "ab", "abb"], ["a", "b", "c"], ["", "a"], ["abc", "abd", "ac", "bc"]])
def test_composed_acceptor_meets_each_pair_once(words):
    pairs = spelling.Acceptor(sorted(words)).one_edit_apart()
    assert sorted(tuple(sorted(p)) for p in pairs) == sorted((a, b) for a in words for b in words if a < b and one_edit(a, b))
