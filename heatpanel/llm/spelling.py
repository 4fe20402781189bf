"""Spelling variants: words one edit apart, and the common form each rare word stands for.

Near words are the pairs that "vocabulary, then one edit, then vocabulary again"
accepts, read as a composition of finite-state machines.  The composed machine is
cut by the state it is in before the edit: a word of m letters is cut into blocks,
and words that agree outside one block meet there.  Each such group becomes a
minimised acceptor of what its words hold in the block, is composed with the
one-edit transducer and itself, and the accepted pairs are read off.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = 256
FOUND = "at bigint, n_near bigint, best_n bigint, best_at bigint"


def letter_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in ``documents`` (doc_id, text), A-Z in lower case."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word")) \
        .withColumn("word", F.translate("word", CAPITALS, SMALL))


class Acceptor:
    """The minimal machine that accepts a sorted list of distinct words."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], list[str]] = {}
        self.start = self._state(words, 0, len(words), 0)

    def _state(self, words: list[str], low: int, high: int, depth: int) -> int:
        """The state that accepts what follows the first ``depth`` letters of words[low:high]."""
        final = len(words[low]) == depth
        low += final
        arcs = {}
        while low < high:
            letter, end = words[low][depth], low + 1
            while end < high and words[end][depth] == letter:
                end += 1
            arcs[letter] = self._state(words, low, end, depth + 1)
            low = end
        key = (final, *arcs.items())
        if key not in self._known:  # states that accept the same endings are one state
            self._known[key] = len(self.arcs)
            self.final.append(final)
            self.arcs.append(arcs)
        return self._known[key]

    def common(self, p: int, q: int) -> list[str]:
        """Endings accepted from both states."""
        key = (p, q) if p < q else (q, p)
        if key not in self._common:
            found = [""] if self.final[p] and self.final[q] else []
            other = self.arcs[q]
            for letter, x in self.arcs[p].items():
                if letter in other:
                    found += [letter + rest for rest in self.common(x, other[letter])]
            self._common[key] = found
        return self._common[key]

    def one_edit_apart(self, after: str = "") -> list[tuple[str, str]]:
        """Pairs of accepted words, each once, that one replaced or one dropped letter turns into each other.

        The first of a pair is never the shorter.  A letter dropped from a run of
        equal letters is the last of the run; if the run goes on into ``after``,
        the text behind every word, the pair belongs to a later block.
        """
        pairs = []
        paths = [(self.start, "")]
        while paths:
            p, before = paths.pop()
            arcs = list(self.arcs[p].items())
            for i, (letter, x) in enumerate(arcs):
                paths.append((x, before + letter))
                pairs += [(before + letter + rest, before + rest) for rest in self.common(x, p)
                          if (rest or after)[:1] != letter]
                for other, y in arcs[i + 1:]:
                    pairs += [(before + letter + rest, before + other + rest) for rest in self.common(x, y)]
        return pairs


def _places(words: DataFrame) -> DataFrame:
    """Where each of ``words`` (word, n, at) can meet a near one: a row per length class and block.

    A pair belongs to the class of its longer word's length, so every word takes
    part in the class of its own length and, lacking a letter, in the next.
    """
    size = F.length("word")
    classes = words.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("lacks")).withColumn("m", size + F.col("lacks"))
    blocks = F.greatest(F.lit(2), F.ceil(F.col("m") / BLOCK)).cast("int")
    cut = classes.withColumn("blocks", blocks).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def bound(block: Column) -> Column:
        return F.floor(block * F.col("m") / F.col("blocks")).cast("int")

    cut = cut.withColumn("low", bound(F.col("block"))).withColumn("high", bound(F.col("block") + 1) - F.col("lacks"))
    tail = F.expr("substr(word, high + 1)")
    return cut.select(F.unhex(F.md5(F.concat_ws(" ", "m", "block", F.expr("substr(word, 1, low)"), tail))).alias("key"),
                      F.expr("substr(word, low + 1, high - low)").alias("middle"), F.substring(tail, 1, 1).alias("after"),
                      "lacks", "at", "n")


def _near_in_groups(batches):
    """Per word of each group of equal keys: how many near words it meets there, and the most frequent."""
    held = None

    def groups(table: pa.Table):
        keys = table["key"].combine_chunks()
        new = np.r_[True, pa.compute.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)]
        starts = np.flatnonzero(new)
        ends = np.r_[starts[1:], len(keys)]
        whole = np.minimum.reduceat(table["lacks"].to_numpy(), starts) == 0
        several = (ends - starts > 1) & whole
        middles, at, n, lacks = (table[c].to_pylist() for c in ("middle", "at", "n", "lacks"))
        found = []
        for low, high in zip(starts[several].tolist(), ends[several].tolist()):
            rows = dict(zip(middles[low:high], range(low, high)))
            near: dict[int, list] = {}
            for a, b in Acceptor(middles[low:high]).one_edit_apart(table["after"][low].as_py()):
                a, b = rows[a], rows[b]
                if lacks[a]:  # both lack a letter: a pair of the class below
                    continue
                for x, y in ((a, b), (b, a)):
                    best = near.setdefault(x, [0, (0, 0)])
                    best[0] += 1
                    best[1] = max(best[1], (n[y], -at[y]))
            found += [(at[x], count, best[0], -best[1]) for x, (count, best) in near.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found
                                          else [pa.array([], pa.int64())] * 4, ["at", "n_near", "best_n", "best_at"])

    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = held["key"][-1]
        # the last group may go on in the next batch
        whole = pa.compute.index(held["key"], last).as_py()
        if whole:
            yield groups(held.slice(0, whole))
            held = held.slice(whole)
    if held is not None and len(held):
        yield groups(held)


def near_words(words: DataFrame) -> DataFrame:
    """(at, n_near, best_n, best_at) for those of ``words`` (word, n, at) that have a near word.

    ``at`` numbers the distinct words in their order; of equally frequent near
    words the first is the best.
    """
    places = _places(words).repartition("key").sortWithinPartitions("key", "middle")
    best = F.max(F.struct("best_n", (-F.col("best_at")).alias("rank")))
    return (places.mapInArrow(_near_in_groups, FOUND).groupBy("at")
            .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("at", "n_near", "best.best_n", (-F.col("best.rank")).alias("best_at")))


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of the vocabulary of ``words`` (word), a row per occurrence.

    The vocabulary holds words of ``min_letters`` code points or more that occur
    ``min_count`` times or more.  Two are near if they differ by exactly one
    inserted, deleted or replaced code point.  A word's form is its most frequent
    near word (ties: the first in code-point order) if that is at least ``times``
    as frequent, else null; its root is where following forms ends, the word
    itself if it has none.  Null words are left out; no words give no rows.
    """
    counted = (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= min_count))
    # ids from a sorted table follow the order of the words
    known = stored(counted.orderBy("word").withColumn("at", F.monotonically_increasing_id()), "vocabulary")
    near = near_words(known)
    has_form = F.col("best_n") >= times * F.col("n")
    linked = stored(known.join(near, "at", "left").select(
        "at", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best_at")).alias("form_at"), F.when(has_form, F.col("best_n")).alias("form_n")), "near-words")
    # every step of a chain is `times` as frequent as the last, so doubling the steps ends after a few rounds
    steps = linked.where("form_at is not null").select("at", F.col("form_at").alias("root_at"))
    while True:
        steps = stored(steps, "forms")
        ahead = steps.select(F.col("at").alias("root_at"), F.col("root_at").alias("next_at"))
        joined = steps.join(ahead, "root_at", "left")
        if joined.where("next_at is not null").isEmpty():
            break
        steps = joined.select("at", F.coalesce("next_at", "root_at").alias("root_at"))
    forms = known.select(F.col("at").alias("form_at"), F.col("word").alias("form"))
    roots = known.select(F.col("at").alias("root_at"), F.col("word").alias("root"))
    return (linked.join(steps, "at", "left").join(forms, "form_at", "left").join(roots, "root_at", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
