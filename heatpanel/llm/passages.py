"""Passages that occur in several documents, exactly or nearly.

Eight hash functions rank the five-word shingles of a text.  For each function a
Cartesian tree groups all stretches of 50 words or more by their smallest shingle:
a compact window (lo, centre, hi) stands for every stretch between lo and hi that
holds the centre.  Intervals where windows of several functions overlap give a
signature of several smallest shingles.  Documents with equal signatures are laid
over each other there and compared shingle by shingle.

Two stretches with a Jaccard similarity of 0.8 agree in a function with that
probability, so in one of four pairs of functions with a probability of 0.98;
equal stretches agree in all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored

WORDS = 50
SHINGLE = 5
SPAN = WORDS - SHINGLE + 1
COMMON = 25 - SHINGLE + 1  # stretches that similar share 25 successive words
NEAR = 200
PART = 64
PAIRS = ((0, 1), (2, 3), (4, 5), (6, 7))
BASE = np.uint64(0x100000001B3)
BLOCK_BYTES = 1 << 21
SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
SIGNATURES = "key bigint, doc_id bigint, at int"
PASSAGES = "doc_id bigint, start int, source_id bigint, source_start int, n_words int, similarity double"
PASSAGE_COLUMNS = [c.split()[0] for c in PASSAGES.split(", ")]
COMPARED = f"{PASSAGES}, key bigint, at int, around array<bigint>"
COMPARED_COLUMNS = [c.split()[0] for c in COMPARED.split(", ")]
# stretches of 20, 30 and 50 words around the end of a run, as shingles side by side; any 25 words
# there, nine or more of them in the run, hold one of the first three
AROUND = np.array([(0, 4), (1, 5), (2, 6), (2, 8), (2, 12)])
STEPS = np.arange(-2, 10) * SHINGLE
POWERS = BASE ** np.arange(len(STEPS), dtype=np.uint64)
FEW = 500_000  # ids that are sent to every executor, 8 bytes each


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


FACTORS = _mixed(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words begin (one entry more than texts)."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    in_word = ~SPACE[data]
    edge = np.diff(in_word.view(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    texts_at = np.cumsum([0] + [len(t) + 1 for t in texts])
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts_at), np.int64)
    sizes = ends - starts
    first = np.r_[0, np.cumsum(sizes)[:-1]]
    powers = np.cumprod(np.full(sizes.max(), BASE, np.uint64))
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    hashes = np.add.reduceat((data[in_word].astype(np.uint64) + np.uint64(1)) * powers[place], first)
    return _mixed(hashes), np.searchsorted(starts, texts_at)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over values[i:i + width] for every full window."""
    n = len(values)
    rows = np.pad(values, (0, -n % width), mode="edge").reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n - width + 1], ahead[width - 1:n])


def compact_windows(hashes: np.ndarray, span: int = SPAN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lo, centre, hi) of the windows of at least ``span`` values; zeros separate texts.

    A place is a centre if it is the minimum of some stretch of ``span`` values.
    Its window reaches to the next smaller centre on either side, or to a zero.
    """
    if len(hashes) < span:
        return (np.empty(0, np.int64),) * 3
    lowest = _sliding(hashes, span, np.minimum)
    reached = _sliding(np.pad(lowest, span - 1), span, np.maximum)
    at = np.r_[-1, np.flatnonzero((hashes == reached) | (hashes == 0)), len(hashes)]
    values = np.r_[0, hashes[at[1:-1]], 0].astype(hashes.dtype)
    before, after = np.arange(len(at)) - 1, np.arange(len(at)) + 1
    # in the Cartesian tree, what lies between a centre and its larger neighbour's border is larger too
    for border, passes in ((before, np.greater), (after, np.greater_equal)):
        moving = np.flatnonzero(values)
        while len(moving := moving[passes(values[border[moving]], values[moving])]):
            border[moving] = border[border[moving]]
    real = np.flatnonzero(values)
    lo, hi = at[before[real]] + 1, at[after[real]] - 1
    wide = hi - lo + 1 >= span
    return lo[wide], at[real][wide], hi[wide]


def _blocks(ids: list, texts: list[str | None]) -> Iterator[tuple[list, list[bytes]]]:
    own, held, size = [], [], 0
    for doc_id, text in zip(ids, texts):
        data = (text or "").lower().encode("utf-8", "surrogatepass")
        own.append(doc_id)
        held.append(data)
        size += len(data)
        if size >= BLOCK_BYTES:
            yield own, held
            own, held, size = [], [], 0
    if own:
        yield own, held


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; none is zero."""
    hashes = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size if len(hashes) else 0):
        hashes = hashes * BASE + words[k:len(words) - size + 1 + k]
    return np.maximum(_mixed(hashes), np.uint64(1))


def signatures_of(ids: list, texts: list[str | None]) -> Iterator[pd.DataFrame]:
    """Signatures of all 50-word stretches, one row for each run of stretches that share it.

    Two functions make up one signature; ``at`` is the word where the first
    one's smallest shingle begins.
    """
    for own, data in _blocks(ids, texts):
        words, begins = word_hashes(data)
        shingles = _runs(words, SHINGLE)
        doc = np.repeat(np.arange(len(own)), np.diff(begins))[:len(shingles)]
        across = np.arange(len(shingles)) + SHINGLE > begins[doc + 1]
        windows = []
        for factor in FACTORS:
            ranks = np.maximum((shingles * factor) >> np.uint64(32), np.uint64(1)).astype(np.uint32)
            ranks[across] = 0
            lo, centre, _ = compact_windows(ranks)
            # the first stretch of the least length that has this centre
            first = np.maximum(lo, centre - SPAN + 1)
            order = first.argsort(kind="stable")
            windows.append((first[order], centre[order]))
        for functions in PAIRS:
            starts = np.sort(np.concatenate([windows[f][0] for f in functions]), kind="stable")
            starts = starts[np.diff(starts, prepend=-1) > 0]
            key = np.full(len(starts), functions[0] + 1, np.uint64)
            for f in functions:
                first, centre = windows[f]
                smallest = centre[first.searchsorted(starts, side="right") - 1]
                key = key * BASE + shingles[smallest]
                at = smallest if f == functions[0] else at
            yield pd.DataFrame({"key": _mixed(key).view(np.int64), "doc_id": np.array(own, np.int64)[doc[at]], "at": at - begins[doc[at]]})


def _by_pair(links: DataFrame) -> DataFrame:
    """Links (source_id, source_at, doc_id, at) as places by pair of documents."""
    return (links.groupBy("source_id", "doc_id", (F.col("at") - F.col("source_at")).alias("shift"), F.floor(F.col("at") / PART).alias("part"))
            .agg(F.min("at").alias("at"))
            .groupBy("source_id", "doc_id").agg(F.collect_list(F.struct("at", "shift")).alias("places"))
            .select("source_id", "doc_id", F.col("places.at").alias("places"), F.col("places.shift").alias("shifts")))


def _linked(signatures: DataFrame) -> DataFrame:
    """Link every signature to the first document that has it, as places by pair of documents.

    Only the first place of a group is aggregated and joined back, so a passage
    in very many documents gives as many links and not their square.  Both sides
    read the same shuffled signatures, which are made and moved once.
    """
    signatures = signatures.where("key is not null and doc_id is not null").repartition("key")
    first = (signatures.groupBy("key").agg(F.min("doc_id").alias("source_id"), F.min_by("at", "doc_id").alias("source_at"), F.max("doc_id").alias("last"))
             .where("source_id < last").drop("last"))
    return _by_pair(signatures.join(first.hint("shuffle_hash"), "key").where("doc_id <> source_id"))


def close_stretches(same: np.ndarray, source: np.ndarray | None = None, cost: int = 4, least: int = 0) -> Iterator[tuple[int, int]]:
    """(start, end) of all longest stretches that hold ``cost`` equal shingles for each one that only one side has.

    Those under ``least`` shingles are left out.

    With a cost of 4 that is a similarity of 0.8 or more.  ``source`` says where
    the equal shingles lie on the other side; by default at the same places.
    Stretches may overlap, but none lies within another.  Equal shingles at an
    end do not count if more words than that were changed between them and the rest.
    """
    source = np.arange(len(same)) if source is None else source
    first, last = same.copy(), same.copy()
    goes_on = same[1:] & same[:-1] & (source[1:] - source[:-1] == 1)
    first[1:] &= ~goes_on
    last[:-1] &= ~goes_on
    lo, hi = first.nonzero()[0], last.nonzero()[0] + 1
    if not len(lo) or hi[-1] - lo[0] < least:
        return
    size = hi - lo
    own_gap, source_gap = lo[1:] - hi[:-1], np.abs(source[lo[1:]] - source[hi[:-1] - 1] - 1)
    equal, lost = size.cumsum(), np.zeros(len(size), np.int64)
    (cost * (own_gap + source_gap)).cumsum(out=lost[1:])
    best_after = np.maximum.accumulate((equal - lost)[::-1])[::-1]
    last = np.searchsorted(-best_after, lost - equal + size, side="right") - 1
    # a stretch that is too short could only cover shorter ones
    long = (hi[last] - lo >= least).nonzero()[0]
    if not len(long):
        return
    changed = np.maximum(own_gap, source_gap) - SHINGLE + 1
    covered = -1
    for i, j in zip(long.tolist(), last[long].tolist()):
        if j > i and size[i] < changed[i]:
            j = i
        while j > i and size[j] < changed[j - 1]:
            j -= 1
        if j > covered:
            covered = j
            if hi[j] - lo[i] >= least:
                yield int(lo[i]), int(hi[j])


class _Text:
    """The shingles of a text, and where each kind of them lies."""

    def __init__(self, shingles: np.ndarray):
        self.shingles = shingles

    @cached_property
    def places(self) -> tuple[np.ndarray, np.ndarray]:
        kinds, kind = np.unique(self.shingles, return_inverse=True)
        return kinds, np.sort(kind * (len(kind) + 1) + np.arange(len(kind)))


class _Pair:
    """The shingles of two texts, and where those of the one lie in the other."""

    def __init__(self, source: _Text, own: _Text):
        self.source, self.own = source.shingles, own.shingles
        self.kinds, self.places = source.places
        self.width = len(self.source) + 1
        self.kind = np.minimum(np.searchsorted(self.kinds, self.own), len(self.kinds) - 1)
        self.known = self.kinds[self.kind] == self.own

    def aligned(self, shift: int, lo: int = 0, hi: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Whether and where source has each shingle of own from ``lo`` to ``hi``, at most 50 words from where ``shift`` puts it."""
        part = slice(lo, len(self.own) if hi is None else hi)
        expected = np.arange(part.start, min(part.stop, len(self.own))) - shift
        base = self.kind[part] * self.width
        after = self.places.searchsorted(base + np.minimum(np.maximum(expected, 0), self.width - 1))
        sides = [self.places[k] - base for k in (np.maximum(after - 1, 0), np.minimum(after, len(self.places) - 1))]
        far = [np.where((p >= 0) & (p < self.width), np.abs(p - expected), self.width + len(self.own)) for p in sides]
        return self.known[part] & (np.minimum(*far) <= WORDS), np.where(far[0] < far[1], *sides)

    def close(self, same: np.ndarray, source: np.ndarray, lo: int, hi: int, covered: np.ndarray, cost: int = 4, seen: set | None = None) -> Iterator[tuple[int, int, float]]:
        """(start, end, similarity) of the passages between ``lo`` and ``hi`` that hold words not ``covered`` yet.

        Text that repeats itself is judged more strictly until it is similar enough.
        """
        seen = set() if seen is None else seen
        for start, end in close_stretches(same[lo:hi], source[lo:hi], cost, SPAN):
            start, end = lo + start, lo + end
            if (start, end, cost) in seen or covered[start:end + SHINGLE - 1].all():
                continue
            seen.add((start, end, cost))
            one, two = set(self.own[start:end].tolist()), set(self.source[source[start]:source[end - 1] + 1].tolist())
            similarity = len(one & two) / len(one | two)
            if similarity >= 0.8:
                yield start, end, similarity
            else:
                yield from self.close(same, source, start, end, covered, 2 * cost, seen)


def shared_passages(source: _Text, own: _Text, places: np.ndarray, shifts: np.ndarray) -> list[tuple[int, int, int, float]]:
    """The passages at ``places``.

    A passage is (start in own, start in source, words in own, similarity).  A
    place is a word of own, and its shift how far that is from the same word in
    source.  A passage whose words all lie in passages already found adds nothing.
    """
    a, b = source.shingles, own.shingles
    if min(len(a), len(b)) < SPAN // 2:  # rows that share an id may differ in length
        return []
    if source is own:  # equal texts share one object
        return [(0, 0, len(b) + SHINGLE - 1, 1.0)]
    pair = None
    covered, found, tried = np.zeros(len(b) + SHINGLE - 1, bool), [], set()
    counts = Counter(shifts.tolist())
    order = sorted(zip(places.tolist(), shifts.tolist()), key=lambda p: (-counts[p[1]], p[1], p[0]))
    # places outside all passages go first, so text that repeats itself is soon covered
    for (at, shift), outside in chain(zip(order, repeat(True)), zip(order, repeat(False))):
        if shift in tried or outside and covered[at:at + SHINGLE].any():
            continue
        lo, hi = max(at - SPAN, shift, 0), min(at + PART + SPAN, len(b), len(a) + shift)
        if not lo <= at < hi:
            continue
        same = b[lo:hi] == a[lo - shift:hi - shift]
        if np.count_nonzero(same) < COMMON:
            continue
        breaks = (~same).nonzero()[0]
        k = breaks.searchsorted(at - lo)
        start, end = breaks[k - 1] + 1 if k else 0, breaks[k] if k < len(breaks) else hi - lo
        if covered[lo + start:lo + end + SHINGLE - 1].all():
            continue
        pair = pair or _Pair(source, own)
        if len(b) > 4 * NEAR and next(close_stretches(*pair.aligned(shift, max(at - NEAR, 0), at + PART + NEAR), least=SPAN), None) is None:
            continue
        tried.add(shift)
        same, where = pair.aligned(shift)
        for start, end, similarity in pair.close(same, where, 0, len(b), covered):
            n = end - start + SHINGLE - 1
            covered[start:start + n] = True
            found.append((start, int(where[start]), n, similarity))
    return found


def edges(source: _Text, own: _Text, places: np.ndarray, shifts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where equal runs around ``places`` end: (middle of the run, at, direction).

    The ten words of own from ``at`` on are the nine at the end of the run and the
    first that source doesn't have there.  The direction, 1 or -1, leads out of the run.
    """
    a, b = source.shingles, own.shingles
    if source is own:
        return (np.empty(0, np.int64),) * 3
    order = np.lexsort((places, shifts))
    places, shifts = places[order].astype(np.int64), shifts[order].astype(np.int64)
    apart = np.flatnonzero((np.diff(shifts) != 0) | (np.diff(places) > PART + 2 * SPAN)) + 1
    parts = np.concatenate(([0], apart))
    lo = np.maximum(places[parts] - SPAN, 0)
    hi = np.minimum(places[np.append(apart, len(places)) - 1] + PART + SPAN, len(b))
    # all parts in a row, each behind a border
    size = np.maximum(hi - lo, 0) + 1
    borders = size.cumsum() - size
    at = np.arange(size.sum()) + np.repeat(lo - 1 - borders, size)
    there = at - np.repeat(shifts[parts], size)
    border = np.zeros(len(at) + 1, bool)
    border[borders] = border[-1] = True
    known = np.flatnonzero(~border[:-1] & (there >= 0) & (there < len(a)))
    same = np.zeros(len(at) + 1, np.int8)
    same[known] = b[at[known]] == a[there[known]]
    starts, ends = (np.diff(same).nonzero()[0] + 1).reshape(-1, 2).T
    long = ends - starts >= SHINGLE
    starts, ends = starts[long], ends[long]
    first, last = at[starts], at[ends - 1] + 1
    middle, left, right = (first + last) // 2, ~border[starts - 1], ~border[ends]
    return (np.concatenate((middle[left], middle[right])), np.concatenate((first[left] - 1, last[right] - SHINGLE)),
            np.repeat((-1, 1), (left.sum(), right.sum())))


def _ends(own: _Text, found: list[tuple[int, int, int, float]], middle: np.ndarray, at: np.ndarray, way: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, key, at, around) of the different ends; start is -1 if the run lies in a passage ``found``.

    The key stands for the ten words from ``at`` on, ``around`` for the longer
    stretches of ``AROUND``; it is 0 where the text doesn't reach that far.
    """
    b = own.shingles
    covered = np.zeros(len(b) + 1, bool)
    for start, _, n, _ in found:
        covered[start:start + n - SHINGLE + 1] = True
    middle = np.where(covered[middle], -1, middle)
    keys = b[at] * np.uint64(3) + b[at + SHINGLE]
    # a run in a passage only serves as a source, so one place for each key is enough
    kinds = keys * BASE + (np.where(middle < 0, 0, at + 1) * 2 + (way > 0)).astype(np.uint64)
    kept = np.unique(kinds, return_index=True)[1]
    middle, keys, at, way = middle[kept], keys[kept], at[kept], way[kept]
    steps = np.where(way > 0, at, at + SHINGLE)[:, None] + way[:, None] * STEPS
    there = (steps >= 0) & (steps < len(b))
    sums = np.pad((b[np.where(there, steps, 0)] * POWERS).cumsum(axis=1), ((0, 0), (1, 0)))
    lo, hi = AROUND.T
    around = _mixed(sums[:, hi] - sums[:, lo]).view(np.int64)
    return middle, keys.view(np.int64), at, np.where(there[:, lo] & there[:, hi - 1], around, 0)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The passages of each pair of texts, and the ends of what else they share; ends have no source."""
    def table(**columns) -> pd.DataFrame:
        none = [None] * len(columns["doc_id"])
        return pd.DataFrame({c: columns.get(c, none) for c in COMPARED_COLUMNS})

    for b in batches:
        rows, owners, ends, texts = [], [], [], {}
        size = (b["source_text"].str.len() + b["text"].str.len()).cumsum()
        for _, part in b.groupby(size // BLOCK_BYTES):
            kept = {text: texts.get(text) for text in (*part["source_text"], *part["text"])}
            new = [text for text, known in kept.items() if known is None]
            words, begins = word_hashes([text.lower().encode("utf-8", "surrogatepass") for text in new])
            shingles = _runs(words, SHINGLE)
            for text, lo, hi in zip(new, begins[:-1].tolist(), begins[1:].tolist()):
                kept[text] = _Text(shingles[lo:max(hi - SHINGLE + 1, lo)])
            texts = kept
            for doc_id, source_id, source, own, places, shifts in zip(*(part[c] for c in ("doc_id", "source_id", "source_text", "text", "places", "shifts"))):
                found = shared_passages(texts[source], texts[own], places, shifts)
                rows += [(doc_id, at, source_id, source_at, n, similarity) for at, source_at, n, similarity in found]
                turns = edges(texts[source], texts[own], places, shifts)
                if len(turns[0]):
                    owners.append(doc_id)
                    ends.append(_ends(texts[own], found, *turns))
        if rows:
            yield table(**dict(zip(PASSAGE_COLUMNS, zip(*rows))))
        if ends:
            start, key, at, around = (np.concatenate(x) for x in zip(*ends))
            yield table(doc_id=np.repeat(owners, [len(e[0]) for e in ends]), start=start, key=key, at=at, around=list(around))


def _signatures(documents: DataFrame) -> DataFrame:
    def made(batches):
        for b in batches:
            yield from signatures_of(b["doc_id"].tolist(), b["text"].tolist())

    return documents.mapInPandas(made, SIGNATURES)


def _compare(documents: DataFrame, links: DataFrame) -> DataFrame:
    source, own = documents.alias("source"), documents.alias("own")
    pairs = (links.withColumnRenamed("doc_id", "own_id").join(source, F.col("source_id") == F.col("source.doc_id"))
             .select("source_id", "own_id", "places", "shifts", F.col("source.text").alias("source_text"))
             .join(own, F.col("own_id") == F.col("own.doc_id")).where("source_text is not null and own.text is not null")
             .select("source_id", "own.doc_id", "places", "shifts", "source_text", "own.text"))
    return stored(pairs.mapInPandas(_compared, COMPARED), "compared-passages")


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ``ids``, stored apart, so that few links don't read or move all texts."""
    ids = stored(ids.distinct(), "linked-ids")
    return stored(documents.join(F.broadcast(ids) if ids.count() <= FEW else ids, "doc_id", "left_semi"), "linked-documents")


def _closest(alone: DataFrame, known: DataFrame) -> DataFrame:
    """Link each end to the first earlier document that has most of the words around it.

    Texts that share a passage share 25 successive words there, so an end with
    fewer than 20 in common leads to none.
    """
    def stretches(ends: DataFrame, *columns) -> DataFrame:
        return ends.select(*columns, F.posexplode("around").alias("depth", "words")).where("words <> 0")

    holders = known.join(alone.groupBy("key").agg(F.max("doc_id").alias("last")), "key").where("doc_id < last")
    first = stretches(holders, "doc_id", "at").groupBy("words").agg(F.min("doc_id").alias("source_id"), F.min_by("at", "doc_id").alias("source_at"))
    return (stretches(alone, "key", "doc_id", "at").join(first, "words").where("source_id < doc_id")
            .groupBy("key", "doc_id", "at").agg(F.max_by(F.struct("source_id", "source_at"), "depth").alias("source"))
            .select("source.*", "doc_id", "at"))


def _further_passages(documents: DataFrame, compared: DataFrame) -> Iterator[DataFrame]:
    """Look for other sources of equal runs that lie in no passage yet.

    If two documents share a passage of which their first source holds only a
    part, their runs end at the same words within that passage.  So each run is
    linked to the earlier document that has most of the words around its end; this is
    repeated until every run lies in a passage or ends like no other.  A line in
    very many documents gives one link for each of them and not their square.
    """
    passages = known = texts = None
    while True:
        found, ends = compared.where("source_id is not null"), compared.where("key is not null").select("key", "doc_id", "start", "at", "around")
        passages = passages.union(found) if passages else found
        within = passages.select(F.col("doc_id").alias("found_id"), F.col("start").alias("lo"), (F.col("start") + F.col("n_words") - SHINGLE).alias("hi"))
        alone = ends.where("start >= 0").join(within, (F.col("doc_id") == F.col("found_id")) & F.col("start").between(F.col("lo"), F.col("hi")), "left_anti")
        if known:
            alone = alone.join(known.select("key", "doc_id"), ["key", "doc_id"], "left_anti")
        alone = stored(alone.select("key", "doc_id", "at", "around").dropDuplicates(["key", "doc_id", "at"]), "unexplained-ends")
        known = known.union(ends) if known else ends
        links = stored(_by_pair(_closest(alone, known)), "passage-links")
        if links.isEmpty():
            return
        # only texts with such runs are compared from here on
        texts = texts or _texts_of(documents, known.select("doc_id"))
        compared = _compare(_texts_of(texts, links.select(F.explode(F.array("source_id", "doc_id")).alias("doc_id"))), links)
        yield compared.where("source_id is not null")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more of ``documents`` (doc_id, text) that an earlier document holds too.

    One row per passage, place and source: where it starts in the document and in
    the source, in words from 0, its length in the document, and the Jaccard
    similarity of its five-word shingles, 0.8 at least.  Passages may overlap.
    Words are compared in lower case.  Words may be changed, inserted or left
    out.  Rows without an id, null texts and texts under 50 words give no rows;
    rows that share an id are not compared with each other.

    Stretches that agree in two functions are compared with the first document
    that has them.  Where that shares only a part, such as a common line, they are
    compared with the earlier document that shares most beyond it, until a passage is found.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    compared = _compare(documents, stored(_linked(_signatures(documents)), "passage-links"))
    return reduce(DataFrame.union, _further_passages(documents, compared), compared.where("source_id is not null")).select(*PASSAGE_COLUMNS).distinct()


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All passages of 50 words or more that documents share."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
