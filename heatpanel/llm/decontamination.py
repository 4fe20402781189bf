"""Benchmark items that occur in documents, exactly or with a few edits.

An item with an error budget of e edits is split into e + 1 pieces.  Wherever a
document holds the item within that budget, at least one piece is untouched, so
an automaton over all pieces finds every candidate place.  Each place is then
verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored

CHARS_PER_EDIT = 25
BLOCK_CHARS = 1 << 24
LEAKS = "doc_id bigint, item_id bigint, edits int"


def plain(text: str | None) -> str:
    """Lower case with single spaces, so that layout and capitals don't count as edits."""
    return " ".join((text or "").lower().split())


def pieces_of(item: str) -> Iterator[tuple[int, str]]:
    """(offset, piece): one piece more than edits are allowed, of nearly equal lengths."""
    n = len(item) // CHARS_PER_EDIT + 1
    for k in range(n):
        start = k * len(item) // n
        yield start, item[start:(k + 1) * len(item) // n]


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some substring of ``text``."""
    top = 1 << (len(item) - 1)
    full = (top << 1) - 1
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        eq = where.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right & top) - bool(left & top)
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        best = min(best, score)
    return best


def leaked_items(text: str, items: list[str], automaton) -> dict[int, int]:
    """Edits by index of the items that ``text`` (plain) holds within their budgets."""
    found: dict[int, int] = {}
    tried = set()
    for end, places in automaton.iter(text):
        for index, offset, size in places:
            start = end - size + 1 - offset
            if found.get(index) == 0 or (index, start) in tried:
                continue
            tried.add((index, start))
            item = items[index]
            budget = len(item) // CHARS_PER_EDIT
            if not budget:
                # the piece is the item; it must not begin or end within a word
                if not text[max(0, start - 1):start].isalnum() and not text[end + 1:end + 2].isalnum():
                    found[index] = 0
                continue
            near = text[max(0, start - budget):start + len(item) + budget]
            edits = 0 if item in near else edit_distance_within(item, near)
            if edits <= budget:
                found[index] = min(edits, found.get(index, edits))
    return found


def _automaton(items: list[str]):
    import ahocorasick

    places: dict[str, list[tuple[int, int, int]]] = {}
    for index, item in enumerate(items):
        for offset, piece in pieces_of(item):
            places.setdefault(piece, []).append((index, offset, len(piece)))
    automaton = ahocorasick.Automaton()
    for piece, at in places.items():
        automaton.add_word(piece, at)
    automaton.make_automaton()
    return automaton


def distinct_items(benchmark: DataFrame) -> DataFrame:
    """(item, item_id): every plain text of ``benchmark`` (item_id, text) once, under its smallest id."""

    def plain_texts(batches):
        for b in batches:
            yield b.assign(item=b["text"].map(plain))[["item", "item_id"]]

    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    return (items.mapInPandas(plain_texts, "item string, item_id bigint").where("item <> ''")
            .groupBy("item").agg(F.min("item_id").alias("item_id")))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, item_id, edits) wherever a document holds a benchmark item.

    One edit is allowed per 25 characters; shorter items must occur unchanged and
    as whole words.  Items with equal text, apart from capitals and white space,
    count as the one with the smallest id.  Null and empty items match nothing.
    The benchmark goes to the tasks in blocks of about ``block_chars`` characters; a
    larger benchmark means more passes over the documents, not larger broadcasts.
    """
    spark = documents.sparkSession
    items = stored(distinct_items(benchmark), "benchmark-items")
    size = items.agg(F.coalesce(F.sum(F.length("item")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_chars))
    leaks = spark.createDataFrame([], LEAKS)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        first = {r["item"]: r["item_id"] for r in own.toLocalIterator()}
        if first:
            leaks = leaks.union(_search(documents, first))
    return leaks.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _search(documents: DataFrame, first: dict[str, int]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(first)

    def search(batches):
        items, ids = list(shared.value), list(shared.value.values())
        automaton = _automaton(items)
        for b in batches:
            rows = [(doc_id, ids[i], edits) for doc_id, text in zip(b["doc_id"], b["text"])
                    for i, edits in leaked_items(plain(text), items, automaton).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])

    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(search, LEAKS)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item; rows without an id stay."""
    leaked = benchmark_leaks(documents, benchmark).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(*documents.columns)


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pairs of a document and a benchmark item that it holds."""
    return benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
