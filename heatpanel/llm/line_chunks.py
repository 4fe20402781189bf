"""Repeated runs of lines, removed wherever they occur after the first time.

A text is cut into chunks of two or more lines at places that its own lines
choose: a rolling hash covers each line and the one before it, and a chunk ends
where that hash is a local minimum.  Lines added or removed elsewhere don't move
these places, so a passage copied into another text falls into the same chunks.
Chunks are matched by hash and removed only if their bytes equal the first
occurrence.  All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rolling(hashes: Column) -> Column:
    """Cyclic polynomial hash over each line and the one before it."""

    def roll(h: Column, i: Column) -> Column:
        before = F.coalesce(F.get(hashes, i - 1), F.lit(0).cast("bigint"))
        return h.bitwiseXOR(F.shiftleft(before, 1)).bitwiseXOR(F.shiftrightunsigned(before, 63))

    return F.transform(hashes, roll)


def _chunk_ends(rolled: Column) -> Column:
    """Indexes of the last line of every chunk; minima are never adjacent, so a chunk has two lines at least."""
    n = F.size(rolled)
    inner = F.when(n >= 4, F.sequence(F.lit(1), F.greatest(n - 3, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    minima = F.filter(inner, lambda i: (F.get(rolled, i) < F.get(rolled, i - 1)) & (F.get(rolled, i) <= F.get(rolled, i + 1)))
    return F.concat(minima, F.array(n - 1))


def chunks(text: str | Column = "text") -> Column:
    """The chunks of a text, in order; joined by line breaks they are the text again."""
    lines = F.split(text, "\n")

    def cut(lines: Column, ends: Column) -> Column:
        start = lambda j: F.coalesce(F.get(ends, j - 1) + 1, F.lit(0))
        return F.transform(ends, lambda end, j: F.array_join(F.slice(lines, start(j) + 1, end - start(j) + 1), "\n"))

    return _with(lines, lambda ls: _with(F.transform(ls, lambda l: F.xxhash64(l)), lambda hs: _with(
        _rolling(hs), lambda rs: _with(_chunk_ends(rs), lambda ends: cut(ls, ends)))))


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, ...) without chunks that occurred before, and removed_chunks.

    The first occurrence is the one in the smallest doc_id, then the first in the
    text; it stays.  A text of repeated chunks only becomes empty.  Null texts and
    rows without an id are returned as they are.  Rows that share an id count as
    one document.  Single lines are never removed.
    """
    hashes = F.transform(chunks(), lambda c: F.when(F.instr(c, "\n") > 0, F.xxhash64(c)))
    met = stored(documents.where("doc_id is not null and instr(text, '\n') > 0").select("doc_id", F.posexplode(hashes))
                 .where("col is not null").select("doc_id", "pos", F.col("col").alias("hash")), "line-chunks")
    first = (met.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "pos")).alias("first"))
             .where("n > 1").select("hash", "first.*"))
    later = (met.join(first.select("hash", F.col("doc_id").alias("first_id"), F.col("pos").alias("first_pos")), "hash")
             .where("doc_id <> first_id or pos <> first_pos").select("hash", "doc_id", "pos").distinct())
    wanted = first.groupBy("doc_id").agg(F.collect_list(F.struct("pos", "hash")).alias("wanted"))
    kept = (documents.select("doc_id", "text").join(wanted, "doc_id")
            .select("wanted", chunks().alias("chunks")).select("chunks", F.explode("wanted").alias("w"))
            .select(F.col("w.hash").alias("hash"), F.get("chunks", F.col("w.pos")).alias("chunk"))
            .where(F.xxhash64("chunk") == F.col("hash")).dropDuplicates(["hash"]))
    repeats = (later.join(kept, "hash").groupBy("doc_id")
               .agg(F.map_from_entries(F.collect_list(F.struct(F.struct("pos", "hash").alias("at"), "chunk"))).alias("_repeats")))
    own = chunks()
    at = lambda c, i: F.struct(i.alias("pos"), F.xxhash64(c).alias("hash"))
    left = F.filter(own, lambda c, i: ~F.coalesce(F.try_element_at(F.col("_repeats"), at(c, i)) == c, F.lit(False)))
    removed = F.when(F.col("_repeats").isNotNull(), left)
    joined = documents.join(repeats, "doc_id", "left").withColumn("_left", removed)
    return joined.select(*[F.coalesce(F.array_join("_left", "\n"), F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`")
                           for c in documents.columns if c != "removed_chunks"],
                         F.when(F.col("_left").isNull(), 0).otherwise(F.size(own) - F.size("_left")).alias("removed_chunks"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without runs of lines that an earlier document holds."""
    return remove_repeated_chunks(read_table(spark, base_dir, "documents").select("doc_id", "text"))
