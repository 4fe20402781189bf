"""Packing documents into fixed-length training sequences.

Documents are encoded and cut into pieces that fit a sequence.  Only the number
of pieces per length goes to the driver.  There lengths are placed longest
first, each into the shortest packs that have room; packs are tracked as ranges
of sequence numbers with equal free space, so the work depends on the number of
lengths and not of documents.  The outcome is a short table of placements that
pieces join by their length and their rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, stored
from .tokenization import SharedTokenizer, default_tokenizer

END_ID = 1
PIECES = dict.fromkeys(("doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"), pa.int64())
PLACEMENTS = "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint"


def place_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Placements (length, first rank, n, first sequence, offset) of ``counts`` pieces per length.

    Pieces first rank .. first rank + n - 1 of a length lie at ``offset`` in as
    many sequences from ``first sequence`` on.
    """
    packs: list[tuple[int, int, int]] = []  # (used, first sequence, n), the shortest first
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                used, first, n = heappop(packs)
            else:
                # as many new packs as the rest of this length fills; the next rounds stack them up
                used, first, n = 0, sequences, -(-left // (capacity // length))
                sequences += n
            taken = min(n, left)
            placed.append((length, rank, taken, first, used))
            if n > taken:
                heappush(packs, (used, first + taken, n - taken))
            if used + length < capacity:
                heappush(packs, (used + length, first, taken))
            rank, left = rank + taken, left - taken
    return placed


def encoded_pieces(documents: DataFrame, tokenizer: SharedTokenizer, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document, each with its place among its task's pieces of that length."""

    def pieces(batches):
        encoder, task, places = tokenizer.encoder(), TaskContext.get().partitionId(), Counter()
        for b in batches:
            rows = []
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                ids = np.append(encoder.ids(text.as_py()), END_ID).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task, places[len(piece)]))
                    places[len(piece)] += 1
            columns = zip(*rows) if rows else [()] * len(PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, PIECES.values())], list(PIECES))

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pieces, ", ".join(f"{c} bigint" for c in PIECES))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pieces of every document of ``documents`` (doc_id, text) with their sequence and offset.

    Each document ends with the id 1, so an empty or null text is a piece of one
    id.  Rows without an id and repeated rows are packed like any other.
    """
    spark = documents.sparkSession
    pieces = stored(encoded_pieces(documents, SharedTokenizer(spark, tokenizer_path), capacity), "pieces")
    by_task = stored(pieces.groupBy("length", "task").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    placements = spark.createDataFrame(place_lengths(counts, capacity), PLACEMENTS)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(starts, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    # the placements are bounded by the number of lengths, however many documents there are
    return (ranked.join(F.broadcast(placements), "length")
            .where("rank >= first_rank and rank < first_rank + n")
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path or default_tokenizer())
