"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into 32 segments of two bits, and each segment is mapped to
its number of set bits.  The Manhattan distance of two such vectors never exceeds
the Hamming distance of the fingerprints, so fingerprints within d bits lie close
in this space.  Its dimensions are dealt into d + 3 groups; at most d groups can
differ, so a close pair shares a grid cell in some choice of three groups.  Pairs
of a cell are held against the Manhattan bound and then compared exactly.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .tables import read_table, stored

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
SEED = 42
LOW_BITS = 0x5555555555555555
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over the word shingles of a text, repeats included.

    A bit is set if it is set in more than half of the shingles' XXH64 values.
    A text with fewer words than a shingle is one shingle; one without words
    (also a null text) has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        parts = zip(*(words[at + k:min(at + BLOCK, n) + k] for k in range(min(shingle_words, len(words)))))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(p), SEED) for p in parts], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``documents`` (doc_id, text)."""

    def of(batches):
        for b in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in b["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([b["doc_id"], prints], ["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(of, "doc_id bigint, fp bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def segment_counts(print_: Column) -> Column:
    """Per two-bit segment its number of set bits, written as 00, 01 or 11.

    In this notation the Manhattan distance of two count vectors is the number
    of bits in which they differ.
    """
    low, high = print_.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(print_, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def cell_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of three segment groups out of ``max_bits`` + 3."""
    groups = max_bits + 3
    masks = [sum(3 << 2 * s for s in range(32) if s * groups // 32 == g) for g in range(groups)]
    return [_signed(sum(c)) for c in combinations(masks, 3)]


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b), a < b, between distinct values of ``prints.fp`` at most ``max_bits`` bits apart."""
    cells = prints.select("fp", segment_counts(F.col("fp")).alias("counts")).select(
        "fp", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in cell_masks(max_bits)])))
    a, b = cells.alias("a"), cells.alias("b")
    near = (F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= max_bits) & \
           (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)
    return (a.join(b, (F.col("a.pos") == F.col("b.pos")) & (F.col("a.col") == F.col("b.col"))
                   & (F.col("a.fp") < F.col("b.fp")) & near)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id that links can reach.  Copies share
    a fingerprint and are compared once.  Texts without words form a group of
    their own kind, linked like any other.  Rows that share an id stay apart;
    rows without an id are grouped, but never name a group.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    first = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(first, max_bits)).withColumnRenamed("node", "fp")
    rooted = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(names, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def one_of_each_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``documents`` that name their group; rows without an id stay."""
    others = (near_duplicate_groups(documents, shingle_words, max_bits).where("doc_id <> component_id")
              .select("doc_id").distinct())
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
