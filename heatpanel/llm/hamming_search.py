"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments of 16 bits, and a block of codes is indexed by each
segment's value.  A search looks up the values within radius 0 of the query's
segments, then within radius 1, and so on.  After radius r in j of m segments
every code nearer than m * r + j bits has been met, so the search ends as soon as
the k-th verified distance is below that.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, stored

SEGMENT = 16
ROWS_PER_BLOCK = 1 << 14
MOST_TASKS = 10_000
QUERIES_PER_BLOCK = 1 << 12
FOUND = "query_id bigint, neighbour_id bigint, distance int"


def sign_codes(vectors: pd.Series) -> pd.Series:
    """One bit per dimension, set where the value is positive, padded to whole segments."""

    def code(v):
        bits = np.packbits(np.nan_to_num(np.asarray(v, float)) > 0)
        return bits.tobytes() + b"\0" * (-len(bits) % (SEGMENT // 8))

    return vectors.map(lambda v: None if v is None else code(v))


def sign_code(vector: str | Column) -> Column:
    return F.pandas_udf("binary")(lambda v: sign_codes(v))(vector)


@lru_cache(maxsize=None)
def _flips(radius: int) -> np.ndarray:
    """All segment values with exactly ``radius`` bits set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), radius)], np.int64)


def search_block(ids: np.ndarray, codes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of ``codes`` for each query; codes are rows of 16-bit segments.

    Ties are settled by the smaller id.  Of equal codes only the k smallest ids
    can be among the nearest, so further copies are set aside first.
    """
    order = np.lexsort((ids, *codes.T))
    ids, codes = ids[order], codes[order]
    new = np.r_[True, (codes[1:] != codes[:-1]).any(1)]
    first = np.flatnonzero(new)
    kept = np.arange(len(ids)) - first[np.cumsum(new) - 1] < k
    ids, codes = ids[kept], codes[kept]
    m = codes.shape[1]
    members = [np.argsort(codes[:, s], kind="stable") for s in range(m)]
    starts = [np.searchsorted(codes[members[s], s], np.arange((1 << SEGMENT) + 1)) for s in range(m)]
    best = pd.DataFrame({"q": [], "row": [], "distance": []}, dtype="int64")
    open_ = np.arange(len(queries))
    want = min(k, len(ids))
    done = []
    for radius in range(SEGMENT + 1):
        for s in range(m):
            probes = (queries[open_, s].astype(np.int64)[:, None] ^ _flips(radius)[None, :])
            low, high = starts[s][probes], starts[s][probes + 1]
            n = (high - low).ravel()
            at = np.repeat(low.ravel() - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            q = np.repeat(np.repeat(open_, probes.shape[1]), n)
            row = members[s][at]
            distance = np.bitwise_count(codes[row] ^ queries[q]).sum(1, dtype=np.int64)
            best = pd.concat([best, pd.DataFrame({"q": q, "row": row, "distance": distance})]).drop_duplicates(["q", "row"])
            best["id"] = ids[best["row"]]
            best = best.sort_values(["q", "distance", "id"]).groupby("q").head(k)
            covered = m * radius + s + 1
            sizes = best.groupby("q")["distance"].agg(["size", "max"])
            ready = sizes.index[(sizes["size"] >= want) & (sizes["max"] < covered)].to_numpy()
            if len(ready):
                over = best["q"].isin(ready)
                done.append(best[over])
                best, open_ = best[~over], np.setdiff1d(open_, ready)
            if not len(open_):
                found = pd.concat(done)
                return pd.DataFrame({"query_id": query_ids[found["q"]], "neighbour_id": ids[found["row"]],
                                     "distance": found["distance"].astype("int32")})
    raise AssertionError("every code lies within the largest radius")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, neighbour_id, distance, rank) of the ``k`` nearest rows for each query.

    Both tables hold (id, code) with codes of one length.  Queries meet the rows
    block by block: each pair of blocks is searched on its own, and the k best of
    all blocks are kept.  A query that is also a row finds itself.  Rows without
    an id or a code take no part; repeated ids count once per distinct code.
    With fewer than k rows all are returned.
    """
    def sized(df, per_block):
        df = df.where("id is not null and code is not null").select("id", "code").distinct()
        return df, max(1, -(-df.count() // per_block))

    rows, row_blocks = sized(rows, ROWS_PER_BLOCK)
    queries, query_blocks = sized(queries, QUERIES_PER_BLOCK)

    # a stated number of tasks keeps Spark from merging pairs of blocks, which are small but take long
    tasks = min(row_blocks * query_blocks, MOST_TASKS)

    def dealt(df, own, own_blocks, other, other_blocks):
        own_block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own)
        pairs = df.select("id", "code", own_block, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_blocks - 1))).alias(other))
        return pairs.repartition(tasks, "row_block", "query_block")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []}).astype("int64")
        codes, wanted = (np.frombuffer(b"".join(x["code"]), "<u2").reshape(len(x), -1) for x in (left, right))
        return search_block(left["id"].to_numpy(), codes, right["id"].to_numpy(), wanted, k)

    found = (dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")
             .cogroup(dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("row_block", "query_block"))
             .applyInPandas(search, FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, base_dir: str, k: int = 10, query_every: int = 20) -> DataFrame:
    """The ``k`` nearest sign codes among all embeddings, for every id divisible by ``query_every``."""
    codes = stored(read_table(spark, base_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code")), "sign-codes")
    return nearest_codes(codes, codes.where(F.col("id") % query_every == 0), k)
