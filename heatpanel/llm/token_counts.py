"""Token counts of documents, kept in a cache keyed by content.

The cache is a Parquet table of (content_digest, tokenizer_digest, n_tokens) that
only grows.  A run looks up the digests of its texts, encodes each missing text
once however often it occurs, and appends the new counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .tables import read_table
from .tokenization import SharedTokenizer, default_tokenizer

CACHE = "content_digest binary, tokenizer_digest string, n_tokens bigint"


def content_digest(text: str | Column = "text") -> Column:
    """SHA-256 of a text's UTF-8 bytes; a null text counts as the empty one."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def cached_counts(spark: SparkSession, cache_path: str, tokenizer_digest: str) -> DataFrame:
    """(content_digest, n_tokens) of one tokenizer; no rows where the cache does not exist yet."""
    try:
        cache = spark.read.schema(CACHE).parquet(cache_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE)
    # two runs at a time may both have added a text
    return (cache.where(F.col("tokenizer_digest") == tokenizer_digest)
            .groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens")))


def add_missing_counts(documents: DataFrame, tokenizer: SharedTokenizer, cache_path: str) -> None:
    """Encode the distinct texts of ``documents`` (doc_id, text) that the cache lacks and append them.

    For each missing digest the smallest doc_id is chosen, so texts are moved by
    that choice and not by content, and a text with very many copies is no burden.
    """
    spark = documents.sparkSession

    def count(batches):
        encoder = tokenizer.encoder()
        for b in batches:
            yield pd.DataFrame({"content_digest": b["content_digest"],
                                "n_tokens": [len(encoder.ids(t)) for t in b["text"]]})

    texts = documents.select("doc_id", "text", content_digest().alias("content_digest"))
    missing = (texts.groupBy("content_digest").agg(F.min("doc_id").alias("first_id"))
               .join(cached_counts(spark, cache_path, tokenizer.digest), "content_digest", "left_anti")
               .withColumnRenamed("content_digest", "missing_digest"))
    chosen = texts.join(missing, (texts["content_digest"] == missing["missing_digest"])
                        & texts["doc_id"].eqNullSafe(missing["first_id"]), "left_semi")
    (chosen.select("content_digest", "text").mapInPandas(count, "content_digest binary, n_tokens bigint")
     .dropDuplicates(["content_digest"])
     .select("content_digest", F.lit(tokenizer.digest).alias("tokenizer_digest"), "n_tokens")
     .write.mode("append").parquet(cache_path))


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``documents``, from the completed cache.

    Null texts count as empty, with no bytes and no tokens; repeated rows and
    rows without an id are counted like any other.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    add_missing_counts(documents, tokenizer, cache_path)
    sizes = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                             content_digest().alias("content_digest"))
    return (sizes.join(cached_counts(spark, cache_path, tokenizer.digest), "content_digest")
            .select("doc_id", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None,
                          cache_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Give ``cache_path`` to keep counts between runs; without it the cache is new.
    """
    counts = count_tokens(read_table(spark, base_dir, "documents"), tokenizer_path or default_tokenizer(),
                          cache_path or scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
