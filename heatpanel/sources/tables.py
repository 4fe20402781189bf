"""Explicit schemas of the raw input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatpanel.sinks import read_or_empty

# Raw feed tables. Reading with these schemas avoids inference and keeps the
# scan's ReadSchema down to the columns a job selects.
SCHEMAS = {
    "api_pages": "page_id bigint, market string, series_code string, fetched_at timestamp, "
                 "http_status int, page_offset int, body string",
    "series_catalog": "series_code string, column_name string, frequency string, units string, title string",
    "markets": "market_id string, market_name string, region string, currency string, profile string, "
               "listed_on date",
    "html_pages": "page_id bigint, market string, feed string, url string, fetched_at timestamp, html string",
    "workbook_files": "path string, modified_at timestamp, length bigint, content binary",
}


# Tables whose rows are expensive to decode (JSON bodies, HTML, workbook bytes).
HEAVY = ("api_pages", "html_pages", "workbook_files")
OPTIONAL = ("html_pages", "workbook_files")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its explicit schema.

    A heavy table stored as fewer splits than the cluster has cores (a small
    file with one row group) is spread round-robin, so decoding runs on every
    core; a large input already has enough splits and is read as it is.
    Side sources are optional: one that was never delivered has no rows.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    df = (read_or_empty(spark, path, SCHEMAS[name]) if name in OPTIONAL else spark.read.schema(SCHEMAS[name]).parquet(path))
    if name in HEAVY:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
