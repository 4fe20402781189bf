"""Stored API responses: validation, decoding and one row per observation.

A page body is JSON holding an ``observations`` array of ``{date, value}``
objects.  The body is parsed exactly once with ``from_json`` against an explicit
schema; a corrupt-record column tells broken JSON apart without a second parse
in the common case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatpanel.functions.scalars import ISO_DATE_PATTERN, parse_decimal, parse_iso_date

BODY_SCHEMA = T.StructType([
    T.StructField("count", T.StringType()),
    T.StructField("observations", T.ArrayType(T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])

# Reasons a page is set aside, in the order they are checked.
REJECT_REASONS = ("http_status", "bad_json", "no_observations", "bad_date", "uncatalogued")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``json_ok``, ``has_obs`` and ``usable`` to each page.

    ``json_ok`` is true for any valid JSON document.  A body that does not fit the
    schema but is still valid JSON (for example ``observations`` holding a
    string) is told apart from broken text by a second, cheap key scan that only
    runs for the rare corrupt rows.
    """
    doc = F.from_json(F.col("body"), BODY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    out = pages.withColumn("doc", doc)
    json_ok = (F.when(F.col("doc").isNull(), F.lit(False))
               .when(F.col("doc._corrupt_record").isNull(), F.lit(True))
               .otherwise(F.json_object_keys("body").isNotNull() | F.json_array_length("body").isNotNull()
                          | F.try_parse_json("body").isNotNull()))
    has_obs = F.col("doc._corrupt_record").isNull() & F.col("doc.observations").isNotNull()
    return (out.withColumn("json_ok", json_ok)
               .withColumn("has_obs", F.coalesce(has_obs, F.lit(False)))
               .withColumn("usable", (F.col("http_status") == 200) & F.col("json_ok") & F.col("has_obs")))


def explode_observations(pages: DataFrame) -> DataFrame:
    """One row per observation of each usable page, no deduplication.

    Written so the body is parsed once per page: a page is usable when its
    status is 200 and the parse yields an observations array without a corrupt
    record, which is exactly when ``posexplode_outer`` of the guarded array
    yields non-null elements.  (An inner ``explode`` would make the optimizer
    add a pre-filter that repeats the parse.)
    """
    if "doc" in pages.columns:
        arr = F.when(F.col("usable"), F.col("doc.observations"))
        src = pages
    else:
        doc = F.from_json(F.col("body"), BODY_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
        src = pages.filter(F.col("http_status") == 200).withColumn("doc", doc)
        arr = F.when(F.col("doc._corrupt_record").isNull(), F.col("doc.observations"))
    return (src.select("page_id", "market", "series_code", "fetched_at",
                       F.posexplode_outer(arr).alias("obs_index", "obs"))
            .filter(F.col("obs").isNotNull())
            .select("page_id", F.col("obs_index").cast("int").alias("obs_index"), "market", "series_code",
                    "fetched_at", parse_iso_date(F.col("obs.date")).alias("date"),
                    F.col("obs.value").alias("raw_value"), parse_decimal(F.col("obs.value")).alias("value")))


def parse_observations(pages: DataFrame) -> DataFrame:
    """Every usable page to one row per observation (all codes and dates kept)."""
    return explode_observations(pages)


def _bad_date_flag() -> Column:
    """True when any observation date of the page is not an ISO calendar date."""
    return F.exists(F.col("doc.observations"),
                    lambda o: F.coalesce(~o["date"].rlike(ISO_DATE_PATTERN)
                                         | F.try_to_date(o["date"], "yyyy-MM-dd").isNull(),
                                         F.lit(True)))


def page_checks(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each page with ``reason``: the first failing check, or NULL when it passes.

    The catalogue is a fixed list of series (nine rows), so it is broadcast.
    """
    codes = F.broadcast(catalog.select(F.col("series_code").alias("_code")).distinct())
    decoded = decode_pages(pages).join(codes, F.col("series_code") == F.col("_code"), "left")
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(~F.col("json_ok"), F.lit("bad_json"))
              .when(~F.col("has_obs"), F.lit("no_observations"))
              .when(_bad_date_flag(), F.lit("bad_date"))
              .when(F.col("_code").isNull(), F.lit("uncatalogued")))
    return decoded.withColumn("reason", reason).drop("_code")


def quarantine(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pages that cannot be used, with the first failing reason."""
    return rejected_pages(page_checks(pages, catalog))


def rejected_pages(checked: DataFrame) -> DataFrame:
    """The rejected ones of pages that :func:`page_checks` has gone through."""
    return (checked.filter(F.col("reason").isNotNull())
            .select("page_id", "market", "series_code", "fetched_at", "http_status", "reason"))
