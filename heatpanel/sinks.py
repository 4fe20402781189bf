"""Table, CSV and JSON writers that overwrite per market, and their readers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DECIMALS = "0.0" + "#" * 330  # a double's digits in full, however small it is


def write_table(df: DataFrame, path: str, partition: Sequence[str] = ("market",), sort: Sequence[str] = ("date",)) -> DataFrame:
    """Write a Parquet table in folders by ``partition`` and return what was written, read back.

    A rerun replaces only the folders it writes, so markets that it does not cover
    keep their rows.  Every row carries the ``run`` that wrote it, and only this
    run's rows are returned.  Without ``partition`` the whole table is replaced.
    Rows are clustered by folder and ordered by ``sort`` inside each file.
    """
    run = uuid.uuid4().hex[:12]
    out = df.withColumn("run", F.lit(run))
    if partition:
        out = out.repartition(*partition).sortWithinPartitions(*partition, *[c for c in sort if c in df.columns])
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if partition else "static")
    (writer.partitionBy(*partition) if partition else writer).parquet(path)
    return read_or_empty(df.sparkSession, path, out.schema).where(F.col("run") == run).select(*df.columns)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType, source: str = "parquet", **options) -> DataFrame:
    """The table at ``path``, or no rows where nothing was written yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).options(**options).format(source).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_csv_per_market(df: DataFrame, path: str, columns: list[str]) -> None:
    """One headed CSV per market (folder ``market=<id>``), date ascending, NULL as an empty field.

    Numbers are written as plain decimals that read back as the same double.
    """
    out = df.select("market", *[F.call_function("format_number", F.col(c).cast("double"), F.lit(DECIMALS)).alias(c)
                                if c != "date" else F.date_format("date", "yyyy-MM-dd").alias(c) for c in columns])
    (out.repartition("market").sortWithinPartitions("market", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("header", True).option("nullValue", "")
     .option("emptyValue", "").partitionBy("market").csv(path))


def read_series_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Dated series from headed CSV files, one folder ``market=<id>`` each: (market, date, *columns).

    ``columns`` names the numeric columns after ``date``; a header that differs is
    an error.  A series that was never written reads as no rows.
    """
    schema = "date date, " + ", ".join(f"{c} double" for c in columns) + ", market string"
    options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    return read_or_empty(spark, path, schema, "csv", **options).select("market", "date", *columns)


def write_json_per_market(df: DataFrame, path: str, column: str) -> None:
    """One JSON document per market: the text of ``column`` in folder ``market=<id>``."""
    (df.select("market", F.col(column).alias("value")).repartition("market").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("market").text(path))
