"""Reading input tables; storing shared intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import stored

__all__ = ["read_table", "stored"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
