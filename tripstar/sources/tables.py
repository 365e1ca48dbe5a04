"""Reading the delivered tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of `<root>/<name>.parquet`; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
