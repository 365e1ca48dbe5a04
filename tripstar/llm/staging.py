"""Intermediate tables of a job, kept in the shared checkpoint folder, and names for columns added on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstar.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the session's checkpoint folder and read it back.

    Later steps then start from the stored rows instead of computing them again, and a lost
    executor costs no more than the tasks it ran.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores in front if `df` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
