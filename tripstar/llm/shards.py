"""Spread documents over shards by jump consistent hashing.

A document's key alone decides where it goes, no table of shards is kept, and when a shard is appended
only the documents that belong in it move. A key starts in shard 0 and jumps to ever higher shards as
their number grows; the next jump from shard b goes to floor((b + 1) / r), with r in (0, 1] drawn by a
hash of the key and b. The shard of n is the last one below n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups per shard in which its documents are numbered side by side.
GROUPS = 512


def jump(key: Column, shards: int) -> Column:
    """The shard of `key` among `shards`, and where it goes next, as struct<shard, next>.

    `next` is the first number that is not below `shards`: with one more shard, the key moves
    exactly if `next` equals `shards`. A null key is a key like any other.
    """
    def draw(shard: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / F.lit(float(2**53))
        return F.floor((shard + 1) / r).cast("long")

    def step(at: Column, _: Column) -> Column:
        moved = F.struct(at["next"].alias("shard"), draw(at["next"]).alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    zero = F.lit(0).cast("long")
    first = F.struct(zero.alias("shard"), draw(zero).alias("next"))
    # Each jump goes up by one at least, so `shards` steps always reach the end.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), first, step)


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `size` (UTF-8 bytes of the text and 1), `text_crc32`, `shard`, `slot`
    (its place in the shard, gapless from 0) and `grown_shard`, its shard if there were one more.

    A null text counts as empty. Rows with the same id go to the same shard, in slots of their own.
    Texts are read once and never shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    placed = docs.select(id_column, jump(F.col(id_column), shards).alias("_at"), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = _grouped(placed, id_column)
    keys = _grouped(docs.select(id_column, jump(F.col(id_column), shards).alias("_at")), id_column)
    before = Window.partitionBy("_shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keys.groupBy("_shard", "_group").agg(F.count("*").alias("_n"))
        .select("_shard", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    order = Window.partitionBy("_shard", "_group").orderBy(id_column, "size", "text_crc32")
    return (
        placed.withColumn("_row", F.row_number().over(order)).join(starts, ["_shard", "_group"])
        .select(
            id_column, "size", "text_crc32", F.col("_shard").cast("int").alias("shard"),
            (F.col("_before") + F.col("_row") - 1).alias("slot"),
            F.when(F.col("_at.next") == shards, F.lit(shards)).otherwise(F.col("_shard")).cast("int").alias("grown_shard"),
        )
    )


def _grouped(rows: DataFrame, id_column: str) -> DataFrame:
    group = F.pmod(F.xxhash64(F.lit("slots"), id_column), F.lit(GROUPS)).cast("int")
    return rows.withColumns({"_shard": F.col("_at.shard"), "_group": group})


def write_shards(docs: DataFrame, path: str, shards: int, id_column: str = "doc_id") -> None:
    """Write whole rows to one Parquet folder per shard, `path/shard=N`, from many tasks each.

    A column of `docs` that is itself called shard is replaced.
    """
    docs.withColumn("shard", jump(F.col(id_column), shards)["shard"].cast("int")).write.partitionBy("shard").parquet(path)
