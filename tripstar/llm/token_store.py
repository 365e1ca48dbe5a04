"""Token ids stored as ORC tables, in document order.

ORC keeps integers run-length encoded in stripes, with row indexes and a Bloom filter on the document
id, so tasks read stripes side by side and a lookup of a few documents skips the others. Each file
holds one range of ids in ascending order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.tokens import encoder


def write_token_table(
    docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> None:
    """Encode whole texts and write `id_column`, `n_tokens` and `ids` to a new ORC folder.

    The end id follows each document; a null or empty text holds nothing else. Rows with the same id
    are all kept, next to each other. Other columns are not read.
    """
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = encoder(tokenizer_file, end_id).encode(batch.column(1))
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(ends), pa.int64()), ids], names=schema.names)
        encoder(tokenizer_file, end_id).forget()

    # Texts are put in order before they are encoded, so that each is encoded once.
    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column, text_column)
    (
        ordered.mapInArrow(encode, schema).write
        .option("orc.compress", "ZSTD").option("orc.row.index.stride", 10_000)
        .option("orc.bloom.filter.columns", id_column).option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def token_index(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Read a token table back: per document its `start` (ids of all documents before it), `n_tokens` and
    `ids_crc32`, the checksum of its ids as little-endian unsigned 32-bit integers."""
    stored = spark.read.orc(path).withColumn("_file", F.col("_metadata.file_name"))
    schema = T.StructType([stored.schema[id_column], *T.StructType.fromDDL("n_tokens long, ids_crc32 long, _file string, _row long")])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2)
            ends, raw = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<i4", copy=False)
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(crc, pa.int64()), batch.column(3), batch.column(4)], names=schema.names)

    read = stored.select(id_column, "n_tokens", "ids", "_file", F.monotonically_increasing_id().alias("_row")).mapInArrow(check, schema)
    files = stored.groupBy("_file").agg(F.sum("n_tokens").alias("_tokens"), F.min(id_column).alias("_first"))
    before = Window.orderBy(F.col("_first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_file").orderBy(id_column, "_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        read.withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(F.broadcast(starts), "_file")  # one row per file
        .select(id_column, (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids_crc32")
    )
