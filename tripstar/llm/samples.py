"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts and labels of up to `limit` labelled documents, chosen by a hash of their id.

    Columns: `text` and `label`. Null labels and labels without a document are left out. An id that occurs more
    than once gives one row, with its highest label and first text. The chosen labels are few, so they are sent
    to the documents and only texts of the sample are shuffled.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")).dropna()
    known = known.groupBy("id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.lit("sample"), "id"), "id").limit(limit)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label")).drop("id")
