"""Exact nearest neighbours by inner product, found with score histograms.

Queries are taken in blocks, and every block is scored against all vectors. The k-th best score of each
query is located digit by digit: the first pass counts scores by their leading digit, the next ones only
those that share the digits found so far. A task reports no bin below its own k-th best, since the overall
one can't lie lower. The last pass keeps what reaches the k-th score, ties going to smaller ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.llm.staging import staged

#: Queries that are scored in one pass over the vectors, and vectors scored at once in a task.
BLOCK, ROWS = 2048, 2048

#: Bits of one histogram digit.
DIGIT = 10


def as_integers(vectors: DataFrame, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """`id` and `v`, floor(scale * x) of each component; vectors with null or non-finite ones are left out,
    and so are those whose integers' squares sum to 2^62 or more."""
    x = F.transform(vector_column, lambda c: c.cast("double"))
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    # Within this length no inner product of two vectors needs more than 64 bits.
    short = F.aggregate(x, F.lit(0.0), lambda a, c: a + (F.abs(c * scale) + 1) ** 2) < 2.0**62
    sound = F.col(vector_column).isNotNull() & F.col(id_column).isNotNull() & sound & short
    return vectors.filter(sound).select(F.col(id_column).cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """The `k` best other vectors of each query by integer inner product: `query_id`, `rank` from 1,
    the vector's id and `score`.

    A query with fewer than `k` candidates gets them all. Only vectors of the same length are compared.
    Vectors too long for exact scores take no part (see `as_integers`). Repeated candidate rows are ranked each; a
    repeated query counts once. Rows with the query's own id are no candidates.
    """
    spark = vectors.sparkSession
    ready = staged(as_integers(vectors, scale, id_column, vector_column), "vectors")
    queries = staged(as_integers(vectors.filter(is_query), scale, id_column, vector_column).dropDuplicates(["id"]), "queries")
    blocks = 1 + queries.count() // BLOCK
    widths = [r[0] for r in queries.select(F.size("v")).distinct().collect()]
    found = []
    for width in widths:
        for b in range(blocks):
            some = queries.filter((F.size("v") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == b)).orderBy("id").toArrow()
            if some.num_rows and width:
                same = ready.filter(F.size("v") == width)
                found.append(staged(_search_block(same, _ids(some), _matrix(some, width), k), "nearest"))
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    return reduce(DataFrame.union, found, empty).withColumnRenamed("id", id_column)


def _ids(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows.column(0).to_numpy()


def _matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    column = rows.column(1)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as exact integers; in floating point where every sum stays exact there."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _search_block(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    width = queries.shape[1]

    def scored(use: Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[dict]], schema: str) -> DataFrame:
        arrow = [f.name for f in T.StructType.fromDDL(schema)]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, ROWS):
                    part = batch.slice(i, ROWS)
                    own, score = _ids(part), _scores(queries, _matrix(part, width))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in use(own, score, ids[:, None] != own[None, :])], names=arrow)

        return vectors.mapInArrow(run, schema)

    size = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x).cast("double"))))).first()[0] or 0.0
    largest = size * float(np.abs(queries).max(initial=0)) * width
    digits = 1 + int(np.ceil(np.log2(largest + 2))) // DIGIT
    # Scores at or above `low` and below `low + 2 ** (DIGIT * level)` are still in question; `above` are better.
    low, above = np.full(len(ids), -(1 << min(DIGIT * digits, 62)), np.int64), np.zeros(len(ids), np.int64)
    for level in range(digits, -1, -1):
        unit = DIGIT * level
        span = None if level == digits else DIGIT * (level + 1)

        def histogram(own, score, other, low=low, unit=unit, span=span):
            rows, bins, counts = [], [], []
            for q in range(len(ids)):
                s = score[q][other[q]] - low[q]
                s = s[(s >= 0) & (s >> span == 0)] if span is not None else s
                found, n = np.unique(s >> unit, return_counts=True)
                keep = np.cumsum(n[::-1])[::-1] - n < k
                rows.append(np.full(keep.sum(), q)), bins.append(found[keep]), counts.append(n[keep])
            return np.concatenate(rows), np.concatenate(bins), np.concatenate(counts)

        bins = scored(histogram, "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("q").orderBy(F.desc("bin"))
        better = F.coalesce(F.sum("n").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        need = _counted(vectors, above)
        here = bins.withColumn("better", better).join(F.broadcast(need), "q").filter(F.col("better") < k - F.col("above"))
        at = here.groupBy("q").agg(F.min("bin").alias("bin"), F.max("better").alias("better"))
        for r in at.collect():  # one row per query of the block
            low[r["q"]] += r["bin"] << unit
            above[r["q"]] += r["better"]

    def reach(own, score, other):
        rows, vecs, kept = [], [], []
        for q in range(len(ids)):
            at = np.flatnonzero(other[q] & (score[q] >= low[q]))
            at = at[np.lexsort((own[at], -score[q][at]))][:k]  # no more of a batch can be among the best k
            rows.append(np.full(len(at), ids[q])), vecs.append(own[at]), kept.append(score[q][at])
        return np.concatenate(rows), np.concatenate(vecs), np.concatenate(kept)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = scored(reach, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _counted(df: DataFrame, above: np.ndarray) -> DataFrame:
    return df.sparkSession.createDataFrame(list(enumerate(above.tolist())), "q long, above long")
