"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger integers are out of range: their products would not fit 64 bits in vectors of a few hundred components.
LARGEST = 2**27


def integer_vectors(vectors: DataFrame, scale: int, vector_column: str, *others: Column) -> DataFrame:
    """The columns `others` and `v`, floor(scale * x) of each component.

    Vectors that are null or empty, or that hold a null, non-finite or out-of-range component, are left out.
    """
    x = F.transform(vector_column, lambda c: c.cast("double") * scale)
    sound = F.forall(x, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)) & ~F.isnan(c))
    kept = vectors.filter(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & sound)
    return kept.select(*others, F.transform(x, lambda c: F.floor(c).cast("long")).alias("v"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of `a` with all of `b`, exact; in floating point where that is exact too."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T
