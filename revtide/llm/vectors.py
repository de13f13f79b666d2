"""Vectors of whole numbers, shared by the operators on embeddings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, entry: Callable[[Column], Column], vector: str = "embedding") -> DataFrame:
    """``rows`` with ``x``, the whole number ``entry`` makes of each component (a double), and its ``size``.

    Rows whose vector is null or empty, or holds null or non-finite
    components, are left out.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    found = rows.where((F.size(values) > 0) & usable)
    return found.withColumn("x", F.transform(values, lambda c: entry(c).cast("long"))).withColumn("size", F.size("x")).drop(vector)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
