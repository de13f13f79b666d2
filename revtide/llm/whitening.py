"""Whitening of embeddings by the principal components of the distinct ones.

The scatter of the centred vectors is summed in tasks; what follows works on
that one small matrix.  Its Cholesky factor is taken with pivoting, which also
reveals the rank, and one-sided Jacobi rotations make the columns of the
triangular factor orthogonal.  Their squared norms are then the eigenvalues
and the normalised columns the components, without the loss of precision that
squaring the factor again would bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtide.llm.common import read
from revtide.llm.vectors import finite_vectors, matrix
from revtide.sources.tables import materialize

STEPS, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Share of the whole variance below which a remaining pivot is rounding.
PIVOT_ROUNDING = 1e-13
JACOBI_ROUNDING = 1e-15


class Whitening(NamedTuple):
    """What the fit list gives: its number of vectors, their exact sums, and the components (one a row)."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; the subtraction is exact as long as ``n * x`` fits into 64 bits."""
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == scatter``: lower triangular once its rows are sorted by pivot, one column a rank."""
    left, d = scatter.copy(), len(scatter)
    floor, columns = PIVOT_ROUNDING * np.trace(scatter), []
    for _ in range(d):
        k = int(np.argmax(np.diagonal(left)))
        if left[k, k] <= floor:
            break
        column = left[:, k] / np.sqrt(left[k, k])
        left -= np.outer(column, column)
        left[k, :] = left[:, k] = 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, d).T


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (one a row) of ``factor @ factor.T``."""
    rows = factor.T.copy()  # each is a column of the factor
    turned = True
    while turned:
        turned = False
        for i in range(len(rows) - 1):
            for j in range(i + 1, len(rows)):
                a, b = rows[i], rows[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= JACOBI_ROUNDING * len(rows) * np.sqrt(aa * bb):
                    continue
                turned = True
                slope = (bb - aa) / (2 * ab)
                t = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                c = 1 / np.hypot(1.0, t)
                rows[i], rows[j] = c * (a - t * b), c * (b + t * a)
    values = (rows**2).sum(axis=1)
    order = np.argsort(-values, kind="stable")
    return values[order], rows[order] / np.sqrt(values[order])[:, None]


def _summed(vectors: DataFrame, of) -> np.ndarray | None:
    """The sum over tasks of the square or flat array that ``of`` gives for a matrix of vectors.

    Each task sends one array, whatever the number of its vectors, and Spark adds them place by place.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = of(matrix(batch["x"]))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    kind = "long" if of is _sums else "double"
    parts = vectors.select("x").mapInArrow(partial, f"place long, part {kind}")
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").toPandas()
    return found["total"].to_numpy() if len(found) else None


def _sums(x: np.ndarray) -> np.ndarray:
    return x.sum(axis=0)


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Components of the rows of ``vectors`` (``x``, whole numbers, all of one length), at most ``most``.

    Directions without variance give no component; None if there are no rows.
    """
    n, sums = vectors.count(), _summed(vectors, _sums)
    if sums is None:
        return None
    d = len(sums)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (n * x - sums) / n
        return centred.T @ centred

    covariance = _summed(vectors, scatter).reshape(d, d) / n
    values, components = one_sided_jacobi(pivoted_cholesky(covariance))
    return Whitening(n, sums, components[:most], values[:most], values[:most] / np.trace(covariance))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the covariance of the whitened ``vectors``, less the identity."""

    def scatter(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return white.T @ white

    k = len(model.eigenvalues)
    return float(np.abs(_summed(vectors, scatter).reshape(k, k) / model.n - np.eye(k)).max()) if k else 0.0


def exact_deviation(model: Whitening, x: np.ndarray) -> list[int | None]:
    """Sum over dimensions of ``(n * x - sums) ** 2``; None where it needs more than 64 bits."""
    parts = model.n * x - model.sums
    if np.square(parts.astype(np.float64)).sum(axis=1).max(initial=0) < 2.0**62:
        return np.square(parts).sum(axis=1).tolist()
    exact = (sum(int(v) ** 2 for v in row) for row in parts)
    return [v if v < 1 << 63 else None for v in exact]


WHITE = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(spark: SparkSession, embeddings: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Each entry ``c`` counts
    as the whole number ``floor(64 * c) + 1000000``; the model is fitted on
    each distinct vector once, so copies don't weigh.  Rows whose vector is
    null, empty, or holds null or non-finite entries are left out, as are
    vectors of another than the most frequent length (the longest of equally
    frequent ones).  Repeated rows each give theirs; other columns are
    ignored.  Without variance there is no component and so no row.
    """
    rows = finite_vectors(embeddings.select("vec_id", "embedding"), lambda c: F.floor(F.lit(STEPS) * c) + F.lit(SHIFT))
    rows = materialize(spark, rows, "whole-vectors")
    distinct = materialize(spark, rows.select("size", "x").distinct(), "distinct-vectors")
    common = distinct.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    schema = f"vec_id long, {WHITE}"
    if common is None:
        return spark.createDataFrame([], schema)
    rows, distinct = (t.where(F.col("size") == common["size"]) for t in (rows, distinct))
    model = fit_whitening(distinct, most)
    error, k = identity_error(distinct, model), len(model.eigenvalues)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = matrix(batch["x"])
            every = np.repeat(np.arange(len(x)), k)
            columns = [
                batch["vec_id"].take(pa.array(every)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.repeat(pa.scalar(model.n, pa.int64()), len(every)),
                pa.array(exact_deviation(model, x), pa.int64()).take(pa.array(every)),
                pa.array(model.apply(x).ravel()),
                pa.array(np.tile(model.explained, len(x))),
                pa.repeat(pa.scalar(error), len(every)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return rows.select("vec_id", "x").mapInArrow(whitened, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector of ``embeddings`` on the first 16 components, scaled to unit variance."""
    return whiten(spark, read(spark, base_dir, "embeddings"))
