"""Whitening of vectors: uncorrelated components of variance one, by shifted Cholesky QR.

Principal components from a covariance matrix lose half of all digits where variances differ much. Here the
centred rows A are orthogonalised instead. Each pass over the table sums the Gram matrix of A R^-1, with R the
product of the factors found so far; its Cholesky factor, taken with a small shift so that it always exists,
refines R. The passes end when the components, from the singular value decomposition of R, are uncorrelated over
all rows. A row meets each factor in a triangular solve inside its task; only Gram matrices leave the tasks.

Vectors hold whole numbers (see `fixed_point`), so sums and centring are exact whatever the tasks.

Defined cases: a vector that is null, empty, or holds a null, NaN or infinite entry is left out, and so is one
whose length is not the most common one (the larger of equally common ones counts). Directions without variance
give no component; vectors that are all equal, or a single one, have none. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 4096  # rows turned into a matrix at a time


def fixed_point(vector: Column, scale: int = 1 << 20, offset: int = 0) -> Column:
    """The vector's entries times `scale`, rounded down, plus `offset`; null for an unusable vector."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when((F.size(vector) > 0) & finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset)))


@dataclass(frozen=True)
class Whitening:
    """What `fit` learned: `directions` maps a centred row to its whitened components."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            rows = batch.slice(at, _BLOCK)
            yield rows, rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """rows times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows, order="F")
    for j in range(factor.shape[0]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _summed(vectors: DataFrame, width: int, height: int, dtype: type, term) -> np.ndarray:
    """The sum over all vectors of `term(matrix)`, a height x width matrix: added up in each task, then by entry."""
    kind = "long" if dtype is np.int64 else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width), dtype)
        for _, matrix in _matrices(batches, width):
            total += term(matrix)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(height)), pa.array(list(total))], ["i", "row"])

    parts = vectors.select("vector").mapInArrow(partial, f"i long, row array<{kind}>")
    entries = parts.select("i", F.posexplode("row").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))
    total = np.zeros((height, width), dtype)
    for i, j, value in entries.collect():  # at most height x width numbers
        total[i, j] = value
    return total


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int, int]:
    """The vectors of the most common length, that length and their number."""
    named = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
    filled = named.where((F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull()))
    common = filled.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = common or (0, 0)
    return filled.where(F.size("vector") == width), width, n


def fit(vectors: DataFrame, vector_column: str = "vector", components: int = 32, tolerance: float = 1e-11,
        passes: int = 12) -> Whitening:
    """Learn the components of largest variance, at most `components`, from all usable vectors."""
    rows, width, n = _usable(vectors, vector_column, vector_column)
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), [], 0.0)
    sums = _summed(rows, width, 1, np.int64, lambda m: m.sum(axis=0, keepdims=True))[0]
    factors: list[np.ndarray] = []

    def gram(matrix: np.ndarray) -> np.ndarray:
        solved = (n * matrix - sums) / n
        for factor in factors:
            solved = _solve(solved, factor)
        return solved.T @ solved

    product, total = np.eye(width), None
    while True:
        found = _summed(rows, width, width, np.float64, gram)
        if total is None:
            total = np.trace(found)
            if total == 0:
                return Whitening(n, sums, np.zeros((width, 0)), [], 0.0)
        else:
            left, spread, right = np.linalg.svd(product)
            kept = min(components, int((spread > spread[0] * width * 1e-15).sum()))
            correlations = left[:, :kept].T @ found @ left[:, :kept]
            error = float(np.abs(correlations - np.eye(kept)).max())
            if error <= tolerance or len(factors) == passes:
                directions = right[:kept].T / spread[:kept] * np.sqrt(n)
                return Whitening(n, sums, directions, (spread[:kept] ** 2 / total).tolist(), error)
        shift = np.linalg.norm(found, 2) * width * 1e-15
        factors.append(np.linalg.cholesky(found + shift * np.eye(width)).T)
        product = factors[-1] @ product


def whiten(vectors: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Per usable vector its id, `deviation` and `whitened`, the array of its components.

    The deviation is the squared distance of n times the vector from the sum of all n vectors, a whole number;
    it is null where it needs more than 64 bits."""
    width, kept = fitted.directions.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, width):
            centred = fitted.n * matrix - fitted.sums
            if float(np.abs(centred).max()) ** 2 * width < 2 ** 62:
                deviation = (centred ** 2).sum(axis=1).tolist()
            else:
                exact = (centred.astype(object) ** 2).sum(axis=1)
                deviation = [d if d < 2 ** 63 else None for d in exact]
            whitened = (centred / fitted.n) @ fitted.directions
            places = pa.array(np.arange(len(whitened) + 1, dtype=np.int32) * kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(places, pa.array(whitened.ravel()))],
                ["id", "deviation", "whitened"])

    named = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
    usable = named.where((F.size("vector") == width) & (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull()))
    kind = named.schema["id"].dataType.simpleString()
    return usable.mapInArrow(project, f"id {kind}, deviation long, whitened array<double>").withColumnRenamed("id", id_column)
