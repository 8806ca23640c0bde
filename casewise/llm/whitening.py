"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are orthogonalised without ever forming their eigenvectors
from a squared matrix: each pass multiplies the rows by the inverse of the
triangular factors found so far (a triangular solve) and adds up the Gram matrix
of the result in the tasks; its Cholesky factor is one more triangular factor.
The first factor is shifted so that it exists for any data. After three passes
the rows are orthogonal to double precision, and a singular value decomposition
of the product of the factors gives the components. The driver holds only
matrices of the vectors' dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.packed import tree_sum
from casewise.session import stored

PASSES = 3
_ROUNDING = 2.0**-53
_ROWS = 4096  # vectors in one matrix product


def _matrices(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    values = column.flatten().to_numpy().reshape(len(column), size)
    for first in range(0, len(values), _ROWS):
        yield values[first:first + _ROWS]


def _total(vectors: DataFrame, size: int, shape: tuple[int, ...], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all slices of the vectors, added up in the tasks as a tree."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for rows in _matrices(batch.column(0), size):
                out = part(rows) if out is None else out + part(rows)
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["sum"])

    kind = part(np.zeros((0, size), np.int64)).dtype
    return tree_sum(vectors.mapInArrow(add, "sum binary"), kind).reshape(shape)


class Whitening:
    """Mean, components and eigenvalues of the distinct vectors of a collection."""

    def __init__(self, count: int, sums: np.ndarray, factor: np.ndarray, components: int):
        _, singular, axes = np.linalg.svd(factor)
        self.count, self.sums = count, sums
        variance = singular**2 / count
        kept = variance[:components] > variance[0] * _ROUNDING  # directions in which the vectors don't differ have none
        self.axes, self.variance = axes[:components][kept].T, variance[:components][kept]
        self.explained = self.variance / variance.sum() if len(self.variance) else self.variance
        self.error = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.count, self.sums)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The rows' components, each with unit variance over the distinct vectors."""
        return self.centred(rows) @ self.axes / np.sqrt(self.variance)

    def deviation(self, rows: np.ndarray) -> list[int]:
        """Exact squared distance from the mean, times the squared count."""
        apart = rows * self.count - self.sums
        if float(np.abs(apart).max(initial=0))**2 * max(1, apart.shape[1]) < 2**63:
            return (apart * apart).sum(axis=1).tolist()
        return [sum(x * x for x in row) for row in apart.tolist()]


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    # Whole numbers up to the division, so that nothing is lost where all values are large.
    return (rows * count - sums).astype(float) / count


def fit(distinct: DataFrame, size: int, components: int = 16) -> Whitening | None:
    """Learn the whitening of integer vectors (column ``x``) that each occur once; None without vectors."""
    largest = F.max(F.greatest(F.array_max("x"), -F.array_min("x")))
    count, largest = distinct.agg(F.count("*"), largest).first()
    if not count:
        return None
    if count * largest >= 2**62:
        raise ValueError("entries are too large for exact sums in 64 bits")
    sums = _total(distinct, size, (size,), lambda rows: rows.sum(axis=0))
    factors: list[np.ndarray] = []
    for done in range(PASSES):
        def gram(rows: np.ndarray, factors: tuple = tuple(factors)) -> np.ndarray:
            rows = _centred(rows, count, sums).T
            for factor in factors:
                rows = np.linalg.solve(factor.T, rows)
            return rows @ rows.T

        product = _total(distinct, size, (size, size), gram)
        shift = 11 * (count * size + size * (size + 1)) * _ROUNDING * np.trace(product)
        if done:  # later factors need a shift only where the vectors don't fill all dimensions
            shift = 0.0 if np.linalg.eigvalsh(product)[0] > 0.5 else size * _ROUNDING * 100
        if not np.trace(product):
            factors.append(np.zeros((size, size)))  # one distinct vector: nothing varies
            break
        factors.append(np.linalg.cholesky(product + shift * np.eye(size)).T)
    factor = np.eye(size)
    for one in factors:
        factor = one @ factor
    found = Whitening(count, sums, factor, components)
    if len(found.variance):
        wide = len(found.variance)

        def spread(rows: np.ndarray) -> np.ndarray:
            white = found.apply(rows)
            return np.vstack([white.T @ white, white.sum(axis=0)])

        total = _total(distinct, size, (wide + 1, wide), spread) / count
        found.error = float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(wide)).max())
    return found


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project vectors on their principal components, scaled to unit variance.

    Entries count as floor(scale * c) + offset. Mean and covariance are those of
    the distinct vectors, so copies don't weigh more. Returns one row per vector
    and component: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (exact sum over dimensions of (n * x - sum)^2, a decimal),
    whitened, explained (share of the variance) and identity_error (how far the
    whitened covariance is from the identity). Vectors that are null or hold null
    or non-finite entries are left out. Vectors of different dimensions are
    whitened apart. Directions in which the vectors don't differ have no
    component; if all are equal, no rows come back. Sums that 64 bits can't hold fail the run. Repeated rows are kept; other
    columns are not read.
    """
    spark, x = vectors.sparkSession, F.col(vector_col)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < F.lit(float("inf"))))
    whole = vectors.where(x.isNotNull() & fine & (F.size(x) > 0)).select(
        F.col(id_col).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale) + offset).alias("x"))
    distinct = stored(whole.select("x").distinct(), "distinct-vectors")
    id_type = whole.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    out = spark.createDataFrame([], schema)
    for size in sorted(r[0] for r in distinct.select(F.size("x")).distinct().collect()):  # one row a dimension
        model = fit(distinct.where(F.size("x") == size), size, components)

        def project(batches: Iterator[pa.RecordBatch], model: Whitening = model, size: int = size) -> Iterator[pa.RecordBatch]:
            wide = len(model.variance)
            for batch in batches:
                at = 0
                for rows in _matrices(batch.column(1), size):
                    ids = batch.column(0).slice(at, len(rows))
                    at += len(rows)
                    many = np.repeat(np.arange(len(rows)), wide)
                    deviation = pa.array(model.deviation(rows), pa.decimal128(38, 0))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(many)), pa.array(np.tile(np.arange(1, wide + 1, dtype=np.int32), len(rows))),
                         pa.array(np.full(len(many), model.count)), deviation.take(pa.array(many)),
                         pa.array(model.apply(rows).ravel()), pa.array(np.tile(model.explained, len(rows))),
                         pa.array(np.full(len(many), model.error))],
                        ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

        out = out.union(whole.where(F.size("x") == size).mapInArrow(project, schema))
    return out


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of all ``embeddings``; a deviation beyond 64 bits is null."""
    found = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
