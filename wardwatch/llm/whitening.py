"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one, so distances
between them no longer follow a few dominant directions.  The components come
from the triangular factor R of the centred vectors, X = QR, as X'X = R'R:

1. one pass adds up the Gram matrix of the rows, and a small shift on its
   diagonal makes its Cholesky factor exist even for nearly dependent columns;
2. further passes do the same for the rows times the inverse of the factor so
   far, until these are orthonormal, and the factors are multiplied together;
3. the singular value decomposition of R gives the components.

Working on R keeps twice the digits that the covariance matrix would.  A pass
reduces each task's rows to one matrix, and only sums of these reach the
driver, whose size depends on the vectors' length alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import run_dir
from wardwatch.sinks.tables import write_and_read

COMPONENTS = 16
#: Passes over the vectors at most, and how far their products may be from orthonormal ones.
PASSES = 5
ORTHONORMAL = 1e-10
#: Directions with a smaller share of the variance count as constant.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """A fitted transformation: ``(x - sums / n) @ matrix`` is the whitened vector."""

    n: int
    sums: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that are null, empty or hold a null."""
    return vectors.where("embedding IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL)")


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``part``, which maps a matrix of vectors to an array of ``kind``."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    cells = vectors.select("embedding").mapInArrow(sums, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toArrow()["value"].to_numpy()


def _triangle(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of ``gram``, shifted as little as needed."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram), np.finfo(float).tiny)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors of ``vectors`` (embedding: array<bigint>).

    Vectors must have one length and no nulls.  Repeated vectors count once,
    so copies don't pull the components towards them.  Directions in which the
    vectors don't vary have no component.  None without different vectors.
    """
    distinct = write_and_read(vectors.select("embedding").distinct(), f"{run_dir(vectors.sparkSession, 'whitening')}/distinct")
    n = distinct.count()
    if not n:
        return None
    sums = _add_up(distinct, lambda x: x.sum(axis=0), "bigint")
    centred = lambda x: (n * x - sums) / n
    size = len(sums)
    factor, total = np.eye(size), 0.0
    for _ in range(PASSES):

        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, centred(x).T)
            return rows @ rows.T

        products = _add_up(distinct, gram, "double").reshape(size, size)
        total = total or np.trace(products)
        if not total:
            return None
        done = np.abs(products - np.eye(size)).max() < ORTHONORMAL
        # A shift over the rounding error of the sums.
        shift = 0.0 if done else min(1e-8, 11 * size * (n + size + 1) * np.finfo(float).eps) * np.trace(products)
        factor = _triangle(products, shift) @ factor
        if done:
            break
    _, singular, directions = np.linalg.svd(factor)
    variance = singular**2 / n
    share = variance * n / total
    kept = np.flatnonzero(share > LEAST_SHARE)[:components]
    matrix = directions[kept].T / np.sqrt(variance[kept])

    def whitened_products(x: np.ndarray) -> np.ndarray:
        rows = np.column_stack((np.ones(len(x)), centred(x) @ matrix))
        return rows.T @ rows

    moments = _add_up(distinct, whitened_products, "double").reshape(len(kept) + 1, -1) / n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(len(kept))).max(initial=0.0))
    return Whitening(n, sums, matrix, share[kept], error)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first whitened components of each of ``vectors`` (vec_id, embedding: array<bigint>).

    Embeddings are fixed-point numbers, so that equal vectors are exactly equal
    and sums are exact.  One row for each vector and component, numbered from 1
    by falling variance, with the size ``n`` of the fitted list of distinct
    vectors, the vector's ``deviation`` (its squared distance from the mean,
    times n squared; null beyond the range of bigint), the ``whitened`` value,
    the component's share of the variance as ``explained``, and the fit's
    ``identity_error``, the largest difference between the whitened vectors'
    covariance and the identity matrix.

    Vectors that are null, empty or hold a null are left out, and so are those
    of another length than most (of the longer one, if equally many).  Repeated
    rows and null ids are kept.  Without vectors, or if all are equal, there
    are no rows.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    rows = usable(vectors.select("vec_id", "embedding"))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths:
        rows = rows.where(F.size("embedding") == lengths["length"])
    model = fit(rows, components) if lengths else None
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, matrix, explained, identity_error = model
    k = len(explained)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            apart = n * _matrix(batch.column(1)) - sums
            deviation = np.einsum("ij,ij->i", apart, apart)
            too_far = (apart.astype(float) ** 2).sum(axis=1) >= 2.0**63
            count = batch.num_rows
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(pa.array(np.repeat(np.arange(count), k))),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), count),
                "n": np.full(count * k, n),
                "deviation": pa.array(np.repeat(deviation, k), mask=np.repeat(too_far, k)),
                "whitened": (apart / n @ matrix).ravel(),
                "explained": np.tile(explained, count),
                "identity_error": np.full(count * k, identity_error),
            })

    return rows.mapInArrow(transform, schema)
