"""Whitening of embeddings: their leading principal components, each scaled to variance one.

The components come from Chebyshev-filtered subspace iteration. A block of vectors Q
meets the covariance V only through passes over the data that compute XᵀXQ for the
centred rows X. A Chebyshev polynomial of V, built by its recurrence from such passes,
damps the part of the spectrum that isn't wanted. QR and a Rayleigh-Ritz step then give
the best eigenvectors within the block, and this repeats until their residuals certify
them. The driver holds only the block, never rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.llm.vector_search import whole_numbers
from geomatch.session import RunDir, table_path

COMPONENTS = 8
# Vectors in the block for each component: the further the first one left out lies below the last wanted, the fewer passes it takes.
BLOCK = 6
MOST_DEGREE = 20
# Largest residual of an eigenvector, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
MOST_ROUNDS = 300


class Fit(NamedTuple):
    """Principal components (as columns) with their variances, and what the data they come from add up to."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each list; all have the same length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x - sums / n; the whole part is taken off exactly before anything is rounded."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


def covariance_times(rows: DataFrame, n: int, sums: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Covariance of ``rows`` times ``block``, by one pass. Tasks send a matrix of the block's size, and Spark adds these up."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            if len(batch):
                x = centred(matrix(batch.column(0)), n, sums)
                total += x.T @ (x @ block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "part"])

    added = rows.select("x").mapInArrow(products, "place int, part double").groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    total = np.zeros(block.size)
    total[added["place"].to_numpy()] = added["total"].to_numpy()
    return total.reshape(block.shape) / n


def damped(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, limit: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: at most 1 for eigenvalues up to ``limit``, large above it."""
    half = limit / 2
    before, now = block, times(block) / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
        scale = np.abs(now).max()
        before, now = before / scale, now / scale
    return now


def fit_components(rows: DataFrame, k: int = COMPONENTS) -> Fit | None:
    """The first ``k`` principal components of ``rows``, whose column ``x`` holds whole numbers, equally many in each row.

    Components without variance are left out, so there may be fewer. None if there are no rows.
    """
    size = rows.select(F.size("x")).first()
    if size is None:
        return None
    size = size[0]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(size, np.int64)
        for batch in batches:
            n += len(batch)
            sums += matrix(batch.column(0)).sum(axis=0, dtype=np.int64) if len(batch) else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array([n] * size), pa.array(sums)], names=["i", "n", "total"])

    added = rows.select("x").mapInArrow(add_up, "i int, n long, total long").groupBy("i").agg(F.sum("n"), F.sum("total")).collect()
    n, sums = added[0][1], np.array([r[2] for r in sorted(added)])

    def add_squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float((centred(matrix(b.column(0)), n, sums) ** 2).sum()) for b in batches if len(b))
        yield pa.RecordBatch.from_arrays([pa.array([float(total)])], names=["total"])

    total_variance = rows.select("x").mapInArrow(add_squares, "total double").agg(F.sum("total")).first()[0] / n
    times = lambda block: covariance_times(rows, n, sums, block)
    block = np.linalg.qr(np.random.default_rng(5).normal(size=(size, min(size, BLOCK * k))))[0]
    k = min(k, size)
    best, stale = np.inf, 0
    for _ in range(MOST_ROUNDS):
        product = times(block)
        within = block.T @ product
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if values[0] <= 1e-12 * max(1.0, np.abs(sums / n).max()):
            k = 0
            break
        residual = np.linalg.norm(product[:, :k] - block[:, :k] * values[:k], axis=0).max() / values[0]
        stale = 0 if residual < best / 2 else stale + 1
        best = min(best, residual)
        # Rounding can keep the residual of many rows just above the tolerance.
        if residual <= TOLERANCE or stale > 2 and residual <= 1000 * TOLERANCE:
            break
        limit = max(values[-1], 1e-3 * values[0])
        # The degree whose polynomial should bring the residual down to the tolerance.
        degree = np.log(residual / TOLERANCE) / np.arccosh(max(1.01, 2 * values[k - 1] / limit - 1))
        block = np.linalg.qr(damped(times, block, limit, int(np.clip(np.ceil(degree), 2, MOST_DEGREE))))[0]
    else:
        raise RuntimeError(f"principal components did not converge: residual {best:.1e}")
    k = int((values[:k] > 1e-12 * values[0]).sum()) if k else 0
    components, variances = block[:, :k], values[:k]
    spread = components.T @ times(components) / np.sqrt(np.outer(variances, variances)) if k else np.zeros((0, 0))
    return Fit(n, sums, components, variances, total_variance, float(np.abs(spread - np.eye(k)).max(initial=0.0)))


def whiten(vectors: DataFrame, k: int = COMPONENTS, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Project every vector on the first ``k`` principal components, each scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Components c count as whole numbers floor(scale * c) + shift. Vectors that are
    null or empty, or hold null or non-finite components, take no part, nor do those of another
    length than most. Repeated rows and null ids stay. Returns for each vector and
    component: ``vec_id``, ``component`` from 1, ``n`` (vectors), ``deviation``
    (the exact sum of (n * x - sum of x)² over the dimensions; null beyond 64
    bits), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (the largest entry of the whitened covariance minus the
    identity). Components without variance have no rows.
    """
    spark, path = vectors.sparkSession, RunDir(vectors.sparkSession, "whitening").path("vectors")
    x = F.transform(whole_numbers(F.col("embedding"), scale), lambda c: c + shift)
    vectors.select("vec_id", x.alias("x")).where("size(x) > 0").write.parquet(path)
    rows = spark.read.parquet(path)
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (usual.size if usual else 0))
    fit = fit_components(rows, k)
    vec_id = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {vec_id}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        whole, rest = np.divmod(fit.sums, fit.n)
        for batch in batches:
            x = matrix(batch.column(1)) if len(batch) else np.zeros((0, len(fit.sums)), np.int64)
            whitened = centred(x, fit.n, fit.sums) @ fit.components / np.sqrt(fit.variances)
            apart = fit.n * (x - whole) - rest
            too_large = (apart.astype(float) ** 2).sum(axis=1) > 9.2e18
            deviation = (apart**2).sum(axis=1)
            times = len(x)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(times), k))), pa.array(np.tile(np.arange(1, k + 1), times), pa.int32()),
                pa.array(np.full(times * k, fit.n), pa.int64()), pa.array(np.repeat(deviation, k), pa.int64(), mask=np.repeat(too_large, k)),
                pa.array(whitened.ravel()), pa.array(np.tile(fit.variances / fit.total_variance, times)), pa.array(np.full(times * k, fit.identity_error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first eight principal components."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
