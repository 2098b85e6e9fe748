"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The components come from a Chebyshev-filtered subspace iteration.  Every product
with the covariance matrix is one pass over the centred vectors, whose partial
sums Spark adds up; only the small block of trial components is on the driver.
A polynomial of such products damps the part of the spectrum that isn't wanted,
QR and Rayleigh-Ritz then turn the block into better trial components, until the
residuals of the wanted ones prove them exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable
from math import acosh, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webtrail.llm.textbytes import store

#: Steps that a vector entry of size 1 is divided into.
STEPS = 256

#: Bytes of vectors stored as one row of the packed table.
_PACK_BYTES = 1 << 18

SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def integer_vector(vector: str) -> Column:
    """Each entry c as floor(256 * c); null if an entry is null, not finite or too large for 64 bits."""
    usable = F.forall(vector, lambda c: c.isNotNull() & F.coalesce(F.abs(c.cast("double")) < 2.0**54, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS)))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)


def packed(vectors: DataFrame, width: int) -> DataFrame:
    """The vectors x as binary rows of many vectors each, which passes read much faster than lists."""
    rows = max(1, _PACK_BYTES // (8 * width))

    def pack(batches):
        for batch in batches:
            data = _matrix(batch.column(0), width)
            yield pa.RecordBatch.from_arrays([pa.array([data[i : i + rows].tobytes() for i in range(0, len(data), rows)], pa.binary())], ["data"])

    return vectors.select("x").mapInArrow(pack, "data binary")


def _totals(fit: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of packed vectors and their exact sum in each dimension."""

    def add(batches):
        count, sums = 0, np.zeros((2, width), np.int64)
        for batch in batches:
            for data in batch.column(0):
                x = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width)
                # Halves of 32 bits each cannot overflow.
                count, sums = count + len(x), sums + [(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(np.full(width, count)), pa.array(sums[0]), pa.array(sums[1])], ["at", "n", "high", "low"])

    sums = fit.mapInArrow(add, "at long, n long, high long, low long").groupBy("at").agg(F.sum("n"), *(F.sum(F.col(half).cast("decimal(38,0)")) for half in ("high", "low")))
    rows = sorted(sums.collect())
    return (rows[0][1], [(int(high) << 32) + int(low) for _, _, high, low in rows]) if rows else (0, [0] * width)


def covariance_product(fit: DataFrame, count: int, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Covariance matrix of the packed vectors times ``block``, by one pass over them."""
    width, columns = block.shape

    def multiply(batches):
        product = np.zeros(block.shape)
        for batch in batches:
            for data in batch.column(0):
                centred = np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width) - mean
                product += centred.T @ (centred @ block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), *(pa.array(column.copy()) for column in product.T)], ["at", *(f"c{i}" for i in range(columns))])

    parts = fit.mapInArrow(multiply, ", ".join(["at long", *(f"c{i} double" for i in range(columns))]))
    rows = parts.groupBy("at").agg(*(F.sum(f"c{i}") for i in range(columns))).collect()
    return np.array([row[1:] for row in sorted(rows)]) / count


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, guard: int = 28, tolerance: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and unit eigenvectors of a symmetric matrix without negative eigenvalues.

    ``multiply`` gives the matrix times a block.  ``guard`` further trial vectors
    widen the gap to the spectrum that is damped.  The residual of each result
    is at most ``tolerance`` times the largest eigenvalue.
    """
    size = min(width, wanted + guard)
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((width, size)))[0]
    while True:
        image = multiply(basis)
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        if residual.max() <= tolerance * max(values[0], 0) or size == width:
            return values[:wanted], basis[:, :wanted]
        # Everything from 0 to the smallest trial value is damped.  The degree is
        # limited so that the largest component can't drown the others.
        middle = max(values[-1], 1e-12 * values[0]) / 2
        growth = acosh(max(values[0] / middle - 1, 1 + 1e-9))
        before, now = basis, image / middle - basis
        for _ in range(int(min(max(log(1e10) / growth, 1), 12)) - 1):
            before, now = now, 2 * (multiply(now) / middle - now) - before
        basis = np.linalg.qr(now)[0]


def _deviations(x: np.ndarray, count: int, sums: list[int]) -> pa.Array:
    """Sum over dimensions of (n*x - S)^2 for each row, exactly; null where it passes 64 bits."""
    if count * int(np.abs(x).max(initial=0)) + max(map(abs, sums)) >= 1 << 62:
        exact = ((x.astype(object) * count - np.array(sums, object)) ** 2).sum(axis=1)
        return pa.array([int(value) if value < 1 << 63 else None for value in exact], pa.int64())
    offset = x * count - np.array(sums, np.int64)
    fits = (offset.astype(float) ** 2).sum(axis=1) < 9.2e18
    return pa.array((offset * offset).sum(axis=1), mask=~fits)


def whiten(spark: SparkSession, embeddings: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    Entries c count as x = floor(256 * c).  Vectors that are null, shorter than
    the longest one, or hold an entry that is null, not finite or of 2^54 or
    more are left out.  The fit uses each distinct vector once: ``n`` vectors
    with sums S.  ``deviation`` is the exact sum of (n*x - S)^2, or null where it
    passes 64 bits; ``whitened`` is the centred vector along the component over
    its standard deviation; ``explained`` is the component's share of the whole
    variance.  ``identity_error`` says how far the covariance of all whitened
    values is from the identity.  Without variance there are no components and
    no rows.  Repeated rows and null ids are kept.
    """
    width = embeddings.agg(F.max(F.size(vector))).first()[0]
    if not width or width < 1:
        return spark.createDataFrame([], SCHEMA)
    rows = embeddings.select(F.col("vec_id").cast("long"), integer_vector(vector).alias("x")).where(F.size("x") == width)
    fit = store(spark, packed(rows.select("x").distinct(), width), "vectors")
    count, sums = _totals(fit, width)
    if not count:
        return spark.createDataFrame([], SCHEMA)
    mean = np.array([total / count for total in sums])
    multiply = lambda block: covariance_product(fit, count, mean, block)
    values, vectors = leading_eigenpairs(multiply, width, min(components, width))
    real = values > 1e-12 * max(values[0], 0)
    if not real.any():
        return spark.createDataFrame([], SCHEMA)
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())
    explained = values / total_variance(fit, count, mean)

    def project(batches):
        for batch in batches:
            x = _matrix(batch.column(1), width)
            whitened, deviation = (x - mean) @ scaled, _deviations(x, count, sums)
            for i, share in enumerate(explained):
                same = lambda value, kind: pa.array(np.full(len(x), value), kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), same(i + 1, pa.int32()), same(count, pa.int64()), deviation, pa.array(whitened[:, i].copy()), same(share, pa.float64()), same(error, pa.float64())],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(project, SCHEMA)


def total_variance(fit: DataFrame, count: int, mean: np.ndarray) -> float:
    """Sum of the variances of all dimensions."""

    def squares(batches):
        for batch in batches:
            total = sum(float(((np.frombuffer(data.as_buffer(), np.int64).reshape(-1, len(mean)) - mean) ** 2).sum()) for data in batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    return fit.mapInArrow(squares, "total double").agg(F.sum("total")).first()[0] / count


def whiten_job(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The four leading components of the embeddings table."""
    return whiten(spark, spark.read.parquet(f"{corpus_dir}/embeddings.parquet"))
