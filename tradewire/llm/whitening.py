"""Whitened principal components of embeddings by shifted Cholesky QR.

With the centred rows ``A`` and the Cholesky factor ``R`` of their Gram matrix, the
rows of ``A R^-1`` are nearly orthogonal.  A small shift keeps the first factor
from failing, and further passes over the rows mend what it and rounding left:
each solves for the factors so far, sums a new Gram matrix and adds its factor.
The singular values of the composed ``R`` are those of ``A``, to double precision;
an eigendecomposition of ``A^T A`` would lose half of the digits.

Every pass sums one small matrix per task, and those in a second step; only sums
reach the driver.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewire.llm.staging import by_value, stage

by_value(__name__)

STEPS = 256  # an entry becomes the number of whole 1/256 in it
PASSES = 5
SUMMING_TASKS = 32
BLOCK = 8192  # rows worked on at once
SMALL = np.dtype("<i2")


class Whitening(NamedTuple):
    n: int  # different vectors learned from
    sums: np.ndarray  # their sum per dimension
    components: np.ndarray  # a unit vector per row, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the whole variance
    error: float  # largest distance of the whitened covariance from the identity


def steps_of(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in steps, and the rows they are from.  Null vectors, vectors of
    another length, and those with null or non-finite entries are left out."""
    row = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False).to_numpy(zero_copy_only=False))
    entries = vectors.take(pa.array(row)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(entries).all(1)
    limit = 2.0**63 - 1024
    return np.clip(np.floor(STEPS * entries[finite]), -limit, limit).astype(np.int64), row[finite]


def _packed(dims: int):
    """Each vector as bytes, two an entry where all entries allow it."""

    def pack(batches):
        for batch in batches:
            steps, _ = steps_of(batch.column(0), dims)
            small = (np.abs(steps) < 1 << 15).all(1)
            yield pa.record_batch({"steps": pa.array([(s.astype(SMALL) if fits else s).tobytes() for s, fits in zip(steps, small)], pa.binary())})

    return pack


def _unpacked(packed: pa.Array, dims: int) -> np.ndarray:
    found = [np.frombuffer(x, SMALL if len(x) == SMALL.itemsize * dims else np.int64) for x in packed.to_pylist()]
    return np.array(found, np.int64).reshape(-1, dims)


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """``rows`` times the inverse of each upper triangular factor, column by column."""
    for factor in factors:
        solved = np.empty(rows.shape[::-1])
        for j in range(len(factor)):
            solved[j] = (rows[:, j] - factor[:j, j] @ solved[:j]) / factor[j, j]
        rows = solved.T
    return rows


def _summed(table: DataFrame, dims: int, part, dtype) -> np.ndarray:
    """The sum of ``part(steps)``, an array, over all vectors of the table."""

    def of_task(batches):
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                found = part(_unpacked(batch.column(0).slice(at, BLOCK), dims))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def of_totals(batches):
        total = sum(np.frombuffer(x.as_buffer(), dtype) for batch in batches for x in batch.column(0))
        if not np.isscalar(total):
            yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    totals = table.mapInArrow(of_task, "total binary").repartition(SUMMING_TASKS).mapInArrow(of_totals, "total binary")
    return sum((np.frombuffer(r["total"], dtype) for r in totals.collect()), np.zeros(1, dtype))


def fit_whitening(spark: SparkSession, embeddings: DataFrame, components: int = 4, column: str = "embedding") -> Whitening | None:
    """Learn from every different vector once, however often it is repeated.

    Vectors have the length that most have; the others are left out, as are null
    ones and those with null, infinite or NaN entries.  Directions without any
    variance can't be whitened and give no component, so there may be fewer than
    asked for.  Without any vector the result is None.
    """
    vectors = embeddings.select(F.col(column).alias("vector"))
    lengths = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("dims")).count()
    dims = lengths.orderBy(F.desc("count"), "dims").first()
    if dims is None:
        return None
    dims = dims["dims"]
    table = stage(spark, vectors.mapInArrow(_packed(dims), "steps binary").distinct(), "different-vectors")
    totals = _summed(table, dims, lambda x: np.append(x.sum(0), len(x)), np.int64)
    n, sums = int(totals[-1]), totals[:-1]
    if n == 0:
        return None
    mean = sums / n

    factors, gram = [], None
    for _ in range(PASSES):

        def gram_of(steps):
            rows = _solved(steps - mean, factors)
            return (rows.T @ rows).ravel()

        gram = _summed(table, dims, gram_of, np.float64).reshape(dims, dims)
        if not gram.any() or factors and np.abs(gram - np.eye(dims)).max() < 1e-10:
            break
        shift = 11 * (n * dims + dims * (dims + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
        try:
            factor = np.linalg.cholesky(gram + (0 if factors else shift) * np.eye(dims))
        except np.linalg.LinAlgError:  # dependent dimensions
            factor = np.linalg.cholesky(gram + shift * np.eye(dims))
        factors.append(factor.T)

    # The last Gram matrix is the identity but for rounding and dependent dimensions;
    # its root makes the composed factor exact for both.
    values, vectors = np.linalg.eigh(gram)
    composed = (vectors * np.sqrt(np.maximum(values, 0))).T
    for factor in reversed(factors):
        composed = composed @ factor
    _, singular, directions = np.linalg.svd(composed)
    variances = singular**2 / n
    kept = int((singular[:components] > singular[0] * dims * 1e-13).sum())
    directions = directions[:kept] * np.sign(directions[np.arange(kept), np.abs(directions[:kept]).argmax(1)])[:, None]
    fit = Whitening(n, sums, directions, variances[:kept], variances[:kept] / variances.sum() if kept else variances[:0], 0.0)
    if not kept:
        return fit

    def whitened_gram(steps):
        rows = _whitened(steps, fit)
        return np.append((rows.T @ rows).ravel(), rows.sum(0))

    found = _summed(table, dims, whitened_gram, np.float64) / n
    off = found[: kept * kept].reshape(kept, kept) - np.outer(found[kept * kept :], found[kept * kept :]) - np.eye(kept)
    return fit._replace(error=float(np.abs(off).max()))


def _whitened(steps: np.ndarray, fit: Whitening) -> np.ndarray:
    return (steps - fit.sums / fit.n) @ fit.components.T / np.sqrt(fit.variances)


def with_whitened(embeddings: DataFrame, fit: Whitening | None, column: str = "embedding") -> DataFrame:
    """``embeddings`` with the columns ``whitened``, one entry per component, and
    ``deviation``: the squared distance from the mean in steps, times the square of
    the number of vectors learned from, which makes it a whole number (modulo 2**64).

    Both are null for vectors that :func:`fit_whitening` leaves out.  Repeated rows
    all stay; own columns with those two names give way.
    """
    found = T.StructType().add("deviation", T.LongType()).add("whitened", T.ArrayType(T.DoubleType()))

    @F.arrow_udf(found)
    def whiten(vectors: pa.Array) -> pa.Array:
        steps, row = steps_of(vectors, len(fit.sums))
        deviation = np.square(fit.n * steps - fit.sums).sum(1)
        values = _whitened(steps, fit)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1) * len(fit.components), pa.int32()), pa.array(values.ravel()))
        at = np.full(len(vectors), -1)
        at[row] = np.arange(len(row))
        rows = pa.array(at, mask=at < 0)
        return pa.StructArray.from_arrays([pa.array(deviation).take(rows), lists.take(rows)], ["deviation", "whitened"])

    value = F.lit(None).cast(found) if fit is None else whiten(F.col(column))
    rows = embeddings.drop("deviation", "whitened").withColumn("_whitened", value)
    return rows.select("*", "_whitened.*").drop("_whitened")
