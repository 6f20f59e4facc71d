"""Whitened embeddings: leading principal components, each with variance one.

The covariance comes from two passes over the vectors: sums first, then products of the centred
entries, so nothing cancels.  Only these totals, whose size depends on the number
of dimensions alone, reach one place.

Spectrum slicing then finds the leading eigenvalues.  For any shift, the signs in an LDL' factorisation of the
shifted covariance count the eigenvalues above it.  Halving an interval by such counts isolates
the first, second, third ... eigenvalue.  Rayleigh quotient iteration converges on it
cubically, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: Entries are rounded down to this fraction of one and moved by OFFSET, so that sums of them are exact.
STEPS, OFFSET = 1024, 100_000
#: Larger entries count as this one: their integers leave room for differences.
_BOUND = float(1 << 61)
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def count_above(v: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``v`` lie above ``shift``: the positive pivots of LDL'."""
    a = v - shift * np.eye(len(v))
    least = np.finfo(float).eps * (np.abs(v).max() + abs(shift)) + np.finfo(float).tiny
    above = 0
    for k in range(len(a)):
        best = k + int(np.argmax(np.abs(np.diagonal(a)[k:])))
        a[[k, best]] = a[[best, k]]
        a[:, [k, best]] = a[:, [best, k]]
        pivot = a[k, k] if abs(a[k, k]) > least else -least
        above += pivot > 0
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k] / pivot, a[k + 1:, k])
    return above


def _rayleigh(v: np.ndarray, start: float, found: np.ndarray, tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, orthogonal to the columns of ``found``."""
    x = np.random.default_rng(len(found.T)).standard_normal(len(v))
    value = start
    for step in range(40):
        x -= found @ (found.T @ x)
        x /= np.linalg.norm(x)
        if step > 2:  # the first steps keep the shift, so that the wanted vector leads
            value = x @ v @ x
            if np.linalg.norm(v @ x - value * x) <= tolerance:
                break
        try:
            x = np.linalg.solve(v - value * np.eye(len(v)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            x = np.linalg.solve(v - (value + tolerance) * np.eye(len(v)), x)
    x -= found @ (found.T @ x)
    x /= np.linalg.norm(x)
    return float(x @ v @ x), x


def leading_components(v: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of the covariance ``v``, falling, and their unit vectors as columns.

    Fewer than ``count`` if other directions have no variance.
    """
    top = float(np.abs(v).sum(axis=1).max()) if len(v) else 0.0
    tolerance = 1e-13 * top * max(len(v), 1)
    values, vectors = [], np.empty((len(v), 0))
    while len(values) < min(count, len(v)):
        k = len(values) + 1  # the number of the wanted eigenvalue
        low, high = 0.0, (values[-1] if values else top) + 2 * tolerance
        if count_above(v, 2 * tolerance) < k:
            break
        while True:
            while high - low > tolerance:
                middle = (low + high) / 2
                above = count_above(v, middle)
                low, high = (middle, high) if above >= k else (low, middle)
                if above == k and high - low < 0.1 * high:
                    break
            value, x = _rayleigh(v, (low + high) / 2, vectors, tolerance)
            if high - low <= tolerance or count_above(v, value - 2 * tolerance) >= k > count_above(v, value + 2 * tolerance):
                break
            middle = (low + high) / 2  # a neighbour was found instead: slice on
            low, high = (middle, high) if count_above(v, middle) >= k else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, x])
    return np.array(values), vectors


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, size)


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per vector and component, from 1: ``vec_id``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``,
    ``identity_error``.

    Takes ``vec_id`` and ``embedding``.  Rows whose vector is null or has null or non-finite entries are left out, and
    so are vectors of another length than most (of the longest among equals).  All others are fitted, ``n`` of them.
    ``deviation`` is the squared distance from the mean in ``n``-fold integer steps, null beyond the range of long.
    ``explained`` is the component's share of the variance.  ``identity_error`` is the greatest entry by which the
    covariance of the whitened vectors differs from the identity.

    Directions without variance give no component, so equal vectors, a single one or none give no rows.  Repeated rows
    stay repeated.
    """
    usable = embeddings.where(_usable(F.col("embedding")) & (F.size("embedding") > 0))
    size = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not size:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    size, n = size

    def steps(c: Column) -> Column:
        return F.floor(F.greatest(F.lit(-_BOUND), F.least(F.lit(_BOUND), c.cast("double") * STEPS))) + OFFSET

    own = usable.where(F.size("embedding") == size).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", steps).alias("x"))
    found = own.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect()
    sums = [int(s) for _, s in sorted(found)]
    near_mean = np.array([s // n for s in sums])  # whole numbers, so that products are exact
    rest = np.array([s % n / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (_matrix(batch, size) - near_mean).astype(float)
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": np.arange(size, dtype=np.int32), "products": list(total)})

    cells = (own.select("x").mapInArrow(products, "i int, products array<double>")
             .select("i", F.posexplode("products")).groupBy("i", "pos").agg(F.sum("col")).collect())
    v = np.empty((size, size))
    for i, j, total in cells:
        v[i, j] = total / n - rest[i] * rest[j]
    values, vectors = leading_components(v, components)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    project = vectors / np.sqrt(values)
    error = float(np.abs(project.T @ v @ project - np.eye(len(values))).max())
    explained = values / np.trace(v)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            centred = _matrix(batch, size) - near_mean
            whitened = (centred - rest) @ project
            far = np.array([s % n for s in sums])
            wide = ((centred.astype(float) * n - far) ** 2).sum(axis=1) >= 2.0 ** 62
            deviation = ((centred * n - far) ** 2).sum(axis=1)
            exact = [sum((int(c) * n - int(f)) ** 2 for c, f in zip(row, far)) for row in centred[wide]]
            deviation = deviation.astype(object)
            deviation[wide] = [d if d < 1 << 63 else None for d in exact]
            rows = len(centred)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)),
                pa.array(np.repeat(deviation, k), pa.int64()),
                pa.array(whitened.ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * k, error)),
            ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return own.mapInArrow(apply, WHITENED)
