"""Whitening of embeddings: uncorrelated components of unit variance, from the leading eigenvectors of the covariance.

Sums and products of all vectors are taken in Spark.  Only the covariance, as wide as one vector, reaches the
driver, where its eigenvalues are isolated by counting those above a shift.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries become whole steps of 1/64, so that sums over any number of vectors are exact.
STEPS = 64
# Vectors with an entry from here on are left out, like those with an infinite one.
LARGEST = float(1 << 43)
# A direction has a component if its variance is above this share of the largest.
LEAST_SHARE = 1e-11
_CHUNK_ENTRIES = 1 << 19


class Whitening(NamedTuple):
    """What turns a vector into its components, largest variance first."""

    n: int  # vectors fitted to
    sums: list[int]  # sum of the steps in each dimension
    directions: np.ndarray  # one unit eigenvector in each row
    variances: np.ndarray  # their eigenvalues
    total: float  # variance in all directions


def _chunks(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of vectors of one length: first row, the rows within the run that are usable, and their steps."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = max(1, _CHUNK_ENTRIES // max(1, int(size.max(initial=1))))
    cuts = np.flatnonzero(np.diff(size, prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], len(size)]):
        for at in range(start, end, rows):
            part = vectors.slice(at, min(rows, end - at))
            if not size[at]:
                yield at, np.zeros(0, np.int64), np.zeros((0, 0), np.int64)
                continue
            whole = np.flatnonzero(part.is_valid().to_numpy(zero_copy_only=False))
            entries = part.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size[at])
            usable = (np.abs(entries) < LARGEST).all(axis=1)
            yield at, whole[usable], np.floor(entries[usable] * STEPS).astype(np.int64)


def _sums(table: DataFrame, vector: str) -> tuple[int, list[int]]:
    """The number of usable vectors, and the sum of their steps in each dimension.

    Where vectors differ in length, those of the commonest length count (the longest of equally common ones).
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, steps in _chunks(batch.column(0)):
                if steps.size:
                    sums = pa.array([steps.sum(axis=0)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array([steps.shape[1]]), pa.array([len(steps)]), sums], ["size", "n", "sums"])

    parts = table.select(vector).mapInArrow(add, "size long, n long, sums array<long>").select("size", "n", F.posexplode("sums"))
    exact = F.sum(F.col("col").cast("decimal(38,0)")).cast("decimal(38,0)")
    by_size = parts.groupBy("size", "pos").agg(F.sum("n").alias("n"), exact.alias("total")).groupBy("size").agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("totals")
    )
    best = by_size.orderBy(F.desc("n"), F.desc("size")).first()
    return (best.n, [int(t.total) for t in best.totals]) if best else (0, [])


def _products(table: DataFrame, vector: str, size: int, values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Over all vectors, the sum of the products of each pair of ``values``; a first value of 1 is added."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            for _, _, steps in _chunks(batch.column(0)):
                if len(steps) and steps.shape[1] == size:
                    v = np.column_stack([np.ones(len(steps)), values(steps)])
                    total += v.T @ v
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["products"])

    parts = table.select(vector).mapInArrow(multiply, "products array<double>").select(F.posexplode("products"))
    out = np.zeros((width + 1) ** 2)
    for r in parts.groupBy("pos").agg(F.sum("col").alias("total")).collect():
        out[r.pos] = r.total
    return out.reshape(width + 1, width + 1)


def _covariance(products: np.ndarray) -> np.ndarray:
    n, sums = products[0, 0], products[0, 1:]
    return (products[1:, 1:] - np.outer(sums, sums) / n) / n


def tridiagonal(a: np.ndarray) -> tuple[list[float], list[float]]:
    """The diagonal and the squared entries beside it of a tridiagonal matrix with the eigenvalues of ``a`` (by Householder's reflections)."""
    a = a.copy()
    beside = []
    for k in range(len(a) - 1):
        v = a[k + 1 :, k].copy()
        length = float(np.linalg.norm(v))
        beside.append(length**2)
        v[0] += np.copysign(length, v[0])
        if not length or not v[1:].any():
            continue
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        side = rest @ v
        side -= (v @ side) * v
        rest -= 2 * (np.outer(v, side) + np.outer(side, v))
    return a.diagonal().tolist(), beside


def eigenvalues_above(diagonal: list[float], beside: list[float], shift: float) -> int:
    """How many eigenvalues exceed ``shift``.

    The tridiagonal matrix less the shift is factored as L D L^T; it has as many positive eigenvalues as D has positive entries.
    """
    above, d = 0, 1.0
    for entry, square in zip(diagonal, [0.0, *beside]):
        d = entry - shift - square / d or -1e-300
        above += d > 0
    return above


def _refine(a: np.ndarray, low: float, high: float, found: np.ndarray, start: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvector at right angles to those ``found``, by Rayleigh quotient iteration from within (low, high)."""
    value, v = (low + high) / 2, start
    best = np.inf
    for step in range(60):
        shifted = a - value * np.eye(len(a))
        try:
            v = np.linalg.solve(shifted, v)
        except np.linalg.LinAlgError:
            v = np.linalg.solve(shifted + 4 * np.finfo(float).eps * np.eye(len(a)), v)
        for _ in range(2):
            v = v / np.linalg.norm(v)
            v = v - found.T @ (found @ v)
        v /= np.linalg.norm(v)
        quotient = float(v @ a @ v)
        error = float(np.linalg.norm(a @ v - quotient * v))
        if step > 2 and error >= best / 2:
            break
        best = min(best, error)
        # The first steps keep to the middle of the interval, so that the vector turns to the eigenvalue inside it.
        if low < quotient < high and step:
            value = quotient
    return quotient, v


def leading_eigenvectors(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix and their unit vectors, at most ``most``.

    Intervals are halved until the counts above their ends show one eigenvalue in each, or several that are equal to
    double precision.  A vector is accepted if the counts above and below its own eigenvalue give it the number that it takes.
    """
    scale = float(np.trace(a))
    if not scale > 0:
        return np.zeros(0), np.zeros((0, len(a)))
    a = a / scale
    form = tridiagonal(a)
    top = float(np.abs(a).sum(axis=1).max()) * (1 + 1e-9)
    least = LEAST_SHARE * float(a.diagonal().max())
    tight = 8 * len(a) * np.finfo(float).eps
    wanted = min(most, eigenvalues_above(*form, least))
    # (high, low, eigenvalues above high, eigenvalues above low); the topmost interval is taken first.
    open_intervals = [(top, least, 0, eigenvalues_above(*form, least))]
    values: list[float] = []
    vectors = np.zeros((0, len(a)))
    random = np.random.default_rng(0)
    while len(values) < wanted:
        high, low, before, upto = open_intervals.pop()
        middle = (high + low) / 2
        if upto - before == 1 and high - low <= 0.25 * high or high - low <= tight * high:
            for _ in range(upto - before):
                value, v = _refine(a, low, high, vectors, random.standard_normal(len(a)))
                slack = max(tight, 1e-13 * value, (high - low) * (upto - before > 1))
                number = len(values) + 1
                if not eigenvalues_above(*form, value + slack) < number <= eigenvalues_above(*form, value - slack):
                    break
                values.append(value)
                vectors = np.vstack([vectors, v])
            else:
                continue
            if high - low <= tight * high:
                raise ArithmeticError(f"eigenvalue {len(values) + 1} can't be isolated")
            before = len(values)
        count = eigenvalues_above(*form, middle)
        if upto > count:
            open_intervals.append((middle, low, count, upto))
        if count > before:
            open_intervals.append((high, middle, before, count))
    return np.array(values[:wanted]) * scale, vectors[:wanted]


def fit_whitening(table: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening:
    """Learn at most ``components`` components from all vectors of a table.

    Null vectors and those with a null, infinite or not-a-number entry are left out.  Directions without
    variance have no component, so there are none for an empty table or a single vector.
    """
    n, sums = _sums(table, vector)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    # Steps are centred on the whole number nearest their mean, so products stay whole numbers that doubles hold exactly.
    centre = np.array([round(s / n) for s in sums])
    covariance = _covariance(_products(table, vector, len(sums), lambda steps: steps - centre, len(sums)))
    values, directions = leading_eigenvectors(covariance, components)
    return Whitening(n, sums, directions, values, float(np.trace(covariance)))


def _project(w: Whitening, steps: np.ndarray) -> np.ndarray:
    centre = np.array([s // w.n for s in w.sums])
    rest = np.array([s % w.n / w.n for s in w.sums])
    return ((steps - centre) - rest) @ w.directions.T / np.sqrt(w.variances)


def identity_error(table: DataFrame, w: Whitening, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors, measured over the whole table, is from the identity at most."""
    k = len(w.variances)
    if not k:
        return 0.0
    return float(np.abs(_covariance(_products(table, vector, len(w.sums), lambda steps: _project(w, steps), k)) - np.eye(k)).max())


def _deviation(w: Whitening, steps: np.ndarray) -> list[int]:
    """For each vector, the sum over dimensions of (n * steps - sum of steps) squared, exactly."""
    away = steps - np.array([s // w.n for s in w.sums])
    rest = np.array([s % w.n for s in w.sums])
    if (np.abs(away).max(initial=0) + 1.0) ** 2 * w.n**2 * len(rest) >= 2**63:
        away, rest = away.astype(object), rest.astype(object)
    return ((away * w.n - rest) ** 2).sum(axis=1).tolist()


def whiten(w: Whitening, vector: str | Column = "embedding") -> Column:
    """A struct of the whitened ``components`` of a vector and its ``deviation`` from the mean.

    Deviation is n^2 times the squared distance in steps, a whole number (null above 38 digits).  The struct is null for vectors
    that :func:`fit_whitening` leaves out.
    """
    lists, whole = pa.list_(pa.float64()), pa.decimal128(38, 0)

    def run(vectors: pa.Array) -> pa.Array:
        known = np.zeros(len(vectors), bool)
        components, deviations = [np.zeros(0)], []
        for at, rows, steps in _chunks(vectors):
            if len(steps) and steps.shape[1] == len(w.sums):
                known[at + rows] = True
                components.append(_project(w, steps).ravel())
                deviations += [d if d < 10**38 else None for d in _deviation(w, steps)]
        offsets = np.concatenate([[0], np.cumsum(known) * len(w.variances)]).astype(np.int32)
        place = pa.array(np.cumsum(known) - 1, mask=~known)
        parts = [pa.ListArray.from_arrays(offsets, np.concatenate(components)).cast(lists), pa.array(deviations, whole).take(place)]
        return pa.StructArray.from_arrays(parts, ["components", "deviation"], mask=pa.array(~known))

    run.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    whitened = F.arrow_udf(run, returnType="components array<double>, deviation decimal(38,0)")
    return whitened(F.col(vector) if isinstance(vector, str) else vector)
