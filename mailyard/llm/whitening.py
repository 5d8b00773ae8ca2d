"""Whitening of embedding vectors: uncorrelated components of unit variance.

Vectors count as whole numbers (64ths, moved by a million), so that equal
vectors are found exactly and sums have no rounding. The covariance is taken
over every distinct vector once: a vector that a third of all rows repeat does
not bend the components.

The covariance matrix is small (dimensions squared), so it is split where the
job is planned. The QDWH iteration turns the matrix, moved by a shift, into its
polar factor, which has +1 for every eigenvalue above the shift and -1 for
those below. That gives projectors on both invariant subspaces, which are split
again until single components are left.

Rows without a vector, and vectors with NULL or non-finite entries, with
entries beyond ``LARGEST``, or with another length than most, are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.llm.tokens import binary_array
from mailyard.session import materialize, run_dir

PARTS = 64
MOVED_BY = 1_000_000
#: Entries must stay below this size, so that their whole numbers are exact.
LARGEST = 2.0**40


class Whitening(NamedTuple):
    n: int  # distinct vectors
    sums: np.ndarray  # of their whole numbers, by dimension
    values: np.ndarray  # eigenvalues of the components, falling
    directions: np.ndarray  # unit eigenvectors, one column a component
    variance: float  # of all dimensions together
    identity_error: float  # largest entry of (covariance of the whitened vectors - identity)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the QDWH iteration."""
    n = len(matrix)
    x = matrix / np.abs(matrix).sum(axis=0).max()
    low = np.finfo(float).eps  # lower bound of the singular values of x
    while 1 - low > 1e-15:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return x


def components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    mean = np.trace(matrix) / n
    spread = np.linalg.norm(matrix - mean * np.eye(n)) / np.sqrt(n)
    if n == 1 or spread <= 1e-15 * np.abs(matrix).max():
        return np.diag(matrix)[:wanted], np.eye(n)[:, :wanted]
    for step in range(40):  # another shift where an eigenvalue lies on this one
        shift = mean + spread * (-1) ** step * step / 50
        sign = polar_factor(matrix - shift * np.eye(n))
        above = round((np.trace(sign) + n) / 2)
        if 0 < above < n and np.abs(sign @ sign - np.eye(n)).max() < 1e-12:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    projector = (sign + np.eye(n)) / 2
    basis = projector @ np.random.default_rng(n).standard_normal((n, above))
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis[:, :above], mode="complete")
    values, vectors = [], []
    for part in (basis[:, :above], basis[:, above:]):
        if wanted > 0:
            inner = part.T @ matrix @ part
            found, own = components((inner + inner.T) / 2, wanted)
            values.append(found)
            vectors.append(part @ own)
            wanted -= len(found)
    return np.concatenate(values), np.hstack(vectors)


def _whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers of all entries, where each vector begins and ends, and which vectors count."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    ends = np.concatenate([[0], np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    sound = np.abs(entries) < LARGEST  # false for NaN, which also stands for NULL
    bad = np.concatenate([[0], np.cumsum(~sound)])[ends]
    whole = np.floor(PARTS * np.where(sound, entries, 0)).astype(np.int64) + MOVED_BY
    return whole, ends, (np.diff(bad) == 0) & (np.diff(ends) > 0)


def _distinct(vectors: DataFrame) -> DataFrame:
    """``vector``: the whole numbers of every distinct vector, as bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, ends, counts = _whole_numbers(batch.column(0))
            found = binary_array(whole.view(np.uint8), ends * 8).filter(pa.array(counts))
            yield pa.RecordBatch.from_arrays([found], ["vector"])

    return vectors.mapInArrow(encode, "vector binary").distinct()


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, which have one length, as rows of whole numbers."""
    return np.array([np.frombuffer(v, np.int64) for v in batch.column(0).to_pylist()])


def _centred(whole: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``whole - sums / n`` without cancelling: the difference from the rounded mean is exact."""
    base = sums // n
    return (whole - base) - (sums - n * base) / n


def _covariance(distinct: DataFrame, n: int, sums: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Covariance of the distinct vectors, centred and then multiplied by ``turn``.

    Each task sends one row per pair of dimensions, however many vectors it has.
    """
    size = turn.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = _centred(_matrix(batch), n, sums) @ turn
                total += centred.T @ centred
        columns = [pa.array(np.arange(len(upper[0])), pa.int32()), pa.array(total[upper])]
        yield pa.RecordBatch.from_arrays(columns, ["place", "total"])

    found = np.zeros((size, size))
    rows = distinct.mapInArrow(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    places = rows["place"].to_numpy()
    found[upper[0][places], upper[1][places]] = rows["total"].to_numpy() / n
    return found + np.triu(found, 1).T


def fit(vectors: DataFrame, column: str = "embedding", most: int = 16) -> Whitening:
    """Learn the first ``most`` components from all vectors of ``column``.

    Components without variance are left out, so equal vectors, a single one or
    none give no component.
    """
    path = f"{run_dir(vectors.sparkSession, 'whitening')}/distinct"
    distinct = materialize(_distinct(vectors.select(column)), path)
    lengths = distinct.groupBy(F.octet_length("vector").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    distinct = distinct.where(F.octet_length("vector") == common.length)
    dimensions, n = common.length // 8, common.n

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dimensions, np.int64)
        for batch in batches:
            if len(batch):
                total += _matrix(batch).sum(axis=0)
        columns = [pa.array(np.arange(dimensions), pa.int32()), pa.array(total)]
        yield pa.RecordBatch.from_arrays(columns, ["dimension", "total"])

    totals = distinct.mapInArrow(add, "dimension int, total long").groupBy("dimension").agg(F.sum("total").alias("total"))
    sums = totals.orderBy("dimension").toPandas()["total"].to_numpy().astype(np.int64)
    covariance = _covariance(distinct, n, sums, np.eye(dimensions))
    values, directions = components(covariance, min(most, dimensions))
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 1e-12 * np.trace(covariance)]
    values, directions = values[order], directions[:, order]
    error = 0.0
    if len(values):
        error = float(np.abs(_covariance(distinct, n, sums, directions / np.sqrt(values)) - np.eye(len(values))).max())
    return Whitening(n, sums, values, directions, float(np.trace(covariance)), error)


def _squared_distances(whole: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Exact sums of ``(n * whole - sums) ** 2`` by row; None where 64 bits are too few."""
    about = ((n * _centred(whole, n, sums)) ** 2).sum(axis=1)
    if not len(about) or about.max() < 2.0**62:
        return ((n * (whole - sums // n) - (sums - n * (sums // n))) ** 2).sum(axis=1).tolist()
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) if a < 2.0**64 else 2**63 for row, a in zip(whole, about)]
    return [x if x < 2**63 else None for x in exact]


def whiten(vectors: DataFrame, model: Whitening, keys: list[str | Column], column: str = "embedding") -> DataFrame:
    """``keys``, ``deviation`` and ``whitened`` for every row with a usable vector.

    ``whitened`` has one value for each component. ``deviation`` is the squared
    distance from the mean, times the square of the number of distinct vectors,
    in whole numbers; NULL where it passes 64 bits.
    """
    n, sums, scaled = model.n, model.sums, model.directions / np.sqrt(model.values)
    keyed = vectors.select(*keys, F.col(column).alias("_vector"))
    names = keyed.columns[:-1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, ends, counts = _whole_numbers(batch.column(len(names)))
            counts &= np.diff(ends) == len(sums)
            whole = whole[np.repeat(counts, np.diff(ends))].reshape(-1, max(1, len(sums)))
            if not len(whole):
                continue
            values = _centred(whole, n, sums) @ scaled
            bounds = pa.array(np.arange(len(whole) + 1) * scaled.shape[1], pa.int32())
            own = [batch.column(i).filter(pa.array(counts)) for i in range(len(names))]
            found = [pa.array(_squared_distances(whole, n, sums), pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))]
            yield pa.RecordBatch.from_arrays([*own, *found], [*names, "deviation", "whitened"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in keyed.schema[:-1])
    return keyed.mapInArrow(project, f"{schema}deviation long, whitened array<double>")
