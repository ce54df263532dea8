"""Whitening of embeddings by an incremental eigendecomposition.

Each task keeps the spectrum (count, mean, eigenvalues, eigenvectors) of the vectors
it has read.  A new vector changes the scatter matrix by one centred rank-one term, so
its spectrum follows from the old one: the new eigenvalues are the roots of a secular
equation, one between each pair of old ones.  Directions that the vector doesn't
touch, and all but one direction of an equal eigenvalue, are deflated: they stay as they
are.  Two spectra combine the same way, by one rank-one update per eigenvector of
one of them and one for the distance between the means, so spectra merge in a tree.

What rounding has left in the result goes with a Rayleigh-Ritz step: one more pass
measures the exact covariance in the basis found, and a small eigenproblem turns the
basis into the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import write_out

# Entries become whole numbers of 1/1024, moved up by a constant.
UNITS, SHIFT = 1024, 100_000
# Entries from here on have no exact whole number of units in a double; a vector with one is left out.
TOO_LARGE = float(1 << 42)
# Spectra merged by one task.
MERGED_AT_ONCE = 16

_EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z: np.ndarray, rho: float) -> np.ndarray:
    """Differences ``d[j] - root[i]`` for the eigenvalues of ``diag(d) + rho * z z'``, exact even next to a pole.

    ``d`` rises strictly, ``z`` has no zero and ``rho`` is positive.  Root ``i`` lies between
    ``d[i]`` and the next one, and is measured from the nearer of both.
    """
    n, weight = len(d), rho * z * z
    high = np.append(d[1:], d[-1] + weight.sum() * (1 + 8 * _EPS))
    half = (high - d) / 2
    below = np.tri(n, dtype=bool)
    at_half = 1 + (weight / ((d - d[:, None]) - half[:, None])).sum(axis=1)
    upper = at_half < 0
    upper[-1] = False
    origin = np.where(upper, high, d)
    poles = d - origin[:, None]
    low, top = np.where(upper, -half, 0.0), np.where(upper, 0.0, half)
    top[-1] = 2 * half[-1]
    if at_half[-1] < 0:
        low[-1] = half[-1]
    left, right = d - origin, high - origin
    root = (low + top) / 2
    for _ in range(60):
        gap = poles - root[:, None]
        terms = weight / gap
        slopes = terms / gap
        value = 1 + terms.sum(axis=1)
        if (np.abs(value) <= 8 * n * _EPS * (1 + np.abs(terms).sum(axis=1))).all():
            break
        low, top = np.where(value < 0, root, low), np.where(value < 0, top, root)
        # The function is replaced by one with the two nearest poles and the same value and slopes.
        rising, all_slopes = (slopes * below).sum(axis=1), slopes.sum(axis=1)
        p, q = left - root, right - root
        c = value - p * rising - q * (all_slopes - rising)
        a = (p + q) * value - p * q * all_slopes
        b = p * q * value
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        moved = root + step
        root = np.where((moved > low) & (moved < top), moved, (low + top) / 2)
        if (top - low <= 2 * _EPS * np.maximum(np.abs(low), np.abs(top))).all():
            break
    return poles - root[:, None]


def rank_one_update(d: np.ndarray, vectors: np.ndarray, v: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of ``vectors diag(d) vectors' + rho * v v'``."""
    z = v @ vectors
    norm = float(np.sqrt(z @ z))
    if rho * norm * norm <= 0:
        return d, vectors
    z, rho = z / norm, rho * norm * norm
    least = 8 * _EPS * max(abs(d[0]), abs(d[-1]), rho)
    active = np.flatnonzero(rho * np.abs(z) > least)
    if (np.diff(d[active]) <= least).any():
        vectors, z = vectors.copy(), z.copy()
        for i, j in zip(active[:-1], active[1:]):
            if d[j] - d[i] <= least:  # turn both directions so that only the second one is touched
                r = np.hypot(z[i], z[j])
                cosine, sine = z[j] / r, z[i] / r
                vectors[:, i], vectors[:, j] = cosine * vectors[:, i] - sine * vectors[:, j], sine * vectors[:, i] + cosine * vectors[:, j]
                z[i], z[j] = 0.0, r
        active = np.flatnonzero(rho * np.abs(z) > least)
    if not len(active):
        return d, vectors
    old = d[active]
    gap = secular_roots(old, z[active], rho)
    # The vector for which these roots are exact gives eigenvectors that are orthogonal to working precision.
    between = old - old[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(gap / between.T, axis=0))) * np.sign(z[active])
    turned = exact[:, None] / gap.T
    turned /= np.sqrt((turned * turned).sum(axis=0))
    d, vectors = d.copy(), vectors.copy()
    d[active] = old - np.diagonal(gap)
    vectors[:, active] = vectors[:, active] @ turned
    order = np.argsort(d, kind="stable")
    return d[order], vectors[:, order]


@dataclass
class Spectrum:
    """Eigendecomposition of the scatter matrix of the vectors added so far."""

    size: int
    count: int = 0
    mean: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    vectors: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.mean is None:
            self.mean, self.values, self.vectors = np.zeros(self.size), np.zeros(self.size), np.eye(self.size)

    def add(self, x: np.ndarray) -> None:
        away = x - self.mean
        self.values, self.vectors = rank_one_update(self.values, self.vectors, away, self.count / (self.count + 1))
        self.count += 1
        self.mean = self.mean + away / self.count

    def merge(self, other: Spectrum) -> None:
        total = self.count + other.count
        if not total:
            return
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, float(value))
        away = other.mean - self.mean
        self.values, self.vectors = rank_one_update(self.values, self.vectors, away, self.count * other.count / total)
        self.mean, self.count = self.mean + away * (other.count / total), total

    def row(self) -> list:
        return [self.count, self.mean.tolist(), self.values.tolist(), self.vectors.ravel().tolist()]

    @classmethod
    def of_row(cls, count, mean, values, vectors) -> Spectrum:
        return cls(len(mean), int(count), np.array(mean), np.array(values), np.array(vectors).reshape(len(mean), -1))


SPECTRUM = "part int, count bigint, mean array<double>, values array<double>, vectors array<double>, sums array<bigint>"
_SPECTRUM_TYPES = [pa.int32(), pa.int64(), *[pa.list_(pa.float64())] * 3, pa.list_(pa.int64())]


def _units(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Vectors of a batch in whole units, moved up."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.floor(UNITS * entries).astype(np.int64) + SHIFT


def _spectra(size: int):
    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, sums = Spectrum(size), np.zeros(size, np.int64)
        for batch in batches:
            units = _units(batch, size)
            sums += units.sum(axis=0)
            for x in units.astype(float):
                spectrum.add(x)
        if spectrum.count:
            found = [TaskContext.get().partitionId(), *spectrum.row(), sums.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(found, _SPECTRUM_TYPES)], ["part", "count", "mean", "values", "vectors", "sums"])

    return spectra


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    merged, *others = (Spectrum.of_row(*r) for r in rows[["count", "mean", "values", "vectors"]].itertuples(index=False))
    for other in others:
        merged.merge(other)
    sums = np.sum(np.stack(rows["sums"].to_list()), axis=0).tolist()
    return pd.DataFrame([[int(rows["part"].iloc[0]) // MERGED_AT_ONCE, *merged.row(), sums]], columns=rows.columns)


def spectrum_of(vectors: DataFrame, size: int) -> tuple[Spectrum, np.ndarray]:
    """Spectrum of all vectors in units, and their exact sums."""
    rows = write_out(vectors.mapInArrow(_spectra(size), SPECTRUM), "spectra")
    while rows.count() > 1:
        rows = write_out(rows.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInPandas(_merge, SPECTRUM), "spectra")
    last = rows.first()
    return Spectrum.of_row(last["count"], last["mean"], last["values"], last["vectors"]), np.array(last["sums"], np.int64)


@dataclass(frozen=True)
class Centre:
    """The mean, as a whole number of units and the rest times the count, so that distances from it are exact."""

    count: int
    whole: np.ndarray
    rest: np.ndarray

    def away(self, units: np.ndarray) -> np.ndarray:
        return (units - self.whole) - self.rest / self.count

    def deviations(self, units: np.ndarray) -> list[int]:
        """Sum over the dimensions of ``(count * units - sums) ** 2``, exactly."""
        off, rest = units - self.whole, self.rest
        if np.abs(off).max(initial=0) >= 1 << 26 or self.count >= 1 << 30:  # products may pass 64 bits
            off, rest = off.astype(object), rest.astype(object)
        squares, mixed, n = (off * off).sum(axis=1).tolist(), (off * rest).sum(axis=1).tolist(), self.count
        last = sum(int(r) ** 2 for r in rest)
        return [n * n * a - 2 * n * b + last for a, b in zip(squares, mixed)]


def _covariance(vectors: DataFrame, size: int, centre: Centre, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors in a basis, summed over all tasks."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for batch in batches:
            turned = centre.away(_units(batch, size)) @ basis
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(products, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(cells)]).reshape((basis.shape[1],) * 2) / centre.count


def whiten(embeddings: DataFrame, *, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """Project vectors on their first principal components and scale each to variance 1.

    Vectors that are null or empty, or hold null, non-finite or absurdly large entries
    (from 2**42), take no part, nor do vectors of another length than most.  Entries are
    measured in whole units, ``floor(1024 * entry) + 100000``.

    Returns a row per vector and component: the key, ``component`` (from 1, by falling
    variance), ``n`` (vectors), ``deviation`` (exact squared distance of ``n`` times the vector
    from the sum of all), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (largest difference between the covariance of all whitened values and the
    identity).  Components without variance are left out.  Repeated rows count each time.
    """
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE)
    usable = embeddings.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(F.forall("vector", entry_ok) & (F.size("vector") > 0))
    schema = f"key {usable.schema['key'].dataType.simpleString()}, deviation string, whitened array<double>"
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 1
    usable = usable.where(F.size("vector") == size)
    n, explained, error, centre, scaled = 0, np.zeros(0), 0.0, None, None
    if lengths:
        spectrum, sums = spectrum_of(usable.select("vector"), size)
        n, centre = spectrum.count, Centre(spectrum.count, sums // spectrum.count, sums % spectrum.count)
        basis, _ = np.linalg.qr(spectrum.vectors[:, ::-1])
        variance, turned = np.linalg.eigh(_covariance(usable.select("vector"), size, centre, basis))
        total = variance.sum()
        kept = [i for i in range(size - 1, -1, -1)[:components] if variance[i] > 1e-12 * max(total, 1e-300)]
        directions, variance = basis @ turned[:, kept], variance[kept]
        directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(kept))]) if kept else 1
        explained, scaled = variance / total, directions / np.sqrt(variance)
        error = float(np.abs(_covariance(usable.select("vector"), size, centre, scaled) - np.eye(len(kept))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch, size)
            whitened = centre.away(units) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(map(str, centre.deviations(units)), pa.string()), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["key", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(x)) for x in explained]).cast("array<double>")
    rows = usable.mapInArrow(project, schema).select("key", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        F.col("key").alias(key), (F.col("i") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(error).alias("identity_error"))
