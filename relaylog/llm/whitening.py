"""Embedding whitening by an incremental eigendecomposition.

Every partition keeps the eigenvectors and eigenvalues of the scatter of the vectors it has
seen. New vectors change it by centred rank-one updates: the new eigenvalues are the roots of
the secular equation, and directions that an update does not touch are set aside first
(deflation). A chunk of vectors is first reduced to a triangle with the same scatter, so its
updates are as many as there are dimensions. The spectra of all partitions are combined by
further rank-one updates, in two steps so that no task gets them all. At last the vectors are
projected on the directions found, and the small eigenproblem of their exact covariance there
(Rayleigh-Ritz) removes what rounding the updates have left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
CHUNK_VALUES = 1 << 20
#: Tasks that combine the partitions' spectra before the last one does.
COMBINERS = 16
BISECTIONS = 18
NEWTON_STEPS = 5
SPECTRUM = "n long, sums binary, values binary, vectors binary"


def secular_roots(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(poles) + z z'`` and, for each, its distances to all poles (poles x roots).

    ``poles`` rise strictly and ``z`` has no zeros. Each root lies between two poles. It is sought
    by its distance to the nearer one, so the distances keep their digits.
    """
    size = len(poles)
    gaps = np.append(np.diff(poles), z @ z)
    apart = poles[:, None] - poles[None, :]
    squares = (z * z)[:, None]
    half = 1 + (squares / (apart - gaps / 2)).sum(0)
    nearer_above = (half < 0) & (np.arange(size) < size - 1)
    origin = np.arange(size) + nearer_above
    from_origin = poles[:, None] - poles[origin][None, :]
    low = np.where(nearer_above, -gaps / 2, np.where(half < 0, gaps / 2, 0))
    high = np.where(nearer_above, 0, np.where(half < 0, gaps, gaps / 2))
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            below = 1 + (squares / (from_origin - middle)).sum(0) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    # From there, Newton steps on the equation multiplied by the distance, which is smooth at the pole.
    step, at = np.where(nearer_above, low, high), np.arange(size)
    for _ in range(NEWTON_STEPS):
        inverse = 1 / (from_origin - step)
        terms = squares * inverse
        terms[origin, at] = 0
        rest = 1 + terms.sum(0)
        new = step - (step * rest - squares[origin, 0]) / (rest + step * (terms * inverse).sum(0))
        step = np.where((new >= low) & (new <= high) & (new != 0), new, step)
    return poles[origin] + step, from_origin - step


class Spectrum:
    """Count, exact sums, and the eigendecomposition of the scatter about the mean, of a set of vectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def update(self, direction: np.ndarray) -> None:
        """Add ``direction direction'`` to the scatter."""
        z = direction @ self.vectors
        total = max(self.values[-1], z @ z)
        if not total:
            return
        # Equal eigenvalues share their part of the update: turn it into one of their vectors.
        for i in np.flatnonzero(np.diff(self.values) <= 1e-15 * total):
            length = np.hypot(z[i], z[i + 1])
            if length and z[i]:
                c, s = z[i + 1] / length, z[i] / length
                self.vectors[:, [i, i + 1]] = self.vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
        moved = np.flatnonzero(np.abs(z) > 1e-15 * np.sqrt(total))
        if not len(moved):
            return
        poles, z = self.values[moved], z[moved]
        roots, distances = secular_roots(poles, z)
        # The update that has exactly these roots gives vectors at right angles to each other.
        apart = poles[:, None] - poles[None, :]
        np.fill_diagonal(apart, 1)
        turn = np.copysign(np.sqrt(np.abs(np.prod(distances / apart, 1))), z)[:, None] / distances
        turn /= np.linalg.norm(turn, axis=0)
        self.vectors[:, moved] = self.vectors[:, moved] @ turn
        self.values[moved] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, n: int, sums: np.ndarray, directions: np.ndarray) -> None:
        """Add vectors given by count, sums and the rows whose products sum up to their scatter."""
        if not n:
            return
        if self.n:
            between = sums / n - self.sums / self.n
            self.update(between * np.sqrt(n * (self.n / (n + self.n))))
        for direction in directions:
            self.update(direction)
        self.n, self.sums = self.n + n, self.sums + sums

    def to_batch(self) -> pa.RecordBatch:
        arrays = [pa.array([self.n]), *(pa.array([x.tobytes()]) for x in (self.sums, self.values, np.ascontiguousarray(self.vectors)))]
        return pa.RecordBatch.from_arrays(arrays, ["n", "sums", "values", "vectors"])


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[Spectrum]:
    for batch in batches:
        for r in batch.to_pylist():
            values = np.frombuffer(r["values"])
            yield Spectrum(r["n"], np.frombuffer(r["sums"], np.int64), values.copy(), np.frombuffer(r["vectors"]).reshape(len(values), -1).copy())


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as whole numbers: 1024 times each entry, rounded down, plus 100,000."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * entries) + SHIFT).astype(np.int64).reshape(len(vectors), -1)


def _chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            rows = max(1, CHUNK_VALUES // max(1, len(batch.column(column)[0])))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield part, _matrix(part.column(column))


def fit_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of all vectors of a partition."""
    found = None
    for _, x in _chunks(batches, "embedding"):
        found = found or Spectrum.empty(x.shape[1])
        sums = x.sum(0)
        found.add(len(x), sums, np.linalg.qr(x - sums / len(x), "r"))
    if found:
        yield found.to_batch()


def combine_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum for all that a partition holds."""
    found = None
    for other in _spectra(batches):
        if found is None:
            found = other
        else:
            found.add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)
    if found:
        yield found.to_batch()


def _usable(vectors: DataFrame) -> DataFrame:
    finite = "embedding is not null and forall(embedding, e -> e is not null and not isnan(e) and abs(e) < double('infinity'))"
    return vectors.where(finite).where("size(embedding) > 0").select("vec_id", "embedding")


def _sum_products(vectors: DataFrame, project, width: int) -> np.ndarray:
    """The summed products of all vectors' projections, each partition sending one matrix."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in _chunks(batches, "embedding"):
            y = project(x)
            total += y.T @ y
        at = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    found = vectors.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    out = np.zeros(width * width)
    out[found["at"].to_numpy()] = found["total"].to_numpy()
    return out.reshape(width, width)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The vectors' coordinates along their strongest directions, with unit variance each.

    Reads ``vec_id`` and ``embedding``, an array of numbers of one length throughout (another length
    is an error). Entries are taken as whole numbers: 1024 times the entry, rounded down, plus 100,000. Returns one row
    per vector and component, numbered from 1 by falling variance: ``n`` vectors in all,
    ``deviation`` (the squared distance of ``n`` times the vector from the sum of all, exact),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``, how
    far the covariance of the whitened values is from the identity. Null vectors and those with
    null or non-finite entries are left out. Repeated rows count and are returned each. Directions
    without variance are left out; without any variance, or any vector, there are no rows. Other
    columns are ignored.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    vectors = _usable(vectors)
    spectra = vectors.mapInArrow(fit_spectrum, SPECTRUM).repartition(COMBINERS).mapInArrow(combine_spectra, SPECTRUM)
    found = next(_spectra(spectra.repartition(1).mapInArrow(combine_spectra, SPECTRUM).toArrow().to_batches()), None)
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, start = found.n, found.sums, np.linalg.qr(found.vectors)[0]

    inner = _sum_products(vectors, lambda x: (x - sums / n) @ start, len(sums)) / n
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    values, basis = values[::-1], (start @ turn)[:, ::-1]
    trace = values.sum()
    strong = [i for i in range(min(components, len(values))) if values[i] > 1e-12 * max(trace, 1e-300) and values[i] > 0]
    if not strong:
        return vectors.sparkSession.createDataFrame([], schema)
    weights = basis[:, strong] / np.sqrt(values[strong])
    explained = values[strong] / trace
    error = float(np.abs(_sum_products(vectors, lambda x: (x - sums / n) @ weights, len(strong)) / n - np.eye(len(strong))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _chunks(batches, "embedding"):
            k, rows = len(strong), len(x)
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, n)), pa.array(np.repeat(((n * x - sums) ** 2).sum(1), k)),
                pa.array(((x - sums / n) @ weights).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
