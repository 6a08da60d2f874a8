"""Whitening of embedding vectors: uncorrelated components of equal variance.

The components are the leading eigenvectors of the vectors' covariance V, which is never built. Spark
only computes products V Q for a narrow matrix Q: each task centres its vectors, multiplies
them with Q and back, and the tasks' small results are added up.

1. A polynomial of V is applied to a random Q. The Chebyshev recurrence keeps the polynomial small on the
   unwanted part of the spectrum and lets it grow fast above.
2. QR makes the columns orthonormal, and a small eigenproblem within their span (Rayleigh-Ritz) gives
   approximate eigenvectors.
3. Their residuals certify the result: the rounds end once V maps each of them to its own multiple, as
   exactly as double precision tells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlytics.llm.steps import materialise

#: Columns of Q beyond the wanted components: the more, the fewer rounds.
SPARE = 40
DEGREE = 10
MOST_ROUNDS = 60
#: A residual this small, relative to the largest eigenvalue, is rounding error.
EXACT = 1e-14


@dataclass
class Whitening:
    """``sums`` of the ``count`` vectors, orthonormal ``components`` in columns, their ``variances`` and the ``total`` one."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    #: Largest entry by which the whitened vectors' covariance differs from the identity.
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Distances from the mean. Sums of whole numbers stay exact, so no digits cancel."""
        return (rows * self.count - self.sums) / self.count

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def _added_up(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices that ``part`` makes of slices of ``vector`` rows, one small matrix per task shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_rows(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))],
                                  ["place", "entries"])

    parts = vectors.select("vector").mapInArrow(run, "place int, entries array<double>")
    sums = (parts.select("place", F.posexplode("entries").alias("column", "entry"))
            .groupBy("place", "column").agg(F.sum("entry").alias("entry")).toPandas())
    matrix = np.zeros((sums["place"].max() + 1, sums["column"].max() + 1))
    matrix[sums["place"], sums["column"]] = sums["entry"]
    return matrix


def _rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def leading_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int,
                       seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and eigenvectors of a positive semidefinite matrix known by its ``product``."""
    width = min(size, wanted + SPARE)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    best = np.inf
    for _ in range(MOST_ROUNDS):
        image = product(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.abs(image - basis * values)[:, :wanted].max()
        # Once rounding error is all that is left, further rounds no longer lower it.
        if residual <= EXACT * values[0] or (residual <= 1e4 * EXACT * values[0] and residual > best / 2):
            break
        best = min(best, residual)
        basis = np.linalg.qr(_filtered(product, basis, image, values))[0]
    return np.maximum(values[:wanted], 0), basis[:, :wanted]


def _filtered(product: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray,
              values: np.ndarray) -> np.ndarray:
    """Chebyshev polynomial of the matrix, applied to ``basis``: small for eigenvalues from 0 to the least of ``values``."""
    half = max(values[-1], EXACT * values[0]) / 2
    # Scaled so that the polynomial is 1 at the largest eigenvalue, however fast it grows.
    top = half / (values[0] - half) if values[0] > half else 1.0
    scale, earlier, present = top, basis, (image - half * basis) * (top / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / top - scale)
        earlier, present = present, (product(present) - half * present) * (2 * following / half) - scale * following * earlier
        scale = following
    return present


def fit_whitening(vectors: DataFrame, components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """Find the directions of largest variance of ``vector`` (array of numbers).

    Returns the rows that take part, with all their columns, and the whitening. Left out are null and empty vectors,
    those with a null or non-finite entry, and those of another length than most have. Repeated
    vectors count each time. Directions without variance are no components, so there may be fewer
    than asked for; without any vector there is no whitening.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = materialise(vectors.withColumn("vector", F.col("vector").cast("array<double>")).where(finite))
    lengths = vectors.groupBy(F.size("vector").alias("n")).count().where("n > 0").orderBy(F.desc("count"), F.desc("n")).first()
    if lengths is None:
        return vectors.limit(0), None
    size, count = lengths
    vectors = vectors.where(F.size("vector") == size)
    found = Whitening(count, _added_up(vectors, lambda rows: rows.sum(axis=0)[:, None])[:, 0],
                      np.zeros((size, 0)), np.zeros(0), 0.0)
    centred = found.centred
    found.total = float(_added_up(vectors, lambda rows: np.square(centred(rows)).sum(axis=0)[:, None]).sum()) / count

    def product(basis: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            rows = centred(rows)
            return rows.T @ (rows @ basis)
        return _added_up(vectors, part) / count

    if found.total > 0:
        values, directions = leading_components(product, size, min(components, size))
        real = values > 1e-12 * values[0]
        whitening = Whitening(count, found.sums, directions[:, real], values[real], found.total)
        moments = _added_up(vectors, lambda rows: _moments(whitening.apply(rows))) / count
        spread = moments[:-1] - np.outer(moments[-1], moments[-1])
        whitening.identity_error = float(np.abs(spread - np.eye(real.sum())).max())
        found = whitening
    return vectors, found


def _moments(rows: np.ndarray) -> np.ndarray:
    """Sums of products of the columns, and in the last row their own sums."""
    return np.vstack([rows.T @ rows, rows.sum(axis=0)])


def whiten(vectors: DataFrame, whitening: Whitening, carry: list[str]) -> DataFrame:
    """Whitened vectors: ``whitened`` (array of doubles), and a struct ``carried`` with the columns named in ``carry``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = whitening.apply(_rows(batch.column(0)))
                yield pa.record_batch([pa.array(list(rows), pa.list_(pa.float64())), batch.column(1)],
                                      ["whitened", "carried"])

    rows = vectors.select("vector", F.struct(*carry).alias("carried"))
    return rows.mapInArrow(run, f"whitened array<double>, carried {rows.schema['carried'].dataType.simpleString()}")
