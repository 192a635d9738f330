"""Whitening of embeddings: uncorrelated axes of equal variance, from a QR reduction and a bidiagonal qd solver.

1. Spark adds up the components exactly, and each task centres its rows and reduces them to a small
   triangular factor R by QR. The factors are merged in groups until one is left, so no task ever
   holds more than a few of them. R has the singular values and right singular vectors of all centred rows.
2. The driver works on R alone, a square matrix as wide as a vector: Householder reflections make it
   bidiagonal, the qd iteration with shifts (dqds) finds its singular values to high relative accuracy, and
   a twisted factorisation per singular value gives its direction.
3. Every row is projected on the directions and scaled to variance one.

The covariance is never formed, so small variances aren't lost to rounding.

Defined cases: ``integer_vectors`` leaves out vectors that are NULL or empty or hold a NULL or non-finite component. Of vectors of
different lengths, only those of the most common length take part (the longest on a tie). Axes
without variance, such as those of a constant component, are left out; so a table of equal vectors gives no rows.
Only ``vec_id`` and ``embedding`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.llm.components import materialise

#: Added to every integer component, which keeps the components above zero.
OFFSET = 1_000_000
#: Triangular factors that one task merges at a time.
FAN_IN = 16
_TINY = np.finfo(float).tiny / np.finfo(float).eps


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, x): components as floor(scale * c) + OFFSET, for rows with a usable vector."""
    c = F.col("embedding").cast("array<double>")
    usable = F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0)).select(
        "vec_id", F.transform(c, lambda v: F.floor(v * scale).cast("long") + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _column_sums(vectors: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """How many vectors there are, and the exact sum of each component less its offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n += batch.num_rows
            total += (_matrix(batch.column("x")) - OFFSET).sum(axis=0)
        yield pa.record_batch([pa.array(np.arange(width + 1)), pa.array(np.append(total, n))], names=["at", "total"])

    sums = vectors.select("x").mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total")).collect()
    total = np.array([value for _, value in sorted(sums)], np.int64)
    return int(total[-1]), total[:-1]


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The upper triangular factor of ``rows``, filled up with zeros to a square."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def _reduce(spark_rows: DataFrame, to_rows, width: int) -> np.ndarray:
    """QR-reduce all rows of a table to one triangle. ``to_rows`` turns a batch into a matrix of ``width`` columns."""

    def factor(batches: Iterator[pa.RecordBatch], read=to_rows) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            if batch.num_rows:
                r = _triangle(np.vstack([r, read(batch)]))
        if len(r):
            yield pa.record_batch([pa.array([r.ravel()])], names=["r"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return factor(batches, lambda batch: _matrix(batch.column("r")).reshape(-1, width))

    factors = materialise(spark_rows.mapInArrow(factor, "r array<double>"))
    while (n := factors.count()) > FAN_IN:
        factors = materialise(factors.repartition(-(-n // FAN_IN)).mapInArrow(merge, "r array<double>"))
    return _triangle(np.vstack([np.array(r["r"]).reshape(width, width) for r in factors.collect()]))


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections turn ``r`` into U B V'; returns B's diagonal, the entries above it, and V."""
    b, v = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        h = x.copy()
        h[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(h)
        return h / length if length else h

    for k in range(len(b)):
        h = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(h, h @ b[k:, k:])
        if k < len(b) - 2:
            h = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ h, h)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ h, h)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; returns the new q and e and the running values d, negative if the shift was too high."""
    new_q, new_e, ds = [], [], []
    d = q[0] - shift
    for i, off in enumerate(e):
        ds.append(d)
        total = d + off
        new_q.append(total)
        new_e.append(q[i + 1] * (off / total) if total else 0.0)
        d = q[i + 1] * (d / total if total else 1.0) - shift
    ds.append(d)
    new_q.append(d)
    return new_q, new_e, ds


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling, by dqds.

    An unshifted transform yields running values whose inverses add up to at least the inverse of the smallest
    eigenvalue, so the inverse of their sum is a shift that never passes it. Values split off at the
    bottom end, smallest first as a rule.
    """
    q, e = (np.square(diagonal)).tolist(), (np.square(above)).tolist()
    eps2 = np.finfo(float).eps ** 2
    found, moved = [], 0.0
    while q:
        while e and e[-1] > eps2 * (moved + q[-1]):
            q, e, d = _qd_step(q, e, 0.0)
            least = min(d)
            if least <= 0:
                continue
            shift = 1.0 / sum(1.0 / v for v in d) * (1 - 1e-15 * len(d))
            if shift > 1e-18 * moved:
                shifted = _qd_step(q, e, shift)
                if min(shifted[2]) >= 0:
                    q, e = shifted[:2]
                    moved += shift
        found.append(moved + q.pop())
        if e:
            e.pop()
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of B'B at an eigenvalue, from factorisations that run from both ends and meet in the middle."""
    n = len(diagonal)
    d = np.square(diagonal) + _TINY
    low = np.append(above * diagonal[:-1], 0.0)[:n] / d  # B'B = L D L' with these entries below L's diagonal
    down, s = np.zeros(n), np.full(n, -value)
    for i in range(n - 1):
        pivot = s[i] + d[i] or _TINY
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - value
    up, p = np.zeros(n), np.full(n, d[-1] - value)
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + p[i + 1] or _TINY
        up[i] = low[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    z = np.zeros(n)
    meet = int(np.argmin(np.abs(s + p + value)))
    z[meet] = 1
    for i in range(meet - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(meet, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_axes(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``most`` squared singular values of ``r`` above rounding error, their right singular vectors as columns,
    and the sum of all squared singular values."""
    diagonal, above, v = bidiagonal(r)
    values = singular_values(diagonal, above)
    held = values[:most][values[:most] > values[0] * (len(r) * np.finfo(float).eps) ** 2] if values[0] > 0 else values[:0]
    square = np.diag(diagonal) + np.diag(above, 1)
    square = square.T @ square
    rng = np.random.default_rng(0)
    axes = np.zeros((len(r), len(held)))
    for i, value in enumerate(held):
        z = _twisted(diagonal, above, value)
        # Directions of nearly equal values may lean on each other; they are made orthogonal, and found anew if nothing is left.
        near = axes[:, :i][:, held[:i] - value < 1e-3 * held[:i]]
        for _ in range(9 if near.shape[1] else 0):
            rest = z - near @ (near.T @ z)
            rest -= near @ (near.T @ rest)
            left = np.linalg.norm(rest)
            if np.isfinite(left) and left > 0.1:
                z = rest / left
                break
            start = rng.normal(size=len(z))
            z = np.linalg.solve(square - value * (1 + 1e-14) * np.eye(len(z)), start - near @ (near.T @ start))
            z /= np.linalg.norm(z)
        axes[:, i] = z
    return held, v @ axes, float(values.sum())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector of ``integer_vectors`` and axis, widest axis first.

    Columns: vec_id; component, from 1; n, the number of vectors; deviation, the exact sum over components of
    (n * x - sum of x) squared, NULL beyond 64 bits; whitened, the row's place on the axis; explained, the axis's
    share of the whole variance; identity_error, how far the covariance of all whitened rows is from
    the identity matrix at most.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = common["width"]
    vectors = vectors.where(F.size("x") == width)
    n, total = _column_sums(vectors, width)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (_matrix(batch.column("x")) - OFFSET) - total / n

    values, axes, whole = principal_axes(_reduce(vectors.select("x"), centred, width), components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes * np.sqrt(n / values)
    r = _reduce(vectors.select("x"), lambda batch: centred(batch) @ scaled, len(values))
    error = float(np.abs(r.T @ r / n - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            from_sum = n * (_matrix(batch.column("x")) - OFFSET) - total
            fits = np.square(from_sum.astype(float)).sum(axis=1) < 2.0 ** 63
            deviation = pa.array(np.square(from_sum).sum(axis=1), mask=~fits)
            places = centred(batch) @ scaled
            lists = pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * len(values), places.ravel())
            yield pa.record_batch([batch.column("vec_id"), deviation, lists], names=["vec_id", "deviation", "places"])

    rows = vectors.mapInArrow(run, "vec_id long, deviation long, places array<double>")
    explained = F.array(*[F.lit(float(v / whole)) for v in values])
    return rows.select("vec_id", "deviation", F.posexplode("places").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
