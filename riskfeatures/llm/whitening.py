"""Whitening of embeddings with a covariance from squares alone.

Every covariance follows from variances: ``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So one pass
adds up the squares of every dimension and of every sum of two dimensions.  Entries are whole
numbers, centred at the whole number nearest to their mean before they are squared, so that all sums
are exact and do not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
LARGEST = float(1 << 53)  # scaled entries beyond this are held at it
COMPONENTS = 32
FLAT = 1e-12  # components with a smaller share of the variance have no direction and are left out
_ROWS = 2048


def _scaled(vector: Column) -> Column:
    """Whole numbers: each entry times ``SCALE``, rounded down, plus ``OFFSET``."""
    steps = lambda v: F.floor(F.greatest(F.least(v.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST)))
    return F.transform(vector, lambda v: steps(v) + F.lit(OFFSET))


def usable_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, x``: scaled vectors without a null, infinite or undefined entry.

    Vectors of another length than most (the longer one in a tie) do not belong to the same
    space and are left out, as are empty ones.
    """
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select("vec_id", _scaled(F.col(vector)).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (lengths["size"] if lengths else 0))


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            yield part.column("vec_id"), part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)


def _exact_sums(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Sum over all rows of the numbers that ``measure`` adds up for a table of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(x).astype(object) for _, x in _tables(batches)), start=np.zeros(1, object))
        if total.size > 1:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": [str(v) for v in total]})

    parts = rows.mapInArrow(partial, "place int, value string")
    sums = parts.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("place")
    return [int(r["value"]) for r in sums.collect()]


def _wide_enough(x: np.ndarray, bits: int) -> np.ndarray:
    """``x``, as unbounded whole numbers where sums of products would not fit into 64 bits."""
    return x if np.abs(x).max(initial=0) < 1 << bits else x.astype(object)


def _pair_squares(z: np.ndarray) -> np.ndarray:
    """Sum of squares of every dimension, then of every sum of two dimensions."""
    z = _wide_enough(z, 24)
    return np.concatenate([(z * z).sum(axis=0)] + [((z[:, i : i + 1] + z[:, i + 1 :]) ** 2).sum(axis=0) for i in range(z.shape[1] - 1)])


@dataclass
class Whitening:
    """Exact sums of the fit list and the principal components of its covariance."""

    count: int
    sums: list[int]
    covariance: np.ndarray
    values: np.ndarray  # falling eigenvalues
    vectors: np.ndarray  # component x dimension, of unit length

    @property
    def identity_error(self) -> float:
        """Largest entry by which the covariance of the whitened vectors differs from the identity."""
        turn = self.vectors / np.sqrt(self.values)[:, None]
        return float(np.abs(turn @ self.covariance @ turn.T - np.eye(len(turn))).max(initial=0))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Principal components of all vectors ``x``; none where all vectors are equal."""
    found = _exact_sums(rows, lambda x: np.append(_wide_enough(x, 50).sum(axis=0), len(x)))
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    *sums, n = found
    size = len(sums)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]  # what the centred entries add up to
    squares = _exact_sums(rows, lambda x: _pair_squares(x - centre))
    single = [n * q - r * r for q, r in zip(squares, rest, strict=False)]  # variance times n * n
    left, right = np.triu_indices(size, 1)
    covariance = np.diag([v / (n * n) for v in single])
    for i, j, q in zip(left.tolist(), right.tolist(), squares[size:], strict=True):
        both = n * q - (rest[i] + rest[j]) ** 2
        covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n * n)
    values, vectors = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values, kind="stable") if values[k] > FLAT * np.trace(covariance)][:components]
    return Whitening(n, sums, covariance, values[order], vectors[:, order].T)


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``vec_id, component, n, deviation, whitened, explained, identity_error``: the number of vectors, the
    exact sum over dimensions of ``(n * x - sum) ** 2``, the centred vector along the component in
    standard deviations, the component's share of all variance, and how far the covariance
    of all whitened vectors is from the identity.  Repeated rows and ids count and return each.  Without
    any variance there are no components and no rows.
    """
    rows = usable_vectors(embeddings, vector)
    model = fit_whitening(rows, components)
    n, sums = model.count, model.sums
    mean = np.array([s // n for s in sums], np.int64)  # with the fraction below, exact for any sum
    fraction, left_over = np.array([s % n / n for s in sums]), np.array([s % n for s in sums], object)
    turn = (model.vectors / np.sqrt(model.values)[:, None]).T
    explained = model.values / np.trace(model.covariance) if len(model.values) else model.values
    count = len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_id, x in _tables(batches) if count else ():
            z = x - mean
            far = int(np.abs(z).max()) * n + n
            exact = z * n - left_over.astype(np.int64) if far * far * z.shape[1] < 1 << 63 else z.astype(object) * n - left_over
            yield pa.RecordBatch.from_pydict({
                "vec_id": vec_id.take(pa.array(np.repeat(np.arange(len(z)), count))),
                "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(z)),
                "deviation": np.repeat([str(d) for d in (exact * exact).sum(axis=1)], count),
                "whitened": ((z - fraction) @ turn).ravel(),
                "explained": np.tile(explained, len(z)),
            })

    projected = rows.mapInArrow(project, "vec_id long, component int, deviation string, whitened double, explained double")
    return projected.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", "explained", F.lit(model.identity_error).alias("identity_error"),
    )
