"""Whitens embedding vectors: uncorrelated components of variance one, the strongest first.

Vectors are rounded to a grid, and the fit takes each different grid vector
once, so copies do not weigh on it.  Every task reduces its centred rows to a
triangular factor, and factors are reduced in groups until one is left.  Its
singular values and vectors are those of all rows; ``bidiagonal`` finds them.
No step holds more than a few matrices as wide as a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationrank.llm.bidiagonal import leading_directions
from stationrank.llm.storage import stored

# Grid steps to a unit, and what is added so that usual entries stay positive.
STEPS, OFFSET = 64, 1_000_000
# Entries beyond this many steps count as this many.
FARTHEST = 2.0**40
COMPONENTS = 16
# Triangular factors that one task reduces to one.
FACTORS_PER_TASK = 64


def grid(vector: Column | str) -> Column:
    """The vector's entries in whole grid steps."""
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(FARTHEST)), F.lit(-FARTHEST))) + OFFSET
    return F.transform(vector, step)


def is_usable(vector: Column | str) -> Column:
    """True for a vector that is not null and holds finite entries only, one at least."""
    bad = lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """A fit: ``n`` different vectors, their sums by dimension, and a direction and variance by component."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; whole parts are subtracted first, so that nothing is rounded twice."""
        whole, rest = _mean_parts(self.n, self.sums)
        return (x - whole) - rest / self.n

    def components(self, x: np.ndarray) -> np.ndarray:
        """The whitened vectors, a row for each row of ``x``."""
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum over the dimensions of (n x - sum)^2 of each row; None if it exceeds a long."""
        whole, rest = _mean_parts(self.n, self.sums)
        near = x - whole
        if self.n * (int(np.abs(near).max(initial=0)) + 1) < (2**63 / x.shape[1]) ** 0.5:
            return np.square(self.n * near - rest).sum(1).tolist()
        exact = [sum((self.n * v - r) ** 2 for v, r in zip(row, rest.tolist())) for row in near.tolist()]
        return [v if v < 2**63 else None for v in exact]


def _mean_parts(n: int, sums: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _add_up(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> dict[int, int | float]:
    """Sums by place of the vectors that ``make`` gives for batches of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in filter(len, batches):
            total = total + make(_matrix(batch.column(0), width))
        if not isinstance(total, int):
            values = pa.array([str(v) for v in total.tolist()])
            yield pa.record_batch([pa.array(range(len(values)), pa.int32()), values], names=["place", "value"])

    parts = rows.mapInArrow(run, "place int, value string")
    return dict(parts.groupBy("place").agg(F.sum(F.col("value").cast(kind))).toDF("place", "value").collect())


def _triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def triangular_factor(rows: DataFrame, centre: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The triangular factor R of all centred rows, from those of blocks of rows."""

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            r = _triangle(np.vstack([r, centre(_matrix(batch.column(0), width))]))
        if len(r):
            yield pa.record_batch([pa.array([r.tobytes()], pa.binary())], names=["r"])

    def join_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            for other in batch.column(0).to_pylist():
                r = _triangle(np.vstack([r, np.frombuffer(other).reshape(-1, width)]))
        if len(r):
            yield pa.record_batch([pa.array([r.tobytes()], pa.binary())], names=["r"])

    factors = stored(rows.mapInArrow(reduce_rows, "r binary"), "factors")
    while (left := factors.count()) > FACTORS_PER_TASK:
        factors = stored(factors.repartition(-(-left // FACTORS_PER_TASK)).mapInArrow(join_factors, "r binary"), "factors")
    found = [np.frombuffer(row.r).reshape(-1, width) for row in factors.collect()]
    r = _triangle(np.vstack([np.zeros((width, width)), *found]))
    return r[:width]


def fit(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learns the whitening from all different grid vectors, or returns None if no vector is usable.

    Vectors of another length than the most frequent one (of equally frequent
    ones, the longest) are left out.  Directions along which nothing varies
    have no component, so there can be fewer than ``components``.
    """
    usable = vectors.where(is_usable(column))
    lengths = usable.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return None
    width = lengths["width"]
    rows = stored(usable.where(F.size(column) == width).select(grid(column).alias("x")).distinct(), "grid-vectors")
    n = rows.count()
    found = _add_up(rows, lambda x: x.sum(0).astype(object), width, "decimal(38,0)")
    sums = tuple(int(found[i]) for i in range(width))
    start = Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), np.zeros(0), 0.0)

    r = triangular_factor(rows, start.centred, width)
    squares, directions = leading_directions(r, components)
    total = float(np.square(r).sum())
    model = Whitening(n, sums, directions, squares / n, squares / (total or 1.0), 0.0)
    k = len(squares)
    if not k:
        return model
    products = _add_up(rows, lambda x: (lambda z: (z.T @ z).ravel())(model.components(x)), width, "double")
    covariance = np.array([products[i] for i in range(k * k)]).reshape(k, k) / n
    return Whitening(n, sums, directions, squares / n, squares / total, float(np.abs(covariance - np.eye(k)).max()))


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with all columns, and with ``deviation`` and the array ``whitened``.

    Columns that have these two names already are replaced.
    Rows with a null vector, with null, infinite or undefined entries, or with
    another length than the fitted one are left out.
    """
    width = len(model.sums) if model else -1
    rows = vectors.drop("deviation", "whitened").where(is_usable(column) & (F.size(column) == width))
    schema = rows.select("*", F.lit(0).cast("long").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = _matrix(batch.column(batch.num_columns - 1), width)
            z = model.components(x)
            starts = pa.array(np.arange(len(z) + 1) * z.shape[1], pa.int32())
            added = [pa.array(model.deviations(x), pa.int64()), pa.ListArray.from_arrays(starts, pa.array(z.ravel()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=schema.names)

    return rows.withColumns({"_grid": grid(column)}).mapInArrow(run, schema)
