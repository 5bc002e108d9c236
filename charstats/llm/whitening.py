"""Whitening of embedding vectors: uncorrelated components of variance 1.

The covariance of two dimensions follows from three variances, those of each
dimension and of their sum: 2 cov(a, b) = var(a + b) - var(a) - var(b). So the
cluster only adds up squares, exactly, and the small matrix they give is taken
apart on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from charstats.llm.stored import stored, working_tables
from charstats.llm.vectors import matrix

_SLICE = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; ``components`` holds a unit vector per row, by falling ``variances``."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / max(np.trace(self.covariance), np.finfo(float).tiny)

    def weights(self, count: int) -> np.ndarray:
        """The first ``count`` components over the root of their variance; NaN where all vectors agree."""
        variances = self.variances[:count]
        negligible = variances <= self.variances.max(initial=0) * len(self.sums) * np.finfo(float).eps
        return self.components[:count] / np.sqrt(np.where(negligible, np.nan, variances))[:, None]

    def identity_error(self, count: int) -> float:
        """The largest entry by which the covariance of the first ``count`` whitened components misses the identity."""
        weights = self.weights(count)
        weights = weights[~np.isnan(weights).any(axis=1)]
        return float(np.abs(weights @ self.covariance @ weights.T - np.eye(len(weights))).max(initial=0))

    def column(self, x: Column | str, count: int) -> Column:
        """``array<double>``: the first ``count`` whitened components of each vector, NULL for a NULL vector; NaN where all agree."""
        weights, mean = self.weights(count), np.array([s / self.n for s in self.sums])

        @arrow_udf("array<double>")
        def whitened(vectors: pa.Array) -> pa.Array:
            values = (weights @ (matrix(vectors, len(mean)) - mean[:, None])).T
            ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * len(weights))
            return pa.ListArray.from_arrays(ends, pa.array(values.ravel()), mask=vectors.is_null())

        return whitened(x)


def _sums(x: np.ndarray) -> Iterator[np.ndarray]:
    yield x.sum(axis=1)


def _pair_squares(z: np.ndarray) -> Iterator[np.ndarray]:
    """For every dimension, its sum of squares and then those of its sums with each later dimension."""
    for i in range(len(z)):
        pairs = z[i:] + z[i]
        pairs[0] = z[i]
        yield (pairs * pairs).sum(axis=1)


def _totals(vectors: DataFrame, centre: list[int], statistic: Callable[[np.ndarray], Iterator[np.ndarray]]) -> list[int]:
    """The numbers that ``statistic`` gives for the vectors less ``centre``, added up over all vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                z = matrix(batch["x"].slice(start, _SLICE), len(centre)) - np.array(centre)[:, None]
                if 4 * _SLICE * int(np.abs(z).max(initial=0)) ** 2 >= 2**63:
                    z = z.astype(object)
                total = total + np.concatenate(list(statistic(z))).astype(object)
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(len(total))), pa.array(map(int, total), pa.decimal128(38))], names=["number", "total"])

    parts = vectors.mapInArrow(add_up, "number long, total decimal(38,0)")
    rows = parts.groupBy("number").agg(F.sum("total").alias("total")).collect()
    return [int(r.total) for r in sorted(rows)]


def fit_whitening(vectors: DataFrame, x: str = "x") -> Whitening:
    """The whitening of the different vectors in column ``x`` (``array<bigint>``); copies count once.

    Sums are exact, so the result does not depend on how the rows are divided.
    Entries may differ from their mean by up to 2^50 or so. NULL vectors do not
    count, and a shorter vector is 0 in the entries it lacks. The driver receives
    one number for each pair of dimensions.
    """
    with working_tables(vectors.sparkSession):
        return _fitted(stored(vectors.select(F.col(x).alias("x")).where("x is not null").distinct(), "different-vectors"))


def _fitted(different: DataFrame) -> Whitening:
    n, width = different.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not width:
        return Whitening(n, [0] * width, np.zeros((width, width)), np.zeros(0), np.zeros((0, width)))
    sums = _totals(different, [0] * width, _sums)
    # Squares are taken about the nearest whole number to the mean, which keeps them exact and small.
    centre = [round(Fraction(s, n)) for s in sums]
    off = [s - n * c for s, c in zip(sums, centre)]
    squares = iter(_totals(different, centre, _pair_squares))
    # n^2 times the variance of each dimension (i, i) and of each sum of two (i, j).
    spread = {(i, j): n * next(squares) - (off[i] + (off[j] if j > i else 0)) ** 2 for i in range(width) for j in range(i, width)}
    covariance = np.zeros((width, width))
    for (i, j), value in spread.items():
        shared = value if i == j else Fraction(value - spread[i, i] - spread[j, j], 2)
        covariance[i, j] = covariance[j, i] = float(Fraction(shared, n * n))
    variances, components = np.linalg.eigh(covariance)
    return Whitening(n, sums, covariance, np.maximum(variances[::-1], 0), components.T[::-1])
