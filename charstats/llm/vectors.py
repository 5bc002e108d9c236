"""Embedding vectors as whole numbers, so that sums and products are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column | str) -> Column:
    """Whether a vector is there and none of its entries is NULL, NaN or infinite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def fixed_point(vector: Column | str, scale: int = 256) -> Column:
    """``array<bigint>``: every entry times ``scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """The vectors as the columns of a matrix, so that each dimension is one run of memory.

    A vector with fewer than ``width`` entries (by default, as many as the
    longest has) is 0 in the others.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return np.ascontiguousarray(values.reshape(len(lengths), width).T)
    filled = np.zeros((width, len(lengths)), np.int64)
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    filled[np.arange(len(values)) - first, np.repeat(np.arange(len(lengths)), lengths)] = values
    return filled
