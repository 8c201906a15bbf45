"""Embedding vectors as whole numbers, so that distances and means are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps between 0 and 1 of a component.
STEPS = 1024
#: Largest size of a whole component: sums of squared differences over 64 components stay below 2**63.
LARGEST = 1 << 27


def whole_vectors(embeddings: DataFrame, dimensions: int, *keep: str) -> DataFrame:
    """``vector`` (array of int: components times ``STEPS``, rounded down) and the columns ``keep``.

    Rows whose ``embedding`` is null, has another number of components, or has one that is
    null or not finite are left out. Components beyond ``LARGEST`` steps are set to it.
    """
    x = F.col("embedding").cast("array<double>")
    broken = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return embeddings.where((F.size("embedding") == dimensions) & ~broken).select(*keep, whole.alias("vector"))


def first_vectors(vectors: DataFrame, order: Column, number: int) -> np.ndarray:
    """The first ``number`` vectors by ``order``, equal places by the vectors themselves; fewer if there are no more."""
    rows = vectors.orderBy(order, "vector").select("vector").limit(number).collect()
    return np.array([r.vector for r in rows], np.int64)


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of equally long lists without nulls, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The reverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], pa.array(matrix.ravel()))


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole vectors: a row per point, a column per other."""
    largest = int(max(np.abs(points).max(initial=0), np.abs(others).max(initial=0)))
    # Floating point multiplies matrices fast, and is exact for whole numbers below 2**53.
    kind = np.float64 if 4 * points.shape[1] * largest**2 < 1 << 53 else np.int64
    a, b = points.astype(kind), others.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
