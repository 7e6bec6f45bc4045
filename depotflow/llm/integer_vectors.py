"""Embeddings as whole numbers, so that distances and products are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 26   # of a component; products and distances of 1000 of them fit into 64 bits


def integer_vectors(vectors: DataFrame, width: int, scale: int = 256, id_col: str = "vec_id",
                    vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``vector`` (``floor(scale * x)`` of each component x, taken as a double) and the columns ``keep``.

    Left out are vectors that are null, have another number of components than
    ``width``, or hold a component that is null, not finite or, scaled, beyond ``LARGEST``.
    """
    def scaled(x):
        return F.floor(x.cast("double") * scale)

    v = F.col(vector_col)
    usable = (F.size(v) == width) & F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).alias("id"), F.transform(v, lambda x: scaled(x).cast("int")).alias("vector"), *keep))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of integer vectors as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``x`` with every row of ``y``."""
    largest = int(np.abs(x).max(initial=0)) * int(np.abs(y).max(initial=0)) * x.shape[1]
    if largest < 1 << 53:                                   # doubles are exact up to there, and much faster
        return (x.astype(float) @ y.T.astype(float)).astype(np.int64)
    return x @ y.T


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The exact squared Euclidean distance of every row of ``x`` to every row of ``y``."""
    return (x * x).sum(1)[:, None] - 2 * products(x, y) + (y * y).sum(1)
