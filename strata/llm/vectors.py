"""Tables of embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(sound, F.lit(False))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The number of entries that most vectors have, the larger one if two are as common; 0 without vectors."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def whole_numbers(vector: Column, scale: int) -> Column:
    """Every entry times `scale`, rounded down, as long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale))


def matrix(vectors: pa.Array, length: int, dtype: type = np.int64) -> np.ndarray:
    """The rows of an Arrow array of equally long lists."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(-1, length)
