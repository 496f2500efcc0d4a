"""Embedding vectors that can be compared: finite components, not all zero."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``embedding`` can take part in a comparison.

    Left out are null and zero vectors, and those with a null or non-finite component.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def by_length(vectors: DataFrame) -> list[DataFrame]:
    """``vectors`` apart by the length of ``embedding``, one table for each model that made them."""
    lengths = [row[0] for row in vectors.select(F.size("embedding")).distinct().collect()]
    return [vectors.where(F.size("embedding") == length) for length in sorted(lengths)]


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), width or (len(flat) // max(len(column), 1)))


def unit(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` scaled to length 1; components of any size are safe."""
    x = x / np.abs(x).max(axis=-1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=-1, keepdims=True))
