"""Helpers for vector columns and for converting them to dense matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the minimum ``embedding`` and dropping null ids."""
    by_id = vectors.dropna(subset="vec_id").groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def is_bounded_embedding(limit: Column | float) -> Column:
    """Check that ``embedding`` is non-null and holds only numbers of magnitude below ``limit``."""
    bounded = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < limit
    )
    return coalesce(bounded, lit(False))


def matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a dense matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(column).to_numpy()
    rows = np.zeros((len(lengths), max(width, lengths.max(initial=0))), dtype)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = pc.list_flatten(
        column
    ).to_numpy()
    return np.ascontiguousarray(rows[:, :width])


def normalize_vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, rescaling first to avoid overflow."""
    rows = matrix(column, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
