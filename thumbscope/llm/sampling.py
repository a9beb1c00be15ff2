"""Deterministic sampling based on hashes of row content, so task retries give the same result."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, shiftrightunsigned, xxhash64

from thumbscope.operators.joins import lookup
from thumbscope.runtime import materialize


def uniform(key: Column | str, salt: str, seed: int = 0) -> Column:
    """Hash ``key`` to a uniform value strictly between 0 and 1, independently for each salt."""
    bits = shiftrightunsigned(xxhash64(lit(salt), lit(seed), key), 12)
    return (bits + 0.5) / float(1 << 52)


def collect_sample(df: DataFrame, key: str, n_rows: int, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` of the ``n_rows`` rows in ``df``, in reproducible random order."""
    rand = uniform(key, "sample")
    return (
        df.filter(rand * n_rows < 2 * max_rows).orderBy(rand).limit(max_rows).toArrow()
    )


def training_sample(df: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct (key, label) pairs, roughly balanced across labels.

    Returns ``key``, ``label`` and ``weight``, the number of input rows a sampled row represents.
    Rows with a null key or label are dropped.
    """
    valid_rows = df.select(key, label).dropna()
    counts = materialize(valid_rows.groupBy(label).count())
    per_label = max_rows / max(counts.count(), 1)
    weights = counts.select(
        label, greatest(col("count") / per_label, lit(1)).alias("weight")
    )
    scaled_rand = uniform(key, "training") * col("weight")
    sampled = lookup(valid_rows, weights, label).filter(scaled_rand < 1).distinct()
    return materialize(
        sampled.orderBy(scaled_rand, label).limit(max_rows).select(key, label, "weight")
    )
