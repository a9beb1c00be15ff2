"""Deduplication and top-N selection per key, without shuffling all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, pmod, struct, xxhash64

from thumbscope.runtime import get_shuffle_partitions

MAX_TOP_SLICES = 1024


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    payload = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(payload, struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ascending ``order``. Null is treated as a regular key.

    This uses an aggregation, so each task deduplicates its own rows before the shuffle.
    """
    return _one_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ascending ``order``."""
    return _one_per_key(df, keys, order, max_by)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    *,
    row_id: str,
    rank: str = "rank",
) -> DataFrame:
    """Return each group's first ``limit`` rows, numbered from 1 in the column ``rank``.

    Groups are first salted with a hash of the unique ``row_id``. A group's top rows are among the
    top rows of its salt buckets, so the final ranking handles a bounded number of rows per group.
    """

    def take_top(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank, row_number).filter(col(rank) <= limit)

    n_salts = min(2 * get_shuffle_partitions(df.sparkSession), MAX_TOP_SLICES)
    return take_top(take_top(df, *by, pmod(xxhash64(row_id), lit(n_salts))), *by)
