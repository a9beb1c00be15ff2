"""Running totals and row numbers over groups of any size.

A window over a whole group runs in one task. Here each group is split into consecutive blocks:
the window runs within each block, and a much smaller table of block totals supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from thumbscope.runtime import materialize


def block_offsets(
    df: DataFrame, by: Sequence[str], block: str, weights: Sequence[str]
) -> DataFrame:
    """Return one row per group and block, with three sums for each weight ``w``.

    ``w_offset`` sums the preceding blocks, ``w_block`` the current block and ``w_total`` the group.
    """
    window = Window.partitionBy(*by).orderBy(block)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = df.groupBy(*by, block).agg(
        *(F.sum(w).alias(f"{w}_block") for w in weights)
    )
    return blocks.withColumns(
        {
            f"{w}_offset": coalesce(F.sum(f"{w}_block").over(preceding), lit(0))
            for w in weights
        }
        | {f"{w}_total": F.sum(f"{w}_block").over(full_window) for w in weights}
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    block: str,
    order: str,
    weights: Sequence[str],
    block_filter: Column | None = None,
) -> DataFrame:
    """Add ``w_before``, the sum over the group's preceding rows, and ``w_total`` for each weight.

    Rows are ordered by ``block`` and then by ``order``. The group and block columns must not be
    null. ``block_filter`` is a predicate on the columns of :func:`block_offsets`; blocks that do
    not match it are pruned before sorting.
    """
    offsets = block_offsets(df, by, block, weights)
    if block_filter is not None:
        offsets = offsets.filter(block_filter)
    preceding = (
        Window.partitionBy(*by, block)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sums = {
        f"{w}_before": col(f"{w}_offset") + coalesce(F.sum(w).over(preceding), lit(0))
        for w in weights
    }
    temp_cols = [f"{w}_{suffix}" for w in weights for suffix in ("offset", "block")]
    return df.join(offsets, [*by, block]).withColumns(running_sums).drop(*temp_cols)


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a 1-based bigint row number column ``name``, using an ``order`` that has no ties.

    The rows are range-sorted and checkpointed, which fixes each row's partition and position. Only
    one count per partition is collected, to compute the partition offsets. With an empty ``order``,
    the rows are numbered in their existing partitions without a shuffle.
    """
    ordered = df.orderBy(*order) if order else df
    id_cols = {"_part": spark_partition_id(), "_slot": monotonically_increasing_id()}
    indexed = materialize(ordered.withColumns(id_cols))
    partition_stats = sorted(
        indexed.groupBy("_part").agg(count("*"), F.max("_slot")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    running_count = 0
    for partition_id, row_count, max_id in partition_stats:
        running_count += row_count
        offsets[partition_id] = running_count - max_id
    row_number = expr(
        f"_slot + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return indexed.select(*df.columns, row_number.alias(name))
