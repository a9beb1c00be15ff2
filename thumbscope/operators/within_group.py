"""Within-group comparisons: measure a contrast per group, then summarize its consistency.

A pooled contrast can be driven entirely by which groups dominate each side. Comparing the two sides
within a group removes that confounding. ``side`` is a boolean column, and rows where it is null are
excluded. Every gap is the false side's statistic minus the true side's.

All gap tables have the same columns: the grouping keys, ``n_true``, ``n_false``, ``stat_true``,
``stat_false`` and ``gap``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, percentile_approx, try_divide

from thumbscope.functions.rates import (
    ROW_WEIGHT_COLUMN,
    row_weight,
    nan_to_null,
    percent,
)
from thumbscope.operators.distributions import quantiles, count_values
from thumbscope.operators.ordering import number_rows
from thumbscope.runtime import materialize

# Minimum sample size on each side for a group's gap to be included.
MIN_PER_SIDE = 30

Support = Literal["values", "rows"]


def _with_side(
    df: DataFrame, by: Sequence[str], side: Column, metric: Column
) -> DataFrame:
    weight = row_weight(df).alias(ROW_WEIGHT_COLUMN)
    rows = df.select(*by, side.alias("side"), metric.alias("metric"), weight)
    return rows.filter(" and ".join(f"`{name}` is not null" for name in (*by, "side")))


def _per_side_aggregates(**aggregates: str) -> list[Column]:
    return [
        expr(f"{aggregate} filter (where side = {side}) as {name}_{side}")
        for name, aggregate in aggregates.items()
        for side in ("true", "false")
    ]


def has_support(
    min_per_side: int = MIN_PER_SIDE, support: Support = "values"
) -> Column:
    """Check whether both sides have enough non-null metric ``values``, or enough ``rows``."""
    count_prefix = {"values": "n", "rows": "rows"}[support]
    return least(f"{count_prefix}_true", f"{count_prefix}_false") >= min_per_side


def _gaps(side_stats: DataFrame, by: Sequence[str], min_per_side: int) -> DataFrame:
    gaps = side_stats.selectExpr(
        *by,
        "n_true",
        "n_false",
        "stat_true",
        "stat_false",
        "stat_false - stat_true as gap",
    )
    return gaps.filter(has_support(min_per_side) & col("gap").isNotNull())


def side_totals(
    df: DataFrame, by: Sequence[str], side: Column, metric: Column
) -> DataFrame:
    """Aggregate per group and side: row count ``rows_*``, non-null count ``n_*`` and ``sum_*``.

    The totals are additive across groups and batches, so pooled and streaming views build on them.
    """
    rows = _with_side(df, by, side, nan_to_null(metric.cast("double")))
    sums = _per_side_aggregates(
        rows=f"sum({ROW_WEIGHT_COLUMN})",
        n=f"sum(nvl2(metric, {ROW_WEIGHT_COLUMN}, 0))",
        sum=f"sum(metric * {ROW_WEIGHT_COLUMN})",
    )
    count_cols = ["rows_true", "rows_false", "n_true", "n_false"]
    return rows.groupBy(*by).agg(*sums).fillna(0, subset=count_cols)


def side_means(scale: float = 1.0) -> dict[str, Column]:
    """Return ``stat_true`` and ``stat_false`` from :func:`side_totals`: means times ``scale``."""
    return {
        f"stat_{side}": try_divide(col(f"sum_{side}") * scale, col(f"n_{side}"))
        for side in ("true", "false")
    }


def mean_gaps(
    df: DataFrame,
    by: Sequence[str],
    side: Column,
    metric: Column,
    *,
    min_per_side: int = MIN_PER_SIDE,
    support: Support = "values",
    scale: float = 1.0,
) -> DataFrame:
    """Compute the difference in means for each group that has enough data on both sides.

    ``support`` selects what ``n_true`` and ``n_false`` count. For a boolean metric, a ``scale`` of
    100 gives rates in percent and gaps in percentage points.
    """
    stats = side_totals(df, by, side, metric).withColumns(side_means(scale))
    if support == "rows":
        stats = stats.withColumns(
            {"n_true": col("rows_true"), "n_false": col("rows_false")}
        )
    return _gaps(stats, by, min_per_side)


def median_gaps(
    df: DataFrame,
    by: Sequence[str],
    side: Column,
    metric: Column,
    *,
    min_per_side: int = MIN_PER_SIDE,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute the difference in medians for each group that has enough values on both sides.

    Medians are exact by default. A nonzero ``rank_error``, given as a fraction of a side's values,
    uses a mergeable quantile sketch per side instead of exact value counts.
    """
    rows = _with_side(df, by, side, metric)
    keys = [*by, "side"]
    if rank_error:
        value = nan_to_null(col("metric").cast("double"))
        estimate = percentile_approx(value, 0.5, round(2 / rank_error))
        medians = rows.groupBy(*keys).agg(
            count(value).alias("n"), estimate.alias("median")
        )
    else:
        medians = quantiles(count_values(rows, keys, col("metric")), keys)
    stats = medians.groupBy(*by).agg(
        *_per_side_aggregates(n="max(n)", stat="max(median)")
    )
    return _gaps(stats, by, min_per_side)


def rank_gaps(gaps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``holds`` (true for a positive gap) and ``gap_rank`` (1 for the lowest gap).

    Gaps equal to six decimals are ordered by group, so floating-point noise does not affect ranks.
    """
    flagged = gaps.withColumn("holds", col("gap") > 0)
    return number_rows(flagged, [F.round("gap", 6), *by], "gap_rank")


def summarize_gaps(gaps: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize how consistently the gaps share a sign, weighting all groups equally.

    Returns ``n_groups``, ``n_holding`` (above 0), ``n_reversed`` (below 0), ``holding_pct`` and
    the exact ``median_gap``.
    """
    gap = col("gap")
    counts = materialize(
        count_values(gaps, by, gap, n_holding=gap > 0, n_reversed=gap < 0)
    )
    return quantiles(counts, by, subsets=["n_holding", "n_reversed"]).select(
        *by,
        col("n").alias("n_groups"),
        "n_holding",
        "n_reversed",
        percent(col("n_holding"), col("n")).alias("holding_pct"),
        col("median").alias("median_gap"),
    )
