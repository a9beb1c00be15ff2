"""Rank statistics with ties averaged: mid-ranks, the Mann-Whitney test, AUC and Spearman's rho.

Ranks are computed from value counts, so only distinct values are sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from thumbscope.functions.rates import normal_upper_tail, total
from thumbscope.operators.distributions import with_cumulative_counts, count_values
from thumbscope.operators.joins import Lookup
from thumbscope.runtime import materialize, materialize_all


def with_mid_ranks(
    df: DataFrame,
    rank_cols: Mapping[str, str],
    by: Sequence[str] = (),
    centred: bool = False,
) -> DataFrame:
    """Add a within-group mid-rank column for each ``output name: input column`` in ``rank_cols``.

    Null and NaN values are not ranked. ``centred`` subtracts the group's mean rank.
    """
    rank_expr = "n_before + (n - n_total) / 2" if centred else "n_before + (n + 1) / 2"
    rank_tables = materialize_all(
        *(
            with_cumulative_counts(count_values(df, by, col(column)), by).select(
                *by, col("value").alias(column), expr(rank_expr).alias(name)
            )
            for name, column in rank_cols.items()
        )
    )
    result = df
    for column, rank_table in zip(rank_cols.values(), rank_tables):
        result = Lookup(rank_table, [*by, column]).join(result, "left", same_keys=df)
    return result.select(*df.columns, *rank_cols)


def two_sample_counts(
    df: DataFrame, by: Sequence[str], value: Column, in_first: Column
) -> DataFrame:
    """Count rows per ``value``: ``n_first`` if ``in_first`` is true, ``n_second`` if false."""
    counts = count_values(df.filter(in_first.isNotNull()), by, value, n_first=in_first)
    return counts.withColumn("n_second", col("n") - col("n_first"))


def mann_whitney(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Test, per group of two-sample value counts, whether the first sample tends to be larger.

    ``u`` is the number of pairs in which the first sample's value is larger, with ties counted as
    half, and is computed without enumerating pairs. ``effect_size`` is ``u`` as a fraction of all
    pairs, which equals the ROC AUC. ``z`` and the one-sided ``p_value`` use the normal
    approximation with tie and continuity corrections. Undefined statistics are null.
    """
    sums = (
        with_cumulative_counts(counts, by, ["n_second"])
        .groupBy(*by)
        .agg(
            total("n_first").alias("n_first"),
            total("n_second").alias("n_second"),
            expr("sum(n_first * (n_second_before + n_second / 2)) as wins"),
            expr("sum(pow(n, 3) - n) as ties"),
            count("*").alias("n_values"),
        )
        .selectExpr(
            "*",
            "double(n_first) * n_second as pairs",
            "double(n_first + n_second) as n",
        )
    )
    variance = "pairs / 12 * (n + 1 - try_divide(ties, n * (n - 1)))"
    return sums.selectExpr(
        *by,
        "n_first",
        "n_second",
        "if(pairs > 0, wins, null) as u",
        "try_divide(wins, pairs) as effect_size",
        f"if(n_values > 1, try_divide(wins - pairs / 2 - 0.5, sqrt({variance})), null) as z",
    ).withColumn("p_value", normal_upper_tail(col("z")))


def roc_auc(
    df: DataFrame, score: Column, label: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_pos``, ``n_neg`` and exact ``auc`` for a boolean ``label``."""
    stats = mann_whitney(two_sample_counts(df, by, score, label), by)
    return stats.selectExpr(
        *by, "n_first as n_pos", "n_second as n_neg", "effect_size as auc"
    )


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's number of complete pairs ``n`` and their rank correlation ``rho``.

    ``rho`` is null if either column is constant.
    """
    pairs = materialize(df.select(*by, x, y).dropna())
    ranked = with_mid_ranks(pairs, {"_x": x, "_y": y}, by, centred=True)
    rho = expr("try_divide(sum(_x * _y), sqrt(sum(_x * _x) * sum(_y * _y)))")
    return ranked.groupBy(*by).agg(count("*").alias("n"), rho.alias("rho"))
