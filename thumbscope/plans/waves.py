"""Detect negative review waves, including in games with too little daily volume for :mod:`bombs`.

A day is *elevated* (the ``raised`` column) if it and its neighbouring days are significantly more
negative than the game's preceding normal days. The baseline is rolling, so gradual sentiment drift
is not flagged. Nearby elevated days are grouped into a wave, which is kept if it is large and
statistically significant. The periods before and after a wave determine its ``kind``:

* ``bomb``: normal days precede it, and sentiment recovers at least halfway afterwards.
* ``shift``: sentiment does not recover, so this is a lasting change rather than a temporary wave.
* ``ongoing``: too few reviews follow it to distinguish a bomb from a shift.
* ``opening``: too few reviews precede it, so the following days serve as the baseline.

``is_bomb`` is true for a bomb, and for an ongoing wave with a spike in review volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from thumbscope.plans.daily import daily_counts, date_range_aggregates


@dataclass(frozen=True)
class WaveThresholds:
    """Thresholds for detecting waves and classifying them as review bombs."""

    day_z: float = 2.0
    day_drop_points: float = 10.0
    quiet_days_bridged: int = 2
    wave_z: float = 5.0
    min_drop_points: float = 15.0
    min_excess_negatives: float = 10.0
    flood_ratio: float = 2.0
    # Size of the baseline's lookback or lookahead window, counting only days with reviews.
    baseline_days: int = 42
    min_baseline_days: int = 7
    min_baseline_reviews: int = 30
    # Counts are pooled over a centred 3-day window, or 7 days if it has fewer reviews than this.
    min_reviews_nearby: int = 10


def detect_review_waves(
    reviews: DataFrame, thresholds: WaveThresholds = WaveThresholds()
) -> DataFrame:
    """Return one row per wave: date range, size relative to the baseline, ``z`` and ``kind``."""
    daily_votes = daily_counts(reviews.filter("voted_up is not null")).selectExpr(
        "app_id",
        "review_day",
        "unix_date(review_day) as day",
        "n_voted as n",
        "n_voted - n_up as neg",
    )
    return _filter_significant_waves(
        _aggregate_candidate_waves(
            _flag_elevated_days(daily_votes, thresholds), thresholds
        ),
        thresholds,
    )


def _game_window() -> WindowSpec:
    return Window.partitionBy("app_id").orderBy("day")


def _day_range_window(start: int, end: int) -> WindowSpec:
    return _game_window().rangeBetween(start, end)


def _neighbouring_day_totals(
    flag_col: str, thresholds: WaveThresholds
) -> dict[str, Column]:
    """Build rolling totals ``before`` and ``after`` each day, excluding flagged days."""

    def sum_over_window(start: int, end: int) -> Column:
        counts = {"n": col("n"), "neg": col("neg"), "days": lit(1)}
        window = _game_window().rowsBetween(start, end)
        sums = {
            name: F.sum(when(~col(flag_col), value)).over(window)
            for name, value in counts.items()
        }
        return struct(*(zeroifnull(value).alias(name) for name, value in sums.items()))

    return {
        "before": sum_over_window(-thresholds.baseline_days, -1),
        "after": sum_over_window(1, thresholds.baseline_days),
    }


def _has_sufficient_baseline(baseline_col: str, thresholds: WaveThresholds) -> Column:
    has_enough_days = col(baseline_col)["days"] >= thresholds.min_baseline_days
    return has_enough_days & (col(baseline_col)["n"] >= thresholds.min_baseline_reviews)


def _select_baseline(thresholds: WaveThresholds) -> Column:
    return coalesce(
        *(
            when(_has_sufficient_baseline(c, thresholds), col(c))
            for c in ("before", "after")
        )
    )


def _flag_elevated_days(
    daily_votes: DataFrame, thresholds: WaveThresholds
) -> DataFrame:
    """Add the baseline negative ``share``, the per-game ``dispersion`` and the ``raised`` flag.

    The first pass estimates the share as an unweighted mean over the surrounding days, making it
    robust to volume spikes. The second uses a trailing baseline where available, excludes the days
    flagged in the first pass, and estimates overdispersion from the unflagged days.
    """
    n = col("n")
    neg = col("neg")
    share = col("share")
    one = lit(1)

    def sum_adaptive_window(count: Column) -> Column:
        has_enough_reviews = (
            F.sum(n).over(_day_range_window(-1, 1)) >= thresholds.min_reviews_nearby
        )
        weekly_sum = F.sum(count).over(_day_range_window(-3, 3))
        return when(
            has_enough_reviews, F.sum(count).over(_day_range_window(-1, 1))
        ).otherwise(weekly_sum)

    margin_of_error = thresholds.day_z * sqrt(
        col("dispersion") * share * (1 - share) / col("near_n")
    )
    margin = greatest(margin_of_error, lit(thresholds.day_drop_points / 100))
    is_elevated = (neg > n * share) & (col("near_neg") / col("near_n") > share + margin)
    centred_window = _game_window().rowsBetween(
        -2 * thresholds.baseline_days, 2 * thresholds.baseline_days
    )
    baseline = _select_baseline(thresholds)
    pearson_residual_sq = try_divide(F.pow(neg - n * share, 2), n * share * (1 - share))
    dispersion = avg(when(~col("raised"), pearson_residual_sq)).over(
        Window.partitionBy("app_id")
    )
    return (
        daily_votes.withColumns(
            {"near_n": sum_adaptive_window(n), "near_neg": sum_adaptive_window(neg)}
        )
        .withColumns({"share": avg(neg / n).over(centred_window), "dispersion": one})
        .withColumn("raised", is_elevated)
        .withColumns(_neighbouring_day_totals("raised", thresholds))
        .withColumn(
            "share", coalesce((baseline["neg"] + 0.5) / (baseline["n"] + 1), share)
        )
        .withColumn("dispersion", greatest(dispersion, one))
        .withColumn("raised", is_elevated)
    )


def _aggregate_candidate_waves(
    daily_votes: DataFrame, thresholds: WaveThresholds
) -> DataFrame:
    """Sessionize elevated days into waves, with totals of non-wave days ``before`` and ``after``."""
    elevated_day = when(col("raised"), col("day"))
    max_gap_days = thresholds.quiet_days_bridged + 1
    prev_elevated = F.max(elevated_day).over(_day_range_window(-max_gap_days, -1))
    next_elevated = F.min(elevated_day).over(_day_range_window(1, max_gap_days))
    flags = {
        "in_wave": col("raised")
        | coalesce(next_elevated - prev_elevated <= max_gap_days, lit(False)),
        "is_onset": col("raised") & prev_elevated.isNull(),
    }
    wave_id = count_if("is_onset").over(_game_window())
    return (
        daily_votes.withColumns(flags)
        .withColumns(
            {"wave": wave_id, **_neighbouring_day_totals("in_wave", thresholds)}
        )
        .filter("in_wave")
        .groupBy("app_id", "wave", "dispersion")
        .agg(
            *date_range_aggregates(),
            F.sum("n").alias("n"),
            F.sum("neg").alias("neg"),
            expr("max_by(review_day, (neg - n * share, -day)) as peak_day"),
            min_by("before", "day").alias("before"),
            max_by("after", "day").alias("after"),
        )
    )


def _filter_significant_waves(
    waves: DataFrame, thresholds: WaveThresholds
) -> DataFrame:
    """Classify waves and keep large ones that pass a likelihood-ratio test against the baseline."""

    def build_log_likelihood_sql(neg_expr: str, total_expr: str) -> str:
        counts = f"({neg_expr})", f"({total_expr} - ({neg_expr}))"
        return " + ".join(
            f"if({k} > 0, {k} * ln({k} / ({total_expr})), 0)" for k in counts
        )

    separate_loglik = f"{build_log_likelihood_sql('neg', 'n')} + {build_log_likelihood_sql('base.neg', 'base.n')}"
    pooled_loglik = build_log_likelihood_sql("neg + base.neg", "n + base.n")
    has_recovered = expr(
        "2 * try_divide(after.neg, after.n) <= neg / n + base.neg / base.n"
    )
    kind = (
        when(~_has_sufficient_baseline("before", thresholds), "opening")
        .when(~_has_sufficient_baseline("after", thresholds), "ongoing")
        .when(has_recovered, "bomb")
        .otherwise("shift")
    )
    classified = waves.withColumn("base", _select_baseline(thresholds)).withColumn(
        "kind", kind
    )
    return classified.selectExpr(
        "app_id",
        "first_day",
        "last_day",
        "peak_day",
        "n_days",
        "n as n_reviews",
        "neg as n_negative",
        "neg - n * (base.neg / base.n) as excess_negative",
        "100D * (n - neg) / n as rate",
        "100D * (base.n - base.neg) / base.n as baseline_rate",
        "try_divide(100D * (after.n - after.neg), after.n) as later_rate",
        "n / n_days * base.days / base.n as volume_ratio",
        f"sqrt(greatest(2 * ({separate_loglik} - ({pooled_loglik})), 0) / dispersion) as z",
        "kind",
        f"kind = 'bomb' or kind = 'ongoing' and volume_ratio >= {thresholds.flood_ratio} as is_bomb",
    ).filter(
        f"z >= {thresholds.wave_z} and baseline_rate - rate >= {thresholds.min_drop_points}"
        f" and excess_negative >= {thresholds.min_excess_negatives}"
    )
