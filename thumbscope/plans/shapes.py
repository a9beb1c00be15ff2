"""Distributions of the heavy-tailed measures: review length, playtime and post-review playtime.

Outliers would dominate the means, so these analyses use medians, ranks and densities. Most take
value counts grouped by ``voted_up``, which a study computes once and reuses.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from thumbscope.functions import measures as m
from thumbscope.functions.rates import ROW_WEIGHT_COLUMN, percent
from thumbscope.operators.distributions import (
    linear_histogram,
    log_histogram,
    quantiles,
    count_values,
)
from thumbscope.operators.ranks import mann_whitney, two_sample_counts
from thumbscope.operators.summaries import stack, select_views
from thumbscope.operators.within_group import MIN_PER_SIDE
from thumbscope.runtime import materialize

# Ranges and bin counts for the three distribution charts.
REFUND_HISTOGRAM_BELOW_MINUTES = 600
REFUND_HISTOGRAM_BINS = 40
AFTER_DENSITY_MAX_MINUTES = 1200
AFTER_DENSITY_BINS = 40
LENGTH_DENSITY_DECADES = 3.5
LENGTH_DENSITY_BINS = 44

MEASURES = ("after", "length")
WINSOR_QUANTILE = Fraction(9, 10)
REPORTED_PERCENTILES = (25, 50, 75, 90, 99)


def count_review_lengths(reviews: DataFrame) -> DataFrame:
    """Count reviews by ``voted_up`` and length. Unlike the other counts, this keeps null votes."""
    return reviews.groupBy("voted_up", m.review_length().alias("value")).agg(
        count("*").alias("n")
    )


def count_playtime_after_review(reviews: DataFrame) -> DataFrame:
    """Count reviews by ``voted_up`` and minutes played after the review."""
    return count_values(reviews, ["voted_up"], m.minutes_after_review())


def with_measures(reviews: DataFrame) -> DataFrame:
    """Add the ``MEASURES`` columns: minutes played after the review and review length."""
    return reviews.withColumns(
        dict(zip(MEASURES, (m.minutes_after_review(), m.review_length())))
    )


def extract_measure_counts(preaggregated: DataFrame, by: Sequence[str]) -> DataFrame:
    """Extract the pre-aggregated ``MEASURES`` views as value counts by ``measure`` and ``by``."""
    counts = select_views(preaggregated, *MEASURES).select(
        "view", *by, coalesce(*MEASURES), ROW_WEIGHT_COLUMN
    )
    return counts.toDF("measure", *by, "value", "n").dropna()


def _drop_null_votes(df: DataFrame) -> DataFrame:
    return df.filter("voted_up is not null")


def _summarize_by_sentiment(
    counts: DataFrame, lower_bound: int, upper_bound: int
) -> DataFrame:
    """Return ``n``, ``median`` and out-of-bounds counts ``n_low`` and ``n_high`` per sentiment."""
    with_tail_counts = _drop_null_votes(counts).selectExpr(
        "*",
        f"if(value < {lower_bound}, n, 0) as n_low",
        f"if(value > {upper_bound}, n, 0) as n_high",
    )
    return quantiles(with_tail_counts, ["voted_up"], subsets=["n_low", "n_high"])


def _sentiment_pivot_columns(**values: Column) -> list[Column]:
    conditions = {"pos": F.col("voted_up"), "neg": ~F.col("voted_up")}
    return [
        F.max(when(condition, value)).alias(f"{name}_{suffix}")
        for name, value in values.items()
        for suffix, condition in conditions.items()
    ]


def compare_length_by_sentiment(length_counts: DataFrame) -> DataFrame:
    """Return one row comparing median length and short and long review shares by sentiment."""
    n = F.col("n")
    n_short = F.col("n_low")
    is_pos = F.col("voted_up").cast("int")
    pivot_cols = _sentiment_pivot_columns(
        median=F.col("median"),
        short=percent(n_short, n),
        long=percent(F.col("n_high"), n),
    )
    summary = _summarize_by_sentiment(
        length_counts, m.SHORT_REVIEW_BELOW, m.LONG_REVIEW_ABOVE
    ).agg(
        *pivot_cols,
        percent(F.sum(n_short * is_pos), F.sum(n_short)).alias("short_rate"),
        percent(F.sum(n * is_pos), F.sum(n)).alias("overall_rate"),
    )
    median_cols = summary.columns[:2]
    other_cols = summary.columns[2:]
    return summary.selectExpr(
        *median_cols, "try_divide(median_neg, median_pos) as ratio", *other_cols
    )


def compare_playtime_after_by_sentiment(playtime_counts: DataFrame) -> DataFrame:
    """Return one row comparing median post-review hours, churn and retention by sentiment."""
    return _summarize_by_sentiment(
        playtime_counts, m.STOPPED_BELOW_MINUTES, m.STAYED_ABOVE_MINUTES
    ).agg(
        *_sentiment_pivot_columns(
            median=m.minutes_to_hours(F.col("median")),
            stopped=percent(F.col("n_low"), F.col("n")),
            stayed=percent(F.col("n_high"), F.col("n")),
        )
    )


def winsorized_medians(
    length_counts: DataFrame, cap_quantile: Fraction = WINSOR_QUANTILE
) -> DataFrame:
    """Compute raw and winsorized medians per sentiment from materialized length counts."""
    overall = length_counts.groupBy("value").agg(F.sum("n").alias("n"))
    cap = lit(quantiles(overall, [], {"cap": cap_quantile}).first()["cap"]).cast(
        "double"
    )
    with_capped_counts = _drop_null_votes(length_counts).withColumn(
        "n_capped", F.col("n") * (F.col("value") > cap).cast("int")
    )
    # Capping preserves order, so the capped median comes from the same two middle values.
    capped_median = (
        least(F.col("median_below"), cap) + least(F.col("median_above"), cap)
    ) / 2
    return quantiles(with_capped_counts, ["voted_up"], subsets=["n_capped"]).select(
        "voted_up",
        F.col("n").alias("n_reviews"),
        cap.alias("cap"),
        "n_capped",
        F.col("median").alias("median_full"),
        capped_median.alias("median_capped"),
    )


def length_density(length_counts: DataFrame) -> DataFrame:
    """Compute the log-binned length density per sentiment, treating empty reviews as length 1."""
    clipped = _drop_null_votes(length_counts).withColumn(
        "value", greatest("value", lit(1))
    )
    bins = log_histogram(
        clipped, ["voted_up"], LENGTH_DENSITY_DECADES, LENGTH_DENSITY_BINS
    )
    return bins.selectExpr(
        "voted_up",
        "bin_no",
        "lo as lo_chars",
        "hi as hi_chars",
        "n as n_reviews",
        "density",
    )


def after_review_density(playtime_counts: DataFrame) -> DataFrame:
    """Compute the density of post-review hours per sentiment; the last bin includes overflow."""
    clipped = playtime_counts.withColumn(
        "value", least("value", lit(AFTER_DENSITY_MAX_MINUTES))
    )
    bins = linear_histogram(
        clipped, ["voted_up"], 0, AFTER_DENSITY_MAX_MINUTES, AFTER_DENSITY_BINS
    )
    return bins.select(
        "voted_up",
        "bin_no",
        m.minutes_to_hours(F.col("lo")).alias("lo_hours"),
        F.col("n").alias("n_reviews"),
        (F.col("density") * m.MINUTES_PER_HOUR).alias("density"),
    )


def count_refunder_playtimes(reviews: DataFrame) -> DataFrame:
    """Count reviews of refunded purchases by playtime and materialize the result."""
    return materialize(
        count_values(reviews.filter("refunded"), [], F.col("playtime_at_review"))
    )


def refund_playtime_histogram(refunder_counts: DataFrame) -> DataFrame:
    """Bin refunder playtimes under ten hours over their observed range."""
    in_range = refunder_counts.filter(F.col("value") < REFUND_HISTOGRAM_BELOW_MINUTES)
    low, high = (
        bound or 0 for bound in in_range.agg(F.min("value"), F.max("value")).first()
    )
    padding = m.MINUTES_PER_HOUR // 2 if low == high else 0
    return linear_histogram(
        in_range, [], low - padding, high + padding, REFUND_HISTOGRAM_BINS
    ).select(
        "bin_no",
        m.minutes_to_hours(F.col("lo")).alias("lo_hours"),
        m.minutes_to_hours(F.col("hi")).alias("hi_hours"),
        F.col("n").alias("n_reviews"),
    )


def length_rank_test(length_counts: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test of whether negative reviews are longer than positive ones."""
    samples = (
        _drop_null_votes(length_counts)
        .groupBy("value")
        .agg(
            expr("sum(n) as n"),
            expr("sum(if(voted_up, 0, n)) as n_first"),
            expr("sum(if(voted_up, n, 0)) as n_second"),
        )
    )
    return mann_whitney(samples).withColumnsRenamed(
        {"n_first": "n_neg", "n_second": "n_pos"}
    )


def length_effect_by_game(
    reviews: DataFrame, min_per_side: int = MIN_PER_SIDE
) -> DataFrame:
    """Compute, per game, the probability that a negative review is longer than a positive one."""
    samples = two_sample_counts(
        reviews, ["app_id"], m.review_length(), ~F.col("voted_up")
    )
    return (
        mann_whitney(samples, ["app_id"])
        .filter(least("n_first", "n_second") >= min_per_side)
        .selectExpr(
            "app_id",
            "n_first as n_neg",
            "n_second as n_pos",
            "u",
            "effect_size",
            "effect_size > 0.5 as holds",
        )
    )


def approx_metric_quantiles(
    reviews: DataFrame,
    percentiles: Sequence[int] = REPORTED_PERCENTILES,
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles of three measures per sentiment, to a rank error of 1 / ``accuracy``."""
    metrics = {
        "playtime_at_review": F.col("playtime_at_review"),
        "minutes_after": m.minutes_after_review(),
        "review_length": m.review_length(),
    }
    values = stack(
        "metric", {name: {"value": col.cast("double")} for name, col in metrics.items()}
    )
    estimates = percentile_approx("value", [pct / 100 for pct in percentiles], accuracy)
    per_percentile = explode(
        map_from_arrays(lit(list(percentiles)), F.col("estimates"))
    )
    return (
        _drop_null_votes(reviews)
        .select("voted_up", values)
        .filter("value is not null")
        .groupBy("metric", "voted_up")
        .agg(count("*").alias("n_values"), estimates.alias("estimates"))
        .select("*", per_percentile.alias("pct", "estimate"))
        .select("metric", "voted_up", "pct", "n_values", "estimate")
    )
