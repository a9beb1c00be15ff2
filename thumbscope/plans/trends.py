"""Lifetime sentiment per game: the long-term trend, and launch versus recent recommend rates."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, trunc, unix_date

from thumbscope.functions.measures import is_created_as_of
from thumbscope.functions.rates import percent, rate
from thumbscope.operators.selection import top_per_group
from thumbscope.operators.summaries import merge_summaries
from thumbscope.plans.daily import daily_counts
from thumbscope.plans.pages import SAMPLE_CAP
from thumbscope.plans.studies import Study
from thumbscope.runtime import materialize

DAYS_PER_YEAR = 365


def _compute_lifetime_stats(daily_votes: DataFrame) -> DataFrame:
    """Compute each game's date range, rate and least-squares slope, using exact integer sums."""
    n, n_up = (col(name).cast("decimal(19)") for name in ("n_voted", "n_up"))
    day = unix_date("review_day").cast("decimal(7)")
    covariance = F.sum(n) * F.sum(n_up * day) - F.sum(n * day) * F.sum(n_up)
    variance = F.sum(n) * F.sum(n * day * day) - F.sum(n * day) * F.sum(n * day)
    return daily_votes.groupBy("app_id").agg(
        F.sum("n_voted").alias("n_reviews"),
        F.min("review_day").alias("first_day"),
        F.max("review_day").alias("last_day"),
        percent(F.sum("n_up"), F.sum("n_voted")).alias("lifetime_rate"),
        percent(
            DAYS_PER_YEAR * covariance.cast("double"), variance.cast("double")
        ).alias("slope"),
    )


def analyze_sentiment_trends(
    history: DataFrame, as_of: datetime | None = None, end_reviews: int = SAMPLE_CAP
) -> Study:
    """Summarize each game's history in one row, with a ``monthly`` table of counts and rates.

    ``slope`` is the recommend rate trend in percentage points per year. ``launch_rate`` and
    ``recent_rate`` cover the first and last ``end_reviews`` reviews; the latter matches a capped
    fetch. Reviews need a non-null vote and a creation time no later than ``as_of`` (default: now).
    """
    valid_reviews = history.filter(
        col("voted_up").isNotNull() & is_created_as_of(as_of)
    )
    daily_votes = materialize(daily_counts(valid_reviews))

    def compute_top_n_rate(
        sort_fn: Callable[[str], Column], output_col: str
    ) -> DataFrame:
        order = [sort_fn("timestamp_created"), sort_fn("review_id")]
        top_reviews = top_per_group(
            valid_reviews, ["app_id"], order, end_reviews, row_id="review_id"
        )
        return top_reviews.groupBy("app_id").agg(
            rate(top_reviews, col("voted_up")).alias(output_col)
        )

    period_rates = compute_top_n_rate(asc, "launch_rate"), compute_top_n_rate(
        desc, "recent_rate"
    )
    summary = merge_summaries(
        _compute_lifetime_stats(daily_votes), *period_rates, by=["app_id"]
    )
    monthly = daily_votes.groupBy(
        "app_id", trunc("review_day", "month").alias("month")
    ).agg(
        F.sum("n_voted").alias("n_reviews"),
        percent(F.sum("n_up"), F.sum("n_voted")).alias("rate"),
    )
    return Study(
        summary.select(*summary.drop("slope").columns, "slope"), {"monthly": monthly}
    )
