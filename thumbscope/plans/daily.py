"""Sentiment over time: daily series and sustained dips.

Reviews are first aggregated to one row per game and UTC day. Window functions then partition by
game, so partition size is bounded by the number of days regardless of review volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
)

from thumbscope.functions.measures import utc_date
from thumbscope.plans.corpus import recommend_rate, vote_counts

# Minimum reviews to include a day in a series, and the rate (%) below which it is flagged as low.
MIN_REVIEWS_PER_DAY = 10
LOW_RATE_THRESHOLD = 60


def daily_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews and votes per game and ``review_day``, skipping null games and timestamps."""
    dated_reviews = reviews.filter(
        "app_id is not null and timestamp_created is not null"
    )
    return vote_counts(
        dated_reviews, "app_id", utc_date("timestamp_created").alias("review_day")
    )


def build_daily_series(
    counts: DataFrame, min_reviews: int = MIN_REVIEWS_PER_DAY
) -> DataFrame:
    """Compute rates for days with at least ``min_reviews`` reviews and flag low-rate days."""
    return counts.filter(col("n_reviews") >= min_reviews).select(
        "app_id",
        "review_day",
        "n_reviews",
        recommend_rate().alias("rate"),
        coalesce(recommend_rate() < LOW_RATE_THRESHOLD, lit(False)).alias("is_low"),
    )


def daily_rate(reviews: DataFrame, min_reviews: int = MIN_REVIEWS_PER_DAY) -> DataFrame:
    """Build each game's daily series. Missing and low-volume days are not filled in."""
    return build_daily_series(daily_counts(reviews), min_reviews)


def find_most_reviewed_game(reviews: DataFrame) -> int | None:
    """Return the most reviewed game's ID (the lowest on ties), or None if there are no reviews."""
    top_game = (
        vote_counts(reviews, "app_id").orderBy(desc("n_reviews"), "app_id").first()
    )
    return top_game and top_game["app_id"]


def summarize_daily_series(series: DataFrame) -> DataFrame:
    """Return the date range, day count and lowest rate of each game's series."""
    return series.groupBy("app_id").agg(
        *date_range_aggregates(), F.min("rate").alias("lowest_rate")
    )


def date_range_aggregates() -> list[Column]:
    """Return aggregate expressions for ``first_day``, ``last_day`` and ``n_days``."""
    return [
        F.min("review_day").alias("first_day"),
        F.max("review_day").alias("last_day"),
        count("*").alias("n_days"),
    ]


def sentiment_dips(series: DataFrame) -> DataFrame:
    """Find runs of low-rate days and flag whether the series has days before and after each."""
    game_window = Window.partitionBy("app_id").orderBy("review_day")
    return (
        series.withColumns(
            {
                "dip": count_if(~col("is_low")).over(game_window),
                "is_last_day": lead("review_day").over(game_window).isNull(),
            }
        )
        .filter("is_low")
        .groupBy("app_id", "dip")
        .agg(
            *date_range_aggregates(),
            F.sum("n_reviews").alias("n_reviews"),
            F.min("rate").alias("lowest_rate"),
            (col("dip") > 0).alias("has_baseline"),
            (~bool_or("is_last_day")).alias("recovered"),
        )
        .drop("dip")
    )
