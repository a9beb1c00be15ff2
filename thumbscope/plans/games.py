"""Game-level analyses: recommendation rates and how they relate to price, critic score and genre.

Reviews are aggregated to one row per game before any join to avoid skew from popular games.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    when,
    zeroifnull,
)

from thumbscope.functions.measures import is_created_as_of, utc_date
from thumbscope.functions.rates import nan_to_null, percent
from thumbscope.operators.distributions import quantiles
from thumbscope.operators.ranks import spearman
from thumbscope.operators.selection import first_per_key
from thumbscope.operators.summaries import stack, fill_missing_labels
from thumbscope.plans.corpus import recommend_rate, vote_counts
from thumbscope.runtime import materialize


def compute_game_rates(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Return each game's sample and store-wide recommendation rates, price and critic score."""
    n_reviews = zeroifnull("n_reviews")
    population_size = when(col("total_reviews") > 0, col("total_reviews"))
    return games.join(vote_counts(reviews, "app_id"), "app_id", "left").select(
        "app_id",
        "name",
        "price_final_usd",
        "metacritic_score",
        n_reviews.alias("n_reviews"),
        recommend_rate().alias("sample_rate"),
        percent(col("total_positive"), population_size).alias("population_rate"),
        percent(n_reviews, population_size).alias("coverage_pct"),
    )


def compute_collection_coverage(
    reviews: DataFrame, games: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Measure how much of each reviewed game's history was collected, in days and in reviews.

    Reviews are collected newest first up to a cap, so only recent weeks are covered for popular
    games. Historical analysis is reliable only if ``days_unseen``, the days from release to
    ``first_day``, is small. Reviews dated after ``as_of`` (default: now) are counted in
    ``n_future`` and excluded from the date range. ``reviews_unseen`` is null if the store's total
    is less than the collected count.
    """
    created_at = when(is_created_as_of(as_of), col("timestamp_created"))
    date_ranges = reviews.groupBy("app_id").agg(
        count("*").alias("n_reviews"),
        count_if(~is_created_as_of(as_of)).alias("n_future"),
        utc_date(F.min(created_at)).alias("first_day"),
        utc_date(F.max(created_at)).alias("last_day"),
    )
    return date_ranges.join(games, "app_id", "left").selectExpr(
        *date_ranges.columns,
        "datediff(last_day, first_day) + 1 as days_seen",
        "if(first_day < release_date, 0, datediff(first_day, release_date)) as days_unseen",
        "if(total_reviews < n_reviews, null, total_reviews - n_reviews) as reviews_unseen",
    )


def rank_correlations(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Compute Spearman correlations of sample and population rates with price and critic score.

    Price correlations include paid games only.
    """
    price = nan_to_null(col("price_final_usd"))
    factors = {
        "price": {"x": when(price > 0, price)},
        "critic": {"x": col("metacritic_score").cast("double")},
    }
    rates_by_basis = {
        basis: {"y": col(f"{basis}_rate")} for basis in ("sample", "population")
    }
    pairs = compute_game_rates(reviews, games).select(
        stack("factor", factors), stack("basis", rates_by_basis)
    )
    correlations = spearman(pairs, "x", "y", ["factor", "basis"]).withColumnRenamed(
        "n", "n_games"
    )
    return fill_missing_labels(
        correlations, {"factor": factors, "basis": rates_by_basis}, zero=["n_games"]
    )


def compute_rates_by_catalog_segment(
    reviews: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the pooled and median per-game recommendation rates by genre, price tier and tag."""
    segments = catalog.select("app_id", "entry_no", "genre", "price_tier", "tags")
    deduplicated_catalog = first_per_key(segments, ["app_id"], ["entry_no"])
    dimensions = {
        "genre": {"segments": array("genre")},
        "price_tier": {"segments": array("price_tier")},
        "tag": {"segments": array_distinct("tags")},
    }
    group_cols = ["dimension", "segment"]
    rate_histogram = (
        vote_counts(reviews.filter("voted_up is not null"), "app_id")
        .join(deduplicated_catalog, "app_id")
        .select("n_voted", "n_up", stack("dimension", dimensions))
        .withColumn("segment", explode(array_compact("segments")))
        .groupBy(*group_cols, recommend_rate().alias("value"))
        .agg(count("*").alias("n"), *(F.sum(c).alias(c) for c in ("n_voted", "n_up")))
    )
    return quantiles(
        materialize(rate_histogram), group_cols, subsets=["n_voted", "n_up"]
    ).select(
        *group_cols,
        col("n").alias("n_games"),
        col("n_voted").alias("n_reviews"),
        recommend_rate().alias("pooled_rate"),
        col("median").alias("median_game_rate"),
    )
