"""Corpus-level analyses: sample caps, per-review measures, pooled rates and data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    xxhash64,
    year,
)

from thumbscope.functions import measures as m
from thumbscope.functions.rates import (
    count_rows,
    row_weight,
    nan_to_null,
    percent,
    rate,
    total,
)
from thumbscope.operators.ordering import number_rows
from thumbscope.operators.selection import top_per_group
from thumbscope.operators.summaries import stack, fill_missing_labels
from thumbscope.plans.pages import SAMPLE_CAP
from thumbscope.runtime import materialize

TOP_LANGUAGES = 8
PROFILED_COLUMNS = (
    "weighted_vote_score",
    "votes_up",
    "votes_funny",
    "comment_count",
    "num_games_owned",
    "num_reviews",
    "playtime_last_two_weeks",
    "playtime_at_review",
)
# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def get_latest_reviews(reviews: DataFrame, cap: int = SAMPLE_CAP) -> DataFrame:
    """Return the latest ``cap`` reviews per game, numbered by ``recency_rank``."""
    newest_first = [desc_nulls_last("timestamp_created"), "recommendationid"]
    return top_per_group(
        reviews,
        ["app_id"],
        newest_first,
        cap,
        row_id="recommendationid",
        rank="recency_rank",
    )


def review_measures(reviews: DataFrame) -> DataFrame:
    """Derive the measures, buckets and cohort flags of each review."""
    playtime_at_review = col("playtime_at_review")
    return reviews.select(
        "recommendationid",
        "app_id",
        m.utc_date("timestamp_created").alias("review_day"),
        m.review_length().alias("review_length"),
        (m.review_length() < m.SHORT_REVIEW_BELOW).alias("is_short"),
        m.minutes_to_hours(playtime_at_review).alias("hours_at_review"),
        m.minutes_to_hours(m.minutes_after_review()).alias("hours_after"),
        m.in_refund_window().alias("in_refund_window"),
        m.has_public_profile().alias("public_profile"),
        m.bucket_floor(playtime_at_review, m.PLAYTIME_EDGES).alias("playtime_bucket"),
        m.bucket_floor(col("num_games_owned"), m.LIBRARY_EDGES).alias("library_bucket"),
    )


def vote_counts(reviews: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count reviews (``n_reviews``), votes (``n_voted``) and positives (``n_up``) per group."""
    return reviews.groupBy(*group_cols).agg(
        count_rows(reviews).alias("n_reviews"),
        count_rows(reviews, col("voted_up").isNotNull()).alias("n_voted"),
        count_rows(reviews, col("voted_up")).alias("n_up"),
    )


def recommend_rate() -> Column:
    """Return the percentage of positive votes from the columns of :func:`vote_counts`."""
    return percent(col("n_up"), col("n_voted"))


def rate_by_bucket(
    reviews: DataFrame, column: str, edges: Sequence[int], unit: str
) -> DataFrame:
    """Compute the recommendation rate per non-empty bucket ``[lo_<unit>, hi_<unit>)``."""
    value = col(column)
    lower_bound_col = f"lo_{unit}"
    counts = vote_counts(
        reviews.filter(value >= edges[0]),
        m.bucket_floor(value, edges).alias(lower_bound_col),
    )
    upper_bound = m.bucket_ceiling(col(lower_bound_col), edges).alias(f"hi_{unit}")
    return counts.select(
        lower_bound_col, upper_bound, "n_reviews", recommend_rate().alias("rate")
    )


def rate_by_playtime(reviews: DataFrame) -> DataFrame:
    """Compute the recommendation rate by playtime at the time of review."""
    buckets = rate_by_bucket(reviews, "playtime_at_review", m.PLAYTIME_EDGES, "minutes")
    return buckets.withColumn(
        "in_refund_window", col("lo_minutes") < m.REFUND_WINDOW_MINUTES
    )


def rate_by_library(reviews: DataFrame) -> DataFrame:
    """Compute the recommendation rate by library size.

    Private profiles fall below the first bucket and are excluded.
    """
    return rate_by_bucket(reviews, "num_games_owned", m.LIBRARY_EDGES, "games")


def profile_privacy(reviews: DataFrame) -> DataFrame:
    """Count reviews from public and private profiles; library size analyses exclude the latter."""
    games_owned = col("num_games_owned")
    n_reviews = count_rows(reviews)
    n_public = count_rows(reviews, m.has_public_profile())
    n_private = count_rows(reviews, games_owned == 0)
    return reviews.agg(
        n_reviews.alias("n_reviews"),
        n_public.alias("n_public"),
        percent(n_public, n_reviews).alias("public_pct"),
        n_private.alias("n_private"),
        percent(n_private, count_rows(reviews, games_owned.isNotNull())).alias(
            "private_pct"
        ),
    )


def pooled_rates(reviews: DataFrame, **cohorts: Column) -> DataFrame:
    """Return one row with each named cohort's recommendation rate, computed in a single scan."""
    vote = col("voted_up")
    return reviews.agg(
        *(
            rate(reviews, vote, condition).alias(name)
            for name, condition in cohorts.items()
        )
    )


def overview(reviews: DataFrame) -> DataFrame:
    """Return review, game and language counts, English share and overall recommendation rate."""
    n_english = total(when(col("language") == "english", col("n_reviews")))
    return vote_counts(reviews, "app_id", "language").agg(
        total("n_reviews").alias("n_reviews"),
        count_distinct("app_id").alias("n_games"),
        count_distinct("language").alias("n_languages"),
        percent(n_english, F.sum("n_reviews")).alias("english_pct"),
        percent(F.sum("n_up"), F.sum("n_voted")).alias("overall_rate"),
    )


def _most_frequent_first() -> list[Column]:
    return [desc("n_reviews"), asc("language")]


def top_languages(reviews: DataFrame, top_n: int = TOP_LANGUAGES) -> DataFrame:
    """Return the ``top_n`` most frequent languages with their ``n_reviews``."""
    counts = vote_counts(reviews, "language").select("language", "n_reviews")
    return counts.orderBy(*_most_frequent_first()).limit(top_n)


def language_profile(reviews: DataFrame, top_n: int = TOP_LANGUAGES) -> DataFrame:
    """Return each language's review count, share, recommendation rate and frequency rank."""
    counts = materialize(vote_counts(reviews, "language"))
    total_reviews = counts.agg(F.sum("n_reviews")).scalar()
    return number_rows(counts, _most_frequent_first(), "size_rank").select(
        "language",
        "n_reviews",
        percent(col("n_reviews"), total_reviews).alias("share_pct"),
        recommend_rate().alias("rate"),
        col("size_rank").cast("int"),
        (col("size_rank") <= top_n).alias("in_top"),
    )


def default_value_share(
    table: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute each numeric column's mode and its share. A dominant value carries no signal."""
    dtypes = dict(table.dtypes)

    def split_by_numeric_type(name: str) -> dict[str, Column]:
        """Keep integers and floats in separate fields, as doubles lose large-integer precision."""
        if dtypes[name] in ("double", "float"):
            return {"whole": lit(None).cast("bigint"), "real": nan_to_null(col(name))}
        return {"whole": col(name).cast("bigint"), "real": lit(None).cast("double")}

    values = stack(
        "column_name", {name: split_by_numeric_type(name) for name in columns}
    )
    counts = (
        table.select(values, row_weight(table).alias("n"))
        .groupBy("column_name", "whole", "real")
        .agg(F.sum("n").alias("n"))
        .selectExpr("column_name", "coalesce(double(whole), real) as value", "n")
    )
    n_mode = expr("coalesce(max(n) filter (where value is not null), 0)")
    modes = counts.groupBy("column_name").agg(
        expr(
            "min_by(value, (-n, value)) filter (where value is not null) as mode_value"
        ),
        n_mode.alias("n_mode"),
        expr("sum(if(value is null, n, 0)) as n_null"),
        percent(n_mode, F.sum("n")).alias("mode_pct"),
    )
    return fill_missing_labels(
        modes, {"column_name": columns}, zero=["n_mode", "n_null"]
    )


def approx_distinct_authors(reviews: DataFrame) -> DataFrame:
    """Estimate distinct author and game counts overall, per language and per month.

    Fixed-size HyperLogLog sketches are merged across tasks, so no IDs are shuffled.
    """
    day = m.utc_date("timestamp_created")
    month = when(day.isNotNull(), year(day) * 100 + F.month(day))
    null_language = lit(None).cast("string")
    null_month = lit(None).cast("int")
    dimensions = {
        "all": {"label": lit("all"), "month": null_month},
        "language": {"label": col("language"), "month": null_month},
        "month": {"label": null_language, "month": month},
    }

    def estimate_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))

    author_hash = when(col("steamid").isNotNull(), xxhash64("steamid")).alias("author")
    return (
        reviews.select("*", author_hash)
        .select(stack("dimension", dimensions), "author", "app_id")
        .filter("label is not null or month is not null")
        .groupBy("dimension", "label", "month")
        .agg(
            count("*").alias("n_reviews"),
            estimate_distinct("author").alias("reviewers"),
            estimate_distinct("app_id").alias("n_games"),
        )
        .selectExpr(
            "dimension",
            "coalesce(label, format_string('%04d-%02d', month div 100, month % 100)) as segment",
            "n_reviews",
            "reviewers",
            "n_games",
        )
    )
