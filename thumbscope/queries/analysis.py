"""Queries on the processed tables: profiles, within-game tests, distributions and studies."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from thumbscope.functions.measures import is_created_as_of, review_length
from thumbscope.functions.scope import Scope
from thumbscope.jobs.analyse import write_study
from thumbscope.operators.ranks import with_mid_ranks
from thumbscope.operators.summaries import stack
from thumbscope.operators.within_group import rank_gaps
from thumbscope.plans import (
    bombs,
    corpus,
    daily,
    findings,
    games,
    influence,
    shapes,
    studies,
    trends,
    waves,
)
from thumbscope.runtime import materialize, new_run_folder
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import read_table, read_tables

# Fixed as-of timestamp that keeps query results reproducible.
COLLECTED_AT = datetime(2025, 10, 1, tzinfo=UTC)

SCOPES = {
    "everything": Scope(),
    "english_store": Scope(language="english", steam_purchase=True),
    "negative_elsewhere": Scope(steam_purchase=False, voted_up=False),
}


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def _read_reviews_and_games(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "reviews", "games")


def _publish_study(study: studies.Study, name: str) -> DataFrame:
    spark = study.summary.sparkSession
    return write_study(study, TableStore(spark, new_run_folder(spark, name)))


def filter_review_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reviews matching each of three language, purchase channel and sentiment scopes."""
    columns = ["recommendationid", "app_id", "language", "steam_purchase", "voted_up"]
    scopes = stack(
        "scope_name",
        {name: {"passes": scope.condition()} for name, scope in SCOPES.items()},
    )
    scoped = _reviews(spark, data_dir).select(scopes, *columns)
    return scoped.filter("passes").drop("passes")


def recent_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's latest reviews, up to the sample cap."""
    reviews = _reviews(spark, data_dir).select(
        "recommendationid", "app_id", "timestamp_created"
    )
    return corpus.get_latest_reviews(reviews)


def review_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each review's measures, buckets and cohort flags."""
    return corpus.review_measures(_reviews(spark, data_dir))


def language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's review count, share, recommend rate and rank."""
    return corpus.language_profile(_reviews(spark, data_dir))


def default_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows equal to each column's mode to identify near-constant columns."""
    return corpus.default_value_share(_reviews(spark, data_dir))


def rate_by_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommend rate by playtime at review."""
    return corpus.rate_by_playtime(_reviews(spark, data_dir))


def rate_by_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recommend rate by library size for public profiles."""
    return corpus.rate_by_library(_reviews(spark, data_dir))


def refund_gap_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by how much lower their recommend rate is within the refund window."""
    return rank_gaps(findings.refund_gaps(_reviews(spark, data_dir)), findings.GAME_KEY)


def after_review_gap_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by the post-review playtime gap between positive and negative reviewers."""
    return rank_gaps(
        findings.after_review_gaps(_reviews(spark, data_dir)), findings.GAME_KEY
    )


def length_gap_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by how much longer their negative reviews are."""
    return rank_gaps(findings.length_gaps(_reviews(spark, data_dir)), findings.GAME_KEY)


def library_gap_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by how much lower their recommend rate is among owners of large libraries."""
    return rank_gaps(
        findings.library_gaps(_reviews(spark, data_dir)), findings.GAME_KEY
    )


def findings_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games in which each of the four findings holds."""
    return findings.build_scorecard(_reviews(spark, data_dir))


def findings_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games in which each finding holds, by store genre."""
    return findings.build_scorecard_by_genre(*_read_reviews_and_games(spark, data_dir))


def findings_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the findings' sensitivity to the minimum sample size per comparison group."""
    return findings.build_scorecard_by_support(_reviews(spark, data_dir))


def refund_deadline_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rate discontinuity at the refund deadline with those at other playtimes."""
    return findings.compute_playtime_discontinuities(_reviews(spark, data_dir))


def pooled_vs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four contrasts for confounding by game."""
    return findings.compare_pooled_and_within_game(_reviews(spark, data_dir))


def game_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by their leave-one-out influence on each pooled finding."""
    return influence.compute_game_influence(_reviews(spark, data_dir))


def language_within_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each language's recommend rate with other reviews of the same games."""
    return findings.compare_languages_within_game(_reviews(spark, data_dir))


def game_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's sample and store-wide rates with its price and critic score."""
    return games.compute_game_rates(*_read_reviews_and_games(spark, data_dir))


def collection_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each game's review history the collected sample covers."""
    return games.compute_collection_coverage(
        *_read_reviews_and_games(spark, data_dir), COLLECTED_AT
    )


def game_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations of game recommend rates with price and critic score."""
    return games.rank_correlations(*_read_reviews_and_games(spark, data_dir))


def rate_by_catalog_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommend rates across the catalog's genres, price tiers and tags."""
    return games.compute_rates_by_catalog_segment(
        *read_tables(spark, data_dir, "reviews", "game_catalog")
    )


def winsorized_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare median lengths by sentiment before and after winsorizing at the 90th percentile."""
    return shapes.winsorized_medians(
        materialize(shapes.count_review_lengths(_reviews(spark, data_dir)))
    )


def refund_playtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the playtime histogram for reviewers who refunded the game."""
    return shapes.refund_playtime_histogram(
        shapes.count_refunder_playtimes(_reviews(spark, data_dir))
    )


def after_review_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of hours played after the review, per sentiment."""
    return shapes.after_review_density(
        shapes.count_playtime_after_review(_reviews(spark, data_dir))
    )


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-binned distribution of review length, per sentiment."""
    return shapes.length_density(shapes.count_review_lengths(_reviews(spark, data_dir)))


def mid_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every review in the corpus by length and by playtime, averaging ties."""
    measures = _reviews(spark, data_dir).select(
        "recommendationid", review_length().alias("review_length"), "playtime_at_review"
    )
    rank_cols = {"length_rank": "review_length", "playtime_rank": "playtime_at_review"}
    return with_mid_ranks(measures, rank_cols).drop("playtime_at_review")


def length_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the one-sided Mann-Whitney test that negative reviews are longer."""
    return shapes.length_rank_test(
        shapes.count_review_lengths(_reviews(spark, data_dir))
    )


def length_effect_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Mann-Whitney effect size for review length within each game."""
    return shapes.length_effect_by_game(_reviews(spark, data_dir))


def daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's daily recommend rate and flag low-rate days."""
    return daily.daily_rate(_reviews(spark, data_dir))


def daily_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the date range and minimum rate of each game's daily series."""
    return daily.summarize_daily_series(daily_rate(spark, data_dir))


def sentiment_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's runs of low-rate days, and whether their onset and recovery are observed."""
    return daily.sentiment_dips(daily_rate(spark, data_dir))


def review_bomb_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect review bombs in each game's full history, falling back to its collected sample."""
    history, collected = read_tables(spark, data_dir, "review_history", "reviews")
    return _publish_study(bombs.review_bombs(history, collected, COLLECTED_AT), "bombs")


def review_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect negative review waves, pooling neighbouring days to support low-volume games."""
    columns = "app_id", "timestamp_created", "voted_up"
    collected, history = read_tables(spark, data_dir, "reviews", "review_history")
    reviews = collected.select(*columns).union(history.select(*columns))
    return waves.detect_review_waves(reviews.filter(is_created_as_of(COLLECTED_AT)))


def sentiment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each game's long-term trend and compare its recent and lifetime recommend rates."""
    history = read_table(spark, data_dir, "review_history")
    return _publish_study(
        trends.analyze_sentiment_trends(history, COLLECTED_AT), "trends"
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author and game counts overall, per language and per month."""
    return corpus.approx_distinct_authors(_reviews(spark, data_dir))


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the heavy-tailed measures per sentiment, with a bounded rank error."""
    return shapes.approx_metric_quantiles(_reviews(spark, data_dir))


def approx_median_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the within-game test on total playtime using approximate medians."""
    return findings.estimate_total_playtime_gaps(_reviews(spark, data_dir))


def report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's 14 headline metrics."""
    return studies.report_facts(_reviews(spark, data_dir))


def report_figure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data series for the report's five figures to one table and return it."""
    store = TableStore(spark, new_run_folder(spark, "report"))
    series = studies.compute_figure_series(_reviews(spark, data_dir))
    return store.write({"figure_series": series})["figure_series"]


def methodology_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the study of corpus size, language mix and the limits of pooled contrasts."""
    return _publish_study(
        studies.analyze_methodology(*_read_reviews_and_games(spark, data_dir)),
        "methodology",
    )


def refund_window_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the study of reviews written with under two hours of playtime."""
    return _publish_study(
        studies.analyze_refund_window(_reviews(spark, data_dir)), "refund-window"
    )


def after_review_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the study of post-review playtime by sentiment."""
    return _publish_study(
        studies.after_review(_reviews(spark, data_dir)), "after-review"
    )


def review_length_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the study of review length by sentiment."""
    return _publish_study(
        studies.review_length(_reviews(spark, data_dir)), "review-length"
    )


def library_size_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the study of recommend rate by library size."""
    return _publish_study(
        studies.analyze_library_size(_reviews(spark, data_dir)), "library-size"
    )


def set_aside_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the study of hypotheses that were tested and rejected."""
    return _publish_study(
        studies.analyze_rejected_hypotheses(*_read_reviews_and_games(spark, data_dir)),
        "set-aside",
    )
