"""The findings and their within-game tests.

A pattern is accepted only if it replicates within individual games. Each finding's gap is signed
so that a positive value supports the finding.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    least,
    lit,
    when,
)

from thumbscope.functions import measures as m
from thumbscope.functions.rates import percent
from thumbscope.operators.summaries import (
    merge_summaries,
    stack,
    union_all,
    fill_missing_labels,
)
from thumbscope.operators.within_group import (
    MIN_PER_SIDE,
    has_support,
    mean_gaps,
    median_gaps,
    side_means,
    side_totals,
    summarize_gaps,
)
from thumbscope.plans.corpus import recommend_rate, vote_counts
from thumbscope.runtime import materialize

GAME_KEY = ["app_id"]
FINDINGS = ("refund", "after_review", "length", "library")
SUPPORT_LEVELS = (10, 30, 100, 300)
STEP_CUTS_MINUTES = (60, 120, 180, 240, 300)
STEP_WIDTH_MINUTES = 60

_PERCENT = 100.0


def _rename_side_columns(gaps: DataFrame, statistic: str, **sides: str) -> DataFrame:
    """Rename a gap table's ``true`` and ``false`` columns using finding-specific labels."""
    return gaps.selectExpr(
        "app_id",
        *(f"n_{side} as n_{name}" for name, side in sides.items()),
        *(f"stat_{side} as {statistic}_{name}" for name, side in sides.items()),
        "gap",
    )


def refund_gaps(reviews: DataFrame, min_per_side: int = MIN_PER_SIDE) -> DataFrame:
    """Compute each game's rate gap in percentage points: outside minus inside the refund window."""
    gaps = mean_gaps(
        reviews,
        GAME_KEY,
        m.in_refund_window(),
        col("voted_up"),
        min_per_side=min_per_side,
        scale=_PERCENT,
    )
    return _rename_side_columns(gaps, "rate", under="true", over="false")


def after_review_gaps(
    reviews: DataFrame, min_per_side: int = MIN_PER_SIDE
) -> DataFrame:
    """Compute each game's gap in median hours played after review: positive minus negative."""
    is_negative = ~col("voted_up")
    gaps = median_gaps(
        reviews,
        GAME_KEY,
        is_negative,
        m.minutes_after_review(),
        min_per_side=min_per_side,
    )
    gaps_in_hours = gaps.withColumns(
        {c: m.minutes_to_hours(col(c)) for c in ("stat_true", "stat_false", "gap")}
    )
    return _rename_side_columns(gaps_in_hours, "median", pos="false", neg="true")


def length_gaps(reviews: DataFrame, min_per_side: int = MIN_PER_SIDE) -> DataFrame:
    """Compute each game's gap in median review length, in characters: negative minus positive."""
    is_positive = col("voted_up")
    gaps = median_gaps(
        reviews, GAME_KEY, is_positive, m.review_length(), min_per_side=min_per_side
    )
    return _rename_side_columns(gaps, "median", pos="true", neg="false")


def library_gaps(reviews: DataFrame, min_per_side: int = MIN_PER_SIDE) -> DataFrame:
    """Compute each game's rate gap in percentage points: small minus large library owners."""
    gaps = mean_gaps(
        reviews,
        GAME_KEY,
        m.has_big_library(),
        col("voted_up"),
        min_per_side=min_per_side,
        support="rows",
        scale=_PERCENT,
    )
    return _rename_side_columns(gaps, "rate", small="false", big="true")


def estimate_total_playtime_gaps(
    reviews: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each game's gap in median total minutes played: negative minus positive reviews."""
    side = col("voted_up")
    metric = col("playtime_forever")
    gaps = median_gaps(reviews, GAME_KEY, side, metric, rank_error=rank_error)
    return _rename_side_columns(gaps, "median", pos="true", neg="false")


def summarize_gap_consistency(gaps: DataFrame, *group_cols: str) -> DataFrame:
    """Summarize per-game gaps: ``n_games``, supporting and reversed counts, and the median gap."""
    return summarize_gaps(gaps, group_cols).withColumnRenamed("n_groups", "n_games")


def compute_finding_gaps(
    reviews: DataFrame, min_per_side: int = MIN_PER_SIDE
) -> DataFrame:
    """Return the ``gap`` and ``smaller_side`` for each ``finding`` and qualifying game.

    The reviews are scanned once for the two rate gaps and once for the two median gaps.
    """
    group_cols = ["finding", *GAME_KEY]
    vote = col("voted_up")
    finding = col("finding")
    sides = {
        "refund": {"side": m.in_refund_window()},
        "library": {"side": m.has_big_library()},
    }
    stacked_votes = reviews.select("app_id", "voted_up", stack("finding", sides))
    rate_gaps_df = side_totals(
        stacked_votes, group_cols, col("side"), vote
    ).withColumns(side_means(_PERCENT))
    support_sql = (
        "if(finding = 'library', least(rows_true, rows_false), least(n_true, n_false))"
    )
    rate_gaps_df = rate_gaps_df.selectExpr(
        *group_cols, "stat_false - stat_true as gap", f"{support_sql} smaller_side"
    )

    metrics = {
        "after_review": {"side": ~vote, "x": m.minutes_after_review()},
        "length": {"side": vote, "x": m.review_length().cast("bigint")},
    }
    stacked_metrics = reviews.select("app_id", stack("finding", metrics))
    median_gaps_df = median_gaps(
        stacked_metrics, group_cols, col("side"), col("x"), min_per_side=min_per_side
    )
    gap = when(finding == "after_review", m.minutes_to_hours(col("gap"))).otherwise(
        col("gap")
    )
    median_gaps_df = median_gaps_df.select(*group_cols, gap, least("n_true", "n_false"))
    return rate_gaps_df.union(median_gaps_df).filter(
        f"gap is not null and smaller_side >= {min_per_side}"
    )


def build_scorecard(reviews: DataFrame) -> DataFrame:
    """Summarize how consistently each of the four findings holds across games."""
    summary = summarize_gap_consistency(compute_finding_gaps(reviews), "finding").drop(
        "n_reversed"
    )
    return fill_missing_labels(
        summary, {"finding": FINDINGS}, zero=["n_games", "n_holding"]
    )


def build_scorecard_by_genre(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Summarize how consistently each finding holds across the games in each store genre."""
    gaps = materialize(compute_finding_gaps(reviews)).join(
        games.select("app_id", "genres"), "app_id"
    )
    gaps_by_genre = gaps.withColumn("genre", explode(array_distinct("genres")))
    return summarize_gap_consistency(gaps_by_genre, "genre", "finding").drop(
        "n_reversed"
    )


def build_scorecard_by_support(
    reviews: DataFrame, levels: Sequence[int] = SUPPORT_LEVELS
) -> DataFrame:
    """Build the scorecard at several minimum sample sizes per side, as the default is arbitrary."""
    gaps = compute_finding_gaps(reviews, min(levels)).withColumn(
        "min_per_side", explode(lit(list(levels)))
    )
    summary = summarize_gap_consistency(
        gaps.filter("smaller_side >= min_per_side"), "finding", "min_per_side"
    )
    labels = {"finding": FINDINGS, "min_per_side": levels}
    return fill_missing_labels(
        summary, labels, zero=["n_games", "n_holding", "n_reversed"]
    )


def standard_contrasts() -> dict[str, Column]:
    """Return the flags whose effect on the recommendation rate may be confounded by game."""
    return {
        "early_access": col("written_during_early_access"),
        "under_two_hours": m.in_refund_window(),
        "refunded": col("refunded"),
        "free_copy": col("received_for_free"),
    }


def _aggregate_pooled_rates(totals: DataFrame, *group_cols: str) -> DataFrame:
    return totals.groupBy(*group_cols).agg(
        percent(F.sum("sum_true"), F.sum("n_true")).alias("rate_true"),
        percent(F.sum("sum_false"), F.sum("n_false")).alias("rate_false"),
        count_if(has_support(support="rows")).alias("comparable_games"),
        count_if(has_support(support="values")).alias("testable_games"),
    )


def compute_pooled_contrast(reviews: DataFrame, flag: Column) -> DataFrame:
    """Compute the pooled rate on each side of a flag and count games with enough data to compare.

    ``comparable_games`` have enough rows on both sides; ``testable_games`` have enough votes.
    """
    return _aggregate_pooled_rates(
        side_totals(reviews, GAME_KEY, flag, col("voted_up"))
    )


def compare_pooled_and_within_game(
    reviews: DataFrame, contrasts: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compare each contrast's pooled and within-game gaps to detect confounding by game."""
    contrasts = contrasts or standard_contrasts()
    flags = stack(
        "contrast", {name: {"flag": flag} for name, flag in contrasts.items()}
    )
    stacked_votes = reviews.select("app_id", "voted_up", flags)
    totals = materialize(
        side_totals(
            stacked_votes, ["contrast", *GAME_KEY], col("flag"), col("voted_up")
        )
    )
    pooled = _aggregate_pooled_rates(totals, "contrast").selectExpr(
        "contrast",
        "rate_true",
        "rate_false",
        "rate_false - rate_true as pooled_gap",
        "comparable_games",
    )
    rates = side_means(_PERCENT)
    gaps = totals.filter(has_support()).withColumn(
        "gap", rates["stat_false"] - rates["stat_true"]
    )
    within_game = summarize_gap_consistency(gaps, "contrast").drop("holding_pct")
    return fill_missing_labels(
        union_all([pooled, within_game]),
        {"contrast": contrasts},
        zero=["comparable_games", "n_games", "n_holding", "n_reversed"],
    )


def compute_playtime_discontinuities(
    reviews: DataFrame,
    cutoffs: Sequence[int] = STEP_CUTS_MINUTES,
    width: int = STEP_WIDTH_MINUTES,
) -> DataFrame:
    """Compare recommendation rates in the ``width`` minutes before and after each playtime cutoff.

    If the rate simply rises with playtime, the change is similar at every cutoff. An effect of the
    refund deadline itself shows up as a change that stands out from the other cutoffs.
    """
    playtime = col("playtime_at_review")
    cutoff_minutes = col("contrast").cast("int")
    contrasts = {
        str(cutoff): when(
            playtime.between(cutoff - width, cutoff + width - 1), playtime < cutoff
        )
        for cutoff in cutoffs
    }
    reviews_in_range = reviews.filter(
        playtime.between(min(cutoffs) - width, max(cutoffs) + width - 1)
    )
    return compare_pooled_and_within_game(reviews_in_range, contrasts).select(
        cutoff_minutes.alias("cut_minutes"),
        (cutoff_minutes == m.REFUND_WINDOW_MINUTES).alias("is_deadline"),
        col("rate_true").alias("rate_before"),
        col("rate_false").alias("rate_after"),
        "pooled_gap",
        "n_games",
        "n_holding",
        "median_gap",
    )


def compare_languages_within_game(
    reviews: DataFrame, min_per_side: int = MIN_PER_SIDE
) -> DataFrame:
    """Compare recommendation rates by language, one-vs-rest, both pooled and within games.

    Counts for the rest are the total minus the language's own, which avoids a pairwise self-join.
    """

    def sum_votes(*group_cols: str, suffix: str = "") -> DataFrame:
        return counts.groupBy(*group_cols).agg(
            *(F.sum(c).alias(c + suffix) for c in ("n_voted", "n_up"))
        )

    counts = materialize(
        vote_counts(reviews.filter("voted_up is not null"), "app_id", "language")
    )
    n_others = col("n_voted_all") - col("n_voted")
    gap = percent(col("n_up_all") - col("n_up"), n_others) - recommend_rate()

    corpus_totals = sum_votes(suffix="_all").first().asDict()
    pooled = sum_votes("language").withColumns(
        {c: lit(n or 0) for c, n in corpus_totals.items()}
    )
    gaps = (
        counts.filter(col("n_voted") >= min_per_side)
        .join(sum_votes("app_id", suffix="_all"), "app_id")
        .filter(n_others >= min_per_side)
        .withColumn("gap", gap)
    )
    within_game = summarize_gap_consistency(gaps, "language").selectExpr(
        "language", "n_games", "n_holding as n_harsher", "median_gap"
    )
    return merge_summaries(
        pooled.select("language", gap.alias("pooled_gap")), within_game, by=["language"]
    ).fillna(0, subset=["n_games", "n_harsher"])
