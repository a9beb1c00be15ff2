"""Leave-one-out influence analysis: recompute each pooled gap with each game excluded in turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from thumbscope.functions import measures as m
from thumbscope.functions.rates import count_rows, percent, total
from thumbscope.operators.leave_one_out import leave_one_out_medians
from thumbscope.operators.ordering import number_rows
from thumbscope.operators.summaries import preaggregate_views, stack, select_views
from thumbscope.plans.shapes import MEASURES, extract_measure_counts, with_measures
from thumbscope.runtime import materialize

GapExpressions = dict[str, dict[str, Column]]

# For each rate gap, the cohort whose rate is subtracted from that of the remaining reviews.
_HARSHER_COHORTS = {
    "refund": m.in_refund_window,
    "library": m.has_big_library,
    "early_access": lambda: col("written_during_early_access"),
}


def _leave_one_out_rate_gaps(cohorts: DataFrame) -> tuple[DataFrame, GapExpressions]:
    """Return per-game vote counts and rate gaps. Counts are additive, so exclusion is a subtraction."""
    vote = col("voted_up")
    count_exprs = {
        f"{finding}_{in_cohort}_{name}": count_rows(
            cohorts, (col(finding) == in_cohort) & condition
        )
        for finding in _HARSHER_COHORTS
        for in_cohort in (False, True)
        for name, condition in (("up", vote), ("voted", vote.isNotNull()))
    }
    game_counts = materialize(
        cohorts.groupBy("app_id").agg(
            *(expr.alias(c) for c, expr in count_exprs.items())
        )
    )
    pooled_counts = game_counts.agg(
        *(total(name).alias(name) for name in count_exprs)
    ).first()

    def build_gap(finding: str, exclude_game: bool) -> Column:
        def build_rate(in_cohort: bool) -> Column:
            count_cols = f"{finding}_{in_cohort}_up", f"{finding}_{in_cohort}_voted"
            return percent(
                *(
                    lit(pooled_counts[c]) - (col(c) if exclude_game else 0)
                    for c in count_cols
                )
            )

        return build_rate(False) - build_rate(True)

    return game_counts, {
        f: {"pooled_gap": build_gap(f, False), "gap_without": build_gap(f, True)}
        for f in _HARSHER_COHORTS
    }


def _leave_one_out_median_gaps(counts: DataFrame) -> tuple[DataFrame, GapExpressions]:
    """Return each game's leave-one-out ``medians``, for groups it has values in, and median gaps."""
    group_medians = materialize(
        leave_one_out_medians(counts, ["measure", "voted_up"], "app_id")
    )
    pooled_rows = group_medians.filter("app_id is null").collect()
    pooled_medians = {(row.measure, row.voted_up): row.median for row in pooled_rows}
    entries = collect_list(struct(concat_ws(" ", "measure", "voted_up"), "median"))
    game_medians = group_medians.groupBy("app_id").agg(
        map_from_entries(entries).alias("medians")
    )

    def build_gap(measure: str, positive_first: bool, exclude_game: bool) -> Column:
        def get_median(voted_up: bool) -> Column:
            pooled_median = lit(pooled_medians.get((measure, voted_up))).cast("double")
            key = f"{measure} {voted_up}".lower()
            median_without_game = when(
                map_contains_key("medians", key), col("medians")[key]
            )
            return (
                median_without_game.otherwise(pooled_median)
                if exclude_game
                else pooled_median
            )

        return get_median(positive_first) - get_median(not positive_first)

    exclude_flags = {"pooled_gap": False, "gap_without": True}
    return game_medians, {
        "after_review": {
            name: m.minutes_to_hours(build_gap("after", True, exclude))
            for name, exclude in exclude_flags.items()
        },
        "length": {
            name: build_gap("length", False, exclude)
            for name, exclude in exclude_flags.items()
        },
    }


def compute_game_influence(reviews: DataFrame) -> DataFrame:
    """Compute ``pooled_gap`` and leave-one-out ``gap_without`` per finding and game, in one scan.

    Covers the four scorecard findings, pooled across games, and the rejected early access finding.
    ``influence_rank`` 1 is the game whose exclusion changes a finding most. A gap is null if either
    side has no value, and games with a null gap rank last.
    """
    flagged = with_measures(reviews).withColumns(
        {name: flag() for name, flag in _HARSHER_COHORTS.items()}
    )
    group_cols = ["app_id", "voted_up"]
    views = {"cohorts": [*group_cols, *_HARSHER_COHORTS]} | {
        name: [*group_cols, name] for name in MEASURES
    }
    preaggregated = materialize(
        preaggregate_views(flagged.filter("app_id is not null"), views)
    )
    game_counts, rate_gaps = _leave_one_out_rate_gaps(
        select_views(preaggregated, "cohorts")
    )
    game_medians, median_gaps = _leave_one_out_median_gaps(
        extract_measure_counts(preaggregated, group_cols)
    )

    game_stats = game_counts.join(game_medians, "app_id", "left")
    gaps = game_stats.select("app_id", stack("finding", rate_gaps | median_gaps))
    influence = F.round(F.abs(col("gap_without") - col("pooled_gap")), 6)
    ranked = number_rows(
        gaps, ["finding", influence.desc_nulls_last(), "app_id"], "influence_rank"
    )
    # Every finding has one row per game, so its ranks can be derived from the global row number.
    rank_within_finding = (col("influence_rank") - 1) % max(game_counts.count(), 1) + 1
    return ranked.withColumn("influence_rank", rank_within_finding)
