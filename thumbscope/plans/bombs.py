"""Detect review bombs: waves of negative reviews that are anomalous for a game's recent history.

Only days with enough votes are included. A day's *baseline* is the rolling median rate of the
preceding days, so it tracks gradual drift and is robust to short bursts of reviews. A *wave* is a
run of consecutive days far below their baselines, and is reported if it is also statistically
significant. The surrounding days determine its ``kind``:

* ``opening``: too few days precede it, so it is measured against the game's whole history.
* ``ongoing``: no day follows it yet.
* ``shift``: the rate stays low afterwards, indicating a lasting change.
* ``bomb``: the rate is normal both before and after it.

Windows run over one game's daily rows, so partition size is bounded by the number of days
regardless of review volume.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    get,
    least,
    lit,
    max_by,
    median,
    min_by,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from thumbscope.functions.measures import is_created_as_of
from thumbscope.functions.rates import percent
from thumbscope.plans.corpus import recommend_rate
from thumbscope.plans.daily import (
    MIN_REVIEWS_PER_DAY,
    daily_counts,
    date_range_aggregates,
)
from thumbscope.plans.studies import Study
from thumbscope.runtime import materialize

# Round before comparing, so that a drop exactly at the threshold is included.
_DECIMALS = 6


@dataclass(frozen=True)
class BombRules:
    """Thresholds for including a day and for flagging a run of days as a wave."""

    min_reviews_per_day: int = MIN_REVIEWS_PER_DAY
    baseline_days: int = 30
    min_baseline_days: int = 7
    drop_points: float = 20.0
    min_z: float = 5.0
    # Caps the rate used for the standard error, which approaches 0 as the baseline nears 100.
    highest_expected_rate: float = 95.0


def _median(rates: Column) -> Column:
    ordered, size = array_sort(rates), F.size(rates)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def _is_below_baseline(rate_col: str, rules: BombRules) -> Column:
    return F.round(col("baseline_rate") - col(rate_col), _DECIMALS) >= rules.drop_points


def baseline_series(counts: DataFrame, rules: BombRules = BombRules()) -> DataFrame:
    """Compute each day's ``rate``, ``baseline_rate`` and forward-looking median ``later_rate``."""
    game_window = Window.partitionBy("app_id")
    day_window = game_window.orderBy("review_day")
    window_cols = {
        "earlier": collect_list("rate").over(
            day_window.rowsBetween(-rules.baseline_days, -1)
        ),
        "later": collect_list("rate").over(
            day_window.rowsBetween(1, rules.baseline_days)
        ),
        "usual": median("rate").over(game_window),
    }
    has_past = F.size("earlier") >= rules.min_baseline_days
    eligible_days = counts.filter(col("n_voted") >= rules.min_reviews_per_day)
    return (
        eligible_days.withColumn("rate", recommend_rate())
        .withColumns(window_cols)
        .select(
            "app_id",
            "review_day",
            col("n_voted").alias("n_reviews"),
            "n_up",
            "rate",
            when(has_past, _median("earlier"))
            .otherwise(col("usual"))
            .alias("baseline_rate"),
            has_past.alias("has_past"),
            _median("later").alias("later_rate"),
        )
        .withColumn("is_low", _is_below_baseline("rate", rules))
    )


def find_waves(series: DataFrame, rules: BombRules = BombRules()) -> DataFrame:
    """Return one row per wave in a :func:`baseline_series`, with its ``z`` score and ``kind``."""
    day_window = Window.partitionBy("app_id").orderBy("review_day")
    runs = (
        series.withColumn("run", count_if(~col("is_low")).over(day_window))
        .filter("is_low")
        .groupBy("app_id", "run")
        .agg(
            *date_range_aggregates(),
            F.sum("n_reviews").alias("n_reviews"),
            percent(F.sum("n_up"), F.sum("n_reviews")).alias("wave_rate"),
            *(
                min_by(name, "review_day").alias(name)
                for name in ("baseline_rate", "has_past")
            ),
            max_by("later_rate", "review_day").alias("later_rate"),
        )
    )
    expected_rate = least("baseline_rate", lit(rules.highest_expected_rate))
    standard_error = sqrt(expected_rate * (100 - expected_rate) / col("n_reviews"))
    kind = (
        when(~col("has_past"), "opening")
        .when(col("later_rate").isNull(), "ongoing")
        .when(_is_below_baseline("later_rate", rules), "shift")
        .otherwise("bomb")
    )
    scored_runs = runs.select(
        *("app_id", "first_day", "last_day", "n_reviews", "wave_rate", "baseline_rate"),
        try_divide(col("wave_rate") - col("baseline_rate"), standard_error).alias("z"),
        kind.alias("kind"),
        (kind == "bomb").alias("is_bomb"),
    )
    return scored_runs.filter(F.round("z", _DECIMALS) <= -rules.min_z)


def review_bombs(
    history: DataFrame,
    collected: DataFrame | None = None,
    as_of: datetime | None = None,
    rules: BombRules = BombRules(),
) -> Study:
    """Detect waves in the reviews up to ``as_of`` and return them with their ``daily_series``.

    Games without a full ``history`` fall back to their ``collected`` reviews.
    """
    counts = daily_counts(history.filter(is_created_as_of(as_of)))
    if collected is not None:
        fallback_counts = daily_counts(collected.filter(is_created_as_of(as_of)))
        history_app_ids = history.select("app_id").distinct()
        counts = counts.unionByName(
            fallback_counts.join(history_app_ids, "app_id", "left_anti")
        )
    series = materialize(baseline_series(counts, rules))
    return Study(find_waves(series, rules), {"daily_series": series})
