"""Tests for the analyses, using small tables that cover edge cases."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import collect_by_key, collect_dicts, run_sql, table, collect_tuples
from thumbscope.plans import corpus, daily, findings, shapes
from thumbscope.plans.waves import detect_review_waves
from thumbscope.queries import analysis
from thumbscope.runtime import settings

START = datetime(2024, 1, 1, tzinfo=UTC)


def make_votes(up: int, down: int, **columns) -> list[dict]:
    return [{"app_id": 1, "voted_up": n < up} | columns for n in range(up + down)]


def make_daily_votes(day: int, up: int, down: int, app_id: int = 1) -> list[dict]:
    return make_votes(
        up, down, app_id=app_id, timestamp_created=START + timedelta(days=day)
    )


def test_measures_handle_boundaries_nulls_and_extremes_in_non_utc_session(spark):
    rows = [
        dict(
            playtime_at_review=119,
            playtime_forever=100,
            num_games_owned=0,
            review="é\r\n👍",
        ),
        dict(
            playtime_at_review=120,
            num_games_owned=200,
            timestamp_created=START - timedelta(seconds=1),
        ),
        dict(playtime_at_review=-1, playtime_forever=2**63 - 1, num_games_owned=9),
        dict(
            playtime_forever=5,
            timestamp_created=datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
        ),
    ]
    reviews = table(
        spark, "reviews", [row | {"app_id": n} for n, row in enumerate(rows)]
    )
    columns = (
        "review_day",
        "review_length",
        "hours_after",
        "in_refund_window",
        "playtime_bucket",
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_tuples(
            corpus.review_measures(reviews), "app_id", *columns, "library_bucket"
        ) == [
            (0, None, 5, 0.0, True, 60, None),
            (1, date(2023, 12, 31), 0, None, False, 120, 200),
            (2, None, 0, 2**63 / 60, True, None, 1),
            (3, date(1969, 12, 31), 0, None, None, None, None),
        ]


def test_within_game_comparison_detects_simpsons_paradox(spark):
    rows = make_votes(27, 3, refunded=True) + make_votes(240, 60, refunded=False)
    rows += make_votes(90, 210, app_id=2, refunded=True) + make_votes(
        6, 24, app_id=2, refunded=False
    )
    result = findings.compare_pooled_and_within_game(
        table(spark, "reviews", rows), {"x": col("refunded")}
    )
    (row,) = collect_dicts(result)
    assert row["pooled_gap"] > 30
    assert (row["n_games"], row["n_reversed"], row["median_gap"]) == (2, 2, -10)


def test_winsorized_median_interpolates_between_value_and_cap(spark):
    rows = (
        make_votes(9, 0, review="x")
        + make_votes(0, 1, review="xxx")
        + make_votes(0, 1, review="x" * 900)
    )
    rows += [{"voted_up": None, "review": "x" * 13}]
    result = shapes.winsorized_medians(
        shapes.count_review_lengths(table(spark, "reviews", rows))
    )
    assert collect_tuples(result) == [
        (False, 2, 12.0, 1, 451.5, 7.5),
        (True, 9, 12.0, 0, 1.0, 1.0),
    ]


def test_histogram_range_is_widened_for_constant_playtime(spark):
    reviews = table(
        spark, "reviews", make_votes(2, 1, refunded=True, playtime_at_review=90)
    )
    bins = collect_tuples(
        shapes.refund_playtime_histogram(shapes.count_refunder_playtimes(reviews))
    )
    assert (len(bins), bins[0][1], bins[-1][2]) == (40, 1.0, 2.0)
    assert [(row[0], row[3]) for row in bins if row[3]] == [(20, 3)]


def test_mode_distinguishes_large_integers(spark):
    rows = [{"votes_up": n} for n in (2**60, 2**60 + 1, 2**60 + 2, 9, 9, 4, 4, None)]
    modes = corpus.default_value_share(
        table(spark, "reviews", rows), ["votes_up", "votes_funny"]
    )
    assert collect_tuples(modes) == [
        ("votes_funny", None, 0, 8, 0.0),
        ("votes_up", 4.0, 2, 1, 25.0),
    ]


def test_low_volume_and_missing_days_do_not_split_a_dip(spark):
    days = [(0, 1, 9), (1, 9, 0), (5, 5, 5), (6, 6, 4), (7, 0, 10)]
    series = daily.daily_rate(
        table(spark, "reviews", [row for day in days for row in make_daily_votes(*day)])
    )
    columns = ("first_day", "n_days", "lowest_rate", "has_baseline", "recovered")
    assert collect_tuples(daily.sentiment_dips(series), *columns) == [
        (date(2024, 1, 1), 2, 10.0, False, True),
        (date(2024, 1, 8), 1, 0.0, True, False),
    ]


def test_detects_injected_waves_without_false_positives(spark):
    rng = np.random.default_rng(4)
    rows = []
    expected_onsets = {}
    for app_id in range(60):
        negative_share = rng.uniform(0.05, 0.7 if app_id >= 20 else 0.3)
        volume = rng.uniform(3, 12)
        onset = 0 if app_id < 5 else int(rng.integers(25, 60))
        duration = int(rng.integers(3, 20))
        if app_id < 20:
            expected_onsets[app_id] = (START + timedelta(days=onset)).date()
        for day in range(80):
            is_wave = app_id in expected_onsets and onset <= day < onset + duration
            is_sale = app_id >= 40 and 30 <= day < 35
            n = rng.poisson(volume * (5 if is_wave or is_sale else 1))
            down = rng.binomial(n, 0.8 if is_wave else negative_share)
            rows += make_daily_votes(day, n - down, down, app_id)

    waves = collect_by_key(detect_review_waves(table(spark, "reviews", rows)), "app_id")
    assert set(waves) == set(expected_onsets)
    for app_id, onset in expected_onsets.items():
        assert abs(waves[app_id]["first_day"] - onset) <= timedelta(days=4)
        assert waves[app_id]["is_bomb"] == (app_id >= 5)
        assert waves[app_id]["volume_ratio"] > 2


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    segment_rows = run_sql(
        data_dir,
        """
        select unnest(['all', 'language', 'month']) as dimension, steamid, app_id, unnest(
            ['all', language, strftime(timestamp_created at time zone 'UTC', '%Y-%m')]
        ) as segment
        from reviews
        """,
    )
    estimates = collect_tuples(analysis.approx_distinct_reviewers(spark, data_dir))
    segments = {
        (r["dimension"], r["segment"]) for r in segment_rows if r["segment"] is not None
    }
    assert [row[:2] for row in estimates] == sorted(segments)
    for *segment, n_reviews, approx_authors, approx_games in estimates:
        rows = [
            row for row in segment_rows if [row["dimension"], row["segment"]] == segment
        ]
        exact_counts = [
            len({row[name] for row in rows} - {None}) for name in ("steamid", "app_id")
        ]
        assert n_reviews == len(rows)
        assert [approx_authors, approx_games] == pytest.approx(
            exact_counts, rel=0.03, abs=2
        )


def is_within_rank_error(
    values, estimate: float, quantile: float, error: float
) -> bool:
    values = np.array([value for value in values if value is not None])
    return (
        (values < estimate).mean()
        <= quantile + error
        <= (values <= estimate).mean() + 2 * error
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    reviews = run_sql(
        data_dir,
        """
        select *, coalesce(length(review), 0) as review_length,
            if(playtime_forever < playtime_at_review, 0, playtime_forever - playtime_at_review)
                as minutes_after
        from reviews
        """,
    )
    estimates = collect_tuples(analysis.approx_metric_quantiles(spark, data_dir))
    assert len(estimates) == 3 * 2 * 5
    for metric, vote, pct, n_values, estimate in estimates:
        values = [row[metric] for row in reviews if row["voted_up"] == vote]
        assert n_values == len(values) - values.count(None)
        assert is_within_rank_error(values, estimate, pct / 100, 0.001)

    playtimes_by_group = {}
    for row in reviews:
        if row["playtime_forever"] is not None:
            playtimes_by_group.setdefault((row["app_id"], row["voted_up"]), []).append(
                row["playtime_forever"]
            )
    eligible_groups = {
        group for group, values in playtimes_by_group.items() if len(values) >= 30
    }
    gaps = collect_by_key(analysis.approx_median_gaps(spark, data_dir), "app_id")
    assert set(gaps) == {
        app_id
        for app_id, vote in eligible_groups
        if vote and (app_id, False) in eligible_groups
    }
    for app_id, row in gaps.items():
        assert row["gap"] == row["median_neg"] - row["median_pos"]
        for name, vote in (("pos", True), ("neg", False)):
            assert row[f"n_{name}"] == len(playtimes_by_group[app_id, vote])
            assert is_within_rank_error(
                playtimes_by_group[app_id, vote], row[f"median_{name}"], 0.5, 0.01
            )
