"""Tests for findings, studies and trends against hand-computed results on small tables."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    collect_by_key,
    collect_dicts,
    table,
    collect_tuples,
    write_tables,
)
from thumbscope.functions.scope import Scope
from thumbscope.plans import corpus, daily, findings, games, studies, trends
from thumbscope.plans.waves import detect_review_waves
from thumbscope.queries import collection, streams

START = datetime(2024, 1, 1, tzinfo=UTC)


def make_votes(up: int, down: int, app_id: int = 1, **columns) -> list[dict]:
    return [{"app_id": app_id, "voted_up": n < up} | columns for n in range(up + down)]


def make_daily_votes(day: int, up: int, down: int, app_id: int = 1) -> list[dict]:
    return make_votes(up, down, app_id, timestamp_created=START + timedelta(days=day))


@pytest.fixture(scope="module")
def reviews(spark):
    """Build reviews where all four findings hold in game 1 and are reversed in game 2.

    Game 3 is one row below the minimum group size. In game 1, the 30 negative reviewers wrote
    50 characters at 119 minutes, stopped playing, and own 200 games. The 30 positive reviewers
    wrote 10 characters at 120 minutes, played 3 more hours, and own 49 games.
    """
    early_quitter = dict(
        playtime_at_review=119,
        playtime_forever=119,
        review="x" * 50,
        num_games_owned=200,
    )
    retained_player = dict(
        playtime_at_review=120,
        playtime_forever=300,
        review="x" * 10,
        num_games_owned=49,
    )
    early_quitter = early_quitter | dict(language="czech", refunded=True)
    retained_player = retained_player | dict(language="english")
    rows = make_votes(0, 30, 1, **early_quitter) + make_votes(
        30, 0, 1, **retained_player
    )
    rows += make_votes(30, 0, 2, **early_quitter) + make_votes(
        10, 30, 2, **retained_player
    )
    rows += make_votes(0, 29, 3, **early_quitter) + make_votes(
        41, 0, 3, **retained_player
    )
    return table(spark, "reviews", rows)


@pytest.mark.parametrize(
    "finding, gaps_of, expected",
    [
        ("refund", findings.refund_gaps, [100.0, -75.0]),
        ("after_review", findings.after_review_gaps, [3.0, -3.0]),
        ("length", findings.length_gaps, [40.0, -40.0]),
        ("library", findings.library_gaps, [100.0, -75.0]),
    ],
)
def test_gap_is_positive_when_finding_holds(reviews, finding, gaps_of, expected):
    assert collect_tuples(gaps_of(reviews), "app_id", "gap") == list(
        enumerate(expected, start=1)
    )
    finding_gaps = findings.compute_finding_gaps(reviews).filter(
        f"finding = '{finding}'"
    )
    assert collect_tuples(finding_gaps, "app_id", "gap") == list(
        enumerate(expected, start=1)
    )


def test_scorecards_enforce_min_group_size_and_keep_empty_support_levels(
    spark, reviews
):
    assert collect_tuples(findings.build_scorecard(reviews)) == [
        ("after_review", 2, 1, 50.0, 0.0),
        ("length", 2, 1, 50.0, 0.0),
        ("library", 2, 1, 50.0, 12.5),
        ("refund", 2, 1, 50.0, 12.5),
    ]
    by_support = findings.build_scorecard_by_support(reviews, [29, 30, 31]).filter(
        "finding = 'refund'"
    )
    columns = ("min_per_side", "n_games", "n_reversed", "median_gap")
    assert collect_tuples(by_support, *columns) == [
        (29, 3, 1, 100.0),
        (30, 2, 1, 12.5),
        (31, 0, 0, None),
    ]
    game_rows = [dict(app_id=1, genres=["a", "a", "b"]), dict(app_id=2, genres=["b"])]
    games_df = table(spark, "games", game_rows)
    by_genre = findings.build_scorecard_by_genre(reviews, games_df).filter(
        "finding = 'length'"
    )
    assert collect_tuples(by_genre, "genre", "n_games", "median_gap") == [
        ("a", 1, 40.0),
        ("b", 2, 0.0),
    ]


def test_headline_metrics(reviews):
    assert collect_dicts(studies.report_facts(reviews))[0] == pytest.approx(
        dict(
            n=200,
            games=3,
            langs=2,
            overall=55.5,
            sub2_rate=3000 / 89,
            over2_rate=8100 / 111,
        )
        | dict(ref_rate=3000 / 89, after_rec=3, after_non=0, stop_non=5900 / 89)
        | dict(len_pos=10, len_neg=50, vet_small=None, vet_big=3000 / 89)
    )


def test_study_summaries(reviews):
    (refund,) = collect_dicts(studies.analyze_refund_window(reviews).summary)
    assert (refund["n_refunded"], refund["refunded_pct"], refund["kept_rate"]) == (
        89,
        100.0,
        None,
    )
    assert (refund["refunded_median_minutes"], refund["median_gap"]) == (119.0, 12.5)
    (library,) = collect_dicts(studies.analyze_library_size(reviews).summary)
    assert library["drop_points"] == pytest.approx(8100 / 111 - 3000 / 89)
    (playtime,) = collect_dicts(studies.after_review(reviews).summary)
    assert (playtime["median_pos"], playtime["n_holding"], playtime["n_reversed"]) == (
        3.0,
        1,
        1,
    )
    (length,) = collect_dicts(studies.review_length(reviews).summary)
    assert (length["ratio"], length["short_rate"]) == (5.0, pytest.approx(8100 / 111))


def test_language_metrics_game_rates_and_scope_filters(spark, reviews):
    profile = corpus.language_profile(reviews)
    assert collect_tuples(profile, "size_rank", "language", "share_pct") == [
        (1, "english", 55.5),
        (2, "czech", 44.5),
    ]
    language_gaps = findings.compare_languages_within_game(reviews)
    assert collect_tuples(language_gaps, "language", "median_gap") == [
        ("czech", 12.5),
        ("english", -12.5),
    ]
    games_df = table(
        spark, "games", [dict(app_id=1, total_positive=30, total_reviews=120)]
    )
    rates = games.compute_game_rates(reviews, games_df)
    assert collect_tuples(rates, "sample_rate", "population_rate", "coverage_pct") == [
        (50.0, 25.0, 50.0)
    ]
    scopes = Scope(), Scope("english", voted_up=False), Scope(steam_purchase=False)
    assert [reviews.filter(scope.condition()).count() for scope in scopes] == [
        200,
        30,
        0,
    ]


def test_buckets_include_lower_bound_and_exclude_upper_bound(spark):
    playtimes = [-1, 0, 29, 30, 119, 120, 2999, 3000]
    library_sizes = [0, 1, 9, 10, 49, 50, 199, 200]
    authors = [
        dict(playtime_at_review=minutes, num_games_owned=size)
        for minutes, size in zip(playtimes, library_sizes)
    ]
    reviews_df = table(spark, "reviews", authors)
    by_playtime = collect_tuples(
        corpus.rate_by_playtime(reviews_df), "lo_minutes", "n_reviews"
    )
    assert by_playtime == [(0, 2), (30, 1), (60, 1), (120, 1), (600, 1), (3000, 1)]
    by_library = collect_tuples(
        corpus.rate_by_library(reviews_df), "lo_games", "n_reviews"
    )
    assert by_library == [(1, 2), (10, 2), (50, 2), (200, 1)]


def test_collection_coverage_ignores_future_dates_and_invalid_totals(spark):
    rows = (
        make_daily_votes(0, 5, 5)
        + make_daily_votes(5, 0, 9)
        + make_daily_votes(19, 8, 2)
        + make_daily_votes(205, 1, 0)
    )
    rows += make_daily_votes(0, 1, 0, app_id=2)
    game_rows = [
        dict(app_id=1, total_reviews=100, release_date=date(2023, 12, 25)),
        dict(app_id=2, total_reviews=-1),
    ]
    reviews = table(spark, "reviews", rows)
    coverage = games.compute_collection_coverage(
        reviews, table(spark, "games", game_rows), START + timedelta(30)
    )
    columns = ("app_id", "n_future", "days_seen", "days_unseen", "reviews_unseen")
    assert collect_tuples(coverage, *columns) == [
        (1, 1, 20, 7, 70),
        (2, 0, 1, None, None),
    ]
    summary = daily.summarize_daily_series(daily.daily_rate(reviews))
    assert collect_tuples(summary) == [
        (1, date(2024, 1, 1), date(2024, 1, 20), 2, 50.0)
    ]


def test_distinguishes_review_bombs_from_drift_and_level_shifts(spark):
    def get_negative_share(app_id: int, day: int) -> float:
        drift = 0.1 + 0.5 * day / 300
        return {
            1: drift,
            2: 0.1 if day < 200 else 0.6,
            3: drift + 0.4 * (150 <= day < 160),
        }[app_id]

    rng, rows = np.random.default_rng(0), []
    for app_id in (1, 2, 3):
        for day in range(300):
            down = rng.binomial(50, get_negative_share(app_id, day))
            rows += make_daily_votes(day, 50 - down, down, app_id)
    waves = collect_dicts(detect_review_waves(table(spark, "reviews", rows)))
    assert {(w["app_id"], w["kind"], w["is_bomb"]) for w in waves} == {
        (2, "shift", False),
        (3, "bomb", True),
    }
    (bomb,) = (wave for wave in waves if wave["is_bomb"])
    assert abs(bomb["first_day"] - (START + timedelta(150)).date()) <= timedelta(2)


def test_sentiment_trends_from_launch_to_recent_reviews(spark):
    rows = (
        make_daily_votes(0, 2, 0)
        + make_daily_votes(365, 1, 1)
        + make_daily_votes(730, 0, 2)
        + make_daily_votes(999, 9, 0)
    )
    rows += (
        make_daily_votes(0, 1, 1, 2)
        + make_daily_votes(0, 1, 0, 3)
        + make_daily_votes(7, 1, 0, 3)
        + make_votes(1, 0, 4)
    )
    history = table(
        spark, "review_history", [r | {"review_id": n} for n, r in enumerate(rows)]
    )
    study = trends.analyze_sentiment_trends(
        history, START + timedelta(730), end_reviews=3
    )
    columns = (
        "app_id",
        "n_reviews",
        "lifetime_rate",
        "launch_rate",
        "recent_rate",
        "slope",
    )
    assert collect_tuples(study.summary, *columns) == [
        (1, 6, 50.0, 100.0, 0.0, -50.0),
        (2, 2, 50.0, 50.0, 50.0, None),
        (3, 2, 100.0, 100.0, 100.0, 0.0),
    ]
    assert collect_tuples(study.tables["monthly"].filter("app_id = 3")) == [
        (3, date(2024, 1, 1), 2, 100.0)
    ]


def test_metadata_is_misfiled_when_app_id_differs_from_file_name(spark, tmp_path):
    # The truncated document is synthetic.
    bodies = {1: '{"app_id": 1}', 2: '{"app_id": 1}', 3: '{"app_id": '}
    docs = [(f"{n}_metadata.json", body) for n, body in bodies.items()]
    input_dir = write_tables(tmp_path, metadata_docs=docs)
    rows_by_file = collect_by_key(
        collection.scan_metadata_files(spark, input_dir), "file_name"
    )
    assert [rows_by_file[name]["is_misfiled"] for name in sorted(rows_by_file)] == [
        False,
        True,
        False,
    ]


def test_discontinuities_at_refund_deadline_and_placebo_cutoffs(spark):
    votes_by_playtime = {
        59: (3, 27),
        119: (15, 15),
        120: (24, 6),
        180: (21, 8),
        360: (0, 9),
    }
    rows = [
        row
        for minutes, votes in votes_by_playtime.items()
        for row in make_votes(*votes, playtime_at_review=minutes)
    ]
    discontinuities = findings.compute_playtime_discontinuities(
        table(spark, "reviews", rows)
    )
    assert collect_tuples(discontinuities) == [
        (60, False, 10.0, 50.0, 40.0, 1, 1, 40.0),
        (120, True, 50.0, 80.0, 30.0, 1, 1, 30.0),
        (180, False, 80.0, 2100 / 29, 2100 / 29 - 80, 0, 0, None),
        (240, False, 2100 / 29, None, None, 0, 0, None),
        (300, False, None, None, None, 0, 0, None),
    ]


def test_segment_rates_deduplicate_games_by_first_catalog_entry(spark):
    catalog = [
        dict(entry_no=1, app_id=1, genre="rpg", tags=["co-op", "co-op", None]),
        dict(entry_no=2, app_id=2, genre="rpg", price_tier="free"),
        dict(entry_no=3, app_id=1, genre="racing", tags=["cars"]),
        dict(entry_no=4, app_id=3, genre="rpg"),
    ]
    rows = (
        make_votes(6, 2, 1)
        + make_votes(0, 2, 2)
        + [{"app_id": 3}]
        + make_votes(5, 0, 4)
    )
    tables = table(spark, "reviews", rows), table(spark, "game_catalog", catalog)
    assert collect_tuples(games.compute_rates_by_catalog_segment(*tables)) == [
        ("genre", "rpg", 2, 10, 60.0, 37.5),
        ("price_tier", "free", 1, 2, 0.0, 0.0),
        ("tag", "co-op", 1, 8, 75.0, 75.0),
    ]


def test_figure_series_values(spark):
    def make_reviews(count: int, voted_up: bool, *values) -> list[dict]:
        columns = "playtime_at_review", "playtime_forever", "num_games_owned", "review"
        base_row = dict(app_id=1, voted_up=voted_up, timestamp_created=START)
        return [base_row | dict(zip(columns, values))] * count

    rows = make_reviews(3, True, 120, 721, 9, "ab") + make_reviews(
        3, True, 29, 88, 10, None
    )
    rows += make_reviews(4, False, 29, 89, 10, "x" * 7) + [
        dict(app_id=2, playtime_at_review=-1)
    ]
    series = studies.compute_figure_series(table(spark, "reviews", rows))
    assert {
        f"{figure} {label}": value for figure, label, value in collect_tuples(series)
    } == {
        "playtime 0": 300 / 7,
        "playtime 120": 100.0,
        "library 1": 100.0,
        "library 10": 300 / 7,
        "length pos": 1.0,
        "length neg": 7.0,
        "after median_pos": 5.5,
        "after median_neg": 1.0,
        "after stopped_pos": 50.0,
        "after stopped_neg": 0.0,
        "after stayed_pos": 50.0,
        "after stayed_neg": 0.0,
        "daily 2024-01-01": 60.0,
    }


def test_rejected_hypotheses_summary(spark):
    def add_flags(
        rows: list[dict], is_early_access: bool, is_free: bool, score: float | None
    ) -> list[dict]:
        flags = dict(
            written_during_early_access=is_early_access, received_for_free=is_free
        )
        return [row | flags | {"weighted_vote_score": score} for row in rows]

    rows = add_flags(make_daily_votes(0, 6, 24), True, False, 0.0)
    rows += add_flags(make_daily_votes(1, 24, 6), False, False, 0.0)
    rows += add_flags(make_votes(6, 4, 2), False, True, 0.5) + add_flags(
        make_votes(9, 1, 3), False, True, None
    )
    game_rows = [
        dict(app_id=1, price_final_usd=30.0, metacritic_score=70),
        dict(app_id=2, price_final_usd=5.0, metacritic_score=60),
        dict(app_id=3, price_final_usd=0.0, metacritic_score=90),
    ]
    study = studies.analyze_rejected_hypotheses(
        table(spark, "reviews", rows), table(spark, "games", game_rows)
    )
    assert collect_tuples(study.summary) == [
        pytest.approx((20, 78, 1, 75, 50, -1, 0.5, 75, 20))
    ]


def test_contract_monitor_counts_each_violation_once_per_row(spark, tmp_path):
    valid_row = dict(
        recommendationid="1", app_id=1, language="english", timestamp_created=START
    )
    overrides = [
        {"weighted_vote_score": 1.0},
        {"app_id": None, "language": None},
        {"app_id": 2, "votes_up": -1, "votes_funny": -1},
        {"timestamp_created": START + timedelta(seconds=1)},
        {"landed_at": START + timedelta(days=1), "weighted_vote_score": 1.01},
    ]
    rows = [
        valid_row | dict(delivery_id=n, landed_at=START) | override
        for n, override in enumerate(overrides)
    ]
    input_dir = write_tables(tmp_path, staged_reviews=rows, games=[(1,)])
    assert collect_tuples(streams.stream_contract_monitor(spark, input_dir)) == [
        (date(2024, 1, 1), 4, 1, 1, 1, 1, 2),
        (date(2024, 1, 2), 1, 0, 0, 1, 0, 1),
    ]
