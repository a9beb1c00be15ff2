"""Test leave-one-out influence and review bombs against plain Python and hand-computed cases."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import create_df, table, collect_tuples
from tests.test_by_hand import START, make_daily_votes, make_votes
from thumbscope.operators import leave_one_out
from thumbscope.plans.bombs import review_bombs
from thumbscope.plans.influence import compute_game_influence


def test_leave_one_out_medians_match_reference(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(leave_one_out, "_POSITIONS_PER_BLOCK", 8)
    rng, rows = random.Random(1), [(0, 7, 5), (0, 7, 9)]
    for side, spread in enumerate([2, 10, 10**7] * 3, start=1):
        for group in range(8):
            size, min_value = rng.choice([1, 2, 3, 10, 90]), group * spread // 4
            rows += [
                (side, group, min_value + rng.randrange(spread)) for _ in range(size)
            ]
    count_rows = [(*row, n) for row, n in Counter(rows).items()]
    counts_df = create_df(spark, count_rows, "side int, game long, value long, n long")

    def reference_median(side: int, excluded_group: int | None) -> float | None:
        values = [
            value for s, group, value in rows if s == side and group != excluded_group
        ]
        return statistics.median(values) if values else None

    keys = {key for side, group, _ in rows for key in ((side, group), (side, None))}
    actual = collect_tuples(
        leave_one_out.leave_one_out_medians(counts_df, ["side"], "game")
    )
    assert {row[:2]: row[2] for row in actual} == {
        key: reference_median(*key) for key in keys
    }


def test_influence_identifies_game_driving_pooled_gap(spark):
    early_access, released = (
        {"written_during_early_access": flag} for flag in (True, False)
    )
    rows = make_votes(0, 6, 1, review="x" * 50, **early_access)
    rows += make_votes(1, 1, 2, review="x" * 10, **early_access) + make_votes(
        1, 1, 3, review="x" * 20, **released
    )
    influence_df = compute_game_influence(table(spark, "reviews", rows))
    columns = "finding", "influence_rank", "app_id", "pooled_gap", "gap_without"
    actual = collect_tuples(influence_df, *columns)
    assert len(actual) == 15 and actual[:3] == [
        ("after_review", n, n, None, None) for n in (1, 2, 3)
    ]
    assert actual[3:9] == [
        ("early_access", 1, 1, 37.5, 0.0),
        ("early_access", 2, 2, 37.5, 50.0),
        ("early_access", 3, 3, 37.5, None),
        ("length", 1, 1, 35.0, 0.0),
        ("length", 2, 2, 35.0, 30.0),
        ("length", 3, 3, 35.0, 40.0),
    ]


def test_review_bombs_classifies_wave_kinds_and_boundary_cases(spark):
    def make_history(app_id: int, *daily_positives: int, size: int = 100) -> list[dict]:
        return [
            row
            for day, n_pos in enumerate(daily_positives)
            for row in make_daily_votes(day, n_pos, size - n_pos, app_id)
        ]

    baseline = [80] * 7
    history = (
        make_history(1, *baseline, 60, 61)
        + make_history(2, *baseline[1:], 10, 80)
        + make_history(3, *baseline, 50, 50)
    )
    history += make_history(4, *baseline, *[40] * 10) + make_history(
        5, *[8] * 7, 6, 8, size=10
    )
    history += (
        make_daily_votes(9, 0, 9, app_id=1)
        + make_votes(1, 0, app_id=6)
        + make_daily_votes(99, 80, 20, app_id=3)
    )
    reviews = make_history(6, *baseline, 0, 80) + make_history(7, *[100] * 7, 80, 100)
    study = review_bombs(
        table(spark, "review_history", history),
        table(spark, "reviews", reviews),
        as_of=START + timedelta(days=50),
    )
    columns = (
        "app_id",
        "kind",
        "is_bomb",
        "n_reviews",
        "wave_rate",
        "baseline_rate",
        "z",
    )
    assert collect_tuples(study.summary, *columns) == [
        (1, "bomb", True, 100, 60.0, 80.0, -5.0),
        (2, "opening", False, 100, 10.0, 80.0, -17.5),
        (3, "ongoing", False, 200, 50.0, 80.0, pytest.approx(-30 / 8**0.5)),
        (4, "shift", False, 800, 40.0, 80.0, pytest.approx(-40 / 2**0.5)),
        (7, "bomb", True, 100, 80.0, 100.0, pytest.approx(-20 / 4.75**0.5)),
    ]
    assert study.tables["daily_series"].filter("app_id = 1").count() == 9
