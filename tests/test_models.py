"""Test the train/test split, and check model fits against dense NumPy reference solutions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    run_sql,
    collect_tuples,
    write_tables,
)
from thumbscope.operators.encoding import FeatureScale, fit_scales, fit_one_hot_indices
from thumbscope.operators.group_slopes import fit_group_slopes
from thumbscope.operators.logistic import fit_logistic
from thumbscope.operators.sampling import stratified_split
from thumbscope.operators.two_way import level_effects
from thumbscope.plans.modelling import FEATURES
from thumbscope.queries import render_equivalent_sql, models

TOLERANCE = 1e-6


@pytest.fixture(scope="module")
def features(data_dir):
    return run_sql(data_dir, render_equivalent_sql("model_features"))


def test_stratified_split_is_exact_deterministic_and_independent_of_id_order(spark):
    label_expr = "case when id = 0 then 'a' when id < 3 then 'b' when id % 9 > 0 then id % 2 || '' end"
    df = spark.range(9000).selectExpr("string(id) as id", f"{label_expr} as label")

    def collect_test_rows(source_df, seed=42):
        return collect_tuples(
            stratified_split(source_df, "label", "id", seed=seed).filter("is_test"),
            "id",
            "label",
        )

    test_rows = collect_test_rows(df)
    class_counts = Counter(label for _, label in collect_tuples(df) if label)
    expected_counts = {
        label: math.floor(size / 4 + 0.5) for label, size in class_counts.items()
    }
    assert Counter(label for _, label in test_rows) == Counter(expected_counts)
    assert collect_test_rows(df.orderBy(desc("id")).repartition(5)) == test_rows
    assert len(set(collect_test_rows(df, seed=1)) & set(test_rows)) == pytest.approx(
        len(test_rows) / 4, rel=0.2
    )
    assert np.mean([int(row_id) for row_id, _ in test_rows]) == pytest.approx(
        4500, abs=200
    )


def test_fits_feature_scales_and_one_hot_indices(spark):
    df = create_df(
        spark,
        [(9, 1.0, 0.1), (10, 3.0, 0.1), (10, 2.0, 0.1)],
        "game int, x double, c double",
    )
    scales = fit_scales(df, ["x", "c"])
    assert scales == {
        "x": FeatureScale(2.0, pytest.approx(math.sqrt(2 / 3))),
        "c": FeatureScale(0.1, 1.0),
    }
    assert collect_tuples(fit_one_hot_indices(df, "game", "position")) == [
        (9, 1),
        (10, 0),
    ]


def make_edge_case_rows(separable: bool) -> list[dict]:
    """Build skewed data with single-class and single-row games, an outlier and a constant feature."""
    rng = np.random.default_rng(11)
    app_ids = np.concatenate([np.zeros(500, int), rng.integers(1, 25, 700), [77]])
    x = np.append(rng.normal(app_ids[:-1] % 4), 40.0)
    probabilities = 1 / (1 + np.exp(app_ids % 5 - 1.5 * x))
    labels = (
        x > 1
        if separable
        else (rng.random(len(x)) < probabilities) & (app_ids != 3) | (app_ids == 4)
    )
    return [
        dict(app_id=int(g), x=float(v), flat=2.5, label=int(y))
        for g, v, y in zip(app_ids, x, labels)
    ]


def check_fit(spark, rows, group_col):
    schema = "app_id bigint, x double, flat double, label int"
    model = fit_logistic(
        create_df(spark, rows, schema), "label", ["x", "flat"], group_col
    )
    reference = brute_force.DenseModel(
        rows, ["x", "flat"], fixed_effects=group_col is not None
    )
    assert model.odds_ratios() == pytest.approx(reference.odds, rel=TOLERANCE)
    assert model.odds_ratios()["flat"] == 1

    new_rows = [
        dict(app_id=app_id, x=1.0, flat=2.5, label=0)
        for app_id in (None, 0, 3, 77, 1000)
    ]
    scored = collect_tuples(
        model.score(create_df(spark, new_rows, schema)), "app_id", "probability"
    )
    assert [p for _, p in scored] == pytest.approx(
        reference.probabilities(new_rows), rel=TOLERANCE
    )


def test_fixed_effects_fit_matches_dense_reference(spark, either_join):
    check_fit(spark, make_edge_case_rows(separable=False), "app_id")


@pytest.mark.parametrize("group", ["app_id", None])
def test_logistic_fit_converges_on_separable_classes(spark, group):
    check_fit(spark, make_edge_case_rows(separable=True), group)


def fit_reference_logistic(points):
    rows = [(1.0, x, i < n_pos) for x, n, n_pos in points for i in range(n)]
    return brute_force.fit_logistic_regression(
        np.array(rows)[:, :2], np.array(rows)[:, 2]
    )


def test_per_group_coefficients_match_reference(spark, either_join):
    groups = {
        "constant": [(4.0, 100, 30)],
        "lopsided": [(0.0, 5000, 5000), (13.0, 30, 0), (14.0, 1, 1)],
        "mixed": [(0.0, 20, 5), (2.5, 40, 22), (7.0, 30, 28)],
        "separated": [(1.0, 50, 0), (9.0, 50, 50)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    coefficients_df = fit_group_slopes(
        create_df(spark, rows, "name string, x double, n long, n_pos long"), "name"
    )
    assert [row[0] for row in collect_tuples(coefficients_df)] == list(groups)
    for name, *coefficients in collect_tuples(coefficients_df):
        assert coefficients == pytest.approx(
            fit_reference_logistic(groups[name]), abs=TOLERANCE
        )


@pytest.mark.parametrize("max_direct_levels", [512, 0], ids=["direct", "gradients"])
def test_level_effects_match_dense_least_squares(spark, max_direct_levels):
    connected = [
        (1, "a", 50, 4000),
        (1, "b", 5, 100),
        (2, "b", 9, 800),
        (2, "c", 1, 0),
        (3, "c", 7, 300),
    ]
    disconnected = [
        (4, "x", 3, 300),
        (4, "y", 6, 100),
        (5, "x", 2, 0),
        (5, "y", 1, 100),
        (6, "z", 4, 200),
    ]
    cells_df = create_df(
        spark,
        connected + disconnected,
        "game int, language string, n bigint, total bigint",
    )
    effects = dict(
        collect_tuples(level_effects(cells_df, "game", "language", max_direct_levels))
    )
    assert effects == pytest.approx(
        brute_force.fit_level_effects(connected + disconnected), abs=1e-7
    )


def test_holdout_model_matches_reference_on_stored_tables(spark, data_dir, features):
    scores = collect_by_key(
        models.recommend_model_scores(spark, data_dir), "recommendationid"
    )
    assert set(scores) == {row["recommendationid"] for row in features}
    rows = [row | scores[row["recommendationid"]] for row in features]
    reference = brute_force.DenseModel(
        [row for row in rows if not row["is_test"]], list(FEATURES)
    )
    assert [row["probability"] for row in rows] == pytest.approx(
        reference.probabilities(rows), rel=TOLERANCE
    )

    test_scores_by_class = [
        [r["probability"] for r in rows if r["is_test"] and r["label"] == y]
        for y in (1, 0)
    ]
    class_counts = Counter(row["label"] for row in rows)
    assert [
        len(class_scores) for class_scores in test_scores_by_class
    ] == pytest.approx([class_counts[1] / 4, class_counts[0] / 4], abs=1)
    expected = {
        f"odds_{alias}": reference.odds[name] for name, alias in FEATURES.items()
    } | {
        "n_rows": len(rows),
        "n_test": sum(map(len, test_scores_by_class)),
        "baseline": max(class_counts.values()) / len(rows),
        "auc": brute_force.probability_of_superiority(*test_scores_by_class),
    }
    assert expected["auc"] > 0.65
    assert_same_rows(models.refund_window_model(spark, data_dir), [expected], TOLERANCE)

    bins = {}
    for row in (row for row in rows if row["is_test"]):
        bins.setdefault(int(row["probability"] * 10), []).append(
            [row["probability"], row["label"]]
        )
    calibration = collect_tuples(models.model_calibration(spark, data_dir))
    assert [row[:2] for row in calibration] == sorted(
        (k, len(samples)) for k, samples in bins.items()
    )
    for bin_no, _, *rates in calibration:
        assert rates == pytest.approx(100 * np.mean(bins[bin_no], axis=0))


def test_stratified_split_on_stored_tables(spark, data_dir):
    split = collect_tuples(models.stratified_split(spark, data_dir))
    labelled_rows = run_sql(
        data_dir,
        "select recommendationid, voted_up from reviews where voted_up is not null",
    )
    assert [row[:2] for row in split] == sorted(
        tuple(row.values()) for row in labelled_rows
    )
    for vote in (True, False):
        test_flags = [is_test for _, voted_up, is_test in split if voted_up == vote]
        assert abs(sum(test_flags) - len(test_flags) / 4) <= 1


def test_odds_ratios_match_reference_on_stored_tables(spark, data_dir, features):
    pooled, fixed = (
        brute_force.DenseModel(features, list(FEATURES), fixed_effects)
        for fixed_effects in (False, True)
    )
    expected = [
        dict(feature=x, odds_pooled=pooled.odds[x], odds_fixed=fixed.odds[x])
        for x in FEATURES
    ]
    assert_same_rows(models.odds_pooled_vs_fixed(spark, data_dir), expected, TOLERANCE)


def test_saved_model_scores_staged_reviews(spark, data_dir, features):
    staged_rows = run_sql(
        data_dir,
        """
        select distinct delivery_id, app_id, ln(1 + playtime_at_review) as log_playtime,
            ln(1 + coalesce(length(review), 0)) as log_review_len, ln(1 + votes_up) as log_votes_up,
            (votes_funny >= 1)::int as has_funny
        from staged_reviews
        where votes_funny is not null and least(playtime_at_review, votes_up) >= 0
            and playtime_at_review + votes_up is not null
        """,
    )
    reference = brute_force.DenseModel(features, list(FEATURES))
    expected = [
        {name: row[name] for name in ("delivery_id", "app_id")}
        | {"known_game": row["app_id"] in reference.games, "probability": probability}
        for row, probability in zip(staged_rows, reference.probabilities(staged_rows))
    ]
    assert {row["known_game"] for row in expected} == {True, False}
    assert_same_rows(models.score_staged_reviews(spark, data_dir), expected, TOLERANCE)


def test_playtime_slopes_match_reference_on_stored_tables(spark, data_dir):
    games = run_sql(
        data_dir,
        """
        select app_id, count(*) filter (voted_up) as n_pos, count(*) filter (not voted_up) as n_neg,
            list([ln(1 + playtime_at_review), voted_up::int]) as points
        from reviews where voted_up is not null and playtime_at_review >= 0
        group by app_id having least(n_pos, n_neg) >= 30
        """,
    )
    for game in games:
        intercept, slope = fit_reference_logistic(
            [(x, 1, y) for x, y in game.pop("points")]
        )
        game["odds_ratio"] = math.exp(slope)
        game["rate_at_two_hours"] = 100 / (
            1 + math.exp(-intercept - slope * math.log(121))
        )
    assert_same_rows(models.playtime_slope_by_game(spark, data_dir), games, TOLERANCE)


def test_language_effects_match_reference_on_stored_tables(spark, data_dir):
    def aggregate_votes(*group_cols):
        measures = "count(voted_up) as n, sum(100.0 * voted_up::int)::double as total"
        sql = f"select {', '.join([*group_cols, measures])} from reviews group by all having n > 0"
        return [tuple(row.values()) for row in run_sql(data_dir, sql)]

    effects = brute_force.fit_level_effects(aggregate_votes("app_id", "language"))
    ((n_all, total_all),) = aggregate_votes()
    expected = [
        dict(
            language=language,
            n_reviews=n,
            raw_rate=total / n,
            adjusted_rate=total_all / n_all + effects[language],
        )
        for language, n, total in aggregate_votes("language")
    ]
    assert_same_rows(models.language_effects_net_of_game(spark, data_dir), expected)


def test_single_class_input_yields_null_model_outputs(spark, tmp_path):
    review = dict(
        app_id=1, voted_up=True, votes_funny=0, votes_up=0, playtime_at_review=5
    )
    tables_dir = write_tables(
        tmp_path,
        reviews=[review | {"recommendationid": str(n)} for n in range(4)],
        staged_reviews=[
            review | {"delivery_id": 1},
            review | {"delivery_id": 2, "app_id": 2},
        ],
    )
    assert collect_tuples(models.refund_window_model(spark, tables_dir)) == [
        (4, 1, 1.0, *[None] * 5)
    ]
    assert collect_tuples(models.score_staged_reviews(spark, tables_dir)) == [
        (1, 1, True, None),
        (2, 2, False, None),
    ]
