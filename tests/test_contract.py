"""Tests for the data contract, its quality gate, and the jobs that refresh published tables."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import table, collect_tuples, write_tables
from thumbscope.jobs import refresh
from thumbscope.jobs.promote import ContractViolation, Gate, promote
from thumbscope.plans import contract
from thumbscope.queries import processing
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import Processed, publish

NOW = datetime(2026, 1, 1, tzinfo=UTC)


def make_review(review_id: str | None, **columns) -> dict:
    return dict(recommendationid=review_id, app_id=1, language="english") | columns


def make_processed_tables(spark, reviews, games=({"app_id": 1},)) -> Processed:
    return Processed(table(spark, "reviews", reviews), table(spark, "games", games))


def collect_violations(tables, cap: int = 500) -> tuple[dict, bool]:
    rows = collect_tuples(
        contract.contract_report(*tables, cap, NOW), "rule_name", "n_failed", "passed"
    )
    (passed,) = {row[2] for row in rows}
    assert len(rows) == 9
    return {rule: n for rule, n, _ in rows if n}, passed


def test_boundary_values_pass(spark):
    reviews = [
        make_review(
            "1", weighted_vote_score=1.0, votes_up=0, timestamp_created=NOW, language=""
        ),
        make_review("01", weighted_vote_score=math.nan),
    ]
    games = [
        dict(
            app_id=1,
            review_score=9,
            total_positive=2,
            total_negative=1,
            total_reviews=3,
        )
    ]
    assert collect_violations(make_processed_tables(spark, reviews, games), cap=2) == (
        {},
        True,
    )


def test_soft_rules_warn_but_pass(spark):
    reviews = [
        make_review("1", weighted_vote_score=1.5, votes_up=-1),
        make_review("2", timestamp_created=NOW + timedelta(microseconds=1)),
    ]
    games = [
        dict(app_id=1, metacritic_score=101, total_positive=2**63 - 1, total_negative=5)
    ]
    expected = {"range": 3, "ceiling": 1, "totals": 1, "future": 1}
    assert collect_violations(make_processed_tables(spark, reviews, games), cap=1) == (
        expected,
        True,
    )


def test_all_hard_failures_are_reported_together(spark):
    reviews = [
        make_review("1"),
        make_review("1"),
        make_review(None, language=None),
        make_review(None, app_id=999),
    ]
    games = [{"app_id": 1}, {"app_id": 1}, {"app_id": None}]
    assert collect_violations(make_processed_tables(spark, reviews, games)) == (
        {"not_null": 4, "unique": 2, "orphans": 1},
        False,
    )
    assert collect_violations(make_processed_tables(spark, [], [])) == (
        {"empty": 2},
        False,
    )


def test_missing_columns_are_reported_instead_of_stopping_the_checks(spark):
    reviews, games = make_processed_tables(spark, [make_review("1")])
    reviews = reviews.drop(
        "app_id", "recommendationid", "timestamp_created", "votes_up"
    )
    assert collect_violations((reviews, games.drop("total_reviews"))) == (
        {"required": 4},
        False,
    )
    failed_checks = contract.check_structure(reviews, contract.REVIEW_RULES).filter(
        "failed"
    )
    assert collect_tuples(failed_checks, "column_name", "present", "n_null") == [
        (name, False, None)
        for name in ("app_id", "recommendationid", "timestamp_created")
    ]


def test_quality_gate_allows_warnings_and_keeps_previous_version_on_failure(
    spark, tmp_path
):
    processed = TableStore(spark, tmp_path / "p")
    gate = Gate(TableStore(spark, tmp_path / "audit"))
    result = promote(
        make_processed_tables(spark, [make_review("1", votes_up=-1)]), processed, gate
    )
    assert (result.failures, result.warnings) == ({}, {"range": 1})

    with pytest.raises(ContractViolation) as exc_info:
        promote(
            make_processed_tables(spark, [make_review("2", app_id=5, votes_up=-1)] * 2),
            processed,
            gate,
        )
    assert str(exc_info.value).split("; ") == [
        "failed orphans in reviews.app_id (1, such as 5)",
        "failed unique in reviews.recommendationid (1, such as 2)",
        "warned of range in reviews.votes_up (2, such as -1.0)",
    ]
    assert collect_tuples(
        TableStore(spark, processed.root).read("reviews"), "recommendationid"
    ) == [("1",)]
    assert len(list((tmp_path / "p").iterdir())) == 1
    assert collect_tuples(gate.audit.read("contract_findings")) == [
        ("orphans", "hard", "reviews", "app_id", "5", None, 2),
        ("range", "soft", "reviews", "votes_up", None, -1.0, 2),
        ("unique", "hard", "reviews", "recommendationid", "2", None, 2),
    ]


def test_valid_staged_data_is_promoted_and_invalid_raw_data_returns_no_rows(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        staged_reviews=[make_review("1"), make_review("2")],
        staged_games=[{"app_id": 1}],
        review_lines=[
            (1, "7_reviews.jsonl", '{"recommendationid": "1", "language": "english"}')
        ],
        metadata_docs=[("1_metadata.json", '{"app_id": 1}')],
    )
    actual = collect_tuples(processing.promotion_gate(spark, folder))
    assert actual == [("games", True, 1, 1), ("reviews", True, 2, 1)]
    assert collect_tuples(processing.clean_and_promote(spark, folder)) == []


def test_merge_inserts_first_valid_record_only_once(spark, tmp_path, either_join):
    store = TableStore(spark, tmp_path)
    publish(store, *make_processed_tables(spark, [make_review("old", votes_up=0)]))
    incoming = [
        make_review("old"),
        make_review("new", app_id=9),
        make_review("new"),
        make_review("new"),
        make_review(None, language=None),
    ]
    rows = [
        row | {"delivery_id": n, "votes_up": n + 1} for n, row in enumerate(incoming)
    ]
    for _ in range(2):
        refresh.merge_reviews(table(spark, "staged_reviews", rows), store)
        assert collect_tuples(
            store.read("reviews"), "recommendationid", "votes_up"
        ) == [
            ("new", 3),
            ("old", 0),
        ]
    reasons = [("null_recommendationid,null_language",), ("orphan",)]
    assert collect_tuples(store.read("rejected_reviews"), "reason") == sorted(
        reasons * 2
    )


def test_upsert_replaces_whole_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    publish(
        store,
        *make_processed_tables(
            spark, [], [dict(app_id=1, name="kept"), dict(app_id=2, name="old")]
        ),
    )
    incoming = [
        (1, 2, "newer"),
        (2, 2, None),
        (2, 2, None),
        (3, 3, "added"),
        (4, None, "nobody's"),
    ]
    snapshots = table(spark, "staged_games", incoming)
    for outcome in ("inserted", "replaced"):
        refresh.upsert_games(snapshots, store)
        assert collect_tuples(store.read("games"), "app_id", "name") == [
            (1, "kept"),
            (2, None),
            (3, "added"),
        ]
        assert collect_tuples(store.read("game_changes")) == [
            (2, "replaced"),
            (3, outcome),
        ]
    assert collect_tuples(store.read("rejected_games"), "snapshot_id") == [(4,), (4,)]


def test_refresh_is_atomic_and_accepts_reviews_of_new_games(spark, tmp_path):
    store = TableStore(spark, tmp_path / "p")
    gate = Gate(TableStore(spark, tmp_path / "audit"))
    snapshots = table(spark, "staged_games", [(1, 2), (2, None)])
    staged_reviews = table(
        spark,
        "staged_reviews",
        [make_review("new", app_id=2), make_review("x", app_id=9)],
    )

    publish(store, *make_processed_tables(spark, [make_review("twice")] * 2))
    with pytest.raises(ContractViolation, match="twice"):
        refresh.run_refresh(snapshots, staged_reviews, store, gate)
    assert (store.read("reviews").count(), store.read("games").count()) == (2, 1)

    publish(store, *make_processed_tables(spark, [make_review("old")]))
    for _ in range(2):
        refresh.run_refresh(snapshots, staged_reviews, store, gate)
        assert collect_tuples(store.read("reviews"), "recommendationid") == [
            ("new",),
            ("old",),
        ]
        assert collect_tuples(store.read("games"), "app_id") == [(1,), (2,)]
    assert (
        collect_tuples(gate.audit.read("rejected_reviews"), "reason")
        == [("orphan",)] * 3
    )
    assert (
        collect_tuples(gate.audit.read("rejected_games"), "reason")
        == [("null_app_id",)] * 3
    )


def test_findings_are_scored_before_and_after_refresh(spark, tmp_path):
    incoming = [
        make_review(
            str(n),
            app_id=2,
            delivery_id=n,
            playtime_at_review=119 + n % 2,
            voted_up=n % 2 > 0,
        )
        for n in range(60)
    ]
    folder = write_tables(
        tmp_path,
        reviews=[make_review("old")],
        games=[(1,)],
        staged_games=[(1, 2)],
        staged_reviews=incoming,
    )
    scores = collect_tuples(processing.refresh_to_findings(spark, folder))
    assert len(scores) == 8
    assert [row for row in scores if row[1] == "refund"] == [
        ("after", "refund", 61, 2, 1, 1, 100.0, 100.0),
        ("before", "refund", 1, 1, 0, 0, None, None),
    ]
