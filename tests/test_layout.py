"""Test that the published review layout enables data skipping and avoids shuffling history."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from tests.support import plan_metric, track_rows_scanned, table, collect_tuples
from thumbscope.jobs import refresh
from thumbscope.jobs.promote import ContractViolation, Gate
from thumbscope.plans.contract import contract_findings
from thumbscope.runtime import settings
from thumbscope.sources import layout
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import (
    compact,
    empty_table,
    publish,
    read_processed,
    read_review_id_index,
)


def make_skewed_reviews(spark, table_name: str, *id_ranges: range):
    """Build unsorted reviews with the given IDs: a third for game 0, the rest across 99 games."""
    ids_df = spark.range(0)
    for id_range in id_ranges:
        ids_df = ids_df.union(
            spark.range(id_range.start, id_range.stop, numPartitions=4)
        )
    reviews_df = ids_df.selectExpr(
        "id as delivery_id",
        "string(id) as recommendationid",
        "if(id % 3 = 0, 0L, pmod(xxhash64(id), 99) + 1) as app_id",
        "'english' as language",
        "sha2(string(id), 256) as review",
        "if(id % 1000 = 0, -1L, 0L) as votes_up",
    )
    empty_df = empty_table(spark, table_name)
    return empty_df.unionByName(reviews_df, allowMissingColumns=True).select(
        *empty_df.columns
    )


@pytest.fixture
def games(spark):
    return table(spark, "games", [(n,) for n in range(100)])


def test_reading_one_game_skips_most_row_groups(spark, tmp_path, games, monkeypatch):
    monkeypatch.setattr(layout, "ROW_GROUP_BYTES", 32_000)
    store = TableStore(spark, tmp_path)
    reviews_df = make_skewed_reviews(spark, "reviews", range(30_000))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publish(store, reviews_df, games)

    def read_app_id_ranges(path) -> list[range]:
        footer = pq.read_metadata(path)
        app_id_stats = (
            footer.row_group(n).column(1).statistics
            for n in range(footer.num_row_groups)
        )
        return [range(stats.min, stats.max + 1) for stats in app_id_stats]

    ranges_by_file = [
        read_app_id_ranges(path) for path in tmp_path.glob("run=*/reviews/*.parquet")
    ]
    row_group_ranges = [app_ids for ranges in ranges_by_file for app_ids in ranges]
    assert (
        len(row_group_ranges) > 40
        and sum(42 in app_ids for app_ids in row_group_ranges) <= 3
    )
    assert sum(0 in ranges[0] for ranges in ranges_by_file) >= 2

    with track_rows_scanned(spark, "/reviews") as rows_scanned:
        actual = collect_tuples(read_processed(store, [42]).reviews)
    assert actual == collect_tuples(reviews_df.filter("app_id = 42"))
    assert len(actual) <= sum(rows_scanned) < 1_500


def test_refresh_avoids_shuffling_history_and_matches_full_validation(
    spark, tmp_path, games, no_broadcast
):
    store = TableStore(spark, tmp_path / "p")
    gate = Gate(TableStore(spark, tmp_path / "audit"))
    publish(store, make_skewed_reviews(spark, "reviews", range(20_000)), games)
    snapshots_df = empty_table(spark, "staged_games")
    for batch_ids in (range(19_900, 20_100), range(20_000, 20_200)):
        staged_df = make_skewed_reviews(spark, "staged_reviews", batch_ids, batch_ids)
        with plan_metric(spark, "Exchange", "shuffle records written") as rows_shuffled:
            refresh.run_refresh(snapshots_df, staged_df, store, gate)
        assert 0 < max(rows_shuffled) < 1_000

    refreshed = read_processed(store)
    assert collect_tuples(refreshed.reviews, "recommendationid") == sorted(
        (str(n),) for n in range(20_200)
    )
    findings = collect_tuples(gate.audit.read("contract_findings"))
    assert (
        findings == collect_tuples(contract_findings(*refreshed))
        and findings[0][-1] == 21
    )
    assert not [name for name, *_ in spark.catalog.listTables() if "keys" in name]

    compact(store)
    assert (
        len(store.folders("reviews")) == 1
        and read_review_id_index(store).keys.count() == 20_200
    )


def test_duplicate_detection_includes_unindexed_ids(
    spark, tmp_path, games, no_broadcast
):
    store = TableStore(spark, tmp_path / "it's here")
    publish(store, make_skewed_reviews(spark, "reviews", range(50)), games)
    store.write(
        append={"reviews": make_skewed_reviews(spark, "reviews", range(49, 60))}
    )
    staged_df = make_skewed_reviews(spark, "staged_reviews", range(40, 62))

    new_df = refresh.compute_review_changes(
        staged_df, games, read_review_id_index(store)
    ).new
    assert collect_tuples(new_df, "recommendationid") == [("60",), ("61",)]
    with pytest.raises(
        ContractViolation, match=re.escape("recommendationid (1, such as 49)")
    ):
        gate = Gate(TableStore(spark, tmp_path / "audit"))
        gate.check(read_processed(store), read_review_id_index(store).keys)
