"""Test that joins and per-key selection are correct whichever strategy the input size triggers."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import create_df, collect_tuples
from thumbscope.operators import joins
from thumbscope.operators.ordering import number_rows
from thumbscope.operators.selection import first_per_key, last_per_key, top_per_group
from thumbscope.operators.summaries import merge_summaries, fill_missing_labels
from thumbscope.runtime import settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: 50% of rows have key 0 and 10% have a null key."""
    key_expr = "case when id % 2 = 0 then 0 when id % 10 != 1 then id % 199 end as key"
    return spark.range(4000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_native_join(spark, facts, either_join, how):
    rows = [(0, "a"), (0, "b"), (3, None), (None, "c"), (150, "d"), (999, "e")]
    dim_df = create_df(spark, rows, "key bigint, label string")
    assert collect_tuples(joins.lookup(facts, dim_df, "key", how)) == collect_tuples(
        facts.join(dim_df, "key", how)
    )


def test_lookup_distributes_skewed_key_across_partitions(spark, facts, no_broadcast):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.lookup(facts, spark.range(199).toDF("key"), "key", "left")
        partition_sizes = collect_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes)[0] < 4000 / 3


@pytest.mark.parametrize("label_size, is_sliced", [(1, False), (500, True)])
def test_lookup_broadcasts_large_dimension_when_matching_rows_fit(
    spark, facts, capsys, label_size, is_sliced
):
    dim_df = spark.range(5000).selectExpr(
        "id as key", f"repeat('x', {label_size}) as label"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        joined_df = joins.lookup(facts, dim_df, "key", "left")
        joined_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_sliced
    assert collect_tuples(joined_df) == collect_tuples(
        facts.join(dim_df, "key", "left")
    )


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert joins.fits_broadcast(spark.range(100))
        assert not joins.fits_broadcast(spark.range(200))
        assert not joins.fits_broadcast(
            spark.range(1).selectExpr("repeat('x', 3000) as text")
        )
        assert not joins.fits_broadcast(
            spark.range(1).selectExpr("sequence(1, 3000) as list")
        )


def test_drops_existing_keys_from_batch(spark, either_join):
    batch_df = create_df(
        spark, [("a", 1), ("b", 2), ("c", 3)], "payload string, key int"
    )
    history_df = create_df(spark, [(2,), (2,), (9,), (None,)], "key int")
    assert collect_tuples(joins.drop_existing_keys(batch_df, history_df, "key")) == [
        ("a", 1),
        ("c", 3),
    ]


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    rows = [("k", 2, "late"), ("k", 1, None), (None, 5, "x"), (None, 4, "y")]
    df = create_df(spark, rows, "key string, arrival int, payload string")
    assert collect_tuples(first_per_key(df, ["key"], ["arrival"])) == [
        (None, 4, "y"),
        ("k", 1, None),
    ]
    assert collect_tuples(last_per_key(df, ["key"], ["arrival"])) == [
        (None, 5, "x"),
        ("k", 2, "late"),
    ]


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_matches_sorting_each_group(facts, limit):
    rows = sorted(collect_tuples(facts), reverse=True)
    expected = [
        (row_id, key, rank)
        for key in {key for _, key in rows}
        for rank, row_id in enumerate([i for i, k in rows if k == key][:limit], start=1)
    ]
    assert collect_tuples(
        top_per_group(facts, ["key"], [desc("id")], limit, row_id="id")
    ) == sorted(expected)


def test_rows_are_numbered_across_partitions(spark):
    unsorted_df = spark.range(5000).selectExpr("id * 37 % 5000 as x")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_rows(unsorted_df, [desc("x")], "number")
        assert collect_tuples(numbered_df) == [(x, 5000 - x) for x in range(5000)]


def test_summaries_return_default_rows_for_empty_input(spark):
    empty_df = create_df(spark, [], "label string, n bigint, x double")
    assert collect_tuples(merge_summaries(empty_df.select("x"), spark.range(7, 8))) == [
        (None, 7)
    ]
    filled_df = fill_missing_labels(empty_df, {"label": ["a", "b"]}, zero=["n"])
    assert collect_tuples(filled_df) == [("a", 0, None), ("b", 0, None)]
