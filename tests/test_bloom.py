"""Tests for the Bloom filter and the joins that use it to reduce shuffle volume."""

from __future__ import annotations

from tests.support import create_df, plan_metric, collect_tuples
from thumbscope.jobs.fetch import append_selected_reviews
from thumbscope.operators.bloom import BloomFilter
from thumbscope.operators.joins import prefiltered_anti_join
from thumbscope.plans.identity import filter_to_verified_games
from thumbscope.sources.raw import RawStore


def test_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(0, 200_000, 10)
    df = spark.range(200_000).selectExpr("int(id) as id")
    matched_ids = {n for (n,) in BloomFilter(keys).keep(df).collect()}
    assert (
        matched_ids >= set(range(0, 200_000, 10))
        and len(matched_ids) < 20_000 + 0.005 * 180_000
    )

    undersized_filter = BloomFilter(keys, max_blocks=150)
    counts = (
        undersized_filter.keep(df)
        .selectExpr("count_if(id % 10 = 0)", "count(*)")
        .first()
    )
    assert (
        undersized_filter.n_blocks == 150 and counts[0] == 20_000 < counts[1] < 100_000
    )


def test_composite_keys_and_empty_key_set(spark):
    df = create_df(
        spark, [(1, "a"), (1, "b"), (2, "a"), (None, None)], "n long, name string"
    )
    assert collect_tuples(BloomFilter(df.filter("name = 'b'")).keep(df)) == [(1, "b")]
    assert collect_tuples(BloomFilter(df.limit(0)).keep(df)) == []


def synthetic_pages(spark):
    """Generate 1,000 pages, each with about 8 kB of incompressible text."""
    reviews = "transform(sequence(1, 60), n -> named_struct('review', sha2(id || '-' || n, 512)))"
    body = f"to_json(named_struct('reviews', {reviews})) as body"
    return spark.range(1000).selectExpr("id as page_id", "id % 100 as app_id", body)


def test_shuffle_size_scales_with_selected_pages(spark, tmp_path, no_broadcast):
    bytes_by_page_count = {}
    step_exprs = ["id as page_id", "1L as app_id", "id as step_no", "60 as n_taken"]
    for n_pages in (20, 200):
        selected_pages = spark.range(n_pages).selectExpr(*step_exprs)
        with plan_metric(spark, "Exchange", "shuffle bytes written") as shuffle_bytes:
            n_appended = append_selected_reviews(
                selected_pages, synthetic_pages(spark), RawStore(spark, tmp_path)
            )
        assert n_appended == 60 * n_pages
        bytes_by_page_count[n_pages] = sum(shuffle_bytes)
    assert all(
        size < 3 * 8_600 * n_pages for n_pages, size in bytes_by_page_count.items()
    )
    assert bytes_by_page_count[200] > 7 * bytes_by_page_count[20]


def test_unverified_game_pages_are_filtered_before_shuffle(spark, no_broadcast):
    verified = create_df(spark, [(3,), (4,)], "app_id long")
    with plan_metric(spark, "Exchange", "shuffle bytes written") as shuffle_bytes:
        verified_pages = filter_to_verified_games(
            synthetic_pages(spark), verified
        ).collect()
    assert sorted(row.page_id for row in verified_pages) == [
        n for n in range(1000) if n % 100 in (3, 4)
    ]
    assert sum(shuffle_bytes) < 2 * 8_600 * 20


def test_anti_join_is_exact_and_preserves_null_keys_and_duplicates(spark, either_join):
    df = spark.range(100_000).selectExpr("'x' as text", "nullif(id div 2, 7) as n")
    unmatched_df = prefiltered_anti_join(df, spark.range(0, 50_000, 5).toDF("n"), "n")
    expected_keys = [None, *(n for n in range(50_000) if n % 5 and n != 7)]
    assert collect_tuples(unmatched_df) == [
        ("x", n) for n in expected_keys for _ in range(2)
    ]


def test_anti_join_avoids_shuffling_unmatched_rows(spark, no_broadcast):
    with plan_metric(spark, "Exchange", "shuffle bytes written") as shuffle_bytes:
        unmatched_df = prefiltered_anti_join(
            synthetic_pages(spark), spark.range(20).toDF("page_id"), "page_id"
        )
        assert sorted(row.page_id for row in unmatched_df.collect()) == list(
            range(20, 1000)
        )
    assert sum(shuffle_bytes) < 2 * 8_600 * 20
