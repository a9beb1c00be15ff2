"""Tests that streaming collection matches the batch fetch. Pages built here are synthetic."""

from __future__ import annotations

import json
import random
import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    make_page,
    collect_dicts,
    read_stored_rows,
    table,
    collect_tuples,
)
from tests.test_fetch import INPUT_TABLES, read_raw_store, make_scenario, start
from tests.test_streaming import catch_up_and_fail
from thumbscope.jobs.fetch import append_pages, run_fetch
from thumbscope.queries import streams
from thumbscope.sources import raw as raw_store
from thumbscope.sources.raw import RawStore
from thumbscope.sources.store import TableStore
from thumbscope.streaming.collection import (
    PageSummary,
    PaginationState,
    collect_pages,
    follow_cursors,
    read_appended,
)
from thumbscope.streaming.landing import run_available_now, read_landing_stream
from thumbscope.streaming.sinks import StreamJob


def test_pagination_is_independent_of_batch_boundaries():
    for seed in range(500):
        rng, cursors = random.Random(seed), ["*", *"abcdef"]
        sizes, next_cursors = [80] * 8 + [0, 79], [*cursors * 3, "", None]
        specs = [
            (n, *map(rng.choice, (cursors, sizes, next_cursors)))
            for n in range(rng.randrange(25))
        ]
        summaries = [
            PageSummary(
                0,
                n,
                "file",
                request_cursor,
                cursor,
                size,
                size,
                size < 80 or not cursor,
            )
            for n, request_cursor, size, cursor in specs
        ]
        state, steps = PaginationState("*"), []
        while summaries:
            batch, summaries = (
                summaries[: (size := rng.randint(1, 6))],
                summaries[size:],
            )
            state = PaginationState.restore(state.saved())
            for summary in rng.sample(batch, len(batch)):
                state.receive(summary)
            steps += state.advance()

        expected = brute_force.paginate([make_page(*spec) for spec in specs], 1, "*")
        assert [step[:2] for step in steps] == [
            *enumerate((s["page_id"] for s in expected), 1)
        ]
        assert state.is_done == bool(
            expected and expected[-1]["end_reason"] != "missing"
        )
        assert not (state.is_done and (state.waiting or state.requested))


def test_stream_matches_batch_fetch_with_out_of_order_pages_and_two_restarts(
    spark, tmp_path, monkeypatch, no_broadcast
):
    def simulate_outage() -> None:
        raise OSError("made-up outage")

    monkeypatch.setattr(raw_store, "UPDATES_PER_SAVE", 1)
    scenario = make_scenario()
    landing_dir = f"{tmp_path}/new pages"
    root = f"{tmp_path}/job"
    batch_store = RawStore(spark, tmp_path / "batch")
    stream_store = RawStore(spark, tmp_path / "raw")
    run_fetch(start(spark, scenario, tmp_path / "batch"), batch_store, cap=200)
    stream = read_landing_stream(spark, landing_dir, "review_pages")
    landed = start(spark, scenario, tmp_path / "raw")._replace(pages=stream)

    def make_job(**options):
        return collect_pages(
            landed, stream_store, f"{tmp_path}/plan", cap=200, **options
        )

    # Game 4's first page arrives last, and a second response for a buffered cursor must be ignored.
    delayed_keys = (4, "*"), (9, "a")
    late_pages = [
        row
        for row in scenario[3]
        if (row["app_id"], row["request_cursor"]) in delayed_keys
    ]
    retry_page = make_page(
        0, "a", 3, None, app_id=4, landed_at=LANDED_AT + timedelta(days=1)
    )
    early_pages = [row for row in scenario[3] if row not in late_pages]
    table(spark, "review_pages", early_pages).write.mode("append").parquet(landing_dir)
    catch_up_and_fail(make_job(), root)
    columns = "app_id", "status", "last_cursor", "reviews_written"
    partial_progress = collect_tuples(
        stream_store.manifest().where("app_id in (4, 9)"), *columns
    )
    assert partial_progress == [(4, "in_progress", "*", 0), (9, "in_progress", "a", 80)]

    table(spark, "review_pages", [*late_pages, retry_page]).write.mode(
        "append"
    ).parquet(landing_dir)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_available_now(make_job(on_reviews_stored=simulate_outage), root)
    assert (
        collect_tuples(stream_store.manifest().where("app_id in (4, 9)"), *columns)
        == partial_progress
    )
    run_available_now(make_job(), root)

    (manifest, reviews, documents), expected = read_raw_store(
        stream_store
    ), read_raw_store(batch_store)
    assert_same_rows(manifest, collect_dicts(expected[0]))
    batch_reviews = expected[1]
    assert reviews == batch_reviews | {
        4: batch_reviews[4] * 2,
        9: batch_reviews[9] + batch_reviews[9][80:],
    }
    assert documents == expected[2]
    appended_counts = dict(
        collect_tuples(read_appended(TableStore(spark, root)).where("n_appended > 0"))
    )
    assert appended_counts == {
        app_id: len(lines) for app_id, lines in batch_reviews.items()
    }


def test_follow_cursors_passes_pages_to_python_losslessly_in_one_column(
    spark, tmp_path, capsys
):
    large_id = 2**62 + 1
    special_cursor = '好"\\ 👍\n'
    pages = [
        make_page(large_id, "*", 80, special_cursor, app_id=large_id, page_no=0),
        make_page(2, special_cursor, 3, None, app_id=large_id),
    ]
    table(spark, "review_pages", pages).write.parquet(f"{tmp_path}/pages")
    start_cursors = spark.sql(f"select {large_id} as app_id, '*' as start_cursor")
    steps = follow_cursors(
        read_landing_stream(spark, f"{tmp_path}/pages", "review_pages"), start_cursors
    )
    steps.explain(extended=True)
    assert re.search(
        r"InPandasWithState \w*\(app_id#\w+, page#\w+\)", capsys.readouterr().out
    )

    run_available_now(
        StreamJob(steps, lambda batch: {"steps": batch}), f"{tmp_path}/job"
    )
    assert collect_tuples(
        TableStore(spark, f"{tmp_path}/job").read("steps").drop("landed_file")
    ) == [
        (large_id, 1, large_id, 80, 80, special_cursor, False),
        (large_id, 2, 2, 3, 83, None, True),
    ]


def test_pages_are_parsed_once_after_the_shuffle(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(RawStore, "_append", lambda raw, lines, order: lines.explain())
    table(spark, "review_pages", [make_page(1, reviews=2)]).write.parquet(
        f"{tmp_path}/pages"
    )
    append_pages(
        spark.read.parquet(f"{tmp_path}/pages"), RawStore(spark, tmp_path / "raw")
    )
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.partition(
        "Exchange "
    )
    assert "from_json" in post_shuffle_plan and "from_json" not in pre_shuffle_plan
    assert post_shuffle_plan.count("array_join(transform(") == 1


def test_stream_full_collection_on_stored_tables(spark, data_dir):
    *static_tables, landed_pages = (
        read_stored_rows(data_dir, name) for name in INPUT_TABLES
    )
    sorted_pages = sorted(
        landed_pages, key=lambda row: (row["landed_at"], row["page_id"])
    )
    pages = [row | {"page_id": n} for n, row in enumerate(sorted_pages)]
    manifest, reviews_by_game, documents = brute_force.simulate_fetch(
        *static_tables, pages, cap=10**9
    )

    def build_expected_row(record: dict) -> dict:
        reviews = reviews_by_game.get(record["app_id"], [])
        ids = {
            json.dumps(review.get("recommendationid")).strip('"') for review in reviews
        }
        manifest_columns = "app_id", "status", "last_cursor", "reviews_written"
        return {name: record[name] for name in manifest_columns} | {
            "n_appended": len(reviews),
            "n_distinct": len(ids - {"null"}),
            "has_metadata": record["app_id"] in documents,
        }

    assert_same_rows(
        streams.stream_full_collection(spark, data_dir),
        [*map(build_expected_row, manifest)],
    )
