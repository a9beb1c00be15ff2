"""Test that streaming matches batch output regardless of micro-batch boundaries and replays."""

from __future__ import annotations

import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    make_page,
    run_sql,
    read_stored_rows,
    table,
    collect_tuples,
    write_tables,
)
from thumbscope.queries import render_equivalent_sql, streams
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import read_table
from thumbscope.streaming import deliveries, pages, sinks
from thumbscope.streaming.landing import (
    backfill,
    run_available_now,
    split_by_id_range,
    read_landing_stream,
)


class FailingJob(sinks.StreamJob):
    """A job that fails after writing a batch but before Spark commits it to the checkpoint."""

    def store_batch(self, root, batch, batch_id):
        super().store_batch(root, batch, batch_id)
        raise InterruptedError("made-up outage")


def catch_up_and_fail(job: sinks.StreamJob, root: str) -> None:
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        run_available_now(FailingJob(**vars(job)), root)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write deliveries with null keys, conflicting duplicates and far past or future dates."""
    rng = random.Random(2)

    def make_review(review_id):
        return dict(
            recommendationid=review_id,
            app_id=rng.choice([1, 1, 1, 2, 3, None]),
            language=rng.choice(["english"] * 9 + [None]),
            voted_up=rng.choice([True, True, False, None]),
            playtime_at_review=rng.choice([-1, 119, 120, 900, None]),
            timestamp_created=LANDED_AT
            + timedelta(days=rng.choice([-2000, -1, 0, 400])),
        )

    staged_rows = [
        make_review(rng.choice([str(rng.randrange(500))] * 20 + [None]))
        | dict(
            delivery_id=n * n,
            landed_at=LANDED_AT + timedelta(hours=rng.randrange(-90, 90)),
        )
        for n in range(900)
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        staged_reviews=staged_rows + rng.sample(staged_rows, 50),
        reviews=[
            make_review(str(n)) | {"app_id": n % 2 * 3 + 1} for n in range(350, 750)
        ],
        games=[{"app_id": 1}, {"app_id": 2}],
    )


@pytest.mark.parametrize(
    "name", ["replay_dedup", "daily_rate", "refund_gap", "contract_monitor"]
)
def test_delivery_streams_recover_from_failure_between_write_and_commit(
    spark, folder, tmp_path, name
):
    reviews = read_table(spark, folder, "reviews")
    games = read_table(spark, folder, "games")
    build_job, read_result = {
        "replay_dedup": (deliveries.deduplicate, lambda store: store.read("reviews")),
        "daily_rate": (deliveries.track_daily_rate, deliveries.read_daily_rate),
        "refund_gap": (
            partial(
                deliveries.track_refund_gap,
                published=reviews,
                seed_folder=tmp_path / "seed",
            ),
            deliveries.read_refund_gap,
        ),
        "contract_monitor": (
            partial(deliveries.monitor_contract, games=games),
            deliveries.read_faults,
        ),
    }[name]
    staged = read_table(spark, folder, "staged_reviews")
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "store")
    for batch_no, batch in enumerate(split_by_id_range(staged, 3)):
        batch.write.mode("append").parquet(landing_dir)
        restarted_job = build_job(
            read_landing_stream(spark, landing_dir, "staged_reviews")
        )
        if batch_no == 1:
            catch_up_and_fail(restarted_job, root)
        run_available_now(restarted_job, root)
    store = TableStore(spark, root)
    assert len(store.runs) == 3
    assert_same_rows(
        read_result(store), run_sql(folder, render_equivalent_sql(f"stream_{name}"))
    )
    if name == "contract_monitor":
        assert (
            store.read("admitted").count() + store.read("quarantine").count()
            == staged.count()
        )
    if name == "replay_dedup":
        assert (
            store.read("quarantine").count()
            == staged.filter("recommendationid is null").count()
        )


def test_compacting_totals_preserves_results(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY_BATCHES", 3)
    staged = read_table(spark, folder, "staged_reviews")
    store = backfill(
        staged, "staged_reviews", deliveries.track_daily_rate, str(tmp_path), batches=4
    )
    assert len(store.folders("daily")) == 2
    expected = run_sql(folder, render_equivalent_sql("stream_daily_rate"))
    assert_same_rows(deliveries.read_daily_rate(store), expected)


@pytest.mark.parametrize("name", ["reviews", "daily", "sides"])
def test_micro_batch_does_not_read_previous_output(
    spark, tmp_path, no_broadcast, monkeypatch, name
):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "store")
    n_batches = 6
    for batch_no in range(n_batches):
        ids = range(10 * batch_no, 10 * batch_no + 20)
        rows = [
            dict(delivery_id=100 * batch_no + n, recommendationid=str(n)) for n in ids
        ]
        table(spark, "staged_reviews", rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
    stream = read_landing_stream(
        spark, landing_dir, "staged_reviews", max_bytes_per_batch=1
    )
    job = {
        "reviews": deliveries.deduplicate,
        "daily": deliveries.track_daily_rate,
        "sides": partial(
            deliveries.track_refund_gap,
            published=table(spark, "reviews", []),
            seed_folder=tmp_path / "seed",
        ),
    }[name](stream)

    monkeypatch.delattr(TableStore, "folders")
    query = job.start(root)
    query.awaitTermination()
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert [state.numRowsUpdated for state in states] == [20] + [10] * (n_batches - 1)
    assert any("rocksdb" in metric for metric in states[-1].customMetrics)


def test_replayed_deliveries_are_deduplicated(spark, folder, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "store")
    for _ in range(2):
        read_table(spark, folder, "staged_reviews").write.mode("append").parquet(
            landing_dir
        )
        run_available_now(
            deliveries.deduplicate(
                read_landing_stream(spark, landing_dir, "staged_reviews")
            ),
            root,
        )
    expected = run_sql(folder, render_equivalent_sql("stream_replay_dedup"))
    assert_same_rows(TableStore(spark, root).read("reviews"), expected)


def test_progress_is_independent_of_arrival_order(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "store")
    job = pages.track_progress(read_landing_stream(spark, landing_dir, "review_pages"))
    # The malformed response bodies are synthetic.
    batches = [
        [make_page(3, "b", 5, "end"), make_page(9, body="<html>", app_id=2)],
        [
            make_page(1, "*", 80, "a"),
            make_page(4, "end", body=None),
            make_page(5, "*", 80, "a", app_id=3),
        ],
        [make_page(2, "a", 80, "b")],
    ]
    for batch in batches:
        table(spark, "review_pages", batch).write.mode("append").parquet(landing_dir)
        if batch is batches[1]:
            catch_up_and_fail(job, root)
        run_available_now(job, root)
    progress = pages.read_progress(TableStore(spark, root))
    assert collect_tuples(progress.drop("started_at", "updated_at")) == [
        (1, 3, 1, 165, "end", "done"),
        (2, 0, 1, 0, None, "in_progress"),
        (3, 1, 0, 80, "a", "in_progress"),
    ]


def test_page_ingestion_matches_reference_on_stored_tables(spark, data_dir):
    verified_ids = brute_force.verified_app_ids(
        read_stored_rows(data_dir, "game_catalog"),
        read_stored_rows(data_dir, "detail_responses"),
    )
    fields = ("recommendationid", "review", "voted_up", "timestamp_created")
    expected = []
    for page in read_stored_rows(data_dir, "review_pages"):
        reviews = (brute_force.json_object(page["body"]) or {}).get("reviews") or []
        for review_no, review in enumerate(
            reviews if page["app_id"] in verified_ids else [], start=1
        ):
            keys = dict(
                page_id=page["page_id"], review_no=review_no, app_id=page["app_id"]
            )
            expected.append(keys | {name: review.get(name) for name in fields})
    assert_same_rows(streams.stream_ingest_pages(spark, data_dir), expected)
