"""Queries that backfill a streaming job from a stored table and return its output.

Each lands its table in several batches, restarting the job from its checkpoint between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit, unix_micros

from thumbscope.jobs.fetch import Landed
from thumbscope.operators.summaries import merge_summaries
from thumbscope.plans.cleaning import review_records
from thumbscope.runtime import materialize, new_run_folder
from thumbscope.sources.raw import RawStore, app_id_from_file_name
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import read_table
from thumbscope.streaming import deliveries, pages
from thumbscope.streaming.collection import collect_pages, read_appended
from thumbscope.streaming.landing import (
    BACKFILL_BATCHES,
    backfill,
    run_available_now,
    split_by_id_range,
    read_landing_stream,
)
from thumbscope.streaming.sinks import StreamJob

_INJECTED_FAILURE_MESSAGE = "stopping on purpose before the batch is recorded"


class _DuplicateBatchJob(StreamJob):
    """A job that sends every micro-batch to its sink twice, simulating replay after a failure."""

    def store_batch(self, root: str, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        for _ in range(2):
            super().store_batch(root, batch, batch_id)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    make_job: Callable[[DataFrame], StreamJob],
) -> TableStore:
    source_df = read_table(spark, data_dir, table)
    return backfill(source_df, table, make_job, new_run_folder(spark, "stream"))


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the reviews of verified games as their pages land."""
    make_job = partial(
        pages.ingest_pages, verified=Landed.read(spark, data_dir).verified_games()
    )
    reviews = _run_backfill(spark, data_dir, "review_pages", make_job).read(
        "page_reviews"
    )
    fields = ["recommendationid", "review", "voted_up", "timestamp_created"]
    return reviews.select("page_id", "review_no", "app_id", *fields)


def stream_fetch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each game's fetch progress as its pages land."""
    return pages.read_progress(
        _run_backfill(spark, data_dir, "review_pages", pages.track_progress)
    )


def _inject_failure() -> None:
    raise InterruptedError(_INJECTED_FAILURE_MESSAGE)


def stream_full_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect full review histories from out-of-order pages, injecting one mid-batch failure.

    Returns the manifest joined with per-game append counts and raw store statistics.
    """
    landed = Landed.read(spark, data_dir)
    folder = new_run_folder(spark, "collection")
    raw = RawStore(spark, f"{folder}/raw")
    landing_folder = f"{folder}/landing"
    root = f"{folder}/store"
    raw.save_manifest(read_table(spark, data_dir, "fetch_manifest"))
    stream_inputs = landed._replace(
        pages=read_landing_stream(spark, landing_folder, "review_pages")
    )
    make_job = partial(collect_pages, stream_inputs, raw, f"{folder}/plan")

    batches = split_by_id_range(
        landed.pages, BACKFILL_BATCHES, by=unix_micros("landed_at")
    )
    for batch_index, batch in enumerate(batches):
        batch.write.mode("append").parquet(landing_folder)
        try:
            run_available_now(
                make_job(
                    on_reviews_stored=_inject_failure if batch_index == 1 else None
                ),
                root,
            )
        except StreamingQueryException as exc:
            if _INJECTED_FAILURE_MESSAGE not in str(exc):
                raise
            run_available_now(make_job(), root)

    records = review_records(raw.review_lines(), ["recommendationid"])
    return merge_summaries(
        raw.manifest().select("app_id", "status", "last_cursor", "reviews_written"),
        read_appended(TableStore(spark, root)),
        records.groupBy("app_id").agg(
            count_distinct("recommendationid").alias("n_distinct")
        ),
        raw.metadata_docs()
        .select(app_id_from_file_name(), lit(True))
        .toDF("app_id", "has_metadata"),
        by=["app_id"],
    ).fillna({"n_appended": 0, "n_distinct": 0, "has_metadata": False})


def stream_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews, keeping the first copy of each, while replaying every micro-batch."""

    def make_job(stream: DataFrame) -> StreamJob:
        return _DuplicateBatchJob(**vars(deliveries.deduplicate(stream)))

    return _run_backfill(spark, data_dir, "staged_reviews", make_job).read("reviews")


def stream_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each game's daily recommendation rate, handling late and duplicate reviews."""
    store = _run_backfill(
        spark, data_dir, "staged_reviews", deliveries.track_daily_rate
    )
    return deliveries.read_daily_rate(store)


def stream_refund_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the within-game refund-window test, seeded with published reviews."""
    published = read_table(spark, data_dir, "reviews")
    seed_folder = new_run_folder(spark, "seed")
    make_job = partial(
        deliveries.track_refund_gap, published=published, seed_folder=seed_folder
    )
    return deliveries.read_refund_gap(
        _run_backfill(spark, data_dir, "staged_reviews", make_job)
    )


def stream_contract_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine incoming reviews, and count contract violations per landing day."""
    make_job = partial(
        deliveries.monitor_contract, games=read_table(spark, data_dir, "games")
    )
    return deliveries.read_faults(
        _run_backfill(spark, data_dir, "staged_reviews", make_job)
    )
