"""Streaming jobs that ingest reviews from landed pages and track each game's progress."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thumbscope.operators.joins import Lookup
from thumbscope.operators.selection import last_per_key
from thumbscope.plans.cleaning import REVIEW_FIELDS
from thumbscope.plans.pages import explode_page_reviews
from thumbscope.plans.progress import aggregate_page_progress
from thumbscope.sources.store import Tables, TableStore
from thumbscope.streaming.sinks import StreamJob


def ingest_pages(pages: DataFrame, verified: DataFrame) -> StreamJob:
    """Build a job that appends every review on the pages of ``verified`` games to ``page_reviews``."""
    verified_lookup = Lookup(verified.select("app_id"), "app_id")

    def transform_batch(batch_df: DataFrame) -> Tables:
        reviews = explode_page_reviews(
            verified_lookup.join(batch_df, "left_semi"), REVIEW_FIELDS
        ).filter("review_no > 0")
        return {
            "page_reviews": reviews.select(
                "page_id", "review_no", "app_id", *REVIEW_FIELDS
            )
        }

    return StreamJob(pages, transform_batch)


def track_progress(pages: DataFrame) -> StreamJob:
    """Build a job that maintains each game's record in ``progress`` using a stateful aggregation."""
    return StreamJob(
        aggregate_page_progress(pages),
        lambda updates_df: {"progress": updates_df},
        folds={"progress": read_progress},
        output_mode="update",
    )


def read_progress(store: TableStore) -> DataFrame:
    """Read the latest record for each game from the store written by :func:`track_progress`."""
    return last_per_key(
        store.read("progress", with_run=True), ["app_id"], ["run"]
    ).drop("run")
