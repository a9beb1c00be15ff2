"""Parquet I/O for the landed input tables and the published reviews and games tables.

Published reviews are clustered by game and time, and their IDs have a bucketed index.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thumbscope.runtime import run_concurrently
from thumbscope.schemas import GAMES, REVIEWS, TABLES, to_ddl
from thumbscope.sources import layout
from thumbscope.sources.layout import KeyIndex
from thumbscope.sources.store import ADDED_SUFFIX, Run, TableStore

REVIEW_KEY = "recommendationid"
REVIEW_ORDER = ("app_id", "timestamp_created", REVIEW_KEY)


class Processed(NamedTuple):
    """The processed reviews and games tables, which are versioned together."""

    reviews: DataFrame
    games: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from one folder with their declared schemas."""
    return [read_table(spark, folder, name) for name in names]


def read_with_inferred_schema(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its inferred schema, so the data contract checks the actual columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    columns = (
        f"cast(null as {sql_type}) as {column}"
        for column, sql_type in TABLES[name].items()
    )
    return spark.sql(f"select {', '.join(columns)} limit 0")


def _write_reviews(
    run: Run, subfolder: str, reviews: DataFrame, buckets: int | None
) -> DataFrame:
    """Write reviews clustered and indexed on available columns; validation reports missing ones."""
    folder = f"{run.path}/{subfolder}"
    sort_cols = [c for c in REVIEW_ORDER if c in reviews.columns]
    n_rows = layout.write_clustered(reviews, folder, sort_cols)
    written = run.spark.read.schema(reviews.schema).parquet(folder)
    key_col = col(REVIEW_KEY) if REVIEW_KEY in sort_cols else lit(None)
    keys = written.select(key_col.cast("string").alias(REVIEW_KEY)).dropna()
    layout.write_key_index(keys, folder, buckets or layout.choose_bucket_count(n_rows))
    return written


def write_processed(run: Run, tables: Processed) -> Processed:
    """Write a new version of both tables to a run, and return DataFrames over the output."""
    return Processed(
        *run_concurrently(
            run.spark,
            lambda: _write_reviews(run, "reviews", tables.reviews, None),
            lambda: run.write({"games": tables.games})["games"],
        )
    )


def append_reviews(run: Run, reviews: DataFrame, published: KeyIndex) -> DataFrame:
    """Append reviews using the ``published`` index's bucket count, and return the written rows."""
    return _write_reviews(run, f"reviews{ADDED_SUFFIX}", reviews, published.buckets)


def read_review_id_index(source: TableStore | Run) -> KeyIndex:
    """Read the index of non-null review IDs for a store or a single run."""
    return layout.read_key_index(source.spark, source.folders("reviews"), REVIEW_KEY)


def publish(store: TableStore, reviews: DataFrame, games: DataFrame) -> None:
    """Replace both processed tables in one run."""
    with store.new_run() as run:
        write_processed(run, Processed(reviews, games))


def compact(store: TableStore) -> None:
    """Rewrite the tables, merging incrementally appended reviews into one clustered layout."""
    publish(store, *read_processed(store))


def read_processed(
    store: TableStore, app_ids: Collection[int] | None = None
) -> Processed:
    """Read both processed tables from the same version, optionally filtered to ``app_ids``."""
    tables = store.read("reviews"), store.read("games")
    if app_ids is not None:
        tables = (table.filter(col("app_id").isin(list(app_ids))) for table in tables)
    return Processed(*tables)


def select_processed_columns(reviews: DataFrame, games: DataFrame) -> Processed:
    """Drop columns that are not in the processed schemas, such as delivery metadata."""
    return Processed(
        reviews.select(*(name for name in REVIEWS if name in reviews.columns)),
        games.select(*(name for name in GAMES if name in games.columns)),
    )
