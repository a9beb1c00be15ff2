"""Manifest state transitions: plan each game's next fetch and record its progress.

A ``done`` game is not fetched again. An ``in_progress`` game has passed identity validation and
resumes from its saved cursor. All others, including ``skipped`` games, are validated and restarted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, nullif, when

from thumbscope.operators.joins import lookup
from thumbscope.plans.pages import (
    FIRST_CURSOR,
    get_first_page_per_cursor,
    last_page_reason,
    summarize_pages,
    follow_cursor_chains,
)
from thumbscope.runtime import materialize, materialize_all
from thumbscope.schemas import MANIFEST
from thumbscope.sources.raw import metadata_file_name

# Manifest record statuses.
DONE = "done"
IN_PROGRESS = "in_progress"
SKIPPED = "skipped"


def _resume_cursor() -> Column:
    return coalesce(nullif(col("last_cursor"), lit("")), lit(FIRST_CURSOR))


def plan_next_fetch(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Determine whether the next fetch will skip, resume or start each catalog entry."""
    records = manifest.select("app_id", "status", "last_cursor", "reviews_written")
    is_done = col("status") == DONE
    is_in_progress = col("status") == IN_PROGRESS
    is_started = coalesce(is_done | is_in_progress, lit(False))
    return lookup(
        catalog.select("entry_no", "app_id", "name"), records, "app_id", "left"
    ).select(
        "entry_no",
        "app_id",
        "name",
        when(is_done, "skip")
        .when(is_in_progress, "resume")
        .otherwise("start")
        .alias("next_action"),
        when(is_in_progress, _resume_cursor())
        .when(~is_started, FIRST_CURSOR)
        .alias("start_cursor"),
        when(is_started, col("reviews_written")).otherwise(0).alias("reviews_so_far"),
        (~is_started).alias("needs_guard"),
    )


def build_initial_manifest_records(verdicts: DataFrame, now: str) -> DataFrame:
    """Build new manifest records from one verdict per game: in progress if ``ok``, else skipped."""
    is_ok = col("guard_status") == "ok"
    return verdicts.withColumns(
        {
            "status": when(is_ok, IN_PROGRESS).otherwise(SKIPPED),
            "last_cursor": when(is_ok, FIRST_CURSOR),
            "reviews_written": lit(0).cast("bigint"),
            "started_at": lit(now),
            "updated_at": lit(now),
            "error": lit(None).cast("string"),
        }
    ).select(*MANIFEST)


def upsert_manifest_records(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert ``records`` into the manifest by ``app_id``."""
    return manifest.join(records, "app_id", "left_anti").unionByName(records)


def get_start_cursors(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``start_cursor`` of each game that is in progress and still in the catalog."""
    in_progress = manifest.filter(col("status") == IN_PROGRESS)
    in_catalog = in_progress.join(catalog.select("app_id").distinct(), "app_id")
    return in_catalog.select("app_id", _resume_cursor().alias("start_cursor"))


def advance_manifest(manifest: DataFrame, chains: DataFrame, now: str) -> DataFrame:
    """Update the manifest from capped cursor ``chains``; games without pages are unchanged.

    A game stays in progress only if its next page has not landed and the cap has not been reached.
    """
    advances_cursor = "n_reviews > 0 or step_no = 1"
    progress = chains.groupBy("app_id").agg(
        expr("sum(n_taken) as n_taken"),
        expr(
            f"max_by(next_cursor, step_no) filter (where {advances_cursor}) as reached"
        ),
        expr("bool_or(end_reason <=> 'missing' and not at_cap) as is_waiting"),
    )
    updates = {
        "status": when(col("is_waiting"), IN_PROGRESS).otherwise(DONE),
        "last_cursor": col("reached"),
        "reviews_written": col("reviews_written") + col("n_taken"),
        "updated_at": lit(now),
    }
    has_pages = col("n_taken").isNotNull()
    return (
        manifest.join(progress, "app_id", "left")
        .withColumns(
            {
                c: when(has_pages, value).otherwise(col(c))
                for c, value in updates.items()
            }
        )
        .select(*MANIFEST)
    )


def aggregate_page_progress(pages: DataFrame) -> DataFrame:
    """Aggregate landed pages, batch or streaming, into one progress record per game.

    A game is done if its latest readable page is a last page. Results do not depend on arrival order.
    """
    is_done = col("n_reviews").isNotNull() & last_page_reason().isNotNull()
    return (
        summarize_pages(pages)
        .groupBy("app_id")
        .agg(
            expr("count_if(is_readable) as n_pages"),
            expr("count_if(not is_readable) as n_failed"),
            expr("sum(n_reviews) as reviews_written"),
            expr("min(landed_at) as started_at"),
            expr("max(landed_at) as updated_at"),
            expr(
                "max_by((n_reviews, next_cursor), if(is_readable, page_id, null)) as latest"
            ),
        )
        .select("*", "latest.*")
        .withColumn("status", when(is_done, DONE).otherwise(IN_PROGRESS))
        .withColumnRenamed("next_cursor", "last_cursor")
        .drop("latest", "n_reviews")
    )


def rebuild_manifest(verdicts: DataFrame, pages: DataFrame) -> DataFrame:
    """Rebuild the manifest that an uncapped fetch would produce, given one verdict per game.

    Status, cursor and review count come from the verified games' cursor chains. The landing metrics
    cover all of a game's landed pages, in the chain or not: ``n_pages``, ``n_failed`` and
    ``reviews_landed``, with the first and last landing times as ``started_at`` and ``updated_at``.
    """
    initial_manifest, cursor_pages = materialize_all(
        build_initial_manifest_records(verdicts, now=""),
        get_first_page_per_cursor(pages),
    )
    chains = follow_cursor_chains(
        cursor_pages, materialize(get_start_cursors(initial_manifest, verdicts))
    )
    uncapped = chains.withColumns({"n_taken": col("n_reviews"), "at_cap": lit(False)})
    landing_metrics = aggregate_page_progress(pages).withColumnRenamed(
        "reviews_written", "reviews_landed"
    )
    return (
        advance_manifest(initial_manifest, uncapped, now="")
        .drop("started_at", "updated_at", "error")
        .join(landing_metrics.drop("status", "last_cursor"), "app_id", "left")
        .fillna(0, subset=["n_pages", "n_failed", "reviews_landed"])
    )


def count_by_status(manifest: DataFrame) -> DataFrame:
    """Count games and reviews written per status."""
    return manifest.groupBy("status").agg(
        count("*").alias("n_games"), F.sum("reviews_written").alias("reviews_written")
    )


def build_metadata_documents(listings: DataFrame, cursor_pages: DataFrame) -> DataFrame:
    """Combine each verified game's full listing and first-page totals into a JSON ``body``."""
    summaries = cursor_pages.filter("query_summary is not null").select(
        "app_id", "query_summary"
    )
    joined = listings.join(summaries, "app_id")
    body = concat(
        lit('{"app_id":'),
        col("app_id").cast("string"),
        lit(',"appdetails":'),
        "listing",
        lit(',"query_summary":'),
        "query_summary",
        lit("}"),
    )
    return joined.select(metadata_file_name(), body.alias("body"))
