"""Fetch job that ingests landed API responses into the raw store. Resumable after any failure."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thumbscope.functions.scope import Scope
from thumbscope.operators.joins import prefilter_by_keys
from thumbscope.operators.summaries import merge_summaries
from thumbscope.plans import identity, progress
from thumbscope.plans.identity import MATCH_THRESHOLD
from thumbscope.plans.pages import (
    FIRST_CURSOR,
    SAMPLE_CAP,
    batches_with_pages,
    get_first_page_per_cursor,
    split_chains_into_batches,
    follow_cursor_chains_to_cap,
    with_bodies,
    with_review_lines,
)
from thumbscope.runtime import materialize, run_concurrently
from thumbscope.sources.raw import RawStore, app_id_from_file_name
from thumbscope.sources.tables import read_tables

log = logging.getLogger(__name__)

GAMES_PER_BATCH = 10_000
MAX_LOGGED_GAMES = 10


class Landed(NamedTuple):
    """Landing tables: the game catalog and the API responses for listings and review pages."""

    catalog: DataFrame
    responses: DataFrame
    pages: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> Landed:
        """Read the three tables from ``directory`` using their declared schemas."""
        return cls(
            *read_tables(
                spark, directory, "game_catalog", "detail_responses", "review_pages"
            )
        )

    def verified_games(self, threshold: float = MATCH_THRESHOLD) -> DataFrame:
        """Run identity verification on the full catalog and return the games that pass."""
        return identity.verified_games(
            identity.verify_catalog_ids(self.catalog, self.responses, threshold)
        )


def run_fetch(
    landed: Landed,
    raw: RawStore,
    cap: int = SAMPLE_CAP,
    *,
    scope: Scope = Scope(),
    threshold: float = MATCH_THRESHOLD,
    batch_games: int = GAMES_PER_BATCH,
    on_reviews_stored: Callable[[], None] | None = None,
) -> dict[str, int]:
    """Ingest up to ``cap`` more reviews per unfinished game and return game counts by status.

    Only reviews in ``scope`` are stored and count towards the cap, but pagination still advances
    by whole pages. ``threshold`` is the title similarity required by identity verification.

    The four writes are ordered so that a failure between any two is safe:

    1. Write metadata for newly verified games, because in-progress games are not verified again.
    2. Save the manifest, marking those games in progress and any that failed verification skipped.
    3. Append the reviews for ``batch_games`` games, then call ``on_reviews_stored``.
    4. Checkpoint the cursors in the manifest. If a run stops before this, the next run appends the
       same reviews again and cleaning deduplicates them, so no review is ever skipped.

    Steps 3 and 4 repeat per batch, so a failure loses at most one batch of work. Only the last
    batch rewrites the full manifest. No game spans two batches, so a restarted run produces the
    same manifest as an uninterrupted one.
    """
    manifest = raw.manifest()
    fetch_plan = progress.plan_next_fetch(landed.catalog, manifest)
    pending_games = materialize(fetch_plan.filter("next_action != 'skip'"))
    verdicts, deduped_pages = run_concurrently(
        raw.spark,
        lambda: identity.verify_catalog_ids(
            pending_games.filter("needs_guard"), landed.responses, threshold
        ),
        lambda: materialize(
            get_first_page_per_cursor(
                prefilter_by_keys(landed.pages, pending_games, "app_id"), scope
            )
        ),
    )
    initial_records = progress.build_initial_manifest_records(
        identity.deduplicate_verdicts(verdicts), now_iso()
    )
    initial_manifest = materialize(
        progress.upsert_manifest_records(manifest, initial_records)
    )

    def write_metadata_and_manifest() -> None:
        listings = identity.get_verified_listings(
            identity.verified_games(verdicts), landed.responses
        )
        raw.write_docs(progress.build_metadata_documents(listings, deduped_pages))
        raw.save_manifest(initial_manifest)

    def build_cursor_chains() -> DataFrame:
        start_cursors = materialize(
            progress.get_start_cursors(initial_manifest, landed.catalog)
        )
        return materialize(
            follow_cursor_chains_to_cap(deduped_pages, start_cursors, cap)
        )

    _, cursor_chains = run_concurrently(
        raw.spark, write_metadata_and_manifest, build_cursor_chains
    )
    with batches_with_pages(
        split_chains_into_batches(cursor_chains, batch_games), landed.pages
    ) as batches:
        for batch_number, (steps, pages) in enumerate(batches, 1):
            n_appended = append_selected_reviews(steps, pages, raw, scope)
            log.info(
                "appended %d reviews in batch %d of %d",
                n_appended,
                batch_number,
                len(batches),
            )
            if on_reviews_stored is not None:
                on_reviews_stored()
            if batch_number < len(batches):
                batch_manifest = initial_manifest.join(
                    steps.filter("step_no = 1"), "app_id", "left_semi"
                )
                raw.update_manifest(
                    progress.advance_manifest(batch_manifest, steps, now_iso())
                )
    final_manifest = raw.save_manifest(
        progress.advance_manifest(initial_manifest, cursor_chains, now_iso())
    )

    status_counts = {
        row.status: row.n_games
        for row in progress.count_by_status(final_manifest).collect()
    }
    log.info(
        "fetch finished with a cap of %d; games per status: %s", cap, status_counts
    )
    return status_counts


def _build_all_documents(landed: Landed, threshold: float) -> DataFrame:
    """Build a metadata document for each verified game whose first page includes review totals."""
    first_pages = landed.pages.filter(col("request_cursor") == FIRST_CURSOR)
    verified_games, deduped_pages = run_concurrently(
        first_pages.sparkSession,
        lambda: landed.verified_games(threshold),
        lambda: materialize(get_first_page_per_cursor(first_pages)),
    )
    listings = identity.get_verified_listings(verified_games, landed.responses)
    return progress.build_metadata_documents(listings, deduped_pages)


def store_metadata(
    landed: Landed, raw: RawStore, threshold: float = MATCH_THRESHOLD
) -> None:
    """Upsert the metadata document of each verified game whose first page includes review totals."""
    raw.write_docs(_build_all_documents(landed, threshold))


def _log_games(games: DataFrame, level: int, description: str) -> None:
    if n_games := games.count():
        sample_ids = [
            row.app_id
            for row in games.orderBy("app_id").limit(MAX_LOGGED_GAMES).collect()
        ]
        log.log(
            level, "%d games %s, starting with %s", n_games, description, sample_ids
        )


def repair_metadata(
    landed: Landed, raw: RawStore, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Backfill missing metadata documents, leaving the rest of the raw store unchanged.

    If a game is verified before its first page lands, a later fetch ingests its reviews but never
    writes its document. Those orphaned reviews would then block every publish.

    Returns the games that were missing a document and either have stored reviews (``has_reviews``)
    or were backfilled (``repaired``). An unrepaired game with reviews still blocks publishing.
    """

    def extract_app_ids(files: DataFrame, flag_column: str) -> DataFrame:
        return files.select(
            app_id_from_file_name().alias("app_id"), lit(True).alias(flag_column)
        ).distinct()

    games_with_docs, games_with_reviews = run_concurrently(
        raw.spark,
        lambda: materialize(extract_app_ids(raw.metadata_docs(), "has_document")),
        lambda: materialize(extract_app_ids(raw.review_files(), "has_reviews")),
    )
    orphaned_games = games_with_reviews.join(games_with_docs, "app_id", "left_anti")
    _log_games(orphaned_games, logging.INFO, "have reviews but no document")

    games_without_docs = materialize(
        landed.catalog.join(games_with_docs, "app_id", "left_anti")
    )
    backfill_tables = landed._replace(
        catalog=games_without_docs,
        pages=prefilter_by_keys(landed.pages, games_without_docs, "app_id"),
    )
    documents = materialize(_build_all_documents(backfill_tables, threshold))
    if not documents.isEmpty():
        raw.write_docs(documents)
    repair_results = merge_summaries(
        orphaned_games, extract_app_ids(documents, "repaired"), by=["app_id"]
    )
    repair_results = materialize(repair_results.fillna(False))
    _log_games(
        repair_results.filter("not repaired"), logging.WARNING, "could not be repaired"
    )
    return repair_results


def append_selected_reviews(
    cursor_chains: DataFrame, pages: DataFrame, raw: RawStore, scope: Scope = Scope()
) -> int:
    """Append the reviews selected by the materialized ``cursor_chains`` and return the count."""
    selected_pages = cursor_chains.filter("n_taken > 0").select(
        "page_id", "app_id", "step_no", "n_taken"
    )
    extract_lines = partial(with_review_lines, scope=scope, at_most="n_taken")
    return raw.append_batches(
        selected_pages, "step_no", partial(with_bodies, pages=pages), extract_lines
    )


def append_pages(pages: DataFrame, raw: RawStore) -> int:
    """Append all reviews from readable pages, with no verification or stop rule; return the count."""
    page_keys = pages.select("app_id", "page_id")
    join_bodies = partial(with_bodies, pages=pages)
    return raw.append_batches(page_keys, "page_id", join_bodies, with_review_lines)


def now_iso() -> str:
    """Return the current UTC time in the ISO 8601 format used by the manifest."""
    return datetime.now(UTC).isoformat()
