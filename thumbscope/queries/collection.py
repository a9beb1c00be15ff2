"""Queries on landed responses and the raw store: ID validation, pagination and the fetch job."""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from thumbscope.functions.json_fields import parse_valid_rows
from thumbscope.functions.measures import review_length
from thumbscope.functions.scope import Scope
from thumbscope.functions.titles import normalize_title, word_count
from thumbscope.jobs.fetch import Landed, append_pages, run_fetch, store_metadata
from thumbscope.operators.selection import first_per_key
from thumbscope.operators.summaries import merge_summaries
from thumbscope.plans import audits, cleaning, identity, pages, progress
from thumbscope.runtime import materialize, new_run_folder
from thumbscope.sources.catalog import read_catalog, write_catalog
from thumbscope.sources.raw import RawStore, app_id_from_file_name, with_line_numbers
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as a JSON document and read its entries back in file order."""
    folder = new_run_folder(spark, "catalog")
    write_catalog(read_table(spark, data_dir, "game_catalog"), folder)
    return read_catalog(spark, folder).withColumnRenamed("entry_no", "list_position")


def scan_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to per-game files and read them back, quarantining corrupt lines."""
    folder = new_run_folder(spark, "scan")
    raw = RawStore(spark, f"{folder}/raw")
    raw.append_lines(read_table(spark, data_dir, "review_lines"))

    fields = ["recommendationid", "review", "steamid"]
    parsed = cleaning.parse_review_lines(raw.review_lines(), fields)
    lines = materialize(parsed.withColumn("line", when(col("is_corrupt"), col("line"))))
    corrupt_lines = lines.filter("is_corrupt").select("file_name", "line_id", "line")
    TableStore(spark, f"{folder}/audit").write({"unreadable_lines": corrupt_lines})
    return with_line_numbers(lines).select(
        "file_name", "line_no", "app_id", "is_corrupt", *fields
    )


def scan_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metadata files and read them back, flagging corrupt files and ID mismatches."""
    raw = RawStore(spark, new_run_folder(spark, "scan"))
    raw.write_docs(read_table(spark, data_dir, "metadata_docs"))
    is_misfiled = col("is_readable") & ~col("app_id").eqNullSafe(
        app_id_from_file_name()
    )
    return cleaning.parse_game_docs(raw.metadata_docs()).select(
        "file_name", "is_readable", "app_id", "name", is_misfiled.alias("is_misfiled")
    )


def unwrap_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the store listing from each details response, or report why it is missing."""
    return identity.parse_detail_responses(
        read_table(spark, data_dir, "detail_responses")
    ).drop("listing")


def unpack_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode landed pages into review rows, keeping a first page's totals even if it is empty."""
    fields = ["recommendationid", "language", "review", "voted_up"]
    reviews = pages.explode_page_reviews(
        read_table(spark, data_dir, "review_pages"), fields
    )
    return reviews.select(
        "page_id", "review_no", "app_id", "next_cursor", *fields, *pages.TOTALS
    )


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize catalog and store titles for matching."""
    catalog, games = read_tables(spark, data_dir, "game_catalog", "games")
    titles = catalog.selectExpr(
        "'catalog' as origin", "entry_no as row_id", "name"
    ).union(games.selectExpr("'games' as origin", "app_id as row_id", "name"))
    normalized = titles.withColumn("normalized", normalize_title(col("name"))).drop(
        "name"
    )
    return normalized.withColumn("n_tokens", word_count(col("normalized")))


def score_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each catalog title's similarity to every landed listing for its app ID."""
    landed = Landed.read(spark, data_dir)
    return identity.score_name_pairs(landed.catalog, landed.responses)


def identity_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that each catalog ID refers to the expected game, and save the verified listings."""
    landed = Landed.read(spark, data_dir)
    verdicts = identity.verify_catalog_ids(landed.catalog, landed.responses)
    listings = identity.get_verified_listings(
        identity.verified_games(verdicts), landed.responses
    )
    TableStore(spark, new_run_folder(spark, "guard")).write({"listings": listings})
    return verdicts.drop("response_id")


def suggest_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a match from all landed listings for each catalog entry that failed verification."""
    landed = Landed.read(spark, data_dir)
    return identity.suggest_ids(landed.catalog, landed.responses)


def admit_verified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged reviews to verified games."""
    staged_reviews = read_table(spark, data_dir, "staged_reviews").select(
        "delivery_id", "app_id", "recommendationid", "voted_up"
    )
    return identity.filter_to_verified_games(
        staged_reviews, Landed.read(spark, data_dir).verified_games()
    )


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next fetch: which catalog entries it will skip, resume or start."""
    catalog, manifest = read_tables(spark, data_dir, "game_catalog", "fetch_manifest")
    return progress.plan_next_fetch(catalog, manifest).drop("name")


def page_walk_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each run's page log at the point where pagination should have stopped."""
    return pages.truncate_runs(read_table(spark, data_dir, "review_pages"))


def cursor_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each game's cursor chain across retries and runs, and report how it terminates."""
    return pages.follow_cursor_chains(
        pages.get_first_page_per_cursor(read_table(spark, data_dir, "review_pages"))
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a missing or unreliable manifest from the landed responses alone."""
    landed = Landed.read(spark, data_dir)
    verdicts = identity.deduplicate_verdicts(
        identity.verify_catalog_ids(landed.catalog, landed.responses)
    )
    return progress.rebuild_manifest(verdicts, landed.pages)


def manifest_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games and written reviews per manifest status."""
    return progress.count_by_status(read_table(spark, data_dir, "fetch_manifest"))


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw files contain at least as many reviews as the manifest records."""
    return audits.reconcile_manifest(
        *read_tables(spark, data_dir, "fetch_manifest", "review_lines")
    )


def append_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed reviews to an existing raw store, and return per-game record counts."""
    lines, landed_pages = read_tables(spark, data_dir, "review_lines", "review_pages")
    raw = RawStore(spark, new_run_folder(spark, "append"))
    raw.append_lines(lines)
    lines_before = cleaning.parse_review_lines(raw.review_lines())
    log.info("appended %d reviews", append_pages(landed_pages, raw))
    lines_after = cleaning.parse_review_lines(raw.review_lines(), ["review"])

    record_count = count_if(~col("is_corrupt"))
    char_count = F.sum(review_length()).alias("review_chars")
    counts = merge_summaries(
        lines_before.groupBy("app_id").agg(
            count("*").alias("old_lines"), record_count.alias("n_before")
        ),
        lines_after.groupBy("app_id").agg(
            count("*").alias("lines"), record_count.alias("n_after"), char_count
        ),
        by=["app_id"],
    ).fillna(0, subset=["old_lines", "n_before"])
    return counts.filter("n_after > 0").selectExpr(
        "app_id",
        "n_before",
        "lines - old_lines as n_appended",
        "n_after",
        "review_chars",
    )


def assemble_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each verified game's listing and totals to a metadata document, and read it back."""
    raw = RawStore(spark, new_run_folder(spark, "metadata"))
    store_metadata(Landed.read(spark, data_dir), raw)
    games = cleaning.parse_game_docs(raw.metadata_docs())
    return games.select("app_id", "name", "is_free", *pages.TOTALS, "review_score_desc")


def _create_store_with_manifest(
    spark: SparkSession, data_dir: str, root: str
) -> RawStore:
    raw = RawStore(spark, root)
    raw.save_manifest(read_table(spark, data_dir, "fetch_manifest"))
    return raw


def fetch_run(spark: SparkSession, data_dir: str, full: bool = False) -> DataFrame:
    """Resume an interrupted fetch, in sample mode unless ``full``, and return the new manifest."""
    raw = _create_store_with_manifest(spark, data_dir, new_run_folder(spark, "fetch"))
    run_fetch(
        Landed.read(spark, data_dir), raw, pages.FULL_CAP if full else pages.SAMPLE_CAP
    )
    return raw.manifest().drop("started_at", "updated_at", "error")


def fetch_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch negative English reviews of Steam purchases, using a lower title match threshold.

    Returns the manifest joined with per-game review statistics from the raw store.
    """
    raw = RawStore(spark, new_run_folder(spark, "fetch"))
    scope = Scope(language="english", steam_purchase=True, voted_up=False)
    run_fetch(
        Landed.read(spark, data_dir), raw, pages.FULL_CAP, scope=scope, threshold=0.8
    )

    records = cleaning.review_records(
        raw.review_lines(), ["recommendationid", "review"]
    )
    review_stats = records.groupBy("app_id").agg(
        count_distinct("recommendationid").alias("n_distinct"),
        F.sum(review_length()).alias("review_chars"),
    )
    manifest_columns = (
        "app_id",
        "name",
        "status",
        "guard_status",
        "last_cursor",
        "reviews_written",
    )
    games = (
        raw.manifest().select(*manifest_columns).join(review_stats, "app_id", "left")
    )
    return games.fillna(0, subset=["n_distinct", "review_chars"])


def fetch_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by failing a full fetch before it commits its cursors, then rerunning it.

    Returns the first stored copy of each review, which must match an uninterrupted run's output.
    """

    def inject_failure() -> None:
        raise InterruptedError("stopping on purpose before the cursors are recorded")

    landed = Landed.read(spark, data_dir)
    root = new_run_folder(spark, "fetch")
    with suppress(InterruptedError):
        raw = _create_store_with_manifest(spark, data_dir, root)
        run_fetch(landed, raw, pages.FULL_CAP, on_reviews_stored=inject_failure)
    reopened_store = RawStore(spark, root)
    run_fetch(landed, reopened_store, pages.FULL_CAP)

    field_names = [
        "recommendationid",
        "language",
        "review",
        "voted_up",
        "timestamp_created",
    ]
    fields = {name: pages.RAW_REVIEW_FIELDS[name] for name in field_names}
    records = parse_valid_rows(reopened_store.review_lines(), "line", fields).select(
        app_id_from_file_name().alias("app_id"), *field_names, "line_id"
    )
    return first_per_key(records, ["app_id", "recommendationid"], ["line_id"]).drop(
        "line_id"
    )
