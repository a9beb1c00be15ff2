"""Queries that clean, validate, publish and refresh the processed tables."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, octet_length

from thumbscope.functions.measures import review_length
from thumbscope.jobs import refresh
from thumbscope.jobs.fetch import Landed, repair_metadata, run_fetch
from thumbscope.jobs.promote import ContractViolation, Gate, promote, run_clean
from thumbscope.operators.summaries import union_all
from thumbscope.plans import audits, cleaning, contract, findings, studies
from thumbscope.plans.pages import FULL_CAP, SAMPLE_CAP, TOTALS
from thumbscope.runtime import new_run_folder, run_concurrently
from thumbscope.sources.raw import RawStore, app_id_from_file_name
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import (
    Processed,
    empty_table,
    select_processed_columns,
    publish,
    read_with_inferred_schema,
    read_processed,
    read_table,
    read_tables,
)

# Fixed as-of time for validating the staged tables, so that results are reproducible.
CHECK_TIME = datetime(2026, 1, 1, tzinfo=UTC)
# Cutoff for the initial fetch in the repair scenario; pages landing at or after it are late.
FIRST_FETCH_TIME = datetime(2025, 10, 3, tzinfo=UTC)

_STAGED_RULES = {
    "staged_reviews": contract.REVIEW_RULES,
    "staged_games": contract.GAME_RULES,
}


def _create_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


def _create_published_store(spark: SparkSession, data_dir: str) -> TableStore:
    processed = _create_store(spark, "processed")
    publish(processed, *read_tables(spark, data_dir, "reviews", "games"))
    return processed


def _read_staged_tables(spark: SparkSession, data_dir: str) -> Processed:
    return Processed(
        *(read_with_inferred_schema(spark, data_dir, name) for name in _STAGED_RULES)
    )


def _check_staged_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, contract.TableRules], DataFrame],
) -> DataFrame:
    return union_all(
        check(table, rules).select(lit(name).alias("table_name"), "*")
        for table, (name, rules) in zip(
            _read_staged_tables(spark, data_dir), _STAGED_RULES.items()
        )
    )


def _create_staged_quality_gate(spark: SparkSession) -> Gate:
    return Gate(
        _create_store(spark, "audit"),
        as_of=CHECK_TIME,
        table_names=tuple(_STAGED_RULES),
    )


def _create_raw_store(spark: SparkSession, data_dir: str) -> RawStore:
    """Create a raw store populated with the review lines and metadata documents."""
    raw = RawStore(spark, new_run_folder(spark, "raw"))
    lines, docs = read_tables(spark, data_dir, "review_lines", "metadata_docs")
    run_concurrently(
        spark, lambda: raw.append_lines(lines), lambda: raw.write_docs(docs)
    )
    return raw


def _clean_and_report(
    raw: RawStore, report: Callable[[Processed], DataFrame], cap: int = SAMPLE_CAP
) -> DataFrame:
    """Run the clean job and report on its output, returning no rows on a contract violation."""
    spark = raw.spark
    processed = _create_store(spark, "processed")
    lines, docs = run_concurrently(spark, raw.review_lines, raw.metadata_docs)
    try:
        run_clean(lines, docs, processed, Gate(_create_store(spark, "audit"), cap))
    except ContractViolation:
        return report(
            Processed(*(empty_table(spark, name) for name in Processed._fields))
        ).limit(0)
    return report(read_processed(processed))


def _summarize_per_game(published: Processed) -> DataFrame:
    review_stats = published.reviews.groupBy("app_id").agg(
        F.count("*").alias("n_reviews"),
        count_if("voted_up").alias("n_recommended"),
        F.sum(review_length()).alias("review_chars"),
        F.max("timestamp_created").alias("last_created"),
    )
    return (
        published.games.select("app_id", "name", "release_date", "total_reviews")
        .join(review_stats, "app_id", "left")
        .fillna(0, subset=["n_reviews", "n_recommended", "review_chars"])
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into the typed, deduplicated review table, quarantining unreadable ones."""
    cleaned = cleaning.clean_reviews(read_table(spark, data_dir, "review_lines"))
    _create_store(spark, "audit").write({"unreadable_lines": cleaned.unreadable})
    return cleaned.table


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw metadata documents into the typed games table, quarantining unreadable ones."""
    cleaned = cleaning.clean_games(read_table(spark, data_dir, "metadata_docs"))
    _create_store(spark, "audit").write({"unreadable_docs": cleaned.unreadable})
    return cleaned.table


def raw_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field of the raw reviews, to detect schema drift and personal data."""
    return audits.field_inventory(read_table(spark, data_dir, "review_lines"))


def replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that deduplication removes per game, and how many of them had changed."""
    return audits.replay_audit(read_table(spark, data_dir, "staged_reviews"))


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged tables against the full data contract, returning one row per rule."""
    return contract.contract_report(
        *_read_staged_tables(spark, data_dir), as_of=CHECK_TIME
    )


def check_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the staged tables have their required columns and no null keys."""
    return _check_staged_tables(spark, data_dir, contract.check_structure)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate review and game IDs in the staged tables."""
    return _check_staged_tables(spark, data_dir, contract.repeated_keys)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values outside each of the contract's bounds."""
    return _check_staged_tables(spark, data_dir, contract.check_ranges)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that neither staged table is empty, and that the review count is within the cap."""
    return contract.check_row_counts(*_read_staged_tables(spark, data_dir))


def check_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the game snapshots whose positive and negative totals exceed their overall total."""
    snapshots = contract.inconsistent_totals(
        read_table(spark, data_dir, "staged_games")
    )
    return snapshots.select("snapshot_id", "app_id", *TOTALS, "excess")


def check_future_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged reviews with timestamps after ``CHECK_TIME``."""
    return contract.check_future(
        read_table(spark, data_dir, "staged_reviews"), CHECK_TIME
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games referenced by staged reviews but missing from the staged games table."""
    return contract.orphan_games(*read_tables(spark, data_dir, *_STAGED_RULES))


def clean_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full clean job on the raw files, and summarize each published game."""
    return _clean_and_report(_create_raw_store(spark, data_dir), _summarize_per_game)


def repair_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch before all pages have landed, fetch again, repair the metadata, clean and publish.

    Returns each published game, flagged as ``repaired`` if the first fetch wrote no metadata for it.
    """
    landed = Landed.read(spark, data_dir)
    raw = RawStore(spark, new_run_folder(spark, "raw"))
    on_time_pages = landed.pages.filter(col("landed_at") < FIRST_FETCH_TIME)
    run_fetch(landed._replace(pages=on_time_pages), raw, FULL_CAP)
    ids_with_metadata = raw.metadata_docs().select(
        app_id_from_file_name().alias("app_id")
    )
    run_fetch(landed, raw, FULL_CAP)
    _create_store(spark, "audit").write(
        {"metadata_repairs": repair_metadata(landed, raw)}
    )

    games = _clean_and_report(raw, _summarize_per_game, FULL_CAP).drop(
        "release_date", "last_created"
    )
    repair_flags = ids_with_metadata.withColumn("repaired", lit(False))
    return games.join(repair_flags, "app_id", "left").fillna({"repaired": True})


def refusal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to promote the staged tables, and return all violations the quality gate found."""
    gate = _create_staged_quality_gate(spark)
    with suppress(ContractViolation):
        promote(
            select_processed_columns(*_read_staged_tables(spark, data_dir)),
            _create_store(spark, "processed"),
            gate,
        )
    return gate.audit.read("contract_findings")


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to replace the published tables with the staged ones, and summarize the result."""
    processed = _create_published_store(spark, data_dir)
    staged = select_processed_columns(*_read_staged_tables(spark, data_dir))
    try:
        promote(staged, processed, _create_staged_quality_gate(spark))
        promoted = True
    except ContractViolation:
        promoted = False
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            lit(promoted).alias("promoted"),
            F.count("*").alias("n_rows"),
            count_distinct("app_id").alias("n_games"),
        )
        for name, table in read_processed(TableStore(spark, processed.root))
        ._asdict()
        .items()
    )


def publish_processed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both tables, republish over that version, and summarize the tables read back."""
    processed = _create_published_store(spark, data_dir)
    publish(processed, *read_tables(spark, data_dir, "reviews", "games"))
    reviews, games = read_processed(processed)
    review_stats = reviews.groupBy("app_id").agg(
        F.count("*").alias("n_reviews"),
        count_if(col("review").isNull()).alias("n_null_text"),
        F.sum(octet_length("review")).alias("review_bytes"),
        F.min("timestamp_created").alias("first_created"),
    )
    return (
        games.select("app_id", "name", "genres", "release_date")
        .join(review_stats, "app_id", "full")
        .fillna(0, subset=["n_reviews", "n_null_text", "review_bytes"])
    )


def merge_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new staged reviews into the published table, and return it with ``is_new``."""
    processed = _create_published_store(spark, data_dir)
    refresh.merge_reviews(read_table(spark, data_dir, "staged_reviews"), processed)
    return processed.read("reviews", with_run=True).select(
        "recommendationid",
        "app_id",
        "language",
        "timestamp_created",
        "voted_up",
        "votes_up",
        "playtime_forever",
        (col("run") == processed.runs[-1]).alias("is_new"),
    )


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new snapshots into the games table, and return it with each row's ``outcome``."""
    games, snapshots = read_tables(spark, data_dir, "games", "staged_games")
    processed = _create_store(spark, "processed")
    processed.write({"games": games})
    refresh.upsert_games(snapshots, processed)
    refreshed = processed.read("games").join(
        processed.read("game_changes"), "app_id", "left"
    )
    return refreshed.fillna({"outcome": "kept"})


def refresh_to_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both tables through the quality gate, and score the findings before and after."""

    def build_version_scorecard(version: str, tables: Processed) -> DataFrame:
        row_counts = (table.agg(F.count("*")).scalar() for table in tables)
        count_columns = (
            count.alias(name)
            for count, name in zip(row_counts, ("review_rows", "game_rows"))
        )
        scorecard = findings.build_scorecard(tables.reviews)
        version_column = lit(version).alias("version")
        return scorecard.select(
            version_column, "finding", *count_columns, *scorecard.columns[1:]
        )

    processed = _create_published_store(spark, data_dir)
    before = read_processed(processed)
    snapshots, staged_reviews = read_tables(
        spark, data_dir, "staged_games", "staged_reviews"
    )
    with suppress(ContractViolation):
        gate = Gate(_create_store(spark, "audit"), as_of=CHECK_TIME)
        refresh.run_refresh(snapshots, staged_reviews, processed, gate)
    after = read_processed(processed)
    return union_all(
        run_concurrently(
            spark,
            lambda: build_version_scorecard("before", before),
            lambda: build_version_scorecard("after", after),
        )
    )


def collect_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: resume the fetch, clean, publish and compute the headline metrics."""
    raw = _create_raw_store(spark, data_dir)
    raw.save_manifest(read_table(spark, data_dir, "fetch_manifest"))
    run_fetch(Landed.read(spark, data_dir), raw)
    return _clean_and_report(raw, lambda tables: studies.report_facts(tables.reviews))
