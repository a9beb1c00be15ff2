"""Parse landed review pages and reconstruct each game's cursor pagination chain.

The API returns pages of reviews, newest first, and each page includes the cursor of the next.
The landing log also contains failed attempts, retries, cursor cycles and pages past the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    from_json,
    greatest,
    lead,
    least,
    lit,
    posexplode_outer,
    to_json,
    transform,
    when,
    zeroifnull,
)

from thumbscope.functions.json_fields import (
    OBJECT,
    STRICT_JSON_OPTIONS,
    TEXT,
    BIGINT,
    Field,
    FieldType,
    object_text,
    quote_fractions,
    build_schema,
    strip,
    cast_fields,
    unquote_fractions,
    with_json_fields,
)
from thumbscope.functions.scope import Scope
from thumbscope.operators.chains import follow_chains
from thumbscope.operators.joins import prefiltered_join, lookup
from thumbscope.operators.ordering import number_rows, running_totals
from thumbscope.operators.selection import first_per_key, top_per_group
from thumbscope.operators.summaries import union_all
from thumbscope.plans.cleaning import GAME_FIELDS, REVIEW_FIELDS
from thumbscope.runtime import materialize, scratch_folder

# API pagination settings, and the maximum reviews per game per run in each mode.
FIRST_CURSOR = "*"
PAGE_SIZE = 80
SAMPLE_CAP = 500
FULL_CAP = 10_000

_STEPS_PER_BLOCK = 4096
# Copying pages takes four passes over them: a scan, a shuffle, a write and a second scan.
_SCANS_PER_COPY = 4

TOTALS = ("total_positive", "total_negative", "total_reviews")

# Review timestamps stay in Unix seconds until cleaning.
RAW_REVIEW_FIELDS = REVIEW_FIELDS | {
    "timestamp_created": Field("timestamp_created", BIGINT)
}


def _parse_pages(
    pages: DataFrame, review_schema: str, **extra_fields: Field
) -> DataFrame:
    """Replace ``body`` with ``is_readable``, ``next_cursor``, ``_reviews`` and any ``extra_fields``."""
    fields = {
        "next_cursor": Field("cursor", TEXT),
        "_reviews": Field("reviews", FieldType(f"array<{review_schema}>")),
        **extra_fields,
    }
    # A single non-object element fails the whole array, so fall back to parsing each element.
    elements = from_json(
        strip(col("body")), "reviews array<string>", STRICT_JSON_OPTIONS
    )["reviews"]
    parsed_elements = transform(
        elements, lambda text: from_json(text, review_schema, STRICT_JSON_OPTIONS)
    )
    reviews = coalesce("_reviews", when(col("is_readable"), parsed_elements))
    return (
        with_json_fields(pages, "body", fields)
        .withColumn("_reviews", reviews)
        .drop("body")
    )


def _in_scope(scope: Scope, review: Column) -> Column:
    """Check a parsed review against ``scope``. Missing, null or wrongly typed fields do not match."""
    return scope.condition(lambda name: REVIEW_FIELDS[name].kind.convert(review[name]))


def _scope_schema(scope: Scope) -> str:
    return build_schema(REVIEW_FIELDS[name] for name in scope.settings)


def summarize_pages(
    pages: DataFrame, scope: Scope = Scope(), **extra_fields: Field
) -> DataFrame:
    """Replace ``body`` with the pagination metadata ``n_reviews`` and ``next_cursor``.

    ``is_readable`` is false for a failed attempt, whose body is missing, truncated or not JSON.
    If ``scope`` has any filters, ``n_in_scope`` is also added.
    """
    review_arrays = {"n_reviews": col("_reviews")}
    if scope.settings:
        review_arrays["n_in_scope"] = F.filter(
            "_reviews", lambda review: _in_scope(scope, review)
        )
    counts = {
        name: zeroifnull(array_size(reviews)) for name, reviews in review_arrays.items()
    }
    return (
        _parse_pages(pages, _scope_schema(scope), **extra_fields)
        .withColumns(counts)
        .drop("_reviews")
    )


def get_first_page_per_cursor(pages: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Summarize the earliest readable page for each game and cursor, across all runs.

    The page for the first cursor also includes its ``query_summary`` as JSON.
    """
    page_summaries = summarize_pages(
        pages.select("app_id", "request_cursor", "page_id", "body"),
        scope,
        query_summary=Field("query_summary", OBJECT),
    )
    query_summary = when(col("request_cursor") == FIRST_CURSOR, col("query_summary"))
    readable_pages = (
        page_summaries.filter("is_readable")
        .drop("is_readable")
        .withColumn("query_summary", query_summary)
    )
    return first_per_key(readable_pages, ["app_id", "request_cursor"], ["page_id"])


def last_page_reason(page_size: int = PAGE_SIZE) -> Column:
    """Return why a summarized page is the last (``empty``, ``short`` or ``no_cursor``), else null."""
    return (
        when(col("n_reviews") == 0, "empty")
        .when(col("n_reviews") < page_size, "short")
        .when(coalesce("next_cursor", lit("")) == "", "no_cursor")
    )


def with_review_lines(
    pages: DataFrame, scope: Scope = Scope(), at_most: str | None = None
) -> DataFrame:
    """Replace ``body`` with ``lines``, an array with one JSON line per review in ``scope``.

    Field order and the exact digits of numbers are preserved. ``at_most`` names a column holding
    the maximum length of each array.
    """

    def to_json_line(element: Column) -> Column:
        line = coalesce(
            object_text(element), to_json(element.cast("variant")), lit("null")
        )
        return unquote_fractions(line)

    def matches_scope(element: Column) -> Column:
        return _in_scope(
            scope, from_json(element, _scope_schema(scope), STRICT_JSON_OPTIONS)
        )

    quoted = pages.withColumn("body", quote_fractions(col("body")))
    parsed = with_json_fields(
        quoted, "body", {"lines": Field("reviews", FieldType("array<string>"))}
    )
    filtered = F.filter("lines", matches_scope) if scope.settings else col("lines")
    truncated = filtered if at_most is None else F.slice(filtered, 1, col(at_most))
    return parsed.withColumn("lines", transform(truncated, to_json_line)).drop("body")


def explode_page_reviews(pages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Explode readable pages into one row per review, with a 1-based ``review_no`` and ``fields``.

    An empty page yields one row with ``review_no`` 0, to preserve a first page's store-wide
    totals. Totals on later pages are unreliable and are set to null.
    """
    review_fields = {name: RAW_REVIEW_FIELDS[name] for name in fields}
    total_fields = {name: GAME_FIELDS[name] for name in TOTALS}
    return (
        _parse_pages(pages, build_schema(review_fields.values()), **total_fields)
        .filter("is_readable")
        .select(
            "page_id",
            "app_id",
            "next_cursor",
            *(when(col("page_no") == 0, col(name)).alias(name) for name in TOTALS),
            posexplode_outer("_reviews").alias("review_no", "_review"),
        )
        .withColumn("review_no", zeroifnull(col("review_no") + 1))
        .withColumns(cast_fields("_review", review_fields))
        .drop("_review")
    )


def _max_pages_for_cap(cap: int, page_size: int) -> int:
    """Return the page limit for ``cap``; exact because pagination continues only after full pages."""
    if cap < 1:
        raise ValueError("the cap must be at least 1")
    return math.ceil(cap / page_size)


def _with_cap_columns(
    chains: DataFrame, count_col: str, running_total: Column, cap: int
) -> DataFrame:
    """Add ``n_taken``, the number of reviews per page that fit within the cap, and ``at_cap``."""
    n_taken = least(
        col(count_col), greatest(cap - running_total + col(count_col), lit(0))
    )
    return chains.withColumns(
        {"n_taken": n_taken.cast("int"), "at_cap": running_total >= cap}
    )


def truncate_runs(
    pages: DataFrame, cap: int = SAMPLE_CAP, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Truncate each game's run at its first stop condition, adding ``n_taken`` and ``stop_reason``.

    A run stops at the ``cap``, at a last page, or before a request whose cursor is ``repeated``.
    Only its first few pages can affect the result, so window partitions are limited to those.
    """
    run_keys = ["app_id", "run_id"]
    candidate_pages = top_per_group(
        summarize_pages(pages).filter("is_readable"),
        run_keys,
        ["page_no", "page_id"],
        _max_pages_for_cap(cap, page_size) + 1,
        row_id="page_id",
    )
    run_window = Window.partitionBy(*run_keys).orderBy("rank")
    seen_cursors = collect_list("request_cursor").over(run_window)
    stop_reason = coalesce(
        when(col("at_cap"), "cap"),
        last_page_reason(page_size),
        when(
            array_contains(seen_cursors, lead("request_cursor").over(run_window)),
            "repeated",
        ),
    )
    earlier_stops = count("stop_reason").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_cap_columns(
            candidate_pages, "n_reviews", F.sum("n_reviews").over(run_window), cap
        )
        .withColumn("stop_reason", stop_reason)
        .withColumn("earlier_stops", earlier_stops)
        .filter("earlier_stops = 0")
        .select("page_id", *run_keys, "n_taken", "stop_reason")
    )


def follow_cursor_chains(
    cursor_pages: DataFrame,
    start_cursors: DataFrame | None = None,
    max_pages: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Follow each game's cursor chain, returning one row per visited page, numbered by ``step_no``.

    ``cursor_pages`` is the output of :func:`get_first_page_per_cursor`. The last page has an
    ``end_reason``: a :func:`last_page_reason` value, ``loop``, or ``missing`` if the next page has
    not landed. If ``start_cursors`` is given, only its games are traversed, each from its
    ``start_cursor``; both DataFrames should then be materialized.
    """
    if start_cursors is None:
        cursor_pages = cursor_pages.withColumn("start_cursor", lit(FIRST_CURSOR))
    else:
        cursor_pages = lookup(
            cursor_pages, start_cursors.select("app_id", "start_cursor"), "app_id"
        )
    count_cols = [
        name for name in ("n_reviews", "n_in_scope") if name in cursor_pages.columns
    ]
    links = cursor_pages.select(
        "app_id",
        *count_cols,
        "next_cursor",
        col("page_id").alias("link_id"),
        col("request_cursor").alias("source"),
        when(last_page_reason(page_size).isNull(), col("next_cursor")).alias("target"),
        (col("request_cursor") == col("start_cursor")).alias("is_start"),
    )
    # Look ahead one extra page to determine whether the last requested page has a successor.
    chains = materialize(follow_chains(links, "app_id", max_pages and max_pages + 1))
    successors = chains.selectExpr("app_id", "source as target", "step_no as next_step")
    end_reason = coalesce(
        last_page_reason(page_size),
        when(col("next_step").isNull(), "missing"),
        when(col("next_step") <= col("step_no"), "loop"),
    )
    steps = chains.join(successors, ["app_id", "target"], "left").select(
        "app_id",
        col("step_no").cast("int"),
        col("link_id").alias("page_id"),
        *count_cols,
        "next_cursor",
        end_reason.alias("end_reason"),
    )
    return steps if max_pages is None else steps.filter(col("step_no") <= max_pages)


def follow_cursor_chains_to_cap(
    cursor_pages: DataFrame,
    start_cursors: DataFrame,
    cap: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Run :func:`follow_cursor_chains` up to ``cap`` reviews, adding ``n_taken`` and ``at_cap``.

    If the pages were summarized with a scope, only in-scope reviews count towards the cap. Chain
    length is then unbounded, so running totals are computed in blocks.
    """
    max_pages = _max_pages_for_cap(cap, page_size)
    if "n_in_scope" in cursor_pages.columns:
        block = floor(col("step_no") / _STEPS_PER_BLOCK)
        chains = follow_cursor_chains(cursor_pages, start_cursors, None, page_size)
        chain_blocks = materialize(chains.withColumn("block", block))
        with_totals = running_totals(
            chain_blocks, ["app_id"], "block", "step_no", ["n_in_scope"]
        )
        capped = _with_cap_columns(
            with_totals, "n_in_scope", expr("n_in_scope_before + n_in_scope"), cap
        )
    else:
        chains = follow_cursor_chains(cursor_pages, start_cursors, max_pages, page_size)
        running_total = F.sum("n_reviews").over(
            Window.partitionBy("app_id").orderBy("step_no")
        )
        capped = _with_cap_columns(chains, "n_reviews", running_total, cap)
    return capped.filter("n_taken > 0 or not at_cap").select(
        *chains.columns, "n_taken", "at_cap"
    )


def split_chains_into_batches(
    chains: DataFrame, games_per_batch: int
) -> list[tuple[DataFrame, Column]]:
    """Split materialized cursor chains into batches of whole games, ordered by their first page.

    Each batch is paired with a ``page_id`` predicate that covers all its pages, so reading their
    bodies skips the rest of the log. Collects one row per batch to the driver.
    """
    if games_per_batch < 1:
        raise ValueError("a batch must hold at least 1 game")
    first_steps = chains.filter("step_no = 1").select("app_id", "page_id")
    if first_steps.count() <= games_per_batch:
        return [(chains, lit(True))]
    numbered = number_rows(first_steps, ["page_id"], "game_no")
    game_batches = numbered.selectExpr(
        "app_id", f"(game_no - 1) div {games_per_batch} as batch_no"
    )
    steps = materialize(lookup(chains, materialize(game_batches), "app_id"))
    page_ranges = (
        steps.groupBy("batch_no").agg(F.min("page_id"), F.max("page_id")).collect()
    )
    return [
        (
            steps.filter(col("batch_no") == batch_no),
            col("page_id").between(min_id, max_id),
        )
        for batch_no, min_id, max_id in sorted(page_ranges)
    ]


@contextmanager
def batches_with_pages(
    batches: list[tuple[DataFrame, Column]], pages: DataFrame
) -> Iterator[list[tuple[DataFrame, DataFrame]]]:
    """Yield the steps of each :func:`split_chains_into_batches` batch, paired with their page bodies.

    If games' pages are scattered across the log, every batch would scan most of it. The required
    pages are then staged once, partitioned by batch, in a temporary directory removed on exit.
    """
    filtered_batches = [
        (steps, pages.filter(is_in_range)) for steps, is_in_range in batches
    ]
    scanned_ids = union_all(
        [batch_pages.select("page_id") for _, batch_pages in filtered_batches]
    )
    if (
        len(batches) <= _SCANS_PER_COPY
        or scanned_ids.count() <= _SCANS_PER_COPY * pages.count()
    ):
        yield filtered_batches
        return
    spark = pages.sparkSession
    batch_page_ids = [
        steps.selectExpr("page_id", f"{n} as batch")
        for n, (steps, _) in enumerate(batches)
    ]
    required_pages = with_bodies(materialize(union_all(batch_page_ids)), pages)
    with scratch_folder(spark, "pages") as staging_dir:
        required_pages.hint("rebalance", "batch").write.parquet(
            staging_dir.path, "append", partitionBy="batch"
        )
        staged_pages = spark.read.schema(required_pages.schema).parquet(
            staging_dir.path
        )
        yield [
            (steps, staged_pages.filter(col("batch") == n))
            for n, (steps, _) in enumerate(batches)
        ]


def with_bodies(steps: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each page's ``body`` to the materialized ``steps`` on ``page_id``."""
    return prefiltered_join(pages.select("page_id", "body"), steps, "page_id")
