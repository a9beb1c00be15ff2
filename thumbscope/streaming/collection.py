"""Streaming version of the fetch job, which keeps each game's pagination cursor as state.

The batch fetch scans the whole page log on every run. Here each page is summarized once, on
arrival, and passed to its game's :class:`PaginationState`, which consumes it immediately or buffers
it until the preceding pages arrive. Page bodies are never stored in state or shuffled to it.
Consumed pages are re-read from their source files, which must be retained until then.

Each micro-batch writes new games' metadata documents, then the reviews, and then the manifest
records. An interruption replays at most that one batch, and a replay writes the same records again.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from thumbscope.functions.scope import Scope
from thumbscope.jobs.fetch import Landed, append_selected_reviews, now_iso
from thumbscope.operators.joins import (
    broadcast_if_small,
    prefiltered_join,
    prefilter_by_keys,
)
from thumbscope.operators.selection import last_per_key
from thumbscope.plans import identity, progress
from thumbscope.plans.identity import MATCH_THRESHOLD
from thumbscope.plans.pages import (
    get_first_page_per_cursor,
    last_page_reason,
    summarize_pages,
)
from thumbscope.runtime import materialize, distribute_package
from thumbscope.schemas import TABLES, to_ddl
from thumbscope.sources.raw import RawStore
from thumbscope.sources.store import Tables, TableStore
from thumbscope.streaming.sinks import StreamJob

log = logging.getLogger(__name__)

_PAGE_SUMMARY_SCHEMA = {
    "landed_micros": "bigint",
    "page_id": "bigint",
    "landed_file": "string",
    "request_cursor": "string",
    "next_cursor": "string",
    "n_reviews": "int",
    "n_in_scope": "int",
    "is_last": "boolean",
}
_STEP_SCHEMA = {
    "step_no": "bigint",
    "page_id": "bigint",
    "landed_file": "string",
    "n_taken": "int",
    "n_so_far": "bigint",
    "last_cursor": "string",
    "is_done": "boolean",
}
_STATE_SCHEMA = {
    "cursor": "string",
    "n_so_far": "bigint",
    "is_done": "boolean",
    "requested": "array<string>",
    "waiting": f"array<struct<{to_ddl(_PAGE_SUMMARY_SCHEMA)}>>",
}


class PageSummary(NamedTuple):
    """Metadata of a readable page, without its body. Summaries sort in arrival order."""

    landed_micros: int
    page_id: int
    landed_file: str
    request_cursor: str
    next_cursor: str | None
    n_reviews: int
    n_in_scope: int
    is_last: bool


@dataclass
class PaginationState:
    """One game's pagination state. Visited cursors and buffered pages are cleared when done."""

    cursor: str | None
    n_so_far: int = 0
    is_done: bool = False
    requested: set[str] = field(default_factory=set)
    waiting: dict[str, PageSummary] = field(default_factory=dict)

    @classmethod
    def restore(cls, state_row: tuple) -> PaginationState:
        """Deserialize a state row returned by :meth:`saved`."""
        *scalar_fields, requested, buffered = state_row
        pages = (PageSummary(*page) for page in buffered)
        return cls(
            *scalar_fields,
            set(requested),
            {page.request_cursor: page for page in pages},
        )

    def saved(self) -> tuple:
        """Serialize the state as a row for the state store."""
        pages = [tuple(page) for page in self.waiting.values()]
        return self.cursor, self.n_so_far, self.is_done, list(self.requested), pages

    def receive(self, page: PageSummary) -> None:
        """Buffer a page if it is the earliest response for a cursor that may still be requested."""
        if not self.is_done and page.request_cursor not in self.requested:
            existing_page = self.waiting.get(page.request_cursor, page)
            self.waiting[page.request_cursor] = min(page, existing_page)

    def advance(self, cap: int | None = None) -> Iterator[tuple]:
        """Yield a step per consumed page until the next is missing or a stop condition is met."""
        while page := self.waiting.pop(self.cursor, None):
            self.requested.add(page.request_cursor)
            step_no = len(self.requested)
            n_taken = (
                page.n_in_scope
                if cap is None
                else min(page.n_in_scope, cap - self.n_so_far)
            )
            self.n_so_far += n_taken
            if page.n_reviews or step_no == 1:
                self.cursor = page.next_cursor
            if (
                page.is_last
                or page.next_cursor in self.requested
                or self.n_so_far == cap
            ):
                self.is_done, self.requested, self.waiting = True, set(), {}
            page_fields = step_no, page.page_id, page.landed_file, n_taken
            yield *page_fields, self.n_so_far, self.cursor, self.is_done


def _update_pagination_state(
    key: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState, cap: int | None
) -> Iterator[pd.DataFrame]:
    """Update one game's state. Rows are JSON-encoded to avoid pandas' per-column cost per group."""
    pagination = PaginationState.restore(state.get) if state.exists else None
    for chunk in chunks:
        for page in map(json.loads, chunk["page"]):
            start_cursor = page.pop("start_cursor")
            pagination = pagination or PaginationState(start_cursor)
            pagination.receive(PageSummary(**page))
    steps = [
        json.dumps(dict(zip(_STEP_SCHEMA, step), app_id=int(key[0])))
        for step in pagination.advance(cap)
    ]
    state.update(pagination.saved())
    if steps:
        yield pd.DataFrame({"step": steps})


def follow_cursors(
    pages: DataFrame,
    start_cursors: DataFrame,
    cap: int | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Paginate a file stream from each game's ``start_cursor`` in the static ``start_cursors``.

    Emit one row per page, in the micro-batch that consumes it. Each row contains the page's
    ``landed_file`` and ``n_taken``, and the game's ``n_so_far``, ``last_cursor`` and ``is_done``.
    """
    if cap is not None and cap < 1:
        raise ValueError("the cap must be at least 1")
    distribute_package(pages.sparkSession)
    pages_with_path = pages.withColumn("landed_file", col("_metadata.file_path"))
    derived_cols = {
        "landed_micros": unix_micros("landed_at"),
        "n_in_scope": col("n_in_scope" if scope.settings else "n_reviews"),
        "is_last": last_page_reason().isNotNull(),
    }
    page_json = to_json(
        struct("start_cursor", *_PAGE_SUMMARY_SCHEMA), {"ignoreNullFields": "false"}
    )
    return (
        summarize_pages(
            prefilter_by_keys(pages_with_path, start_cursors, "app_id"), scope
        )
        .where("is_readable")
        .withColumns(derived_cols)
        .select("app_id", *_PAGE_SUMMARY_SCHEMA)
        .join(
            broadcast_if_small(start_cursors.select("app_id", "start_cursor")), "app_id"
        )
        .select("app_id", page_json.alias("page"))
        .groupBy("app_id")
        .applyInPandasWithState(
            partial(_update_pagination_state, cap=cap),
            "step string",
            to_ddl(_STATE_SCHEMA),
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            inline(array(from_json("step", f"app_id bigint, {to_ddl(_STEP_SCHEMA)}")))
        )
    )


def _initialize_fetch_plan(
    landed: Landed, raw: RawStore, plan_store: TableStore, threshold: float
) -> None:
    """Verify the catalog once, and persist the games to fetch and their start cursors.

    The manifest changes with every batch, so a replayed batch cannot rely on it.
    """
    if not plan_store.has_run(1):
        manifest = raw.manifest()
        unverified = progress.plan_next_fetch(landed.catalog, manifest).where(
            "needs_guard"
        )
        verdicts = identity.verify_catalog_ids(
            materialize(unverified), landed.responses, threshold
        )
        records = progress.build_initial_manifest_records(
            identity.deduplicate_verdicts(verdicts), now_iso()
        )
        updated_manifest = materialize(
            progress.upsert_manifest_records(manifest, records)
        )
        games = updated_manifest.join(
            progress.get_start_cursors(updated_manifest, landed.catalog), "app_id"
        )
        listings = identity.get_verified_listings(
            identity.verified_games(verdicts), landed.responses
        )
        plan_store.write(
            {"manifest": updated_manifest, "games": games, "listings": listings}
        )
    if not plan_store.has_run(2):
        with plan_store.new_run():
            raw.save_manifest(plan_store.read("manifest"))


def _build_manifest_records(steps: DataFrame, games: DataFrame) -> DataFrame:
    """Build a manifest record for each game that advanced, independent of earlier batches."""
    latest_steps = last_per_key(
        steps.drop("page_id", "landed_file"), ["app_id"], ["step_no"]
    )
    return prefiltered_join(games, latest_steps, "app_id").withColumns(
        {
            "status": when(col("is_done"), progress.DONE).otherwise(
                progress.IN_PROGRESS
            ),
            "reviews_written": col("reviews_written") + col("n_so_far"),
            "updated_at": lit(now_iso()),
        }
    )


def collect_pages(
    landed: Landed,
    raw: RawStore,
    plan_folder: str,
    cap: int | None = None,
    *,
    scope: Scope = Scope(),
    threshold: float = MATCH_THRESHOLD,
    on_reviews_stored: Callable[[], None] | None = None,
) -> StreamJob:
    """Ingest the file stream ``landed.pages`` using the same rules as the batch fetch job.

    Without a ``cap``, each game's full history is collected. The games to fetch are selected on the
    first start and saved in ``plan_folder``; games added to the catalog later need a new stream.
    The job's ``appended`` table holds the number of reviews appended per game and batch.
    """
    plan_store = TableStore(raw.spark, plan_folder)
    _initialize_fetch_plan(landed, raw, plan_store, threshold)
    games = plan_store.read("games")
    listings = plan_store.read("listings")

    def write_to_raw_store(steps: DataFrame, files: list[str]) -> None:
        pages = raw.spark.read.schema(to_ddl(TABLES["review_pages"])).parquet(*files)
        first_page_ids = steps.where("step_no = 1").select("page_id")
        if not first_page_ids.isEmpty():
            first_pages = materialize(
                get_first_page_per_cursor(
                    prefiltered_join(pages, first_page_ids, "page_id")
                )
            )
            raw.write_docs(
                progress.build_metadata_documents(
                    prefilter_by_keys(listings, first_pages, "app_id"), first_pages
                )
            )
        log.info(
            "appended %d reviews", append_selected_reviews(steps, pages, raw, scope)
        )
        if on_reviews_stored is not None:
            on_reviews_stored()
        raw.update_manifest(_build_manifest_records(steps, games.drop("last_cursor")))

    def process_batch(batch: DataFrame) -> Tables:
        steps = materialize(batch)
        if files := [
            unquote(file)
            for (file,) in steps.select("landed_file").distinct().collect()
        ]:
            write_to_raw_store(steps, files)
        return {
            "appended": steps.groupBy("app_id").agg(
                F.sum("n_taken").alias("n_appended")
            )
        }

    step_stream = follow_cursors(landed.pages, games, cap, scope)
    return StreamJob(step_stream, process_batch, folds={"appended": read_appended})


def read_appended(store: TableStore) -> DataFrame:
    """Read each game's total ``n_appended`` from the output store of :func:`collect_pages`."""
    return (
        store.read("appended")
        .groupBy("app_id")
        .agg(F.sum("n_appended").alias("n_appended"))
    )
