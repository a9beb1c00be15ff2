"""Tests for the fetch job and its failure recovery. Pages and responses built here are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta
from itertools import count

import pytest

from tests import brute_force
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    create_df,
    make_page,
    plan_metric,
    make_response,
    collect_dicts,
    track_rows_scanned,
    run_sql,
    read_stored_rows,
    table,
    collect_tuples,
    write_tables,
)
from thumbscope.functions.scope import Scope
from thumbscope.jobs.fetch import Landed, repair_metadata, run_fetch
from thumbscope.plans.pages import split_chains_into_batches
from thumbscope.queries import collection, render_equivalent_sql, processing
from thumbscope.schemas import MANIFEST
from thumbscope.sources.raw import RawStore
from thumbscope.sources.store import TableStore

INPUT_TABLES = ("game_catalog", "fetch_manifest", "detail_responses", "review_pages")
EARLIER_TIMESTAMP = "2025-09-01T00:00:00+00:00"


def make_manifest_record(
    app_id: int, status: str, cursor: str | None, reviews_written: int
) -> dict:
    base_fields = dict(
        app_id=app_id, name="As Saved", status=status, last_cursor=cursor
    )
    progress_fields = dict(
        reviews_written=reviews_written,
        started_at=EARLIER_TIMESTAMP,
        updated_at=EARLIER_TIMESTAMP,
    )
    return dict.fromkeys(MANIFEST) | base_fields | progress_fields


@pytest.fixture
def scenario():
    return make_scenario()


def make_scenario():
    names = {n: f"Game {'abcdefghijk'[n] * 6}" for n in range(1, 11)}
    entries = [(4, "Typo"), *names.items(), (4, names[4].upper()), (5, "Last Try")]
    catalog = [
        dict(entry_no=n, app_id=key, name=name) for n, (key, name) in enumerate(entries)
    ]
    manifest = [
        make_manifest_record(1, "done", "x", 7),
        make_manifest_record(2, "in_progress", "saved", 160),
        make_manifest_record(3, "in_progress", None, 3),
        make_manifest_record(4, "skipped", "stale", 9),
        make_manifest_record(99, "in_progress", "*", 1),
    ]
    titles = names | {2: "Would Fail The Guard", 5: "Another Game"}
    responses = [make_response(key, key, title) for key, title in titles.items()]
    totals = {"total_reviews": 5, "odd_field": ["好"]}
    ids = count(1)
    chains = {
        1: [("*", 5, "a")],
        2: [("*", 80, "saved"), ("saved", 1, "end")],
        4: [("*", 80, "a"), ("a", 80, "b"), ("b", 80, "c"), ("c", 80, "d")],
        5: [("*", 5, "a")],
        6: [("*", 80, "a"), ("a", 0, "past the end")],
        7: [("*", 0, None)],
        8: [("*", 80, "not landed")],
        9: [("*", 80, "a"), ("a", 120, "not landed")],
        99: [("*", 5, "a")],
    }
    pages = [
        make_page(
            next(ids), *spec, app_id=app_id, summary=totals if app_id != 8 else None
        )
        for app_id, specs in chains.items()
        for spec in specs
    ]
    return catalog, manifest, responses, pages


def start(spark, scenario, root) -> Landed:
    catalog, manifest, responses, pages = (
        table(spark, *pair) for pair in zip(INPUT_TABLES, scenario)
    )
    RawStore(spark, root).save_manifest(manifest)
    return Landed(catalog, responses, pages)


def read_raw_store(raw: RawStore):
    reviews = {}
    for row in collect_dicts(raw.review_lines().orderBy("line_id")):
        reviews.setdefault(int(row["file_name"].split("_")[0]), []).append(
            json.loads(row["line"])
        )
    documents = [json.loads(body) for _, body in collect_tuples(raw.metadata_docs())]
    manifest = raw.manifest().drop("started_at", "updated_at", "error")
    return manifest, reviews, {document["app_id"]: document for document in documents}


def test_fetch_matches_sequential_reference(spark, scenario, tmp_path):
    landed = start(spark, scenario, tmp_path)
    raw = RawStore(spark, tmp_path)
    assert run_fetch(landed, raw, cap=200) == {
        "done": 6,
        "in_progress": 4,
        "skipped": 1,
    }

    manifest, reviews, documents = read_raw_store(raw)
    expected_manifest, expected_reviews, expected_documents = (
        brute_force.simulate_fetch(*scenario, cap=200)
    )
    assert_same_rows(manifest, expected_manifest)
    assert reviews == {
        app_id: game_reviews
        for app_id, game_reviews in expected_reviews.items()
        if game_reviews
    }
    assert documents == expected_documents
    assert set(documents) == {4, 6, 7, 9}
    unchanged_records = raw.manifest().filter(f"updated_at = '{EARLIER_TIMESTAMP}'")
    assert collect_tuples(unchanged_records, "app_id") == [(1,), (3,), (99,)]


@pytest.mark.parametrize("failing_write", [2, 3, 4])
def test_retry_after_write_failure_loses_no_data(
    spark, scenario, tmp_path, monkeypatch, failing_write
):
    landed = start(spark, scenario, tmp_path)
    original_new_run = TableStore.new_run
    write_counter = count(1)

    def flaky_new_run(store):
        if next(write_counter) == failing_write:
            raise OSError("made-up outage")
        return original_new_run(store)

    monkeypatch.setattr(TableStore, "new_run", flaky_new_run)
    with pytest.raises(OSError):
        run_fetch(landed, RawStore(spark, tmp_path), cap=200)
    run_fetch(landed, RawStore(spark, tmp_path), cap=200)

    manifest, reviews, documents = read_raw_store(RawStore(spark, tmp_path))
    expected_manifest, expected_reviews, expected_documents = (
        brute_force.simulate_fetch(*scenario, cap=200)
    )
    copies = 2 if failing_write == 4 else 1
    assert_same_rows(manifest, expected_manifest)
    assert reviews == {
        app_id: game_reviews * copies
        for app_id, game_reviews in expected_reviews.items()
        if game_reviews
    }
    assert documents == expected_documents


@pytest.mark.parametrize("failing_batch, repeated", [(2, {6}), (3, {8, 9})])
def test_retry_replays_only_the_failed_batch(
    spark, scenario, tmp_path, failing_batch, repeated
):
    landed = start(spark, scenario, tmp_path)
    batch_counter = count(1)

    def fail_once():
        if next(batch_counter) == failing_batch:
            raise OSError("made-up outage")

    options = dict(cap=200, batch_games=2, on_reviews_stored=fail_once)
    with pytest.raises(OSError):
        run_fetch(landed, RawStore(spark, tmp_path), **options)
    first_batch = RawStore(spark, tmp_path).manifest().filter("app_id in (2, 4)")
    assert collect_tuples(first_batch, "status", "reviews_written") == [
        ("done", 161),
        ("done", 200),
    ]
    run_fetch(landed, RawStore(spark, tmp_path), **options)

    manifest, reviews, documents = read_raw_store(RawStore(spark, tmp_path))
    expected_manifest, expected_reviews, expected_documents = (
        brute_force.simulate_fetch(*scenario, cap=200)
    )
    assert_same_rows(manifest, expected_manifest)
    assert reviews == {
        app_id: game_reviews * (2 if app_id in repeated else 1)
        for app_id, game_reviews in expected_reviews.items()
        if game_reviews
    }
    assert documents == expected_documents


def test_batches_contain_whole_games_and_cover_their_page_id_range(spark, either_join):
    steps = [
        (7, 1, 10),
        (7, 2, 95),
        (3, 1, 20),
        (5, 1, 40),
        (5, 2, 30),
        (1, 1, 50),
        (9, 1, 2**40),
    ]
    chains = create_df(spark, steps, "app_id long, step_no int, page_id long")
    batches = [
        (
            {s.app_id for s in batch.collect()},
            {s.page_id for s in chains.filter(range_filter).collect()},
        )
        for batch, range_filter in split_chains_into_batches(chains, 2)
    ]
    assert batches == [
        ({7, 3}, {10, 20, 30, 40, 50, 95}),
        ({5, 1}, {30, 40, 50}),
        ({9}, {2**40}),
    ]
    assert (
        len(split_chains_into_batches(chains, 5))
        == len(split_chains_into_batches(chains.limit(0), 1))
        == 1
    )
    with pytest.raises(ValueError):
        split_chains_into_batches(chains, 0)


def test_interleaved_pages_are_not_rescanned_per_batch(spark, tmp_path):
    app_ids = range(1, 9)
    catalog = [dict(entry_no=n, app_id=n, name="Dusk Keep") for n in app_ids]
    responses = [make_response(n, n, "Dusk Keep") for n in app_ids]
    pages = [make_page(n, "*", 80, "a", app_id=n) for n in app_ids]
    pages += [make_page(100 + n, "a", n, None, app_id=n) for n in app_ids]
    tables = dict(game_catalog=catalog, detail_responses=responses, review_pages=pages)
    landed = Landed.read(spark, write_tables(tmp_path / "landed", **tables))
    raw = RawStore(spark, tmp_path / "raw")
    with plan_metric(
        spark, "Scan", "number of output rows", "page_id:bigint,body:"
    ) as rows_scanned:
        run_fetch(landed, raw, batch_games=1)
    assert sum(rows_scanned) == 2 * len(pages)

    manifest, reviews, _ = read_raw_store(raw)
    expected_manifest, expected_reviews, _ = brute_force.simulate_fetch(
        catalog, [], responses, pages, cap=500
    )
    assert_same_rows(manifest, expected_manifest)
    assert reviews == expected_reviews


def test_only_reviews_in_scope_count_towards_the_cap(spark, tmp_path):
    def make_reviews(n: int) -> list:
        in_scope = [{"n": n, "voted_up": False}] * (n % 2 * 2)
        return [
            {"voted_up": True},
            {"voted_up": "false"},
            {"voted_up": 0},
            None,
            5,
        ] * 16 + in_scope

    pages = [make_page(n, str(n or "*"), make_reviews(n), str(n + 1)) for n in range(6)]
    tables = [(0, 1, "Dusk Keep")], [], [make_response(1, 1, "Dusk Kelps")], pages
    landed = start(spark, tables, tmp_path)
    raw = RawStore(spark, tmp_path)
    run_fetch(landed, raw, cap=3, scope=Scope(voted_up=False), threshold=0.8)
    manifest, reviews, _ = read_raw_store(raw)
    assert collect_tuples(manifest, "status", "last_cursor", "reviews_written") == [
        ("done", "4", 3)
    ]
    assert [review["n"] for review in reviews[1]] == [1, 1, 3]


def test_repair_backfills_missing_documents_once_and_reports_unrepaired_games(
    spark, scenario, tmp_path
):
    landed = start(spark, scenario, tmp_path)
    raw = RawStore(spark, tmp_path)
    raw.write_docs(
        table(spark, "metadata_docs", [("4_metadata.json", '{"app_id": 4}')])
    )
    lines = [(n, f"{n}_reviews.jsonl", "{}") for n in (4, 6, 8)]
    raw.append_lines(table(spark, "review_lines", lines))
    assert collect_tuples(
        repair_metadata(landed, raw), "app_id", "has_reviews", "repaired"
    ) == [
        (1, False, True),
        (6, True, True),
        (7, False, True),
        (8, True, False),
        (9, False, True),
    ]
    files = sorted(tmp_path.rglob("*"))
    assert collect_tuples(repair_metadata(landed, raw), "app_id") == [(8,)]
    assert sorted(tmp_path.rglob("*")) == files
    assert read_raw_store(raw)[2][4] == {"app_id": 4}


def test_repair_finds_reviewed_games_without_scanning_review_lines(
    spark, scenario, tmp_path
):
    landed = start(spark, scenario, tmp_path)
    raw = RawStore(spark, tmp_path)
    lines = [(n, f"{6 + n % 2 * 2}_reviews.jsonl", "{}") for n in range(100)]
    raw.append_lines(table(spark, "review_lines", lines))
    (tmp_path / "reviews").mkdir()
    (tmp_path / "reviews" / "50_reviews.jsonl").write_text("{}")
    (tmp_path / "reviews" / "51_reviews.jsonl").write_text("")
    with track_rows_scanned(spark, "/review_files/") as scans:
        outcomes = repair_metadata(landed, raw).filter("has_reviews")
    assert collect_tuples(outcomes, "app_id", "repaired") == [
        (6, True),
        (8, False),
        (50, False),
    ]
    assert (
        sum(scans) == len(list(tmp_path.glob("review_files/*/*/part-*"))) < len(lines)
    )


def test_game_with_late_first_page_is_published_after_repair(spark, tmp_path):
    names = {1: "Dusk Keep", 2: "Moss Hunter"}
    totals = {"total_reviews": 9}
    folder = write_tables(
        tmp_path,
        game_catalog=[
            dict(entry_no=n, app_id=n, name=name) for n, name in names.items()
        ],
        detail_responses=[make_response(n, n, name) for n, name in names.items()],
        review_pages=[
            make_page(1, reviews=2, summary=totals),
            make_page(
                2,
                reviews=3,
                app_id=2,
                summary=totals,
                landed_at=LANDED_AT + timedelta(days=2),
            ),
        ],
    )
    published = processing.repair_and_publish(spark, folder)
    assert collect_tuples(published, "app_id", "n_reviews", "repaired") == [
        (1, 2, False),
        (2, 3, True),
    ]


def test_fetch_scoped_on_stored_tables(spark, data_dir):
    catalog, _, responses, pages = (
        read_stored_rows(data_dir, name) for name in INPUT_TABLES
    )
    scope = dict(language="english", steam_purchase=True, voted_up=False)
    manifest, reviews_by_game, _ = brute_force.simulate_fetch(
        catalog, [], responses, pages, 10_000, 0.8, **scope
    )
    for game in manifest:
        reviews = reviews_by_game.get(game["app_id"], [])
        del game["guard_ratio"], game["actual_name"]
        game["n_distinct"] = len(
            {review.get("recommendationid") for review in reviews} - {None}
        )
        game["review_chars"] = sum(
            len(review.get("review") or "") for review in reviews
        )
    assert_same_rows(collection.fetch_scoped(spark, data_dir), manifest)


def test_fetch_run_on_stored_tables(spark, data_dir):
    manifest, _, _ = brute_force.simulate_fetch(
        *(read_stored_rows(data_dir, name) for name in INPUT_TABLES), cap=500
    )
    assert_same_rows(collection.fetch_run(spark, data_dir), manifest)


def test_fetch_restart_on_stored_tables(spark, data_dir):
    _, reviews_by_game, _ = brute_force.simulate_fetch(
        *(read_stored_rows(data_dir, name) for name in INPUT_TABLES), cap=10_000
    )
    columns = (
        "recommendationid",
        "language",
        "review",
        "voted_up",
        "timestamp_created",
    )
    deduplicated = {
        (app_id, review.get(columns[0])): {"app_id": app_id}
        | {c: review.get(c) for c in columns}
        for app_id, reviews in reviews_by_game.items()
        for review in reversed(reviews)
    }
    assert_same_rows(
        collection.fetch_restart(spark, data_dir), list(deduplicated.values())
    )


def test_progress_counts_no_writes_for_skipped_game_and_stops_on_cursor_cycle(
    spark, tmp_path
):
    chains = {1: [("*", 5, "a")], 2: [("*", 80, "a"), ("*", 80, "a"), ("a", 80, "*")]}
    ids = count()
    folder = write_tables(
        tmp_path,
        game_catalog=[dict(entry_no=n, app_id=n, name="Dusk Keep") for n in (1, 2, 3)],
        detail_responses=[
            make_response(n, n, "Other" if n == 1 else "Dusk Keep") for n in (1, 2, 3)
        ],
        review_pages=[
            make_page(next(ids), *p, app_id=n)
            for n, pages in chains.items()
            for p in pages
        ],
    )
    columns = ("app_id", "status", "last_cursor", "reviews_written", "reviews_landed")
    assert collect_tuples(collection.ingest_progress(spark, folder), *columns) == [
        (1, "skipped", None, 0, 5),
        (2, "done", "*", 160, 240),
        (3, "in_progress", "*", 0, 0),
    ]


def test_ingest_progress_on_stored_tables(spark, data_dir):
    catalog, _, responses, pages = (
        read_stored_rows(data_dir, name) for name in INPUT_TABLES
    )
    manifest, _, _ = brute_force.simulate_fetch(
        catalog, [], responses, pages, cap=10**9
    )
    assert_same_rows(
        collection.ingest_progress(spark, data_dir).select(*manifest[0]), manifest
    )


def test_assemble_metadata_on_stored_tables(spark, data_dir):
    catalog, _, responses, pages = (
        read_stored_rows(data_dir, name) for name in INPUT_TABLES
    )
    _, _, documents = brute_force.simulate_fetch(catalog, [], responses, pages, cap=500)
    summary_fields = (
        "total_positive",
        "total_negative",
        "total_reviews",
        "review_score_desc",
    )
    expected = [
        {"app_id": app_id}
        | {name: document["appdetails"].get(name) for name in ("name", "is_free")}
        | {name: document["query_summary"].get(name) for name in summary_fields}
        for app_id, document in documents.items()
    ]
    assert_same_rows(collection.assemble_metadata(spark, data_dir), expected)


def test_collect_to_report_on_stored_tables(spark, data_dir, tmp_path):
    _, reviews_by_game, documents = brute_force.simulate_fetch(
        *(read_stored_rows(data_dir, name) for name in INPUT_TABLES), cap=500
    )
    lines = read_stored_rows(data_dir, "review_lines")
    ids = count(max(line["line_id"] for line in lines) + 1)
    for app_id, reviews in reviews_by_game.items():
        lines += [
            (next(ids), f"{app_id}_reviews.jsonl", json.dumps(review))
            for review in reviews
        ]
    docs = {
        doc["file_name"]: doc["body"]
        for doc in read_stored_rows(data_dir, "metadata_docs")
    }
    docs |= {
        f"{app_id}_metadata.json": json.dumps(doc) for app_id, doc in documents.items()
    }
    raw_dir = write_tables(
        tmp_path / "raw", review_lines=lines, metadata_docs=list(docs.items())
    )

    assert run_sql(raw_dir, render_equivalent_sql("clean_and_promote"))
    clean_dir = write_tables(
        tmp_path / "clean",
        reviews=run_sql(raw_dir, render_equivalent_sql("clean_reviews")),
    )
    expected = run_sql(clean_dir, render_equivalent_sql("report_facts"))
    assert_same_rows(processing.collect_to_report(spark, data_dir), expected)
