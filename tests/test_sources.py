"""Test table stores, raw files and the catalog. Truncated lines and failures are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    make_page,
    collect_dicts,
    table,
    collect_tuples,
)
from thumbscope.jobs.fetch import append_pages
from thumbscope.runtime import materialize, settings
from thumbscope.sources.catalog import read_catalog, write_catalog
from thumbscope.sources.raw import RawStore, with_line_numbers
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import publish, read_processed


def collect_numbered_lines(raw_store: RawStore) -> list[tuple]:
    lines_df = with_line_numbers(materialize(raw_store.review_lines()))
    return collect_tuples(lines_df, "file_name", "line_no", "line")


def test_published_tables_preserve_types_text_and_arrays(spark, tmp_path):
    texts = ["好玩\r\n👍", "", None]
    reviews_df = table(
        spark, "reviews", [dict(app_id=n, review=text) for n, text in enumerate(texts)]
    )
    games_df = table(
        spark,
        "games",
        [
            dict(app_id=1, genres=["b", "a", "b"], release_date=date(2009, 11, 16)),
            dict(genres=[]),
        ],
    )
    for _ in range(2):
        publish(TableStore(spark, tmp_path), reviews_df, games_df)
    for expected_df, actual_df in zip(
        (reviews_df, games_df), read_processed(TableStore(spark, tmp_path))
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, collect_dicts(expected_df))


def test_failed_or_uncommitted_run_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.write({"a": spark.range(2), "b": spark.range(3)})
    with pytest.raises(OSError), store.new_run() as run:
        run.write({"a": spark.range(9)})
        assert TableStore(spark, tmp_path).read("a").count() == 2
        raise OSError("made-up outage")
    (run_dir,) = tmp_path.iterdir()
    assert {entry.name for entry in run_dir.glob("[!.]*")} == {"a", "b", "_SUCCESS"}

    spark.range(9).write.parquet(str(tmp_path / "run=0000000007-abandoned" / "a"))
    TableStore(spark, tmp_path).write(append={"b": spark.range(1)})
    assert [TableStore(spark, tmp_path).read(name).count() for name in "ab"] == [2, 4]


def test_reader_keeps_snapshot_and_overwrite_supersedes_earlier_appends(
    spark, tmp_path
):
    writer = TableStore(spark, tmp_path)
    reader = TableStore(spark, tmp_path)
    for _ in range(2):
        writer.write(append={"a": spark.range(1)})
    assert reader.read("a").count() == 2
    writer.write({"a": spark.range(5)})
    assert (reader.read("a").count(), writer.read("a").count()) == (2, 5)
    with pytest.raises(FileNotFoundError):
        writer.read("b")


@pytest.mark.parametrize("n_games", [3, 1001])
def test_raw_store_writes_partitioned_json_for_any_number_of_games(
    spark, tmp_path, n_games
):
    games_df = spark.range(n_games)
    raw_store = RawStore(spark, tmp_path)
    json_expr = "to_json(struct(id))"
    lines_df = games_df.selectExpr(
        "id line_id", "id || '_reviews.jsonl' as file_name", f"{json_expr} as line"
    )
    raw_store.append_lines(lines_df)
    raw_store.write_docs(
        games_df.selectExpr(
            "id || '_metadata.json' as file_name", f"{json_expr} as body"
        )
    )
    for folder, suffix in (
        ("review_files", "reviews.jsonl"),
        ("metadata_files", "metadata.json"),
    ):
        parts = (tmp_path / folder).glob("run=*/*/part-*")
        assert {part.parent.name: json.loads(part.read_text()) for part in parts} == {
            f"file_name={n}_{suffix}": {"id": n} for n in range(n_games)
        }


def test_numeric_literals_are_stored_verbatim(spark, tmp_path):
    record = (
        '{"a":0.523809552192687988,"b":[76561199000000001.0,-0,1e400,-12],'
        '"c":"1.50 \\" 2.50","d":123456789012345678901234567890}'
    )
    bodies = [f'{{"reviews": [{record}, 1.10]}}', '{"reviews": [{"a": 01.5}]}']
    raw_store = RawStore(spark, tmp_path)
    append_pages(
        table(
            spark, "review_pages", [make_page(n, body=b) for n, b in enumerate(bodies)]
        ),
        raw_store,
    )
    assert [line for _, _, line in collect_numbered_lines(raw_store)] == [
        record,
        "1.10",
    ]


def test_appends_are_ordered_after_plain_files_without_modifying_them(spark, tmp_path):
    plain_files = {
        "550_reviews.jsonl": '{"n": 1}\r\n\n{"review": "a\u2028b"}\n{"torn": "mid',
        "730_reviews.jsonl": "",
        "550_reviews.jsonl.bak": '{"n": 9}\n',
        "old_550_reviews.jsonl": '{"n": 9}\n',
    }
    (tmp_path / "reviews").mkdir()
    for name, text in plain_files.items():
        (tmp_path / "reviews" / name).write_bytes(text.encode())

    raw_store = RawStore(spark, tmp_path)
    new_pages = [
        make_page(2, reviews=[{"n": 3}], app_id=550),
        make_page(1, reviews=[{"好": "👍"}, None], app_id=550),
    ]
    batches = (
        [*new_pages, make_page(3, body="<html>", app_id=9)],
        [make_page(4, reviews=0)],
        [],
    )
    batches += ([make_page(0, reviews=[{"n": 4}], app_id=550)],)
    counts = [
        append_pages(table(spark, "review_pages", batch), raw_store)
        for batch in batches
    ]
    assert counts == [3, 0, 0, 1]

    lines = [
        '{"n": 1}',
        "",
        '{"review": "a\u2028b"}',
        '{"torn": "mid',
        '{"好":"👍"}',
        "null",
    ]
    lines += ['{"n":3}', '{"n":4}']
    assert collect_numbered_lines(raw_store) == [
        ("550_reviews.jsonl", *pair) for pair in enumerate(lines, start=1)
    ]
    assert {
        f.name: f.read_bytes().decode() for f in (tmp_path / "reviews").iterdir()
    } == plain_files


def test_large_file_preserves_line_order_across_parts_and_splits(spark, tmp_path):
    lines_df = spark.range(6000).selectExpr(
        "(id * 7 % 6000) * 100 as line_id",
        "if(line_id < 500000, '1_reviews.jsonl', '2_reviews.jsonl') as file_name",
    )
    small_file_conf = {
        "spark.sql.files.maxRecordsPerFile": "300",
        "spark.sql.files.maxPartitionBytes": "1500",
    }
    with settings(spark, small_file_conf):
        raw_store = RawStore(spark, tmp_path)
        raw_store.append_lines(
            lines_df.withColumn("line", expr("string(line_id div 100)"))
        )
        expected = [
            (f"{n // 5000 + 1}_reviews.jsonl", n % 5000 + 1, str(n))
            for n in range(6000)
        ]
        assert collect_numbered_lines(raw_store) == expected


def test_write_docs_upserts_metadata_per_game(spark, tmp_path):
    (tmp_path / "metadata").mkdir()
    for name in ("1_metadata.json", "2_metadata.json", "3_metadata.json.tmp"):
        (tmp_path / "metadata" / name).write_text(json.dumps({"v": 0}, indent=2))
    raw_store = RawStore(spark, tmp_path)
    for version in (1, 2):
        names = [f"{app_id}_metadata.json" for app_id in (2, 4 + version)]
        raw_store.write_docs(
            table(spark, "metadata_docs", [(n, f'{{"v": {version}}}') for n in names])
        )
    actual = [
        (name[0], json.loads(body)["v"])
        for name, body in collect_tuples(raw_store.metadata_docs())
    ]
    assert actual == [("1", 0), ("2", 2), ("5", 1), ("6", 2)]


def test_new_store_is_empty_and_falls_back_to_json_manifest(spark, tmp_path):
    raw_store = RawStore(spark, tmp_path)
    assert (
        collect_tuples(raw_store.review_lines())
        + collect_tuples(raw_store.metadata_docs())
        + collect_tuples(raw_store.manifest())
        == []
    )
    manifest = {
        "550": {"status": "in_progress", "last_cursor": "cX", "reviews_written": 160}
    }
    (tmp_path / "fetch_manifest.json").write_text(json.dumps(manifest, indent=2))
    columns = ("app_id", "status", "last_cursor", "reviews_written")
    assert collect_tuples(raw_store.manifest(), *columns) == [
        (550, "in_progress", "cX", 160)
    ]


@pytest.mark.parametrize("entries_per_volume", [None, 2])
def test_catalog_write_read_round_trip(spark, tmp_path, entries_per_volume):
    entries = [
        dict(
            entry_no=-5,
            app_id=2**40,
            name='好 "x"\n',
            price_usd=9.99,
            tags=["b", None, "b"],
        ),
        dict(entry_no=3, app_id=1, name="", price_usd=float("nan"), tags=[]),
        *(dict(entry_no=10 * n, app_id=1) for n in range(1, 24)),
    ]
    write_catalog(
        table(spark, "game_catalog", entries[::-1]), tmp_path / "c", entries_per_volume
    )
    renumbered = [entry | {"entry_no": n} for n, entry in enumerate(entries)]
    assert_same_rows(
        read_catalog(spark, tmp_path / "c"),
        collect_dicts(table(spark, "game_catalog", renumbered)),
    )

    documents = sorted(tmp_path.rglob("part-*"))
    assert len(documents) == (13 if entries_per_volume else 1)
    assert json.loads(documents[-1].read_text())["games"][-1] == {"app_id": 1}


def test_truncated_catalog_raises_error(spark, tmp_path):
    (tmp_path / "games.json").write_text('{"games": [{"app_id": 1}, {"app_')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_catalog(spark, tmp_path / "games.json")
