"""End-to-end tests that run CLI commands in sequence, as a user would. All games are synthetic."""

from __future__ import annotations

import json

from tests.support import (
    LANDED_AT,
    make_page,
    make_response,
    table,
    collect_tuples,
    write_tables,
)
from thumbscope.cli import main
from thumbscope.sources.raw import RawStore
from thumbscope.sources.store import TableStore
from thumbscope.streaming.deliveries import read_faults


def test_pipeline_from_landed_pages_to_study_output(spark, tmp_path):
    def run_cli(*args: str, **path_options: str) -> int:
        return main(
            [
                *args,
                *(
                    f"--{option}={tmp_path / name}"
                    for option, name in path_options.items()
                ),
            ]
        )

    reviews = [
        dict(recommendationid=str(n), language="english", voted_up=n > 0)
        for n in range(4)
    ]
    reviews.append(dict(recommendationid="5", language="german"))
    staged_review = dict(
        delivery_id=1,
        landed_at=LANDED_AT,
        recommendationid="9",
        app_id=2,
        language="czech",
    )
    write_tables(
        tmp_path / "landed",
        detail_responses=[make_response(1, 1, "Dusk Keep")],
        review_pages=[make_page(0, reviews=reviews, summary={"total_reviews": 4})],
        staged_games=[dict(snapshot_id=1, app_id=2)],
        staged_reviews=[staged_review],
    )
    (tmp_path / "games.json").write_text(
        json.dumps({"games": [{"app_id": 1, "name": "Dusk Keep"}]})
    )

    assert run_cli("clean", raw="raw", processed="processed") == 1
    fetch_args = "fetch", "--full", "--language=english", "--threshold=0.9"
    assert run_cli(*fetch_args, landed="landed", raw="raw", catalog="games.json") == 0
    assert run_cli("repair", landed="landed", raw="raw", catalog="games.json") == 0
    assert run_cli("clean", raw="raw", processed="processed") == 0
    assert run_cli("refresh", landed="landed", processed="processed") == 0
    assert run_cli("compact", processed="processed") == 0
    assert (
        run_cli("study", "--only", "methodology", processed="processed", out="out") == 0
    )
    summary = TableStore(spark, tmp_path / "out" / "methodology").read("summary")
    columns = ("n_reviews", "n_games", "top_languages", "overall_rate")
    assert collect_tuples(summary, *columns) == [(5, 2, ["english", "czech"], 75.0)]

    incoming_df = table(
        spark, "staged_reviews", [staged_review, staged_review | {"app_id": 3}]
    )
    incoming_df.write.parquet(str(tmp_path / "arriving" / "staged_reviews.parquet"))
    assert (
        run_cli(
            "stream", "monitor", landed="arriving", processed="processed", out="monitor"
        )
        == 0
    )
    violations = read_faults(TableStore(spark, tmp_path / "monitor"))
    assert collect_tuples(violations, "n_rows", "n_orphan", "n_admitted") == [(2, 1, 1)]


def test_fetch_one_game_per_batch(spark, tmp_path, caplog):
    write_tables(
        tmp_path / "landed",
        game_catalog=[dict(entry_no=n, app_id=n, name="Dusk Keep") for n in (1, 2)],
        detail_responses=[make_response(n, n, "Dusk Keep") for n in (1, 2)],
        review_pages=[
            make_page(5, reviews=3, app_id=2),
            make_page(6, reviews=4, app_id=1),
        ],
    )
    path_args = (f"--{name}={tmp_path / name}" for name in ("landed", "raw"))
    assert main(["fetch", "--batch-games=1", *path_args]) == 0
    assert [line for line in caplog.messages if line.startswith("appended")] == [
        "appended 3 reviews in batch 1 of 2",
        "appended 4 reviews in batch 2 of 2",
    ]
    manifest = RawStore(spark, tmp_path / "raw").manifest()
    assert collect_tuples(manifest, "status", "reviews_written") == [
        ("done", 3),
        ("done", 4),
    ]


def test_collect_ingests_landed_pages_with_language_filter_and_cap(spark, tmp_path):
    landed_tables = {
        "game_catalog": [dict(entry_no=1, app_id=1, name="Dusk Keep")],
        "detail_responses": [make_response(1, 1, "Dusk Keep")],
        "review_pages": [
            make_page(
                0, reviews=[{"language": "czech"}, *[{"language": "english"}] * 3]
            )
        ],
    }
    for name, rows in landed_tables.items():
        table(spark, name, rows).write.parquet(f"{tmp_path}/landed/{name}.parquet")
    path_args = (f"--{name}={tmp_path / name}" for name in ("landed", "raw", "out"))
    assert main(["collect", "--language=english", "--cap=2", *path_args]) == 0

    raw_store = RawStore(spark, tmp_path / "raw")
    assert collect_tuples(raw_store.manifest(), "status", "reviews_written") == [
        ("done", 2)
    ]
    assert (
        collect_tuples(raw_store.review_lines(), "line")
        == [('{"language":"english"}',)] * 2
    )
