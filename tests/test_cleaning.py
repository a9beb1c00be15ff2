"""Tests for cleaning and audits. All records, personal fields and truncated lines are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date

from pyspark.sql.functions import col

from tests.support import collect_by_key, create_df, table, collect_tuples
from thumbscope.plans import audits, cleaning
from thumbscope.schemas import GAMES, REVIEWS


def make_raw_lines(spark, files: dict[str, list]):
    file_lines = [
        (name, line if isinstance(line, str) else json.dumps(line))
        for name, lines in files.items()
        for line in lines
    ]
    return table(
        spark, "review_lines", [(n, *pair) for n, pair in enumerate(file_lines)][::-1]
    )


def test_deduplication_keeps_entire_first_record_by_file_name_and_line(spark):
    author = {
        "steamid": 41000000000000001,
        "playtime_forever": "18.0",
        "personaname": "Made Up",
    }
    lines = make_raw_lines(
        spark,
        {
            "9_reviews.jsonl": [
                {"recommendationid": "1", "votes_up": 9},
                {"votes_up": 1},
            ],
            "10_reviews.jsonl": [
                '{"recommendationid": "1", "review": "torn',
                {
                    "recommendationid": 1,
                    "app_id": 5,
                    "review": " 好\r\n",
                    "author": author,
                },
                {"recommendationid": "1", "votes_up": 2},
                {"recommendationid": "01"},
                {"recommendationid": None, "votes_up": 7},
            ],
            "0_reviews.jsonl.bak": [{"recommendationid": "1"}, "junk"],
        },
    )
    cleaned_df, corrupt_df = cleaning.clean_reviews(lines)
    assert dict(cleaned_df.dtypes) == REVIEWS
    columns = (
        "recommendationid",
        "app_id",
        "votes_up",
        "review",
        "steamid",
        "playtime_forever",
    )
    assert collect_tuples(cleaned_df, *columns) == [
        (None, 10, 7, None, None, None),
        ("01", 10, None, None, None, None),
        ("1", 10, None, " 好\r\n", "41000000000000001", 18),
    ]
    assert collect_tuples(corrupt_df, "file_name", "line_id") == [
        ("10_reviews.jsonl", 2)
    ]


def test_clean_games_handles_missing_price_and_genres(spark):
    paid_details = {
        "price_overview": {"final": "999"},
        "genres": [{"description": d} for d in "bab"],
    }
    bodies = {
        "1_metadata.json": json.dumps(
            {"app_id": 1, "appdetails": paid_details}, indent=2
        ),
        "2_metadata.json": json.dumps(
            {"app_id": "2", "appdetails": {"is_free": True, "genres": None}}
        ),
        "x_metadata.json": json.dumps({"app_id": 3, "appdetails": None}),
        "4_metadata.json": '{"app_id": 4, "appdetails": {',
        "5_metadata.json.tmp": json.dumps({"app_id": 5}),
    }
    docs = table(spark, "metadata_docs", bodies.items())
    games_df, corrupt_df = cleaning.clean_games(docs)
    assert dict(games_df.dtypes) == GAMES
    assert collect_tuples(games_df, "app_id", "price_final_usd", "genres") == [
        (1, 9.99, ["b", "a", "b"]),
        (2, None, []),
        (3, None, []),
    ]
    assert collect_tuples(corrupt_df, "file_name") == [("4_metadata.json",)]


def test_parse_release_date_accepts_only_valid_dates_in_four_formats(spark):
    valid = ["Mar 7, 2019", "7 Mar, 2019", "March 07, 2019", "2019-03-07"]
    invalid = [
        "Coming soon",
        "",
        "2019",
        "Q3 2019",
        "Mar 2019",
        "Feb 30, 2019",
        "Mar 7, 19",
        "2019-13-01",
    ]
    invalid += ["Mar 7, 2019 or so", "Sept 7, 2019", None]
    df = create_df(spark, [(text,) for text in valid + invalid], "text string")
    parsed = dict(
        collect_tuples(df.withColumn("day", cleaning.parse_release_date(col("text"))))
    )
    assert parsed == dict.fromkeys(valid, date(2019, 3, 7)) | dict.fromkeys(invalid)


def test_field_inventory_distinguishes_null_from_missing(spark):
    records = [
        {"review": None, "author": {"avatar": "x", "steamid": None, "deep": {"er": 1}}},
        {"review": "null", "author": None, "Review": 1},
        {"author": '{"text": "only"}'},
        {},
        "{torn",
    ]
    assert collect_tuples(
        audits.field_inventory(make_raw_lines(spark, {"1_reviews.jsonl": records}))
    ) == [
        ("Review", 1, 0, 3, False),
        ("author", 3, 1, 1, True),
        ("author.avatar", 1, 0, 3, False),
        ("author.deep", 1, 0, 3, False),
        ("author.steamid", 1, 1, 3, True),
        ("review", 2, 1, 2, True),
    ]


def test_reconcile_manifest_assigns_each_verdict(spark):
    record = {"recommendationid": "1"}
    files = {
        "1_reviews.jsonl": [record, record, "{", " "],
        "2_reviews.jsonl": [{}],
        "4_reviews.jsonl": [""],
    }
    manifest = [
        dict(app_id=app_id, status="done", reviews_written=1) for app_id in (1, 2, 3)
    ]
    result = audits.reconcile_manifest(
        table(spark, "fetch_manifest", manifest), make_raw_lines(spark, files)
    )
    assert collect_tuples(
        result, "app_id", "n_records", "n_distinct", "n_corrupt", "verdict"
    ) == [
        (1, 2, 1, 1, "surplus"),
        (2, 1, 0, 0, "match"),
        (3, 0, 0, 0, "lost"),
        (4, 0, 0, 0, "untracked"),
    ]


def test_replay_audit_counts_changes_only_when_content_differs(spark):
    base_row = dict(
        recommendationid="1", app_id=1, voted_up=True, weighted_vote_score=math.nan
    )
    changes = [
        {},
        {},
        {"voted_up": False},
        {"voted_up": None},
        {"review": ""},
        {"app_id": 2},
    ]
    rows = [base_row | change | {"delivery_id": n} for n, change in enumerate(changes)]
    rows += [rows[0], base_row | {"delivery_id": 9, "recommendationid": None}]
    audit = collect_by_key(
        audits.replay_audit(table(spark, "staged_reviews", rows)), "app_id"
    )
    assert audit[1] == dict(
        app_id=1, n_rows=6, n_kept=1, n_dropped=5, n_changed=3, n_flipped=1
    )
    assert audit[2] == dict(
        app_id=2, n_rows=1, n_kept=0, n_dropped=1, n_changed=1, n_flipped=0
    )
