"""Tests for title matching and app ID validation. Titles and responses built here are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    create_df,
    make_response,
    read_stored_rows,
    table,
    collect_tuples,
)
from thumbscope.functions.titles import is_edition, normalize_title, title_ratio
from thumbscope.operators.title_search import best_matches
from thumbscope.plans import identity
from thumbscope.queries import collection


def test_title_normalization_is_correct_and_idempotent(spark):
    expected = {
        "DUSK KEEP™ III": "dusk keep iii",
        "Tinker’s Gate® 3": "tinker s gate 3",
        "  Tinker's\tGate: 3! ": "tinker s gate 3",
        "Straße Café": "strasse cafe",
        "Cafés": "cafes",
        "ＷＩＤＥ　Ⅳ ﬁre": "wide iv fire",
        "Po℠rt": "port",
        "№ 5": "o 5",
        "黑夜 Город": "",
        "": "",
        None: "",
    }
    titles = create_df(spark, [(title,) for title in expected], "title string")
    normalized = titles.withColumn("core", normalize_title(col("title")))
    assert dict(collect_tuples(normalized)) == expected
    assert (
        dict(
            collect_tuples(normalized.withColumn("core", normalize_title(col("core"))))
        )
        == expected
    )


def test_title_ratio_and_is_edition_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join("".join(rng.choices("ab c", k=rng.randrange(12))).split())
        for _ in range(600)
    ]
    pairs = [
        *zip(texts[::2], texts[1::2]),
        ("tide", "diet"),
        ("diet", "tide"),
        ("", ""),
    ]
    pairs += [
        ("ab" * 120 + "c", "c" + "ba" * 125),
        ("moss", "moss hunter"),
        ("a b", "a bc d"),
    ]
    a, b = col("a"), col("b")
    scores = create_df(spark, pairs, "a string, b string").select(
        a, b, title_ratio(a, b), is_edition(a, b)
    )
    expected = [
        (*pair, brute_force.ratio(*pair), brute_force.edition(*pair)) for pair in pairs
    ]
    assert collect_tuples(scores) == sorted(expected)


def test_response_without_listing_reports_failure_reason(spark):
    outcome_by_body = {
        None: "unreadable",
        "null": "unreadable",
        '{"1": {"success": true, "data": {}': "unreadable",
        '{"2": {"success": true, "data": {}}}': "id_absent",
        '{"1": "{}"}': "id_absent",
        '{"1": null}': "id_absent",
        '{"1": {"success": "true", "data": {"name": "x"}}}': "unsuccessful",
        '{"1": {}}': "unsuccessful",
        '{"1": {"success": true}}': "no_data",
        '{"1": {"success": true, "data": []}}': "no_data",
        '{"1": {"success": true, "data": "{}"}}': "no_data",
        ' {"2": 5, "1": {"success": true, "data": {}}} ': "ok",
    }
    responses = [
        make_response(n, 1, body=body) for n, body in enumerate(outcome_by_body)
    ]
    parsed = identity.parse_detail_responses(
        table(spark, "detail_responses", responses)
    )
    expected = [
        (n, outcome, None) for n, outcome in enumerate(outcome_by_body.values())
    ]
    assert collect_tuples(parsed, "response_id", "outcome", "name") == expected


def test_catalog_entries_are_verified_against_latest_parsable_response(
    spark, either_join
):
    entries = [
        (1, "Dusk Keep"),
        (1, "Other"),
        (2, "Moss Hunter"),
        (3, "Moss"),
        (4, "黑夜"),
    ]
    entries += [(5, "Gone"), (6, "Never Asked"), (7, "Nameless")]
    catalog = [
        dict(entry_no=n, app_id=app_id, name=name)
        for n, (app_id, name) in enumerate(entries)
    ]
    responses = [
        make_response(1, 1, "Wrong At First"),
        make_response(2, 1, "DUSK KEEP™"),
        make_response(3, 1, body="<html>busy</html>"),
        make_response(4, 2, "Moss Hunter: The Complete Edition"),
        make_response(5, 3, "Moss Hunter"),
        make_response(6, 4, "Город"),
        make_response(7, 5, "Gone"),
        make_response(8, 5, body='{"5": {"success": false}}'),
        make_response(9, 7),
    ]
    responses_df = table(spark, "detail_responses", responses)
    results = identity.verify_catalog_ids(
        table(spark, "game_catalog", catalog), responses_df
    )
    assert [
        row[1:]
        for row in collect_tuples(results, "entry_no", "guard_status", "matched_by")
    ] == [
        ("ok", "ratio"),
        ("mismatch", None),
        ("ok", "edition"),
        ("mismatch", None),
        ("ok", "empty"),
        ("no_data", None),
        ("no_data", None),
        ("mismatch", None),
    ]
    assert_same_rows(
        results.drop("response_id"), brute_force.validate_titles(catalog, responses)
    )
    listings = identity.get_verified_listings(
        identity.verified_games(results), responses_df
    )
    assert collect_tuples(listings, "app_id") == [(1,), (2,), (4,)]


@pytest.mark.parametrize("block_titles", [1000, 4])
def test_title_search_matches_brute_force(spark, no_broadcast, block_titles):
    rng = random.Random(5)

    def add_typos(title: str) -> str:
        letters = list(title)
        for _ in range(rng.randrange(len(title) // 3 + 2)):
            pos = rng.randrange(len(letters) + 1)
            letters[pos : pos + rng.randrange(2)] = rng.choices(
                "abcdefg ", k=rng.randrange(2)
            )
        return " ".join("".join(letters).split())

    base_titles = [
        "".join(rng.choices("aabcdefg ", k=rng.randint(1, 30))) for _ in range(60)
    ]
    base_titles += [
        "a" * 9,
        "ab" * 8,
        *("".join(rng.choices("abcdefg ", k=k)) for k in (44, 52, 66, 90)),
    ]
    titles = dict(enumerate(add_typos(title) for title in base_titles * 3))
    titles |= {
        900: "zz top hat of doom",
        901: "zz top hat trick",
        902: "zz top hat trick",
        903: "",
    }
    query_titles = {add_typos(title) for title in base_titles * 3} | {
        "zz top",
        "zz",
        "",
    }

    actual = best_matches(
        create_df(spark, [(title,) for title in query_titles], "expected string"),
        create_df(spark, titles.items(), "match_id bigint, actual string"),
        threshold=0.85,
        block_titles=block_titles,
    )
    expected = [
        (title, *brute_force.best_match(title, titles))
        for title in sorted(query_titles)
    ]
    expected_matches = [row for row in expected if row[1] is not None]
    assert sum(0.85 <= row[2] < 0.9 for row in expected_matches) > 10
    assert collect_tuples(actual, "expected", "match_id", "ratio") == expected_matches


def test_listing_preserves_duplicate_keys_and_numeric_precision_without_session_config(
    spark,
):
    listing = '{"name":"7","dlc":{"7":1,"a":1,"a":2},"score":0.523809552192687988}'
    body = f'{{"7" : {{"success": true, "data": {listing}}}}}'
    responses = table(spark, "detail_responses", [make_response(1, 7, body=body)])
    parsed = identity.parse_detail_responses(responses)
    assert collect_tuples(parsed, "outcome", "name", "listing") == [
        ("ok", "7", listing)
    ]


def test_title_search_does_not_truncate_long_titles(spark):
    long_title = " ".join(f"word{n}" for n in range(1500))
    query_titles = create_df(
        spark, [(long_title[1:],), ("x" * 9000,)], "expected string"
    )
    candidates = create_df(
        spark, [(1, long_title), (2, "y" * 9000)], "match_id bigint, actual string"
    )
    assert collect_tuples(best_matches(query_titles, candidates, 0.85), "match_id") == [
        (1,)
    ]


def test_id_validation_queries_on_stored_tables(spark, data_dir):
    catalog = read_stored_rows(data_dir, "game_catalog")
    responses = read_stored_rows(data_dir, "detail_responses")
    assert_same_rows(
        collection.identity_guard(spark, data_dir),
        brute_force.validate_titles(catalog, responses),
    )

    verified_ids = brute_force.verified_app_ids(catalog, responses)
    id_columns = ["delivery_id", "app_id"]
    expected = [
        {name: row[name] for name in (*id_columns, "recommendationid", "voted_up")}
        for row in read_stored_rows(data_dir, "staged_reviews")
        if row["app_id"] in verified_ids
    ]
    assert_same_rows(collection.admit_verified_reviews(spark, data_dir), expected)


def test_title_queries_on_stored_tables(spark, data_dir):
    catalog = read_stored_rows(data_dir, "game_catalog")
    responses = read_stored_rows(data_dir, "detail_responses")
    normalize = brute_force.normalize
    names = [("catalog", row["entry_no"], normalize(row["name"])) for row in catalog]
    names += [
        ("games", row["app_id"], normalize(row["name"]))
        for row in read_stored_rows(data_dir, "games")
    ]
    expected = sorted((*row, len(row[2].split())) for row in names)
    assert collect_tuples(collection.normalize_names(spark, data_dir)) == expected

    scores = []
    for entry in catalog:
        for response in responses:
            data = brute_force.parse_listing(response)
            if response["app_id"] == entry["app_id"] and data is not None:
                pair = normalize(entry["name"]), normalize(data.get("name"))
                ids = entry["entry_no"], response["response_id"]
                scores.append(
                    (*ids, brute_force.ratio(*pair), brute_force.edition(*pair))
                )
    assert collect_tuples(collection.score_name_pairs(spark, data_dir)) == sorted(
        scores
    )


def test_suggest_catalog_ids_on_stored_tables(spark, data_dir):
    catalog = read_stored_rows(data_dir, "game_catalog")
    responses = read_stored_rows(data_dir, "detail_responses")
    names = {
        key: data.get("name")
        for key, data in brute_force.listings_by_app_id(responses).items()
        if data
    }
    requested_ids = {response["app_id"] for response in responses}
    failed_entries = [
        result
        for result in brute_force.validate_titles(catalog, responses)
        if result["guard_status"] != "ok"
    ]
    expected = {}
    for entry in (
        result for result in failed_entries if result["app_id"] in requested_ids
    ):
        candidates = {
            k: brute_force.normalize(name)
            for k, name in names.items()
            if k != entry["app_id"]
        }
        app_id, ratio = brute_force.best_match(
            brute_force.normalize(entry["name"]), candidates
        )
        expected[entry["entry_no"]] = (
            entry["app_id"],
            app_id,
            names.get(app_id),
            ratio,
        )
    actual = collect_by_key(collection.suggest_catalog_ids(spark, data_dir), "entry_no")
    assert any(row[1] for row in expected.values())
    assert {key: tuple(row.values())[1:] for key, row in actual.items()} == expected
