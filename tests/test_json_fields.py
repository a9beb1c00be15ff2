"""Test parsing of loosely typed JSON. All malformed inputs are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tests.brute_force import json_object
from tests.support import create_df, collect_dicts, collect_tuples
from thumbscope.functions import json_fields as j


def check_json_objects(spark, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_tuples(df.withColumn("ok", j.is_json_object(col("text")))))


def test_is_json_object_requires_exactly_one_valid_object(spark):
    valid = [
        "{}",
        ' \t{"a": 1}\r\n',
        '　{"a": [1, {"b": null}]}\x0c',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[{}]",
        "<html>",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": 01}',
    ]
    invalid += [
        "{}{}",
        "{},{}",
        '{"a": 1} x',
        "{}]",
        '{},{"_seal":"1"}]',
        '{"a": "\t"}',
        '{"a": "\\x"}',
    ]
    assert check_json_objects(spark, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_is_json_object_matches_strict_parser_on_truncated_records(spark):
    record = json.dumps(
        {"id": "1", "text": 'a "b" }\\', "author": {"n": 1.5}, "list": [{}]}
    )
    prefixes = [record[:end] for end in range(len(record) + 1)]
    texts = prefixes + [prefix + record for prefix in prefixes]
    assert check_json_objects(spark, texts) == {
        text: json_object(text) is not None for text in texts
    }


KIND_CASES = {
    "whole": (
        j.BIGINT,
        {
            "7": 7,
            '"7"': 7,
            "18.0": 18,
            '"18.0"': 18,
            "1e3": 1000,
            "-45": -45,
            str(2**63 - 1): 2**63 - 1,
        },
        [
            "1.5",
            '"n/a"',
            '"NaN"',
            "NaN",
            '""',
            '"1,204"',
            '"16+"',
            "true",
            "[1]",
            "{}",
            str(2**63),
        ],
    ),
    "real": (
        j.DOUBLE,
        {
            '"0.523809523809523835"': 0.5238095238095238,
            "0": 0.0,
            "-1.25": -1.25,
            '"2e-1"': 0.2,
        },
        ['"NaN"', "NaN", '""', '"1d"', '"0x1p3"', "false"],
    ),
    "flag": (
        j.BOOLEAN,
        {"true": True, "false": False},
        ['"true"', "1", '""', "[true]", '{"x": true}'],
    ),
    "text": (
        j.TEXT,
        {'""': "", '" 好\\r\\n\\ud83d\\udc4d "': " 好\r\n👍 "},
        ["5", "true", "{}", "[]"],
    ),
    "identifier": (
        j.IDENTIFIER,
        {"41000000000000001": "41000000000000001", '"007"': "007", "9" * 30: "9" * 30},
        ["1.5", "true", "{}"],
    ),
    "time": (
        j.UNIX_TIME,
        {
            "0": datetime(1970, 1, 1, tzinfo=UTC),
            '"86400"': datetime(1970, 1, 2, tzinfo=UTC),
        },
        ['"soon"', "1e30", "999999999999"],
    ),
}


@pytest.mark.parametrize("case", KIND_CASES)
def test_invalid_value_becomes_null_without_affecting_other_fields(spark, case):
    kind, valid, invalid = KIND_CASES[case]
    expected = valid | dict.fromkeys([*invalid, "null"])
    texts = [
        (literal, f'{{"block": {{"x": {literal}, "y": 1}}, "z": 2}}')
        for literal in expected
    ]
    fields = {
        "x": j.Field("block.x", kind),
        "y": j.Field("block.y", j.BIGINT),
        "z": j.Field("z", j.BIGINT),
    }
    rows = collect_dicts(
        j.with_json_fields(
            create_df(spark, texts, "sent string, text string"), "text", fields
        )
    )
    assert {row["sent"]: row["x"] for row in rows} == expected
    assert {(row["y"], row["z"]) for row in rows} == {(1, 2)}


def test_nested_field_is_null_when_parent_is_not_an_object(spark):
    texts = [
        (f'{{"block": {literal}, "z": 2}}',)
        for literal in ("null", '"x"', '""', "[]", '[{"x": 1}]')
    ]
    fields = {"x": j.Field("block.x", j.BIGINT), "z": j.Field("z", j.BIGINT)}
    parsed_df = j.with_json_fields(
        create_df(spark, texts, "text string"), "text", fields
    )
    assert set(collect_tuples(parsed_df, "x", "z")) == {(None, 2)}


def test_nested_object_preserves_field_order_and_unescapes_unicode(spark):
    nested = {
        "z": "好 👍 é\r\n",
        "fake": "\\uD83D\\uDC4D",
        "a": [18.0, None],
        "id": 41000000000000001,
    }
    texts = [
        (json.dumps({"x": nested}, ensure_ascii=escaped),) for escaped in (True, False)
    ]
    parsed_df = j.with_json_fields(
        create_df(spark, texts, "text string"), "text", {"x": j.Field("x", j.OBJECT)}
    )
    compact_json = json.dumps(nested, ensure_ascii=False, separators=(",", ":"))
    assert collect_tuples(parsed_df, "x") == [(compact_json,)] * 2
