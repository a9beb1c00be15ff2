"""Tests that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

from __future__ import annotations

from importlib import resources

import pytest

from tests.support import assert_same_rows, run_sql
from thumbscope.cli import find_query
from thumbscope.queries import render_equivalent_sql

QUERY_NAMES = sorted(
    file.name.removesuffix(".sql")
    for file in (resources.files("thumbscope.queries") / "sql").iterdir()
    if file.name.endswith(".sql")
)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    expected = run_sql(data_dir, render_equivalent_sql(name))
    assert expected
    assert_same_rows(find_query(name)(spark, data_dir), expected)
