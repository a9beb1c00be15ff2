"""Test that each study writes its summary and the tables supporting its charts and findings."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_sql
from thumbscope.cli import STUDIES
from thumbscope.jobs.analyse import write_study
from thumbscope.queries import render_equivalent_sql
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import Processed, read_tables

# Each study's output tables, mapped to the reference SQL that produces the expected rows.
EXPECTED_OUTPUTS = {
    "refund-window": {
        "rate_by_playtime": "rate_by_playtime",
        "gaps": "refund_gap_by_game",
        "refunder_playtime": "refund_playtime_histogram",
    },
    "after-review": {
        "gaps": "after_review_gap_by_game",
        "density": "after_review_density",
    },
    "review-length": {
        "rank_test": "length_rank_test",
        "winsorized_medians": "winsorized_medians",
        "density": "length_density",
        "gaps": "length_gap_by_game",
    },
    "library-size": {
        "rate_by_library": "rate_by_library",
        "gaps": "library_gap_by_game",
    },
    "set-aside": {
        "daily_rate": "parts/largest_game_days",
        "rate_by_language": "language_profile",
        "rank_correlations": "game_rank_correlations",
    },
}


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_study_writes_summary_and_supporting_tables(spark, data_dir, tmp_path, name):
    tables = Processed(*read_tables(spark, data_dir, "reviews", "games"))
    write_study(STUDIES[name](tables, None), TableStore(spark, tmp_path))

    store = TableStore(spark, tmp_path)
    assert {entry.name for entry in tmp_path.glob("*/*/")} == {
        "summary",
        *EXPECTED_OUTPUTS[name],
    }
    assert len(store.runs) == 1
    for table_name, query_name in EXPECTED_OUTPUTS[name].items():
        actual = store.read(table_name)
        expected_sql = f"select {', '.join(actual.columns)} from ({render_equivalent_sql(query_name)})"
        assert_same_rows(actual, run_sql(data_dir, expected_sql))
