"""Test cursor pagination. All pages, including the malformed ones, are synthetic."""

from __future__ import annotations

import random

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, make_page, table, collect_tuples
from thumbscope.operators.chains import BLOCK_BITS, follow_chains
from thumbscope.plans import pages


def test_truncate_runs_applies_each_stop_condition(spark):
    runs = {
        "cap": [("*", 2, "a"), ("a", 2, "b"), ("b", 2, "c"), ("c", 2, "d")],
        "empty": [("*", 2, "a"), ("a", None, "b"), ("b", 2, "c")],
        "short": [("*", 1, "a"), ("a", 2, "b")],
        "no_cursor": [("*", 2, ""), ("a", 2, "b")],
        "repeated": [("*", 2, "a"), ("a", 2, "a"), ("a", 2, "a")],
        None: [("saved", 2, "a")],
    }
    log = [
        make_page(100 * run_id + 2 * n, *spec, run_id=run_id)
        for run_id, specs in enumerate(runs.values())
        for n, spec in enumerate(specs)
    ]
    log.append(make_page(1, "a", run_id=0, body="<html>busy</html>"))
    truncated_df = pages.truncate_runs(
        table(spark, "review_pages", log), cap=5, page_size=2
    )
    assert collect_tuples(truncated_df, "page_id", "n_taken", "stop_reason") == [
        (0, 2, None),
        (2, 2, None),
        (4, 1, "cap"),
        (100, 2, None),
        (102, 0, "empty"),
        (200, 1, "short"),
        (300, 2, "no_cursor"),
        (400, 2, None),
        (402, 2, "repeated"),
        (500, 2, None),
    ]


def make_irregular_page_log(rng: random.Random) -> list[dict]:
    """Build cursor chains, mostly in ingestion order, with jumps, cycles, forks and missing pages."""
    log = []
    for app_id in range(40):
        cursors = ["*", *(f"c{n}" for n in range(rng.randrange(1, 60)))]
        cursor_pairs = list(zip(cursors, [*cursors[1:], "gone"]))
        if app_id % 2:
            rng.shuffle(cursor_pairs)
        for request_cursor, next_cursor in cursor_pairs + rng.sample(cursor_pairs, 2):
            if rng.random() < 0.08:
                next_cursor = rng.choice([*cursors, "", None])
            size = rng.choices([2, 3, 1, 0, None], [200, 10, 1, 1, 1])[0]
            if rng.random() < 0.1:
                log.append(
                    make_page(
                        len(log),
                        request_cursor,
                        app_id=app_id,
                        body='{"reviews": [{}, {',
                    )
                )
            log.append(
                make_page(len(log), request_cursor, size, next_cursor, app_id=app_id)
            )
    return [
        entry for entry in log if (entry["app_id"], entry["request_cursor"]) != (0, "*")
    ]


def test_cursor_chains_match_sequential_pagination(spark):
    log = make_irregular_page_log(random.Random(3))
    expected = [
        {
            "app_id": app_id,
            "step_no": step_no,
            "page_id": step["page_id"],
            "n_reviews": len(step["reviews"]),
            "next_cursor": step["body"]["cursor"],
            "end_reason": step["end_reason"],
        }
        for app_id in range(40)
        for step_no, step in enumerate(
            brute_force.paginate(log, app_id, page_size=2), start=1
        )
    ]
    end_reasons = {None, "empty", "short", "no_cursor", "loop", "missing"}
    assert {row["end_reason"] for row in expected} == end_reasons
    pages_df = pages.get_first_page_per_cursor(table(spark, "review_pages", log))
    assert_same_rows(pages.follow_cursor_chains(pages_df, page_size=2), expected)
    first_five = [row for row in expected if row["step_no"] <= 5]
    assert_same_rows(
        pages.follow_cursor_chains(pages_df, max_pages=5, page_size=2), first_five
    )


def test_chain_spanning_multiple_blocks_is_fully_traversed(spark):
    length = 2 * 2**BLOCK_BITS + 5
    links_df = spark.range(length).selectExpr(
        "1 as game",
        "id as link_id",
        "id as source",
        f"(id + 1) % {length} target",
        "id = 7 is_start",
    )
    steps_df = follow_chains(links_df, "game")
    correct_steps_expr = f"count_if(step_no = pmod(link_id - 7, {length}) + 1)"
    assert collect_tuples(steps_df.selectExpr("count(*)", correct_steps_expr)) == [
        (length, length)
    ]


def test_capped_pagination_resumes_from_saved_cursor_and_truncates_last_page(
    spark, either_join
):
    log = [make_page(n, f"c{n}", 2, f"c{n + 1}") for n in range(6)] + [
        make_page(9, "c2", 2, app_id=2)
    ]
    start_cursors_df = create_df(
        spark, [(1, "c2")], "app_id bigint, start_cursor string"
    )
    pages_df = pages.get_first_page_per_cursor(table(spark, "review_pages", log))
    steps_df = pages.follow_cursor_chains_to_cap(
        pages_df, start_cursors_df, cap=3, page_size=2
    )
    assert collect_tuples(steps_df, "page_id", "n_taken", "at_cap") == [
        (2, 2, False),
        (3, 1, True),
    ]


def test_cap_must_be_positive(spark):
    with pytest.raises(ValueError):
        pages.truncate_runs(table(spark, "review_pages", []), cap=0)


def test_totals_come_only_from_first_page_even_when_empty(spark):
    totals = {"total_reviews": "12"}
    log = [
        make_page(0, summary=totals),
        make_page(1, "a", [{"review": "x"}], summary=totals),
    ]
    reviews_df = pages.explode_page_reviews(
        table(spark, "review_pages", log), ["review"]
    )
    columns = ("page_id", "review_no", "review", "total_reviews")
    assert collect_tuples(reviews_df, *columns) == [(0, 0, None, 12), (1, 1, "x", None)]


@pytest.mark.parametrize(
    "junk", [None, 3, "", "text", [{"review": "z"}], {"voted_up": [1]}]
)
def test_malformed_element_does_not_affect_rest_of_page(spark, junk):
    elements = [
        {"review": "x"},
        junk,
        {"review": "y", "voted_up": True, "cursor": "inner"},
    ]
    pages_df = table(spark, "review_pages", [make_page(0, "*", elements, "next")])
    assert collect_tuples(
        pages.summarize_pages(pages_df), "n_reviews", "next_cursor"
    ) == [(3, "next")]
    reviews_df = pages.explode_page_reviews(pages_df, ["review", "voted_up"])
    assert collect_tuples(
        reviews_df, "review_no", "review", "voted_up", "next_cursor"
    ) == [
        (1, "x", None, "next"),
        (2, None, None, "next"),
        (3, "y", True, "next"),
    ]
