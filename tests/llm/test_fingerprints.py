"""Tests for document fingerprints, using paragraph set differences as the reference."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from tests.llm.corpus import create_documents_df, random_text
from tests.support import (
    collect_by_key,
    create_df,
    plan_metric,
    collect_dicts,
    collect_tuples,
)
from thumbscope.llm.fingerprints import (
    compare_snapshots,
    compare_versions,
    fingerprint,
    paragraphs_matching_digests,
    subtract_fingerprints,
)

TEXTS_SCHEMA = "doc_id bigint, text string"
VERSIONS_SCHEMA = f"{TEXTS_SCHEMA}, later string"


def distinct_paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\r\f\v") for line in (text or "").split("\n")} - {""}


def likeness(old: str | None, new: str | None) -> float:
    union = distinct_paragraphs(old) | distinct_paragraphs(new)
    return (
        len(distinct_paragraphs(old) & distinct_paragraphs(new)) / len(union)
        if union
        else 1.0
    )


def make_versions(
    rng: random.Random, n_unchanged: int, n_removed: int, n_added: int
) -> tuple[str, str]:
    lines = [
        f"{random_text(rng, 4, 'cc')} {n}"
        for n in range(n_unchanged + n_removed + n_added)
    ]
    old = lines[: n_removed + n_unchanged]
    new = lines[n_removed:]
    return "\n".join(rng.sample(old, len(old))), "\n\n".join(rng.sample(new, len(new)))


def test_compare_versions_recovers_diffs_of_any_size(spark):
    rng = random.Random(3)
    sizes = [
        (rng.randrange(30), rng.randrange(25), rng.randrange(25)) for _ in range(300)
    ]
    sizes += [(20_000, 1, 1), (100, 1_500, 1_500), (0, 0, 700)]
    pairs = [make_versions(rng, *size) for size in sizes]
    docs = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], VERSIONS_SCHEMA
    ).repartition(8)
    changes_df = compare_versions(docs, "later").select(
        "doc_id",
        "later_change.*",
        paragraphs_matching_digests("later_change.removed", "text").alias("gone"),
        paragraphs_matching_digests("later_change.added", "later").alias("new"),
    )
    actual = collect_by_key(changes_df, "doc_id")
    for n, (old, new) in enumerate(pairs):
        assert (len(actual[n]["removed"]), len(actual[n]["added"])) == sizes[n][1:]
        assert set(actual[n]["gone"]) == distinct_paragraphs(old) - distinct_paragraphs(
            new
        )
        assert set(actual[n]["new"]) == distinct_paragraphs(new) - distinct_paragraphs(
            old
        )
        assert actual[n]["likeness"] == likeness(old, new)
    assert actual[300]["retries"] == 0 and actual[301]["retries"] >= 4


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    rng = random.Random(4)
    rows = [(n, *make_versions(rng, 50, 2, 2)) for n in range(100)]
    rows += [(n, *make_versions(rng, 5, 20, 20)) for n in range(100, 120)]
    fingerprint_cols = fingerprint("text").alias("old"), fingerprint("later").alias(
        "new"
    )
    stored = [
        tuple(row)
        for row in create_df(spark, rows, VERSIONS_SCHEMA)
        .select("doc_id", *fingerprint_cols)
        .collect()
    ]
    assert all(re.fullmatch("[0-9A-F]{768}", old) for _, old, _ in stored)

    fingerprints_df = create_df(
        spark, [*stored, (120, None, stored[0][1])], "n long, old string, new string"
    )
    changes_df = fingerprints_df.select(
        "n", subtract_fingerprints("old", "new").alias("change")
    )
    decoded = {n: change for n, change in changes_df.collect() if change}
    assert len(decoded) >= 95 and max(decoded) < 100
    diff_stats = {
        (len(diff.removed), len(diff.added), diff.likeness) for diff in decoded.values()
    }
    assert diff_stats == {(2, 2, 50 / 54)}


def test_compare_versions_handles_edge_cases(spark, capsys):
    rows = [
        (1, None, ""),
        (2, " \n\r\n", None),
        (3, None, "a"),
        (4, "a\nb\na", "b\r\n\n a "),
    ]
    rows += [(5, "a\nb", "a\nB"), (None, "a", "a"), (None, "a", "a")]
    docs = create_documents_df(
        spark, rows, "fingerprint", "later_change", "digests", schema=VERSIONS_SCHEMA
    )
    compared_df = compare_versions(docs.repartition(2), "later")
    assert compared_df.columns == [*docs.columns, "later_fingerprint"]
    result = collect_dicts(compared_df)
    assert len(result) == len(rows) and {row["digests"] for row in result} == {"extra"}
    for row in result:
        expected = likeness(row["text"], row["later"])
        assert row["later_change"]["likeness"] == expected
        assert (row["fingerprint"] == row["later_fingerprint"]) == (expected == 1)
        assert (row["fingerprint"] == "0" * 768) == (row["doc_id"] in (1, 2, 3))

    compared_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert compare_versions(docs.where(lit(False))).count() == 0


def test_compare_snapshots_does_not_shuffle_text(spark, no_broadcast):
    rng = random.Random(5)
    sizes = [(40, 0, 0), (40, 1, 2), (10, 30, 30), (0, 0, 50)] * 10
    pairs = []
    for n_unchanged, n_removed, n_added in sizes:
        lines = [
            rng.randbytes(400).hex() for _ in range(n_removed + n_unchanged + n_added)
        ]
        pairs.append(
            ("\n".join(lines[: n_removed + n_unchanged]), "\n".join(lines[n_removed:]))
        )
    old_df, new_df = (
        create_df(spark, enumerate(texts), TEXTS_SCHEMA) for texts in zip(*pairs)
    )
    with plan_metric(spark, "Exchange", "shuffle bytes written") as shuffle_bytes:
        actual = collect_by_key(compare_snapshots(old_df, new_df), "doc_id")
    assert 0 < sum(shuffle_bytes) < 0.1 * sum(len(old) + len(new) for old, new in pairs)
    assert len(actual) == len(pairs)
    for n, (_, n_removed, n_added) in enumerate(sizes):
        assert (len(actual[n]["removed"]), len(actual[n]["added"])) == (
            n_removed,
            n_added,
        )
        assert actual[n]["likeness"] == likeness(*pairs[n])
        assert actual[n]["status"] == ("changed" if n_added else "unchanged")
        assert n_added < 30 or actual[n]["retries"] > 0


def test_compare_snapshots_handles_edge_cases(spark):
    long_text = "\n".join(map(str, range(100)))
    old = [(1, None), (2, long_text), (2, long_text), (3, "a"), (3, None), (None, "a")]
    new = [(1, " "), (3, "a"), (4, None), (5, long_text), (None, "b")]
    snapshots = [
        create_documents_df(spark, rows, "old", "status", schema=TEXTS_SCHEMA)
        for rows in (old, new)
    ]
    select_exprs = (
        "doc_id",
        "status",
        "size(removed) as gone",
        "size(added) as new",
        "likeness",
    )
    assert collect_tuples(compare_snapshots(*snapshots).selectExpr(*select_exprs)) == [
        (1, "unchanged", 0, 0, 1.0),
        (2, "deleted", 100, 0, 0.0),
        (3, "changed", 0, 1, 0.0),
        (4, "created", 0, 0, 1.0),
        (5, "created", 0, 100, 0.0),
    ]
    assert compare_snapshots(*(df.limit(0) for df in snapshots)).isEmpty()
