"""Tests for source mixing: per-source targets, upsampling and Pareto sampling."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import create_documents_df, random_text
from tests.support import create_df, collect_dicts, collect_tuples
from thumbscope.llm.mixing import measure, plan_mix
from thumbscope.llm.sampling import uniform
from thumbscope.runtime import materialize

WEIGHTS_SCHEMA = "source string, weight double"


def test_mix_redistributes_excess_from_capped_sources_and_approximates_targets(
    spark, either_join
):
    rng = random.Random(8)
    sizes = {
        "tiny": [10] * 10,
        "small": [100] * 50,
        None: [50, 150] * 200,
        "unlisted": [900],
    }
    sizes |= {"big": [30_000, *range(10, 230), 3_710], "blank": [0]}
    texts = [
        (random_text(rng, n), source)
        for source, counts in sizes.items()
        for n in counts
    ]
    rows = [(n, *row) for n, row in enumerate(texts)] + [(None, None, "big")] * 2
    schema = "doc_id bigint, text string, source string"
    docs_df = create_documents_df(
        spark, rows, "size", "copies", "row", "document", schema=schema
    )
    weights = {
        "tiny": 5.0,
        "small": 1.0,
        None: 3.0,
        "big": 1.0,
        "blank": 9.0,
        "gone": 9.0,
    }

    doc_stats_df = materialize(measure(docs_df).drop("text"))
    mix = plan_mix(doc_stats_df, create_df(spark, weights.items(), WEIGHTS_SCHEMA))
    allocations = collect_dicts(mix.allocate(doc_stats_df))
    # Of 106,000 words, tiny is capped at 300 and small at 15,000, leaving 90,700 to split 3:1.
    targets = {
        "tiny": 300,
        "small": 15_000,
        None: 68_025,
        "big": 22_675,
        "blank": 0,
        "unlisted": 0,
    }
    assert {row["source"]: row["target"] for row in allocations} == pytest.approx(
        targets
    )
    for source, target in targets.items():
        source_rows = [row for row in allocations if row["source"] == source]
        assert sum(row["copies"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
        assert (
            max(row["copies"] for row in source_rows)
            <= min(row["copies"] for row in source_rows) + 1
            <= 4
        )

    mixed_df = mix.apply(docs_df.repartition(3))
    assert mixed_df.dtypes == docs_df.dtypes
    expected_copies = {
        (row["doc_id"], "extra"): row["copies"] for row in allocations if row["copies"]
    }
    assert Counter(collect_tuples(mixed_df, "doc_id", "copies")) == expected_copies


def test_sample_has_fixed_size_and_is_proportional_to_preference(spark):
    preference_expr = "array(1D, 2D, 5D, null)[id % 4] as preference"
    doc_stats_df = spark.range(20_000).selectExpr(
        "id doc_id", "'only' source", "7 size", preference_expr
    )
    mix = plan_mix(
        doc_stats_df, create_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA), share=1.3
    )
    extra_copies_df = (
        mix.allocate(doc_stats_df).groupBy("preference").agg(F.sum(col("copies") - 1))
    )
    counts = [n for _, n in collect_tuples(extra_copies_df)]
    assert sum(counts) == 6_000
    assert counts == pytest.approx([0, 750, 1_500, 3_750], abs=90)


def test_sampling_rate_is_independent_of_document_length(spark):
    size_expr = "bigint(pow(10, id % 4)) as size"
    doc_stats_df = spark.range(4_000).selectExpr(
        "id doc_id", "'only' source", size_expr, "1D preference"
    )
    mix = plan_mix(
        doc_stats_df, create_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA), share=0.4
    )
    copies_df = mix.allocate(doc_stats_df).groupBy("size").sum("copies")
    assert [n for _, n in collect_tuples(copies_df)] == pytest.approx([400] * 4, abs=10)


def test_sample_matches_pareto_ranking_and_duplicate_rows_tie(spark):
    preferences = {n: 1.0 + n % 5 for n in range(100)}
    rows = [(n, "only", 7, preference) for n, preference in preferences.items()] * 2
    doc_stats_df = create_df(
        spark, rows, "doc_id long, source string, size long, preference double"
    )
    mix = plan_mix(
        doc_stats_df,
        create_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA),
        share=1 + 51 / 200,
    )

    def to_odds(probability: float) -> float:
        return probability / (1 - probability)

    draws = dict(
        collect_tuples(doc_stats_df.select("doc_id", uniform("doc_id", "pareto")))
    )
    ranked_ids = sorted(
        draws, key=lambda n: to_odds(draws[n]) / to_odds(51 * preferences[n] / 600)
    )
    # The 51st row ties with its duplicate, so both are sampled.
    expected = [(n, 1 + (n in ranked_ids[:26])) for n in preferences] * 2
    assert collect_tuples(mix.allocate(doc_stats_df), "doc_id", "copies") == sorted(
        expected
    )
