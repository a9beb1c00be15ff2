"""Tests for quality filtering by importance resampling. The low-quality text is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, count

from tests.llm.corpus import create_documents_df, random_text, random_words
from tests.support import create_df, collect_tuples
from thumbscope.llm.quality import gumbel_top_k, resample_by_quality
from thumbscope.llm.sampling import uniform

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(rng: random.Random, variant: int) -> str:
    words = random_words(rng, rng.randint(20, 200))
    return [" ".join(w + "$$$" for w in words), " | ".join(words), f"{words[0]} " * 60][
        variant % 3
    ]


def test_drops_unlabelled_low_quality_text_and_keeps_clean_text_of_any_length(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            (
                random_text(rng, rng.randint(5, 300))
                if n % 7
                else make_low_quality_text(rng, n)
            ),
        )
        for n in range(700)
    ]
    clean_prefix_text = (
        random_text(rng, 300) + " " + " | ".join(random_words(rng, 3000))
    )
    edge_cases = [
        (700, None),
        (701, ""),
        (702, random_text(rng, 200_000)),
        (None, random_text(rng, 99)),
        rows[1],
    ]
    labels = [(n, int(n % 7 > 0)) for n in range(300)] + [
        (1, 1),
        (301, None),
        (None, 0),
        (9999, 1),
    ]
    docs_df = create_documents_df(
        spark,
        [*rows, *edge_cases, (703, clean_prefix_text)],
        "log_weight",
        "row",
        "is_good",
    )

    sample = resample_by_quality(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    decisions = collect_tuples(sample.decisions, "doc_id", "kept", "log_weight")
    assert [n for n, is_kept, _ in decisions if not is_kept] == [*range(0, 700, 7), 703]
    assert [weight for n, _, weight in decisions if n in (700, 701)] == [0, 0]
    filtered_df = sample.keep(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [(n, "extra") for n, is_kept, _ in decisions if is_kept]
    assert collect_tuples(filtered_df, "doc_id", "log_weight") == expected


def test_weights_and_sample_match_reference_implementation(spark):
    def extract_ngrams(text: str) -> list:
        raw_tokens = re.findall(r"\w+|[!?]+", text.lower())
        tokens = [
            "<echo>" if token == prev else token
            for prev, token in zip([None, *raw_tokens], raw_tokens)
        ]
        return [*tokens, *zip([None, *tokens], tokens)]

    rng = random.Random(2)
    word_weights = ([5, 5, 5, 1, 0], [1, 1, 1, 4, 4])
    vocabulary = ["ka", "Lo", "lo", "mi!", "??"]
    texts = [
        " ".join(rng.choices(vocabulary, word_weights[n % 2], k=rng.randrange(40)))
        for n in range(100)
    ]
    raw_counts, target_counts = (
        Counter(g for text in corpus for g in extract_ngrams(text))
        for corpus in (texts, texts[::2])
    )
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((target_counts[ngram] + 20) / (n * scale + 20))
        for ngram, n in raw_counts.items()
    }
    log_weights = [
        sum(map(log_ratios.get, ngrams)) * 128 / (len(ngrams) / 2 + 16)
        for ngrams in map(extract_ngrams, texts)
    ]

    docs_df = create_documents_df(spark, enumerate(texts))
    draws = collect_tuples(docs_df.select("doc_id", uniform("doc_id", "gumbel")))
    ranked = sorted(
        (log_weights[n] - math.log(-math.log(draw)), n) for n, draw in draws
    )
    labels_df = create_df(spark, [(n, 1 - n % 2) for n in range(100)], LABELS_SCHEMA)
    decisions_df = resample_by_quality(docs_df, labels_df, keep_share=0.3).decisions
    assert [row[1] for row in collect_tuples(decisions_df)] == pytest.approx(
        log_weights, abs=1e-3
    )
    assert collect_tuples(decisions_df.filter("kept"), "doc_id") == sorted(
        (n,) for _, n in ranked[-30:]
    )


def test_gumbel_top_k_samples_exactly_k_rows_in_proportion_to_weight(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id as doc_id", f"id % 2 * {math.log(3)}D as log_weight"
    )
    sample_stats_df = weights_df.filter(gumbel_top_k(weights_df, 1_000)).agg(
        count("*"), avg(col("doc_id") % 2)
    )
    assert tuple(sample_stats_df.first()) == (1_000, pytest.approx(0.75, abs=0.04))


def test_keeps_all_documents_without_labels_unless_keep_share_is_set(spark):
    docs_df = create_documents_df(spark, enumerate(["same words"] * 10))
    labels_df = create_df(spark, [], LABELS_SCHEMA)
    for keep_share, expected_count in ((None, 10), (0.3, 3), (0, 0)):
        assert (
            resample_by_quality(docs_df, labels_df, keep_share).keep(docs_df).count()
            == expected_count
        )
    assert (
        collect_tuples(
            resample_by_quality(create_documents_df(spark, []), labels_df).decisions
        )
        == []
    )
