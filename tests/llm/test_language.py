"""Tests for language identification on four synthetic languages; two share half their syllables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, create_documents_df, random_text
from tests.support import create_df, collect_dicts, collect_tuples
from thumbscope.llm.language import BUCKET_BITS, fit_language_model

LABELLED_SCHEMA = "text string, lang string"


def make_labelled_rows(seed: int, rows_per_lang: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (random_text(rng, rng.randint(1, max_words), lang), lang)
        for lang in list(SYLLABLES) * rows_per_lang
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(1, 600, 12),
        (None, "aa"),
        ("123", "digits"),
        ("kalo", None),
        ("", "bb"),
    ]
    return fit_language_model(create_df(spark, rows + rows[:50], LABELLED_SCHEMA))


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    rows = collect_dicts(
        model.identify(
            create_df(spark, make_labelled_rows(2, 500, 12), LABELLED_SCHEMA)
        )
    )
    is_correct = np.array([row["lang"] == row["lang_pred"] for row in rows])
    scores, rejected = (
        np.array([row[name] for row in rows]) for name in ("score", "rejected")
    )
    assert is_correct.mean() > 0.95
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.02)
    assert is_correct[~rejected].mean() > 0.985 > 0.85 > is_correct[rejected].mean()


def test_identify_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    long_text = f"{random_text(rng, 30_000, 'bb')} {random_text(rng, 200_000, 'cc')}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 👍"),
        (3, long_text),
        (4, "ΩΨΞ"),
        (4, "ΩΨΞ"),
    ]
    predictions_df = model.identify(create_documents_df(spark, rows, "score", "other"))
    results = collect_tuples(
        predictions_df, "doc_id", "lang_pred", "score", "rejected", "other"
    )
    assert results[:3] == [(n, "und", 0.0, True, "extra") for n in (None, 1, 2)]
    assert results[3][1] == "cc" and not results[3][3]
    assert results[4] == results[5] and results[4][3] and results[4][1] in SYLLABLES
    assert collect_tuples(model.identify(create_documents_df(spark, []))) == []


def test_predictions_are_independent_of_batching(model):
    texts = [text for text, _ in make_labelled_rows(4, 3, 9_000)]
    batch_logits, _ = model.logits(pa.array(texts))
    per_row_logits = np.vstack([model.logits(pa.array([text]))[0] for text in texts])
    assert batch_logits == pytest.approx(per_row_logits)


def ngram_buckets(text: str) -> list[int]:
    """Return hash buckets for the character n-grams (n = 1 to 4) of each space-padded word."""
    buckets = []
    for word in (f" {word} " for word in text.lower().split()):
        ngrams = (
            word[i : i + n] for n in range(1, 5) for i in range(len(word) - n + 1)
        )
        for ngram in filter(str.strip, ngrams):
            hashed = 0
            for character in ngram:
                hashed = ((hashed ^ hashed >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            buckets.append(hashed >> 32 - BUCKET_BITS)
    return buckets


def test_logits_equal_mean_embedding_times_head(model):
    texts = [text.title() for text, _ in make_labelled_rows(5, 3, 50)]
    expected = [
        model.embeddings[ngram_buckets(text)].mean(axis=0) @ model.head
        for text in texts
    ]
    assert model.logits(pa.array(texts))[0] == pytest.approx(
        np.array(expected), abs=1e-3
    )


def test_training_uses_all_subwords_of_long_text(spark):
    rng = random.Random(6)
    rows = [
        (f"{random_text(rng, 5_000, 'aa')} ωψξ", "aa"),
        (random_text(rng, 5_000, "bb"), "bb"),
    ]
    fitted_model = fit_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    assert all(
        fitted_model.embeddings[ngram_buckets(text)].any(axis=1).all()
        for text, _ in rows
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("kalo", "aa")], ("aa", 1.0))]
)
def test_training_with_zero_or_one_language(spark, rows, expected):
    fitted_model = fit_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    predictions_df = fitted_model.identify(create_documents_df(spark, [(1, "mine")]))
    assert collect_tuples(predictions_df, "lang_pred", "score") == [expected]
