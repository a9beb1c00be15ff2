"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import create_documents_df, random_text, random_words
from tests.support import create_df, collect_tuples
from thumbscope.llm import deobfuscation
from thumbscope.llm.character_model import CharacterModel
from thumbscope.llm.deobfuscation import MAX_GAP, deobfuscate, restore_batch, viterbi
from thumbscope.llm.letters import normalize_code_points, to_strings
from thumbscope.llm.toxicity import candidate_terms, fit_toxicity_model

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("idiot", "stupid", "worthless")
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$tup1d": "stupid",
    "s t u p i d": "stupid",
    "I.D.I.O.T": "IDIOT",
    "stuuuuupid": "stupid",
    "w0rthlesssss": "worthless",
    "5 - t - u - p - ! - d": "stupid",
    "iiddiioott": "idiot",
    "id iot": "idiot",
    "st upid": "stupid",
    "worth-less": "worthless",
    "s/t/u/p/i/d": "stupid",
}


def make_text_with(rng: random.Random, extra_words: list[str]) -> str:
    words = random_words(rng, rng.randint(5, 150)) + extra_words
    return " ".join(rng.sample(words, len(words)))


def make_corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    insult_counts = {n: 0 if n % 5 else 1 + n % 2 for n in range(1000)}
    return [
        (n, make_text_with(rng, rng.sample(INSULTS, count)))
        for n, count in insult_counts.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(800)] + [
        (0, 1),
        (801, None),
        (None, 1),
        (-1, 0),
    ]
    rows = [*make_corpus(1), make_corpus(1)[0], (-1, None), (None, "")]
    return fit_toxicity_model(
        create_documents_df(spark, rows, "weight"),
        create_df(spark, labels, LABELS_SCHEMA),
    )


def test_deobfuscate_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    plain_texts = [
        "",
        "Kalo, mine!\n\nSuta 2024 + 3.5 (rippo) 好 👍",
        "kalo!! ... ---",
        "well-known",
    ]
    expected = {
        f"kalo {obfuscated} mine": f"kalo {word} mine"
        for obfuscated, word in OBFUSCATIONS.items()
    }
    expected |= {text: text for text in plain_texts} | {None: "", "1d10t": "idiot"}
    restored_df = deobfuscate(
        create_documents_df(spark, enumerate(expected), "restored"), model.characters
    )
    assert dict(collect_tuples(restored_df, "text", "restored")) == expected


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    lengths = np.array([6, 1, 4])
    outputs = rng.choice([*map(ord, "kalomi ")], (11, 4)).astype(np.uint32)
    costs = np.where(
        rng.random((11, 4)) < [0, 0.4, 0.4, 0.6], np.inf, 3 * rng.random((11, 4))
    )

    def compute_path_cost(start: int, arcs) -> float:
        history, total = np.array([32], np.uint64), 0.0
        for column, arc in enumerate(arcs, start):
            symbol = outputs[column, [arc]].astype(np.uint64)
            total = total + costs[column, arc]
            if total < np.inf and arc < 3 and not symbol == history & 0xFFFF == 32:
                total += model.characters.surprisal(history, symbol)[0]
                history = history << 16 | symbol
        return total

    best_arcs = viterbi(outputs, costs, lengths, model.characters)
    for start, length in zip((0, 6, 7), lengths):
        arcs = (
            np.flatnonzero(np.isfinite(row)) for row in costs[start : start + length]
        )
        min_cost = min(
            compute_path_cost(start, path) for path in itertools.product(*arcs)
        )
        assert compute_path_cost(
            start, best_arcs[start : start + length]
        ) == pytest.approx(min_cost)


def restore_texts(texts: list[str], characters: CharacterModel) -> list[str]:
    return to_strings(*restore_batch(pa.array(texts), characters)[:2], MAX_GAP)


def test_deobfuscation_is_independent_of_offset_in_long_word(model):
    prefixes = [padding * n for padding in (",", "x;") for n in range(301)]
    for obfuscated, word in (("s-t-u-p-1-d", "stupid"), ("1-d-1-0-t", "idiot")):
        actual = restore_texts(
            [prefix + obfuscated for prefix in prefixes], model.characters
        )
        assert actual == [prefix + word for prefix in prefixes]


def plain_viterbi(outputs, costs, lengths, characters: CharacterModel) -> list[int]:
    """Run Viterbi decoding on each lattice without chunking or vectorization."""
    best_arcs = []
    for length in lengths:
        paths = {32: (0.0, [])}
        for column in range(len(best_arcs), len(best_arcs) + length):
            prev_paths, paths = paths, {}
            for history, (total, arcs) in prev_paths.items():
                for arc in np.flatnonzero(np.isfinite(costs[column])):
                    state, cost = history, total + costs[column, arc]
                    symbol = int(normalize_code_points(outputs[column, arc]))
                    if arc < 3 and not symbol == history & 0xFFFF == 32:
                        cost += characters.surprisal(*np.uint64([[history], [symbol]]))[
                            0
                        ]
                        state = (history << 16 | symbol) % 2**64
                    paths[state] = min(
                        paths.get(state, (np.inf,)), (cost, [*arcs, arc])
                    )
        best_arcs += min(paths.values())[1]
    return best_arcs


def test_chunked_decoding_matches_whole_word_decoding(model, monkeypatch):
    rng = random.Random(5)
    parts = ["1d10t", "$tup1d", "w0rthlesss", "kalomine", "su", "ri.p.o"]
    texts = ["".join(rng.choices(parts, k=count)) for count in (1, 3, 10, 30, 60)]
    chunked_result = restore_texts(texts, model.characters)
    monkeypatch.setattr(deobfuscation, "decode", plain_viterbi)
    assert chunked_result == restore_texts(texts, model.characters) != texts


def test_decoding_breaks_ties_by_first_candidate_letter(model):
    untrained_model = CharacterModel.from_counts(np.zeros_like(model.characters.counts))
    assert restore_texts(["ab1cdefg", "ab1c"], untrained_model) == ["abicdefg", "abic"]


def test_candidate_terms_keep_all_discriminative_terms(spark):
    rng = random.Random(6)
    toxic_words = ["".join(rng.choices("qwxzyvjg", k=9)) for _ in range(400)]
    texts = [
        " ".join(toxic_words[n % 10 :: 10]) if n < 150 else random_text(rng, 20)
        for n in range(300)
    ]
    rows = [(text, n < 150) for n, text in enumerate(texts)]
    terms = candidate_terms(
        create_df(spark, rows, "plain string, is_toxic boolean")
    ).terms
    assert len(terms) > 2_000 and {f" {word} " for word in toxic_words} <= set(terms)


def test_classifies_held_out_texts_with_and_without_obfuscation(spark, model):
    rng = random.Random(3)
    obfuscated_texts = [
        make_text_with(rng, [obfuscated]) for obfuscated in OBFUSCATIONS
    ]
    toxic_texts = [
        *obfuscated_texts,
        random_text(rng, 200_000) + " idiot",
        "x1" * 20_000 + " stupid",
    ]
    edge_cases = [(None, None), (1, ""), (1, "")]
    rows = [
        *make_corpus(2),
        *((-5 * n, text) for n, text in enumerate(toxic_texts, 1)),
        *edge_cases,
    ]
    scores = collect_tuples(
        model.score(create_documents_df(spark, rows, "score")), "doc_id", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [
        n for n, score in scores if (score >= 0.5) != (n is not None and n % 5 == 0)
    ] == []


@pytest.mark.parametrize("rows", [[], [(1, "kalo 1d10t")]])
def test_predicts_non_toxic_without_positive_labels(spark, rows):
    docs_df = create_documents_df(spark, rows)
    labels_df = create_df(spark, [(1, 0)], LABELS_SCHEMA)
    scores = collect_tuples(
        fit_toxicity_model(docs_df, labels_df).score(docs_df), "score"
    )
    assert [score < 0.5 for (score,) in scores] == [True] * len(rows)
