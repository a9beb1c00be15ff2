"""Tests that sparse suffix array deduplication matches a brute-force index of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import create_documents_df, random_text, random_words
from tests.support import collect_dicts, collect_tuples
from thumbscope.llm.batches import BATCH_BYTES_CONFIG_KEY
from thumbscope.llm.passages import remove_repeated_passages
from thumbscope.llm.suffixes import WindowConfig
from thumbscope.runtime import settings

RESULT_COLUMNS = ("doc_id", "text", "n_words", "n_repeated_words", "n_removed_words")


def brute_force_dedup(texts: list[str], window_size: int) -> list[tuple]:
    window_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - window_size + 1):
            window_index[tuple(words[start : start + window_size])].append(
                (doc_id, start)
            )
    for occurrences in (
        positions for positions in window_index.values() if len(positions) > 1
    ):
        for rank, (doc_id, start) in enumerate(occurrences):
            repeated[doc_id].update(range(start, start + window_size))
            removed[doc_id].update(range(start, start + window_size) if rank else ())
    rows = []
    for n, text in enumerate(texts):
        tokens = re.findall(r"\S+\s*", text)
        deduped_text = "".join(
            token for i, token in enumerate(tokens) if i not in removed[n]
        )
        leading_space = text[: len(text) - len(text.lstrip())]
        rows.append(
            (
                n,
                leading_space + deduped_text,
                len(tokens),
                len(repeated[n]),
                len(removed[n]),
            )
        )
    return rows


@pytest.mark.parametrize("slice_rows, batch_bytes", [(10**6, "1m"), (5, "3k")])
def test_overlapping_repeats_match_brute_force_across_slice_and_batch_sizes(
    spark, slice_rows, batch_bytes
):
    rng = random.Random(5)
    tokens = [word + space for word in "abé" for space in (" ", " ", "\n\t")]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(70))) for _ in range(120)]
    texts += [" a" * 40, "a b " * 30]
    docs_df = create_documents_df(spark, enumerate(texts))
    with settings(spark, {BATCH_BYTES_CONFIG_KEY: batch_bytes}):
        actual = collect_tuples(
            remove_repeated_passages(docs_df, WindowConfig(8, 3), slice_rows),
            *RESULT_COLUMNS,
        )
    assert actual == brute_force_dedup(texts, 8)


def test_applies_fifty_word_threshold_and_handles_edge_cases(spark, no_broadcast):
    rng = random.Random(6)
    passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    texts = [f"a{n} {passage} b{n} {short_passage} c{n}" for n in range(700)]
    texts += [
        " ".join([*random_words(rng, 200_000), passage]),
        passage.upper(),
        "",
        " \n",
    ]
    edge_cases = [(900, None), (None, passage), (0, texts[0])]
    docs_df = create_documents_df(
        spark, [*enumerate(texts), *edge_cases], "version", "spans", "row", "n_words"
    )

    deduped_df = remove_repeated_passages(docs_df)
    rows = collect_dicts(deduped_df)
    expected = brute_force_dedup(texts, 50)
    expected += [(900, None, 0, 0, 0), (None, passage, 50, 0, 0), expected[0]]
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in rows
    ) == Counter(expected)
    (second_doc,) = (row for row in rows if row["doc_id"] == 1)
    assert second_doc["removed_spans"] == [{"start": 1, "end": 51}]
    assert second_doc["version"] == second_doc["spans"] == second_doc["row"] == "extra"


def test_finds_repeats_extending_beyond_boilerplate_across_slices(spark):
    rng = random.Random(7)
    boilerplate = random_text(rng, 40)
    line = random_text(rng, 7)
    texts = [
        f"{random_text(rng, 20)} {boilerplate} {random_text(rng, 20)}"
        for _ in range(150)
    ]
    # Duplicate one 50-word and one 49-word window at each offset around the boilerplate.
    for offset in range(11):
        texts.append(" ".join(texts[offset].split()[20 - offset : 70 - offset]))
        texts.append(
            " ".join(["quoted", *texts[20 + offset].split()[20 - offset : 69 - offset]])
        )
    texts += [
        f"own{n} " + f"{line}\n" * (5 + n) + f"own{n} " + f"{line}\n" * 8
        for n in range(20)
    ]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)), slice_rows=4
    )
    expected = brute_force_dedup(texts, 50)
    assert [row[-1] for row in expected[150:172]] == [50, 0] * 11
    assert collect_tuples(deduped_df, *RESULT_COLUMNS) == expected


def test_periodic_repeats_match_brute_force_across_periods_and_phases(spark):
    rng, texts = random.Random(8), []
    for _ in range(300):
        pattern = rng.choices("abcdefgh", k=rng.randint(1, 9))
        runs = [
            (pattern * 40)[rng.randrange(9) :][: rng.randrange(30)] for _ in range(2)
        ]
        texts.append(
            " ".join([*runs[0], *random_words(rng, rng.randrange(3)), *runs[1]])
        )
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)), WindowConfig(8, 3), slice_rows=5
    )
    assert collect_tuples(deduped_df, *RESULT_COLUMNS) == brute_force_dedup(texts, 8)
