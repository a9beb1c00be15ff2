"""Tests for the tokenization, hashing and connected components shared by several operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import create_df, collect_tuples
from thumbscope.llm.components import smallest_reachable
from thumbscope.llm.words import shingle_sets, split_words
from thumbscope.runtime import staging

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbé好\0 \t\n\x0b\x1c\xa0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_words_and_shingles_match_python_split(texts, width):
    words_per_text = [(text or "").encode().lower().split() for text in texts]
    actual = split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], fold_case=True
    )
    all_words = [word for words in words_per_text for word in words]
    assert [
        actual.data[start:end] for start, end in zip(actual.starts, actual.ends)
    ] == all_words
    assert (
        len(set(zip(all_words, actual.hashes())))
        == len(set(all_words))
        == len(set(actual.hashes()))
    )

    expected_sets = [
        set(zip(*(w[n:] for n in range(min(width, len(w)))))) for w in words_per_text
    ]
    shingles, offsets = shingle_sets(actual, width)
    assert np.diff(offsets).tolist() == [
        len(shingle_set) for shingle_set in expected_sets
    ]
    assert len(set(shingles)) == len(set().union(*expected_sets))


def test_connected_components_with_path_star_and_duplicate_edges(spark, no_broadcast):
    path = random.Random(0).sample(range(-10, 30), 20)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        (50, 51),
        (51, 50),
        (7, 7),
    ]
    expected = corpus.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with staging(spark, "test") as stage:
        actual = collect_tuples(
            smallest_reachable(create_df(spark, edges, "a bigint, b bigint"), stage)
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
