"""Test the n-gram index and tile assignment used by title search. All titles are synthetic."""

from __future__ import annotations

import random
from itertools import combinations, islice, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import create_df, plan_metric, collect_tuples
from thumbscope.operators.gram_index import TILE_KEYS, cheapest_grams, assign_tiles
from thumbscope.operators.title_search import TitleBlock, best_matches, lcs_length

SHORT_TEXT_STRATEGY = st.text("ab c", min_size=1, max_size=14)


def create_join_inputs(spark, query_titles: list[str], indexed_titles: list[str]):
    return (
        create_df(spark, zip(query_titles), "expected string"),
        create_df(spark, enumerate(indexed_titles), "match_id bigint, actual string"),
    )


def random_titles(n_words: int, count: int, seed: int) -> list[str]:
    rng = random.Random(n_words)
    words = [
        "".join(rng.choices("aeioubcdgklmnrst", k=rng.randint(4, 8)))
        for _ in range(150)
    ]
    rng.seed(seed)
    return [" ".join(rng.sample(words, n_words)) for _ in range(count)]


@pytest.mark.parametrize("count", [1, 3, 7, 8])
def test_cheapest_grams_matches_brute_force_minimum(count):
    def are_disjoint(grams) -> bool:
        sorted_grams = sorted(grams, key=lambda gram: gram[1])
        return all(
            start + extra_len < next_start
            for (extra_len, start), (_, next_start) in pairwise(sorted_grams)
        )

    grams = [
        (extra_len, start) for extra_len in range(3) for start in range(7 - extra_len)
    ]
    choices = [choice for choice in combinations(grams, count) if are_disjoint(choice)]
    for seed in range(20):
        costs = np.random.default_rng(seed).integers(9, size=(3, 7))
        selected = cheapest_grams(costs, count)
        if not choices:
            assert selected is None
            continue
        assert tuple(sorted(selected)) in choices
        assert sum(costs[g] for g in selected) == min(
            sum(costs[g] for g in choice) for choice in choices
        )


def test_cheapest_grams_uses_separate_costs_per_selection():
    grams = [
        (extra_len, start) for extra_len in range(3) for start in range(7 - extra_len)
    ]
    choices = [
        (left, right) for left in grams for right in grams if sum(left) < right[1]
    ]
    for seed in range(20):
        costs = np.random.default_rng(seed).integers(9, size=(2, 3, 7))
        totals = {
            choice: costs[0][choice[0]] + costs[1][choice[1]] for choice in choices
        }
        assert totals[tuple(cheapest_grams(costs, 2))] == min(totals.values())


@given(SHORT_TEXT_STRATEGY, SHORT_TEXT_STRATEGY)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        best_if_skipped = max(lengths[i, j + 1], lengths[i + 1, j])
        lengths[i + 1, j + 1] = max(
            best_if_skipped, lengths[i, j] + (left[i] == right[j])
        )
    assert lcs_length(left, right) == lengths[-1, -1]


@settings(deadline=None)
@given(
    SHORT_TEXT_STRATEGY,
    st.lists(SHORT_TEXT_STRATEGY, max_size=30),
    st.sampled_from([0.3, 0.6, 0.85, 1.0]),
)
def test_title_block_returns_first_best_match(title, indexed_titles, threshold):
    ratios = [brute_force.ratio(title, candidate) for candidate in indexed_titles]
    best_ratio = max(ratios, default=0)
    expected = (
        (ratios.index(best_ratio), best_ratio) if best_ratio >= threshold else None
    )
    assert TitleBlock(indexed_titles).best(title, threshold) == expected


@pytest.mark.parametrize("threshold", [0.4, 0.75, 0.85, 0.95])
def test_all_pairs_meeting_threshold_share_a_tile(spark, threshold):
    rng = random.Random(7)

    def add_typos(title: str) -> str:
        letters = list(title)
        for _ in range(rng.randint(0, round(2.2 * (1 - threshold) * len(title)))):
            pos = rng.randrange(len(letters) + 1)
            is_deletion = rng.random() < 0.4
            letters[pos : pos + is_deletion] = (
                [] if is_deletion else [rng.choice("xyz")]
            )
        return "".join(letters) or "x"

    base_titles = [
        "".join(rng.choices("abcdefghijklm ", k=rng.randint(1, 45))) for _ in range(150)
    ]
    pairs = [rng.sample([title, add_typos(title)], 2) for title in base_titles * 4]
    query_titles, indexed_titles = (sorted(set(side)) for side in zip(*pairs))
    probes, postings = assign_tiles(
        *create_join_inputs(spark, query_titles, indexed_titles),
        threshold,
        block_titles=5,
    )
    candidates = set(
        collect_tuples(
            probes.join(postings, list(TILE_KEYS))
            .select("expected", "actual")
            .distinct()
        )
    )
    matches = {
        (left, right)
        for left, right in pairs
        if brute_force.ratio(left, right) >= threshold
    }
    assert len(matches) > 200 and matches <= candidates
    assert threshold < 0.8 or len(candidates) < 0.1 * len(query_titles) * len(
        indexed_titles
    )


@pytest.mark.parametrize("threshold", [0.7, 0.85])
def test_candidates_include_matches_with_maximally_shifted_grams(spark, threshold):
    """Each pair has unique base characters and uses its full edit budget to shift them."""
    letters = map(chr, range(0x4E00, 0x9FFF))
    pairs = []
    for size in range(3, 45):
        max_edits = int(2 * size * (1 - threshold) / threshold - 1e-9)
        for pos, n_deletions in product(
            (0, size // 2, size), (0, max_edits // 2, max_edits)
        ):
            common = "".join(islice(letters, size))
            query_title = (
                common[: size - pos] + "x" * n_deletions + common[size - pos :]
            )
            pairs.append(
                (
                    query_title,
                    common[:pos] + "y" * (max_edits - n_deletions) + common[pos:],
                )
            )
    assert all(brute_force.ratio(*pair) >= threshold for pair in pairs)
    probes, postings = assign_tiles(
        *create_join_inputs(spark, *zip(*pairs)), threshold, block_titles=1
    )
    candidates = (
        probes.join(postings, list(TILE_KEYS)).select("expected", "actual").distinct()
    )
    assert set(pairs) <= set(collect_tuples(candidates))


def test_swapped_words_produce_no_candidates(spark):
    swapped = create_join_inputs(spark, ["abcdefgh ijklmnop"], ["ijklmnop abcdefgh"])
    probes, postings = assign_tiles(*swapped, 0.85, block_titles=100)
    assert probes.isEmpty() and postings.isEmpty()


@pytest.mark.parametrize("n_words", [3, 5])
def test_shuffle_records_scale_roughly_linearly_with_title_count(
    spark, no_broadcast, n_words
):
    tile_records, total_records = [], []
    for n in (1000, 2000):
        with plan_metric(
            spark, "Exchange", "shuffle records written"
        ) as shuffle_records:
            tables = create_join_inputs(
                spark,
                random_titles(n_words, n, seed=1),
                random_titles(n_words, n, seed=2),
            )
            best_matches(*tables, 0.85, block_titles=20).collect()
        tile_records.append(max(shuffle_records))
        total_records.append(sum(shuffle_records))
    assert tile_records[1] < 2.5 * tile_records[0]
    assert total_records[1] < 2.5 * total_records[0]


@pytest.mark.parametrize("n_words", [3, 12])
def test_pruning_scores_fewer_than_one_title_per_query_on_average(n_words):
    block = TitleBlock(random_titles(n_words, 2000, seed=1))
    for title in random_titles(n_words, 2000, seed=2):
        block.best(title, 0.85)
    assert block.scored < 2000
