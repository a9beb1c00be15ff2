"""Tests for MinHash near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    random_text,
    connected_components,
    random_words,
)
from tests.support import create_df, collect_tuples
from thumbscope.llm.families import find_dense_families, family_candidates
from thumbscope.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    star_edges,
)
from thumbscope.llm.prefix_filter import cross_group_candidates
from thumbscope.llm.signatures import minhash_signatures
from thumbscope.runtime import staging


def is_near_duplicate(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(60, size), dtype=np.uint64
    )
    full_sigs, subset_sigs = (
        minhash_signatures(np.sort(hashes[:, :n]).ravel(), np.full(60, n), 336)
        for n in (size, size * 3 // 5)
    )
    assert all(
        np.isin(sig, doc_hashes).all() for sig, doc_hashes in zip(full_sigs, hashes)
    )
    assert (full_sigs == subset_sigs).mean() == pytest.approx(0.6, abs=0.02)


def test_groups_match_brute_force_on_clusters_chains_and_edge_cases(
    spark, no_broadcast
):
    rng = random.Random(2)
    base = random_words(rng, 100)
    chain = [random_words(rng, 100)]
    boilerplate = random_text(rng, 70)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    long_text = random_words(rng, 150_000)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randrange(1, 8))) for _ in range(200)
    ]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(4, 25))}" for _ in range(120)
    ]
    texts += map(" ".join, [*chain, long_text, apply_random_edits(rng, long_text, 50)])
    texts += [None, None, "", " \n", "One", "oNE\t", "É", "é"]
    texts += ["a b c d e", "a b c d e f", "a b c d"]
    texts += [random_text(rng, 30)] * 150
    rng.shuffle(texts)

    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [set(zip(*(w[n:] for n in range(min(2, len(w)))))) for w in tokenized]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 0.5 < (len(shingles[a]) + 1) / (len(shingles[b]) + 1) < 2
        and is_near_duplicate(shingles[a], shingles[b])
    ]
    roots = connected_components(range(len(shingles)), edges)
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows, "kept", "bucket"), MinHashConfig(2)
    )
    assert collect_tuples(groups_df) == [
        (n, len(shingles[n]), root, n == root) for n, root in roots.items()
    ]


def test_star_edges_link_each_bucket_member_to_min_id_once(spark):
    members_df = spark.range(3_000).selectExpr(
        "id % 3 as bucket", "id div 3 as doc_id", "1000 count"
    )
    with staging(spark, "test") as stage:
        assert collect_tuples(star_edges(members_df, stage)) == [
            (0, n) for n in range(1, 1_000)
        ]


def test_prefix_filter_keeps_true_pairs_and_prunes_boilerplate_pairs(spark):
    rng = random.Random(3)
    shingles = [set(rng.sample(range(24), rng.randint(16, 22))) for _ in range(60)]
    shingles += [
        {*range(100, 130), *range(1000 * n, 1000 * n + 5)} for n in range(1, 200)
    ]
    rows = [
        (n, 0, n % 3, len(elements), hash((x,)))
        for n, elements in enumerate(shingles)
        for x in elements
    ]
    elements_df = create_df(
        spark, rows, "id long, version int, group long, size long, element long"
    )
    with staging(spark, "test") as stage:
        pairs = collect_tuples(cross_group_candidates(elements_df, 80, stage))
    candidates = {tuple(sorted(pair)) for pair in pairs}
    all_pairs = combinations(range(60), 2)
    true_pairs = {
        (a, b)
        for a, b in all_pairs
        if (a - b) % 3 and is_near_duplicate(shingles[a], shingles[b])
    }
    assert len(true_pairs) > 50 and true_pairs <= candidates
    assert all(b < 60 and (a - b) % 3 for a, b in candidates)


def random_binary_matrix(n_rows: int, n_cols: int) -> np.ndarray:
    return np.random.default_rng(5).integers(2, size=(n_rows, n_cols))


def pairs_within_hamming_distance(
    matrix: np.ndarray, max_distance: int
) -> list[tuple[int, int]]:
    distances = (matrix[:, None] != matrix[None]).sum(axis=2)
    return list(map(tuple, np.argwhere(np.triu(distances <= max_distance, 1)).tolist()))


def test_groups_match_brute_force_on_templated_texts(spark):
    choices = random_binary_matrix(400, 100)
    texts = [
        " ".join(
            f"a{n} b{n} pick{n}-{bit} c{n} d{n} e{n}" for n, bit in enumerate(bits)
        )
        for bits in choices
    ]
    # Each differing choice removes 2 of the 599 shingles from the intersection: 533 / 665 = 80.2%.
    edges = pairs_within_hamming_distance(choices, 33)
    roots = connected_components(range(len(texts)), edges)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), MinHashConfig(2)
    )
    assert len(edges) > 20 and collect_tuples(
        groups_df, "doc_id", "component_id"
    ) == list(roots.items())


def test_multi_block_family_yields_each_true_pair_once_with_few_false_positives(spark):
    choices = random_binary_matrix(300, 60)
    hashes = np.random.default_rng(6).integers(-(2**63), 2**63, size=(187, 2))
    shingles = [[*hashes[np.arange(60), bits], *hashes[60:, 0]] for bits in choices]
    groups = [min(n // 2, 100) for n in range(300)]
    # With two unique elements per set, 19 differing choices give Jaccard 168 / 210, exactly 80%.
    rows = [
        (n, groups[n], 189, [*map(int, elements)])
        for n, elements in enumerate(shingles)
    ]
    sets_df = create_df(
        spark, rows, "id long, group long, size long, elements array<long>"
    )
    with staging(spark, "test") as stage:
        hot_docs_df = sets_df.selectExpr("*", "0L as least_id", "300L as visitors")
        members_df = find_dense_families(hot_docs_df, stage, block_words=64 * 25)
        assert collect_tuples(members_df.select("block", "blocks_met").distinct()) == [
            (block, 12 if block < 8 else 8) for block in range(12)
        ]
        candidates = [
            tuple(sorted(pair))
            for pair in collect_tuples(family_candidates(sets_df, members_df, 80))
        ]
    true_pairs = {
        (a, b)
        for a, b in pairs_within_hamming_distance(choices, 19)
        if groups[a] != groups[b]
    }
    assert len(true_pairs) > 80 and true_pairs <= set(candidates)
    assert len(candidates) == len(set(candidates)) < 2 * len(true_pairs)
    assert all(groups[a] != groups[b] for a, b in candidates)


def test_chain_of_hot_posting_lists_is_not_a_dense_family(spark):
    postings_df = spark.range(2_000).selectExpr(
        "id", "explode(array(id div 50, id div 50 + 1)) as list"
    )
    hot_docs_df = postings_df.selectExpr(
        "id",
        "id as group",
        "10L as size",
        "greatest(list - 1, 0) * 50 as least_id",
        "99 visitors",
    )
    with staging(spark, "test") as stage:
        assert find_dense_families(hot_docs_df, stage).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(
    spark, either_join
):
    text = random_text(random.Random(4), 200)
    kept_rows = [
        (None, text),
        (None, text),
        (3, text + " more"),
        (7, None),
        (8, None),
        (9, "first"),
    ]
    dropped_rows = [(5, text), (5, text), (3, text + " more"), (9, None), (9, "second")]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, dropped_rows + kept_rows, "row", "count", "_block")
    )
    assert collect_tuples(deduped_df) == [
        (*row, "extra", "extra", "extra") for row in kept_rows
    ]
