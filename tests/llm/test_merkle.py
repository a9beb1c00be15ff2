"""Tests for bitmap ranks and the Merkle manifest against sorted lists and a recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.corpus import create_documents_df, random_text
from tests.support import assert_same_rows, create_df, collect_tuples
from thumbscope.llm.bitmap_rank import build_rank_index, with_rank
from thumbscope.llm.merkle import Manifest, build_manifest, root_from_proof, leaf_digest
from thumbscope.runtime import materialize
from thumbscope.sources.store import TableStore

CORPUS_SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list]]:
    """Return the Merkle root and each input node's proof as (left, right) siblings per level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    chunks = [nodes[start : start + 8] for start in range(0, len(nodes), 8)]
    root, proofs = build_merkle_tree([sha256_hex(*chunk) for chunk in chunks])
    return root, [
        [(chunk[:i], chunk[i + 1 :]), *parent_proof]
        for chunk, parent_proof in zip(chunks, proofs)
        for i in range(len(chunk))
    ]


def brute_force_audit(rows: list[tuple], received: list[tuple]) -> list[dict]:
    """Verify ``received`` against the Merkle tree of ``rows``. Both follow ``CORPUS_SCHEMA``."""
    received_leaves = {row[0]: leaf(row) for row in received}
    langs = sorted(
        {row[2] for row in rows}, key=lambda x: (x is not None, (x or "").encode())
    )
    groups = [sorted(row for row in rows if row[2] == lang) for lang in langs]
    subtrees = [build_merkle_tree([leaf(row) for row in group]) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    audit_rows = []
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            digest, siblings = received_leaves[row[0]], []
            for left, right in leaf_proof + subroot_proof:
                digest = sha256_hex(*left, digest, *right)
                siblings = siblings + left + right
            entry = {
                "doc_id": row[0],
                "leaf": leaf(row),
                "subroot": subroot,
                "root": root,
            }
            verification = {"folded_root": digest, "verified": digest == root}
            audit_rows.append(
                entry | {"proof_sha256": sha256_hex(*siblings)} | verification
            )
    return audit_rows


def make_corpus(sizes: dict, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-9_000, 9_000), len(langs))
    return [
        (n, "web", lang, n % 7 or None, random_text(rng, 3, "cc"))
        for n, lang in zip(ids, langs)
    ]


def test_ranks_dense_sparse_and_boundary_ids(spark, no_broadcast):
    rng = random.Random(1)
    groups = {
        "dense": [*range(-70, 4_200), *rng.sample(range(8_000, 20_000), 500)],
        "scattered": [-(2**63), 2**63 - 1, -1, 0, 63, 64, 4_095, 4_096],
    }
    groups["scattered"] += [
        rng.randrange(1 << bits, 2 << bits) for bits in [*range(13, 62)] * 3
    ]
    keys = [(group, n) for group, ids in groups.items() for n in ids]
    unknown_keys = [("dense", 4_200), ("dense", 5_000), ("dense", None), ("other", 0)]
    indexed_df = create_df(
        spark, [*keys, *keys[:9], ("dense", None)], "group string, id long"
    )
    query_df = create_df(
        spark, sorted(set(keys)) + unknown_keys, "group string, id long"
    )
    ranked = collect_tuples(
        with_rank(query_df, materialize(build_rank_index(indexed_df)))
    )
    expected = {
        (g, n): rank
        for g, ids in groups.items()
        for rank, n in enumerate(sorted(set(ids)))
    }
    assert {row[:2]: row[2] for row in ranked} == expected | dict.fromkeys(unknown_keys)


def test_saved_manifest_detects_exactly_the_modified_rows(spark, tmp_path):
    # The last two group keys sort differently by UTF-8 bytes than by UTF-16 code units.
    sizes = {
        "en": 513,
        None: 9,
        "": 1,
        "B": 8,
        "a": 64,
        "b": 65,
        "é": 2,
        "￮": 1,
        "😀": 17,
    }
    rows = make_corpus(sizes)
    rows[:3] = [
        (*row[:4], text) for row, text in zip(rows, (None, "", "long " * 200_000))
    ]
    received = [
        (*row[:4], "changed") if n % 5 == 0 else row for n, row in enumerate(rows)
    ]
    store = TableStore(spark, str(tmp_path))
    build_manifest(create_df(spark, rows, CORPUS_SCHEMA).repartition(5)).save(store)

    manifest = Manifest.load(store)
    received_df = create_df(spark, received, CORPUS_SCHEMA)
    audit_df = materialize(manifest.audit(received_df))
    expected = brute_force_audit(rows, received)
    assert_same_rows(audit_df.drop("proof"), expected)
    assert sum(not row["verified"] for row in expected) == 136

    with_proofs_df = received_df.join(audit_df.select("doc_id", "proof"), "doc_id")
    assert (
        with_proofs_df.filter(
            root_from_proof(leaf_digest(), "proof") != manifest.root
        ).count()
        == 136
    )


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 1, "de": 1}])
def test_single_node_is_not_rehashed(spark, sizes):
    rows = make_corpus(sizes)
    docs = create_df(spark, rows, CORPUS_SCHEMA)
    assert_same_rows(
        build_manifest(docs).audit(docs).drop("proof"), brute_force_audit(rows, rows)
    )


def test_audit_handles_duplicates_conflicting_ids_and_unknown_rows(spark):
    min_hash_row, conflicting_row = sorted(
        [(2, None, "en", 1, "x"), (2, None, "en", 1, "y")], key=leaf
    )
    first_row = (1, None, "en", None, None)
    null_id_row = (None, "web", "en", 1, "z")
    rows = [first_row, first_row, min_hash_row, conflicting_row, null_id_row]
    manifest = build_manifest(
        create_documents_df(
            spark, rows, "group", "id", "leaf", "rank", schema=CORPUS_SCHEMA
        )
    )
    assert manifest.root == sha256_hex(leaf(first_row), leaf(min_hash_row))

    changed_lang_row = (1, None, "de", None, None)
    unknown_row = (3, None, "en", 1, "x")
    audit_df = manifest.audit(
        create_documents_df(
            spark, [*rows, changed_lang_row, unknown_row], "proof", schema=CORPUS_SCHEMA
        )
    )
    assert collect_tuples(audit_df, "doc_id", "leaf", "verified") == [
        (None, None, False),
        (1, None, False),
        (1, leaf(first_row), True),
        (1, leaf(first_row), True),
        (2, leaf(min_hash_row), False),
        (2, leaf(min_hash_row), True),
        (3, None, False),
    ]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    empty_df = create_df(spark, [], CORPUS_SCHEMA)
    manifest = build_manifest(empty_df)
    assert manifest.root is None and manifest.audit(empty_df).count() == 0
    assert collect_tuples(
        manifest.audit(create_df(spark, make_corpus({"en": 1}), CORPUS_SCHEMA)),
        "verified",
    ) == [(False,)]
