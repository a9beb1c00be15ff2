"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute every document's signature in one scan. Documents with identical shingle sets are linked
   immediately, and only one representative goes to the next step.
2. Split the signatures into LSH bands. Pair each bucket's members with a single centre instead of
   with each other, so a document has at most one candidate per band regardless of bucket size.
3. Verify each candidate pair on its full shingle sets, then compute connected components.
4. A member that does not match the centre may still match another member, so run an exact prefix
   filter on the documents in buckets that still span multiple components.

Bucket sizes are not capped. A similar pair is missed only if its documents share no bucket. With
the default bands, the false negative rate is 1 in 80,000 at a Jaccard similarity of 0.8 and
1 in 10^8 at 0.85.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, isnull, struct

from thumbscope.llm.arrays import (
    binary_column,
    matrix_column,
    parent_indices,
    row_sums,
    mix64,
)
from thumbscope.llm.batches import Columns, map_batches
from thumbscope.llm.components import smallest_reachable, with_root
from thumbscope.llm.prefix_filter import cross_group_candidates
from thumbscope.llm.signatures import band_buckets, minhash_signatures
from thumbscope.llm.words import shingle_sets, split_words
from thumbscope.operators.joins import prefiltered_anti_join, prefiltered_join
from thumbscope.operators.selection import first_per_key
from thumbscope.runtime import Stage, materialize, staging

# Limit the batch size, since the signatures of short texts use far more memory than their words.
_SIGNATURE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. ``percent`` is the minimum Jaccard similarity of two shingle sets.

    The default bands suit a threshold of 80 or more; for a lower one, reduce ``rows_per_band``.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    rows_per_band: int = 7

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingle_words, bands and rows_per_band must be positive")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")


def _compute_lsh_buckets(
    ids: pa.Array, texts: pa.Array, rule: MinHashConfig
) -> Iterator[Columns]:
    """Yield each id with the size, 128-bit fingerprint and LSH buckets of its shingle set."""
    for start in range(0, len(texts), _SIGNATURE_BATCH_SIZE):
        batch = slice(start, start + _SIGNATURE_BATCH_SIZE)
        words = split_words(texts[batch], fold_case=True)
        shingles, offsets = shingle_sets(words, rule.shingle_words)
        hash_sums = np.column_stack(
            [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
        )
        fingerprints = binary_column(hash_sums, 16 * np.arange(len(offsets)))
        sizes = np.diff(offsets)
        buckets = band_buckets(
            minhash_signatures(shingles, sizes, rule.bands * rule.rows_per_band),
            rule.bands,
        )
        yield ids[batch], sizes, fingerprints, matrix_column(buckets)


def _similar_pairs(
    centres: pa.Array,
    members: pa.Array,
    left: pa.Array,
    right: pa.Array,
    rule: MinHashConfig,
) -> Iterator[Columns]:
    """Yield the pairs that meet the Jaccard threshold, comparing exact shingles, not hashes."""

    @lru_cache(maxsize=2)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(rule.shingle_words, len(words)))
                )
            )
        )

    def is_similar(left_set: set, right_set: set) -> bool:
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= rule.percent * (
            len(left_set) + len(right_set) - overlap
        )

    texts = zip(left.to_pylist(), right.to_pylist())
    is_match = pa.array(
        [is_similar(get_shingles(a), get_shingles(b)) for a, b in texts], pa.bool_()
    )
    yield centres.filter(is_match), members.filter(is_match)


def _verify_pairs(pairs: DataFrame, texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Keep the candidate (``centre``, ``member``) pairs that meet the similarity threshold.

    The member's text is joined first, so that the skewed partition of a frequent centre is large
    enough for adaptive query execution to split it.
    """
    binary_texts = texts.select("doc_id", col("text").cast("binary"))
    text_pairs = pairs.join(binary_texts.toDF("member", "right"), "member").join(
        binary_texts.toDF("centre", "left"), "centre"
    )
    return map_batches(
        text_pairs.select("centre", "member", "left", "right"),
        partial(_similar_pairs, rule=rule),
        "centre bigint, member bigint",
    )


def _bucket_members(distinct_sets: DataFrame, stage: Stage) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and member ``count`` for buckets with at least two members."""
    doc_buckets = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = stage(
        doc_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    return stage(doc_buckets.join(shared_buckets, "bucket"))


def star_edges(members: DataFrame, stage: Stage) -> DataFrame:
    """Pair each member of a bucket with the bucket's centre.

    The centre is the member with the largest total bucket size. It is the most representative
    text in its group, so it matches the most members. It is also the centre in most bands, which
    reduces the number of distinct edges.
    """
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    ranked = members.withColumn(
        "rank", struct((-total_bucket_size).alias("solitude"), "doc_id")
    )
    centres = stage(
        ranked.groupBy("bucket").agg(F.min("rank")["doc_id"].alias("centre"))
    )
    edges = members.join(centres, "bucket").select(
        "centre", col("doc_id").alias("member")
    )
    return edges.filter(col("centre") != col("member")).distinct()


def _find_unresolved_docs(
    members: DataFrame, roots: DataFrame, stage: Stage
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for members of buckets with unchecked cross-group pairs."""
    grouped_members = stage(
        with_root(members.filter(col("count") > 2), "doc_id", roots, "group")
    )
    bucket_flags = grouped_members.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("is_divided")
    )
    unresolved_buckets = stage(bucket_flags.filter("is_divided"))
    return (
        grouped_members.join(unresolved_buckets, "bucket")
        .select("doc_id", "group")
        .distinct()
    )


def _explode_shingles(
    ids: pa.Array,
    versions: pa.Array,
    groups: pa.Array,
    texts: pa.Array,
    rule: MinHashConfig,
) -> Iterator[Columns]:
    shingles, offsets = shingle_sets(
        split_words(texts, fold_case=True), rule.shingle_words
    )
    sizes = np.diff(offsets)
    rows = parent_indices(sizes)
    yield ids.take(rows), versions.take(rows), groups.take(rows), sizes[
        rows
    ], shingles.view(np.int64)


def _find_remaining_edges(
    unresolved_docs: DataFrame, rule: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return all similar pairs of ``unresolved_docs`` that belong to different groups."""
    elements = map_batches(
        unresolved_docs.select(
            "doc_id", F.hash("text").alias("version"), "group", "text"
        ),
        partial(_explode_shingles, rule=rule),
        "id bigint, version int, group bigint, size bigint, element bigint",
    )
    pairs = cross_group_candidates(elements, rule.percent, stage)
    return _verify_pairs(pairs.toDF("centre", "member"), unresolved_docs, rule)


def _build_similarity_edges(
    distinct_sets: DataFrame, texts: DataFrame, rule: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return edges that span the connected components of the distinct shingle sets."""
    members = _bucket_members(distinct_sets, stage)
    candidate_ids = stage(members.select("doc_id").distinct())
    texts = stage(prefiltered_join(texts.dropna(), candidate_ids, "doc_id").distinct())
    roots = smallest_reachable(
        _verify_pairs(star_edges(members, stage), texts, rule), stage
    )
    unresolved_docs = stage(
        texts.join(_find_unresolved_docs(members, roots, stage), "doc_id")
    )
    return roots.union(_find_remaining_edges(unresolved_docs, rule, stage))


def near_duplicate_groups(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Shingles are word n-grams with ASCII letters lowercased; a text shorter than the shingle size
    forms a single shingle. ``component_id`` is the smallest id in the connected component. That
    document is the one kept, which breaks ties between duplicates. Texts are never truncated.
    Null texts and texts with no words have no shingles and match nothing.

    Rows that share an id are treated as one document, which can match on any of its texts and
    reports the size of its largest shingle set. Rows with a null id are excluded, other columns
    are ignored, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna(subset="doc_id")
    with staging(docs.sparkSession, "minhash") as stage:
        schema = "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>"
        hashed_docs = stage(
            map_batches(texts, partial(_compute_lsh_buckets, rule=rule), schema)
        )
        non_empty_docs = hashed_docs.filter(col("n_shingles") > 0)
        distinct_sets = stage(
            non_empty_docs.groupBy("fingerprint").agg(
                F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
            )
        )
        canonical_ids = distinct_sets.select(
            "fingerprint", col("doc_id").alias("original")
        )
        exact_edges = non_empty_docs.join(canonical_ids, "fingerprint").select(
            "doc_id", "original"
        )
        roots = smallest_reachable(
            exact_edges.union(
                _build_similarity_edges(distinct_sets, texts, rule, stage)
            ),
            stage,
        )
        shingle_counts = hashed_docs.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        groups = with_root(shingle_counts, "doc_id", roots, "component_id")
        return materialize(
            groups.withColumn("kept", col("doc_id") == col("component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id
    are kept. Duplicate ids are detected from the id column alone, which avoids shuffling the text
    of the other retained rows.
    """
    groups = near_duplicate_groups(docs, rule)
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    ids_to_deduplicate = materialize(
        groups.filter("kept").join(duplicate_ids, "doc_id").select("doc_id")
    )
    excluded_ids = groups.filter("not kept").select("doc_id").union(ids_to_deduplicate)
    doc_structs = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = prefiltered_anti_join(doc_structs, excluded_ids, "doc_id")
    if not ids_to_deduplicate.isEmpty():
        duplicate_rows = prefiltered_join(doc_structs, ids_to_deduplicate, "doc_id")
        deduplicated = deduplicated.union(
            first_per_key(duplicate_rows, ["doc_id"], [isnull("row.text"), "row.text"])
        )
    return deduplicated.select("row.*")
