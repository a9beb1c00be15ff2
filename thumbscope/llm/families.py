"""Candidate pair generation for sets derived from a common template.

Such sets have no rare elements, so the same pair would appear in dozens of long posting lists.
Sets connected by hot posting lists form a *family*. If a family has fewer pairs than its posting
lists would generate, its members are compared directly instead: once per pair, in tiles of bounded
size, using parity bitmaps that scale with the set size. At four bits per element, this filter has
very few false positives and no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from thumbscope.llm.arrays import list_column, counts_to_offsets, parent_indices
from thumbscope.llm.batches import Columns, add_columns, map_groups
from thumbscope.llm.components import smallest_reachable, with_root
from thumbscope.runtime import Stage

# A block holds about 1 MB of bitmaps, which is at most about 2,048 sets.
BLOCK_WORDS = 1 << 17
_MIN_WORDS = 64
_BITS_PER_ELEMENT = 4


def find_dense_families(
    postings: DataFrame, stage: Stage, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return the ``id``, ``family`` and ``block`` of the sets that are cheaper to compare directly.

    ``postings`` holds the entries of hot posting lists, each with its list's ``least_id`` and
    ``visitors`` count. In the result, ``words`` is a set's bitmap length, and the set is compared
    against the first ``blocks_met`` blocks. A family's largest group occupies the last blocks,
    which are never compared with each other.
    """
    roots = smallest_reachable(postings.select("id", "least_id"), stage)
    sets = postings.groupBy("id", "group").agg(
        F.sum("visitors").alias("meetings"), F.max("size").alias("size")
    )
    members = stage(with_root(sets, "id", roots, "family"))
    agg_exprs = F.sum("meetings").alias("meetings"), F.max("size").alias("size")
    group_stats = members.groupBy("family", "group").agg(
        count("*").alias("rows"), *agg_exprs
    )
    family_stats = group_stats.groupBy("family").agg(
        F.max("rows").alias("residents"),
        (F.sum("rows") - F.max("rows")).alias("visitors"),
        F.max(struct("rows", "group"))["group"].alias("largest_group"),
        *agg_exprs,
    )
    words = greatest(ceil(col("size") * _BITS_PER_ELEMENT / 64), lit(_MIN_WORDS))
    dense_families = family_stats.filter(
        "visitors < meetings / (visitors + residents)"
    ).select(
        "family",
        "largest_group",
        words.alias("words"),
        ceil(col("visitors") * words / block_words).alias("visiting"),
        ceil(col("residents") * words / block_words).alias("residing"),
    )
    is_probe = col("group") != col("largest_group")
    id_hash = xxhash64("id")
    probe_blocks = col("visiting")
    build_blocks = col("residing")
    block = when(is_probe, pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(id_hash, build_blocks)
    )
    blocks_to_compare = probe_blocks + when(is_probe, build_blocks).otherwise(0)
    return members.join(stage(dense_families), "family").select(
        "id",
        "family",
        "words",
        block.alias("block"),
        blocks_to_compare.alias("blocks_met"),
    )


def _parity_bitmaps(elements: pa.Array, words: pa.Array) -> Columns:
    """Build a bitmap of ``words`` 64-bit words for each set, flipping one bit per element."""
    hashes = elements.flatten().to_numpy()
    widths = words.to_numpy()
    row = parent_indices(elements.value_lengths().to_numpy())
    offsets = counts_to_offsets(widths)
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps, offsets[row] + (hashes >> 6) % widths[row], 1 << (hashes & 63)
    )
    return [list_column(bitmaps, offsets)]


def _candidate_pairs(tile: pa.Table, percent: int) -> Columns:
    """Compare each set in the tile's ``low`` block with the subsequent sets in its ``high`` block.

    The number of unshared elements in both sets plus the Hamming distance between their bitmaps
    is a lower bound on the size of their symmetric difference.
    """
    tile = tile.sort_by("block")
    ids, groups, sizes, blocks = (
        tile[c].to_numpy() for c in ("id", "group", "size", "block")
    )
    bitmaps = tile["bitmap"].combine_chunks().flatten().to_numpy().view(np.uint64)
    bitmaps = bitmaps.reshape(len(ids), -1)
    n_unshared = sizes - tile["shared"].to_numpy()
    high_start = np.searchsorted(blocks, tile["high"][0].as_py())
    candidates = [ids[:0]] * len(ids)
    for row in np.flatnonzero(blocks == tile["low"][0].as_py()):
        targets = slice(max(row + 1, high_start), None)
        min_diff = np.bitwise_count(bitmaps[targets] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        min_diff += n_unshared[targets] + n_unshared[row]
        is_candidate = (100 + percent) * min_diff <= (100 - percent) * (
            sizes[targets] + sizes[row]
        )
        candidates[row] = ids[targets][is_candidate & (groups[targets] != groups[row])]
    return np.repeat(ids, [len(matches) for matches in candidates]), np.concatenate(
        candidates
    )


def family_candidates(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Return the distinct cross-group pairs in each family that may meet the similarity threshold.

    Each set has an ``id``, a ``group``, a ``size`` and the ``elements`` it may share with other
    groups.
    """
    family_sets = sets.withColumn("shared", size("elements")).join(members, "id")
    encoded = add_columns(
        family_sets, _parity_bitmaps, "bitmap array<bigint>", "elements", "words"
    )
    exploded = encoded.withColumn(
        "other", explode(sequence(lit(0), col("blocks_met") - 1))
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    return map_groups(
        exploded.select(
            "family", low, high, "block", "id", "group", "size", "shared", "bitmap"
        ),
        ["family", "low", "high"],
        partial(_candidate_pairs, percent=percent),
        "visitor bigint, resident bigint",
    )
