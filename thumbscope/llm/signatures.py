"""MinHash signatures using one-permutation hashing with optimal densification.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal
Densification for Fast and Accurate Minwise Hashing" (2017). Each shingle is hashed once. The hash
range is split into bins and each bin keeps its minimum hash. An empty bin probes the other bins and
copies the first non-empty one. The probe order is random per bin but the same for every set.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from thumbscope.llm.arrays import GOLDEN_GAMMA, parent_indices, run_starts, mix64


@cache
def _probe_orders(bins: int) -> np.ndarray:
    seeds = np.arange(1, bins * bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(seeds).reshape(bins, bins).argsort(axis=1).astype(np.int32)


def _densify(signatures: np.ndarray, is_filled: np.ndarray) -> None:
    """Fill empty bins in place, doubling the number of probes each round for bins still empty."""
    probe_orders = _probe_orders(signatures.shape[1])
    set_ids, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    n_probed = 0
    while len(set_ids):
        probes = probe_orders[bins, n_probed : 2 * n_probed + 1]
        hits = is_filled[set_ids[:, None], probes]
        source_bins = probes[np.arange(len(set_ids)), hits.argmax(axis=1)]
        signatures[set_ids, bins] = signatures[set_ids, source_bins]
        still_empty = ~is_filled[set_ids, source_bins]
        set_ids = set_ids[still_empty]
        bins = bins[still_empty]
        n_probed = 2 * n_probed + 1


def minhash_signatures(
    shingles: np.ndarray, set_sizes: np.ndarray, bins: int
) -> np.ndarray:
    """Return one signature of ``bins`` values per set; each set's hashes must be sorted."""
    flat_indices = parent_indices(set_sizes) * bins + (
        (shingles >> 32) * bins >> 32
    ).view(np.int64)
    min_positions = np.flatnonzero(run_starts(flat_indices))
    signatures = np.zeros((len(set_sizes), bins), np.uint64)
    is_filled = np.zeros(signatures.shape, bool)
    signatures.put(flat_indices[min_positions], shingles[min_positions])
    is_filled.put(flat_indices[min_positions], True)
    _densify(signatures, is_filled)
    return signatures


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket; different bands use different buckets."""
    n_sets, bins = signatures.shape
    salted_hashes = mix64(signatures + np.arange(bins, dtype=np.uint64) * GOLDEN_GAMMA)
    return (
        salted_hashes.reshape(n_sets, bands, bins // bands).sum(axis=2).view(np.int64)
    )
