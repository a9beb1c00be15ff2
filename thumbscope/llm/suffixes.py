"""Suffix selection for a sparse suffix array, and comparison of adjacent sorted suffixes.

A window is a sequence of ``min_words`` words. Its anchor is its minimiser: the leftmost n-gram of
``anchor_words`` words with the minimum hash. The anchor depends only on the window's content, so
identical windows have their anchors at the same offset. Only the suffixes that start at anchors
need to be kept, which is about one in twenty.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from thumbscope.llm.arrays import GOLDEN_GAMMA, concat_ranges, run_starts, mix64
from thumbscope.llm.words import Words, sequence_hashes


@dataclass(frozen=True)
class WindowConfig:
    """Minimum duplicate length and anchor size; ``anchor_words`` affects cost but not results."""

    min_words: int = 50
    anchor_words: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError("anchor_words must lie strictly between 0 and min_words")

    @property
    def reach(self) -> int:
        """Maximum offset, in words, from the start of a window to its anchor."""
        return self.min_words - self.anchor_words


class Anchors(NamedTuple):
    """Each anchor's word position in the batch, n-gram hash, and first and last window starts."""

    positions: np.ndarray
    grams: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Anchors:
        """Return the anchors selected by ``indexer``."""
        return Anchors(*(values[indexer] for values in self))


def find_anchors(words: Words, hashes: np.ndarray, shape: WindowConfig) -> Anchors:
    """Return the minimisers of all windows in all texts."""
    windows = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - shape.min_words + 1, 0)
    )
    if not len(windows):
        return Anchors(windows, windows, windows, windows)
    starts = np.arange(len(hashes) - shape.anchor_words + 1)
    ngrams = sequence_hashes(hashes, starts, starts + shape.anchor_words)
    rolling_min = ngrams >> 32 << 32 | starts.view(np.uint64)
    span = 1
    while span <= shape.reach:
        step = min(span, shape.reach + 1 - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    minimisers = (rolling_min[windows] & 0xFFFFFFFF).view(np.int64)
    first_idx = np.flatnonzero(run_starts(minimisers))
    last_idx = np.append(first_idx[1:], len(minimisers)) - 1
    positions = minimisers[first_idx]
    return Anchors(
        positions,
        ngrams[positions].view(np.int64),
        windows[first_idx],
        windows[last_idx],
    )


def word_codes(hashes: np.ndarray, shape: WindowConfig) -> np.ndarray:
    """Truncate word hashes to non-zero 32-bit codes and pad both ends for context extraction."""
    return np.pad(
        np.maximum(hashes >> 32, 1).astype(np.uint32), (shape.reach, shape.min_words)
    )


def extract_contexts(
    codes: np.ndarray, anchors: Anchors, shape: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix starting at each anchor and the reversed prefix preceding it.

    Words outside the anchor's own windows are zeroed, since other anchors cover them.
    """
    contexts = sliding_window_view(codes, shape.reach + shape.min_words)[
        anchors.positions
    ]
    positions = anchors.positions[:, None] + np.arange(-shape.reach, shape.min_words)
    contexts *= positions >= anchors.first_windows[:, None]
    contexts *= positions < anchors.last_windows[:, None] + shape.min_words
    return contexts[:, shape.reach :], contexts[:, shape.reach - 1 :: -1]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each row and the previous row."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=is_mismatch[1:, :-1])
    return is_mismatch.argmax(axis=1)


class Matches(NamedTuple):
    """Window match flags, indexed by suffix and by the anchor's offset within the window."""

    is_first: np.ndarray
    is_copied: np.ndarray
    is_later: np.ndarray


def match_neighbours(
    suffixes: np.ndarray, prefixes: np.ndarray, corpus_ranks: np.ndarray
) -> Matches:
    """Find duplicate windows among sorted suffixes; ``corpus_ranks`` gives their corpus order.

    A window starting ``offset`` words before its anchor is shared by the suffixes that match for
    ``offset`` words to the left and for the rest of the window to the right. Right matches form a
    contiguous run in the input order, and left matches form one when sorted by reversed prefix,
    so duplicates are found even when another suffix sorts between them.
    """
    (n_suffixes, min_words), reach = suffixes.shape, prefixes.shape[1]
    prefix_order = prefixes.view(f"S{4 * reach}").ravel().argsort()
    right_lcp = _common_prefix_lengths(suffixes)
    left_lcp = _common_prefix_lengths(prefixes[prefix_order])
    prefix_rank = prefix_order.argsort()
    corpus_order = corpus_ranks.argsort()
    min_offsets = (min_words - np.count_nonzero(suffixes, axis=1))[corpus_order]
    max_offsets = np.count_nonzero(prefixes, axis=1)[corpus_order]

    matches = Matches(*np.zeros((3, n_suffixes, reach + 1), bool))
    for offset in range(reach + 1):
        rows = corpus_order[(min_offsets <= offset) & (offset <= max_offsets)]
        right_run = np.cumsum(right_lcp < min_words - offset)[rows]
        left_run = np.cumsum(left_lcp < offset)[prefix_rank[rows]]
        _, first_idx, window_ids = np.unique(
            right_run * (n_suffixes + 1) + left_run,
            return_index=True,
            return_inverse=True,
        )
        first_occurrence = rows[first_idx][window_ids]
        is_later = corpus_ranks[rows] > corpus_ranks[first_occurrence]
        matches.is_first[first_occurrence, offset] = True
        matches.is_copied[first_occurrence[is_later], offset] = True
        matches.is_later[rows[is_later], offset] = True
    return matches


def window_fingerprints(
    suffixes: np.ndarray, prefixes: np.ndarray, group_size: int = 1
) -> np.ndarray:
    """Hash the windows that start 0, 1, ... words before each suffix.

    If ``group_size`` is greater than 1, each group of that many consecutive windows shares one
    hash, computed from the words they all cover. Identical windows still get identical hashes.
    """
    min_words = suffixes.shape[1]
    reach = prefixes.shape[1]
    factors = (
        mix64(np.arange(1, min_words + reach + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    )
    right_sums = np.cumsum(suffixes * factors[:min_words], axis=1)
    left_sums = np.pad(
        np.cumsum(prefixes * factors[min_words:], axis=1), ((0, 0), (1, 0))
    )
    min_offsets = np.arange(reach + 1) // group_size * group_size
    max_offsets = np.minimum(min_offsets + group_size - 1, reach)
    return (
        left_sums[:, min_offsets] + right_sums[:, min_words - max_offsets - 1]
    ).view(np.int64)
