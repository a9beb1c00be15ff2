"""Vectorized BPE merging on contiguous rank arrays.

Each short word is a row in a token matrix, and a parallel matrix holds the merge rank of each
adjacent token pair. Each iteration merges the lowest-rank pair in every row and recomputes the two
neighbouring ranks. This shortens every active word by one token, so shorter words are added to the
batch when the matrix width reaches their length, which keeps the matrices dense.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd

from thumbscope.llm.arrays import concat_ranges

# Scanning is quadratic in word length, so longer words use an equivalent heap-based merge.
SHORT_WORD_BYTES = 256
_NO_MERGE = np.iinfo(np.int32).max
_BOUNDARY = -1


class MergeTable:
    """Lookup table from a token pair to its merge rank and merged token."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        """Build the table from a mapping of ``(left, right)`` to ``(rank, merged_token)``."""
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        ranks, tokens = np.array(list(merges.values()), np.int32).reshape(-1, 2).T
        self._ranks = np.append(ranks, np.int32(_NO_MERGE))
        self._token_of_rank = np.zeros(ranks.max(initial=0) + 1, np.int64)
        self._token_of_rank[ranks] = tokens

    def apply(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word ``symbols[start:start + length]``; return tokens and per-word counts.

        The lowest-rank merge is applied first, with ties broken by leftmost position.
        """
        tokens = symbols.astype(np.int64)
        counts = lengths.copy()
        self._merge_short(tokens, starts, counts)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            start = starts[word_idx]
            merged = self._merge_long(
                tokens[start : start + lengths[word_idx]].tolist()
            )
            tokens[start : start + len(merged)], counts[word_idx] = merged, len(merged)
        return tokens[concat_ranges(starts, counts)].astype(np.int32), counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self._pairs.get_indexer((left << 32 | right).ravel())
        return self._ranks[pair_idx].reshape(left.shape)

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge short words in place. Both ends of each row hold a sentinel that never merges."""
        pending_lengths = np.where(counts <= SHORT_WORD_BYTES, counts, 0)
        width = int(pending_lengths.max(initial=0))
        active_words = np.zeros(0, np.int64)
        parts = np.zeros(0, np.int64)
        ranks = np.zeros(0, np.int32)
        while width > 1:
            new_words = np.flatnonzero(pending_lengths == width)
            new_rows = np.full((len(new_words), width + 2), _BOUNDARY)
            new_rows[:, 1:-1] = tokens[starts[new_words, None] + np.arange(width)]
            active_words, pending_lengths[new_words] = (
                np.append(active_words, new_words),
                0,
            )
            parts = np.append(parts, new_rows).reshape(-1, width + 2)
            ranks = np.append(
                ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])
            ).reshape(-1, width + 1)

            merge_idx = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(active_words)), merge_idx] != _NO_MERGE
            active_words = active_words[can_merge]
            parts, ranks = self._delete(
                parts[can_merge], ranks[can_merge], merge_idx[can_merge]
            )
            tokens[starts[active_words, None] + np.arange(width - 1)] = parts[:, 1:-1]
            counts[active_words] = width - 1
            width = width - 1 if len(active_words) else int(pending_lengths.max())

    def _delete(
        self, parts: np.ndarray, ranks: np.ndarray, merge_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``merge_idx`` in each row and recompute the neighbouring ranks."""
        n_words, n_pairs = ranks.shape
        rows = np.arange(n_words)
        merged = self._token_of_rank[ranks[rows, merge_idx]]
        keep_mask = np.arange(n_pairs + 1) != merge_idx[:, None]
        parts = parts[keep_mask].reshape(n_words, n_pairs)
        ranks = ranks[keep_mask[:, :-1]].reshape(n_words, n_pairs - 1)
        parts[rows, merge_idx] = merged
        ranks[rows, merge_idx - 1] = self._rank(parts[rows, merge_idx - 1], merged)
        ranks[rows, merge_idx] = self._rank(merged, parts[rows, merge_idx + 1])
        return parts, ranks

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_long(self, symbols: list[int]) -> list[int]:
        parts = [_BOUNDARY, *symbols, _BOUNDARY]
        prev_pos = list(range(-1, len(parts) - 1))
        next_pos = list(range(1, len(parts) + 1))
        heap: list[tuple[int, int]] = []

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of_pair.get(parts[pos] << 32 | parts[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(symbols)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                right_pos = next_pos[pos]
                parts[pos], parts[right_pos] = int(self._token_of_rank[rank]), _BOUNDARY
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [part for part in parts if part != _BOUNDARY]
