"""A character 5-gram language model with corpus-wide counts stored in a fixed-size hash table.

The alphabet consists of lowercase letters and one boundary symbol. A context is the previous four
symbols packed into one integer at 16 bits each, with the most recent in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from thumbscope.llm.arrays import GOLDEN_GAMMA
from thumbscope.llm.letters import SPACE

BUCKET_BITS = 22
CONTEXT_LENGTH = 4
SYMBOL_BITS = 16
SYMBOL_MASK = (1 << SYMBOL_BITS) - 1
# Pseudocount weight of the lower-order estimate, and the alphabet size for the uniform prior.
_PRIOR_STRENGTH, _ALPHABET = 5.0, 256
_SYMBOLS_PER_CHUNK = 1 << 15


def _hash_to_buckets(
    contexts: np.ndarray, symbols: np.ndarray, context_len: int
) -> np.ndarray:
    """Hash each symbol and the last ``context_len`` symbols of its context to a bucket index."""
    keys = (contexts & (1 << SYMBOL_BITS * context_len) - 1) * GOLDEN_GAMMA
    keys ^= keys >> 29
    keys += symbols
    keys *= GOLDEN_GAMMA
    return (keys >> 64 - BUCKET_BITS).view(np.int64)


def ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the bucket indices of the 1- to 5-grams ending at each position in ``letters``."""
    padded = np.append(np.full(CONTEXT_LENGTH, SPACE, np.uint32), letters & SYMBOL_MASK)
    for start in range(0, len(letters), _SYMBOLS_PER_CHUNK):
        chunk = padded[start : start + CONTEXT_LENGTH + _SYMBOLS_PER_CHUNK].astype(
            np.uint64
        )
        contexts = chunk[:-CONTEXT_LENGTH]
        for offset in range(1, CONTEXT_LENGTH):
            contexts = contexts << SYMBOL_BITS | chunk[offset : offset - CONTEXT_LENGTH]
        for context_len in range(CONTEXT_LENGTH + 1):
            yield _hash_to_buckets(contexts, chunk[CONTEXT_LENGTH:], context_len)


@dataclass(frozen=True)
class CharacterModel:
    """Hashed n-gram counts, smoothed by interpolating each order with the next lower one."""

    counts: np.ndarray
    total: float

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build the model from counts of the buckets yielded by :func:`ngram_buckets`."""
        return cls(counts.astype(np.float32), counts.sum() / (CONTEXT_LENGTH + 1))

    def frequency(self, *letters: np.ndarray) -> np.ndarray:
        """Return counts for n-grams of up to five symbols, passed as one array per position."""
        *prefix, last = ((column & SYMBOL_MASK).astype(np.uint64) for column in letters)
        contexts = np.zeros_like(last)
        for symbols in prefix:
            contexts = contexts << SYMBOL_BITS | symbols
        return self.counts[_hash_to_buckets(contexts, last, len(prefix))]

    def surprisal(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its context."""
        prob = 1 / _ALPHABET
        ngram_count = self.total
        context_count = self.total
        for context_len in range(CONTEXT_LENGTH + 1):
            has_context = True
            if context_len:
                buckets = _hash_to_buckets(
                    contexts >> SYMBOL_BITS, contexts & SYMBOL_MASK, context_len - 1
                )
                context_count = np.minimum(self.counts[buckets], context_count)
                has_context = contexts >> SYMBOL_BITS * (context_len - 1) != 0
            # An n-gram cannot outnumber its substrings, so capping corrects most hash collisions.
            ngram_count = np.minimum(
                self.counts[_hash_to_buckets(contexts, symbols, context_len)],
                ngram_count,
            )
            ngram_count = np.minimum(ngram_count, context_count)
            smoothed = (ngram_count + _PRIOR_STRENGTH * prob) / (
                context_count + _PRIOR_STRENGTH
            )
            prob = np.where(has_context, smoothed, prob).astype(np.float64)
        return -np.log(prob)
