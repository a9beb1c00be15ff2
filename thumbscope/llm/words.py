"""Word tokenization for batches of texts, producing byte spans and 64-bit hashes."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thumbscope.llm.arrays import (
    GOLDEN_GAMMA,
    to_bytes_and_offsets,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)

# Byte lookup tables: 0 for ASCII whitespace, otherwise the byte's token class.
_WHITESPACE_BYTE_CLASSES = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
_PUNCTUATION_BYTE_CLASSES = bytes(
    byte_class + (chr(byte) in string.punctuation)
    for byte, byte_class in enumerate(_WHITESPACE_BYTE_CLASSES)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the word range ``offsets[t:t + 2]``.

    In ``data``, text ``t`` starts at ``text_starts[t]`` and is followed by one space.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash every word, eight bytes at a time."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(7), strides=1)
        n_chunks = (self.ends - self.starts + 7) >> 3
        chunk_offsets = counts_to_offsets(n_chunks)
        positions = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], n_chunks
        ) + 8 * np.arange(chunk_offsets[-1])
        remaining = np.repeat(self.ends, n_chunks) - positions
        values = (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        ) + remaining.view(np.uint64) * GOLDEN_GAMMA
        return np.diff(
            np.cumsum(mix64(values))[chunk_offsets[1:] - 1], prepend=np.uint64(0)
        )


def split_words(
    texts: pa.Array, fold_case: bool = False, punctuation_apart: bool = False
) -> Words:
    """Split texts on ASCII whitespace. A null text yields no words.

    ``fold_case`` lowercases A to Z, and ``punctuation_apart`` treats each run of ASCII
    punctuation as a separate word.
    """
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, text_starts = to_bytes_and_offsets(padded)
    if fold_case:
        data = data.lower()
    class_table = (
        _PUNCTUATION_BYTE_CLASSES if punctuation_apart else _WHITESPACE_BYTE_CLASSES
    )
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(run_starts(byte_classes))
    word_runs = np.flatnonzero(byte_classes[boundaries])
    starts = boundaries[word_runs]
    return Words(
        data,
        text_starts,
        starts,
        boundaries[word_runs + 1],
        np.searchsorted(starts, text_starts),
    )


def sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent rolling hash of each ``hashes[start:end]`` in constant time."""
    powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(GOLDEN_GAMMA, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and their offsets.

    A text shorter than ``width`` yields one shingle of all its words, or none if it has no words.
    """
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, width), counts)
    shingles = sequence_hashes(words.hashes(), starts, ends)
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
