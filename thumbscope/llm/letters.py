"""Convert and normalize batches of texts as flat arrays of Unicode code points."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from thumbscope.llm.arrays import counts_to_offsets

SPACE = ord(" ")
# Unicode has no letters beyond its first four planes.
_CODE_POINT_LIMIT = 0x40000


@cache
def _build_normalization_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    letters_and_marks = [
        cp
        for cp in range(_CODE_POINT_LIMIT)
        if unicodedata.category(chr(cp))[0] in "LM"
    ]
    table[letters_and_marks] = [ord(chr(cp).lower()[0]) for cp in letters_and_marks]
    return table


def normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep combining marks and replace everything else with a space."""
    return _build_normalization_table().take(code_points)


def to_code_points(texts: pa.Array, padding: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets for the texts, each with ``padding`` spaces on both sides.

    Nulls are treated as empty strings, and invalid UTF-8 decodes to the replacement character.
    """
    spaces = " " * padding
    raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [f"{spaces}{text.decode(errors='replace')}{spaces}" for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return code_points, counts_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )


def normalize_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Normalize padded texts to lowercase words with a single space before and after each."""
    normalized = normalize_code_points(code_points)
    keep_mask = normalized != SPACE
    keep_mask[1:] |= normalized[:-1] != SPACE
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return normalized[keep_indices], np.searchsorted(keep_indices, offsets)


def to_strings(
    code_points: np.ndarray, offsets: np.ndarray, padding: int = 0
) -> list[str]:
    """Decode code points into strings, stripping ``padding`` characters from both ends of each."""
    joined = code_points.tobytes().decode("utf-32-le")
    bounds = offsets.tolist()
    return [
        joined[start + padding : end - padding]
        for start, end in zip(bounds, bounds[1:])
    ]
