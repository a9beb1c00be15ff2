"""Exact best-match search over normalized titles.

A candidate title matches a query title if it is an edition of it, or if their Ratcliff/Obershelp
ratio reaches a threshold. Together, three strategies are guaranteed to find the best match:

* Exact matches use an equi-join. They have the maximum ratio, so they skip the other searches.
* Editions use an equi-join on word prefixes. The shortest edition has the highest ratio, so
  only that one is kept per prefix.
* Fuzzy matches are blocked on the rarest n-grams they must share (see :mod:`gram_index`).
  Within a tile, n-gram bitmaps give an upper bound on each ratio, and candidates are scored in
  descending order of that bound until none can beat the best match.

Candidate pairs are never materialized as rows: a tile emits at most one match per query title.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, split

from thumbscope.functions.titles import contained_ratio
from thumbscope.operators.gram_index import TILE_KEYS, assign_tiles
from thumbscope.operators.selection import first_per_key
from thumbscope.operators.summaries import union_all
from thumbscope.runtime import materialize, materialize_all, get_shuffle_partitions

BLOCK_TITLES = 20_000

_GRAM_LENGTHS = (1, 2, 3)
_BITS_PER_CHARACTER = 16
_MATCHES_PER_BATCH = 10_000
_MATCH_SCHEMA = {
    "expected": "string",
    "actual": "string",
    "match_id": "bigint",
    "ratio": "double",
}


def best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    threshold: float,
    block_titles: int = BLOCK_TITLES,
) -> DataFrame:
    """Return the best match in ``candidates`` for each distinct ``expected`` title in ``queries``.

    ``candidates`` has a normalized ``actual`` title and a ``match_id``; ties go to the lowest ID.
    The result includes the similarity ``ratio``. Empty titles never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    expected = col("expected")
    actual = col("actual")
    queries, candidates = materialize_all(
        queries.select("expected").filter(expected != "").distinct(),
        first_per_key(candidates.filter(actual != ""), ["actual"], ["match_id"]),
    )
    titles = candidates.select("actual", "match_id")
    unmatched = materialize(queries.join(titles, expected == actual, "left_anti"))
    editions = unmatched.join(_shortest_editions(titles), "expected")
    matches = [
        queries.join(titles, expected == actual).withColumn("ratio", lit(1.0)),
        editions.withColumn("ratio", contained_ratio(expected, actual)),
        _search_tiles(
            *assign_tiles(unmatched, titles, threshold, block_titles), threshold
        ),
    ]
    best = first_per_key(union_all(matches), ["expected"], [-col("ratio"), "match_id"])
    return best.drop("match_id").join(candidates, "actual")


def _shortest_editions(titles: DataFrame) -> DataFrame:
    word_prefixes = """
        explode(transform(sequence(2, size(words) - 1), n -> array_join(slice(words, 1, n), ' ')))
    """
    prefixed = (
        titles.withColumn("words", split("actual", " "))
        .filter("size(words) > 2")
        .select(expr(word_prefixes).alias("expected"), *titles.columns)
    )
    return first_per_key(prefixed, ["expected"], [F.length("actual"), "match_id"])


@lru_cache(maxsize=1 << 15)
def _bitmaps(title: str, n_bits: int) -> bytes:
    """Build one bitmap per n-gram length, setting a bit for each occurrence in the padded title."""
    bitmaps = 0
    for bitmap_index, length in enumerate(_GRAM_LENGTHS):
        padded = "^" * (length - 1) + title + "$" * (length - 1)
        bit_positions = {}
        for start in range(len(title) + length - 1):
            gram = padded[start : start + length]
            bit_positions[gram] = (
                bit_positions.get(gram, zlib.crc32(gram.encode())) + 1
            ) % n_bits
            bitmaps |= 1 << bitmap_index * n_bits + bit_positions[gram]
    return bitmaps.to_bytes(len(_GRAM_LENGTHS) * n_bits // 8, "little")


def lcs_length(left: str, right: str) -> int:
    """Return the length of the longest common subsequence, by Hyyrö's bit-parallel method."""
    char_masks: dict[str, int] = {}
    for i, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matched = unmatched & char_masks.get(character, 0)
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


class TitleBlock:
    """A searchable block of titles in tie-break order. ``scored`` counts comparisons."""

    def __init__(self, titles: Sequence[str]):
        self._titles = titles
        self._lengths = np.array([len(title) for title in titles], np.int64)
        target_bits = (
            _BITS_PER_CHARACTER * int(self._lengths.sum()) // max(len(titles), 1)
        )
        self._n_bits = 1 << max(target_bits.bit_length(), 8)
        self._bitmaps = self._as_words(titles)
        self.scored = 0

    def _as_words(self, titles: Sequence[str]) -> np.ndarray:
        words = np.frombuffer(
            b"".join(_bitmaps(text, self._n_bits) for text in titles), np.uint64
        )
        return words.reshape(
            len(titles), len(_GRAM_LENGTHS), self._n_bits // 64
        ).T.copy()

    def _ratio_bounds(self, title: str) -> np.ndarray:
        """Return each ratio's upper bound. An unmatched character changes ``2q - 1`` q-grams."""
        distances = np.bitwise_count(self._bitmaps ^ self._as_words([title])).sum(
            0, np.int32
        )
        unmatched = (distances / (2 * np.array(_GRAM_LENGTHS)[:, None] - 1)).max(axis=0)
        total_len = self._lengths + len(title)
        min_len = np.minimum(self._lengths, len(title))
        return (
            2 * np.minimum(min_len, np.floor((total_len - unmatched) / 2)) / total_len
        )

    def best(self, title: str, threshold: float) -> tuple[int, float] | None:
        """Return the row index and ratio of the best match that reaches ``threshold``, if any."""
        bounds = self._ratio_bounds(title)
        rows = np.flatnonzero(bounds >= threshold)
        best = threshold, -len(self._titles)
        for row in rows[np.argsort(-bounds[rows], kind="stable")].tolist():
            if (bounds[row], -row) < best:
                break
            self.scored += 1
            other = self._titles[row]
            if (2 * lcs_length(title, other) / (len(title) + len(other)), -row) > best:
                best = max(
                    best,
                    (SequenceMatcher(a=title, b=other, autojunk=False).ratio(), -row),
                )
        return (-best[1], best[0]) if -best[1] < len(self._titles) else None


def _tile_matches(rows: Iterable[tuple], threshold: float) -> Iterator[tuple]:
    """Buffer each tile's candidates, which sort first, then yield the best match for each query."""
    for _, tile in groupby(rows, key=lambda row: row[: len(TILE_KEYS)]):
        candidates, block = [], None
        for *_, expected, actual, match_id in tile:
            if expected is None:
                candidates.append((actual, match_id))
                continue
            block = block or TitleBlock([title for title, _ in candidates])
            if match := block.best(expected, threshold):
                yield expected, *candidates[match[0]], match[1]


def _search_tiles(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        matches = _tile_matches(rows, threshold)
        while chunk := list(islice(matches, _MATCHES_PER_BATCH)):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*chunk)], list(_MATCH_SCHEMA)
            )

    rows = union_all([queries, candidates]).select(
        *TILE_KEYS, "expected", "actual", "match_id"
    )
    tiles = rows.repartition(get_shuffle_partitions(queries.sparkSession), *TILE_KEYS)
    sorted_tiles = tiles.sortWithinPartitions(
        *TILE_KEYS, col("expected").isNotNull(), "match_id"
    )
    return sorted_tiles.mapInArrow(
        search, ", ".join(map(" ".join, _MATCH_SCHEMA.items()))
    )
