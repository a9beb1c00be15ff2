"""A corpus-wide inverted index of character n-grams that routes a title to its candidate matches.

Two titles with a high Ratcliff/Obershelp ratio have few unmatched characters, and each of those
breaks at most one of any set of non-overlapping grams. So if ``n`` characters can be unmatched, a
match contains one of any ``n + 1`` such grams intact. Moreover, for some ``k``, it contains
gram ``k`` with exactly ``k`` unmatched characters before it and at most ``n - k`` after it, which
limits that gram to a few positions (Li et al., "Pass-Join", 2011).

The index has a *posting list* of titles per length band and gram of one to three characters. Each
list is ordered by *zone*, the position range of the gram within the title, and then split into
blocks. For each candidate band, a query title selects the grams that are *rarest* in the zones
where they must occur, and probes only the blocks of those zones; a gram with no postings there
needs no probe. The empty gram's list holds the whole band, as a full-scan fallback for titles with
no more selective grams.

Posting list ids are hashes modulo ``NUM_POSTING_LISTS``, which bounds the data collected and
broadcast for any corpus. Colliding grams share a list, which adds candidates but never loses any.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    pmod,
    xxhash64,
)

from thumbscope.runtime import materialize, distribute_package

NUM_POSTING_LISTS = 1 << 18
NUM_ZONES = 16
MAX_GRAM_LENGTH = 3
BAND_RATIO = 1.15
# A tile pairs a posting list block with a batch of probes this many times the block size.
BATCH_BLOCKS = 8
TILE_KEYS = ("list", "block", "batch")

# Gram selection is quadratic in title length, so longer titles scan whole bands.
_MAX_SELECTIVE_TITLE_LENGTH = 1_000
# A block's titles are shared by all its probes, so one probe costs as much as this many titles or
# a full block, whichever is smaller.
_TITLES_PER_PROBE = 256


class Probe(NamedTuple):
    """The zones to search in one posting list, from ``low`` (inclusive) to ``high`` (exclusive)."""

    list: int
    low: int
    high: int


class _CandidateBand(NamedTuple):
    """A band that may hold a match, with bounds on length difference and unmatched characters."""

    band: int
    least_longer: int
    most_longer: int
    unmatched: int


def _zone_width(band: int) -> int:
    return math.ceil((BAND_RATIO ** (band + 1) + 2) / NUM_ZONES)


def _build_postings(corpus_df: DataFrame) -> DataFrame:
    """Explode each row into one row per posting ``list`` and ``zone`` of its ``actual`` title."""
    band = floor(log(F.length("actual")) / math.log(BAND_RATIO))
    padded_df = corpus_df.withColumns(
        {
            "_band": band.cast("string"),
            "_zone_width": ceil((F.pow(lit(BAND_RATIO), band + 1) + 2) / NUM_ZONES),
            "_marked": expr("concat('^', actual, '$')"),
        }
    )
    list_id = (
        f"int(crc32(concat(_band, ':', substr(_marked, at, q))) % {NUM_POSTING_LISTS})"
    )
    posting = f"struct({list_id} as list, int((at - 1) div _zone_width) as zone)"
    qgram_postings = f"transform(sequence(1, if(q = 0, 1, length(_marked) - q + 1)), at -> {posting})"
    postings = f"array_distinct(flatten(transform(sequence(0, {MAX_GRAM_LENGTH}), q -> {qgram_postings})))"
    return padded_df.select(*corpus_df.columns, inline(expr(postings)))


def _posting_list_id(band: int, gram: str) -> int:
    return zlib.crc32(f"{band}:{gram}".encode()) % NUM_POSTING_LISTS


def _candidate_bands(length: int, threshold: float) -> Iterator[_CandidateBand]:
    def max_unmatched(other_length: int) -> int:
        return (
            length
            + other_length
            - 2 * math.ceil(threshold * (length + other_length) / 2 - 1e-9)
        )

    max_length_ratio = (2 - threshold) / threshold + 1e-9
    min_length = math.ceil(length / max_length_ratio)
    max_length = math.floor(length * max_length_ratio)
    first, last = (
        math.floor(math.log(bound) / math.log(BAND_RATIO))
        for bound in (min_length, max_length)
    )
    for band in range(first, last + 1):
        band_min = max(math.ceil(BAND_RATIO**band), min_length)
        band_max = min(math.floor(BAND_RATIO ** (band + 1)), max_length)
        if band_min <= band_max:
            unmatched_limit = max(
                max_unmatched(band_max), max_unmatched(max(band_max - 1, band_min))
            )
            yield _CandidateBand(
                band, band_min - length, band_max - length, unmatched_limit
            )


def cheapest_grams(costs: np.ndarray, n_grams: int) -> list[tuple[int, int]] | None:
    """Select ``n_grams`` non-overlapping grams with minimum total cost, or None if too few fit.

    Both ``costs`` and the result, which is ordered left to right, identify a gram by
    ``(length - 1, start)``. An optional leading axis gives separate costs for each selection.
    """
    n_lengths, size = costs.shape[-2:]
    if n_grams > size:
        return None
    # Per end position: the minimum cost of placing a gram after the previous ones, and its length.
    dp_table, prefix_min = [], np.zeros(size + 1)
    for gram_costs in np.broadcast_to(costs, (n_grams, n_lengths, size)):
        totals = np.full((n_lengths, size + 1), np.inf)
        for length_idx, start_costs in enumerate(gram_costs):
            totals[length_idx, length_idx + 1 :] = (prefix_min[:-1] + start_costs)[
                : size - length_idx
            ]
        dp_table.append((totals.min(axis=0), totals.argmin(axis=0)))
        prefix_min = np.minimum.accumulate(dp_table[-1][0])

    grams, limit = [], size
    for totals, length_indices in reversed(dp_table):
        end = totals[: limit + 1].argmin()
        limit = end - length_indices[end] - 1
        grams.append((length_indices[end], limit))
    return grams[::-1]


class PostingDirectory:
    """The zone offsets of each posting list, which are all the metadata needed for routing."""

    def __init__(self, list_offsets: pa.Table, block_titles: int):
        offsets = (
            list_offsets["offsets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_ZONES + 1)
        )
        # Row 0 is a sentinel shared by all empty posting lists.
        self._offsets = np.pad(offsets, [(1, 0), (0, 0)])
        self._block_titles = block_titles
        self._rows = np.zeros(NUM_POSTING_LISTS, np.int32)
        self._rows[list_offsets["list"].to_numpy()] = np.arange(1, len(self._offsets))

    def route(self, title: str, threshold: float) -> list[Probe]:
        """Return probes that together cover every title whose ratio can reach ``threshold``."""
        probes = set()
        for candidate in _candidate_bands(len(title), threshold):
            band_list_id = _posting_list_id(candidate.band, "")
            if n_titles := int(self._offsets[self._rows[band_list_id], -1]):
                full_scan = self._cost(0, n_titles), [Probe(band_list_id, 0, NUM_ZONES)]
                probes.update(min(full_scan, self._by_grams(title, candidate))[1])
        return sorted(probes)

    def _cost(self, start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """Estimate a posting range's cost in probes: one per block, plus a fraction per title."""
        n_blocks = (end - 1) // self._block_titles - start // self._block_titles + 1
        cost_per_title = 1 / min(self._block_titles, _TITLES_PER_PROBE)
        return np.where(end > start, n_blocks + cost_per_title * (end - start), 0)

    def _by_grams(
        self, title: str, candidate: _CandidateBand
    ) -> tuple[float, list[Probe]]:
        """Return the cost and probes of the cheapest gram-based search of a band."""
        padded = f"^{title}$"
        n_grams = candidate.unmatched + 1
        if n_grams > len(padded) or len(title) > _MAX_SELECTIVE_TITLE_LENGTH:
            return math.inf, []
        list_ids = [
            [
                _posting_list_id(candidate.band, padded[pos : pos + length])
                for pos in range(len(padded))
            ]
            for length in range(1, MAX_GRAM_LENGTH + 1)
        ]
        rows = self._rows[np.array(list_ids)]
        starts = np.arange(len(padded))
        unmatched_before = np.arange(n_grams)[:, None, None]
        width = _zone_width(candidate.band)
        unmatched_after = candidate.unmatched - unmatched_before
        min_pos = starts + np.maximum(
            -unmatched_before, candidate.least_longer - unmatched_after
        )
        max_pos = starts + np.minimum(
            unmatched_before, candidate.most_longer + unmatched_after
        )
        low = np.clip(min_pos // width, 0, NUM_ZONES)
        high = np.clip(max_pos // width + 1, 0, NUM_ZONES)
        costs = self._cost(self._offsets[rows, low], self._offsets[rows, high])
        selected = [
            (rank, *gram) for rank, gram in enumerate(cheapest_grams(costs, n_grams))
        ]
        return sum(costs[index] for index in selected), [
            Probe(
                list_ids[length_idx][pos],
                int(low[rank, 0, pos]),
                int(high[rank, 0, pos]),
            )
            for rank, length_idx, pos in selected
            if costs[rank, length_idx, pos]
        ]


def assign_tiles(
    query_df: DataFrame, corpus_df: DataFrame, threshold: float, block_titles: int
) -> tuple[DataFrame, DataFrame]:
    """Assign ``expected`` and ``actual`` titles to tiles so that every matching pair shares one.

    Both inputs should be materialized, and both get the ``TILE_KEYS`` columns. Only probed zones
    are populated. A block holds at most about ``block_titles`` titles, and a posting list's probes
    are split into batches if there are many.
    """
    spark = query_df.sparkSession
    distribute_package(spark)
    offset_exprs = ", ".join(
        f"count_if(zone < {zone})" for zone in range(NUM_ZONES + 1)
    )
    postings_by_list = _build_postings(corpus_df.select("actual")).groupBy("list")
    list_offsets = postings_by_list.agg(
        expr(f"array({offset_exprs}) as offsets")
    ).toArrow()
    directory_bc = spark.sparkContext.broadcast(
        PostingDirectory(list_offsets, block_titles)
    )

    @arrow_udf("array<struct<list int, low int, high int>>")
    def route_titles(titles: pa.Array) -> pa.Array:
        probes = [
            directory_bc.value.route(title, threshold) for title in titles.to_pylist()
        ]
        return pa.array(
            probes, pa.list_(pa.struct(dict.fromkeys(Probe._fields, pa.int32())))
        )

    routed_df = materialize(query_df.withColumn("visits", route_titles("expected")))
    probes = routed_df.select(*query_df.columns, inline("visits"))
    probe_stats = probes.groupBy("list").agg(
        expr("bit_or(shiftleft(1, high) - shiftleft(1, low)) as visited"),
        ceil(count("*") / (BATCH_BLOCKS * block_titles)).alias("batches"),
    )
    list_metadata = broadcast(
        materialize(probe_stats.join(spark.createDataFrame(list_offsets), "list"))
    )

    block_ids = f"sequence(offsets[low] div {block_titles}, (offsets[high] - 1) div {block_titles})"
    query_tiles = probes.join(list_metadata, "list").select(
        *query_df.columns,
        "list",
        explode(expr(block_ids)).alias("block"),
        pmod(xxhash64("expected"), col("batches")).alias("batch"),
    )
    # Hash each title to a position within its zone to avoid sorting a posting list in one task.
    position = (
        "offsets[zone] + pmod(xxhash64(actual), offsets[zone + 1] - offsets[zone])"
    )
    probed_postings = (
        _build_postings(corpus_df)
        .join(list_metadata, "list")
        .filter("getbit(visited, zone) = 1")
    )
    corpus_tiles = probed_postings.select(
        *corpus_df.columns,
        "list",
        expr(f"({position}) div {block_titles} as block"),
        expr("explode(sequence(0, batches - 1)) as batch"),
    )
    return query_tiles, corpus_tiles
