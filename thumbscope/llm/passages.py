"""Remove long repeated passages using a sparse suffix array.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022):
keep the first occurrence of any sequence of 50 or more words and remove all later occurrences.

1. Compute the minimiser of every window in one scan, and drop minimisers that occur only once.
2. Sort the suffixes at the remaining minimisers. Each stores only the words of its own windows, so
   a repeat of any length is found as a chain of overlapping matches and row size stays bounded.
   Tandem repeats of a few words produce identical suffixes, which are collapsed into the first.
3. Compare adjacent suffixes and extend their matches in both directions, without generating pairs.
4. Salt frequent minimisers to spread their suffixes over many tasks. Each task's first occurrence
   of a window is then matched across tasks by fingerprint, so no repeat is missed. Most of these
   windows span boilerplate and unique text, so adjacent ones are shuffled as a bundle, which is
   exploded only if its core (the words common to all its windows) also occurs in another bundle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, inline, struct

from thumbscope.llm.arrays import (
    binary_column,
    to_bytes_and_offsets,
    list_column,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
    run_starts,
    mix64,
    true_runs,
)
from thumbscope.llm.batches import Columns, add_columns, map_batches
from thumbscope.llm.suffixes import (
    WindowConfig,
    extract_contexts,
    find_anchors,
    match_neighbours,
    window_fingerprints,
    word_codes,
)
from thumbscope.llm.words import split_words
from thumbscope.runtime import Stage, materialize, staging

SUFFIXES_PER_SLICE = 512
_SUFFIXES_PER_BATCH = 8_192
# Roughly the square root of a suffix's 39 windows, balancing bundle count against exploded windows.
_WINDOWS_PER_BUNDLE = 6
# The version is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_SPAN_COLUMNS = ["start", "end", "is_later"]
_ADDED_COLUMNS = ("n_words", "n_repeated_words", "n_removed_words", "removed_spans")


def _minimisers(
    ids: pa.Array, texts: pa.Array, shape: WindowConfig
) -> Iterator[Columns]:
    """Yield each document's distinct minimisers with their occurrence counts."""
    words = split_words(texts)
    anchors = find_anchors(words, words.hashes(), shape)
    rows = np.searchsorted(words.offsets, anchors.positions, side="right") - 1
    grams = anchors.grams[np.lexsort((anchors.grams, rows))]
    starts = np.flatnonzero(run_starts(rows) | run_starts(grams))
    yield ids.take(rows[starts]), grams[starts], np.diff(starts, append=len(rows))


def _shared_minimisers(
    texts: DataFrame, shape: WindowConfig, slice_rows: int, output_stage: Stage
) -> DataFrame:
    """Return each document's minimisers that repeat in the corpus, with their slice counts."""
    with staging(texts.sparkSession, "minimisers") as stage:
        minimisers = stage(
            map_batches(
                texts,
                partial(_minimisers, shape=shape),
                "doc_id long, gram long, n int",
            )
        )
        totals = (
            minimisers.groupBy("gram").agg(F.sum("n").alias("n")).filter(col("n") > 1)
        )
        shared = stage(
            totals.select("gram", ceil(col("n") / slice_rows).alias("slices"))
        )
        shared_set = collect_set(struct("gram", "slices")).alias("shared")
        return output_stage(
            minimisers.join(shared, "gram").groupBy("doc_id").agg(shared_set)
        )


def _repeats_previous_suffix(
    anchor_indices: np.ndarray, rows: np.ndarray, context: np.ndarray
) -> np.ndarray:
    """Flag suffixes whose context equals that of the previous anchor in the same text."""
    is_consecutive = (np.diff(anchor_indices) == 1) & (np.diff(rows) == 0)
    return np.append(False, is_consecutive & (context[1:] == context[:-1]).all(axis=1))


def _suffixes(
    ids: pa.Array,
    versions: pa.Array,
    texts: pa.Array,
    shared: pa.Array,
    shape: WindowConfig,
) -> Iterator[Columns]:
    """Yield the suffixes at shared minimisers, with the number of words their tandem repeats add."""
    words = split_words(texts)
    hashes = words.hashes()
    anchors = find_anchors(words, hashes, shape)
    codes = word_codes(hashes, shape)
    grams, slices = shared.flatten().flatten()
    slices = slices.take(pc.index_in(anchors.grams, grams)).fill_null(0).to_numpy()
    shared_indices = np.flatnonzero(slices)
    for start in range(0, len(shared_indices), _SUFFIXES_PER_BATCH):
        indices = shared_indices[start : start + _SUFFIXES_PER_BATCH]
        batch = anchors.take(indices)
        rows = np.searchsorted(words.offsets, batch.positions, side="right") - 1
        contexts = extract_contexts(codes, batch, shape)
        is_run_start = ~_repeats_previous_suffix(indices, rows, np.hstack(contexts))
        tandem_lengths = (
            batch.positions[np.roll(is_run_start, -1)] - batch.positions[is_run_start]
        )
        indices, batch, rows = (
            indices[is_run_start],
            batch.take(is_run_start),
            rows[is_run_start],
        )

        doc_ids = ids.to_numpy()[rows]
        positions = batch.positions - words.offsets[rows]
        salt = (
            mix64(doc_ids.view(np.uint64)).view(np.int64)
            + positions // SUFFIXES_PER_SLICE
        )
        after, before = (
            binary_column(
                context[is_run_start], 4 * context.shape[1] * np.arange(len(rows) + 1)
            )
            for context in contexts
        )
        slice_columns = batch.grams, salt % slices[indices], slices[indices] > 1
        yield *slice_columns, after, before, doc_ids, versions.take(
            rows
        ), positions, tandem_lengths


def _merge_spans(
    ids: np.ndarray,
    versions: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_later: bool,
) -> Columns:
    """Merge overlapping or adjacent spans per document, leaving the bundle columns null."""
    order = np.lexsort((starts, versions, ids))
    ids, versions, starts, ends = (
        values[order] for values in (ids, versions, starts, ends)
    )
    base = np.cumsum(run_starts(ids) | run_starts(versions)) << 32
    max_ends = np.maximum.accumulate(base + ends)
    is_start = base + starts > np.append(0, max_ends[:-1])
    starts, ends = starts[is_start], (max_ends - base)[np.roll(is_start, -1)]
    nulls = pa.nulls(len(starts))
    return (
        ids[is_start],
        versions[is_start],
        starts,
        ends,
        np.full(len(starts), is_later),
        nulls,
        nulls,
    )


def _bundle_windows(
    is_first: np.ndarray, after: np.ndarray, before: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Bundle first-occurrence windows; return each bundle's suffix index, core hash and windows."""
    rows, shifts = np.nonzero(is_first)
    fingerprints = window_fingerprints(after, before)[rows, shifts]
    windows = pa.StructArray.from_arrays(
        [positions[rows] - shifts, fingerprints], ["start", "fingerprint"]
    )
    starts = np.flatnonzero(
        run_starts(rows) | run_starts(shifts // _WINDOWS_PER_BUNDLE)
    )
    cores = window_fingerprints(after, before, _WINDOWS_PER_BUNDLE)[
        rows[starts], shifts[starts]
    ]
    return rows[starts], cores, list_column(windows, np.append(starts, len(rows)))


def _find_repeats(
    grams: pa.Array,
    is_sliced: pa.Array,
    after: pa.Array,
    before: pa.Array,
    *place: pa.Array,
) -> Iterator[Columns]:
    """Yield the repeated spans in a batch of sorted suffixes, then unresolved first occurrences."""
    after, before = (
        np.frombuffer(to_bytes_and_offsets(context)[0], np.uint32).reshape(
            len(context), -1
        )
        for context in (after, before)
    )
    grams, ids, versions, positions, tandem_lengths = (
        column.to_numpy() for column in (grams, *place)
    )
    order = np.lexsort((positions, versions, ids))
    is_new_location = np.any(
        [run_starts(key[order]) for key in (ids, versions, positions)], axis=0
    )
    matches = match_neighbours(
        after, before, np.cumsum(is_new_location)[order.argsort()]
    )
    min_words = after.shape[1]
    lookback = before.shape[1]

    for windows, is_later in ((matches.is_copied, False), (matches.is_later, True)):
        rows = np.flatnonzero(windows.any(axis=1))
        starts = positions[rows] - lookback + windows[rows, ::-1].argmax(axis=1)
        ends = positions[rows] + min_words - windows[rows].argmax(axis=1)
        yield _merge_spans(ids[rows], versions[rows], starts, ends, is_later)

    # Tandem repeats duplicate every window of their suffix, starting one window past its last.
    rows = np.flatnonzero(tandem_lengths)
    starts = positions[rows] - np.count_nonzero(before[rows], axis=1)
    ends = positions[rows] + np.count_nonzero(after[rows], axis=1)
    yield _merge_spans(ids[rows], versions[rows], starts, ends, False)
    yield _merge_spans(
        ids[rows],
        versions[rows],
        ends - min_words + 1,
        ends + tandem_lengths[rows],
        True,
    )

    # A minimiser at a batch boundary may continue in an adjacent batch, so treat it as sliced.
    may_be_split = is_sliced.to_numpy(zero_copy_only=False) | np.isin(
        grams, grams[[0, -1]]
    )
    rows = np.flatnonzero(may_be_split & matches.is_first.any(axis=1))
    unresolved = (
        values[rows] for values in (matches.is_first, after, before, positions)
    )
    suffix_indices, cores, windows = _bundle_windows(*unresolved)
    rows, nulls = rows[suffix_indices], pa.nulls(len(suffix_indices))
    yield ids[rows], versions[rows], nulls, nulls, nulls, grams[rows] ^ cores, windows


def _explode_shared_bundles(
    bundles: DataFrame, shape: WindowConfig, stage: Stage
) -> DataFrame:
    """Return one row per window for bundles whose core occurs in more than one bundle."""
    shared = stage(
        bundles.groupBy("core").count().filter(col("count") > 1).select("core")
    )
    windows = stage(
        bundles.join(shared, "core").select(*_DOCUMENT_KEYS, "core", inline("windows"))
    )
    return windows.withColumn("end", col("start") + shape.min_words)


def _resolve_cross_slice_repeats(windows: DataFrame, stage: Stage) -> DataFrame:
    """Return the spans of per-slice first occurrences that also appear in another slice."""
    keys = ["core", "fingerprint"]
    location = struct(*_DOCUMENT_KEYS, "start")
    bounds = windows.groupBy(*keys).agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    repeated = stage(bounds.filter(col("first") != col("last")).drop("last"))
    joined = windows.join(repeated, keys)
    return joined.withColumn("is_later", location != col("first")).select(
        *_DOCUMENT_KEYS, *_SPAN_COLUMNS
    )


def _repeated_spans(
    texts: DataFrame, shape: WindowConfig, slice_rows: int
) -> DataFrame:
    """Return ``spans`` for each document with repeats; it has fewer than two spans per word."""
    with staging(texts.sparkSession, "passages") as stage:
        collected = texts.join(
            _shared_minimisers(texts, shape, slice_rows, stage), "doc_id"
        )
        suffixes = map_batches(
            collected.select(
                "doc_id", F.hash("text").alias("version"), "text", "shared"
            ),
            partial(_suffixes, shape=shape),
            "gram long, slice int, is_sliced boolean, after binary, before binary, "
            "doc_id long, version int, position int, echoed int",
        )
        suffix_array = suffixes.repartition("gram", "slice").sortWithinPartitions(
            "gram", "after"
        )
        matches = stage(
            map_batches(
                suffix_array.drop("slice"),
                _find_repeats,
                "doc_id long, version int, start int, end int, is_later boolean, "
                "core long, windows array<struct<start: int, fingerprint: long>>",
            )
        )
        is_bundle = col("core").isNotNull()
        resolved = _resolve_cross_slice_repeats(
            _explode_shared_bundles(matches.filter(is_bundle), shape, stage), stage
        )
        spans = (
            matches.filter(~is_bundle)
            .select(*_DOCUMENT_KEYS, *_SPAN_COLUMNS)
            .union(resolved)
        )
        collected = collect_set(struct(*_SPAN_COLUMNS)).alias("spans")
        return materialize(spans.groupBy(*_DOCUMENT_KEYS).agg(collected))


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Merge each text's spans and remove later occurrences along with their trailing whitespace."""
    words = split_words(texts)
    # One slot per word, plus a sentinel after each text so that runs cannot cross text boundaries.
    offsets = words.offsets + np.arange(len(texts) + 1)
    starts, ends, is_later = (
        f.to_numpy(zero_copy_only=False) for f in spans.flatten().flatten()
    )
    base = offsets[parent_indices(spans.value_lengths().fill_null(0).to_numpy())]
    is_repeated = _coverage_mask(base + starts, base + ends, offsets[-1])
    is_removed = _coverage_mask(
        (base + starts)[is_later], (base + ends)[is_later], offsets[-1]
    )

    starts, ends = true_runs(is_removed)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[starts - rows]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends - rows], text_ends[rows]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = keep_mask[
        concat_ranges(byte_starts, byte_ends - byte_starts)
    ] = False
    lengths = row_sums(keep_mask, words.text_starts, np.int64)
    cleaned = binary_column(
        np.frombuffer(words.data, np.uint8)[keep_mask], counts_to_offsets(lengths)
    )

    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return (
        pc.if_else(texts.is_valid(), cleaned.view(pa.string()), None),
        words.counts,
        row_sums(is_repeated, offsets, np.int64),
        row_sums(is_removed, offsets, np.int64),
        list_column(removed_spans, np.searchsorted(starts, offsets)),
    )


def remove_repeated_passages(
    docs: DataFrame,
    shape: WindowConfig = WindowConfig(),
    slice_rows: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs earlier in the corpus.

    Occurrences are ordered by id, then by position in the text. Matching is case-sensitive and
    ignores differences in whitespace. Every row is returned, with ``n_words``,
    ``n_repeated_words`` (including first occurrences), ``n_removed_words`` and ``removed_spans``
    (zero-based word offsets, end-exclusive).

    Null, empty and short texts are unchanged, as are rows with a null id. Rows with the same id
    and text count as one document, not as repeats of each other; different texts with the same id
    are ordered by hash. Texts and repeats may be of any length. Existing columns with the output
    column names are overwritten, and empty input returns no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text").dropna()
    spans = _repeated_spans(texts, shape, slice_rows)
    packed = docs.drop(*_ADDED_COLUMNS).select(
        "doc_id", F.hash("text").alias("version"), struct("*").alias("row")
    )
    docs_with_spans = packed.join(spans, _DOCUMENT_KEYS, "left").select(
        "row.*", col("spans").alias("removed_spans")
    )
    schema = (
        "text string, n_words long, n_repeated_words long, n_removed_words long, "
        "removed_spans array<struct<start: int, end: int>>"
    )
    return add_columns(docs_with_spans, _remove_spans, schema, "text", "removed_spans")
