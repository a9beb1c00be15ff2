"""Restore obfuscated spelling with a noisy channel model.

The channel can substitute a look-alike for a letter (``1d10t``), insert separators between letters
(``i d i o t``) or repeat letters (``idiooot``). In spans that match these patterns, each character
becomes a lattice column with one arc per candidate interpretation. The Viterbi algorithm then finds
the path with the lowest combined channel and character language model cost. A single doubled letter
is treated as normal spelling. So is a single space or hyphen, unless the surrounding letters are
far more frequent without it, as in ``id iot``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thumbscope.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    row_sums,
    run_starts,
    true_runs,
)
from thumbscope.llm.batches import Columns, add_columns, count_buckets
from thumbscope.llm.character_model import (
    CONTEXT_LENGTH,
    BUCKET_BITS,
    SYMBOL_MASK,
    SYMBOL_BITS,
    CharacterModel,
    ngram_buckets,
)
from thumbscope.llm.letters import (
    SPACE,
    to_code_points,
    normalize_code_points,
    normalize_words,
    to_strings,
)

# Maps each digit or symbol to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " *-./_~"
MAX_GAP = 3
# Channel costs, in nats, of decoding a look-alike as a letter or keeping it as a literal.
READING_COST = 2.5
LITERAL_COST = 4.0
EXCLAMATION_COST = 1.0
# Skipping the first repeat must cost more than a typical letter, or the shorter word always wins.
SEPARATOR_COST = 1.0
FIRST_REPEAT_COST = 4.5
FURTHER_REPEAT_COST = 2.5
# For a single separator between two runs of letters: the cost of skipping it, and how many times
# more frequent the surrounding letters must be without it for a skip to be considered.
SPLIT_COST, SPLIT_ODDS = 6.0, 20.0

_COLUMNS_PER_CHUNK = 1 << 15
_LITERAL, _SKIP = 0, 3
_ASCII = [chr(code_point) for code_point in range(129)]
_SUBSTITUTIONS = np.array(
    [[*map(ord, LOOKALIKES.get(c, "").ljust(2, "\0"))] for c in _ASCII], np.uint32
)
_IS_LOOKALIKE = _SUBSTITUTIONS[:, 0] > 0
_IS_SEPARATOR = np.array([c in SEPARATORS for c in _ASCII])


def _neighbouring_values(values: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    return [values[positions + offset] for offset in (-2, -1, 1, 2)]


def _find_obfuscated_spans(
    code_points: np.ndarray, model: CharacterModel | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of words, or runs of spaced letters, that look obfuscated.

    Repeated letters and split words are only detected when ``model`` is provided.
    """
    letters = normalize_code_points(code_points)
    is_letter = letters != SPACE
    is_lookalike = _IS_LOOKALIKE.take(code_points, mode="clip")
    is_separator = _IS_SEPARATOR.take(code_points, mode="clip")
    is_symbol = is_letter | is_lookalike
    prev_is_symbol = np.roll(is_symbol, 1)
    next_is_symbol = np.roll(is_symbol, -1)
    in_word = code_points > SPACE
    is_letter_pair = is_letter & np.roll(is_letter, 1)
    is_word_break = (
        is_separator & np.roll(is_letter_pair, 1) & np.roll(is_letter_pair, -2)
    )

    is_suspect = is_lookalike & (np.roll(is_letter, 1) | np.roll(is_letter, -1))
    is_suspect |= (
        is_separator & in_word & prev_is_symbol & next_is_symbol & ~is_word_break
    )
    if model is not None:
        is_repeat = is_letter & (letters == np.roll(letters, 1))
        is_suspect |= is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, 2))
        word_breaks = np.flatnonzero(is_word_break)
        neighbours = _neighbouring_values(letters, word_breaks)
        separated_count = model.frequency(
            *neighbours[:2], letters[word_breaks], *neighbours[2:]
        )
        splits = word_breaks[
            model.frequency(*neighbours) > SPLIT_ODDS * (separated_count + 1)
        ]
        is_suspect[splits] = in_word[splits] = True

    isolated_idx = np.flatnonzero(is_symbol & ~prev_is_symbol & ~next_is_symbol)
    gaps = np.diff(isolated_idx) - 1
    is_close = np.pad((gaps <= MAX_GAP) & is_separator[isolated_idx[:-1] + 1], 1)
    is_chained = is_close[1:-1] & (is_close[:-2] | is_close[2:])
    gap_idx = concat_ranges(isolated_idx[:-1][is_chained] + 1, gaps[is_chained])
    is_suspect[gap_idx] = in_word[gap_idx] = True

    starts, ends = true_runs(in_word)
    suspect_spans = np.unique(
        np.searchsorted(starts, np.flatnonzero(is_suspect), side="right") - 1
    )
    starts, lengths = starts[suspect_spans], (ends - starts)[suspect_spans]
    has_letter = (
        row_sums(
            is_letter[concat_ranges(starts, lengths)],
            counts_to_offsets(lengths),
            np.int64,
        )
        > 0
    )
    return starts[has_letter], (starts + lengths)[has_letter]


def _build_lattice(
    code_points: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output code point and cost of each arc for the characters at ``positions``.

    Each character has four arcs: the literal, two letter substitutions and a skip. Arcs that do
    not apply have infinite cost.
    """
    observed = code_points[positions]
    previous = code_points[positions - 1]
    substitutions = _SUBSTITUTIONS.take(observed, axis=0, mode="clip")
    is_lookalike = substitutions[:, 0] > 0
    letters = normalize_code_points(observed)
    is_repeat = np.where(
        letters != SPACE,
        letters == normalize_code_points(previous),
        is_lookalike & (observed == previous),
    )
    literal_cost = np.where(observed == ord("!"), EXCLAMATION_COST, LITERAL_COST) * (
        is_lookalike & ~is_repeat
    )
    is_separator = _IS_SEPARATOR.take(observed, mode="clip")
    is_word_break = is_separator & (
        normalize_code_points(np.array(_neighbouring_values(code_points, positions)))
        != SPACE
    ).all(axis=0)
    skip_cost = np.select(
        [
            is_word_break,
            is_separator,
            is_repeat & (previous == code_points[positions - 2]),
            is_repeat,
        ],
        [SPLIT_COST, SEPARATOR_COST, FURTHER_REPEAT_COST, FIRST_REPEAT_COST],
        np.inf,
    )
    costs = np.column_stack(
        [literal_cost, np.where(substitutions > 0, READING_COST, np.inf), skip_cost]
    )
    return np.column_stack([observed, substitutions, observed]), costs


def viterbi(
    outputs: np.ndarray,
    costs: np.ndarray,
    lengths: np.ndarray,
    model: CharacterModel,
    initial_context: np.ndarray | int = SPACE,
) -> np.ndarray:
    """Return each column's arc on the lowest-cost path, for a batch of lattices of given lengths.

    A state is a (lattice, context) pair, starting from ``initial_context``. Only the lowest-cost
    path into each state is kept, with no other pruning. Ties are broken by context sort order,
    then by the earlier arc.
    """
    symbols = (normalize_code_points(outputs) & SYMBOL_MASK).astype(np.uint64)
    offsets = counts_to_offsets(lengths)
    lattice_ids = np.arange(len(lengths))
    contexts = np.full(len(lengths), initial_context, np.uint64)
    path_costs = np.zeros(len(lengths))
    backpointers = []
    for step in range(lengths.max()):
        active_states = np.flatnonzero(lengths[lattice_ids] > step)
        active_idx, arcs = np.nonzero(
            np.isfinite(costs[offsets[lattice_ids[active_states]] + step])
        )
        parents = active_states[active_idx]
        lattice_ids = lattice_ids[parents]
        contexts = contexts[parents]
        columns = offsets[lattice_ids] + step
        arc_symbols = symbols[columns, arcs]
        path_costs = path_costs[parents] + costs[columns, arcs]
        emit_idx = np.flatnonzero(
            (arcs != _SKIP)
            & ((arc_symbols != SPACE) | (contexts & SYMBOL_MASK != SPACE))
        )
        path_costs[emit_idx] += model.surprisal(
            contexts[emit_idx], arc_symbols[emit_idx]
        )
        contexts[emit_idx] = contexts[emit_idx] << SYMBOL_BITS | arc_symbols[emit_idx]

        order = np.lexsort((path_costs, contexts, lattice_ids))
        best = order[run_starts(lattice_ids[order]) | run_starts(contexts[order])]
        lattice_ids = lattice_ids[best]
        contexts = contexts[best]
        path_costs = path_costs[best]
        final_states = np.flatnonzero(lengths[lattice_ids] == step + 1)
        final_states = final_states[
            np.lexsort((path_costs[final_states], lattice_ids[final_states]))
        ]
        best_final_states = final_states[run_starts(lattice_ids[final_states])]
        backpointers.append(
            (parents[best], columns[best], arcs[best], best_final_states)
        )

    best_arcs = np.zeros(len(costs), np.int64)
    states = np.zeros(0, np.int64)
    for parents, columns, arcs, best_final_states in reversed(backpointers):
        states = np.append(states, best_final_states)
        best_arcs[columns[states]] = arcs[states]
        states = parents[states]
    return best_arcs


def decode(
    outputs: np.ndarray, costs: np.ndarray, lengths: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return the same result as :func:`viterbi` in fewer steps by splitting the lattices.

    After four unambiguous letters, all paths converge to the same state. Splitting there gives
    independent segments that can be decoded in one batch. Segments with no ambiguity are skipped.
    """
    symbols = (normalize_code_points(outputs[:, _LITERAL]) & SYMBOL_MASK).astype(
        np.uint64
    )
    offsets = counts_to_offsets(lengths)
    is_ambiguous = np.isfinite(costs[:, _LITERAL + 1 :]).any(axis=1)
    is_segment_start = concat_ranges(0 * lengths, lengths) >= CONTEXT_LENGTH
    contexts = np.zeros_like(symbols)
    for lag in range(CONTEXT_LENGTH, 0, -1):
        is_segment_start &= np.roll(~is_ambiguous & (symbols != SPACE), lag)
        contexts = contexts << SYMBOL_BITS | np.roll(symbols, lag)
    is_segment_start[offsets[:-1]], contexts[offsets[:-1]] = True, SPACE

    segment_offsets = np.append(np.flatnonzero(is_segment_start), len(costs))
    needs_decoding = row_sums(is_ambiguous, segment_offsets, np.int64) > 0
    starts = segment_offsets[:-1][needs_decoding]
    sizes = np.diff(segment_offsets)[needs_decoding]
    arcs = np.full(len(costs), _LITERAL)
    if len(starts):
        positions = concat_ranges(starts, sizes)
        arcs[positions] = viterbi(
            outputs[positions], costs[positions], sizes, model, contexts[starts]
        )
    return arcs


def restore_batch(
    texts: pa.Array, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the restored code points (including padding), offsets and per-text edit counts."""
    code_points, offsets = to_code_points(texts, MAX_GAP)
    starts, ends = _find_obfuscated_spans(code_points, model)
    # Decode each span with its trailing whitespace character, which must not be skipped.
    lengths = ends + 1 - starts
    chunk_ids = counts_to_offsets(lengths)[:-1] // _COLUMNS_PER_CHUNK

    restored = code_points.copy()
    arcs = np.full(len(code_points), _LITERAL, np.int8)
    for in_chunk in (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids)):
        positions = concat_ranges(starts[in_chunk], lengths[in_chunk])
        outputs, costs = _build_lattice(code_points, positions)
        costs[positions == np.repeat(ends[in_chunk], lengths[in_chunk]), _SKIP] = np.inf
        arcs[positions] = decode(outputs, costs, lengths[in_chunk], model)
        restored[positions] = outputs[np.arange(len(positions)), arcs[positions]]
    skipped = np.flatnonzero(arcs == _SKIP)
    edit_counts = np.diff(np.searchsorted(np.flatnonzero(arcs != _LITERAL), offsets))
    return (
        np.delete(restored, skipped),
        offsets - np.searchsorted(skipped, offsets),
        edit_counts,
    )


def _clean_ngram_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    code_points, offsets = to_code_points(texts, MAX_GAP)
    starts, ends = _find_obfuscated_spans(code_points)
    masked = code_points.copy()
    masked[concat_ranges(starts, ends - starts)] = SPACE
    letters, offsets = normalize_words(masked, offsets)
    # Start every text from the same context so the counts do not depend on row order.
    return ngram_buckets(
        np.insert(letters, np.repeat(offsets[1:], CONTEXT_LENGTH), SPACE)
    )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character language model by counting n-grams across all texts.

    Words with look-alikes or separators are excluded, since their fragments would count as words.
    Words with repeated letters are kept so the model learns which repeats occur in the language.
    """
    counts = count_buckets(docs.select("text"), _clean_ngram_buckets, 1 << BUCKET_BITS)
    return CharacterModel.from_counts(counts)


def deobfuscate(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add the ``restored`` text and ``n_edits``, the number of characters replaced or removed.

    All other characters are unchanged, and null text becomes an empty string. Words are decoded
    without truncation, and ties are broken as in :func:`viterbi`. Rows are processed
    independently, so duplicate rows and null ids pass through. Existing output columns are
    overwritten, and empty input returns an empty DataFrame.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def restore(texts: pa.Array) -> Columns:
        code_points, offsets, edit_counts = restore_batch(texts, model_bc.value)
        return (
            pa.array(to_strings(code_points, offsets, MAX_GAP), pa.string()),
            edit_counts,
        )

    return add_columns(docs, restore, "restored string, n_edits bigint", "text")
