"""Encode text to token ids and decode it back using a byte-pair encoding (BPE) vocabulary.

Both operations run in a single scan without a shuffle. The vocabulary, whose size does not depend
on the data, is broadcast, and merges are applied once per distinct word in a batch.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from thumbscope.llm.arrays import (
    to_bytes_and_offsets,
    list_column,
    counts_to_offsets,
    concat_ranges,
)
from thumbscope.llm.batches import Columns, add_columns
from thumbscope.llm.bpe_vocabulary import Vocabulary


def _mark_special_token(special_token: str) -> bytes:
    """Prefix a special token with an invalid UTF-8 byte so it cannot collide with a word."""
    return b"\xff" + special_token.encode()


def _pre_tokenize(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, list[int]]:
    """Split texts into a flat array of words and special tokens, with per-text offsets."""
    longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    words, offsets = [], [0]
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        for i, segment in enumerate(
            special_pattern.split(text.decode(errors="replace"))
        ):
            if i % 2:
                words.append(_mark_special_token(segment))
                continue
            for normalize in vocabulary.normalizers:
                segment = normalize(segment)
            words += vocabulary.word_pattern.findall(segment)
        offsets.append(len(words))
    return pa.array(words, pa.binary()), offsets


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> Columns:
    """Return the token ids and token count for each text."""
    words, word_offsets = _pre_tokenize(texts, vocabulary)
    words = words.dictionary_encode()
    data, offsets = to_bytes_and_offsets(words.dictionary)
    raw_bytes = np.frombuffer(data, np.uint8)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    symbols = vocabulary.byte_tokens[raw_bytes]
    last_byte_idx = offsets[1:][lengths > 0] - 1
    symbols[last_byte_idx] = vocabulary.final_byte_tokens[raw_bytes[last_byte_idx]]
    for special_token, token_id in vocabulary.special_tokens.items():
        if (
            word_idx := words.dictionary.index(
                _mark_special_token(special_token)
            ).as_py()
        ) >= 0:
            symbols[starts[word_idx]], lengths[word_idx] = token_id, 1

    tokens, counts = vocabulary.merges.apply(symbols, starts, lengths)
    word_indices = words.indices.to_numpy()
    token_offsets = counts_to_offsets(counts[word_indices])[word_offsets]
    ids = tokens[
        concat_ranges(counts_to_offsets(counts)[word_indices], counts[word_indices])
    ]
    return list_column(ids, token_offsets), np.diff(token_offsets)


def decode_batch(token_ids: pa.Array, vocabulary: Vocabulary) -> Columns:
    """Decode each list of token ids to text."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    token_bytes = vocabulary.spellings.take(pa.array(ids, mask=is_unknown))
    offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    offsets = counts_to_offsets(token_bytes.is_valid().to_numpy(zero_copy_only=False))[
        offsets
    ]
    joined = pc.binary_join(
        list_column(token_bytes.drop_null(), offsets), vocabulary.separator
    )
    return [
        pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
    ]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Tokenize each text without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    Null and empty texts produce no tokens. Special tokens in the text map to their ids, but none
    are inserted. There is no limit on text or word length, and equal-rank merges apply leftmost
    first. Rows are processed independently, so duplicate rows and null ids pass through. Existing
    output columns are overwritten, and empty input returns an empty DataFrame.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    output_schema = "token_ids array<int>, n_tokens bigint"
    return add_columns(
        docs, lambda texts: encode_batch(texts, vocab_bc.value), output_schema, text
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a ``decoded`` text column.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    becomes the replacement character. Rows are processed independently, an existing ``decoded``
    column is overwritten, and empty input returns an empty DataFrame.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    return add_columns(
        encoded,
        lambda ids: decode_batch(ids, vocab_bc.value),
        "decoded string",
        token_ids,
    )
