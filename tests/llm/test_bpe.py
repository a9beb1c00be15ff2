"""Tests that BPE encoding and decoding match the tokenizers and tiktoken libraries."""

from __future__ import annotations

import base64
import json
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, random_text
from tests.support import create_df, collect_tuples
from thumbscope.llm import bpe
from thumbscope.llm.bpe_vocabulary import (
    BYTE_LEVEL_PATTERN,
    read_rank_file,
    read_tokenizer_json,
)

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " \t\r\n",
    "It's WE'LL they'RE 3.14159 ½",
    "ΟΔΟΣ İstanbul Straße e\u0301 \u212b ﬁ",
    "好玩 👨‍👩‍👧 \0 \x1c \x85 \xa0 \u2028 \ufeff",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|startoftext|> <|endof",
    "a" * 255 + " " + "a" * 256 + " " + "a" * 257,
    "thequickbrownfox" * 400 + "!?" * 900 + "好" * 300,
]
TEXT_STRATEGY = st.text(
    st.characters(max_codepoint=0x52F) | st.sampled_from("etaoin  '\n好👍"), max_size=60
)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def both(name: str):
    return read_tokenizer_json(tokenizer_file(name)), Tokenizer.from_file(
        str(tokenizer_file(name))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@given(texts=st.lists(TEXT_STRATEGY, max_size=8))
@example(texts=EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=60)
def test_encode_and_decode_match_tokenizers_library(name, texts):
    vocabulary, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = bpe.encode_batch(pa.array(texts, pa.string()), vocabulary)
    assert (ids.to_pylist(), counts.tolist()) == (
        expected,
        [len(tokens) for tokens in expected],
    )
    (decoded,) = bpe.decode_batch(ids, vocabulary)
    assert decoded.to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_rank_file_encoding_matches_tiktoken():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    ids, _ = bpe.encode_batch(pa.array(EDGE_CASE_TEXTS), read_rank_file(path))
    assert ids.to_pylist() == [
        reference.encode_ordinary(text) for text in EDGE_CASE_TEXTS
    ]


def test_round_trip_preserves_edge_case_rows(spark):
    vocabulary, _ = both("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, None, random_text(random.Random(7), 200_000, "cc")]
    rows = [(None, "no id"), (0, texts[0]), *enumerate(texts)]
    docs = create_documents_df(spark, rows, "token_ids", "decoded", "other")
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert collect_tuples(decoded_df, "doc_id", "decoded", "other") == [
        (n, t or "", "extra") for n, t in rows
    ]
    assert (
        collect_tuples(
            bpe.decode(
                bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_decode_skips_invalid_token_ids(spark):
    rows = [(0, None), (1, [64, None, -1, 10**6, 65]), (2, [127])]
    encoded_df = create_df(spark, rows, "n int, token_ids array<int>")
    decoded_df = bpe.decode(encoded_df, both("byte_bpe_50k.json")[0])
    assert collect_tuples(decoded_df, "n", "decoded") == [
        (0, ""),
        (1, "ab"),
        (2, "\ufffd"),
    ]


def test_rejects_unsupported_tokenizer_setting(tmp_path):
    spec = json.loads(tokenizer_file("word_bpe_49k.json").read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "t.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        read_tokenizer_json(tmp_path / "t.json")
