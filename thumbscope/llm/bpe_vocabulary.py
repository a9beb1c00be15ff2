"""Load byte-level BPE vocabularies from common tokenizer file formats."""

from __future__ import annotations

import base64
import json
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from thumbscope.llm.bpe_merges import MergeTable

# Default byte-level pre-tokenization pattern, used unless the tokenizer file specifies its own.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer settings and lookup tables for encoding and decoding.

    Text is split on ``special_tokens``, passed through ``normalizers`` and pre-tokenized into the
    matches of ``word_pattern``. Each word starts as one token per byte, using ``final_byte_tokens``
    for the last byte and ``byte_tokens`` for the rest. Decoding looks up each token's bytes in
    ``spellings`` and joins them with ``separator``.
    """

    special_tokens: Mapping[str, int]
    normalizers: Sequence[Callable[[str], str]]
    word_pattern: regex.Pattern
    byte_tokens: np.ndarray
    final_byte_tokens: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    separator: bytes


def _require(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"unsupported tokenizer: {feature}")


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point above Latin-1."""
    fallbacks = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallbacks)
        for c in map(chr, range(256))
    ]


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, ignoring the Greek final-sigma rule."""
    return text.replace("Σ", "σ").lower()


def _get_steps(section: dict | None, key: str) -> list[dict]:
    return [] if section is None else section.get(key, [section])


def _compile_pattern(step: dict) -> regex.Pattern:
    return regex.compile(
        step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])
    )


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        return _lowercase_per_char
    if step["type"] == "Replace":
        return partial(
            regex.sub, _compile_pattern(step), step["content"].replace("\\", r"\\")
        )
    _require(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), f"normalizer {step['type']}"
    )
    return partial(unicodedata.normalize, step["type"])


def _build_word_pattern(steps: list[dict]) -> regex.Pattern:
    step_types = [step["type"] for step in steps]
    _require(
        step_types in (["ByteLevel"], ["Split", "ByteLevel"]),
        f"pre-tokenizers {step_types}",
    )
    _require(not steps[-1]["add_prefix_space"], "add_prefix_space")
    _require(
        steps[-1].get("use_regex", True) == (len(steps) == 1), "no pattern, or two"
    )
    if len(steps) == 1:
        return regex.compile(BYTE_LEVEL_PATTERN)
    pattern = _compile_pattern(steps[0])
    keeps_matches = steps[0]["behavior"] == "Removed" and steps[0]["invert"]
    _require(
        keeps_matches and not pattern.groups, "a split that keeps more than its matches"
    )
    return pattern


def _build_decode_table(id_to_bytes: Mapping[int, bytes]) -> pa.Array:
    return pa.array(
        [id_to_bytes.get(i) for i in range(max(id_to_bytes) + 1)], pa.binary()
    )


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Read a byte-level BPE vocabulary from a Hugging Face ``tokenizers`` JSON file.

    Raises ValueError for unsupported settings that would affect tokenization. Truncation, padding
    and post-processing are ignored. If no decoder is configured, tokens are joined with spaces.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    decoder = spec["decoder"]
    added_tokens = spec["added_tokens"]
    _require(model["type"] == "BPE", f"model {model['type']}")
    for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
        _require(not model.get(option), option)
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        _require(
            not any(token[option] for token in added_tokens),
            f"added tokens with {option}",
        )
    _require(decoder is None or decoder["type"] == "ByteLevel", "its decoder")

    vocab, alphabet = model["vocab"], _byte_alphabet()
    word_suffix = model.get("end_of_word_suffix") or ""
    _require(
        all(c in vocab and c + word_suffix in vocab for c in alphabet),
        "bytes without a token",
    )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = {
        (vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)
    }
    char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
    id_to_bytes = {
        i: bytes(map(char_to_byte.get, t)) if decoder else t.encode()
        for t, i in vocab.items()
    }
    return Vocabulary(
        special_tokens={token["content"]: token["id"] for token in added_tokens},
        normalizers=[
            _build_normalizer(step)
            for step in _get_steps(spec["normalizer"], "normalizers")
        ],
        word_pattern=_build_word_pattern(
            _get_steps(spec["pre_tokenizer"], "pretokenizers")
        ),
        byte_tokens=np.array([vocab[character] for character in alphabet]),
        final_byte_tokens=np.array(
            [vocab[character + word_suffix] for character in alphabet]
        ),
        merges=MergeTable(merges),
        spellings=_build_decode_table(
            id_to_bytes
            | {token["id"]: token["content"].encode() for token in added_tokens}
        ),
        separator=b"" if decoder else b" ",
    )


def read_rank_file(path: str | Path, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Read a vocabulary from a file with one Base64-encoded token and its rank per line.

    Any two tokens can merge if their concatenation is also in the vocabulary.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    merges = {
        (ranks[token[:split_idx]], ranks[token[split_idx:]]): (rank, rank)
        for token, rank in ranks.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    }
    byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
    return Vocabulary(
        special_tokens={},
        normalizers=[],
        word_pattern=regex.compile(pattern),
        byte_tokens=byte_tokens,
        final_byte_tokens=byte_tokens,
        merges=MergeTable(merges),
        spellings=_build_decode_table({rank: token for token, rank in ranks.items()}),
        separator=b"",
    )
