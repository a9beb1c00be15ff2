"""Quality filtering by importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two
models over hashed unigrams and bigrams are fitted, one to the target text and one to the whole
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and taking the top ``k`` samples ``k`` documents without replacement, with
probability proportional to weight.

Texts are never shuffled: they are scanned once each for counting, scoring and filtering.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, log, struct

from thumbscope.llm.arrays import GOLDEN_GAMMA, row_sums, run_starts, mix64
from thumbscope.llm.batches import Columns, add_columns, count_buckets
from thumbscope.llm.sampling import training_sample, uniform
from thumbscope.llm.words import split_words
from thumbscope.operators.ordering import number_rows
from thumbscope.runtime import materialize

BUCKETS = 1 << 16
MAX_LABELLED_ROWS = 50_000
# Additive smoothing for observed and expected target counts, to limit the effect of rare buckets.
PSEUDO_COUNT = 20
# Weights are normalised to a fixed passage length so that document length does not dominate. Each
# token count is padded with a few neutral tokens so that very short texts avoid extreme weights.
PASSAGE_TOKENS, NEUTRAL_TOKENS = 128, 16
_ECHO, _TEXT_START = 1, 2
# Log ratios are quantised to multiples of this, so their sums are exact in any order.
_RESOLUTION = 2.0**-20


def _ngram_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram and bigram ending at each token, and text offsets.

    A token equal to the previous one is replaced with the ``_ECHO`` sentinel, so the models can
    learn from consecutive repetition regardless of which word is repeated.
    """
    words = split_words(texts, fold_case=True, punctuation_apart=True)
    tokens = words.hashes()
    text_starts = words.offsets[:-1][words.counts > 0]
    is_repeat = ~run_starts(tokens)
    is_repeat[text_starts] = False
    tokens[is_repeat] = _ECHO
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[text_starts] = _TEXT_START
    ngrams = np.stack([tokens, mix64(prev_tokens * GOLDEN_GAMMA + tokens)])
    return (ngrams % buckets).view(np.int64), words.offsets


def _count_indices(
    texts: pa.Array, is_target: pa.Array, buckets: int
) -> Iterator[np.ndarray]:
    ngrams, offsets = _ngram_buckets(texts, buckets)
    is_target_token = np.repeat(
        is_target.to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    yield (ngrams + buckets * is_target_token).ravel()


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log probability ratios of target text to raw text."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, is_target: Column, buckets: int = BUCKETS
    ) -> ImportanceModel:
        """Fit the raw distribution on all ``docs`` and the target on rows matching ``is_target``.

        If there is no target text, every ratio is 1.
        """
        labelled = docs.select(
            "text", coalesce(is_target, lit(False)).alias("is_target")
        )
        counts = count_buckets(
            labelled, partial(_count_indices, buckets=buckets), 2 * buckets
        )
        target = counts[buckets:]
        raw = counts[:buckets] + counts[buckets:]
        expected = raw * (target.sum() / max(raw.sum(), 1))
        log_ratios = np.log((target + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
        return cls(np.round(log_ratios / _RESOLUTION) * _RESOLUTION)

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add ``log_weight``, computed over all tokens of the text; null and empty texts get 0."""
        return add_columns(docs, self._log_weights, "log_weight double", "text")

    def _log_weights(self, texts: pa.Array) -> Columns:
        ngrams, offsets = _ngram_buckets(texts, len(self.log_ratios))
        totals = row_sums(self.log_ratios[ngrams].sum(axis=0), offsets)
        return [totals * PASSAGE_TOKENS / (np.diff(offsets) + NEUTRAL_TOKENS)]


def gumbel_key(seed: int) -> Column:
    """Return ``log_weight`` plus Gumbel noise derived deterministically from ``doc_id``."""
    return col("log_weight") - log(-log(uniform("doc_id", "gumbel", seed)))


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> Column:
    """Return a predicate that selects the ``k`` rows with the largest Gumbel keys.

    The keys are range-sorted to find the ``k``-th; rows tied with it are also selected.
    """
    keys = weighted.select(gumbel_key(seed).alias("key"))
    top_keys = number_rows(keys, [desc("key")], "rank").filter(col("rank") <= k)
    min_key = top_keys.agg(F.min("key")).first()[0]
    return gumbel_key(seed) >= (math.inf if min_key is None else min_key)


def _best_threshold(examples: pa.Table) -> float:
    """Return the lowest log weight threshold that minimises weighted classification error."""
    levels, level_indices = np.unique(
        examples["log_weight"].to_numpy(), return_inverse=True
    )
    is_good = examples["is_good"].to_numpy()
    weights = examples["weight"].to_numpy()
    rejection_costs = np.bincount(
        level_indices, np.where(is_good, weights, -weights), len(levels)
    )
    split_index = int(np.argmin(np.append(0, np.cumsum(rejection_costs)[:-1])))
    if split_index == 0:
        return -math.inf
    return float(levels[split_index - 1 : split_index + 1].mean())


@dataclass(frozen=True)
class QualitySample:
    """Per-row sampling ``decisions``, with the model and predicate to apply them without a join."""

    decisions: DataFrame
    model: ImportanceModel
    is_kept: Column

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that are in the sample, with their columns unchanged."""
        packed = docs.select("doc_id", "text", struct("*").alias("row"))
        return self.model.weigh(packed).filter(self.is_kept).select("row.*")


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    keep_share: float | None = None,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    seed: int = 0,
) -> QualitySample:
    """Sample documents that resemble those with ``labels.quality`` equal to 1.

    The target model is fitted on at most ``max_labelled_rows`` labelled documents and the raw
    model on all documents. ``keep_share`` is the fraction of rows to sample. By default, the sample
    size is the number of rows at or above the weight threshold that best separates good from bad
    labels; if no threshold helps, all rows are kept.

    The decisions have one row per input row: ``doc_id``, ``log_weight``, ``sample_key``, ``kept``.
    Null and empty texts get a neutral log weight of 0, and long texts are scored without
    truncation. Rows with the same id, including null, get the same noise, so duplicate rows are
    kept or dropped together. Null labels and all other columns are ignored, and empty input
    returns no rows.
    """
    if keep_share is not None and not 0 <= keep_share <= 1:
        raise ValueError("keep_share must lie between 0 and 1")
    binary_labels = labels.select("doc_id", (col("quality") == 1).alias("is_good"))
    examples = broadcast(
        training_sample(binary_labels, "doc_id", "is_good", max_labelled_rows)
    )
    texts = docs.select("doc_id", "text")
    model = ImportanceModel.fit(
        texts.join(examples.filter("is_good"), "doc_id", "left"), col("is_good")
    )
    weighted = materialize(model.weigh(texts).drop("text"))
    if keep_share is None:
        threshold = _best_threshold(
            weighted.join(examples, "doc_id").distinct().toArrow()
        )
        k = weighted.filter(col("log_weight") >= threshold).count()
    else:
        k = round(keep_share * weighted.count())
    is_kept = gumbel_top_k(weighted, k, seed)
    decisions = weighted.withColumns({"sample_key": gumbel_key(seed), "kept": is_kept})
    return QualitySample(decisions, model, is_kept)
