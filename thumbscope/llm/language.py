"""Language identification with averaged subword embeddings and a linear softmax classifier.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A text is
represented by the mean embedding of its hashed subwords: character n-grams of length one to four
from its lowercased, space-padded words. The model is trained by stochastic gradient descent on a
bounded sample. Its confidence is then calibrated on a holdout set, so that a threshold of 0.8
rejects predictions with an expected error rate above 20%.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from thumbscope.llm.arrays import (
    list_column,
    matrix_column,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    row_sums,
)
from thumbscope.llm.batches import Columns, add_columns, map_batches
from thumbscope.llm.letters import SPACE, to_code_points, normalize_words
from thumbscope.llm.sampling import training_sample, uniform
from thumbscope.runtime import get_shuffle_partitions

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MIN_CONFIDENCE = 0.8
BUCKET_BITS = 17
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4
CALIBRATION_FRACTION = 0.2
MIN_BATCHES = 300
BATCH_ROWS = 32
LEARNING_RATE = 4.0
# Data augmentation: each SGD step on full texts is followed by steps on random subword samples
# of these sizes.
EXCERPT_SUBWORDS = (16, 32, 64, 128)

_NO_SUBWORD = 1 << BUCKET_BITS
_CHARS_PER_BATCH = 1 << 16
_LETTER_PATTERN = r"\p{L}"


def _subword_buckets(code_points: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each subword length and start position, or ``_NO_SUBWORD``."""
    size = len(code_points)
    padded = np.append(code_points, np.full(MAX_SUBWORD_LENGTH, SPACE, np.uint32))
    is_letter = padded != SPACE
    buckets = np.empty((MAX_SUBWORD_LENGTH, size), np.int32)
    hashes = np.zeros(size, np.uint32)
    has_letter = False
    inside_word = True
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + padded[offset : offset + size]
        ) * 0x9E3779B1
        has_letter = has_letter | is_letter[offset : offset + size]
        if offset > 1:
            inside_word = inside_word & is_letter[offset - 1 : offset - 1 + size]
        buckets[offset] = np.where(
            has_letter & inside_word, hashes >> 32 - BUCKET_BITS, _NO_SUBWORD
        )
    return buckets


def _count_subwords(texts: pa.Array) -> Columns:
    """Return the bag of subwords for each full text: its distinct hash buckets and their counts."""
    code_points, offsets = normalize_words(*to_code_points(texts))
    bags = []
    for text in np.split(code_points, offsets[1:-1]):
        buckets = _subword_buckets(text)
        bags.append(np.unique(buckets[buckets != _NO_SUBWORD], return_counts=True))
    bag_offsets = counts_to_offsets([len(buckets) for buckets, _ in bags])
    return [list_column(np.concatenate(arrays), bag_offsets) for arrays in zip(*bags)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _augment_bags(
    counts: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray | float]]:
    """Yield entry indices and weights for the full bags, then for random samples of each bag."""
    totals = row_sums(counts, counts_to_offsets(sizes), np.int64)
    yield np.arange(len(counts)), counts / np.repeat(totals, sizes)
    for sample_size in EXCERPT_SUBWORDS:
        positions = counts_to_offsets(totals)[:-1] + rng.integers(
            totals, size=(sample_size, len(sizes))
        )
        yield np.searchsorted(
            np.cumsum(counts), positions.ravel(), side="right"
        ), 1 / sample_size


def _train_sgd(
    bags: pa.Table, rows: np.ndarray, labels: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights by SGD, decaying the learning rate linearly to zero.

    Each of the ``rows`` is used at least once with all its subwords; random subword samples also
    train the model on short texts. Embeddings are initialized to zero, so an unseen subword does
    not favor any language.
    """
    offsets = counts_to_offsets(pc.list_value_length(bags["buckets"]).to_numpy())
    buckets, counts = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("buckets", "counts")
    )
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_NO_SUBWORD + 1, DIMENSIONS), np.float32)
    head = rng.normal(size=(DIMENSIONS, labels.max() + 1)).astype(np.float32)
    n_batches = max(MIN_BATCHES, math.ceil(len(rows) / BATCH_ROWS))
    batches = np.resize(rng.permutation(len(rows)), (n_batches, BATCH_ROWS))
    for batch_index, batch in enumerate(batches):
        sizes = offsets[rows[batch] + 1] - offsets[rows[batch]]
        entry_indices = concat_ranges(offsets[rows[batch]], sizes)
        row_indices = parent_indices(sizes)
        for selected, weights in _augment_bags(counts[entry_indices], sizes, rng):
            active_buckets, col_indices = np.unique(
                buckets[entry_indices[selected]], return_inverse=True
            )
            features = np.zeros((BATCH_ROWS, len(active_buckets)), np.float32)
            np.add.at(
                features.ravel(),
                row_indices[selected] * len(active_buckets) + col_indices,
                np.float32(weights),
            )

            hidden = features @ embeddings[active_buckets]
            error = _softmax(hidden @ head)
            error[np.arange(BATCH_ROWS), labels[batch]] -= 1
            error *= LEARNING_RATE * (1 - batch_index / n_batches) / BATCH_ROWS
            embeddings[active_buckets] -= features.T @ (error @ head.T)
            head -= hidden.T @ error
    return embeddings, head


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with calibrated confidence scores.

    Logits are scaled by ``sharpness * n / (n + doubt)`` for a text of ``n`` subwords, so
    ``sharpness`` is an inverse temperature and ``doubt`` lowers the confidence for short texts.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    head: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and subword count of each text, without truncating it."""
        table, head = self.embeddings.T, self.head
        if head.shape[1] < DIMENSIONS:
            # Mean pooling commutes with the linear head, so project first to reduce lookups.
            table = head.T @ table
            head = np.eye(head.shape[1])
        table = np.ascontiguousarray(table)
        code_points, offsets = normalize_words(*to_code_points(texts))
        sums = np.zeros((len(texts), len(table)))
        counts = np.zeros(len(texts))
        for start in range(0, len(code_points), _CHARS_PER_BATCH):
            chunk = code_points[start : start + _CHARS_PER_BATCH + MAX_SUBWORD_LENGTH]
            buckets = _subword_buckets(chunk)[:, :_CHARS_PER_BATCH].astype(np.intp)
            bounds = np.clip(offsets - start, 0, buckets.shape[1])
            counts += row_sums(
                (buckets != _NO_SUBWORD).sum(axis=0, dtype=np.int32), bounds
            )
            for dimension, values in enumerate(table):
                sums[:, dimension] += row_sums(
                    values.take(buckets).sum(axis=0), bounds, np.float64
                )
        return sums / np.maximum(counts, 1)[:, None] @ head, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        scale = self.sharpness * counts / np.maximum(counts + self.doubt, 1)
        return _softmax(logits * scale[:, None])

    def identify(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Add ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag for low confidence.

        Predictions use the full text and no other column. The result is ``und`` with score 0 if
        the text is null or has no letters, or if the model has no languages. Ties go to the
        language that sorts first. Rows are scored independently, so duplicate rows and null ids
        pass through. Existing output columns are overwritten, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict(texts: pa.Array) -> Columns:
            model = broadcast_model.value
            probabilities = model.probabilities(*model.logits(texts))
            is_scorable = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
                model.languages
            )
            label_indices = np.where(
                is_scorable, probabilities.argmax(axis=1), len(model.languages)
            )
            scores = np.where(is_scorable, probabilities.max(axis=1), 0.0).round(9)
            predictions = pa.array([*model.languages, UNDETERMINED]).take(label_indices)
            return predictions, scores, ~is_scorable | (scores < min_confidence)

        valid_text = when(col("text").rlike(_LETTER_PATTERN), col("text"))
        schema = "lang_pred string, score double, rejected boolean"
        return add_columns(docs, predict, schema, valid_text)


def _calibrate(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    """Grid-search the logit scaling that minimizes log loss on the full holdout texts.

    Targets are smoothed as in Platt scaling, so the optimum is finite even at 100% accuracy.
    """
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, languages: pa.Array) -> Iterator[Columns]:
        logits, counts = broadcast_model.value.logits(texts)
        yield matrix_column(logits), counts, languages

    schema = "logits array<double>, n double, lang string"
    scored = map_batches(
        holdout_df.select("text", "lang"), score_batch, schema
    ).toArrow()
    if not scored.num_rows:
        return model
    logits = np.array(scored["logits"].to_pylist())
    counts = scored["n"].to_numpy()
    one_hot = scored["lang"].to_numpy()[:, None] == np.array(model.languages, object)
    targets = (len(counts) * one_hot + 1 / len(model.languages)) / (len(counts) + 1)

    def log_loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-300)
        ).sum()

    param_grid = itertools.product(np.geomspace(0.1, 10, 21), (0, 4, 16, 64, 256, 1024))
    return min(
        (replace(model, sharpness=s, doubt=d) for s, d in param_grid), key=log_loss
    )


def fit_language_model(
    labelled_docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_training_rows`` distinct, full texts.

    Languages are sampled evenly, and 20% of the sample is held out for calibration. Rows with no
    language label or no letters are ignored. The model does not depend on other columns or on
    row order.
    """
    sample = training_sample(labelled_docs, "text", "lang", max_training_rows)
    sample = sample.where(col("text").rlike(_LETTER_PATTERN))
    sample = sample.withColumn("draw", uniform("text", "calibration", seed))
    sample = sample.repartition(get_shuffle_partitions(labelled_docs.sparkSession))
    schema = "buckets array<int>, counts array<int>"
    bags = add_columns(sample, _count_subwords, schema, "text").drop("text").toArrow()
    examples = bags.select(["draw", "lang"]).to_pandas()
    examples = examples[pc.list_value_length(bags["buckets"]).to_numpy() > 0]
    examples = examples.sort_values(["draw", "lang"], ascending=[False, True])
    if examples.empty:
        zero_embeddings = np.zeros((_NO_SUBWORD + 1, DIMENSIONS), np.float32)
        return LanguageModel([], zero_embeddings, np.zeros((DIMENSIONS, 1), np.float32))

    # Never hold out a language's first example, so every language appears in the training set.
    is_holdout = (examples["draw"] < CALIBRATION_FRACTION) & examples[
        "lang"
    ].duplicated()
    training = examples[~is_holdout]
    holdout = examples.loc[is_holdout, ["draw", "lang"]]
    languages, labels = np.unique(training["lang"], return_inverse=True)
    model = LanguageModel(
        list(languages), *_train_sgd(bags, training.index.to_numpy(), labels, seed)
    )
    holdout_keys = labelled_docs.sparkSession.createDataFrame(
        holdout, "draw double, lang string"
    )
    return _calibrate(model, sample.join(broadcast(holdout_keys), ["draw", "lang"]))
