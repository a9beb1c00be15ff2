"""Toxicity scoring on deobfuscated text.

A few words can make a text of any length toxic, so the classifier sums term contributions instead
of averaging them. Terms are whole words and word prefixes. Spark counts all terms in the
deobfuscated training texts and keeps those significantly associated with the toxic class. A
logistic regression with sparse, non-negative weights then drops terms that merely co-occur with
toxic ones. Its regularization penalty is chosen by cross-validation on the training set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, log, zeroifnull

from thumbscope.llm.arrays import list_column, counts_to_offsets, parent_indices
from thumbscope.llm.batches import Columns, add_columns, map_batches
from thumbscope.llm.character_model import CharacterModel
from thumbscope.llm.deobfuscation import fit_character_model, restore_batch
from thumbscope.llm.letters import normalize_words, to_strings
from thumbscope.llm.sampling import training_sample
from thumbscope.runtime import materialize, get_shuffle_partitions

MAX_TRAINING_ROWS = 10_000
STEM_LENGTHS = range(3, 8)
# Minimum log-likelihood ratio against the base rate, in nats, for a term to be a candidate.
MIN_LOG_LIKELIHOOD_RATIO = 5.0
PENALTIES, FOLDS, STEPS = (0.01, 0.1, 1.0), 3, 600


def _normalize_texts(
    texts: pa.Array, model: CharacterModel
) -> tuple[pa.Array, np.ndarray]:
    """Return each deobfuscated text as space-delimited lowercase words, and its edit count."""
    code_points, offsets, edit_counts = restore_batch(texts, model)
    return (
        pa.array(to_strings(*normalize_words(code_points, offsets)), pa.string()),
        edit_counts,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Lexicon:
    """Terms to match. Every term has a leading space; whole words also have a trailing space."""

    terms: Sequence[str]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(self.terms):
            automaton.add_word(term, term_id)
        automaton.make_automaton()
        return automaton

    def features(self, plain: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as arrays of row indices, term ids and ``log1p`` term counts."""
        texts = plain.to_pylist() if self.terms else []
        flat_indices = [
            row * len(self.terms) + term_id
            for row, text in enumerate(texts)
            for _, term_id in self._automaton.iter(text)
        ]
        flat_indices, counts = np.unique(
            np.array(flat_indices, np.int64), return_counts=True
        )
        return *np.divmod(flat_indices, max(len(self.terms), 1)), np.log1p(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating text and a weighted lexicon for scoring it."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the document is toxic, and ``n_edits``.

        Only ``text`` is read. Null and empty texts score the same as a text with no matching terms.
        Rows are scored independently, so duplicate rows and null ids pass through. Existing columns
        with the same names are overwritten, and empty input produces empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            model = broadcast_model.value
            plain, edit_counts = _normalize_texts(texts, model.characters)
            rows, term_ids, values = model.lexicon.features(plain)
            weighted_sums = np.bincount(
                rows, values * model.weights[term_ids], len(texts)
            )
            return _sigmoid(model.bias + weighted_sums), edit_counts

        return add_columns(docs, score_batch, "score double, n_edits bigint", "text")


def _distinct_terms(plain: pa.Array, is_toxic: pa.Array) -> Iterator[Columns]:
    terms, counts = [], []
    for text in plain.to_pylist():
        words = {f" {word} " for word in set(text.split())}
        doc_terms = words.union(
            word[: 1 + length] for word in words for length in STEM_LENGTHS
        )
        terms += doc_terms
        counts.append(len(doc_terms))
    yield pa.array(terms, pa.string()), is_toxic.take(parent_indices(counts))


def candidate_terms(sample: DataFrame) -> Lexicon:
    """Return terms overrepresented in toxic texts that meet the log-likelihood ratio threshold."""
    n_toxic, n_texts = sample.agg(count_if("is_toxic"), count("*")).first()
    if n_toxic in (0, n_texts):
        return Lexicon([])
    base_rate = n_toxic / n_texts
    terms = map_batches(
        sample.select("plain", "is_toxic"),
        _distinct_terms,
        "term string, is_toxic boolean",
    )
    term_stats = terms.groupBy("term").agg(
        count("*").alias("texts"), avg(col("is_toxic").cast("int")).alias("share")
    )
    toxic_rate = col("share")
    non_toxic_part = zeroifnull(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate))
    )
    divergence = toxic_rate * log(toxic_rate / base_rate) + non_toxic_part
    scored = term_stats.filter(toxic_rate > base_rate).withColumn(
        "evidence", col("texts") * divergence
    )
    significant_terms = scored.filter(
        col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO
    ).select("term")
    return Lexicon(sorted(row.term for row in significant_terms.collect()))


def _sparse_entries(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = examples["cells"].combine_chunks()
    term_ids, values = (field.to_numpy() for field in entries.flatten().flatten())
    return entries.value_parent_indices().to_numpy(), term_ids, values


def _fit_weights(
    examples: pa.Table, n_terms: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimize the regularized log loss by projected gradient descent with per-weight step sizes.

    The bias is the last weight. Two pseudo-examples with no terms, one toxic and one non-toxic,
    each with sample weight 0.5, keep it finite.
    """
    labels = np.append(examples["is_toxic"].to_numpy(), [0, 1])
    sample_weights = np.append(examples["weight"].to_numpy(), [0.5, 0.5])
    rows, term_ids, values = _sparse_entries(examples)
    rows = np.append(rows, np.arange(len(labels)))
    term_ids = np.append(term_ids, np.full(len(labels), n_terms))
    values = np.append(values, np.ones(len(labels)))

    is_term = np.arange(n_terms + 1) < n_terms
    weights, mean, variance = np.zeros((3, n_terms + 1))
    for step in range(1, STEPS + 1):
        errors = sample_weights * (
            _sigmoid(np.bincount(rows, values * weights[term_ids])) - labels
        )
        gradient = np.bincount(term_ids, values * errors[rows])
        gradient += is_term * penalty * (1 + weights)
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.9 * variance + 0.1 * gradient**2
        weights -= 0.2 * (1 - step / STEPS) ** 2 * mean / (np.sqrt(variance) + 1e-9)
        weights[is_term] = np.maximum(weights[is_term], 0)
    return weights[:-1], float(weights[-1])


def _cross_validate_penalty(
    spark: SparkSession, examples: pa.Table, n_terms: int
) -> float:
    """Return the penalty with the lowest validation log loss; one task per penalty and fold."""
    broadcast_examples = spark.sparkContext.broadcast(examples)

    def evaluate_fold(penalty: float, fold: int) -> float:
        is_held_out = np.arange(broadcast_examples.value.num_rows) % FOLDS == fold
        weights, bias = _fit_weights(
            broadcast_examples.value.filter(~is_held_out), n_terms, penalty
        )
        held_out = broadcast_examples.value.filter(is_held_out)
        rows, term_ids, values = _sparse_entries(held_out)
        logits = bias + np.bincount(rows, values * weights[term_ids], held_out.num_rows)
        negated_margins = np.where(held_out["is_toxic"].to_numpy(), -logits, logits)
        return float(held_out["weight"].to_numpy() @ np.logaddexp(0, negated_margins))

    def run_trials(trials: pa.Array) -> Iterator[Columns]:
        for penalty_idx, fold in (divmod(trial, FOLDS) for trial in trials.to_pylist()):
            yield [PENALTIES[penalty_idx]], [
                evaluate_fold(PENALTIES[penalty_idx], fold)
            ]

    n_trials = len(PENALTIES) * FOLDS
    trial_ids = spark.range(n_trials, numPartitions=n_trials)
    losses = map_batches(trial_ids, run_trials, "penalty double, loss double")
    return min(
        losses.groupBy("penalty").sum("loss").collect(), key=lambda row: row[::-1]
    )[0]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and a ``labels.toxic`` classifier on a sample.

    The sample has at most ``max_training_rows`` labelled ids, is class-balanced where possible,
    and is reweighted to the original label distribution. Null labels and ids are ignored, and
    duplicate rows count once. Unless both classes are present, no terms are learned and all texts
    get the same score, which is 0.5 if there are no labels at all.
    """
    spark = docs.sparkSession
    char_model = fit_character_model(docs)
    broadcast_char_model = spark.sparkContext.broadcast(char_model)
    binary_labels = labels.select("doc_id", (col("toxic") == 1).alias("is_toxic"))
    sampled_labels = training_sample(
        binary_labels, "doc_id", "is_toxic", max_training_rows
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy(*sampled_labels.columns).agg(F.min("text").alias("text"))
    normalized = add_columns(
        texts.repartition(get_shuffle_partitions(spark)),
        lambda batch: _normalize_texts(batch, broadcast_char_model.value)[:1],
        "plain string",
        "text",
    )
    sample = materialize(normalized.drop("text"))
    candidates = candidate_terms(sample)

    def extract_features(plain: pa.Array) -> Columns:
        rows, *fields = candidates.features(plain)
        offsets = counts_to_offsets(np.bincount(rows, minlength=len(plain)))
        return [
            list_column(pa.StructArray.from_arrays(fields, ["term", "value"]), offsets)
        ]

    schema = "cells array<struct<term: int, value: float>>"
    examples = (
        add_columns(sample, extract_features, schema, "plain").drop("plain").toArrow()
    )
    examples = examples.sort_by(
        [(name, "ascending") for name in sampled_labels.columns]
    )
    n_terms = len(candidates.terms)
    penalty = _cross_validate_penalty(spark, examples, n_terms) if n_terms else 0.0
    weights, bias = _fit_weights(examples, n_terms, penalty)
    selected_ids = np.flatnonzero(weights)
    lexicon = Lexicon([candidates.terms[term_id] for term_id in selected_ids])
    return ToxicityModel(char_model, lexicon, weights[selected_ids], bias)
