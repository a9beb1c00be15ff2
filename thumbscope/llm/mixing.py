"""Mix sources to target weights using full copies and Pareto order sampling.

A source's target is its weighted share of the word budget, subject to a repetition cap. Each of
its documents is repeated once for every full copy of the source that fits in the target. The
remainder is filled by a fixed-size sample without replacement (Rosén, "On sampling with
probability proportional to size", 1997): a document with inclusion probability ``p`` draws a
uniform ``u`` and is ranked by the odds ratio of ``u`` to ``p``, and the first ``n`` are selected.

A fixed document count gives a fixed word count only if the documents are of similar size. Each
source is therefore stratified into narrow size classes. Sample sizes are allocated from the
longest class to the shortest, with each class compensating for the rounding error so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from thumbscope.llm.batches import Columns, add_columns
from thumbscope.llm.sampling import uniform
from thumbscope.llm.words import shingle_sets, split_words
from thumbscope.operators.joins import lookup
from thumbscope.operators.ordering import number_rows
from thumbscope.runtime import materialize

MAX_COPIES = 3
CLASSES_PER_DOUBLING = 4
_LEAST_PREFERENCE, _MOST_PREFERENCE = 1e-9, 1e18
# "origin" wraps the source in a struct to make it a null-safe join key.
_STRATUM_COLUMNS = ["origin", "size_class"]


def _measure_texts(texts: pa.Array) -> Columns:
    words = split_words(texts)
    _, distinct_offsets = shingle_sets(words, 1)
    return words.counts, np.diff(distinct_offsets) / np.maximum(words.counts, 1)


def measure(docs: DataFrame) -> DataFrame:
    """Add ``size`` (the word count) and ``preference`` (the ratio of distinct to total words).

    ``preference`` is the sampling weight, so varied documents are sampled more often than
    repetitive ones.
    """
    return add_columns(docs, _measure_texts, "size bigint, preference double", "text")


def _assign_strata(doc_stats: DataFrame, *extra_columns: Column) -> DataFrame:
    size = greatest(col("size").cast("bigint"), lit(0))
    is_in_range = col("preference").between(_LEAST_PREFERENCE, _MOST_PREFERENCE)
    return doc_stats.select(
        "doc_id",
        struct("source").alias("origin"),
        floor(CLASSES_PER_DOUBLING * log2(size + 1)).alias("size_class"),
        size.alias("size"),
        when(is_in_range, col("preference"))
        .otherwise(_LEAST_PREFERENCE)
        .alias("preference"),
        *extra_columns,
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until the uncapped sources use up the budget.
    """
    size = col("source_size")
    weight = col("weight")
    cap = (max_copies * size).cast("double")
    level = 0.0
    while True:
        is_capped = level * weight >= cap
        remaining_budget = share * F.sum(size) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, weight))
        lowest_cap = F.min(when(~is_capped, try_divide(cap, weight)))
        new_level, next_cap = sources.agg(
            try_divide(remaining_budget, uncapped_weight), lowest_cap
        ).first()
        level = max(level, new_level or 0.0)
        if next_cap is None or level <= next_cap:
            return sources.withColumn("target", least(cap, level * weight))


def _allocate_stratum(state: Column, stratum: Column) -> Column:
    """Allocate one stratum's sample size and return the updated accumulator.

    ``owed`` is the remaining word budget, and ``left`` is the word count of the unallocated strata.
    The sample size is rounded stochastically, unless one direction would leave a budget that the
    shorter size classes cannot meet.
    """
    budget = state["owed"]
    mean_size = stratum["words"] / stratum["docs"]
    remaining_words = state["left"] - stratum["words"]
    fraction = least(greatest(try_divide(budget, state["left"]), lit(0)), lit(1))
    n_exact = fraction * stratum["docs"]
    n_floor = floor(n_exact)
    n_ceil = ceil(n_exact)

    def budget_error(n: Column) -> Column:
        return greatest(
            n * mean_size - budget, budget - n * mean_size - remaining_words, lit(0)
        )

    n = when(budget_error(n_floor) < budget_error(n_ceil), n_floor).when(
        budget_error(n_ceil) < budget_error(n_floor), n_ceil
    )
    n = n.otherwise(floor(n_exact + stratum["draw"]))
    return struct(
        (budget - n * mean_size).alias("owed"),
        remaining_words.alias("left"),
        array_append(state["sizes"], n).alias("sizes"),
    )


def _with_sample_sizes(strata: DataFrame, seed: int) -> DataFrame:
    """Add ``whole_copies`` and ``sample_size`` to each stratum.

    A source has at most a few hundred size classes, so they are safe to collect into one array.
    """
    whole_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    draw = uniform(struct(*_STRATUM_COLUMNS), "rounding", seed).alias("draw")
    stratum_stats = struct("size_class", "docs", "words", "total_preference", draw)
    sources = strata.groupBy(
        "origin", "source_size", "target", whole_copies.alias("whole_copies")
    ).agg(sort_array(collect_list(stratum_stats), asc=False).alias("classes"))
    initial_state = struct(
        (col("target") - col("whole_copies") * col("source_size")).alias("owed"),
        col("source_size").alias("left"),
        array().cast("array<bigint>").alias("sizes"),
    )
    sample_sizes = aggregate("classes", initial_state, _allocate_stratum)["sizes"]
    allocated = sources.select(
        "*", posexplode(sample_sizes).alias("place", "sample_size")
    )
    return allocated.withColumn("stratum", get("classes", "place")).select(
        "origin", "source_size", "target", "whole_copies", "sample_size", "stratum.*"
    )


def _pareto_rank(seed: int) -> Column:
    """Return the Pareto ranking key: the odds of a uniform draw divided by the inclusion odds.

    Documents with an inclusion probability of 1 or more rank first.
    """
    inclusion_prob = col("sample_size") * col("preference") / col("total_preference")
    draw = uniform("doc_id", "pareto", seed)
    return (
        draw
        / (1 - draw)
        * try_divide(greatest(1 - inclusion_prob, lit(0)), inclusion_prob)
    )


def _with_cutoff_ranks(strata: DataFrame, docs: DataFrame, seed: int) -> DataFrame:
    """Add ``last_rank``, each stratum's Pareto rank cutoff, using one range sort of all strata."""
    candidates = lookup(docs, strata.filter(col("sample_size") > 0), _STRATUM_COLUMNS)
    ranked = candidates.select(
        *_STRATUM_COLUMNS, "sample_size", _pareto_rank(seed).alias("last_rank")
    )
    numbered = number_rows(ranked, [*_STRATUM_COLUMNS, "last_rank"], "place")
    cutoff_position = F.min(col("place") + col("sample_size") - 1).alias("place")
    cutoff_positions = materialize(
        numbered.groupBy(*_STRATUM_COLUMNS).agg(cutoff_position).select("place")
    )
    cutoffs = lookup(numbered, cutoff_positions, "place").select(
        *_STRATUM_COLUMNS, "last_rank"
    )
    return strata.join(cutoffs, _STRATUM_COLUMNS, "left")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with one row per source and size class, applied without shuffling documents."""

    strata: DataFrame
    seed: int

    def allocate(self, doc_stats: DataFrame) -> DataFrame:
        """Add each document's ``copies``, and its source's ``source_size`` and ``target``."""
        output_columns = ("source_size", "target", "copies")
        docs = _assign_strata(doc_stats.drop(*output_columns), struct("*").alias("row"))
        is_sampled = coalesce(_pareto_rank(self.seed) <= col("last_rank"), lit(False))
        copies = col("whole_copies") + is_sampled.cast("int")
        allocated = lookup(docs, self.strata, _STRATUM_COLUMNS).withColumn(
            "copies", copies
        )
        return allocated.select("row.*", *output_columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row once per allocated copy. The plan must be based on :func:`measure`."""
        doc_structs = docs.select(
            "doc_id", "source", "text", struct("*").alias("document")
        )
        allocated = self.allocate(measure(doc_structs).drop("text"))
        exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
        return allocated.select("document", exploded_copies).select("document.*")


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``share`` of the total word count and at most ``max_copies`` per document.

    ``doc_stats`` is a stored table of ``doc_id``, ``source``, ``size`` and ``preference``. Within a
    stratum, inclusion probabilities are proportional to ``preference``. ``weights`` has ``source``
    and ``weight``. Any budget that capped sources cannot fill is redistributed by weight.

    A null source is treated like any other. A source with no positive weight or no words gets no
    allocation. A null size counts as 0, and a document without a positive preference is selected
    last. Rows that share an id, including null, get the same random draw, so duplicate rows get
    the same number of copies. Documents are never split, so a source can miss its target by half
    the size of a very long document. Other columns are ignored, and empty input gives an empty mix.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    docs = _assign_strata(doc_stats)
    # Sum as decimal so the result is independent of row order and reruns are bit-identical.
    total_preference = F.sum(col("preference").cast("decimal(28, 9)")).cast("double")
    strata = materialize(
        docs.groupBy(*_STRATUM_COLUMNS).agg(
            count("*").alias("docs"),
            F.sum("size").alias("words"),
            total_preference.alias("total_preference"),
        )
    )
    source_weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = strata.groupBy("origin").agg(F.sum("words").alias("source_size"))
    sources = source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    targets = _with_targets(materialize(sources), share, max_copies)
    strata = materialize(_with_sample_sizes(strata.join(targets, "origin"), seed))
    return MixPlan(materialize(_with_cutoff_ranks(strata, docs, seed)), seed)
