"""Percentages, rates and tail probabilities. All return null when there is no data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    isnan,
    lit,
    log1p,
    try_divide,
    try_reflect,
    when,
)

MIN_PROBABILITY = 1e-300
# In a pre-aggregated table, this column holds the number of source rows each row represents.
ROW_WEIGHT_COLUMN = "n_alike"


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``.

    The division runs last and is the only inexact step, so equal fractions produce identical
    percentages whose difference is exactly 0.
    """
    return try_divide(numerator * 100.0, denominator)


def rate(table: DataFrame, flag: Column, condition: Column | None = None) -> Column:
    """Return the percentage of non-null flags that are true in rows matching ``condition``."""
    filtered_flag = flag if condition is None else when(condition, flag)
    return percent(
        count_rows(table, filtered_flag), count_rows(table, filtered_flag.isNotNull())
    )


def total(counts: Column | str) -> Column:
    """Sum ``counts``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))


def row_weight(table: DataFrame) -> Column:
    """Return the row weight column if ``table`` is pre-aggregated, otherwise a literal 1."""
    return col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in table.columns else lit(1)


def count_rows(table: DataFrame, condition: Column | None = None) -> Column:
    """Count rows matching ``condition``, using row weights if ``table`` is pre-aggregated."""
    return total(
        row_weight(table) if condition is None else when(condition, row_weight(table))
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return when(~isnan(value), value)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def softplus(log_odds: Column) -> Column:
    """Compute ln(1 + e^x) without overflow. This is the log loss of a negative example."""
    return greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))


def normal_upper_tail(z: Column) -> Column:
    """Return the standard normal survival function at ``z``, accurate far into the tail."""
    erfc = try_reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), z / math.sqrt(2)
    )
    probability = when(z.isNotNull(), erfc.cast("double") / 2)
    return when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)
