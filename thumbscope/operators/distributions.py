"""Exact quantiles and histograms.

All of them take a *frequency table*: one row per group and distinct ``value``, with its count
``n``. Building one is a plain aggregation, so even a value shared by a third of the rows costs one
row per task, and one table can feed several statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log10,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType

from thumbscope.functions.rates import ROW_WEIGHT_COLUMN, count_rows, row_weight, total
from thumbscope.operators.ordering import running_totals

MEDIAN = {"median": Fraction(1, 2)}

_BANDS_PER_LOG_UNIT = 256
_MIN_INTEGER_BAND_WIDTH = 1024.0
_MIN_FLOAT_BAND_WIDTH = 1 / 1024


def _has_integer_values(counts: DataFrame) -> bool:
    return isinstance(counts.schema["value"].dataType, IntegralType)


def count_values(
    df: DataFrame, by: Sequence[str], value: Column, **subsets: Column
) -> DataFrame:
    """Count the rows per group and distinct value, excluding rows with a null group or value.

    NaN is treated as null. Each of ``subsets`` adds a count of the rows that meet its condition.
    """
    columns = {"value": value, ROW_WEIGHT_COLUMN: row_weight(df), **subsets}
    selected_df = df.select(
        *by, *(column.alias(name) for name, column in columns.items())
    )
    filters = [f"`{name}` is not null" for name in (*by, "value")]
    if not _has_integer_values(selected_df):
        filters.append("not isnan(value)")
    subset_counts = (count_rows(selected_df, col(name)).alias(name) for name in subsets)
    grouped = selected_df.filter(" and ".join(filters)).groupBy(*by, "value")
    return grouped.agg(count_rows(selected_df).alias("n"), *subset_counts)


def with_cumulative_counts(
    counts: DataFrame,
    by: Sequence[str],
    weights: Sequence[str] = ("n",),
    block_filter: Column | None = None,
) -> DataFrame:
    """For each weight ``w``, add ``w_before`` (sum over the group's smaller values) and ``w_total``.

    Blocks are log-scale bands of values, so there are few of them for any numeric range, and
    choosing their boundaries needs no pass over the data.
    """
    min_width = (
        _MIN_INTEGER_BAND_WIDTH
        if _has_integer_values(counts)
        else _MIN_FLOAT_BAND_WIDTH
    )
    magnitude = f"log1p(abs(double(value)) / {min_width * _BANDS_PER_LOG_UNIT}D)"
    band = expr(
        f"coalesce(floor(signum(value) * {_BANDS_PER_LOG_UNIT} * {magnitude}), 0)"
    )
    banded_df = counts.withColumn("_band", band)
    return running_totals(banded_df, by, "_band", "value", weights, block_filter).drop(
        "_band"
    )


def quantiles(
    counts: DataFrame,
    by: Sequence[str],
    fractions: Mapping[str, Fraction] = MEDIAN,
    subsets: Sequence[str] = (),
) -> DataFrame:
    """Return each group's ``n``, the totals of its ``subsets`` and its exact quantiles.

    Quantile ``q`` lies at position ``q * (n - 1)`` of the sorted values, interpolated linearly
    between ``q_below`` and ``q_above``, which are also returned. Only the value bands containing
    those positions are sorted. If ``by`` is empty, the result has one row, even for empty input.
    """

    def contains_position(position: str, start: str, size: str) -> str:
        return f"({position} between {start} and {start} + {size} - 1)"

    positions, quantile_cols = {}, {}
    for name, fraction in fractions.items():
        numerator = f"(n_total - 1) * {fraction.numerator}"
        denominator = fraction.denominator
        positions[f"{name}_below"] = f"({numerator}) div {denominator}"
        positions[f"{name}_above"] = (
            f"({numerator} + {denominator - 1}) div {denominator}"
        )
        interp_weight = (
            f"((n - 1) * {fraction.numerator} % {denominator}) / {denominator}"
        )
        quantile_cols[name] = expr(
            f"{name}_below + ({name}_above - {name}_below) * ({interp_weight})"
        )

    block_filter = " or ".join(
        contains_position(pos, "n_offset", "n_block") for pos in positions.values()
    )
    weights = ["n", *subsets]
    return (
        with_cumulative_counts(counts, by, weights, expr(block_filter))
        .groupBy(*by)
        .agg(
            *(expr(f"coalesce(max({w}_total), 0) as {w}") for w in weights),
            *(
                expr(
                    f"max(double(value)) filter (where {contains_position(pos, 'n_before', 'n')}) {name}"
                )
                for name, pos in positions.items()
            ),
        )
        .withColumns(quantile_cols)
    )


def histogram(
    counts: DataFrame, by: Sequence[str], bin_expr: Column, bins: int
) -> DataFrame:
    """Aggregate a frequency table into bins 0 to ``bins - 1`` per group, including empty bins.

    Returns ``bin_no``, its count ``n`` and the group's ``n_total``. A value on the upper edge, which
    ``bin_expr`` maps to bin ``bins``, is counted in the last bin.
    """
    bin_counts = counts.groupBy(*by, least(bin_expr, lit(bins - 1)).alias("_bin")).agg(
        F.sum("n").alias("n")
    )
    all_bins = explode(sequence(lit(0), lit(bins - 1)))
    return (
        bin_counts.withColumn("bin_no", all_bins)
        .groupBy(*by, "bin_no")
        .agg(
            total(when(col("_bin") == col("bin_no"), col("n"))).alias("n"),
            F.sum("n").alias("n_total"),
        )
    )


def linear_histogram(
    counts: DataFrame, by: Sequence[str], low: int, high: int, bins: int
) -> DataFrame:
    """Bin a frequency table's integer values from ``low`` to ``high`` into equal-width bins.

    Adds each bin's edges ``lo`` and ``hi`` and its ``density``. Uses integer arithmetic so that
    values on a bin edge are assigned exactly.
    """
    bin_expr = expr(
        f"((cast(value as decimal(20)) - ({low})) * {bins}) div {high - low}"
    )
    binned_df = histogram(
        counts.filter(f"value between {low} and {high}"), by, bin_expr, bins
    )
    return _with_density(
        binned_df, lambda edge_no: float(low) + edge_no * float(high - low) / bins
    )


def log_histogram(
    counts: DataFrame, by: Sequence[str], decades: float, bins: int
) -> DataFrame:
    """Bin a frequency table's values from 1 to 10 ** ``decades`` into log-spaced bins.

    Adds each bin's edges ``lo`` and ``hi`` and its ``density`` per unit of value.
    """
    bin_expr = floor(log10("value") * bins / decades)
    in_range_df = counts.filter(col("value").between(1, 10.0**decades))
    binned_df = histogram(in_range_df, by, bin_expr, bins)
    return _with_density(
        binned_df, lambda edge_no: F.pow(lit(10.0), edge_no * decades / bins)
    )


def _with_density(binned_df: DataFrame, edge_fn) -> DataFrame:
    bin_no = col("bin_no")
    with_edges_df = binned_df.withColumns(
        {"lo": edge_fn(bin_no), "hi": edge_fn(bin_no + 1)}
    )
    return with_edges_df.withColumn("density", expr("n / n_total / (hi - lo)"))
