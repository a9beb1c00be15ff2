"""Exact leave-one-group-out medians, computed in a few passes over one table of value counts.

Nothing is recomputed per group. Excluding a group only shifts positions in the pooled sort order:
the ``k``-th remaining value is at position ``k``, plus one for each of the excluded group's values
that has at most ``k`` remaining values below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode_outer, expr

from thumbscope.operators.distributions import with_cumulative_counts
from thumbscope.operators.joins import Lookup, lookup
from thumbscope.operators.summaries import union_all
from thumbscope.runtime import materialize

_POSITIONS_PER_BLOCK = 4_096


def _values_at(targets: DataFrame, pooled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Look up the ``value`` at each distinct ``position`` in cumulative counts, joined by block."""
    first, last = (
        f"({p}) div {_POSITIONS_PER_BLOCK}" for p in ("n_before", "n_before + n - 1")
    )
    value_ranges = pooled.withColumn(
        "block", expr(f"explode(sequence({first}, {last}))")
    )
    positions = targets.select(*by, "position").distinct()
    binned = positions.withColumn("block", expr(f"position div {_POSITIONS_PER_BLOCK}"))
    joined = binned.join(value_ranges, [*by, "block"])
    return joined.filter("position - n_before between 0 and n - 1").select(
        *by, "position", "value"
    )


def leave_one_out_medians(
    counts: DataFrame, by: Sequence[str], group: str
) -> DataFrame:
    """Return, for each group, the ``median`` of all other groups' values.

    ``counts`` is a stored table of value counts per ``by`` and ``group``. The median is null if no
    other group has values. An extra row with a null ``group`` holds the overall median, which also
    applies to any group without values.
    """
    pooled = materialize(
        with_cumulative_counts(
            counts.groupBy(*by, "value").agg(F.sum("n").alias("n")), by
        )
    )
    offsets = pooled.selectExpr(
        *by, "value", "n_before as all_before", "n_total as all_total"
    )
    per_group = Lookup(offsets, [*by, "value"]).join(
        with_cumulative_counts(counts, [*by, group]), same_keys=counts
    )
    overall = offsets.filter("all_before = 0").selectExpr(
        "*", "0L n", "0L n_before", "0L n_total"
    )

    def to_pooled_position(rank_expr: str) -> str:
        return f"max({rank_expr}) + sum(if(all_before - n_before <= {rank_expr}, n, 0))"

    lower, upper = (
        to_pooled_position(f"(all_total - n_total - {i}) div 2") for i in (1, 0)
    )
    position_expr = (
        f"if(max(all_total - n_total) > 0, array({lower}, {upper}), null) as position"
    )
    median_positions = (
        union_all([per_group, overall]).groupBy(*by, group).agg(expr(position_expr))
    )
    targets = materialize(
        median_positions.withColumn("position", explode_outer("position"))
    )
    values = lookup(
        targets, materialize(_values_at(targets, pooled, by)), [*by, "position"], "left"
    )
    return values.groupBy(*by, group).agg(
        avg(col("value").cast("double")).alias("median")
    )
