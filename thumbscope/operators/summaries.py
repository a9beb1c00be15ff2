"""Helpers for pre-aggregating tables and for merging, reshaping and filling in summaries."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    named_struct,
    when,
)

from thumbscope.functions.rates import ROW_WEIGHT_COLUMN


def preaggregate(table: DataFrame, *columns: str, **derived_cols: Column) -> DataFrame:
    """Return one row per distinct combination of the given columns, weighted by its row count.

    Counts, rates, value counts and gaps give the same result on the pre-aggregated table, so any
    number of them can share one scan of a large table.
    """
    keys = (value.alias(name) for name, value in derived_cols.items())
    return table.groupBy(*columns, *keys).agg(count("*").alias(ROW_WEIGHT_COLUMN))


def preaggregate_views(
    table: DataFrame, views: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Pre-aggregate a table by several grouping sets in one scan and one shuffle.

    ``view`` names the grouping set that a row belongs to; columns outside that set are null.
    The output size is the sum of the views' sizes; grouping by all columns would multiply them.
    """
    columns = list(dict.fromkeys(name for names in views.values() for name in names))

    def grouping_id(names: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in names
        )

    view = coalesce(
        *(when(col("view") == grouping_id(views[name]), name) for name in views)
    )
    grouped = table.select(*columns).groupingSets(
        list(map(list, views.values())), *columns
    )
    counts = grouped.agg(
        F.grouping_id().alias("view"), count("*").alias(ROW_WEIGHT_COLUMN)
    )
    return counts.withColumn("view", view)


def select_views(preaggregated: DataFrame, *names: str) -> DataFrame:
    """Filter the output of :func:`preaggregate_views` to the named views."""
    return preaggregated.filter(col("view").isin(*names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that have distinct columns and at most one row per ``by`` group.

    They run as branches of one job and need no join. Without ``by``, the result is always one row.
    """
    combined = union_all(summaries)
    value_cols = [name for name in combined.columns if name not in by]
    return combined.groupBy(*by).agg(
        *(expr(f"first(`{name}`, true) as `{name}`") for name in value_cols)
    )


def stack(label: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Unpivot each row into one row per case, containing the case's name and its columns.

    Aggregating by ``label`` then computes all cases in one scan.
    """
    structs = []
    for case, columns in cases.items():
        fields = {label: lit(case), **columns}
        structs.append(
            named_struct(*(x for name in fields for x in (lit(name), fields[name])))
        )
    return inline(array(*structs))


def fill_missing_labels(
    summary: DataFrame, labels: Mapping[str, Iterable[str]], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing label combination and fill nulls in ``zero`` columns with 0."""
    grid = summary.sparkSession.range(1, numPartitions=1)
    for name, values in labels.items():
        grid = grid.withColumn(name, explode(lit(list(values))))
    return merge_summaries(summary, grid.drop("id"), by=list(labels)).fillna(
        0, subset=list(zero)
    )
