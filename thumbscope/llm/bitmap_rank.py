"""Rank ids within groups using compressed bitmaps, without sorting the input rows.

Each group's ids are stored as set bits in a bitmap, split into *containers* of 64 64-bit words.
A container stores only its non-empty ``words``, an ``occupied`` bitmask, and a ``directory`` with
the number of set bits preceding each word. Given ``before``, the number of the group's ids in
earlier containers, computing a rank takes two lookups and two popcounts.

Bitmaps merge with bitwise OR, so ids are aggregated map-side before any shuffle, and all later work
is per container regardless of group size. Dense ids take under two bits each; sparse ids spread
across the 64-bit range take one container each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

from thumbscope.operators.joins import lookup

_WORD_BITS = 6
_CONTAINER_BITS = 2 * _WORD_BITS
# Prefix sums of container sizes are computed over a tree with a maximum fan-out of 2 ** 12.
_NODE_BITS = 12


def _build_containers(members: DataFrame) -> DataFrame:
    words = members.groupBy("group", shiftright("id", _WORD_BITS).alias("word")).agg(
        expr("bit_or(shiftleft(1L, int(id & 63))) as bits")
    )
    containers = words.groupBy(
        "group", shiftright("word", _WORD_BITS).alias("container")
    ).agg(
        expr("bit_or(shiftleft(1L, int(word & 63))) as occupied"),
        expr("map_from_entries(collect_list((word & 63, bits))) as by_place"),
    )
    ordered_words_sql = "array_compact(transform(sequence(0L, 63L), at -> try_element_at(by_place, at)))"

    def count_set_bits(words_sql: str) -> str:
        return f"aggregate({words_sql}, 0, (total, word) -> total + bit_count(word))"

    return containers.selectExpr(
        "group", "container", "occupied", f"{ordered_words_sql} as words"
    ).selectExpr(
        "*",
        f"transform(words, (_, at) -> {count_set_bits('slice(words, 1, at)')}) as directory",
        f"bigint({count_set_bits('words')}) as size",
    )


def _with_prefix_sum(nodes: DataFrame, span: int) -> DataFrame:
    """Add ``before``, the per-group exclusive prefix sum of ``size``. ``span`` bounds the node id range."""

    def exclusive_prefix_sum(*partition_columns: str):
        window = Window.partitionBy(*partition_columns).orderBy("container")
        return F.sum("size").over(window) - col("size")

    if span < 1 << _NODE_BITS:
        return nodes.withColumn("before", exclusive_prefix_sum("group"))
    children = nodes.withColumn("parent", shiftright("container", _NODE_BITS))
    parents = (
        children.groupBy("group", "parent")
        .sum("size")
        .toDF("group", "container", "size")
    )
    parent_offsets = _with_prefix_sum(parents, (span >> _NODE_BITS) + 1).toDF(
        "group", "parent", "all", "offset"
    )
    prefix_sum = col("offset") + exclusive_prefix_sum("group", "parent")
    return children.join(parent_offsets, ["group", "parent"]).select(
        *nodes.columns, prefix_sum.alias("before")
    )


def build_rank_index(members: DataFrame) -> DataFrame:
    """Index the bigint ``id`` values of each non-null ``group``, ignoring null and duplicate ids.

    Returns one row per group and container, with the container's id count in ``size``.
    """
    members = members.select("group", "id").dropna()
    min_id, max_id = (
        bound or 0 for bound in members.agg(F.min("id"), F.max("id")).first()
    )
    span = (max_id >> _CONTAINER_BITS) - (min_id >> _CONTAINER_BITS)
    return _with_prefix_sum(_build_containers(members), span)


def with_rank(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``rank``, the number of smaller ids in the row's ``group``, or null if ``id`` is not in it.

    ``index`` is the stored output of :func:`build_rank_index`.
    """

    def is_bit_set(bits: str, position: str) -> str:
        return f"getbit({bits}, {position}) = 1"

    def count_set_bits_below(bits: str, position: str) -> str:
        return f"bit_count({bits} & ~shiftleft(-1L, {position}))"

    word_index = f"int(shiftright(id, {_WORD_BITS}) & 63)"
    bit_index = "int(id & 63)"
    packed_index = count_set_bits_below("occupied", word_index)
    word = f"get(words, {packed_index})"
    rank_sql = f"""
        case when {is_bit_set("occupied", word_index)} and {is_bit_set(word, bit_index)}
        then before + get(directory, {packed_index}) + {count_set_bits_below(word, bit_index)} end as rank
    """
    keyed_df = df.withColumn("container", shiftright("id", _CONTAINER_BITS))
    return lookup(keyed_df, index, ["group", "container"], "left").select(
        *df.columns, expr(rank_sql)
    )
