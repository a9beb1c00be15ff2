"""Generate all candidate pairs of sets from different groups that may meet a Jaccard threshold.

Three filters prune pairs, with no false negatives. With elements sorted by ascending frequency, two
similar sets must share an element in their short prefixes (prefix filter), and the number of
elements from that position on bounds their overlap (positional filter; Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). The Hamming distance between their parity
bitmaps also bounds it (Sandes et al., "Bitmap Filter", 2017). Boilerplate is frequent and sorts
last, so any number of documents can share it without generating a pair. Templated text has no rare
elements and is handled by :mod:`thumbscope.llm.families`, which compares each pair once rather than
once per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from thumbscope.llm.families import find_dense_families, family_candidates
from thumbscope.runtime import Stage

POSTINGS_PER_SLICE = 2_000
# A posting list is hot if it has more than this many postings outside its largest group.
HOT_LIST_PROBES = 32
_PARITY_COLUMNS = [f"parity_{word}" for word in range(8)]


def _meets_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    return (100 + percent) * overlap >= percent * size_sum


def _ordered_sets(elements: DataFrame, percent: int, stage: Stage) -> DataFrame:
    """Return each set's ``shared`` ``elements`` by ascending frequency, and its ``prefix`` length.

    Elements found in only one group cannot contribute to an overlap. They are treated as the rarest
    and dropped, along with any set whose prefix contains only such elements.
    """
    is_cross_group = (F.min("group") != F.max("group")).alias("crosses")
    frequencies = elements.groupBy("element").agg(
        count("*").alias("frequency"), is_cross_group
    )
    shared = stage(frequencies.filter("crosses").drop("crosses"))
    bit = expr("shiftleft(1L, int(element & 63))")
    word = pmod(shiftright("element", 6), lit(len(_PARITY_COLUMNS)))
    sets = (
        elements.join(shared, "element")
        .groupBy("id", "version", "group", "size")
        .agg(
            sort_array(collect_list(struct("frequency", "element"))).alias("ordered"),
            count("*").alias("shared"),
            *(
                bit_xor(when(word == index, bit).otherwise(0)).alias(name)
                for index, name in enumerate(_PARITY_COLUMNS)
            ),
        )
    )
    prefix_length = col("shared") - ceil(percent * col("size") / 100) + 1
    new_columns = {
        "elements": col("ordered.element"),
        "prefix": prefix_length.cast("int"),
    }
    return (
        sets.filter(prefix_length > 0)
        .withColumns(new_columns)
        .drop("ordered", "version")
    )


def _prefix_postings(sets: DataFrame) -> DataFrame:
    """Return one posting per set and prefix element; ``left`` counts it and all later elements."""
    prefix = F.slice("elements", 1, col("prefix"))
    postings = sets.select(
        "id",
        "group",
        "size",
        "shared",
        *_PARITY_COLUMNS,
        posexplode(prefix).alias("place", "element"),
    )
    return postings.withColumn("left", col("shared") - col("place")).drop("place")


def _cross_group_elements(postings: DataFrame) -> DataFrame:
    """Return posting list statistics for elements that occur in prefixes of multiple groups."""
    group_stats = postings.groupBy("element", "group").agg(
        count("*").alias("rows"),
        F.min("size").alias("least_size"),
        F.min("id").alias("least_id"),
    )
    element_stats = group_stats.groupBy("element").agg(
        count("*").alias("groups"),
        F.max(struct("rows", "group"))["group"].alias("largest_group"),
        F.min("least_size").alias("least_size"),
        F.min("least_id").alias("least_id"),
        (F.sum("rows") - F.max("rows")).alias("visitors"),
        ceil(F.sum("rows") / POSTINGS_PER_SLICE).alias("slices"),
    )
    return element_stats.filter(col("groups") > 1).drop("groups")


def _pair_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Self-join postings on element without generating pairs within the element's largest group.

    Postings are salted into slices; only those outside the largest group are replicated to all.
    """
    probes = postings.filter(col("group") != col("largest_group")).withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    salted = postings.withColumn("slice", pmod(xxhash64("id"), col("slices")))
    joined = probes.alias("a").join(salted.alias("b"), ["element", "slice"])

    is_canonical = (col("b.group") == col("b.largest_group")) | (
        col("a.group") < col("b.group")
    )
    hamming = sum(
        bit_count(col(f"a.{n}").bitwiseXOR(col(f"b.{n}"))) for n in _PARITY_COLUMNS
    )
    bitmap_bound = (col("a.shared") + col("b.shared") - hamming) / 2
    overlap = least(col("a.left"), col("b.left"), bitmap_bound)
    is_candidate = _meets_threshold(overlap, col("a.size") + col("b.size"), percent)
    return (
        joined.filter(is_canonical & is_candidate)
        .select("a.id", "b.id")
        .toDF("visitor", "resident")
    )


def cross_group_candidates(
    elements: DataFrame, percent: int, stage: Stage
) -> DataFrame:
    """Return distinct cross-group id pairs whose Jaccard similarity may reach ``percent``.

    ``elements`` has one row per ``element`` of each set, with the set's ``id``, ``version``,
    ``group`` and ``size``. Outside hot posting lists, each posting is probed by at most
    ``HOT_LIST_PROBES`` others. A hot list is skipped only if its whole family is compared directly.
    """
    sets = stage(_ordered_sets(elements, percent, stage))
    postings = _prefix_postings(sets)
    postings = stage(
        postings.join(stage(_cross_group_elements(postings)), "element").filter(
            _meets_threshold(col("left"), col("size") + col("least_size"), percent)
        )
    )
    is_hot = col("visitors") > HOT_LIST_PROBES
    hot_postings = postings.filter(is_hot)
    if hot_postings.isEmpty():
        pairs = _pair_postings(postings, percent)
    else:
        members = stage(find_dense_families(hot_postings, stage))
        remaining = postings.filter(~is_hot).unionByName(
            hot_postings.join(members, "id", "left_anti")
        )
        family_pairs = family_candidates(sets, members, percent)
        pairs = _pair_postings(remaining, percent).union(family_pairs)
    id_cols = pairs.columns
    return pairs.select(
        least(*id_cols).alias("low"), greatest(*id_cols).alias("high")
    ).distinct()
