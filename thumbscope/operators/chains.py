"""Parallel traversal of many linked lists of arbitrary length.

Chains are never traversed link by link. Links that are consecutive in id order, as most are, are
first contracted into *segments* (the ``_stretch`` column) by a window over bounded blocks of ids.
The segments are then ranked by pointer doubling, in a number of passes logarithmic in the segments
per chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, row_number, shiftright, when

from thumbscope.operators.selection import first_per_key
from thumbscope.runtime import materialize

BLOCK_BITS = 16


def follow_chains(links: DataFrame, by: str, max_steps: int | None = None) -> DataFrame:
    """Return the links reachable from each group's start link, with a 1-based ``step_no``.

    ``links`` has a unique bigint ``link_id``, a ``source`` that is unique within its group ``by``,
    a ``target`` naming the next source (null to stop) and ``is_start``, true for at most one link
    per group. Other columns pass through. A chain also ends at a missing or already visited
    target, or after ``max_steps``.
    """
    segmented_df = materialize(_assign_segments(links, by))
    starts = segmented_df.filter("is_start").selectExpr(
        "_stretch", "0L as before", "_links_left as span"
    )
    edges = materialize(_link_segments(segmented_df, by))
    reached_df = _find_reachable_segments(
        starts.selectExpr("_stretch", "span as steps"), edges, max_steps
    )
    segment_entries = reached_df.join(edges, "_stretch").selectExpr(
        "ahead as _stretch", "steps as before", "span"
    )
    # A chain enters a segment at most twice, because a second entry closes a cycle.
    steps = (
        segmented_df.join(starts.unionByName(segment_entries), "_stretch")
        .filter("_links_left <= span")
        .selectExpr(*links.columns, "before + span - _links_left + 1 as step_no")
    )
    if max_steps is not None:
        steps = steps.filter(col("step_no") <= max_steps)
    return first_per_key(steps, ["link_id"], ["step_no"])


def _assign_segments(links: DataFrame, by: str) -> DataFrame:
    """Add each link's segment id (``_stretch``) and the ``_links_left`` in it, itself included."""
    block_window = Window.partitionBy(by, "_block").orderBy("link_id")
    follows_previous = lag("target").over(block_window).eqNullSafe(col("source"))
    reverse_window = Window.partitionBy(by, "_block", "_stretch").orderBy(
        desc("link_id")
    )
    return (
        links.withColumn("_block", shiftright("link_id", BLOCK_BITS))
        .withColumn("_head", when(~follows_previous, col("link_id")))
        .withColumn("_stretch", F.max("_head").over(block_window))
        .withColumn("_links_left", row_number().over(reverse_window).cast("bigint"))
        .drop("_block", "_head")
    )


def _link_segments(segmented_df: DataFrame, by: str) -> DataFrame:
    """Link each segment to its successor (``ahead``), entered ``span`` links before its end."""
    sources = segmented_df.selectExpr(
        by, "source as target", "_stretch as ahead", "_links_left as span"
    )
    tails = segmented_df.filter("_links_left = 1").select(by, "_stretch", "target")
    return tails.join(sources, [by, "target"]).select("_stretch", "ahead", "span")


def _find_reachable_segments(
    reached_df: DataFrame, edges: DataFrame, max_steps: int | None
) -> DataFrame:
    """Return each reachable segment with the ``steps`` needed to first reach its end.

    Each pass doubles both the known prefix of the chain and the distance that each edge spans.
    """
    while True:
        edges = edges.filter("_stretch != ahead")
        active_df = (
            reached_df
            if max_steps is None
            else reached_df.filter(col("steps") < max_steps)
        )
        new_segments = materialize(
            active_df.join(edges, "_stretch")
            .groupBy(col("ahead").alias("_stretch"))
            .agg(expr("min(steps + span) as steps"))
            .join(reached_df, "_stretch", "left_anti")
        )
        if new_segments.isEmpty():
            return reached_df
        reached_df = reached_df.unionByName(new_segments)
        next_edges = edges.selectExpr(
            "_stretch as ahead", "ahead as further", "span as further_span"
        )
        doubled_edges = edges.join(next_edges, "ahead").selectExpr(
            "_stretch", "further as ahead", "span + further_span as span"
        )
        edges = materialize(doubled_edges)
