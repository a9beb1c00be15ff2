"""Overlapping cluster shards: each vector is assigned to its few nearest clusters.

Clusters are fitted by spherical k-means on a sample of ``SAMPLE_PER_CENTRE`` vectors per centre. A
table that needs more shards than one fit should produce is split hierarchically, with a separate
fit per cluster, so the sample size and number of centres per fit stay bounded as the table grows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    first,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from thumbscope.llm.arrays import matrix_column
from thumbscope.llm.batches import Columns, map_cogroups, map_groups
from thumbscope.llm.sampling import uniform
from thumbscope.llm.vectors import normalize_vectors, matrix
from thumbscope.operators.joins import lookup
from thumbscope.runtime import Stage

SAMPLE_PER_CENTRE = 64
_KMEANS_ITERATIONS = 5
_ROWS_PER_SLICE = 8_192


def _select_separated_centres(
    centres: np.ndarray, separation: float, k: int
) -> np.ndarray:
    """Greedily select up to ``k`` centres with pairwise cosine similarity below ``separation``."""
    selected = []
    while len(centres) and len(selected) < k:
        selected.append(centres[0])
        centres = centres[1:][centres[1:] @ centres[0] < separation]
    return np.array(selected)


def cluster_centres(points: np.ndarray, k: int, separation: float) -> np.ndarray:
    """Fit up to ``k`` unit-length centres with spherical k-means, dropping near duplicates.

    Multiple centres within one group of near duplicates would split that group across clusters.
    """
    centres = _select_separated_centres(
        np.random.default_rng(0).permutation(points), separation, k
    )
    for _ in range(_KMEANS_ITERATIONS):
        sums = centres * 1e-9
        np.add.at(sums, (points @ centres.T).argmax(axis=1), points)
        centres = _select_separated_centres(
            sums / np.linalg.norm(sums, axis=1, keepdims=True), separation, k
        )
    return centres


def _fit_shard_centres(
    sample: pa.Table, width: int, separation: float, fan_out: int
) -> Columns:
    shard, n_children, n_slices = (
        sample[name][0].as_py() for name in ("shard", "children", "slices")
    )
    points = normalize_vectors(sample.sort_by("vec_id")["embedding"], width)
    centres = cluster_centres(points, n_children, separation)
    n_centres = len(centres)
    child_ids = shard * fan_out + np.arange(n_centres)
    return (
        np.full(n_centres, shard),
        np.full(n_centres, n_slices),
        child_ids,
        matrix_column(centres),
    )


def _nearest_children(
    rows: pa.Table, children: pa.Table, width: int, overlap: int
) -> Columns:
    children = children.sort_by("child")
    similarities = (
        normalize_vectors(rows["embedding"], width)
        @ matrix(children["centre"], width).T
    )
    nearest = np.argsort(-similarities, axis=1, kind="stable")[:, :overlap]
    return (
        np.repeat(rows["vec_id"].to_numpy(), nearest.shape[1]),
        children["child"].to_numpy()[nearest].ravel(),
        np.take_along_axis(similarities, nearest, 1).ravel(),
    )


def overlapping_shards(
    points: DataFrame,
    stage: Stage,
    *,
    width: int,
    overlap: int,
    shard_rows: int,
    fan_out: int,
    separation: float,
) -> DataFrame:
    """Assign the materialized ``points`` to shards with a target size of ``shard_rows``.

    Returns one row per point and ``shard``. ``home`` is the point's nearest shard, and
    ``closeness`` is its cosine similarity to that shard's centre.
    """
    n_levels = max(
        math.ceil(math.log(points.count() * overlap / shard_rows, fan_out)), 1
    )
    similarity_window = Window.partitionBy("vec_id").orderBy(desc("cosine"), "shard")
    slice_ids = explode(sequence(lit(0), col("slices") - 1))
    # All points start in shard 0. A literal would make the optimizer plan a nested loop join.
    assigned = points.withColumn("shard", col("vec_id") % 1)
    for level in range(n_levels):
        n_leaves = col("count") * (overlap if level == 0 else 1) / shard_rows
        shard_sizes = stage(assigned.groupBy("shard").count()).withColumns(
            {
                "children": least(
                    ceil(n_leaves ** (1 / (n_levels - level))), lit(fan_out)
                ),
                "slices": ceil(col("count") / _ROWS_PER_SLICE),
            }
        )
        with_sizes = lookup(
            assigned.select("shard", "vec_id", "embedding"), shard_sizes, "shard"
        )
        sample_size = SAMPLE_PER_CENTRE * col("children")
        centres = map_groups(
            with_sizes.filter(
                uniform("vec_id", "centres", level) * col("count") < sample_size
            ),
            ["shard"],
            partial(
                _fit_shard_centres, width=width, separation=separation, fan_out=fan_out
            ),
            "shard bigint, slices bigint, child bigint, centre array<double>",
        )
        candidates = map_cogroups(
            with_sizes.withColumn("slice", pmod(xxhash64("vec_id"), col("slices"))),
            stage(centres).withColumn("slice", slice_ids),
            ["shard", "slice"],
            partial(_nearest_children, width=width, overlap=overlap),
            "vec_id bigint, shard bigint, cosine double",
        )
        ranked = candidates.select(
            "vec_id",
            "shard",
            row_number().over(similarity_window).alias("rank"),
            first("shard").over(similarity_window).alias("home"),
            first("cosine").over(similarity_window).alias("closeness"),
        )
        assigned = stage(
            ranked.filter(col("rank") <= overlap).drop("rank").join(points, "vec_id")
        )
    return assigned
