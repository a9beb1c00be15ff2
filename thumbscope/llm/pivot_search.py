"""Exact top-k inner product search using a pivot table.

Based on Micó, Oncina and Vidal's LAESA (1994). Distances from every vector to a set of pivots are
precomputed. By the triangle inequality, the largest difference between a query's and a candidate's
pivot distances is a lower bound on their distance. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this
gives an upper bound on their inner product. Candidates are scored in descending bound order until
the next bound falls below the k-th best score, so the result is exact.

The table is partitioned into cells around centres, the first of which are the pivots, and cells are
split into blocks of bounded size. Each query searches its own block first and uses the k-th score
as a pruning threshold (``floor``). A cell's pivot distance ranges bound all of its scores, so the
query is then routed only to cells that can meet the threshold. Neither side is broadcast, and a
block returns at most ``k`` rows per query. Pruning is effective on clustered or low-dimensional
vectors but weak on uniformly random ones, where any exact search degrades to a full scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from thumbscope.llm.arrays import (
    list_column,
    matrix_column,
    counts_to_offsets,
    concat_ranges,
)
from thumbscope.llm.batches import Columns, add_columns, map_cogroups
from thumbscope.llm.sampling import collect_sample
from thumbscope.llm.vectors import is_bounded_embedding, matrix, deduplicate_vectors
from thumbscope.runtime import Stage, materialize, staging

PIVOT_SAMPLE_ROWS = 2_048
_QUERIES_AT_ONCE, _LARGEST_STEP = 16, 512
# Bounds are relaxed by this fraction of the squared norms involved, well above any rounding error.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PivotLayout:
    """Pivot and cell counts, and the number of candidates and queries per task."""

    pivots: int = 32
    max_cells: int = 1_024
    block_rows: int = 8_192
    query_rows: int = 1_024


class PivotRows(NamedTuple):
    """Vectors with their ids and their distances to the pivots."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct rows by farthest-first traversal."""
    pivots = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < count and min_distances.max() > 0:
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


class PivotBlock:
    """A searchable block of the pivot table. ``evaluated`` counts the inner products computed."""

    def __init__(self, rows: PivotRows):
        self._rows = rows
        self._by_pivot = np.ascontiguousarray(rows.distances.T)
        self._squares = self._padded_squares(rows)
        self.evaluated = 0

    @staticmethod
    def _padded_squares(rows: PivotRows) -> np.ndarray:
        sq_norms = np.square(rows.vectors, dtype=np.float64).sum(axis=1)
        return sq_norms + _TOLERANCE * (
            sq_norms + np.square(rows.distances.max(axis=1))
        )

    def _scores(
        self, indices: np.ndarray, queries: np.ndarray, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Compute inner products. Integer overflow wraps, so any result that fits is exact."""
        scores = np.einsum("qcd,qd->qc", self._rows.vectors[indices], queries)
        if scores.dtype == np.int64:
            approx = np.einsum(
                "qcd,qd->qc", self._rows.vectors[indices], queries, dtype=np.float64
            )
            if (np.abs(approx - scores)[is_eligible] > 2.0**63).any():
                raise OverflowError("a score does not fit a bigint")
        return scores

    def _score_bounds(self, queries: PivotRows) -> np.ndarray:
        min_distance, gap = np.zeros((2, len(queries.ids), len(self._squares)))
        for query_distances, candidate_distances in zip(
            queries.distances.T, self._by_pivot
        ):
            np.abs(
                np.subtract(query_distances[:, None], candidate_distances, out=gap),
                out=gap,
            )
            np.maximum(min_distance, gap, out=min_distance)
        return (
            self._padded_squares(queries)[:, None] + self._squares - min_distance**2
        ) / 2

    def search(
        self, queries: PivotRows, min_scores: np.ndarray, k: int, skip_own: bool
    ) -> Columns:
        """Return query id, candidate id and score for each query's top ``k`` meeting ``min_scores``."""
        bounds = self._score_bounds(queries)
        order = np.argsort(-bounds, axis=1)
        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        active = np.arange(len(min_scores))
        offset = 0
        step = k + 1
        results = [(active[:0], self._rows.ids[:0], np.zeros(0, queries.vectors.dtype))]
        while offset < order.shape[1]:
            active = active[
                bounds[active, order[active, offset]] >= top_scores[active, 0]
            ]
            if not len(active):
                break
            indices = order[active, offset : offset + step]
            ids = self._rows.ids[indices]
            is_eligible = (ids != queries.ids[active, None]) | (not skip_own)
            scores = self._scores(indices, queries.vectors[active], is_eligible)
            merged_scores = np.hstack(
                [top_scores[active], np.where(is_eligible, scores, -np.inf)]
            )
            top_scores[active] = np.partition(merged_scores, -k, axis=1)[:, -k:]
            hits = np.nonzero(is_eligible & (scores >= top_scores[active, :1]))
            results.append((active[hits[0]], ids[hits], scores[hits]))
            self.evaluated += scores.size
            offset = offset + step
            step = min(2 * step, max(_LARGEST_STEP, step))

        query_indices, ids, scores = map(np.concatenate, zip(*results))
        hit_counts = np.bincount(query_indices, minlength=len(min_scores))
        top = concat_ranges(
            counts_to_offsets(hit_counts)[:-1], np.minimum(hit_counts, k)
        )
        top = np.lexsort((ids, -scores, query_indices))[top]
        return queries.ids[query_indices[top]], ids[top], scores[top]


@dataclass(frozen=True)
class _SearchContext:
    """State shared by all tasks in a search."""

    pivots: np.ndarray
    centres: np.ndarray
    k: int
    skip_own: bool
    score_type: str

    def tabulate(self, vectors: DataFrame) -> DataFrame:
        """Add pivot ``distances``, ``cell``, ``radius`` from its centre and squared norm ``square``."""

        def compute_index_columns(embeddings: pa.Array) -> Columns:
            rows = matrix(embeddings, self.pivots.shape[1])
            sq_norms = np.square(rows).sum(axis=1)
            distances = pivot_distances(rows, self.pivots)
            if not np.isfinite(8 * sq_norms).all():
                raise OverflowError(
                    "a vector is too long for its scores to fit a double"
                )
            cells = (
                2 * rows @ self.centres.T - np.square(self.centres).sum(axis=1)
            ).argmax(axis=1)
            radii = np.linalg.norm(rows - self.centres[cells], axis=1)
            return matrix_column(distances), cells, radii, sq_norms

        schema = "distances array<double>, cell int, radius double, square double"
        return add_columns(vectors, compute_index_columns, schema, "embedding")

    def route(self, queries: DataFrame, cell_stats: pa.Table) -> DataFrame:
        """Add the list of ``cells`` whose score upper bound is at least the query's ``floor``."""
        broadcast_stats = queries.sparkSession.sparkContext.broadcast(cell_stats)

        def select_cells(
            embeddings: pa.Array, distances: pa.Array, min_scores: pa.Array
        ) -> Columns:
            query_arrays = matrix(embeddings, self.pivots.shape[1]), matrix(
                distances, len(self.pivots)
            )
            min_scores = min_scores.fill_null(-math.inf).to_numpy()
            probe_mask = np.zeros((len(min_scores), len(self.centres)), bool)
            for cell in broadcast_stats.value.to_pylist():
                probe_mask[:, cell["cell"]] = (
                    self._cell_bounds(cell, *query_arrays) >= min_scores
                )
            return [
                list_column(
                    np.nonzero(probe_mask)[1], counts_to_offsets(probe_mask.sum(axis=1))
                )
            ]

        inputs = "embedding", "distances", "floor"
        return add_columns(queries, select_cells, "cells array<int>", *inputs)

    def _cell_bounds(
        self, cell: dict, queries: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        centre_dist = np.linalg.norm(queries - self.centres[cell["cell"]], axis=1)
        gaps = (
            cell["nearest"] - distances,
            distances - cell["farthest"],
            centre_dist - cell["radius"],
        )
        min_distance = np.column_stack(gaps).max(axis=1, initial=0)
        sq_norms = np.square(queries).sum(axis=1) + cell["square"]
        slack = _TOLERANCE * (sq_norms + np.square(distances.max(axis=1) + centre_dist))
        return (sq_norms - min_distance**2) / 2 + slack

    def in_blocks(
        self, queries: DataFrame, table: DataFrame, n_batches: Column
    ) -> DataFrame:
        """Search each query's ``block``, replicating the block once per query batch."""
        return map_cogroups(
            queries.withColumn("batch", pmod(F.hash("vec_id"), n_batches)),
            table.withColumn("batch", explode(sequence(lit(0), n_batches - 1))),
            ["block", "batch"],
            self._search_block,
            f"query_id bigint, vec_id bigint, score {self.score_type}",
        )

    def _search_block(self, query_table: pa.Table, block_table: pa.Table) -> Columns:
        dtype = np.float64 if self.score_type == "double" else np.int64
        queries, rows = (
            PivotRows(
                side["vec_id"].to_numpy(),
                matrix(side["embedding"], self.pivots.shape[1], dtype),
                matrix(side["distances"], len(self.pivots)),
            )
            for side in (query_table, block_table)
        )
        max_sq_norm = max(
            side["square"].to_numpy().max() for side in (query_table, block_table)
        )
        if dtype is np.int64 and max_sq_norm < 1 << 24:
            # float32 represents products in this range exactly and is much faster to multiply.
            queries, rows = (
                s._replace(vectors=s.vectors.astype("f4")) for s in (queries, rows)
            )
        block = PivotBlock(rows)
        min_scores = query_table["floor"].fill_null(-math.inf).to_numpy()
        results = []
        for start in range(0, len(min_scores), _QUERIES_AT_ONCE):
            chunk = slice(start, start + _QUERIES_AT_ONCE)
            chunk_queries = PivotRows(*(column[chunk] for column in queries))
            results.append(
                block.search(chunk_queries, min_scores[chunk], self.k, self.skip_own)
            )
        return map(np.concatenate, zip(*results))


def _collect_cell_stats(table: DataFrame, n_pivots: int) -> pa.Table:
    """Collect each cell's ``count``, pivot distance ranges, and maximum radius and squared norm."""
    distances = [col("distances")[pivot] for pivot in range(n_pivots)]
    cell_stats = table.groupBy("cell").agg(
        F.count("*").alias("count"),
        array(*map(F.min, distances)).alias("nearest"),
        array(*map(F.max, distances)).alias("farthest"),
        *(F.max(name).alias(name) for name in ("radius", "square")),
    )
    return cell_stats.toArrow()


def _rows_per_cell(cell_counts: pa.Table, n_cells: int) -> np.ndarray:
    counts = np.zeros(n_cells, np.int64)
    counts[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return counts


def _lookup_by_cell(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(map(str, values))})[cell]")


def _find_candidates(
    queries: DataFrame,
    table: DataFrame,
    context: _SearchContext,
    layout: PivotLayout,
    stage: Stage,
) -> DataFrame:
    """Return up to ``k`` scored candidates per query and block, including the global top ``k``."""
    n_cells = len(context.centres)
    cell_stats = _collect_cell_stats(table, len(context.pivots))
    blocks = _rows_per_cell(cell_stats, n_cells) // layout.block_rows + 1
    first_block = _lookup_by_cell(counts_to_offsets(blocks))
    n_blocks = _lookup_by_cell(blocks)
    block_id = (first_block + pmod(xxhash64("vec_id"), n_blocks)).cast("int")
    queries, table = (side.withColumn("block", block_id) for side in (queries, table))

    def count_batches(probes: DataFrame) -> Column:
        counts = _rows_per_cell(probes.groupBy("cell").count().toArrow(), n_cells)
        return _lookup_by_cell(counts // (blocks * layout.query_rows) + 1)

    unbounded = queries.withColumn("floor", lit(None).cast("double"))
    local_hits = stage(context.in_blocks(unbounded, table, count_batches(queries)))
    kth_score = when(F.count("*") == context.k, F.min("score")).cast("double")
    min_scores = local_hits.groupBy(col("query_id").alias("vec_id")).agg(
        kth_score.alias("floor")
    )
    routed = stage(
        context.route(queries.join(min_scores, "vec_id", "left"), cell_stats)
    )
    other_blocks = array_remove(
        sequence(first_block, first_block + n_blocks - 1), col("block")
    )
    probes = routed.withColumn("cell", explode("cells")).drop("cells")
    probes = probes.withColumn("block", explode(other_blocks))
    return local_hits.union(context.in_blocks(probes, table, count_batches(probes)))


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own: bool = True,
    layout: PivotLayout = PivotLayout(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns them all.
    ``skip_own`` excludes the vector with the query's id. Scores are exact integers if both sides
    have integer components, and doubles otherwise. Pivots are chosen from a sample of at most
    ``PIVOT_SAMPLE_ROWS`` vectors and do not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A score that
    overflows its type fails the job. Short vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector that sorts first. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    element_types = (
        side.schema["embedding"].dataType.elementType for side in (queries, vectors)
    )
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    score_type = "bigint" if is_integral else "double"
    is_valid = is_bounded_embedding(math.inf)
    with staging(spark, "pivot-search") as stage:
        vectors = stage(deduplicate_vectors(vectors.filter(is_valid)))
        n_rows, n_dims = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
        if not n_rows:
            schema = f"query_id bigint, rank int, vec_id bigint, score {score_type}"
            return spark.createDataFrame([], schema)
        sample = collect_sample(vectors, "vec_id", n_rows, PIVOT_SAMPLE_ROWS)
        n_cells = min(2 * n_rows // layout.block_rows + 1, layout.max_cells)
        centres = choose_pivots(
            matrix(sample["embedding"], n_dims), max(layout.pivots, n_cells)
        )
        context = _SearchContext(
            centres[: layout.pivots], centres[:n_cells], k, skip_own, score_type
        )
        queries = stage(context.tabulate(deduplicate_vectors(queries.filter(is_valid))))
        candidates = _find_candidates(
            queries, stage(context.tabulate(vectors)), context, layout, stage
        )

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        ranked = candidates.select("query_id", rank, "vec_id", "score")
        return materialize(ranked.filter(col("rank") <= k))
