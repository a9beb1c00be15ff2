"""Near-duplicate vector detection using a flat proximity graph with robust pruning.

1. Collapse identical vectors into one point and assign each point to a few overlapping shards.
2. Build a graph on each shard and merge each point's adjacency lists.
3. In each of a point's shards, run a range search on the merged graph, starting from the medoids.
   Pairs are verified in double precision and counted in the first shard that both points share.
   A task emits a link count and one spanning edge per point, never the pairs themselves.
4. Audit recall by comparing a sample against all points, growing the sample until enough of its
   points have links. If recall is too low, rebuild with twice the overlap and beam width.

Results are never truncated. An oversized shard is split into blocks that are searched pairwise.
Its core, the points within half the threshold angle of the same centre, is guaranteed to be fully
linked, so a core that exceeds the block size (a hot core) needs no internal search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from thumbscope.llm.arrays import list_column, counts_to_offsets
from thumbscope.llm.batches import Columns, map_batches, map_groups
from thumbscope.llm.components import smallest_reachable, with_root
from thumbscope.llm.flat_graph import NO_NODE, FlatGraph, pair_cosines
from thumbscope.llm.sampling import collect_sample
from thumbscope.llm.shards import cluster_centres, overlapping_shards
from thumbscope.llm.vectors import (
    normalize_vectors,
    is_bounded_embedding,
    deduplicate_vectors,
)
from thumbscope.operators.joins import lookup
from thumbscope.runtime import Stage, materialize, staging

COSINE_THRESHOLD = 0.95
N_MEDOIDS = 8
MAX_ATTEMPTS = 4
_NO_CORE = -1
_AUDIT_BATCH_SIZE = 1_024
# Partition each shard by hot core; points outside any hot core form their own partition.
_PARTITION_KEYS = ["shard", "core"]


@dataclass(frozen=True)
class GraphLayout:
    """Settings for building the index and auditing its recall.

    Each point is assigned to ``overlap`` shards, each graph holds up to about ``block_rows``
    points, and a cluster is split at most ``fan_out`` ways. The audit sample starts at
    ``audit_rows`` points and quadruples, up to ``max_audit_rows``, until ``audit_linked_rows``
    of them have a link.
    """

    overlap: int = 3
    beam: int = 24
    block_rows: int = 2_048
    fan_out: int = 256
    audit_rows: int = 1_024
    max_audit_rows: int = 65_536
    audit_linked_rows: int = 64
    min_recall: float = 0.9


@dataclass(frozen=True)
class _GraphKernels:
    """Grouped-map functions that build a block's graph or search a tile of one or two blocks."""

    width: int
    threshold: float
    beam: int

    def build(self, block: pa.Table) -> Columns:
        """Return each point's id, shard, core, block, medoid flag and neighbour ids."""
        block = block.sort_by("vec_id")
        ids = block["vec_id"].to_numpy()
        points = normalize_vectors(block["embedding"], self.width)
        centres = cluster_centres(points, N_MEDOIDS, self.threshold)
        medoids = np.unique((points @ centres.T).argmax(axis=0))
        edges = FlatGraph.build(points, medoids, self.threshold, self.beam).edges
        is_edge = edges != NO_NODE
        neighbours = list_column(
            ids[edges[is_edge]], counts_to_offsets(is_edge.sum(axis=1))
        )
        block_keys = (block[name].to_numpy() for name in ("shard", "core", "block"))
        return ids, *block_keys, np.isin(ids, ids[medoids]), neighbours

    def search(self, tile: pa.Table) -> Columns:
        """Return each linked point's id, link count and smallest reachable id within the tile."""
        tile = tile.sort_by("vec_id")
        ids = tile["vec_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        points = normalize_vectors(tile["embedding"], self.width)
        graph = FlatGraph(points, _intra_block_edges(tile), self.threshold, self.beam)
        blocks = tile["block"].to_numpy()
        is_medoid = tile["is_medoid"].to_numpy()
        low = tile["low_block"][0].as_py()
        high = tile["high_block"][0].as_py()
        is_match = np.zeros((len(ids), len(ids)), bool)
        for query_block, target_block in {(low, high), (high, low)}:
            queries = np.flatnonzero(blocks == query_block)
            is_target = blocks == target_block
            entry_points = np.flatnonzero(is_medoid & is_target)
            is_match[queries] = graph.range_search(queries, entry_points) & is_target

        left, right = np.nonzero(
            np.triu(_propagate_matches(is_match), 1) & ~_shares_earlier_shard(tile)
        )
        is_link = pair_cosines(points, left, right) >= self.threshold
        left, right = left[is_link], right[is_link]
        link_counts = np.bincount(left, copies[right], len(ids))
        link_counts += np.bincount(right, copies[left], len(ids))
        linked = np.flatnonzero(link_counts)
        return (
            ids[linked],
            link_counts[linked],
            ids[_local_roots(len(ids), left, right)[linked]],
        )


def _intra_block_edges(tile: pa.Table) -> np.ndarray:
    """Return the merged adjacency lists as row indices, dropping cross-block edges."""
    adjacency = tile["neighbours"].combine_chunks()
    blocks = tile["block"].to_numpy()
    sources = adjacency.value_parent_indices().to_numpy()
    targets = (
        pc.index_in(adjacency.flatten(), tile["vec_id"]).fill_null(NO_NODE).to_numpy()
    )
    in_same_block = (targets != NO_NODE) & (blocks[targets] == blocks[sources])
    degrees = np.bincount(sources[in_same_block], minlength=tile.num_rows)
    edges = np.full((tile.num_rows, degrees.max() + 1), NO_NODE)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = targets[in_same_block]
    return edges


def _propagate_matches(is_match: np.ndarray) -> np.ndarray:
    """Symmetrize the match matrix and extend each point's matches with those of a nearby hub.

    In a dense cluster, some points have no incoming edge and would otherwise never match each
    other. Following the highest-degree match twice always ends in the point's own block.
    """
    is_match = is_match | is_match.T
    hubs = (is_match * is_match.sum(axis=0, dtype=np.uint16)).argmax(axis=1)
    is_match |= is_match[hubs[hubs]] & is_match.any(axis=1, keepdims=True)
    return is_match | is_match.T


def _shares_earlier_shard(tile: pa.Table) -> np.ndarray:
    """Return a mask of the point pairs that also share a lower-numbered shard."""
    shard_lists = tile["shards"].combine_chunks()
    rows = shard_lists.value_parent_indices().to_numpy()
    shards = shard_lists.flatten().to_numpy()
    shares_shard = np.zeros((tile.num_rows, tile.num_rows), bool)
    for shard in np.unique(shards[shards < tile["shard"][0].as_py()]):
        members = rows[shards == shard]
        shares_shard[np.ix_(members, members)] = True
    return shares_shard


def _local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        left_root, right_root = roots[left], roots[right]
        np.minimum.at(
            roots, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _block(core_col: str, block_index: Column) -> Column:
    return xxhash64("shard", core_col, block_index)


def _with_cores(
    sharded: DataFrame, threshold: float, block_rows: int, stage: Stage
) -> DataFrame:
    """Add ``core``, ``core_copies`` and ``core_root`` for the points in hot cores."""
    is_central = col("closeness") >= math.cos(math.acos(threshold) / 2) + 1e-9
    sharded = sharded.withColumn(
        "core", when(is_central, col("home")).otherwise(_NO_CORE)
    )
    core_points = sharded.filter(col("shard") == col("core"))
    core_stats = core_points.groupBy("core").agg(
        count("*").alias("points"),
        F.sum("copies").alias("core_copies"),
        F.min("vec_id").alias("core_root"),
    )
    hot_cores = stage(core_stats.filter(col("points") > block_rows).drop("points"))
    core = when(col("core_root").isNotNull(), col("core")).otherwise(_NO_CORE)
    return lookup(sharded, hot_cores, "core", "left").withColumn("core", core)


def _build_index(
    points: DataFrame,
    sharded: DataFrame,
    partitions: DataFrame,
    kernels: _GraphKernels,
    stage: Stage,
) -> DataFrame:
    """Build a graph per block and return each point's block assignments and merged neighbours."""
    block_index = pmod(xxhash64("vec_id"), col("blocks"))
    partitioned = lookup(
        sharded.select("vec_id", "embedding", *_PARTITION_KEYS),
        partitions,
        _PARTITION_KEYS,
    )
    block_graphs = map_groups(
        partitioned.withColumn("block", _block("core", block_index)),
        ["block"],
        kernels.build,
        "vec_id long, shard long, core long, block long, is_medoid boolean, neighbours array<long>",
    )
    merged = block_graphs.groupBy("vec_id").agg(
        array_sort(array_distinct(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        ),
        collect_list(struct("shard", "core", "block", "is_medoid")).alias("places"),
    )
    index = stage(merged.join(points, "vec_id")).withColumn(
        "shards", col("places.shard")
    )
    return index.select("*", inline("places")).drop("places")


def _find_links(
    points: DataFrame, width: int, threshold: float, layout: GraphLayout, stage: Stage
) -> DataFrame:
    """Return ``vec_id``, ``links`` and ``reaches``, counting each of a point's links only once."""
    shards = overlapping_shards(
        points,
        stage,
        width=width,
        overlap=layout.overlap,
        shard_rows=layout.block_rows // 2,
        fan_out=layout.fan_out,
        separation=threshold,
    )
    sharded = _with_cores(shards, threshold, layout.block_rows, stage)
    n_blocks = ceil(count("*") / layout.block_rows).alias("blocks")
    partitions = stage(sharded.groupBy(*_PARTITION_KEYS).agg(n_blocks))
    kernels = _GraphKernels(width, threshold, layout.beam)
    index = _build_index(points, sharded, partitions, kernels, stage)

    probes = (
        lookup(index, partitions.withColumnRenamed("core", "other_core"), "shard")
        .filter((col("core") == _NO_CORE) | (col("core") != col("other_core")))
        .withColumn("number", explode(sequence(lit(0), col("blocks") - 1)))
    )
    target = _block("other_core", col("number"))
    tile_keys = {
        "low_block": least("block", target),
        "high_block": greatest("block", target),
    }
    search_links = map_groups(
        probes.withColumns(tile_keys),
        list(tile_keys),
        kernels.search,
        "vec_id long, links long, reaches long",
    )
    core_links = sharded.filter(col("shard") == col("core")).select(
        "vec_id", col("core_copies") - col("copies"), "core_root"
    )
    return stage(search_links.union(core_links))


class _RecallAudit(NamedTuple):
    """Measured recall and ground-truth link count. Recall is None if there are no true links."""

    recall: float | None = None
    links: int = 0


def _count_true_links(
    points: DataFrame, sample: pa.Table, width: int, threshold: float
) -> DataFrame:
    """Return the brute-force link count, as ``wanted``, for each sampled point that has links."""
    sample_bc = points.sparkSession.sparkContext.broadcast(
        (sample["vec_id"].to_numpy(), normalize_vectors(sample["embedding"], width))
    )

    def count_links(
        ids: pa.Array, embeddings: pa.Array, copies: pa.Array
    ) -> Iterator[Columns]:
        targets = normalize_vectors(embeddings, width).T
        for start in range(0, len(sample_bc.value[0]), _AUDIT_BATCH_SIZE):
            query_ids, queries = (
                column[start : start + _AUDIT_BATCH_SIZE] for column in sample_bc.value
            )
            is_link = (queries @ targets >= threshold) & (
                query_ids[:, None] != ids.to_numpy()
            )
            has_links = is_link.any(axis=1)
            yield query_ids[has_links], is_link[has_links] @ copies.to_numpy()

    vectors = points.select("vec_id", "embedding", "copies")
    counts = map_batches(vectors, count_links, "vec_id long, n long")
    return counts.groupBy("vec_id").agg(F.sum("n").alias("wanted"))


def _measure_recall(expected: DataFrame, found: DataFrame) -> _RecallAudit:
    """Measure recall as the lower of the micro average over links and macro average over points."""
    joined = expected.join(
        found.groupBy("vec_id").agg(F.sum("links").alias("got")), "vec_id", "left"
    )
    hits = zeroifnull("got")
    recall = least(F.sum(hits) / F.sum("wanted"), avg(hits / col("wanted")))
    return _RecallAudit(
        *joined.agg(F.round(recall, 6), zeroifnull(F.sum("wanted"))).first()
    )


def _find_links_with_retries(
    points: DataFrame, threshold: float, layout: GraphLayout, stage: Stage
) -> tuple[DataFrame, _RecallAudit]:
    n_points, width = points.agg(count("*"), F.max(size("embedding"))).first()
    if not n_points:
        return (
            points.selectExpr("vec_id", "0L as links", "vec_id as reaches"),
            _RecallAudit(),
        )
    sample_size = layout.audit_rows
    max_sample_size = min(n_points, layout.max_audit_rows)
    while True:
        sample = collect_sample(
            points, "vec_id", n_points, min(sample_size, max_sample_size)
        )
        ground_truth = stage(_count_true_links(points, sample, width, threshold))
        if (
            sample_size >= max_sample_size
            or ground_truth.count() >= layout.audit_linked_rows
        ):
            break
        sample_size *= 4

    for _ in range(MAX_ATTEMPTS):
        links = _find_links(points, width, threshold, layout, stage)
        audit = _measure_recall(ground_truth, links)
        if audit.recall is None or audit.recall >= layout.min_recall:
            return links, audit
        layout = replace(layout, overlap=2 * layout.overlap, beam=2 * layout.beam)
    raise RuntimeError(f"recall is still {audit.recall} after {MAX_ATTEMPTS} attempts")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    layout: GraphLayout = GraphLayout(),
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and return one row per id.

    ``n_links`` is the number of verified near-duplicates, ``component_id`` is the smallest id in
    the connected component, and ``kept`` flags the vector with that id. Every row also carries
    ``audit_links``, the number of true links in the audit sample, and ``audit_recall``, which is
    null if there are none. Raises RuntimeError if recall is still below ``layout.min_recall``
    after ``MAX_ATTEMPTS`` attempts. Exact duplicates are identified by a 128-bit hash.

    Null vectors, zero vectors and vectors with a null or non-finite component have no links.
    Short vectors are zero-padded. Rows are deduplicated by id, keeping the smallest valid vector,
    and rows with a null id are dropped. Other columns are ignored, and empty input returns no
    rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie strictly between 0 and 1")
    is_valid = is_bounded_embedding(math.inf) & exists("embedding", lambda x: x != 0)
    cleaned = vectors.select(
        "vec_id", when(is_valid, col("embedding")).alias("embedding")
    )
    with staging(vectors.sparkSession, "embedding-dedup") as stage:
        digest = struct(*(xxhash64(lit(seed), "embedding") for seed in (0, 1)))
        digest_cols = {"digest": when(col("embedding").isNotNull(), digest)}
        hashed = stage(deduplicate_vectors(cleaned).withColumns(digest_cols))
        distinct = stage(
            hashed.dropna()
            .groupBy("digest")
            .agg(F.min("vec_id"), first("embedding"), count("*"))
            .toDF("digest", "vec_id", "embedding", "copies")
        )
        links, audit = _find_links_with_retries(
            distinct.drop("digest"), threshold, layout, stage
        )

        roots = smallest_reachable(links.select("vec_id", "reaches"), stage)
        link_counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        linked = with_root(
            distinct.join(link_counts, "vec_id", "left"), "vec_id", roots, "root_id"
        )
        n_links = zeroifnull("links") + col("copies") - 1
        results_by_digest = stage(
            linked.select("digest", n_links.alias("n_links"), "root_id")
        )
        component_id = coalesce("root_id", "vec_id")
        return materialize(
            hashed.join(results_by_digest, "digest", "left").select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                (col("vec_id") == component_id).alias("kept"),
                lit(audit.recall).cast("double").alias("audit_recall"),
                lit(audit.links).cast("bigint").alias("audit_links"),
            )
        )
