"""Merkle tree manifest: a root hash for a whole dataset and an inclusion proof for each row.

A row's *leaf* is the SHA-256 of its fields. Within a group, such as a language, leaves are ordered
by ``doc_id``. Each *run* of up to eight sibling nodes is hashed into a parent node until only the
group's subtree root (*subroot*) remains. The subroots, ordered by group, are combined into the
root in the same way. All digests are lowercase hex strings and are hashed in that form.

Rows are never sorted. A rank query on the group's id bitmap gives each leaf an address whose octal
digits are the positions of the leaf and its ancestors within their runs. Each level is then a
single aggregation of nodes into eight-slot arrays, so even a skewed group containing every row is
distributed across all tasks. Proofs propagate top-down, from each run to at most eight children.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    get,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from thumbscope.llm.bitmap_rank import build_rank_index, with_rank
from thumbscope.operators.joins import lookup
from thumbscope.operators.ordering import number_rows
from thumbscope.operators.summaries import union_all
from thumbscope.runtime import materialize
from thumbscope.sources.store import TableStore

FAN_OUT = 8
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_SCHEMA = (
    "root string, fields array<string>, group string, depth int, height int"
)
_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"


def _hash(digests: Column | str) -> Column:
    return sha2(array_join(digests, ""), 256)


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""

    def encode_field(text: Column) -> Column:
        byte_length = octet_length(text).cast("string")
        return coalesce(concat(byte_length, lit(":"), text), lit("-"))

    return sha2(
        concat(*(encode_field(col(name).cast("string")) for name in fields)), 256
    )


def root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and its proof. No manifest is required."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return _hash(concat(step["left"], array(node), step["right"]))

    return aggregate(proof, leaf, hash_with_siblings)


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof, from leaf to root and from left to right."""
    return _hash(
        flatten(transform(proof, lambda step: concat(step["left"], step["right"])))
    )


def _build_leaves(docs: DataFrame, fields: Sequence[str], group_col: str) -> DataFrame:
    """Return each row's ``id`` and ``digest``, and a ``group`` key that sorts nulls first."""
    group_key = coalesce(concat(lit("="), col(group_col).cast("string")), lit(""))
    doc_id = col("doc_id").cast("bigint")
    return docs.select(group_key, doc_id, leaf_digest(fields)).toDF(
        "group", "id", "digest"
    )


def _tree_height(n_nodes: int) -> int:
    levels = 0
    while FAN_OUT**levels < n_nodes:
        levels += 1
    return levels


def _runs(nodes: DataFrame, level: int, depth: int) -> DataFrame:
    """Group the nodes of one level into runs of siblings by ``address``.

    Every group's subtree has ``depth`` levels. Once a smaller group is reduced to a single node,
    its run is flagged ``is_lone`` and the node is promoted to the next level without hashing.
    """
    slot = col("address") % FAN_OUT
    slots = array(*(F.min(when(slot == i, col("digest"))) for i in range(FAN_OUT)))
    runs = nodes.groupBy(expr(f"address div {FAN_OUT} as run")).agg(
        slots.alias("slots")
    )
    starts_group = (
        col("run") % FAN_OUT ** (depth - level - 1) == 0 if level < depth else False
    )
    is_singleton = col("slots")[1].isNull() & starts_group
    return runs.select(
        "run", array_compact("slots").alias("slots"), is_singleton.alias("is_lone")
    )


def _parent_digest() -> Column:
    return when(col("is_lone"), col("slots")[0]).otherwise(_hash("slots"))


def _attach_parent_proofs(
    nodes: DataFrame, address_col: str, parents: DataFrame
) -> DataFrame:
    """Join nodes to their parent runs to add the ``stored`` digest, ``subroot`` and ``proof``."""
    slots = col("parent.slots")
    slot = (col(address_col) % FAN_OUT).cast("int")
    step = struct(
        F.slice(slots, 1, slot).alias("left"),
        F.slice(slots, slot + 2, FAN_OUT).alias("right"),
    )
    parent_proof = col("parent.proof")
    proof = when(col("parent.is_lone"), parent_proof).otherwise(
        array_prepend(parent_proof, step)
    )
    parent_structs = parents.select(
        col("run").alias("parent_run"), struct("*").alias("parent")
    )
    joined = nodes.join(
        parent_structs, expr(f"{address_col} div {FAN_OUT} = parent_run"), "left"
    )
    return joined.select(
        *nodes.columns,
        get(slots, slot).alias("stored"),
        "parent.subroot",
        proof.alias("proof"),
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root``, the rank ``index`` of its ids and the ``runs`` of all levels.

    The subroots are ``depth`` levels above the leaves, and the root is ``height`` levels above.
    """

    root: str | None
    fields: Sequence[str]
    group: str
    depth: int
    height: int
    index: DataFrame
    runs: DataFrame

    def save(self, store: TableStore) -> None:
        """Write the manifest atomically. It contains digests and ids, but no document text."""
        values = self.root, list(self.fields), self.group, self.depth, self.height
        header = store.spark.createDataFrame([values], _HEADER_SCHEMA).coalesce(1)
        store.write({"header": header, "index": self.index, "runs": self.runs})

    @classmethod
    def load(cls, store: TableStore) -> Manifest:
        """Load the most recently saved manifest."""
        return cls(
            *store.read("header").first(), store.read("index"), store.read("runs")
        )

    def _proved_runs(self) -> DataFrame:
        """Return the leaf-level runs, each with its ``subroot`` and inclusion ``proof``."""
        runs_with_proofs = None
        for level in reversed(range(self.height)):
            runs = self.runs.filter(col("level") == level).drop("level")
            if runs_with_proofs is None:
                root_columns = {
                    "subroot": lit(None).cast("string"),
                    "proof": array().cast(_PROOF_SCHEMA),
                }
                runs_with_proofs = runs.withColumns(root_columns)
            else:
                runs_with_proofs = _attach_parent_proofs(
                    runs, "run", runs_with_proofs
                ).drop("stored")
            if level == self.depth - 1:
                runs_with_proofs = runs_with_proofs.withColumn(
                    "subroot", _parent_digest()
                )
        return runs_with_proofs

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest and return one result per input row.

        ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest, looked up by group
        and ``doc_id``. The proof lists the ``left`` and ``right`` siblings from leaf to root, and
        ``proof_sha256`` is their hash. ``folded_root`` is the root recomputed from the row's
        current contents and the proof; the row is ``verified`` if it matches ``root``.

        A row whose id is null or not found in its group has no proof and fails verification.
        Duplicate rows are each checked, other columns are ignored, and empty input returns no rows.
        """
        ranked_leaves = with_rank(
            _build_leaves(docs, self.fields, self.group), self.index
        ).drop("group")
        root = lit(self.root).cast("string")
        results = _attach_parent_proofs(
            ranked_leaves, "rank", self._proved_runs()
        ).select(
            col("id").alias("doc_id"),
            col("stored").alias("leaf"),
            "subroot",
            root.alias("root"),
            proof_digest("proof").alias("proof_sha256"),
            root_from_proof(col("digest"), "proof").alias("folded_root"),
            "proof",
        )
        is_verified = coalesce(col("folded_root") == root, lit(False))
        return results.select(
            *results.columns[:-1], is_verified.alias("verified"), "proof"
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, group_col: str = "lang"
) -> Manifest:
    """Build a manifest over a stored table's ``fields``, with one subtree per ``group_col`` value.

    Groups are ordered by their UTF-8 bytes, nulls first. Fields are hashed in full, and the
    encoding preserves field boundaries and distinguishes nulls from empty strings. Other columns
    are ignored, and an empty table has no root.

    Leaves are keyed by group and id, so duplicate rows count once. If different rows share a key,
    the smallest leaf digest is used. The other rows fail an audit, as do rows with a null id.
    """
    leaves = _build_leaves(docs, fields, group_col)
    ranks = materialize(build_rank_index(leaves))
    groups = number_rows(
        ranks.groupBy("group").agg(F.sum("size").alias("ids")), ["group"], "place"
    )
    n_groups, max_group_size = groups.agg(count("*"), F.max("ids")).first()
    depth = max(_tree_height(max_group_size or 0), 1)
    height = depth + _tree_height(n_groups)

    # Align each group to the start of a full subtree, so ranks become addresses in a single tree.
    first_address = (col("place") - 1) * FAN_OUT**depth + col("before")
    aligned_ranks = lookup(ranks, groups, "group").withColumn("before", first_address)
    index = materialize(aligned_ranks.select(*ranks.columns))
    leaf_nodes = with_rank(leaves, index).withColumnRenamed("rank", "address")
    levels = [materialize(_runs(leaf_nodes.filter(col("id").isNotNull()), 0, depth))]
    for level in range(1, height):
        nodes = levels[-1].select(
            col("run").alias("address"), _parent_digest().alias("digest")
        )
        levels.append(_runs(nodes, level, depth))

    leaf_level, *upper_levels = (
        runs.withColumn("level", lit(level)) for level, runs in enumerate(levels)
    )
    runs = (
        leaf_level.unionByName(materialize(union_all(upper_levels)))
        if upper_levels
        else leaf_level
    )
    root_df = runs.filter(col("level") == height - 1).agg(F.max(_parent_digest()))
    return Manifest(root_df.first()[0], fields, group_col, depth, height, index, runs)
