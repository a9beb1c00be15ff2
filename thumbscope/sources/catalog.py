"""Read and write the catalog, a manually maintained JSON document of the ``games`` to collect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
)

from thumbscope.operators.ordering import number_rows
from thumbscope.schemas import CATALOG_ENTRY, to_ddl


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog file or folder of shards, adding a zero-based ``entry_no`` in list order.

    Fails fast on malformed JSON, because a catalog that silently lost entries would look complete.
    """
    schema = f"games array<struct<{to_ddl(CATALOG_ENTRY)}>>"
    reader = spark.read.schema(schema).options(
        multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    entries = reader.json(str(path)).select(
        col("_metadata.file_path").alias("volume"),
        posexplode("games").alias("place", "entry"),
    )
    numbered = number_rows(entries, ["volume", "place"], "number")
    return numbered.select((col("number") - 1).alias("entry_no"), "entry.*")


def write_catalog(
    catalog: DataFrame, folder: str, entries_per_shard: int | None = None
) -> None:
    """Write the catalog as one indented JSON document in ``entry_no`` order, omitting null fields.

    A JSON document is not splittable across tasks. If the catalog is too large for a single task,
    set ``entries_per_shard`` to write multiple documents, one per ``volume`` partition.
    """
    shard_index_sql = (
        f"(number - 1) div {entries_per_shard}" if entries_per_shard else "0"
    )
    shard_id = expr(f"format_string('%08d', {shard_index_sql})")
    numbered_entry = struct("number", struct(*CATALOG_ENTRY).alias("entry"))
    shards = (
        number_rows(catalog, ["entry_no"], "number")
        .groupBy(shard_id.alias("volume"))
        .agg(sort_array(collect_list(numbered_entry))["entry"].alias("games"))
    )
    document = struct(
        struct(size("games").alias("n_entries")).alias("metadata"), "games"
    )
    json_text = to_json(document, {"pretty": "true", "ignoreNullFields": "true"})
    shards.select("volume", json_text).write.partitionBy("volume").text(str(folder))
