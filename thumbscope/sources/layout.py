"""Two storage layouts that let downstream jobs avoid full table scans and shuffles.

*Clustered* rows are range-partitioned and sorted, so a filter on the leading column can use
Parquet's min/max statistics to skip row groups and pages.

A table can have only one sort order, so its unique key is also stored in a separate *key index*
next to each of the table's folders. All of a table's indexes use the same hash buckets. Spark can
then join and aggregate them bucket by bucket, shuffling only the other side of a join.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from thumbscope.runtime import observe_row_count
from thumbscope.sources.files import Folder

ROW_GROUP_BYTES = 16 << 20
KEYS_PER_BUCKET = 4_000_000
# The upper bound is Spark's limit on the number of buckets.
MIN_BUCKETS, MAX_BUCKETS = 4, 100_000

_INDEX_FOLDER = ".keys"
_BUCKETS_PREFIX = "buckets-"


class KeyIndex(NamedTuple):
    """A table's ``keys``, including duplicates, hash-partitioned into ``buckets`` buckets."""

    keys: DataFrame
    buckets: int


def write_clustered(rows: DataFrame, folder: str, sort_cols: Sequence[str]) -> int:
    """Write ``rows`` range-partitioned and sorted by ``sort_cols``, and return the row count.

    End ``sort_cols`` with a high-cardinality column, so that a skewed leading value is spread over
    many files. The input is read twice, first to sample the range boundaries.
    """
    partitioned, get_row_count = observe_row_count(
        rows.repartitionByRange(*sort_cols) if sort_cols else rows
    )
    sorted_rows = (
        partitioned.sortWithinPartitions(*sort_cols) if sort_cols else partitioned
    )
    sorted_rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return get_row_count()


def choose_bucket_count(n_keys: int) -> int:
    """Choose a bucket count for a new table, leaving room for substantial growth."""
    return min(max(math.ceil(n_keys / KEYS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, since bucketing requires the catalog.

    The table is dropped on exit, but its files are kept.
    """
    table_name = f"thumbscope_keys_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"drop table if exists {table_name}")


def write_key_index(keys: DataFrame, folder: str, buckets: int) -> None:
    """Write the single-column DataFrame ``keys`` as the index of the table in ``folder``."""
    (key,), spark = keys.columns, keys.sparkSession
    index_folder = Folder(spark, f"{folder}{_INDEX_FOLDER}/{_BUCKETS_PREFIX}{buckets}")
    with _temporary_table_name(spark) as table_name:
        writer = keys.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(table_name, format="parquet", path=index_folder.address)


def read_key_index(spark: SparkSession, folders: Sequence[str], key: str) -> KeyIndex:
    """Read the index on the string column ``key`` of the table stored in ``folders``.

    If a folder has no index or a different bucket count, its keys are repartitioned to match.
    """

    def get_bucket_count(folder: str) -> int | None:
        matches = Folder(spark, folder + _INDEX_FOLDER).glob(f"{_BUCKETS_PREFIX}*")
        return int(matches[0][0].removeprefix(_BUCKETS_PREFIX)) if matches else None

    def read_keys(folder: str) -> DataFrame:
        if bucket_counts[folder] != buckets:
            return (
                spark.read.schema(f"{key} string")
                .parquet(folder)
                .repartition(buckets, key)
            )
        index_path = Folder(
            spark, f"{folder}{_INDEX_FOLDER}/{_BUCKETS_PREFIX}{buckets}"
        ).address
        with _temporary_table_name(spark) as table_name:
            bucket_spec = (
                f"clustered by ({key}) sorted by ({key}) into {buckets} buckets"
            )
            ddl = (
                f"create table {table_name} ({key} string) using parquet {bucket_spec}"
            )
            spark.sql(ddl + " location {address}", address=index_path)
            return spark.table(table_name)

    bucket_counts = {folder: get_bucket_count(folder) for folder in folders}
    buckets = next(filter(None, bucket_counts.values()), None)
    buckets = buckets or choose_bucket_count(spark.read.parquet(*folders).count())
    return KeyIndex(reduce(DataFrame.union, map(read_keys, folders)), buckets)
