"""Helpers for running NumPy kernels on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thumbscope.runtime import distribute_package, get_shuffle_partitions

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 1 << 20

Columns = Iterable[np.ndarray | pa.Array]


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and distribute the package to the workers.

    A kernel uses tens of times its batch size in memory, so batches are capped at 1 MiB (minimum
    one row) unless the session already sets a limit. Results do not depend on the batch size.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)
    distribute_package(spark)


def arrow_schema(ddl: str | StructType) -> pa.Schema:
    """Convert a Spark schema to Arrow. Driver-only, since it requires an active session."""
    return to_arrow_schema(StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl)


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a kernel's output columns and cast it to ``schema``."""
    return pa.RecordBatch.from_arrays(list(columns), schema.names).cast(schema)


def add_columns(
    df: DataFrame, kernel: Callable[..., Columns], ddl: str, *inputs: Column | str
) -> DataFrame:
    """Add or replace the columns in ``ddl`` by applying ``kernel`` to ``inputs`` as a scalar UDF."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return record_batch(kernel(*columns), schema).to_struct_array()

    result = arrow_udf(apply_kernel, StructType.fromDDL(ddl))(*inputs)
    return df.withColumns({name: result[name] for name in schema.names})


def map_batches(
    df: DataFrame, kernel: Callable[..., Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to the columns of each batch and emit the batches it yields."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in kernel(*batch.columns):
                yield record_batch(columns, schema)

    return df.mapInArrow(apply_kernel, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    ddl: str | StructType,
    tasks: int | None = None,
) -> DataFrame:
    """Group by ``keys`` and apply ``kernel`` to each group. The caller must bound group sizes."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_kernel(group: pa.Table) -> pa.Table:
        return pa.table(record_batch(kernel(group), schema))

    return _repartition_and_group(df, keys, tasks).applyInArrow(apply_kernel, ddl)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``kernel`` for each key present in both DataFrames."""
    prepare_workers(left.sparkSession)
    schema = arrow_schema(ddl)

    def apply_kernel(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not left_group.num_rows or not right_group.num_rows:
            return schema.empty_table()
        return pa.table(record_batch(kernel(left_group, right_group), schema))

    return (
        _repartition_and_group(left, keys)
        .cogroup(_repartition_and_group(right, keys))
        .applyInArrow(apply_kernel, ddl)
    )


def _repartition_and_group(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> GroupedData:
    """Group with an explicit partition count, since groups are compute-heavy for their size."""
    return df.repartition(
        tasks or get_shuffle_partitions(df.sparkSession), *keys
    ).groupBy(*keys)


def count_buckets(
    df: DataFrame, bucket_fn: Callable[..., Iterable[np.ndarray]], n_buckets: int
) -> np.ndarray:
    """Count how often ``bucket_fn`` yields each bucket id in ``[0, n_buckets)`` across ``df``.

    Each task computes partial counts and Spark sums them, so ``n_buckets`` bounds both the rows
    shuffled per task and the rows collected to the driver.
    """
    prepare_workers(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for bucket_ids in bucket_fn(*batch.columns):
                np.add.at(counts, bucket_ids, 1)
        non_empty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": non_empty_buckets.astype(np.int32), "n": counts[non_empty_buckets]}
        )

    partial_counts = df.mapInArrow(count_partition, "slot int, n bigint")
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    return counts
