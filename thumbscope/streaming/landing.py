"""Streaming reads of landing folders, and backfilling a stored table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from thumbscope.schemas import TABLES, to_ddl
from thumbscope.sources.files import Folder
from thumbscope.sources.store import TableStore
from thumbscope.streaming.sinks import StreamJob

BACKFILL_BATCHES = 3


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir`` using the declared schema of ``table``."""
    Folder(spark, landing_dir).create()
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(str(landing_dir))


def run_available_now(job: StreamJob, root: str) -> None:
    """Resume the job from its checkpoint, process all available data, and stop."""
    job.start(root).awaitTermination()


def split_by_id_range(
    df: DataFrame, num_splits: int, by: Column | None = None
) -> Iterator[DataFrame]:
    """Split ``df`` into contiguous ranges of the integer column ``by`` (default: the first column)."""
    row_id = col(df.columns[0]) if by is None else by
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(row_id), F.max(row_id)).first()
    )
    boundaries = [
        min_id + (max_id - min_id + 1) * k // num_splits for k in range(num_splits + 1)
    ]
    return (
        df.filter(row_id.between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    )


def backfill(
    df: DataFrame,
    table: str,
    job_factory: Callable[[DataFrame], StreamJob],
    work_dir: str,
    batches: int = BACKFILL_BATCHES,
) -> TableStore:
    """Replay the stored rows of a landing table through a streaming job and return its output store.

    ``df`` is split into ``batches`` ID ranges, which are written to the landing folder one at a
    time. The query stops after each range and restarts from its checkpoint.
    """
    landing_dir = f"{work_dir}/landing"
    root = f"{work_dir}/store"
    job = job_factory(read_landing_stream(df.sparkSession, landing_dir, table))
    for batch_df in split_by_id_range(df.select(*TABLES[table]), batches):
        batch_df.write.mode("append").parquet(landing_dir)
        run_available_now(job, root)
    return TableStore(df.sparkSession, root)
