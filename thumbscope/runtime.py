"""Spark session setup, shared scratch storage and checkpointing utilities used by all jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache, partial
from pathlib import Path
from typing import Any

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from thumbscope.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stage = Callable[[DataFrame], DataFrame]

_PACKAGE = Path(__file__).resolve().parent
_setup_lock = threading.Lock()
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def session_builder(app_name: str = "thumbscope") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the cluster supplies master and sizing."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            # Page bodies are about 70 kB each, so the default batch of 4,096 rows is too large.
            "spark.sql.parquet.columnarReaderBatchSize": "1024",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            elif value != values[key]:
                spark.conf.set(key, value)


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to the Python workers, so that they do not need it installed.

    The package is zipped once per application into the ``SparkFiles`` directory, and Spark
    distributes it to every executor, including replacements for lost ones. A package loaded via
    ``--py-files`` is not a directory and is already distributed, so it is skipped.
    """
    context = spark.sparkContext
    with _setup_lock:
        if context in _contexts_with_package or not _PACKAGE.is_dir():
            return
        name = f"{_PACKAGE.name}-{uuid.uuid4().hex}"
        path = Path(SparkFiles.getRootDirectory(), name, f"{name}.zip")
        path.parent.mkdir(parents=True)
        with zipfile.ZipFile(
            path, "x", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        context.addPyFile(str(path))
        _contexts_with_package.add(context)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="thumbscope-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which all executors can access and which survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local mode, where
    everything runs on one machine, falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.startswith("local"):
        return _get_local_temp_folder()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path in the shared folder for one run of ``job``."""
    return f"{get_shared_folder(spark)}/thumbscope/{job}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint, which survives executor loss."""
    spark = frame.sparkSession
    with _setup_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def scratch_folder(spark: SparkSession, job: str) -> AbstractContextManager[Folder]:
    """Return a context manager that creates a folder in shared storage and deletes it on exit."""
    return Folder(spark, f"{get_shared_folder(spark)}/thumbscope").new_child(
        job, keep=False
    )


@contextmanager
def staging(spark: SparkSession, job: str) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a temporary Parquet table and reads it back.

    The tables survive executor loss, so each table's shuffle files are released as soon as it is
    written. The tables are deleted when the context exits: write or materialize any result that
    is needed afterwards.
    """
    with scratch_folder(spark, job) as folder:

        def stage(frame: DataFrame) -> DataFrame:
            table_path = f"{folder.path}/{uuid.uuid4().hex}"
            with settings(spark, _SHUFFLE_CLEANUP_CONF):
                frame.write.parquet(table_path)
            return spark.read.schema(frame.schema).parquet(table_path)

        yield stage


def observe_row_count(frame: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed ``frame`` and a function that gets its row count after an action runs.

    Rows are counted during the action, which avoids a second pass. Call this after the last
    shuffle, so that retried tasks are counted only once.
    """
    observation = Observation()
    return (
        frame.observe(observation, count("*").alias("rows")),
        lambda: observation.get["rows"],
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
