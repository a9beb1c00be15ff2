"""Text I/O partitioned by ``file_name``, optimized for many small partitions.

The layout matches Spark's partitioned text output, but Spark's defaults suit a few large files. On
a mounted file system, Hadoop spawns several ``chmod`` processes for every file it writes, and a
single thread then moves each folder into place. Partition discovery is quadratic in the number of
partitions. A scan counts every file as 4 MB, so each task reads only a few files.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, nullif

from thumbscope.runtime import (
    observe_row_count,
    distribute_package,
    get_shuffle_partitions,
)
from thumbscope.sources.files import Folder

# Opening a file takes about as long as parsing this much JSON.
OPEN_COST_BYTES = 32 << 10

# Part files are named part-<partition id>-<job id>.c<file number within the task>.txt.
PART_NUMBER_EXPR = """
    bigint(split_part(name, '-', 2)) * 1000000 + bigint(substr(split_part(name, '.', 2), 2))
"""

_RESERVED_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parts(texts: DataFrame, folder: Folder) -> int:
    """Write (``file_name``, text) rows as lines in an existing folder, and return the row count.

    Each partition must be sorted by ``file_name`` and contain the same rows if recomputed. The
    write is not atomic, so readers must not access the folder until this function returns.
    """
    spark = texts.sparkSession
    path = folder.mounted_path
    if path is None:
        rows, get_row_count = observe_row_count(texts)
        rows.write.mode("append").partitionBy("file_name").text(folder.path)
        return get_row_count()
    distribute_package(spark)
    limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    write_partition = partial(
        _write_partition, path=path, job=uuid.uuid4().hex, limit=limit
    )
    line = concat(coalesce(texts.columns[1], lit("")), lit("\n")).cast("binary")
    rows = texts.select(nullif("file_name", lit("")), line).toDF("file_name", "line")
    line_counts = rows.mapInArrow(write_partition, "n_lines bigint")
    return sum(n_lines for (n_lines,) in line_counts.collect())


def _partition_folder_name(file_name: str | None) -> str:
    return "file_name=" + _RESERVED_PATH_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", file_name or _HIVE_DEFAULT_PARTITION
    )


def _write_partition(
    batches: Iterable[pa.RecordBatch], path: str, job: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write each part file via a hidden temp file, so that a task retry replaces it atomically."""
    task_context, n_lines = TaskContext.get(), 0
    rows = chain.from_iterable(
        zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        for batch in batches
    )
    for file_name, file_rows in groupby(rows, itemgetter(0)):
        folder = f"{path}/{_partition_folder_name(file_name)}"
        lines = map(itemgetter(1), file_rows)
        with suppress(FileExistsError):
            os.mkdir(folder)
        temp_path = f"{folder}/.attempt-{task_context.taskAttemptId()}"
        for file_number, first_line in enumerate(lines):
            with open(temp_path, "wb") as part_file:
                for line in islice(
                    chain([first_line], lines), limit if limit > 0 else None
                ):
                    part_file.write(line)
                    n_lines += 1
            os.replace(
                temp_path,
                f"{folder}/part-{task_context.partitionId():05d}-{job}.c{file_number:03d}.txt",
            )
    yield pa.record_batch({"n_lines": [n_lines]})


def read_texts(
    spark: SparkSession, paths: list[str], whole_files: bool, **options: str
) -> DataFrame:
    """Read text into ``value``, one row per line, or one per file if ``whole_files`` is set.

    Each row includes its file's ``path`` and ``name``, and the ``offset`` of its input split.
    """
    reader = _session_for_small_files(spark).read.options(**options)
    # Unlike the text reader, the binaryFile reader opens a file only if its content is selected.
    files = reader.load(paths, "binaryFile" if whole_files else "text").selectExpr(
        "string(content) as value" if whole_files else "value",
        "_metadata.file_path as path",
        "_metadata.file_name as name",
        "_metadata.file_block_start as offset",
    )
    # A union uses its first DataFrame's session, which binds the result to the caller's session.
    return spark.sql("select '' as value limit 0").unionByName(
        files, allowMissingColumns=True
    )


def partition_value_expr(levels_up: int) -> str:
    """Return SQL that extracts the value of a ``<column>=<value>`` folder in a file's ``path``."""
    folder_expr = (
        f"substring_index(substring_index(path, '/', {-1 - levels_up}), '/', 1)"
    )
    escaped = f"substring_index({folder_expr}, '=', -1)"
    # The value is escaped twice: once for the folder name and again for the path's URI.
    decode = "try_url_decode(replace({}, '+', '%2B'))".format
    return f"if(contains(path, '%'), {decode(decode(escaped))}, {escaped})"


def _session_for_small_files(spark: SparkSession) -> SparkSession:
    """Return a copy of the session configured to list and scan many small files in few tasks.

    A scan's input splits depend on the config of the session that defined it, regardless of when
    or in which session it runs. The caller's own config and scans are therefore unaffected.
    """
    session = spark.newSession()
    target_conf = spark.conf.getAll | {
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_shuffle_partitions(spark)
        ),
    }
    for key, value in target_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
