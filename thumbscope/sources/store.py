"""Atomic multi-table writes using run folders and a commit marker.

Spark's overwrite mode deletes before it writes and covers only one table. Instead, each job run
writes its tables to a new folder, ``run=<number>-<id>``, and commits by writing ``_SUCCESS`` last.
Readers ignore folders without the marker. A table consists of ``<name>`` in the latest run that
has it, followed by the ``<name>.added`` folders of later runs. A store supports one writer at a
time. Runs that readers no longer need can be deleted manually.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part

from thumbscope.runtime import run_concurrently
from thumbscope.sources.files import Folder

SUCCESS_MARKER = "_SUCCESS"
ADDED_SUFFIX = ".added"

Tables = Mapping[str, DataFrame]


def _run_name(run_number: int) -> str:
    return f"run={run_number:010d}"


class Run:
    """The output folder of an in-progress run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> Tables:
        """Write the tables concurrently as Parquet, and return DataFrames over the output."""
        targets = {name: (name, df) for name, df in (replace or {}).items()}
        targets |= {
            name: (name + ADDED_SUFFIX, df) for name, df in (append or {}).items()
        }

        def write_table(subfolder: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{self.path}/{subfolder}")
            return self.spark.read.schema(df.schema).parquet(f"{self.path}/{subfolder}")

        writes = (partial(write_table, *target) for target in targets.values())
        return dict(zip(targets, run_concurrently(self.spark, *writes)))

    def folders(self, name: str) -> list[str]:
        """Return the folders that this run has written for a table."""
        matches = Folder(self.spark, self.path).glob(f"{{{name},{name}{ADDED_SUFFIX}}}")
        return [f"{self.path}/{subfolder}" for (subfolder,) in matches]


class TableStore:
    """A snapshot of committed runs under ``root`` as of the first read, plus its own later runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    @cached_property
    def runs(self) -> list[str]:
        """The names of the committed runs, oldest first, which is also their sort order."""
        return [run for run, _ in self._folder.glob(f"run=*/{SUCCESS_MARKER}")]

    def has_run(self, run_number: int) -> bool:
        """Return whether a run with the given number has been committed."""
        return bool(self._folder.glob(f"{_run_name(run_number)}-*/{SUCCESS_MARKER}"))

    @contextmanager
    def new_run(self, run_number: int | None = None) -> Iterator[Run]:
        """Yield a new run, committing it if the block succeeds and deleting it otherwise."""
        if run_number is None:
            run_number = (
                int(self.runs[-1].partition("=")[2].partition("-")[0]) + 1
                if self.runs
                else 1
            )
        with self._folder.new_child(_run_name(run_number), keep=True) as folder:
            yield Run(self.spark, folder.path)
        folder.touch(SUCCESS_MARKER)
        vars(self).pop("runs", None)

    def write(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> Tables:
        """Replace some tables and append to others in one run, and return the written data."""
        with self.new_run() as run:
            return run.write(replace, append)

    def folders(self, name: str) -> list[str]:
        """Return the folders that make up a table, oldest first."""
        committed_runs, folders = set(self.runs), []
        for run, subfolder in self._folder.glob(
            f"run=*/{{{name},{name}{ADDED_SUFFIX}}}"
        ):
            if run in committed_runs:
                if subfolder == name:
                    folders.clear()
                folders.append(f"{self.root}/{run}/{subfolder}")
        return folders

    def read(self, name: str, *, with_run: bool = False) -> DataFrame:
        """Read a table, optionally adding the name of the ``run`` that wrote each row."""
        folders = self.folders(name)
        if not folders:
            raise FileNotFoundError(
                f"no complete run in {self.root} has a table {name!r}"
            )
        df = self.spark.read.parquet(*folders)
        run_name = split_part("_metadata.file_path", lit("/"), lit(-3))
        return df.withColumn("run", run_name) if with_run else df
