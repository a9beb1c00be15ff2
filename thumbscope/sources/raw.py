"""The raw store: reviews and metadata as the API sent them, and the manifest of fetch progress.

Logically the store holds one append-only JSON Lines file per game, ``<app_id>_reviews.jsonl``,
and one document per game, ``<app_id>_metadata.json``. A cluster cannot append to a file, so each
logical file consists of plain text part files, which are read in this order:

* ``reviews/<file name>`` and ``metadata/<file name>``: files added manually or by a legacy
  collector, along with its ``fetch_manifest.json``.
* ``review_files/run=<n>/file_name=<file name>/part-*`` for each run that appended to the file, and
  likewise under ``metadata_files``. A small file has one part per run; a very large one has many.

The layout is the same for any number of games. Part files are immutable, so a truncated last line
cannot corrupt the next append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    lit,
    posexplode_outer,
    spark_partition_id,
    substring_index,
)

from thumbscope.operators.ordering import running_totals
from thumbscope.operators.selection import last_per_key
from thumbscope.operators.summaries import union_all
from thumbscope.runtime import Stage, materialize, get_shuffle_partitions
from thumbscope.schemas import MANIFEST, to_ddl
from thumbscope.sources.files import Folder
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import empty_table
from thumbscope.sources.text_parts import (
    PART_NUMBER_EXPR,
    partition_value_expr,
    read_texts,
    write_parts,
)

# File names used in a raw folder.
REVIEW_SUFFIX = "_reviews.jsonl"
METADATA_SUFFIX = "_metadata.json"
PLAIN_MANIFEST = "fetch_manifest.json"
# Compact the manifest after this many incremental updates to keep reads cheap.
UPDATES_PER_SAVE = 64

_REVIEW_FILE_PATTERN = r"^[0-9]+_reviews\.jsonl\z"


def is_review_file() -> Column:
    """Return whether ``file_name`` is a game's review file, excluding backups and leftovers."""
    return col("file_name").rlike(_REVIEW_FILE_PATTERN)


def is_metadata_file() -> Column:
    """Return whether ``file_name`` is a metadata document."""
    return col("file_name").endswith(METADATA_SUFFIX)


def app_id_from_file_name() -> Column:
    """Parse the app ID from a review file's name, the only place where it is recorded."""
    return substring_index("file_name", "_", 1).try_cast("bigint")


def _game_file_name(suffix: str) -> Column:
    return concat(col("app_id").cast("string"), lit(suffix)).alias("file_name")


def metadata_file_name() -> Column:
    """Build the metadata document's ``file_name`` from the row's ``app_id``."""
    return _game_file_name(METADATA_SUFFIX)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``line_id`` with ``line_no``, numbering each file's input rows from 1.

    Lines are numbered per input split, so a very large file does not have to go through a single
    task. The input is read twice, so pass a materialized DataFrame.
    """
    chunked = lines.selectExpr("*", "line_id.chunk as _chunk", "1L as _n")
    running_counts = running_totals(
        chunked, ["file_name"], "_chunk", "line_id.row", ["_n"]
    )
    other_cols = [name for name in lines.columns if name != "line_id"]
    return running_counts.select(*other_cols, (col("_n_before") + 1).alias("line_no"))


def _with_line_ids(
    texts: DataFrame, file_name: str, run: str, part: str, offset: str
) -> DataFrame:
    chunk_expr = (
        f"struct({run} as run, bigint({part}) as part, bigint({offset}) as offset)"
    )
    line_id_expr = f"struct({chunk_expr} as chunk, monotonically_increasing_id() as row) as line_id"
    return texts.selectExpr(f"{file_name} as file_name", line_id_expr, "value")


class RawStore:
    """The raw store under ``root``, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)

    def _runs(self, name: str) -> TableStore:
        return TableStore(self.spark, f"{self._root.path}/{name}")

    def review_lines(self) -> DataFrame:
        """Read the review files as ``file_name``, ``line`` and the sort key ``line_id``."""
        lines = self._texts("reviews", "review_files", REVIEW_SUFFIX, whole=False)
        return lines.filter(is_review_file()).withColumnRenamed("value", "line")

    def review_files(self) -> DataFrame:
        """List the ``file_name`` of every non-empty review file, without opening any."""
        parts = self._texts("reviews", "review_files", REVIEW_SUFFIX, whole=True)
        return parts.filter(is_review_file()).select("file_name").distinct()

    def metadata_docs(self) -> DataFrame:
        """Read the latest ``body`` of each metadata document, keyed by ``file_name``."""
        versions = self._texts(
            "metadata", "metadata_files", METADATA_SUFFIX, whole=True
        )
        latest = last_per_key(
            versions.filter(is_metadata_file()), ["file_name"], ["line_id"]
        )
        return latest.selectExpr("file_name", "value as body")

    def manifest(self) -> DataFrame:
        """Read the fetch manifest, one row per game; empty before the first fetch."""
        store = self._runs("manifests")
        folders = store.folders("manifest")
        if len(folders) > 1:
            versions = store.read("manifest", with_run=True)
            return last_per_key(versions, ["app_id"], ["run"]).drop("run")
        if folders:
            return self.spark.read.schema(to_ddl(MANIFEST)).parquet(*folders)
        if not self._root.exists(PLAIN_MANIFEST):
            return empty_table(self.spark, "fetch_manifest")
        record_schema = to_ddl(
            {name: sql_type for name, sql_type in MANIFEST.items() if name != "app_id"}
        )
        records = from_json(
            "value", f"map<string, struct<{record_schema}>>", {"mode": "FAILFAST"}
        )
        document = self.spark.read.text(
            f"{self._root.path}/{PLAIN_MANIFEST}", wholetext=True
        )
        return document.select(explode(records)).selectExpr(
            "bigint(key) as app_id", "value.*"
        )

    def save_manifest(self, manifest: DataFrame) -> DataFrame:
        """Atomically replace the manifest and return it as saved."""
        return self._runs("manifests").write({"manifest": manifest.select(*MANIFEST)})[
            "manifest"
        ]

    def update_manifest(self, records: DataFrame) -> None:
        """Atomically upsert the given games' records without rewriting the others."""
        store = self._runs("manifests")
        if not 0 < len(store.folders("manifest")) <= UPDATES_PER_SAVE:
            store.write({"manifest": self.manifest()})
        store.write(append={"manifest": records.select(*MANIFEST)})

    def append_lines(self, lines: DataFrame) -> int:
        """Append each ``line`` to its ``file_name`` in ``line_id`` order; return the line count."""
        sort_cols = ["file_name", "line_id"]
        return self._append(
            lines.repartitionByRange(get_shuffle_partitions(self.spark), *sort_cols),
            sort_cols,
        )

    def append_batches(
        self, batches: DataFrame, sort_col: str, load_text: Stage, build_lines: Stage
    ) -> int:
        """Append each game's ``batches`` to its file in ``sort_col`` order; return the line count.

        Output partitions are assigned on the narrow ``batches`` table before ``load_text`` adds the
        text, so the text is read only once. ``build_lines`` converts it to a ``lines`` array per
        batch. It runs in the write tasks, so it is not limited by the parallelism of the read.
        """
        n_partitions = get_shuffle_partitions(self.spark)
        partitioned = batches.repartitionByRange(n_partitions, "app_id", sort_col)
        with_part_ids = materialize(
            partitioned.withColumn("part", spark_partition_id())
        )
        with_lines = build_lines(
            load_text(with_part_ids).repartitionById(n_partitions, "part")
        )
        # A non-outer explode would add an empty-array filter that computes every line twice more.
        lines = with_lines.select(
            _game_file_name(REVIEW_SUFFIX),
            sort_col,
            posexplode_outer("lines").alias("place", "line"),
        )
        return self._append(
            lines.filter("place is not null"), ["file_name", sort_col, "place"]
        )

    def _append(self, partitioned: DataFrame, sort_cols: list[str]) -> int:
        lines = partitioned.sortWithinPartitions(*sort_cols)
        return self._add("review_files", lines.select("file_name", "line"))

    def write_docs(self, docs: DataFrame) -> None:
        """Write each ``body`` as the document ``file_name``, superseding any earlier version."""
        partitioned = docs.repartition(get_shuffle_partitions(self.spark), "file_name")
        sorted_docs = partitioned.sortWithinPartitions("file_name")
        self._add("metadata_files", sorted_docs.select("file_name", "body"))

    def _add(self, name: str, texts: DataFrame) -> int:
        with self._runs(name).new_run() as run:
            return write_parts(texts, Folder(self.spark, run.path))

    def _texts(
        self, plain_folder: str, runs_folder: str, suffix: str, whole: bool
    ) -> DataFrame:
        """Read all part files of one file type as ``file_name``, ``line_id`` and ``value``."""
        parts, store = [], self._runs(runs_folder)
        if self._root.exists(plain_folder):
            path = f"{self._root.path}/{plain_folder}"
            files = read_texts(self.spark, [path], whole, pathGlobFilter=f"*{suffix}")
            parts.append(_with_line_ids(files, "name", "''", "0", "offset"))
        if store.runs:
            run_paths = [f"{store.root}/{run}" for run in store.runs]
            files = read_texts(self.spark, run_paths, whole, recursiveFileLookup="true")
            parts.append(
                _with_line_ids(
                    files,
                    partition_value_expr(1),
                    partition_value_expr(2),
                    PART_NUMBER_EXPR,
                    "offset",
                )
            )
        empty_df = self.spark.sql("select '' as value limit 0")
        return union_all(parts or [_with_line_ids(empty_df, "''", "''", "0", "0")])
