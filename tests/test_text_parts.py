"""Test raw storage with many small files. All lines, unusual names and failures are synthetic."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support import table, collect_tuples
from tests.test_sources import collect_numbered_lines
from thumbscope.runtime import settings
from thumbscope.sources import text_parts
from thumbscope.sources.raw import RawStore


def write_small_files(spark, root, n_games: int) -> RawStore:
    games = spark.range(n_games)
    raw_store = RawStore(spark, root)
    lines = games.selectExpr(
        "id line_id", "id || '_reviews.jsonl' as file_name", "'{}' as line"
    )
    assert raw_store.append_lines(lines) == n_games
    raw_store.write_docs(
        games.selectExpr("id || '_metadata.json' as file_name", "'{}' as body")
    )
    return raw_store


def test_writes_one_file_per_small_part(spark, tmp_path):
    write_small_files(spark, tmp_path, 20)
    assert len(list(tmp_path.glob("*/run=*/file_name=*/*"))) == 2 * 20


def test_small_files_share_partitions_without_changing_session_config(spark, tmp_path):
    raw_store = write_small_files(spark, tmp_path, 400)
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        original_conf = spark.conf.getAll
        lines = raw_store.review_lines()
        assert lines.rdd.getNumPartitions() in (2, 3)
        assert lines.count() == 400
        assert lines.sparkSession is spark and spark.conf.getAll == original_conf


def test_hadoop_only_filesystem_matches_local_output(spark, tmp_path):
    (tmp_path / "remote").mkdir()
    mount_key = "fs.viewfs.mounttable.parts.link./raw"
    spark._jsc.hadoopConfiguration().set(mount_key, (tmp_path / "remote").as_uri())
    names = ["1_metadata.json", "../好 b+%41=#:*?_metadata.json", "", None]
    texts = ["好", "", None, "a\r\nb", " c "]
    lines = table(
        spark, "review_lines", [(n, "1_reviews.jsonl", t) for n, t in enumerate(texts)]
    )

    def write_and_read(root: str, folder: str) -> tuple:
        raw_store = RawStore(spark, root)
        single_task_conf = {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.files.maxRecordsPerFile": "2",
        }
        with settings(spark, single_task_conf):
            assert raw_store.append_lines(lines) == len(texts)
            raw_store.write_docs(
                table(spark, "metadata_docs", [(name, "{\n}") for name in names])
            )
        parts = (tmp_path / folder).glob("*/run=*/*/part-*")
        files = sorted(
            (part.parent.name, part.suffixes, part.read_bytes()) for part in parts
        )
        return (
            files,
            collect_numbered_lines(raw_store),
            collect_tuples(raw_store.metadata_docs()),
        )

    local_result = write_and_read(f"{tmp_path}/my 100%", "my 100%")
    assert local_result == write_and_read("viewfs://parts/raw", "remote")
    assert local_result[2] == [(name, "{\n}\n") for name in sorted(names[:2])]


def test_read_skips_partition_discovery(spark, tmp_path, capsys):
    write_small_files(spark, tmp_path, 2).review_lines().explain()
    (scanned_columns,) = re.findall(r"FileScan text \[(.*?)\]", capsys.readouterr().out)
    assert "run#" not in scanned_columns


def test_task_retry_writes_each_line_exactly_once(tmp_path, monkeypatch):
    batches = [
        pa.record_batch({"name": [*names], "line": [b"x\n"] * 2})
        for names in ("ab", "bc")
    ]

    def fail_after_first_batch():
        yield batches[0]
        raise OSError("made-up outage")

    def run_attempt(attempt_id: int, input_batches) -> None:
        context = SimpleNamespace(
            partitionId=lambda: 0, taskAttemptId=lambda: attempt_id
        )
        monkeypatch.setattr(text_parts.TaskContext, "get", lambda: context)
        list(text_parts._write_partition(input_batches, str(tmp_path), "job", 0))

    def read_visible_files() -> list[tuple]:
        return sorted(
            (p.parent.name[-1], p.read_text()) for p in tmp_path.glob("*/[!.]*")
        )

    with pytest.raises(OSError):
        run_attempt(1, fail_after_first_batch())
    assert read_visible_files() == [("a", "x\n")]
    run_attempt(2, batches)
    assert read_visible_files() == [("a", "x\n"), ("b", "x\nx\n"), ("c", "x\n")]
