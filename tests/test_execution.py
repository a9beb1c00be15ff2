"""Tests for execution behavior: scratch storage, scan counts, and physical plans."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import collect_dicts, track_rows_scanned
from thumbscope import runtime
from thumbscope.cli import find_query
from thumbscope.jobs.promote import Gate, run_clean
from thumbscope.sources.raw import RawStore
from thumbscope.sources.store import TableStore
from thumbscope.sources.tables import read_tables


def make_fake_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={runtime.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_space_is_never_local_on_a_cluster():
    folder = runtime.new_run_folder(
        make_fake_session("yarn", "hdfs:///scratch/"), "job"
    )
    assert folder.startswith("hdfs:///scratch/thumbscope/job-")
    assert runtime.get_shared_folder(make_fake_session("local[2]", None))
    for master in ("yarn", "spark://host:7077"):
        with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
            runtime.get_shared_folder(make_fake_session(master, None))


def test_staged_tables_are_removed_on_context_exit(spark):
    with runtime.staging(spark, "test") as stage:
        staged = stage(spark.range(5))
        folder = Path(staged.inputFiles()[0].removeprefix("file:")).parents[1]
        assert staged.count() == 5 and folder.exists()
    assert not folder.exists()


@pytest.mark.parametrize(
    "name, table",
    [
        ("findings_scorecard", "reviews"),
        ("methodology_study", "reviews"),
        ("refund_window_study", "reviews"),
        ("after_review_study", "reviews"),
        ("review_length_study", "reviews"),
        ("library_size_study", "reviews"),
        ("set_aside_study", "reviews"),
        ("fetch_run", "review_pages"),
    ],
)
def test_large_table_is_scanned_at_most_twice(spark, data_dir, name, table):
    with track_rows_scanned(spark, f"/{table}.parquet") as scans:
        collect_dicts(find_query(name)(spark, data_dir))
    assert 1 <= len(scans) <= 2


def test_headline_metrics_use_one_scan_and_at_most_ten_jobs(spark, data_dir):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "headline values")
    with track_rows_scanned(spark, "/reviews.parquet") as scans:
        collect_dicts(find_query("report_facts")(spark, data_dir))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(scans) == 1
    assert len(context.statusTracker().getJobIdsForGroup("headline values")) <= 10


def test_clean_job_reads_each_raw_file_once(spark, data_dir, tmp_path):
    raw = RawStore(spark, tmp_path / "raw")
    audit = TableStore(spark, tmp_path / "audit")
    lines, docs = read_tables(spark, data_dir, "review_lines", "metadata_docs")
    assert raw.append_lines(lines) == lines.count()
    raw.write_docs(docs)
    with track_rows_scanned(spark, "/raw/") as scans:
        processed = TableStore(spark, tmp_path / "processed")
        run_clean(raw.review_lines(), raw.metadata_docs(), processed, Gate(audit))
    assert len(scans) == 2
    assert audit.read("unreadable_lines").count() and processed.read("reviews").count()


def get_final_plan(spark, data_dir, name, capsys) -> str:
    result = find_query(name)(spark, data_dir)
    collect_dicts(result)
    capsys.readouterr()
    result.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("rate_by_playtime", {"voted_up", "playtime_at_review"}),
        ("sentiment_dips", {"app_id", "timestamp_created", "voted_up"}),
        ("length_rank_test", {"review", "voted_up"}),
        ("length_effect_by_game", {"app_id", "review", "voted_up"}),
        ("recent_per_game", {"recommendationid", "app_id", "timestamp_created"}),
    ],
)
def test_reviews_are_scanned_once_with_column_pruning(
    spark, data_dir, capsys, no_broadcast, name, columns
):
    plan = get_final_plan(spark, data_dir, name, capsys)
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|Python", plan
    )


@pytest.mark.parametrize("name", ["mid_ranks", "admit_verified_reviews"])
def test_hot_keys_are_salted_when_dimension_table_is_large(
    spark, data_dir, capsys, no_broadcast, name
):
    assert re.search(
        r"SortMergeJoin \[.*_slice", get_final_plan(spark, data_dir, name, capsys)
    )


@pytest.mark.parametrize(
    "name", ["unpack_review_pages", "page_walk_cutoff", "reconcile_manifest"]
)
def test_filters_do_not_reparse_json(spark, data_dir, capsys, name):
    assert not re.search(
        r"Filter .*from_json", get_final_plan(spark, data_dir, name, capsys)
    )
