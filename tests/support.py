"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thumbscope.runtime import settings
from thumbscope.schemas import TABLES, to_ddl

Rows = list[dict]

LANDED_AT = datetime(2025, 10, 1, tzinfo=UTC)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named table in ``TABLES``."""
    return create_df(spark, rows, to_ddl(TABLES[name]))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all query input tables as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), to_ddl(columns)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> Rows:
    """Read a Parquet table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> Rows:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(data_dir: str, sql: str) -> Rows:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def _sort_key(values: Iterable) -> list:
    def normalize(value):
        if isinstance(value, float):
            return math.inf if math.isnan(value) else round(value, 6)
        return _sort_key(value) if isinstance(value, list) else value

    return [(value is not None, normalize(value)) for value in values]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        is_close = math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected


def assert_same_rows(
    result: DataFrame | Rows, expected: Rows, tolerance: float = 1e-9
) -> None:
    """Assert that two tables contain the same rows, including duplicates, in any order."""
    actual = collect_dicts(result) if isinstance(result, DataFrame) else result
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_rows(rows: Rows) -> Rows:
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n got    {actual_row}\n wanted {expected_row}"


@contextmanager
def plan_metric(
    spark: SparkSession, operator: str, metric: str, mentioning: str = ""
) -> Iterator[list[float]]:
    """Capture a SQL metric (a count or size) for each matching operator run in the block.

    The yielded list is populated when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_latest_execution_id()
    measurements = []
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield measurements
    for execution_id in range(previous_id + 1, get_latest_execution_id() + 1):
        values = status_store.executionMetrics(execution_id).mkString("\n")
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(operator) and mentioning in node.desc():
                accumulator_id = re.search(
                    rf"{metric},(\d+)", node.metrics().toString()
                )[1]
                pattern = rf"^{accumulator_id} -> (?:total .*\n)?([\d,.]+) ?([KM]?)"
                if match := re.search(pattern, values, re.M):
                    multiplier = {"": 1, "K": 2**10, "M": 2**20}[match[2]]
                    measurements.append(float(match[1].replace(",", "")) * multiplier)


def track_rows_scanned(
    spark: SparkSession, path_part: str
) -> AbstractContextManager[list[float]]:
    """Capture the output row count of each file scan whose path contains ``path_part``."""
    return plan_metric(spark, "Scan", "number of output rows", path_part)


def make_page(
    page_id: int,
    request_cursor: str = "*",
    reviews: int | list | None = 0,
    cursor: str | None = None,
    *,
    app_id: int = 1,
    summary: dict | None = None,
    **columns,
) -> dict:
    """Build a landed review page. An integer ``reviews`` generates that many, with unique IDs."""
    if isinstance(reviews, int):
        reviews = [
            {"recommendationid": f"{page_id}{n:03d}", "language": "english"}
            for n in range(reviews)
        ]
    body = {
        "success": 1,
        "query_summary": summary,
        "reviews": reviews,
        "cursor": cursor,
    }
    return {
        "page_id": page_id,
        "app_id": app_id,
        "run_id": 1,
        "page_no": page_id,
        "request_cursor": request_cursor,
        "landed_at": LANDED_AT,
        "body": json.dumps(body, ensure_ascii=False),
    } | columns


def make_response(
    response_id: int, app_id: int, name: str | None = None, **columns
) -> dict:
    """Build a landed app details response for a game called ``name``."""
    body = {str(app_id): {"success": True, "data": {"name": name, "is_free": False}}}
    return {
        "response_id": response_id,
        "app_id": app_id,
        "landed_at": LANDED_AT,
        "body": json.dumps(body),
    } | columns
