"""Test helpers for comparing results and injecting failures."""

import io
import itertools
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import TableSpec
from ratehouse.sources.files import HadoopFolder
from ratehouse.sources.inputs import input_path

# A zone far from UTC, with a half-hour offset, exposes anything that depends on the session's time zone.
SESSION_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "Asia/Kolkata",
    "spark.ui.showConsoleProgress": "false",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per input table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def _to_arrow(result) -> pa.Table:
    return (
        result.toArrow() if isinstance(result, DataFrame) else result.to_arrow_table()
    )


def records(result) -> list[dict]:
    """Collect a Spark or DuckDB result as dicts with timezone-aware timestamps."""
    return _to_arrow(result).to_pylist()


def to_multiset(result, *columns: str) -> Counter:
    """Return the result's rows as a multiset of tuples, optionally selecting only `columns`."""
    rows = result if isinstance(result, list) else records(result)
    return Counter(tuple(row[name] for name in columns or row) for row in rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the results are non-empty and equal, ignoring row order. Only doubles use a tolerance."""
    actual_rows, expected_rows = (
        rows if isinstance(rows, list) else records(rows) for rows in (actual, expected)
    )
    assert actual_rows or expected_rows, "Two empty results prove nothing."
    assert {tuple(sorted(row)) for row in actual_rows} == {
        tuple(sorted(row)) for row in expected_rows
    }
    float_cols = {
        name
        for row in actual_rows + expected_rows
        for name, value in row.items()
        if isinstance(value, float)
    }
    exact_cols = [
        name
        for name in (actual_rows[0] if actual_rows else ())
        if name not in float_cols
    ]
    unexpected = to_multiset(actual_rows, *exact_cols) - to_multiset(
        expected_rows, *exact_cols
    )
    missing = to_multiset(expected_rows, *exact_cols) - to_multiset(
        actual_rows, *exact_cols
    )
    assert (
        not unexpected and not missing
    ), f"{exact_cols}: surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"
    expected_by_key = {
        tuple(row[name] for name in exact_cols): row for row in expected_rows
    }
    for row in actual_rows:
        expected_row = expected_by_key[tuple(row[name] for name in exact_cols)]
        for name in float_cols:
            if row[name] is None or expected_row[name] is None:
                assert row[name] is expected_row[name], (name, row, expected_row)
            else:
                assert math.isclose(
                    row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ), (name, row, expected_row)


def read_input_rows(data_dir: str, spec: TableSpec) -> list[dict]:
    return pq.read_table(input_path(data_dir, spec)).to_pylist()


def group_by_key(rows: Iterable[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    """Group rows by the key columns, preserving input order within each group."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups


def only(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After `collect`, this is the final adaptive query execution plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def _capture_stage_metrics(metric: str, spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with `metric` for each stage run inside the block."""
    sc, metric_values = spark.sparkContext, []
    jvm_sc = sc._jsc.sc()
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metric_values += [
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    ]


track_input_records = partial(_capture_stage_metrics, "inputRecords")
track_shuffle_records = partial(_capture_stage_metrics, "shuffleWriteRecords")


class SimulatedJobFailure(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def failing_commits(
    table: TableSpec, error: Exception, after: int = 0, times: float = math.inf
) -> Iterator[None]:
    """Allow `after` commits to a table, then fail the next `times` between writing data files and committing."""
    original_create_json = HadoopFolder.create_json
    commit_counter = itertools.count()

    def create_or_fail(folder: HadoopFolder, name: str, content) -> None:
        if (
            folder.path.endswith(f"/{table.name}")
            and after <= next(commit_counter) < after + times
        ):
            raise error
        original_create_json(folder, name, content)

    with mock.patch.object(HadoopFolder, "create_json", create_or_fail):
        yield
