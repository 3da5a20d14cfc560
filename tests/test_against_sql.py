"""Tests comparing each query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from ratehouse import schemas
from ratehouse.catalog import get_named_queries, get_sql_statements, get_sql_statement
from tests.support import assert_same_rows, read_input_rows, records, session_settings

QUERIES = get_named_queries()


@pytest.mark.parametrize("name", get_sql_statements())
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    assert_same_rows(QUERIES[name](spark, data_dir), duck.sql(get_sql_statement(name)))


def test_cumulative_move_baselines_carry_over_between_arrow_batches(
    spark, data_dir, duck
):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual_rows = records(QUERIES["cumulative_move_alerts"](spark, data_dir))
    assert_same_rows(actual_rows, duck.sql(get_sql_statement("cumulative_move_alerts")))


@pytest.mark.parametrize(
    "name, sql, key, owner, tables",
    [
        (
            "jump_alerts_append",
            "appended_alerts",
            "alert_id",
            schemas.RATE_KEY,
            [schemas.RATE_ALERTS],
        ),
    ],
)
def test_query_assigns_unique_surrogate_keys(
    spark, data_dir, duck, name, sql, key, owner, tables
):
    max_existing_key = max(
        row[key] for spec in tables for row in read_input_rows(data_dir, spec)
    )
    rows = records(QUERIES[name](spark, data_dir))

    assigned_keys = {
        (row[key], tuple(row[column] for column in owner))
        for row in rows
        if row[key] > max_existing_key
    }
    assert (
        len(assigned_keys)
        == len({surrogate_key for surrogate_key, _ in assigned_keys})
        == len({natural_key for _, natural_key in assigned_keys})
        > 0
    )
    assert_same_rows(
        [{**row, key: None} if row[key] > max_existing_key else row for row in rows],
        duck.sql(get_sql_statement(sql)),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    expected_row_counts = {
        "check_required_columns": 24,
        "check_declared_columns": 24,
        "check_declared_keys": 8,
        "warehouse_load_run": 4,
        "constrained_warehouse_load": 9,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_row_counts.get(
        name, 0
    )
