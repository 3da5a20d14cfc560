"""Test that table writes are atomic, enforce the schema and preserve unaffected data."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ratehouse import schemas
from ratehouse.sources.table import KeyViolation, SchemaMismatch, Table, WriteResult
from ratehouse.streaming.runner import StreamOptions, start_stream
from ratehouse.warehouse import Warehouse
from tests.made_up import frame, make_rate, utc, write_inputs
from tests.support import (
    SimulatedJobFailure,
    to_multiset,
    failing_commits,
    track_input_records,
)

SPEC = schemas.ODS_RATES
MAY, JUNE, JULY = (date(2025, month, 20) for month in (5, 6, 7))
EXISTING_ROWS = [
    make_rate(MAY, "A", 1),
    make_rate(JUNE, "A", 2),
    make_rate(JUNE, "B", 3),
]


def values(table: Table, months=None) -> list:
    return sorted(row.value for row in table.read(months).collect())


@pytest.fixture(params=["written", "seeded"])
def table(request, spark, tmp_path) -> Table:
    seed_dir = write_inputs(tmp_path / "inputs", {SPEC: EXISTING_ROWS})
    table = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir, [SPEC])[SPEC]
    if request.param == "written":
        table.replace(table.read())
    return table


def test_upsert_inserts_and_updates_rows(spark, table):
    snapshot_df = table.read()
    result = table.upsert(
        frame(spark, SPEC, [make_rate(JUNE, "B", 30), make_rate(JULY, "B", 40)])
    )
    assert (result.inserted, result.updated) == (1, 1)
    assert values(table) == [1, 2, 30, 40] and table.months() == (
        202505,
        202506,
        202507,
    )
    assert sorted(row.value for row in snapshot_df.collect()) == [1, 2, 3]


def test_insert_absent_skips_existing_keys(spark, table):
    for expected in (1, 0):
        assert (
            table.insert_absent(
                frame(spark, SPEC, [make_rate(JUNE, "B", 30), make_rate(JUNE, "C", 4)])
            ).inserted
            == expected
        )
    assert values(table) == [1, 2, 3, 4]


def test_replace_months_drops_partitions_without_new_rows(spark, table):
    table.replace_months(
        frame(spark, SPEC, [make_rate(JULY, "C", 9)]), [202506, 202507]
    )
    assert values(table) == [1, 9]


def test_read_filters_by_month(table):
    assert (values(table, [202506, 202601]), values(table, [])) == ([2, 3], [])


def test_empty_upsert_is_noop(spark, table):
    assert table.upsert(frame(spark, SPEC, [])).rows == 0
    assert values(table) == [1, 2, 3]


def test_failure_before_commit_leaves_table_unchanged(spark, table):
    with failing_commits(SPEC, SimulatedJobFailure()), pytest.raises(
        SimulatedJobFailure
    ):
        table.append(frame(spark, SPEC, [make_rate(JULY, "C", 9)]), {"done": True})
    assert values(table) == [1, 2, 3] and not table.marks
    assert len(table.unused_folders()) == 1


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse[SPEC]
    table.replace(frame(spark, SPEC, EXISTING_ROWS))
    may_files, june_files = (
        table.read([month]).inputFiles() for month in (202505, 202506)
    )
    assert table.upsert(frame(spark, SPEC, [make_rate(JUNE, "B", 30)])) == WriteResult(
        0, 1, (202506,)
    )
    assert (
        table.read([202505]).inputFiles() == may_files
        and table.read([202506]).inputFiles() != june_files
    )


@pytest.mark.parametrize("spec", [SPEC, schemas.OUT_OF_RANGE_RATES])
def test_compaction_merges_directories_and_preserves_rows(spark, warehouse, spec):
    table = warehouse[spec]
    for row in EXISTING_ROWS:
        table.append(frame(spark, spec, [row]))
    table.compact(max_folders=1)
    assert values(table) == [1, 2, 3]
    assert len(table.unused_folders()) == (2 if spec.month else 3)


@pytest.mark.parametrize("batch_bytes", [None, 3000])
def test_stream_emits_appended_rows_exactly_once_despite_compaction(
    spark, warehouse, batch_bytes
):
    table = warehouse[schemas.TableSpec("numbers", {"id": "bigint"})]
    batches = []

    def consume_stream() -> None:
        source_df = table.stream(batch_bytes)
        options = StreamOptions()
        start_stream(
            warehouse,
            "test",
            source_df,
            lambda batch_df: batches.append(to_multiset(batch_df)),
            options,
        ).awaitTermination()

    for row_id in range(40):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
        table.compact()
        if row_id in (0, 20, 39):
            consume_stream()
    assert table.unused_folders() and sum(batches, Counter()) == {
        (row_id,): 1 for row_id in range(40)
    }
    assert len(batches) > 3 if batch_bytes else len(batches) == 3


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, Table.upsert, Table.insert_absent]
)
@pytest.mark.parametrize("second_code", [None, "C"])
def test_null_or_duplicate_key_fails_before_commit(spark, table, write, second_code):
    with pytest.raises(KeyViolation, match=SPEC.name):
        write(
            table,
            frame(
                spark, SPEC, [make_rate(JULY, "C", 8), make_rate(JULY, second_code, 9)]
            ),
        )
    assert values(table) == [1, 2, 3]


def test_null_key_fails_even_when_known_unique(spark, warehouse):
    with pytest.raises(KeyViolation, match=SPEC.name):
        warehouse[SPEC].replace(
            frame(spark, SPEC, [make_rate(JULY, None, 9)]), known_unique=True
        )
    assert warehouse[SPEC].is_empty


def test_existing_rows_are_not_revalidated(spark, tmp_path):
    seed_dir = write_inputs(
        tmp_path / "inputs", {SPEC: EXISTING_ROWS + EXISTING_ROWS[:1]}
    )
    table = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir, [SPEC])[SPEC]
    table.upsert(frame(spark, SPEC, [make_rate(MAY, "C", 9)]))
    assert values(table) == [1, 1, 2, 3, 9]


def test_compaction_preserves_merge_on_read_result(spark, warehouse):
    spec = schemas.STAGED_RATES
    for offset, hour in ((2, 9), (3, 8), (1, 7), (3, 8)):
        version = make_rate(
            MAY,
            "A",
            offset,
            log_offset=offset,
            log_partition=0,
            event_ts=utc(2025, 5, 20, hour),
        )
        warehouse[spec].append(frame(spark, spec, [version]))
    for expected_file_count in (4, 1):
        df = warehouse[spec].read()
        assert (
            to_multiset(df, "value", "event_ts") == {(3, utc(2025, 5, 20, 7)): 1}
            and len(df.inputFiles()) == expected_file_count
        )
        warehouse[spec].compact(max_folders=1)


def test_other_readers_see_committed_rows_and_metadata(spark, warehouse):
    existing_reader = Warehouse(spark, warehouse.root)[SPEC]
    warehouse[SPEC].append(frame(spark, SPEC, EXISTING_ROWS[:1]), {"step": 1})
    warehouse[SPEC].append(
        frame(spark, SPEC, [make_rate(JULY, "C", 9)]), {"done": True}
    )
    for reader in (existing_reader, Warehouse(spark, warehouse.root)[SPEC]):
        assert values(reader) == [1, 9] and reader.marks == {"step": 1, "done": True}


def test_count_is_correct_after_each_write_operation(spark, tmp_path):
    seed_dir = write_inputs(
        tmp_path / "inputs",
        {SPEC: [*EXISTING_ROWS, *EXISTING_ROWS[1:], make_rate(MAY, None, 4)]},
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed_dir, [SPEC])
    table = warehouse[SPEC]

    def assert_count(expected: int, from_metadata: bool = True) -> None:
        reopened = Warehouse(spark, warehouse.root, seed_dir, [SPEC])
        with track_input_records(spark) as scans:
            assert (
                reopened[SPEC].count()
                == reopened.row_counts(SPEC)[SPEC.name]
                == expected
            )
        assert table.read().count() == expected and any(scans) != from_metadata

    assert_count(6, from_metadata=False)
    table.upsert(
        frame(spark, SPEC, [make_rate(JUNE, "B", 30), make_rate(JULY, "B", 40)])
    )
    assert_count(7)
    table.upsert(
        frame(spark, SPEC, [make_rate(JUNE, "A", 20), make_rate(JUNE, "C", 5)])
    )
    table.insert_absent(
        frame(spark, SPEC, [make_rate(JULY, "B", 41), make_rate(JULY, "C", 6)])
    )
    assert_count(9)
    table.upsert(frame(spark, SPEC, []))
    table.compact(max_folders=1)
    with failing_commits(SPEC, SimulatedJobFailure()), pytest.raises(
        SimulatedJobFailure
    ):
        table.append(frame(spark, SPEC, [make_rate(JULY, "D", 7)]))
    assert_count(9)
    table.replace_months(frame(spark, SPEC, EXISTING_ROWS[1:2]), [202506])
    table.append(frame(spark, SPEC, [make_rate(JULY, "D", 7)]))
    assert_count(6, from_metadata=False)
    table.replace(frame(spark, SPEC, []))
    assert_count(0)


@pytest.mark.parametrize("live_if, counts", [("true", [3, 3]), ("value > 1", [2, 1])])
def test_count_excludes_superseded_and_soft_deleted_rows(
    spark, warehouse, live_if, counts
):
    spec = replace(schemas.STAGED_RATES, live_if=live_if)
    for offset, (rows, expected) in enumerate(
        zip((EXISTING_ROWS, [make_rate(JUNE, "B", 0)]), counts)
    ):
        warehouse[spec].append(
            frame(spark, spec, [row | {"log_offset": offset} for row in rows])
        )
        assert (
            warehouse[spec].count() == warehouse.row_counts(spec)[spec.name] == expected
        )


def test_count_falls_back_to_file_scan_when_commit_lacks_row_count(spark, warehouse):
    warehouse[SPEC].replace(frame(spark, SPEC, EXISTING_ROWS))
    (commit_path,) = Path(warehouse.root, SPEC.name, "_commits").glob("*.json")
    commit = {
        name: value
        for name, value in json.loads(commit_path.read_text()).items()
        if name != "row_count"
    }
    commit_path.with_stem(f"{2:012d}").write_text(json.dumps(commit | {"number": 2}))
    warehouse[SPEC].append(frame(spark, SPEC, [make_rate(JULY, "C", 9)]))
    assert (warehouse[SPEC].known_count, warehouse[SPEC].count()) == (None, 4)


def test_schema_is_enforced(spark, warehouse):
    df = frame(spark, SPEC, EXISTING_ROWS)
    warehouse[SPEC].replace(df.selectExpr("*", "1 AS extra"))
    assert to_multiset(warehouse[SPEC].read()) == to_multiset(df)
    for invalid_df in (
        df.drop("name"),
        df.selectExpr("* EXCEPT (value)", "double(value) AS value"),
    ):
        with pytest.raises(SchemaMismatch):
            warehouse[SPEC].upsert(invalid_df)
    with pytest.raises(SchemaMismatch):
        warehouse[replace(SPEC, columns={**SPEC.columns, "extra": "int"})]
