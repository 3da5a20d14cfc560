"""Tests for batch job side outputs, idempotency and recovery after failures."""

from datetime import date, timedelta
from functools import partial
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratehouse import schemas
from ratehouse.defaults import FIRST_DAY, LAST_DAY, RUN_TIME
from ratehouse.plans import alerts, backfill, capture, change_log, daily, ingest, mart
from ratehouse.sources.inputs import read_input
from ratehouse.streaming.sinks import start_staging_sink
from ratehouse.views.changes import parse_messages, get_valid_messages
from ratehouse.views.fetches import validate_fetches
from ratehouse.views.star import STAR_TABLES
from ratehouse.warehouse import Warehouse
from tests.made_up import make_document, entry, fetch, frame, make_rate
from tests.support import (
    SimulatedJobFailure,
    to_multiset,
    failing_commits,
    group_by_key,
    records,
    track_input_records,
    session_settings,
)

RAW_TABLES = (schemas.RAW_PAYLOADS, schemas.RAW_RATES)
REPORT_TABLES = (schemas.MART_TOP_RATES, schemas.RATE_ALERTS)
DAYS = [date(2026, 1, day) for day in range(1, 6)]
NEXT_RUN_TIME = RUN_TIME + timedelta(1)


def snapshot_tables(warehouse: Warehouse, *specs: schemas.TableSpec) -> dict:
    return {spec.name: to_multiset(warehouse[spec].read()) for spec in specs}


@pytest.fixture
def seeded(spark, awkward_dir, tmp_path):
    """Return a factory that reopens the named warehouse on each call, simulating a job restart."""
    return lambda name, *specs: Warehouse(
        spark, str(tmp_path / name), awkward_dir, specs
    )


@pytest.fixture
def fetches(spark, awkward_dir):
    return read_input(spark, awkward_dir, schemas.RATE_DOCUMENTS)


def assert_restartable(seeded, job, inputs, failure_points, outputs):
    """Assert that outputs match a clean run after a failed commit at each failure point and after an extra rerun."""
    job(seeded("straight", *inputs))
    expected = snapshot_tables(seeded("straight", *inputs), *outputs)
    for table in failure_points:
        with failing_commits(table, SimulatedJobFailure()), pytest.raises(
            (SimulatedJobFailure, StreamingQueryException)
        ):
            job(seeded("stopped", *inputs))
    for _ in range(2):
        job(seeded("stopped", *inputs))
        assert snapshot_tables(seeded("stopped", *inputs), *outputs) == expected


def test_ingest_reports_archives_and_quarantines(spark, warehouse):
    invalid_document = make_document(entry("AAA"), entry("BBB", value="n/a"))
    rows = [
        *[
            fetch(
                1,
                make_document(entry("AAA", "1"), entry("AAA", "2")),
                rate_date=DAYS[1],
            )
        ]
        * 2,
        *[fetch(2, invalid_document, rate_date=DAYS[2])] * 2,
        fetch(3, b"<cut", rate_date=DAYS[3]),
        *(fetch(4 + n, make_document(entry()), rate_date=DAYS[n]) for n in (0, 4)),
    ]
    pending_df = frame(spark, schemas.RATE_DOCUMENTS, rows)
    for _ in range(2):
        report = ingest.ingest_documents(
            warehouse, pending_df, RUN_TIME, DAYS[1], DAYS[3]
        )
        assert report.parsed_rows == 2
        assert to_multiset(
            warehouse[schemas.RAW_RATES].read(), "rate_date", "value"
        ) == {(DAYS[1], 2): 1}
        assert to_multiset(warehouse[schemas.RAW_PAYLOADS].read(), "rate_date") == {
            (DAYS[1],): 1,
            (DAYS[2],): 1,
        }
        quarantined = to_multiset(
            warehouse[schemas.QUARANTINED_FETCHES].read(), "reason", "payload"
        )
        assert quarantined == {
            ("bad_value", invalid_document): 1,
            ("malformed", b"<cut"): 1,
        }


def test_backfill_loads_only_valid_attempts_for_missing_days(spark, warehouse):
    attempts_by_day = {
        DAYS[0]: ["1", "2"],
        DAYS[1]: ["bad", "3"],
        DAYS[2]: ["bad", "bad", "4"],
    }
    attempts = [
        (day, value) for day, values in attempts_by_day.items() for value in values
    ]
    rows = [
        fetch(n, make_document(entry(value=value)), rate_date=day)
        for n, (day, value) in enumerate(attempts)
    ]
    for run_time, loaded_count in ((RUN_TIME, 2), (NEXT_RUN_TIME, 0)):
        outcomes = backfill.backfill_missing_days(
            warehouse,
            frame(spark, schemas.RATE_DOCUMENTS, rows),
            run_time,
            DAYS[0],
            DAYS[3],
        )
        assert sorted(row.status for row in outcomes.collect()) == [
            "failed",
            *["loaded"] * loaded_count,
            "missing",
        ]
        assert set(
            to_multiset(warehouse[schemas.RAW_RATES].read(), "value", "load_ts")
        ) == {(1, RUN_TIME), (3, RUN_TIME)}
        assert set(
            to_multiset(warehouse[schemas.RAW_PAYLOADS].read(), "rate_date")
        ) == {(DAYS[0],), (DAYS[1],)}


def test_backfill_is_restartable(seeded, fetches):
    def job(warehouse):
        backfill.backfill_missing_days(
            warehouse, fetches, RUN_TIME, FIRST_DAY, LAST_DAY
        )

    assert_restartable(
        seeded,
        job,
        RAW_TABLES,
        RAW_TABLES[::-1],
        (*RAW_TABLES, schemas.BACKFILL_OUTCOMES),
    )


def test_published_log_is_valid_keyed_and_ordered(seeded, fetches):
    warehouse = seeded("published", schemas.RAW_RATES)
    for run_time in (RUN_TIME, NEXT_RUN_TIME):
        capture.publish_writes(warehouse, validate_fetches(fetches), run_time)
    messages = records(
        parse_messages(warehouse[schemas.PUBLISHED_CHANGES].read()).orderBy(
            "log_offset"
        )
    )

    assert not any(row["reason"] for row in messages) and len(
        group_by_key(messages, "log_offset")
    ) == len(messages)
    assert [
        is_snapshot for is_snapshot, _ in groupby(row["op"] == "r" for row in messages)
    ] == [True, False]
    messages_by_key = group_by_key(messages, *schemas.RATE_KEY)
    assert len(messages_by_key) == len(
        group_by_key(messages, "record_key", "log_partition")
    )
    assert all(
        previous["lsn"] < current["lsn"]
        for rows in messages_by_key.values()
        for previous, current in pairwise(rows)
    )


def test_publishing_does_not_rescan_snapshot(spark, warehouse):
    warehouse[schemas.RAW_RATES].replace(
        frame(spark, schemas.RAW_RATES, [make_rate(day, "AAA", 1) for day in DAYS])
    )
    capture.publish_snapshot(warehouse, RUN_TIME)
    next_month_df = frame(
        spark,
        schemas.RATE_DOCUMENTS,
        [fetch(1, make_document(entry()), rate_date=date(2026, 2, 1))],
    )
    with track_input_records(spark) as scans:
        capture.publish_writes(warehouse, validate_fetches(next_month_df), RUN_TIME)
    assert scans and sum(scans) == 0


def test_offsets_increase_after_missing_high_water_mark_and_empty_batch(
    spark, warehouse
):
    log = warehouse[schemas.PUBLISHED_CHANGES]
    log.append(
        frame(spark, log.spec, [{"log_offset": 10**15, "fetch_id": 0}]),
        {"publications": 1},
    )
    for fetch_ids in ([1], [], [2]):
        fetches = frame(
            spark,
            schemas.RATE_DOCUMENTS,
            [fetch(fetch_id, make_document(entry())) for fetch_id in fetch_ids],
        )
        capture.publish_writes(warehouse, validate_fetches(fetches), RUN_TIME)
    offsets = dict(log.read().select("fetch_id", "log_offset").collect())
    assert offsets[0] < offsets[1] < offsets[2] == log.marks["last_offset"]


def test_derived_changes_are_valid_envelopes(spark, awkward_dir, warehouse):
    old_df, new_df = (
        read_input(spark, awkward_dir, spec)
        for spec in (schemas.ODS_RATES, schemas.RAW_RATES)
    )
    changes = capture.publish_snapshot_diff(warehouse, old_df, new_df, RUN_TIME)
    written_df = get_valid_messages(warehouse[schemas.DERIVED_CHANGES].read())
    assert to_multiset(written_df, *schemas.RATE_KEY, "op", "value") == to_multiset(
        changes, *schemas.RATE_KEY, "op", "after_value"
    )


def test_dead_letters_can_be_replayed(spark, awkward_dir, warehouse):
    change_log.write_dead_letters(
        warehouse, parse_messages(read_input(spark, awkward_dir, schemas.RATE_CHANGES))
    )
    dead_letters = warehouse[schemas.DEAD_LETTERS].read()
    repaired_df = dead_letters.selectExpr(
        "* EXCEPT (record_value)", "replace(record_value, 'RAW', 'raw') AS record_value"
    )
    assert change_log.rebuild_mirror(warehouse, repaired_df).inserted == 1


def test_warehouse_load_is_restartable_and_quarantines_invalid_rows(
    spark, awkward_dir, seeded
):
    staging_df = read_input(spark, awkward_dir, schemas.STG_RATES)
    tables = (schemas.ODS_RATES, *STAR_TABLES)
    failure_points = (schemas.ODS_RATES, schemas.DIM_CURRENCY, schemas.FACT_RATES)
    outputs = (*tables, schemas.REJECTED_STAGING, schemas.OUT_OF_RANGE_RATES)
    job = partial(daily.run_warehouse_load, staging=staging_df, run_time=RUN_TIME)
    assert_restartable(seeded, job, tables, failure_points, outputs)

    warehouse = seeded("stopped")
    complete_df = staging_df.dropna(subset=list(schemas.RATE_COLUMNS))
    assert to_multiset(warehouse[schemas.REJECTED_STAGING].read()) == to_multiset(
        staging_df
    ) - to_multiset(complete_df)
    assert {
        day.year
        for (day,) in to_multiset(
            warehouse[schemas.OUT_OF_RANGE_RATES].read(), "rate_date"
        )
    } == {1969, 2019, 2030}


def test_reporting_is_restartable(seeded):
    inputs = (*STAR_TABLES, *REPORT_TABLES)
    assert_restartable(
        seeded,
        lambda warehouse: daily.run_reporting(warehouse, RUN_TIME),
        inputs,
        REPORT_TABLES,
        REPORT_TABLES,
    )


def test_failed_mart_refresh_leaves_mart_and_alerts_unchanged(seeded):
    warehouse = seeded("reporting", *STAR_TABLES, *REPORT_TABLES)
    before = snapshot_tables(warehouse, *REPORT_TABLES)
    with failing_commits(schemas.MART_TOP_RATES, SimulatedJobFailure()), pytest.raises(
        SimulatedJobFailure
    ):
        daily.run_reporting(warehouse, RUN_TIME)
    assert snapshot_tables(warehouse, *REPORT_TABLES) == before


def test_daily_run_recovers_from_failure_in_any_layer(seeded, fetches):
    failure_points = (
        schemas.PUBLISHED_CHANGES,
        schemas.STAGED_RATES,
        schemas.RAW_RATES,
        schemas.FACT_RATES,
        *REPORT_TABLES,
    )
    outputs = (*daily.LAYERS, schemas.QUARANTINED_FETCHES, schemas.PUBLISHED_CHANGES)
    assert_restartable(
        seeded,
        lambda warehouse: daily.run_daily_pipeline(warehouse, fetches, RUN_TIME),
        RAW_TABLES,
        failure_points,
        outputs,
    )


def test_daily_run_reports_layer_row_counts_without_scanning(spark, seeded, fetches):
    warehouse = seeded("sized", *RAW_TABLES)
    row_counts = daily.run_daily_pipeline(warehouse, fetches, RUN_TIME)
    with track_input_records(spark) as scans:
        assert warehouse.row_counts(*daily.LAYERS) == row_counts
    assert not scans and row_counts == {
        spec.name: warehouse[spec].read().count() for spec in daily.LAYERS
    }


@pytest.mark.parametrize(
    "stop", [schemas.RAW_RATES, schemas.ODS_RATES], ids=lambda spec: spec.name
)
def test_fetch_arriving_between_failure_and_restart_reaches_every_layer(
    spark, warehouse, stop
):
    rows = [
        fetch(n, make_document(entry("AAA", value)), rate_date=DAYS[n])
        for n, value in enumerate(("50", "100"))
    ]
    with failing_commits(stop, SimulatedJobFailure()), pytest.raises(
        SimulatedJobFailure
    ):
        daily.run_daily_pipeline(
            warehouse, frame(spark, schemas.RATE_DOCUMENTS, rows[:1]), RUN_TIME
        )
    for run_time in (RUN_TIME, NEXT_RUN_TIME):
        row_counts = daily.run_daily_pipeline(
            warehouse, frame(spark, schemas.RATE_DOCUMENTS, rows), run_time
        )
        assert [
            row_counts[name]
            for name in ("raw_rates", "staged_rates", "ods_rates", "fact_rates")
        ] == [2] * 4
        assert row_counts["rate_alerts"] == 1 and to_multiset(
            capture.read_published_messages(warehouse), "op"
        ) == {("c",): 2}


def test_late_arriving_fetch_does_not_overwrite_newer_rates(spark, warehouse):
    rows = [
        fetch(2, make_document(entry("AAA", "2"))),
        fetch(1, make_document(entry("AAA", "1"), entry("BBB", "1"))),
    ]
    for batch in (rows[:1], rows):
        capture.publish_writes(
            warehouse,
            validate_fetches(frame(spark, schemas.RATE_DOCUMENTS, batch)),
            RUN_TIME,
        )
        capture.apply_published_writes(warehouse)
    start_staging_sink(
        warehouse, warehouse[schemas.PUBLISHED_CHANGES].stream()
    ).awaitTermination()
    for spec in (schemas.RAW_RATES, schemas.STAGED_RATES):
        assert to_multiset(warehouse[spec].read(), "char_code", "value") == {
            ("AAA", 2): 1,
            ("BBB", 1): 1,
        }


def test_uncommitted_messages_do_not_reach_staging(spark, warehouse):
    def publish(*entries: str) -> None:
        fetches = frame(
            spark,
            schemas.RATE_DOCUMENTS,
            [fetch(len(entries), make_document(*entries))],
        )
        capture.publish_writes(warehouse, validate_fetches(fetches), RUN_TIME)

    with failing_commits(
        schemas.PUBLISHED_CHANGES, SimulatedJobFailure(), after=1
    ), pytest.raises(SimulatedJobFailure):
        publish(entry("AAA", "1"), entry("BBB", "1"))
    publish(entry("BBB", "2"))
    start_staging_sink(
        warehouse, warehouse[schemas.PUBLISHED_CHANGES].stream()
    ).awaitTermination()
    assert to_multiset(
        warehouse[schemas.STAGED_RATES].read(), "char_code", "value"
    ) == {("BBB", 2): 1}


def test_daily_run_loads_incrementally(spark, warehouse):
    first_batch = [
        fetch(
            1, make_document(entry("AAA", "100"), entry("BBB", "7")), rate_date=DAYS[0]
        )
    ]
    second_batch = [
        fetch(2 + n, make_document(entry("AAA", value)), rate_date=DAYS[n])
        for n, value in enumerate(("50", "60"))
    ]
    for rows, run_time in ((first_batch, RUN_TIME), (second_batch, NEXT_RUN_TIME)):
        row_counts = daily.run_daily_pipeline(
            warehouse, frame(spark, schemas.RATE_DOCUMENTS, rows), run_time
        )

    assert (
        row_counts["raw_rates"]
        == row_counts["staged_rates"]
        == row_counts["fact_rates"]
        == 3
    )
    assert to_multiset(capture.read_published_messages(warehouse), "op") == {
        ("c",): 3,
        ("u",): 1,
    }
    assert set(
        to_multiset(warehouse[schemas.MART_TOP_RATES].read(), "char_code", "avg_rate")
    ) == {("AAA", 55), ("BBB", 7)}
    assert to_multiset(
        warehouse[schemas.RATE_ALERTS].read(), "prev_value", "new_value"
    ) == {(50, 60): 1}


def test_messages_from_failed_publish_do_not_override_later_messages(spark, warehouse):
    def publish(value: str, run_time) -> None:
        rows = [
            fetch(200 * int(value) + n, make_document(entry(f"C{n}", value)))
            for n in range(200)
        ]
        capture.publish_writes(
            warehouse,
            validate_fetches(frame(spark, schemas.RATE_DOCUMENTS, rows)),
            run_time,
        )

    coalescing_disabled = session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with coalescing_disabled, failing_commits(
        schemas.PUBLISHED_CHANGES, SimulatedJobFailure(), after=1
    ), pytest.raises(SimulatedJobFailure):
        publish("1", RUN_TIME)
    publish("1", RUN_TIME)
    publish("2", NEXT_RUN_TIME)
    start_staging_sink(
        warehouse, warehouse[schemas.PUBLISHED_CHANGES].stream()
    ).awaitTermination()
    assert to_multiset(warehouse[schemas.STAGED_RATES].read(), "value") == {(2,): 200}
