"""Test that streams produce the same tables regardless of micro-batch boundaries, arrival order and restarts."""

import json
import os
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratehouse import schemas
from ratehouse.catalog import get_sql_statement
from ratehouse.defaults import RUN_TIME, SNAPSHOT_TIME
from ratehouse.functions.envelopes import SourceTable
from ratehouse.plans import queries as batch
from ratehouse.sources.inputs import input_path, read_input, stream_input
from ratehouse.sources.table import SchemaMismatch, Table
from ratehouse.streaming import live, monitors, queries, sinks
from ratehouse.streaming.runner import StreamOptions
from ratehouse.warehouse import Warehouse
from tests.made_up import (
    make_arrow_table,
    make_document,
    entry,
    make_envelope,
    fetch,
    frame,
    make_message,
    make_rate,
    utc,
)
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    failing_commits,
    read_input_rows,
    records,
)


class MicroBatchSource:
    """A file-based streaming source that delivers one file per micro-batch, in write order."""

    def __init__(
        self, warehouse: Warehouse, spec: schemas.TableSpec = schemas.RATE_CHANGES
    ):
        self.warehouse = warehouse
        self.spec = spec
        self.folder = f"{warehouse.root} [inbox]"
        self.files = Path(input_path(self.folder, spec))
        self.files.mkdir(parents=True)

    def land(self, *batches: list[dict]) -> None:
        for file_index, rows in enumerate(batches, len(list(self.files.iterdir()))):
            pq.write_table(
                make_arrow_table(self.spec, rows), self.files / f"{file_index}.parquet"
            )
            os.utime(
                self.files / f"{file_index}.parquet",
                (1e9 + file_index, 1e9 + file_index),
            )

    def run(self, start, *arguments, **options) -> None:
        """Start the stream as a new process would and wait until all available input is processed."""
        spark = self.warehouse.spark
        source_df = stream_input(spark, self.folder, self.spec, batch_bytes=1)
        start(
            Warehouse(spark, self.warehouse.root), source_df, *arguments, **options
        ).awaitTermination()

    def run_with_a_stop(
        self, rows: list[dict], failing_spec: schemas.TableSpec, start, *arguments
    ) -> None:
        """Deliver four overlapping batches, failing the second just before it commits to `failing_spec` and restarting."""
        self.land(rows[::3], rows[1::3] + rows[:20], [])
        with failing_commits(
            failing_spec, SimulatedJobFailure(), after=1
        ), pytest.raises(StreamingQueryException):
            self.run(start, *arguments)
        self.land(rows[2::3])
        self.run(start, *arguments)


@pytest.fixture
def inbox(warehouse) -> MicroBatchSource:
    return MicroBatchSource(warehouse)


@pytest.mark.parametrize(
    "name, table, start, arguments",
    [
        (
            "stream_changes_to_staging",
            schemas.STAGED_RATES,
            sinks.start_staging_sink,
            (),
        ),
        ("change_dead_letters", schemas.DEAD_LETTERS, sinks.start_staging_sink, ()),
        ("stream_change_dedup", schemas.CLEAN_CHANGES, sinks.start_clean_log, ()),
        ("stream_jump_alerts", schemas.LIVE_ALERTS, live.start_live_alerts, ()),
        (
            "stream_monthly_top_five",
            schemas.LIVE_MART,
            live.start_live_mart,
            (date(2025, 9, 1),),
        ),
        (
            "stream_feed_throughput",
            schemas.FEED_THROUGHPUT,
            monitors.start_throughput_monitor,
            (),
        ),
        ("stream_feed_outages", schemas.FEED_SPELLS, monitors.start_outage_monitor, ()),
    ],
)
def test_stream_matches_sql_after_out_of_order_batches_and_restart(
    awkward_dir, warehouse, inbox, name, table, start, arguments
):
    inbox.run_with_a_stop(
        read_input_rows(awkward_dir, schemas.RATE_CHANGES), table, start, *arguments
    )
    expected = connect_duckdb(awkward_dir).sql(get_sql_statement(name))
    assert_same_rows(warehouse[table].read().select(*expected.columns), expected)


def test_replica_loads_its_snapshot_once(spark, awkward_dir, warehouse, inbox):
    change_log = read_input_rows(awkward_dir, schemas.RATE_CHANGES)
    snapshot_df = read_input(spark, awkward_dir, schemas.RAW_RATES)
    inbox.run_with_a_stop(
        change_log,
        schemas.RATE_REPLICA,
        sinks.start_replica,
        snapshot_df,
        SNAPSHOT_TIME,
    )
    inbox.run(sinks.start_replica, snapshot_df.limit(0), RUN_TIME)
    replica_df = (
        warehouse[schemas.RATE_REPLICA]
        .read()
        .selectExpr(*schemas.RATE_COLUMNS, "lsn AS last_lsn")
    )
    assert_same_rows(
        replica_df,
        connect_duckdb(awkward_dir).sql(
            get_sql_statement("stream_snapshot_then_changes")
        ),
    )


def test_mirror_applies_deletes_in_any_order(awkward_dir, warehouse, inbox):
    inbox.run_with_a_stop(
        read_input_rows(awkward_dir, schemas.RATE_CHANGES),
        schemas.LIVE_MIRROR,
        sinks.start_mirror,
    )
    expected = connect_duckdb(awkward_dir).sql(
        get_sql_statement("stream_changes_with_deletes")
    )
    assert_same_rows(sinks.read_mirrored_rates(warehouse), expected)


def test_document_stream_matches_batch_load(spark, awkward_dir, warehouse):
    fetches = read_input_rows(awkward_dir, schemas.RATE_DOCUMENTS)
    inbox = MicroBatchSource(warehouse, schemas.RATE_DOCUMENTS)
    inbox.run_with_a_stop(fetches, schemas.STREAMED_RATES, sinks.start_document_ingest)

    streamed_df = warehouse[schemas.STREAMED_RATES].read()
    assert_same_rows(streamed_df, queries.stream_documents_ingest(spark, awkward_dir))
    batch_rows = [
        row
        for row in records(batch.daily_rates_ingest(spark, awkward_dir))
        if row["load_ts"] == RUN_TIME
    ]
    assert to_multiset(streamed_df, *schemas.RATE_COLUMNS) == to_multiset(
        batch_rows, *schemas.RATE_COLUMNS
    )
    quarantined_df = batch.fetch_quarantine(spark, awkward_dir)
    assert_same_rows(
        warehouse[schemas.QUARANTINED_FETCHES].read().select(*quarantined_df.columns),
        quarantined_df,
    )


def test_late_rates_update_and_retract_alerts_in_other_months(warehouse, inbox):
    def ingest_and_get_alerts(*changes: tuple[int, date, int]) -> set:
        inbox.land(
            [
                make_message(lsn, make_envelope("u", lsn, make_rate(day, "AAA", value)))
                for lsn, day, value in changes
            ]
        )
        inbox.run(live.start_live_alerts)
        return set(
            to_multiset(
                warehouse[schemas.LIVE_ALERTS].read(), "prev_value", "new_value"
            )
        )

    march_changes = [
        (2 + n, date(2025, 3, 1 + n), value) for n, value in enumerate((110, 200, 201))
    ]
    assert ingest_and_get_alerts((1, date(2025, 1, 31), 100), *march_changes) == {
        (100, 110),
        (110, 200),
    }
    assert ingest_and_get_alerts((6, date(2025, 2, 9), 50)) == {(50, 110), (110, 200)}
    assert ingest_and_get_alerts((8, date(2025, 2, 9), 109)) == {(100, 109), (110, 200)}
    assert ingest_and_get_alerts((7, date(2025, 2, 9), 1)) == {(100, 109), (110, 200)}


def test_late_message_merges_two_session_windows(warehouse, inbox):
    def ingest_and_get_session_sizes(*hours: int) -> list[int]:
        inbox.land(
            [
                make_message(
                    hour, None, arrived_at=utc(2025, 10, 31, 18) + timedelta(hours=hour)
                )
                for hour in hours
            ]
        )
        inbox.run(monitors.start_outage_monitor)
        return [
            row.messages
            for row in warehouse[schemas.FEED_SPELLS]
            .read()
            .orderBy("first_at")
            .collect()
        ]

    assert ingest_and_get_session_sizes(0, 6, 18) == [2, 1]
    assert ingest_and_get_session_sizes(12, 18) == [4]


def count_written_rows(warehouse: Warehouse) -> Counter:
    """Return the cumulative number of rows written to each table."""
    row_counts = Counter()
    for file in Path(warehouse.root).glob("*/data/**/*.parquet"):
        row_counts[file.relative_to(warehouse.root).parts[0]] += pq.read_metadata(
            file
        ).num_rows
    return row_counts


@pytest.mark.parametrize(
    "start, arguments, most_rows",
    [
        (sinks.start_document_ingest, (), {"streamed_rates": 12}),
        (sinks.start_staging_sink, (), {"staged_rates": 12}),
        (sinks.start_replica, (utc(2020, 1, 1),), {"rate_replica": 12}),
        (sinks.start_mirror, (), {"live_mirror": 12}),
        (live.start_live_alerts, (), {"live_alert_values": 12, "live_alerts": 24}),
        (
            live.start_live_mart,
            (date(2025, 1, 1),),
            {"live_mart_values": 12, "live_means": 12, "live_mart": 60},
        ),
    ],
)
def test_small_batch_across_all_months_writes_only_affected_rows(
    spark, warehouse, start, arguments, most_rows
):
    days = [date(2025, month, day) for month in range(1, 13) for day in range(1, 6)]
    history = [
        make_rate(day, f"C{code}", (100 + code) * day.day)
        for day in days
        for code in range(50)
    ]
    corrections = [make_rate(day, "C7", 1) for day in days[2::5]]
    inbox = MicroBatchSource(
        warehouse,
        (
            schemas.RATE_DOCUMENTS
            if start is sinks.start_document_ingest
            else schemas.RATE_CHANGES
        ),
    )
    rows = [
        make_message(n, make_envelope("u", n, row))
        | fetch(n, make_document(entry(row["char_code"], row["value"])), **row)
        for n, row in enumerate(history + corrections)
    ]
    snapshot_args = (
        [frame(spark, schemas.RAW_RATES, [])] if start is sinks.start_replica else []
    )
    for batch_rows in (rows[: len(history)], rows[len(history) :]):
        counts_before = count_written_rows(warehouse)
        inbox.land(batch_rows)
        inbox.run(start, *snapshot_args, *arguments)
    rows_written = count_written_rows(warehouse) - counts_before
    assert (
        counts_before.total() >= len(history)
        and rows_written.keys() == most_rows.keys()
        and rows_written <= Counter(most_rows)
    )


@pytest.mark.parametrize(
    "start", [monitors.start_throughput_monitor, monitors.start_outage_monitor]
)
def test_late_message_recomputes_only_affected_hour(inbox, monkeypatch, start):
    def make_message_at_hour(offset: int, hour: int) -> dict:
        return make_message(
            offset, None, arrived_at=utc(2025, 10, 1) + timedelta(hours=hour)
        )

    original_upsert, upsert_counts = Table.upsert, []
    monkeypatch.setattr(
        Table,
        "upsert",
        lambda table, hourly_df: upsert_counts.append(
            original_upsert(table, hourly_df).rows
        ),
    )
    inbox.land(
        [make_message_at_hour(hour, hour) for hour in range(500)],
        [make_message_at_hour(900, 3), make_message_at_hour(901, 500)],
    )
    inbox.run(start)
    assert upsert_counts == [500, 2]


def make_message_for_table(offset: int, schema: str, table: str, value: int) -> dict:
    envelope_json = make_envelope(
        "u", 1, make_rate(date(2025, 6, 1), "AAA", value), compact=True
    )
    return make_message(
        offset,
        envelope_json.replace('"raw"', json.dumps(schema)).replace(
            '"daily_rates"', json.dumps(table)
        ),
    )


def test_staging_sink_loads_configured_source_table(warehouse, inbox):
    inbox.land(
        [
            make_message_for_table(1, "o'b\\x", "Fx", 1),
            make_message_for_table(2, "raw", "daily_rates", 2),
        ]
    )
    inbox.run(
        sinks.start_staging_sink,
        options=StreamOptions(source=SourceTable("o'b\\x", "Fx")),
    )
    assert to_multiset(warehouse[schemas.STAGED_RATES].read(), "value") == {(1,): 1}
    assert to_multiset(
        warehouse[schemas.DEAD_LETTERS].read(), "log_offset", "reason"
    ) == {(2, "out_of_scope"): 1}


def test_routes_each_source_table_to_its_own_staging_table(warehouse, inbox):
    source_tables = [
        SourceTable("a.b", "c"),
        SourceTable("a", "b.c"),
        SourceTable("A", "../b.c"),
    ]
    rows = [
        make_message_for_table(n, *(*source_tables, ("a", "B.C"))[n % 4], n)
        for n in range(24)
    ] + [make_message(99, "{}")]
    inbox.run_with_a_stop(
        rows,
        sinks.staging_of(source_tables[1]),
        sinks.start_multi_table_sink,
        source_tables,
    )
    staged_values = [
        to_multiset(warehouse[sinks.staging_of(source)].read(), "value")
        for source in source_tables
    ]
    assert staged_values == [{(value,): 1} for value in (20, 21, 22)]
    assert to_multiset(warehouse[schemas.SKIPPED_MESSAGES].read(), "source_table") == {
        ("B.C",): 6
    }
    assert to_multiset(warehouse[schemas.DEAD_LETTERS].read(), "log_offset") == {
        (99,): 1
    }


def test_sink_rejects_target_with_mismatched_schema(spark, warehouse, inbox):
    mismatched_spec = schemas.TableSpec(schemas.STAGED_RATES.name, schemas.RATE_COLUMNS)
    warehouse[mismatched_spec].replace(frame(spark, mismatched_spec, []))
    with pytest.raises(SchemaMismatch):
        inbox.run(sinks.start_staging_sink)
