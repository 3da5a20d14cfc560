"""Command-line interface: run a batch or streaming job against a warehouse, or a named query against input tables."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratehouse import schemas
from ratehouse.catalog import get_named_queries
from ratehouse.functions.dates import as_utc
from ratehouse.functions.envelopes import DAILY_RATES, SourceTable
from ratehouse.functions.rates import JUMP_THRESHOLD
from ratehouse.plans import (
    alerts,
    backfill,
    constraints,
    conversion,
    daily,
    facts,
    ingest,
    mart,
    repair,
    replay,
    replication,
    topic,
)
from ratehouse.session import build_session
from ratehouse.sources.inputs import read_input, stream_input
from ratehouse.sources.jdbc import Database
from ratehouse.sources.kafka import stream_topic
from ratehouse.sources.landing import land_documents, read_landed
from ratehouse.sources.publisher import Publisher
from ratehouse.streaming import live, monitors, sinks
from ratehouse.streaming.runner import StreamOptions
from ratehouse.warehouse import Warehouse

_SEEDABLE_TABLES = {
    spec.name: spec for spec in daily.LAYERS if spec is not schemas.STAGED_RATES
}
_TABLES = {
    spec.name: spec
    for spec in vars(schemas).values()
    if isinstance(spec, schemas.TableSpec)
}
# Maps input tables to the warehouse tables that replace them when --input is omitted.
_SCOPED_TABLE_SPECS = {
    schemas.STG_RATES: schemas.STAGED_RATES,
    schemas.RATE_CHANGES: schemas.PUBLISHED_CHANGES,
}

_OPTIONS = {
    "warehouse": dict(required=True, help="folder of the warehouse"),
    "input": dict(
        help="folder of input tables; without it, a job reads the warehouse's own"
    ),
    "seed": dict(
        nargs="+",
        default=[],
        choices=_SEEDABLE_TABLES,
        metavar="TABLE",
        help="tables that start from --input",
    ),
    "run-time": dict(
        type=datetime.fromisoformat,
        help="time of the run, by default now; UTC unless it says otherwise",
    ),
    "landing": dict(help="read fetches from this folder of landed XML files"),
    "first-day": dict(
        type=date.fromisoformat, required=True, help="first requested date"
    ),
    "last-day": dict(
        type=date.fromisoformat, required=True, help="last requested date"
    ),
    "threshold": dict(
        type=Decimal,
        default=JUMP_THRESHOLD,
        help="rise that raises an alert, as a fraction",
    ),
    "url": dict(
        required=True, help="the publisher's address, with {board_id} and {date_req}"
    ),
    "boards": dict(
        nargs="+", type=int, default=[], help="boards that have no stored document yet"
    ),
    "source": dict(
        type=Path,
        required=True,
        help="JSON file with the source database's url and properties",
    ),
    "target": dict(
        type=Path,
        required=True,
        help="JSON file with the target database's url and properties",
    ),
    "every": dict(
        help="keep running with one batch per interval, such as '1 minute'; else stop when caught up"
    ),
    "batch-size": dict(type=int, help="bytes of files, or Kafka messages, per batch"),
    "kafka": dict(
        nargs=2, metavar=("BROKERS", "TOPIC"), help="read the change log from Kafka"
    ),
    "captured": dict(
        nargs=2,
        default=DAILY_RATES,
        metavar=("SCHEMA", "TABLE"),
        help="the table that the log captures",
    ),
    "scope": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("SCHEMA", "TABLE"),
        help="a source table; repeatable",
    ),
    "tasks": dict(
        type=int,
        default=Publisher.tasks,
        help="tasks that ask the publisher at the same time",
    ),
    "into": dict(required=True, help="folder in which to land one XML file per fetch"),
    "tables": dict(
        nargs="+",
        default=[],
        choices=_TABLES,
        metavar="TABLE",
        help="names of warehouse tables",
    ),
    "prefix": dict(required=True, help="start of the topic's name"),
    "brokers": dict(
        help="Kafka brokers to send the records to; without them, the records are only shown"
    ),
    "first-run": dict(
        type=date.fromisoformat, required=True, help="date of the first daily run"
    ),
    "last-run": dict(
        type=date.fromisoformat, required=True, help="date of the last daily run"
    ),
    "snapshot-time": dict(
        type=datetime.fromisoformat, required=True, help="when the raw rates were taken"
    ),
}
_JOB_OPTIONS = ("warehouse", "input", "seed", "run-time")
_LOAD_OPTIONS = (*_JOB_OPTIONS, "landing", "first-day", "last-day")
_STREAM_OPTIONS = (*_JOB_OPTIONS, "every", "batch-size")
_LOG_OPTIONS = (*_STREAM_OPTIONS, "kafka", "captured")


class _RunContext:
    """Resolves the warehouse and input sources from the options of a single CLI invocation."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.time = as_utc(args.run_time or datetime.now(timezone.utc))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self.args.warehouse,
            self.args.input,
            map(_SEEDABLE_TABLES.get, self.args.seed),
        )

    @property
    def days(self) -> tuple[date, date]:
        return self.args.first_day, self.args.last_day

    @property
    def captured(self) -> SourceTable:
        return SourceTable(*getattr(self.args, "captured", DAILY_RATES))

    @property
    def scope(self) -> list[SourceTable]:
        return [SourceTable(*names) for names in self.args.scope]

    def table(self, spec: schemas.TableSpec) -> DataFrame:
        if self.args.input:
            return read_input(self.spark, self.args.input, spec)
        return self.warehouse[_SCOPED_TABLE_SPECS.get(spec, spec)].read()

    def fetches(self) -> DataFrame:
        return (
            read_landed(self.spark, self.args.landing)
            if self.args.landing
            else self.table(schemas.RATE_DOCUMENTS)
        )

    def database(self, config_path: Path) -> Database:
        return Database(self.spark, **json.loads(config_path.read_text()))

    def stream(
        self,
        start_query: Callable,
        *query_args,
        spec: schemas.TableSpec = schemas.RATE_CHANGES,
    ) -> None:
        if getattr(self.args, "kafka", None):
            source_df = stream_topic(self.spark, *self.args.kafka, self.args.batch_size)
        elif self.args.input:
            source_df = stream_input(
                self.spark, self.args.input, spec, self.args.batch_size
            )
        else:
            source_df = self.warehouse[_SCOPED_TABLE_SPECS.get(spec, spec)].stream(
                self.args.batch_size
            )
        options = StreamOptions(self.args.every, source=self.captured)
        start_query(
            self.warehouse, source_df, *query_args, options=options
        ).awaitTermination()


_COMMANDS: dict[str, tuple[Callable[[_RunContext], object], Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable:
    def register(
        job: Callable[[_RunContext], object],
    ) -> Callable[[_RunContext], object]:
        _COMMANDS[name] = job, options
        return job

    return register


@_register_command(
    "fetch", *_JOB_OPTIONS, "first-day", "last-day", "url", "boards", "tasks"
)
def _fetch(run: _RunContext) -> object:
    """Fetch documents from the publisher that are missing from the archive."""
    publisher = Publisher(run.args.url, tasks=run.args.tasks)
    return backfill.fetch_missing_days(
        run.warehouse, publisher, *run.days, run.args.boards
    )


@_register_command("land", *_JOB_OPTIONS, "into")
def _land(run: _RunContext) -> object:
    """Write each fetch response to the landing directory as an XML file."""
    return land_documents(run.table(schemas.RATE_DOCUMENTS), run.args.into)


@_register_command("ingest", *_LOAD_OPTIONS)
def _ingest(run: _RunContext) -> object:
    """Load fetched documents into the raw layer."""
    return ingest.ingest_documents(run.warehouse, run.fetches(), run.time, *run.days)


@_register_command("backfill", *_LOAD_OPTIONS)
def _backfill(run: _RunContext) -> object:
    """Backfill (board, date) pairs that have no stored document, with one retry each."""
    return (
        backfill.backfill_missing_days(
            run.warehouse, run.fetches(), run.time, *run.days
        )
        .groupBy("status")
        .count()
    )


@_register_command("load", *_JOB_OPTIONS)
def _load(run: _RunContext) -> object:
    """Load staging data through the cleansed layer into the star schema."""
    return daily.run_warehouse_load(
        run.warehouse, run.table(schemas.STG_RATES), run.time
    )


@_register_command("merge-facts", *_JOB_OPTIONS)
def _merge_facts(run: _RunContext) -> object:
    """Incrementally merge recently loaded rates into the fact table."""
    return facts.merge_recent_rates(run.warehouse, run.time).groupBy("action").count()


@_register_command("report", *_JOB_OPTIONS, "threshold")
def _refresh_reports(run: _RunContext) -> object:
    """Refresh the mart, then append alerts."""
    return daily.run_reporting(run.warehouse, run.time, run.args.threshold).orderBy(
        "month_start"
    )


@_register_command("recent-alerts", *_JOB_OPTIONS, "threshold")
def _append_recent_alerts(run: _RunContext) -> object:
    """Append alerts triggered by facts loaded since the last alert run."""
    return alerts.append_incremental_alerts(
        run.warehouse, run.time, run.args.threshold
    ).alerts


@_register_command("daily", *_LOAD_OPTIONS, "threshold")
def _run_daily(run: _RunContext) -> object:
    """Run the end-to-end daily pipeline, from fetched documents to the mart and alerts."""
    fetches_df = ingest.filter_by_requested_date(run.fetches(), *run.days)
    return daily.run_daily_pipeline(
        run.warehouse, fetches_df, run.time, run.args.threshold
    )


@_register_command("load-checked", *_JOB_OPTIONS, "tables")
def _load_validated(run: _RunContext) -> object:
    """Overwrite tables from their inputs, rejecting any table with a constraint violation."""
    input_dfs = {spec: run.table(spec) for spec in map(_TABLES.get, run.args.tables)}
    return constraints.validate_and_load(run.warehouse, input_dfs)


@_register_command("repair", *_JOB_OPTIONS)
def _repair(run: _RunContext) -> object:
    """Reconcile all downstream layers with the raw rates and record the changes in the journal."""
    journal_df = repair.repair_warehouse(
        run.warehouse, run.table(schemas.RAW_RATES), run.time
    )
    return journal_df.groupBy("table_name", "action").count()


@_register_command("replay", *_JOB_OPTIONS, "first-run", "last-run", "threshold")
def _replay(run: _RunContext) -> None:
    """Rebuild the mart and the alert log by replaying daily runs over the change log."""
    change_log_df = run.table(schemas.RATE_CHANGES)
    replay.replay_runs(
        run.warehouse,
        change_log_df,
        run.args.first_run,
        run.args.last_run,
        run.args.threshold,
    )


@_register_command("convert", *_JOB_OPTIONS)
def _convert(run: _RunContext) -> object:
    """Convert the `ledger` table to the home currency using the warehouse's cleansed rates."""
    return conversion.convert_ledger(
        run.warehouse,
        run.table(schemas.LEDGER),
        run.warehouse[schemas.ODS_RATES].read(),
    )


@_register_command("publish-topic", *_JOB_OPTIONS, "prefix", "brokers", "captured")
def _publish_topic(run: _RunContext) -> object:
    """Publish change events to a Kafka topic, in commit order for each rate."""
    change_log_df = run.table(schemas.RATE_CHANGES)
    return topic.publish_changes(
        change_log_df, run.args.prefix, run.args.brokers, run.captured
    ).records


@_register_command("compact", *_JOB_OPTIONS, "tables", "scope")
def _compact(run: _RunContext) -> None:
    """Compact the given tables and the staging tables for --scope. Their streams must be stopped first."""
    for spec in (*map(_TABLES.get, run.args.tables), *map(sinks.staging_of, run.scope)):
        run.warehouse[spec].compact(max_folders=1)


@_register_command("replicate", "run-time", "source", "target")
def _replicate(run: _RunContext) -> object:
    """Load the target database's star schema from the source database's cleansed layer."""
    return replication.replicate(
        run.database(run.args.source), run.database(run.args.target), run.time
    )


@_register_command("stream-documents", *_STREAM_OPTIONS)
def _stream_upsert_documents(run: _RunContext) -> None:
    """Upsert rates from fetched documents as they arrive."""
    run.stream(sinks.start_document_ingest, spec=schemas.RATE_DOCUMENTS)


@_register_command("stream-staging", *_LOG_OPTIONS)
def _stream_staging(run: _RunContext) -> None:
    """Upsert the change log into staging."""
    run.stream(sinks.start_staging_sink)


@_register_command("stream-tables", *_STREAM_OPTIONS, "kafka", "scope")
def _stream_tables(run: _RunContext) -> None:
    """Upsert changes from multiple source tables into one staging table per source."""
    run.stream(sinks.start_multi_table_sink, run.scope or [DAILY_RATES])


@_register_command("stream-replica", *_LOG_OPTIONS, "snapshot-time")
def _stream_replica(run: _RunContext) -> None:
    """Bootstrap a replica from a snapshot of the raw rates, then apply the change log."""
    run.stream(
        sinks.start_replica, run.table(schemas.RAW_RATES), run.args.snapshot_time
    )


@_register_command("stream-mirror", *_LOG_OPTIONS)
def _stream_mirror(run: _RunContext) -> None:
    """Mirror the source table by applying change events, including deletes."""
    run.stream(sinks.start_mirror)


@_register_command("stream-clean-log", *_LOG_OPTIONS)
def _stream_deduplicated_log(run: _RunContext) -> None:
    """Maintain a deduplicated change log."""
    run.stream(sinks.start_clean_log)


@_register_command("stream-alerts", *_LOG_OPTIONS, "threshold")
def _stream_alerts(run: _RunContext) -> None:
    """Maintain a live table of rate increase alerts."""
    run.stream(live.start_live_alerts, run.args.threshold)


@_register_command("stream-mart", *_LOG_OPTIONS)
def _stream_mart(run: _RunContext) -> None:
    """Maintain the monthly top-five mart from the change log."""
    run.stream(live.start_live_mart, mart.get_window_start(run.time.date()))


@_register_command("stream-throughput", *_LOG_OPTIONS)
def _stream_throughput(run: _RunContext) -> None:
    """Track hourly throughput metrics for each feed."""
    run.stream(monitors.start_throughput_monitor)


@_register_command("stream-outages", *_LOG_OPTIONS)
def _stream_outages(run: _RunContext) -> None:
    """Track each feed's activity sessions for outage monitoring."""
    run.stream(monitors.start_outage_monitor)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query, leaving its input as it is."
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument("--input", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    for name, (job, options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            command_parser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "seed", None) and not args.input:
        parser.error("--seed needs --input")
    if args.command == "list":
        print(
            "\n".join(
                f"{name}: {query.__doc__}"
                for name, query in get_named_queries().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    spark = spark or build_session()
    if args.command == "query":
        result = get_named_queries()[args.name](spark, args.input)
    else:
        job, _ = _COMMANDS[args.command]
        result = job(_RunContext(spark, args))

    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
