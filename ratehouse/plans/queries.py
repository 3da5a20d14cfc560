"""Batch jobs exposed as named queries over a directory of input tables.

Each query runs its job in a new scratch warehouse seeded from those tables and returns the job's output.
"""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratehouse import schemas
from ratehouse.defaults import (
    FIRST_DAY,
    FIRST_RUN_DATE,
    LAST_ALERT_RUN,
    LAST_DAY,
    RUN_DATE,
    RUN_TIME,
    TOPIC_PREFIX,
)
from ratehouse.functions.dates import millis_to_utc_date
from ratehouse.operators.frames import ensure_parallelism, aggregate_by
from ratehouse.plans import (
    alerts,
    backfill,
    capture,
    change_log,
    cleanse,
    constraints,
    daily,
    ingest,
    mart,
    repair,
    replay,
    topic,
)
from ratehouse.sources.inputs import read_input
from ratehouse.views.changes import parse_messages
from ratehouse.views.fetches import IS_HTTP_SUCCESS, validate_fetches, with_document
from ratehouse.views.star import STAR_TABLES, Star
from ratehouse.warehouse import Warehouse

_RAW_LAYER = (schemas.RAW_PAYLOADS, schemas.RAW_RATES)
_DOWNSTREAM_TABLES = (
    schemas.ODS_RATES,
    *STAR_TABLES,
    schemas.MART_TOP_RATES,
    schemas.RATE_ALERTS,
)


def _reports_to_df(spark: SparkSession, reports: list) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(map(asdict, reports))))


def _union_mart_and_alerts(warehouse: Warehouse) -> DataFrame:
    top_rates = warehouse[schemas.MART_TOP_RATES].read()
    rate_alerts = warehouse[schemas.RATE_ALERTS].read()
    return (
        top_rates.selectExpr(
            "'top5'",
            "month_start",
            "char_code",
            "avg_rate",
            "rank_in_month",
            "refreshed_at",
        )
        .union(
            rate_alerts.selectExpr(
                "'alert'", "rate_date", "char_code", "change_pct", "NULL", "created_at"
            )
        )
        .toDF("kind", "report_date", "char_code", "figure", "rank_in_month", "run_date")
        .withColumn("run_date", millis_to_utc_date("unix_millis(run_date)"))
    )


def daily_rates_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending fetches and return the raw rates table."""
    warehouse = Warehouse.scratch(spark, data_dir, *_RAW_LAYER)
    ingest.ingest_documents(
        warehouse, read_input(spark, data_dir, schemas.RATE_DOCUMENTS), RUN_TIME
    )
    return warehouse[schemas.RAW_RATES].read()


def payload_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest parseable fetch for each board and day and return the payload archive."""
    warehouse = Warehouse.scratch(spark, data_dir, schemas.RAW_PAYLOADS)
    fetches = with_document(
        ensure_parallelism(read_input(spark, data_dir, schemas.RATE_DOCUMENTS)),
        IS_HTTP_SUCCESS,
    )
    ingest.archive_payloads(warehouse, fetches.where("document IS NOT NULL"), RUN_TIME)
    return warehouse[schemas.RAW_PAYLOADS].read()


def fetch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches rejected by the daily load, each with its first rejection reason."""
    warehouse = Warehouse.scratch(spark)
    ingest.quarantine_fetches(
        warehouse,
        validate_fetches(
            ensure_parallelism(read_input(spark, data_dir, schemas.RATE_DOCUMENTS))
        ),
    )
    return (
        warehouse[schemas.QUARANTINED_FETCHES]
        .read()
        .drop("fetched_at", "http_status", "payload")
    )


def catchup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each board and day that has no stored document and return the outcomes."""
    warehouse = Warehouse.scratch(spark, data_dir, *_RAW_LAYER)
    backfill.backfill_missing_days(
        warehouse,
        read_input(spark, data_dir, schemas.RATE_DOCUMENTS),
        RUN_TIME,
        FIRST_DAY,
        LAST_DAY,
    )
    return warehouse[schemas.BACKFILL_OUTCOMES].read()


def change_capture_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the change feed: a snapshot of the raw rates followed by the daily load's writes."""
    warehouse = Warehouse.scratch(spark, data_dir, schemas.RAW_RATES)
    parsed_fetches = validate_fetches(
        ensure_parallelism(read_input(spark, data_dir, schemas.RATE_DOCUMENTS))
    )
    capture.publish_writes(warehouse, parsed_fetches, RUN_TIME)
    return capture.read_published_messages(warehouse)


def change_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured changes as keyed records for a three-partition topic, numbered in commit order."""
    return topic.publish_changes(
        ensure_parallelism(read_input(spark, data_dir, schemas.RATE_CHANGES)),
        TOPIC_PREFIX,
    ).records


def table_diff_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creates, updates and deletes needed to sync the cleansed layer with the raw rates."""
    ods_rates, raw_rates = (
        read_input(spark, data_dir, spec)
        for spec in (schemas.ODS_RATES, schemas.RAW_RATES)
    )
    return capture.publish_snapshot_diff(
        Warehouse.scratch(spark), ods_rates, raw_rates, RUN_TIME
    )


def change_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change messages that cannot be staged, each with its first rejection reason."""
    warehouse = Warehouse.scratch(spark)
    change_log.write_dead_letters(
        warehouse,
        parse_messages(
            ensure_parallelism(read_input(spark, data_dir, schemas.RATE_CHANGES))
        ),
    )
    return (
        warehouse[schemas.DEAD_LETTERS]
        .read()
        .select(*schemas.LOG_POSITION, "feed", "reason", "record_value")
    )


def changes_apply_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a mirror of the source table rebuilt from its change log, with deletes applied."""
    warehouse = Warehouse.scratch(spark)
    change_log.rebuild_mirror(
        warehouse, ensure_parallelism(read_input(spark, data_dir, schemas.RATE_CHANGES))
    )
    return warehouse[schemas.RATE_MIRROR].read()


def ods_upsert_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into the cleansed layer and return the resulting table."""
    warehouse = Warehouse.scratch(spark, data_dir, schemas.ODS_RATES)
    cleanse.merge_staging(
        warehouse, read_input(spark, data_dir, schemas.STG_RATES), RUN_TIME
    )
    return warehouse[schemas.ODS_RATES].read()


def top_five_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top five currencies by average rate for each of the last five months and return the mart."""
    warehouse = Warehouse.scratch(spark, data_dir, *STAR_TABLES, schemas.MART_TOP_RATES)
    mart.refresh_mart(warehouse, RUN_TIME)
    return warehouse[schemas.MART_TOP_RATES].read()


def jump_alerts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing alerts for rate increases of five percent or more and return the alert log."""
    warehouse = Warehouse.scratch(spark, data_dir, *STAR_TABLES, schemas.RATE_ALERTS)
    alerts.append_alerts(warehouse, RUN_TIME)
    return warehouse[schemas.RATE_ALERTS].read()


def incremental_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the alerts triggered by facts loaded since the last alert run."""
    warehouse = Warehouse.scratch(spark, data_dir, *STAR_TABLES, schemas.RATE_ALERTS)
    report = alerts.append_incremental_alerts(
        warehouse, RUN_TIME, last_run=LAST_ALERT_RUN
    )
    return report.alerts.select(
        *schemas.RATE_KEY, "cause", "change_pct", "prev_value", "new_value"
    )


def warehouse_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging through the cleansed layer into the star schema and return per-table load metrics."""
    warehouse = Warehouse.scratch(spark, data_dir, schemas.ODS_RATES, *STAR_TABLES)
    load_reports = daily.run_warehouse_load(
        warehouse, read_input(spark, data_dir, schemas.STG_RATES), RUN_TIME
    )
    return _reports_to_df(spark, load_reports)


def marts_and_alerts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job and return total and written row counts per month for the mart and the alert log."""
    warehouse = Warehouse.scratch(
        spark, data_dir, *STAR_TABLES, schemas.MART_TOP_RATES, schemas.RATE_ALERTS
    )
    return daily.run_reporting(warehouse, RUN_TIME)


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline with only the raw layer seeded and return the mart and alerts."""
    warehouse = Warehouse.scratch(spark, data_dir, *_RAW_LAYER)
    daily.run_daily_pipeline(
        warehouse, read_input(spark, data_dir, schemas.RATE_DOCUMENTS), RUN_TIME
    )
    return _union_mart_and_alerts(warehouse).drop("run_date")


def scheduled_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily runs, each using only the changes that had arrived by then, and return the mart and alerts."""
    warehouse = Warehouse.scratch(spark)
    rate_changes = ensure_parallelism(read_input(spark, data_dir, schemas.RATE_CHANGES))
    replay.replay_runs(warehouse, rate_changes, FIRST_RUN_DATE, RUN_DATE)
    return _union_mart_and_alerts(warehouse)


def constrained_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input counts and constraint results per table. A single violation rejects that table's entire load."""
    specs = (*_RAW_LAYER, schemas.STG_RATES, *_DOWNSTREAM_TABLES)
    inputs_by_table = {spec: read_input(spark, data_dir, spec) for spec in specs}
    return _reports_to_df(
        spark, constraints.validate_and_load(Warehouse.scratch(spark), inputs_by_table)
    )


def warehouse_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleansed layer, facts, mart and alerts with the raw rates and return the repair journal."""
    warehouse = Warehouse.scratch(spark, data_dir, *_DOWNSTREAM_TABLES)
    return repair.repair_warehouse(
        warehouse, read_input(spark, data_dir, schemas.RAW_RATES), RUN_TIME
    )
