"""Named queries that run the streaming jobs over a directory of input tables.

Each query processes all available input in a new scratch warehouse and returns the stream's output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratehouse import schemas
from ratehouse.defaults import REPLICATED_TABLES, RUN_DATE, SNAPSHOT_TIME
from ratehouse.operators.frames import union_by_name
from ratehouse.plans.mart import get_window_start
from ratehouse.sources.inputs import read_input, stream_input
from ratehouse.streaming import live, monitors, sinks
from ratehouse.warehouse import Warehouse


def _stream_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, schemas.RATE_CHANGES)


def stream_documents_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates from all valid fetches, each with its source fetch."""
    warehouse = Warehouse.scratch(spark)
    sinks.start_document_ingest(
        warehouse, stream_input(spark, data_dir, schemas.RATE_DOCUMENTS)
    ).awaitTermination()
    return warehouse[schemas.STREAMED_RATES].read()


def stream_changes_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table: the latest row for each rate in log order, ignoring deletes."""
    warehouse = Warehouse.scratch(spark)
    sinks.start_staging_sink(
        warehouse, _stream_change_log(spark, data_dir)
    ).awaitTermination()
    return warehouse[schemas.STAGED_RATES].read().drop(*schemas.LOG_POSITION)


def stream_multi_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the staging tables for several source tables that share one change log."""
    warehouse = Warehouse.scratch(spark)
    sinks.start_multi_table_sink(
        warehouse, _stream_change_log(spark, data_dir), REPLICATED_TABLES
    ).awaitTermination()
    return union_by_name(
        warehouse[sinks.staging_of(source)]
        .read()
        .withColumns(
            {"source_schema": lit(source.schema), "source_table": lit(source.table)}
        )
        for source in REPLICATED_TABLES
    ).select("source_schema", "source_table", *schemas.RATE_COLUMNS)


def stream_snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica bootstrapped from the raw rates and updated with the changes committed since that snapshot."""
    warehouse = Warehouse.scratch(spark)
    snapshot_df = read_input(spark, data_dir, schemas.RAW_RATES)
    sinks.start_replica(
        warehouse, _stream_change_log(spark, data_dir), snapshot_df, SNAPSHOT_TIME
    ).awaitTermination()
    return (
        warehouse[schemas.RATE_REPLICA]
        .read()
        .selectExpr(*schemas.RATE_COLUMNS, "lsn AS last_lsn")
    )


def stream_changes_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a live mirror of the source table that, unlike staging, applies deletes and ignores stale replays."""
    warehouse = Warehouse.scratch(spark)
    sinks.start_mirror(
        warehouse, _stream_change_log(spark, data_dir)
    ).awaitTermination()
    return sinks.read_mirrored_rates(warehouse)


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log deduplicated across all feeds and their retries."""
    warehouse = Warehouse.scratch(spark)
    sinks.start_clean_log(
        warehouse, _stream_change_log(spark, data_dir)
    ).awaitTermination()
    return warehouse[schemas.CLEAN_CHANGES].read()


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for increases of at least 5% that still apply after all corrections and late-arriving rates."""
    warehouse = Warehouse.scratch(spark)
    live.start_live_alerts(
        warehouse, _stream_change_log(spark, data_dir)
    ).awaitTermination()
    return warehouse[schemas.LIVE_ALERTS].read().drop("revision")


def stream_monthly_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five currencies by rate for each recent month, using the latest values in the change log."""
    warehouse = Warehouse.scratch(spark)
    live.start_live_mart(
        warehouse, _stream_change_log(spark, data_dir), get_window_start(RUN_DATE)
    ).awaitTermination()
    return warehouse[schemas.LIVE_MART].read()


def stream_feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, invalid and delete message counts and the maximum replication lag per feed and hour."""
    warehouse = Warehouse.scratch(spark)
    monitors.start_throughput_monitor(
        warehouse, _stream_change_log(spark, data_dir)
    ).awaitTermination()
    return warehouse[schemas.FEED_THROUGHPUT].read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's activity sessions and the gaps of more than six hours between them."""
    warehouse = Warehouse.scratch(spark)
    monitors.start_outage_monitor(
        warehouse, _stream_change_log(spark, data_dir)
    ).awaitTermination()
    return warehouse[schemas.FEED_SPELLS].read()
