"""Streaming jobs that monitor the health of the change feeds.

Both monitors persist the messages they have seen and use them to recompute the hours affected by each batch.
Data is always pre-aggregated to one row per feed and hour before it is grouped by feed alone.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse import schemas
from ratehouse.functions.dates import HOUR_MS, epoch_hour
from ratehouse.operators.frames import ensure_parallelism, aggregate_by
from ratehouse.session import checkpoint
from ratehouse.sources.table import Table
from ratehouse.streaming.runner import Source, StreamOptions, start_stream
from ratehouse.views.changes import LAG_MS, IS_VALID, parse_messages
from ratehouse.warehouse import Warehouse

SESSION_GAP = timedelta(hours=6)


def _remember(seen_table: Table, batch_df: DataFrame) -> DataFrame:
    """Insert the batch's new messages and return all stored messages for the hours it affects."""
    messages_df = (
        batch_df.withColumn("epoch_hour", epoch_hour("arrived_at"))
        .selectExpr(*seen_table.spec.columns)
        .distinct()
    )
    if seen_table.is_empty:
        seen_table.append(messages_df)
        return seen_table.read()
    messages_df = checkpoint(messages_df)
    affected_hours = [
        str(hour) for (hour,) in messages_df.select("epoch_hour").distinct().collect()
    ]
    hour_filter = (
        f"epoch_hour IN ({', '.join(affected_hours)})" if affected_hours else "false"
    )
    write_result = seen_table.insert_absent(messages_df, among=hour_filter)
    return seen_table.read(write_result.months).where(hour_filter)


def start_throughput_monitor(
    warehouse: Warehouse, log: Source, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Track total, invalid and delete message counts and the maximum lag per feed and UTC hour."""
    seen_table = warehouse[schemas.METERED_MESSAGES]
    throughput_table = warehouse[schemas.FEED_THROUGHPUT]

    def process_batch(batch_df: DataFrame) -> None:
        message_metrics_df = parse_messages(
            ensure_parallelism(batch_df), [options.source]
        ).selectExpr(
            *batch_df.columns,
            f"if({IS_VALID}, op, NULL) AS op",
            f"if({IS_VALID}, {LAG_MS}, NULL) AS lag_ms",
        )
        hourly_df = aggregate_by(
            _remember(seen_table, message_metrics_df),
            ["feed", "epoch_hour"],
            "count(*) AS messages",
            "count_if(op IS NULL) AS invalid",
            "count_if(op = 'd') AS deletes",
            "max(lag_ms) AS max_lag_ms",
        )
        throughput_table.upsert(
            hourly_df.selectExpr(
                "*", f"timestamp_millis(epoch_hour * {HOUR_MS}) AS window_start"
            )
        )

    return start_stream(warehouse, "throughput_monitor", log, process_batch, options)


def _sessionise(hourly_df: DataFrame, longest_silence: timedelta) -> DataFrame:
    """Merge each feed's active hours into sessions. A gap within one hour is always too short to end a session."""
    feed_window = "OVER (PARTITION BY feed ORDER BY first_at)"
    gap_micros = "unix_micros(first_at) - unix_micros(silent_since)"
    is_session_start = f"{gap_micros} > {longest_silence // timedelta(microseconds=1)}"
    sessionised_df = hourly_df.selectExpr(
        "*", f"lag(last_at) {feed_window} AS silent_since"
    ).selectExpr("*", f"count_if({is_session_start}) {feed_window} AS spell")
    return aggregate_by(
        sessionised_df,
        ["feed", "spell"],
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "sum(messages) AS messages",
        "min_by(silent_since, first_at) AS silent_since",
    )


def start_outage_monitor(
    warehouse: Warehouse,
    log: Source,
    longest_silence: timedelta = SESSION_GAP,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Track each feed's activity sessions, separated by gaps longer than `longest_silence`."""
    if longest_silence < timedelta(hours=1):
        raise ValueError(
            "Activity is recorded by the hour, so the longest silence must be an hour or more."
        )
    seen_table, hourly_table, sessions_table = (
        warehouse[spec]
        for spec in (schemas.SEEN_MESSAGES, schemas.FEED_HOURS, schemas.FEED_SPELLS)
    )

    def process_batch(batch_df: DataFrame) -> None:
        activity_aggs = (
            "min(arrived_at) AS first_at",
            "max(arrived_at) AS last_at",
            "count(*) AS messages",
        )
        hourly_table.upsert(
            aggregate_by(
                _remember(seen_table, batch_df), ["feed", "epoch_hour"], *activity_aggs
            )
        )
        sessions_table.replace(_sessionise(hourly_table.read(), longest_silence))

    return start_stream(warehouse, "outage_monitor", log, process_batch, options)
