"""Change log reports on source table history and message delivery.

A frequently updated rate can be a hot key that accounts for much of the log. To handle this skew, every report
either aggregates before the shuffle or processes hot keys in segments.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ratehouse.functions.dates import (
    date_key,
    epoch_millis,
    millis_to_timestamp,
    millis_to_utc_date,
)
from ratehouse.functions.envelopes import (
    DAILY_RATES,
    allow_duplicate_json_keys,
    matches_source_table,
    has_standard_layout,
    is_json_integer,
    is_json_number,
    json_object,
    json_text,
)
from ratehouse.functions.sql import struct_of
from ratehouse.operators.frames import evaluate_once, aggregate_by
from ratehouse.operators.merge import diff_snapshots
from ratehouse.operators.series import (
    Series,
    lead_struct,
    preceding_max,
    lag_struct,
    find_consecutive_runs,
)
from ratehouse.schemas import RATE, RATE_ATTRIBUTES, RATE_COLUMNS, RATE_KEY
from ratehouse.views.changes import (
    COMMIT_ORDER,
    LOG_ORDER,
    Scope,
    deduplicate_changes,
    get_latest_changes,
    get_upsert_messages,
    get_valid_messages,
)

_VALUE_BY_COMMIT = struct_of([*COMMIT_ORDER, "value"])


def unwrap_envelopes(change_log: DataFrame) -> DataFrame:
    """Return one typed row per valid message. A redelivered change appears once per log position."""
    messages = get_valid_messages(change_log).withColumn(
        "changed_at", millis_to_timestamp("ts_ms")
    )
    return messages.selectExpr(
        *LOG_ORDER, "feed", "op", "lsn", "changed_at", *RATE_COLUMNS
    ).distinct()


def _build_field_check_sql(field_name: str, sql_type: str) -> str:
    field_sql = f"image['{field_name}']"
    is_text = f"{json_text(field_sql)} IS NOT NULL"
    is_number = is_json_number(field_sql)
    has_expected_type = {"string": is_text, RATE: is_number}.get(
        sql_type, is_json_integer(field_sql)
    )
    problem_sql = f"""
        CASE WHEN {field_sql} IS NULL THEN 'absent'
             WHEN is_variant_null({field_sql}) THEN 'null'
             WHEN NOT ({has_expected_type}) THEN 'wrong_type'
        END"""
    return f"struct('{field_name}' AS field_name, {problem_sql} AS problem)"


def detect_schema_drift(
    change_log: DataFrame, scope: Scope = (DAILY_RATES,)
) -> DataFrame:
    """Count schema violations in captured row images by field and problem, with first and last arrival times."""
    field_checks_sql = ", ".join(
        _build_field_check_sql(*column) for column in RATE_COLUMNS.items()
    )
    unknown_fields_sql = f"array_except(map_keys(image), array{tuple(RATE_COLUMNS)})"
    problems_sql = f"""concat(
        filter(array({field_checks_sql}), field -> field.problem IS NOT NULL),
        transform({unknown_fields_sql}, name -> struct(name AS field_name, 'unknown' AS problem)))"""
    schema = "struct<source: struct<schema: variant, table: variant>, after: map<string, variant>>"
    in_scope = matches_source_table(
        scope, json_text("sent.source.schema"), json_text("sent.source.table")
    )
    nonstandard_messages = change_log.where(
        f"NOT {has_standard_layout('record_value')}"
    )
    allow_duplicate_json_keys(change_log.sparkSession)
    messages = evaluate_once(
        nonstandard_messages, "sent", expr(json_object("record_value", schema))
    ).where(in_scope)
    after_images = messages.withColumn("image", col("sent.after")).where(
        "image IS NOT NULL"
    )
    return aggregate_by(
        after_images.selectExpr(
            *LOG_ORDER, "arrived_at", f"inline({problems_sql})"
        ).distinct(),
        ["field_name", "problem"],
        "count(*) AS messages",
        "min(arrived_at) AS first_seen",
        "max(arrived_at) AS last_seen",
    )


def find_stale_replays(change_log: DataFrame) -> DataFrame:
    """Return upserts delivered after a newer one for the same key. If `is_last`, a log-order sink keeps stale data."""
    upserts = (
        get_upsert_messages(change_log)
        .select(*RATE_KEY, *COMMIT_ORDER, "value")
        .distinct()
    )
    series = Series.unbounded(upserts, RATE_KEY, LOG_ORDER).look(
        newer=preceding_max(_VALUE_BY_COMMIT), successor=lead_struct("lsn")
    )
    return series.rows.where("lsn < newer.lsn").selectExpr(
        *LOG_ORDER,
        *RATE_KEY,
        "lsn",
        "newer.lsn AS newer_lsn",
        "value AS stale_value",
        "newer.value AS newer_value",
        "successor IS NULL AS is_last",
    )


def compare_feed_coverage(
    change_log: DataFrame, feed_a: str = "feed_a", feed_b: str = "feed_b"
) -> DataFrame:
    """Count the changes delivered by one or both feeds, and the duplicate deliveries, per UTC commit date."""
    feed_messages = change_log.where(change_log.feed.isin(feed_a, feed_b)).withColumn(
        "from_a", change_log.feed == feed_a
    )
    messages = (
        get_valid_messages(feed_messages)
        .where("op <> 'r'")
        .select(*RATE_KEY, *COMMIT_ORDER, "ts_ms", "from_a")
    )
    changes = aggregate_by(
        messages.distinct(),
        [*RATE_KEY, "lsn"],
        "min(ts_ms) AS ts_ms",
        "count_if(from_a) AS by_a",
        "count_if(NOT from_a) AS by_b",
    )
    return aggregate_by(
        changes,
        [millis_to_utc_date("ts_ms").alias("commit_date")],
        "count(*) AS changes",
        "count_if(by_a > 0 AND by_b > 0) AS in_both",
        "count_if(by_b = 0) AS only_a",
        "count_if(by_a = 0) AS only_b",
        "sum(by_a + by_b - 1) AS extra_deliveries",
    )


def build_revision_history(change_log: DataFrame) -> DataFrame:
    """Return each rate's value history with validity intervals (SCD Type 2). The value is null while deleted."""
    changes = deduplicate_changes(get_valid_messages(change_log), "ts_ms", "value")
    versions = find_consecutive_runs(
        Series.unbounded(changes, RATE_KEY, ["lsn"]), ["value"], ahead=["ts_ms"]
    )
    return versions.withColumns(
        {
            "valid_from": millis_to_timestamp("ts_ms"),
            "valid_to": millis_to_timestamp("next_run.ts_ms"),
        }
    ).selectExpr(
        *RATE_KEY,
        "run_no AS version",
        "value",
        "run_length AS writes",
        "lsn AS first_lsn",
        "valid_from",
        "valid_to",
    )


def get_snapshot_as_of(change_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rates as committed just before `as_of`, and whether each is now 'same', 'revised' or 'deleted'."""
    latest_change_sql = f"max({_VALUE_BY_COMMIT})"
    states = aggregate_by(
        get_valid_messages(change_log),
        RATE_KEY,
        f"({latest_change_sql} FILTER (WHERE ts_ms < {epoch_millis(as_of)})).value AS value_then",
        f"{latest_change_sql}.value AS value_now",
    )
    status_sql = "CASE WHEN value_now IS NULL THEN 'deleted' WHEN value_now <> value_then THEN 'revised' ELSE 'same' END"
    return states.where("value_then IS NOT NULL").selectExpr(
        "*", f"{status_sql} AS fate"
    )


def find_lost_changes(
    change_log: DataFrame, source_snapshot: DataFrame, as_of: datetime
) -> DataFrame:
    """Find missing changes by replaying the log up to `as_of` and diffing against the source snapshot at that time."""
    committed = get_valid_messages(change_log).where(f"ts_ms < {epoch_millis(as_of)}")
    replayed_snapshot = get_latest_changes(committed, "op", *RATE_ATTRIBUTES).where(
        "op <> 'd'"
    )
    return diff_snapshots(
        replayed_snapshot, source_snapshot, RATE_KEY, RATE_ATTRIBUTES
    ).selectExpr(
        *RATE_KEY,
        "CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' ELSE 'delete' END AS lost",
        "before_value AS log_value",
        "after_value AS source_value",
    )


def summarise_churn(change_log: DataFrame) -> DataFrame:
    """Count each currency's changes by operation type, along with its no-op updates."""

    def deduplicate_deliveries(df: DataFrame) -> DataFrame:
        return deduplicate_changes(df, *df.drop(*RATE_KEY, *COMMIT_ORDER).columns)

    messages = get_valid_messages(change_log).select(
        *RATE_KEY, *COMMIT_ORDER, "op", *RATE_ATTRIBUTES
    )
    series = Series.unbounded(messages, RATE_KEY, ["lsn"])
    return aggregate_by(
        series.look_at_distinct(
            deduplicate_deliveries, before=lag_struct(*RATE_ATTRIBUTES)
        ),
        ["char_code"],
        "count_if(before IS NULL) AS rate_dates",
        "count_if(op = 'r') AS snapshots",
        "count_if(op = 'c') AS creates",
        "count_if(op = 'u') AS updates",
        "count_if(op = 'd') AS deletes",
        f"count_if(op = 'u' AND before = {struct_of(RATE_ATTRIBUTES)}) AS idle_updates",
    )


def find_unapplied_deletes(
    change_log: DataFrame, rates: DataFrame, facts: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return cleansed rates whose latest change is a delete, flagging those that are also in the fact table."""
    deletes = get_latest_changes(get_valid_messages(change_log), "op", "ts_ms").where(
        "op = 'd'"
    )
    return (
        rates.select(*RATE_KEY, "value")
        .join(deletes, list(RATE_KEY))
        .withColumns(
            {
                "rate_date_key": date_key("rate_date"),
                "deleted_at": millis_to_timestamp("ts_ms"),
            }
        )
        .join(currencies.select("char_code", "currency_key"), "char_code", "left")
        .join(
            facts.selectExpr("*", "true AS in_facts"),
            ["rate_date_key", "currency_key"],
            "left",
        )
        .selectExpr(
            *RATE_KEY,
            "value",
            "lsn AS delete_lsn",
            "deleted_at",
            "in_facts IS NOT NULL AS in_facts",
        )
    )
