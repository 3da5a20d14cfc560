"""Schemas, keys and storage layout for every table. The library never infers a schema."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

_AUDIT_COLUMNS = (
    "load_ts",
    "event_ts",
    "created_at",
    "refreshed_at",
    "effective_from",
    "effective_to",
)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Table definition: name, columns and their SQL types, primary key and storage layout.

    `month` is a SQL expression for a row's yyyymm partition; if omitted, the table is unpartitioned.
    Rows with the same `cluster_by` values are colocated within their partition. `unique` lists additional
    unique keys.

    Setting `newest_by` makes the table *versioned*: a key can be appended repeatedly and is deduplicated on read.
    Readers get the latest version ordered by `newest_by`, with the minimum of each `earliest` column across
    versions. Keys whose latest version does not satisfy `live_if` are filtered out.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    month: str | None = None
    cluster_by: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    newest_by: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()
    live_if: str = "true"

    @property
    def required(self) -> list[str]:
        """Non-nullable columns of a warehouse layer: all except the audit dates and timestamps."""
        return [name for name in self.columns if name not in _AUDIT_COLUMNS]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def in_months(self, months: Collection[int]) -> str:
        """Return a SQL predicate matching rows in the given month partitions."""
        return (
            f"({self.month}) IN ({', '.join(map(str, months))})" if months else "false"
        )


def _month_key_sql(day: str) -> str:
    return f"year({day}) * 100 + month({day})"


def _versioned_rates_spec(
    name: str, columns: Mapping[str, str], *newest_by: str, **spec_kwargs
) -> TableSpec:
    return TableSpec(
        name, columns, RATE_KEY, _RATE_MONTH, newest_by=newest_by, **spec_kwargs
    )


RATE = "decimal(18,4)"
RATE_KEY = ("rate_date", "char_code")
RATE_COLUMNS = {
    "rate_date": "date",
    "char_code": "string",
    "val_id": "string",
    "num_code": "string",
    "nominal": "int",
    "name": "string",
    "value": RATE,
}
RATE_ATTRIBUTES = tuple(name for name in RATE_COLUMNS if name not in RATE_KEY)
CURRENCY_ATTRIBUTES = {
    "num_code": "string",
    "val_id": "string",
    "name": "string",
    "nominal": "int",
}
LOG_POSITION = {"log_offset": "bigint", "log_partition": "int"}
BOARD_DAY_KEY = ("board_id", "rate_date")
_RATE_MONTH = _month_key_sql("rate_date")

# Documents and the raw layer

RATE_DOCUMENTS = TableSpec(
    "rate_documents",
    {
        "fetch_id": "bigint",
        "board_id": "bigint",
        "rate_date": "date",
        "fetched_at": "timestamp",
        "http_status": "int",
        "payload": "binary",
    },
    key=("fetch_id",),
)
RAW_PAYLOADS = TableSpec(
    "raw_payloads",
    {
        "board_id": "bigint",
        "rate_date": "date",
        "payload": "string",
        "load_ts": "timestamp",
    },
    key=BOARD_DAY_KEY,
    month=_RATE_MONTH,
)
RAW_RATES = TableSpec(
    "raw_rates",
    {**RATE_COLUMNS, "load_ts": "timestamp"},
    key=RATE_KEY,
    month=_RATE_MONTH,
)
QUARANTINED_FETCHES = TableSpec(
    "quarantined_fetches",
    {
        **RATE_DOCUMENTS.columns,
        "reason": "string",
        "bad_entries": "bigint",
        "first_bad_entry": "int",
    },
    key=("fetch_id",),
)
BACKFILL_OUTCOMES = TableSpec(
    "backfill_outcomes",
    {
        "board_id": "bigint",
        "rate_date": "date",
        "status": "string",
        "tries": "int",
        "fetch_id": "bigint",
        "row_count": "bigint",
    },
    key=BOARD_DAY_KEY,
)

# Change logs

RATE_CHANGES = TableSpec(
    "rate_changes",
    {
        **LOG_POSITION,
        "feed": "string",
        "arrived_at": "timestamp",
        "record_key": "string",
        "record_value": "string",
    },
    key=tuple(LOG_POSITION),
)
PUBLISHED_CHANGES = TableSpec(
    "published_changes",
    {**RATE_CHANGES.columns, "publication": "int", "fetch_id": "bigint"},
)
DERIVED_CHANGES = TableSpec(
    "derived_changes", {"record_key": "string", "record_value": "string"}
)
DEAD_LETTERS = TableSpec(
    "dead_letters", {**RATE_CHANGES.columns, "reason": "string"}, RATE_CHANGES.key
)
SKIPPED_MESSAGES = TableSpec(
    "skipped_messages",
    {**LOG_POSITION, "source_schema": "string", "source_table": "string"},
    RATE_CHANGES.key,
)
RATE_MIRROR = TableSpec("rate_mirror", {**RATE_COLUMNS, "lsn": "bigint"}, key=RATE_KEY)

# Staging and the cleansed layer

STG_RATES = TableSpec(
    "stg_rates", {"event_ts": "timestamp", **RATE_COLUMNS}, key=RATE_KEY
)
STAGED_RATES = _versioned_rates_spec(
    "staged_rates",
    {**STG_RATES.columns, **LOG_POSITION},
    *LOG_POSITION,
    earliest=("event_ts",),
)
REJECTED_STAGING = TableSpec("rejected_staging", STG_RATES.columns)
ODS_RATES = TableSpec("ods_rates", RAW_RATES.columns, key=RATE_KEY, month=_RATE_MONTH)

# Star schema

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "month_start": "date",
        "year_num": "int",
        "month_num": "int",
    },
    key=("date_key",),
    unique=(("full_date",),),
)
DIM_CURRENCY = TableSpec(
    "dim_currency",
    {
        "currency_key": "bigint",
        "char_code": "string",
        **CURRENCY_ATTRIBUTES,
        "effective_from": "date",
        "effective_to": "date",
    },
    key=("currency_key",),
    unique=(("char_code",),),
)
FACT_RATES = TableSpec(
    "fact_rates",
    {
        "rate_date_key": "bigint",
        "currency_key": "bigint",
        "rate_value": RATE,
        "load_ts": "timestamp",
    },
    key=("rate_date_key", "currency_key"),
    month="rate_date_key div 100",
    cluster_by=("currency_key",),
)
OUT_OF_RANGE_RATES = TableSpec("out_of_range_rates", RATE_COLUMNS, key=RATE_KEY)
OUT_OF_RANGE_FACTS = TableSpec(
    "out_of_range_facts", FACT_RATES.columns, key=FACT_RATES.key
)

# Mart and alerts

MART_TOP_RATES = TableSpec(
    "mart_top_rates",
    {
        "month_start": "date",
        "char_code": "string",
        "avg_rate": RATE,
        "rank_in_month": "int",
        "refreshed_at": "timestamp",
    },
    key=("month_start", "char_code"),
    month=_month_key_sql("month_start"),
)
RATE_ALERTS = TableSpec(
    "rate_alerts",
    {
        "alert_id": "bigint",
        "rate_date": "date",
        "char_code": "string",
        "change_pct": "decimal(12,4)",
        "prev_value": RATE,
        "new_value": RATE,
        "created_at": "timestamp",
    },
    key=("alert_id",),
)
OVERSIZED_JUMPS = TableSpec(
    "oversized_jumps",
    {
        "rate_date": "date",
        "char_code": "string",
        "change_pct": "decimal(24,4)",
        "prev_value": RATE,
        "new_value": RATE,
    },
    key=RATE_KEY,
)

# Constraints, repairs and conversions

REFUSED_ROWS = TableSpec(
    "refused_rows", {"table_name": "string", "broken": "string", "row_json": "string"}
)
ORPHANED_FACTS = TableSpec("orphaned_facts", FACT_RATES.columns, key=FACT_RATES.key)
REPAIR_JOURNAL = TableSpec(
    "repair_journal",
    {
        "run_time": "timestamp",
        "table_name": "string",
        "date_key": "bigint",
        "char_code": "string",
        "action": "string",
        "old_value": RATE,
        "new_value": RATE,
    },
    key=("run_time", "table_name", "date_key", "char_code"),
)
LEDGER = TableSpec(
    "ledger",
    {
        "entry_id": "bigint",
        "char_code": "string",
        "booking_date": "date",
        "amount": "decimal(18,2)",
    },
)
_CONVERSION_COLUMNS = {
    "rate_date": "date",
    "value": RATE,
    "nominal": "int",
    "home_amount": "decimal(38,4)",
    "status": "string",
}
CONVERTED_LEDGER = TableSpec(
    "converted_ledger", {**LEDGER.columns, **_CONVERSION_COLUMNS}
)

# Tables maintained by streaming jobs

_COMMIT_COLUMNS = {"lsn": "bigint", **LOG_POSITION}
STREAMED_RATES = _versioned_rates_spec(
    "streamed_rates",
    {**RATE_COLUMNS, "fetch_id": "bigint", "fetched_at": "timestamp"},
    "fetched_at",
    "fetch_id",
)
RATE_REPLICA = _versioned_rates_spec(
    "rate_replica", {**RATE_COLUMNS, **_COMMIT_COLUMNS}, *_COMMIT_COLUMNS
)
LIVE_MIRROR = _versioned_rates_spec(
    "live_mirror", {**RATE_REPLICA.columns, "op": "string"}, *_COMMIT_COLUMNS
)
_CHANGE_COLUMNS = {
    "op": "string",
    "lsn": "bigint",
    "changed_at": "timestamp",
    **RATE_COLUMNS,
}
CLEAN_CHANGES = TableSpec("clean_changes", _CHANGE_COLUMNS, month=_RATE_MONTH)

_LATEST_VALUE_COLUMNS = {
    "rate_date": "date",
    "char_code": "string",
    "value": RATE,
    **_COMMIT_COLUMNS,
}
LIVE_ALERT_VALUES = _versioned_rates_spec(
    "live_alert_values", _LATEST_VALUE_COLUMNS, *_COMMIT_COLUMNS
)
LIVE_ALERTS = _versioned_rates_spec(
    "live_alerts",
    {
        "rate_date": "date",
        "char_code": "string",
        "prev_date": "date",
        "change_pct": "decimal(24,4)",
        "prev_value": RATE,
        "new_value": RATE,
        "revision": "bigint",
    },
    "revision",
    live_if="change_pct IS NOT NULL",
)
LIVE_MART_VALUES = _versioned_rates_spec(
    "live_mart_values", _LATEST_VALUE_COLUMNS, *_COMMIT_COLUMNS
)
LIVE_MEANS = TableSpec(
    "live_means",
    {
        "month_start": "date",
        "char_code": "string",
        "mean": "decimal(38,14)",
        "rate_count": "bigint",
        "revision": "bigint",
    },
    key=MART_TOP_RATES.key,
    month=MART_TOP_RATES.month,
    newest_by=("revision",),
)
LIVE_MART = TableSpec(
    "live_mart",
    {
        "month_start": "date",
        "char_code": "string",
        "avg_rate": RATE,
        "rate_count": "bigint",
        "rank_in_month": "int",
    },
    key=MART_TOP_RATES.key,
    month=MART_TOP_RATES.month,
)

_ARRIVAL_COLUMNS = {
    **LOG_POSITION,
    "feed": "string",
    "arrived_at": "timestamp",
    "epoch_hour": "bigint",
}
_ARRIVAL_MONTH = _month_key_sql("date_from_unix_date(int(floor(epoch_hour / 24)))")
METERED_MESSAGES = TableSpec(
    "metered_messages",
    {**_ARRIVAL_COLUMNS, "op": "string", "lag_ms": "bigint"},
    RATE_CHANGES.key,
    _ARRIVAL_MONTH,
)
FEED_THROUGHPUT = TableSpec(
    "feed_throughput",
    {
        "feed": "string",
        "window_start": "timestamp",
        "messages": "bigint",
        "invalid": "bigint",
        "deletes": "bigint",
        "max_lag_ms": "bigint",
    },
    key=("feed", "window_start"),
)
SEEN_MESSAGES = TableSpec(
    "seen_messages", _ARRIVAL_COLUMNS, RATE_CHANGES.key, _ARRIVAL_MONTH
)
_ACTIVITY_COLUMNS = {
    "feed": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "messages": "bigint",
}
FEED_HOURS = TableSpec(
    "feed_hours",
    {**_ACTIVITY_COLUMNS, "epoch_hour": "bigint"},
    key=("feed", "epoch_hour"),
)
FEED_SPELLS = TableSpec(
    "feed_spells",
    {**_ACTIVITY_COLUMNS, "silent_since": "timestamp"},
    key=("feed", "first_at"),
)
