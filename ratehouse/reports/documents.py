"""Reports on the contents and load results of fetched and archived documents."""

from datetime import date

from pyspark.sql import DataFrame

from ratehouse.functions.documents import (
    decoded_length,
    document_date,
    format_request_date,
)
from ratehouse.functions.sql import struct_of
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.merge import last_per_key
from ratehouse.operators.series import Series, lag_struct
from ratehouse.schemas import BOARD_DAY_KEY, RATE_ATTRIBUTES, RATE_COLUMNS, RATE_KEY
from ratehouse.views.fetches import (
    IS_HTTP_SUCCESS,
    FETCH_ORDER,
    IS_VALID_FETCH,
    find_days_without_payload,
    validate_fetches,
    is_bad,
    with_document,
    with_entries,
)

_ATTRIBUTES = struct_of(RATE_ATTRIBUTES)


def compute_document_sizes(fetches: DataFrame) -> DataFrame:
    """Return each fetch's size in bytes and characters, whether it is well-formed and, if so, its entry count."""
    documents = with_document(fetches).withColumn(
        "char_count", decoded_length("payload")
    )
    return documents.selectExpr(
        "fetch_id",
        *BOARD_DAY_KEY,
        "bigint(length(payload)) AS byte_count",
        "char_count",
        "document IS NOT NULL AS well_formed",
        "bigint(array_size(document.entries)) AS entry_count",
    )


def explode_document_entries(fetches: DataFrame) -> DataFrame:
    """Explode parseable fetches into one row per entry, flagging invalid entries so valid ones can be recovered."""
    parsed = with_entries(fetches, IS_HTTP_SUCCESS).where("entries IS NOT NULL")
    deduplicated = parsed.select("fetch_id", "rate_date", "entries").dropDuplicates(
        ["fetch_id"]
    )
    entries = deduplicated.selectExpr("fetch_id", "rate_date", "inline(entries)")
    return entries.selectExpr(
        "fetch_id", "entry_no", *RATE_COLUMNS, f"{is_bad()} AS is_bad"
    )


def find_days_to_refetch(
    fetches: DataFrame, payloads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return (board, date) pairs with no stored payload or valid fetch, with a summary of their fetch attempts."""
    attempts = aggregate_by(
        validate_fetches(fetches)
        .select(*BOARD_DAY_KEY, *FETCH_ORDER, "http_status", "reason")
        .distinct(),
        BOARD_DAY_KEY,
        "count(*) AS attempts",
        f"bool_or({IS_VALID_FETCH}) AS is_covered",
        "max(struct(fetched_at, fetch_id, http_status)) AS latest",
    )
    return (
        find_days_without_payload(payloads, start_date, end_date, fetches)
        .join(attempts, list(BOARD_DAY_KEY), "left")
        .where("is_covered IS NOT TRUE")
        .withColumn("date_req", format_request_date("rate_date"))
        .selectExpr(
            *BOARD_DAY_KEY,
            "date_req",
            "nvl(attempts, 0) AS attempts",
            "latest.fetched_at AS last_fetched_at",
            "latest.http_status AS last_status",
        )
    )


def count_defaulted_fields(fetches: DataFrame) -> DataFrame:
    """Count defaulted fields and overwritten duplicate codes in valid fetches, per board and month."""
    document_stats = (
        validate_fetches(fetches)
        .where(IS_VALID_FETCH)
        .selectExpr(
            "fetch_id",
            "board_id",
            "trunc(rate_date, 'month') AS month_start",
            "size(entries) AS entries",
            "size(filter(entries, entry -> entry.value_defaulted)) AS value_defaults",
            "size(filter(entries, entry -> entry.nominal_defaulted)) AS nominal_defaults",
            "size(entries) - size(array_distinct(entries.char_code)) AS overwritten",
        )
    )
    return aggregate_by(
        document_stats.distinct(),
        ["board_id", "month_start"],
        "count(*) AS documents",
        "count_if(entries = 0) AS empty_documents",
        *(
            f"sum({name}) AS {name}"
            for name in ("entries", "value_defaults", "nominal_defaults", "overwritten")
        ),
    )


def reconcile_archive(payloads: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Return archived rates that are missing or different in the raw table. Only invalid entries are skipped."""
    order_by = ("load_ts", "board_id", "entry_no")
    entries = (
        with_entries(payloads)
        .selectExpr(*BOARD_DAY_KEY, "load_ts", "inline(entries)")
        .where(f"NOT ({is_bad()})")
    )
    archived = last_per_key(
        entries.selectExpr(*RATE_KEY, *order_by, f"{_ATTRIBUTES} AS archived"),
        RATE_KEY,
        order_by,
    )
    return (
        archived.join(
            raw_rates.selectExpr(*RATE_KEY, f"{_ATTRIBUTES} AS stored"),
            list(RATE_KEY),
            "left",
        )
        .where("NOT archived <=> stored")
        .selectExpr(
            *RATE_KEY,
            "board_id",
            "if(stored IS NULL, 'missing', 'differs') AS finding",
            "archived.value AS archive_value",
            "stored.value AS raw_value",
        )
    )


def find_invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Return archived payloads that loaded no rates, classified as 'malformed', 'empty' or 'bad_entries'."""
    entry_counts = with_entries(payloads).selectExpr(
        *BOARD_DAY_KEY,
        "array_size(entries) AS entry_count",
        f"array_size(filter(entries, entry -> {is_bad('entry.')})) AS bad_entries",
    )
    fault_expr = """
        CASE WHEN entry_count IS NULL THEN 'malformed'
             WHEN entry_count = 0 THEN 'empty'
             WHEN bad_entries > 0 THEN 'bad_entries'
        END"""
    return entry_counts.selectExpr("*", f"{fault_expr} AS fault").where(
        "fault IS NOT NULL"
    )


def find_misdated_documents(fetches: DataFrame) -> DataFrame:
    """Return parseable fetches whose document date does not match the requested date.

    Each is classified as 'undated', 'weekend' (Friday's document returned for that weekend) or 'mismatch'.
    """
    kind_expr = """
        CASE WHEN document_date IS NULL THEN 'undated'
             WHEN weekday(document_date) = 4 AND days_old IN (1, 2) THEN 'weekend'
             ELSE 'mismatch'
        END"""
    return (
        with_document(fetches, IS_HTTP_SUCCESS)
        .withColumn("document_date", document_date("document.date"))
        .where("document IS NOT NULL AND NOT document_date <=> rate_date")
        .selectExpr(
            "fetch_id",
            *BOARD_DAY_KEY,
            "document_date",
            "datediff(rate_date, document_date) AS days_old",
        )
        .distinct()
        .selectExpr("*", f"{kind_expr} AS kind")
    )


def diff_successive_fetches(fetches: DataFrame) -> DataFrame:
    """Return the codes added, removed or changed between consecutive valid fetches of the same board and date."""
    valid_fetches = (
        validate_fetches(fetches)
        .where(IS_VALID_FETCH)
        .select(*BOARD_DAY_KEY, *FETCH_ORDER, "entries")
    )
    series = Series.unbounded(
        valid_fetches.dropDuplicates(["fetch_id"]), BOARD_DAY_KEY, FETCH_ORDER
    )
    pair_key = ("fetch_id", "prev_fetch_id", *BOARD_DAY_KEY)
    old_and_new_entries = (
        series.look(earlier=lag_struct("fetch_id", "entries"))
        .rows.where("earlier.entries <> entries")
        .selectExpr("*", "earlier.fetch_id AS prev_fetch_id")
        .selectExpr(
            *pair_key,
            "stack(2, false, earlier.entries, true, entries) AS (is_new, entries)",
        )
        .selectExpr(*pair_key, "is_new", "inline(entries)")
    )
    codes = aggregate_by(
        old_and_new_entries,
        [*pair_key, "char_code"],
        f"max_by({_ATTRIBUTES}, entry_no) FILTER (WHERE NOT is_new) AS old",
        f"max_by({_ATTRIBUTES}, entry_no) FILTER (WHERE is_new) AS new",
    )
    return codes.where("NOT old <=> new").selectExpr(
        "fetch_id",
        "char_code",
        "prev_fetch_id",
        *BOARD_DAY_KEY,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind",
        "old.value AS old_value",
        "new.value AS new_value",
    )
