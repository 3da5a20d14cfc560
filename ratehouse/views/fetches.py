"""Parse fetched documents into typed entries.

A fetch is *parseable* if the publisher returned a 2xx status and well-formed XML. An entry is *invalid* if a text
field is missing or its value cannot be parsed. A parseable fetch with no invalid entries is *valid*, and rates are
loaded only from valid fetches. Rates always use the requested date, never the date in the document.

Duplicate fetch rows are parsed like any other; callers deduplicate after projecting to fewer columns.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, explode, expr

from ratehouse.functions.dates import date_range
from ratehouse.functions.documents import (
    parse_document,
    cast_entries,
    configure_arrow_batch_size,
)
from ratehouse.operators.frames import evaluate_once, union_by_name, aggregate_by
from ratehouse.operators.merge import last_per_key
from ratehouse.schemas import BOARD_DAY_KEY, RATE_COLUMNS, RATE_KEY

FETCH_ORDER = ("fetched_at", "fetch_id")
WRITE_ORDER = (*FETCH_ORDER, "entry_no")
IS_HTTP_SUCCESS = "http_status BETWEEN 200 AND 299"
IS_PARSEABLE = "entries.entry_no IS NOT NULL"
IS_VALID_FETCH = "reason IS NULL"


def is_bad(prefix: str = "") -> str:
    """Build a SQL predicate that is true if any required entry field, qualified by `prefix`, is null."""
    return " OR ".join(
        f"{prefix}{name} IS NULL"
        for name in ("val_id", "num_code", "char_code", "name", "value")
    )


def with_document(df: DataFrame, parse_condition: str = "true") -> DataFrame:
    """Parse each payload into an untyped `document` column, which is null if the XML is malformed."""
    configure_arrow_batch_size(df.sparkSession)
    return evaluate_once(
        df, "document", parse_document(expr(f"if({parse_condition}, payload, NULL)"))
    )


def with_entries(df: DataFrame, parse_condition: str = "true") -> DataFrame:
    """Parse each payload into a typed `entries` column, which is null if the XML is malformed."""
    documents_df = with_document(df, parse_condition)
    return evaluate_once(
        documents_df, "entries", cast_entries("document.entries")
    ).drop("document")


def validate_fetches(fetches_df: DataFrame) -> DataFrame:
    """Add each fetch's `entries` (null unless parseable) and its first validation error as `reason`."""
    reason_sql = f"""
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN NOT {IS_HTTP_SUCCESS} THEN 'http_error'
             WHEN entries IS NULL THEN 'malformed'
             WHEN exists(entries, entry -> entry.value IS NULL) THEN 'bad_value'
             WHEN exists(entries, entry -> {is_bad("entry.")}) THEN 'missing_field'
        END"""
    return with_entries(fetches_df, IS_HTTP_SUCCESS).selectExpr(
        "*", f"{reason_sql} AS reason"
    )


def explode_rate_writes(validated_df: DataFrame) -> DataFrame:
    """Explode valid fetches into one row per entry, with the rate and write-order columns."""
    entries_df = validated_df.where(IS_VALID_FETCH).selectExpr(
        *FETCH_ORDER, "rate_date", "inline(entries)"
    )
    return entries_df.selectExpr(*RATE_COLUMNS, *WRITE_ORDER)


def get_latest_rates(validated_df: DataFrame) -> DataFrame:
    """Return the latest rate for each date and currency code, across all boards."""
    return last_per_key(explode_rate_writes(validated_df), RATE_KEY, WRITE_ORDER)


def find_days_without_payload(
    payloads_df: DataFrame,
    start_date: date,
    end_date: date,
    *extra_board_dfs: DataFrame,
) -> DataFrame:
    """Return each board and date in the range with no stored payload. `extra_board_dfs` add boards not yet stored."""
    board_days_df = union_by_name(
        [
            payloads_df.select(*BOARD_DAY_KEY),
            *(df.select("board_id") for df in extra_board_dfs),
        ]
    )
    in_period = f"rate_date BETWEEN DATE'{start_date}' AND DATE'{end_date}'"
    boards_df = aggregate_by(
        board_days_df,
        ["board_id"],
        f"collect_set(rate_date) FILTER (WHERE {in_period}) AS stored_days",
    )
    missing_dates = array_except(date_range(start_date, end_date), "stored_days")
    return boards_df.select("board_id", explode(missing_dates).alias("rate_date"))
