"""Ingest fetched documents into the raw layer."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from ratehouse.functions.dates import timestamp_literal
from ratehouse.functions.documents import decode_payload
from ratehouse.operators.frames import ensure_parallelism
from ratehouse.operators.merge import last_per_key
from ratehouse.schemas import (
    BOARD_DAY_KEY,
    QUARANTINED_FETCHES,
    RATE_DOCUMENTS,
    RAW_PAYLOADS,
    RAW_RATES,
)
from ratehouse.session import write_scratch_table, run_concurrently
from ratehouse.sources.table import WriteResult
from ratehouse.views.fetches import (
    FETCH_ORDER,
    IS_PARSEABLE,
    IS_VALID_FETCH,
    validate_fetches,
    is_bad,
    get_latest_rates,
)
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The number of entries parsed from distinct valid fetches, and the write result for each table."""

    parsed_rows: int
    payloads: WriteResult
    rates: WriteResult
    quarantined: WriteResult


def filter_by_requested_date(
    fetches: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter fetches to an inclusive range of requested dates. Either bound may be None."""
    if start_date:
        fetches = fetches.where(f"rate_date >= DATE'{start_date}'")
    if end_date:
        fetches = fetches.where(f"rate_date <= DATE'{end_date}'")
    return fetches


def parse_and_materialise(fetches: DataFrame) -> DataFrame:
    """Parse and validate fetches, materialising the result so that several tables can be loaded without reparsing."""
    return write_scratch_table(validate_fetches(ensure_parallelism(fetches)), "fetches")


def archive_payloads(
    warehouse: Warehouse, parseable_fetches: DataFrame, run_time: datetime
) -> WriteResult:
    """Upsert the decoded payload of the latest parseable fetch for each board and day."""
    latest_fetches = last_per_key(
        parseable_fetches.select(*BOARD_DAY_KEY, *FETCH_ORDER, "payload"),
        BOARD_DAY_KEY,
        FETCH_ORDER,
    )
    return warehouse[RAW_PAYLOADS].upsert(
        latest_fetches.withColumns(
            {
                "payload": decode_payload("payload"),
                "load_ts": timestamp_literal(run_time),
            }
        )
    )


def load_rates(
    warehouse: Warehouse, parsed_fetches: DataFrame, run_time: datetime
) -> WriteResult:
    """Upsert rates from valid fetches, setting `load_ts` to the run time even if a rate is unchanged."""
    return warehouse[RAW_RATES].upsert(
        get_latest_rates(parsed_fetches).withColumn(
            "load_ts", timestamp_literal(run_time)
        )
    )


def quarantine_fetches(warehouse: Warehouse, parsed_fetches: DataFrame) -> WriteResult:
    """Quarantine each invalid fetch once, with its raw payload, reason, bad entry count and first bad entry."""
    bad_entry_numbers_sql = f"filter(entries, entry -> {is_bad('entry.')}).entry_no"
    invalid_fetches = parsed_fetches.where(f"NOT {IS_VALID_FETCH}").selectExpr(
        *RATE_DOCUMENTS.columns,
        "reason",
        f"bigint(array_size({bad_entry_numbers_sql})) AS bad_entries",
        f"array_min({bad_entry_numbers_sql}) AS first_bad_entry",
    )
    return warehouse[QUARANTINED_FETCHES].insert_absent(invalid_fetches.distinct())


def load_raw_layer(
    warehouse: Warehouse, parsed_fetches: DataFrame, run_time: datetime
) -> IngestReport:
    """Archive parseable fetches, load rates from valid fetches and quarantine invalid ones."""
    entry_counts = (
        parsed_fetches.where(IS_VALID_FETCH)
        .selectExpr("fetch_id", "size(entries.entry_no) AS entries")
        .distinct()
    )
    report = IngestReport(
        *run_concurrently(
            lambda: entry_counts.selectExpr("nvl(sum(entries), 0)").first()[0],
            lambda: archive_payloads(
                warehouse, parsed_fetches.where(IS_PARSEABLE), run_time
            ),
            lambda: load_rates(warehouse, parsed_fetches, run_time),
            lambda: quarantine_fetches(warehouse, parsed_fetches),
        )
    )
    log.info("Loaded the raw layer: %s", report)
    return report


def ingest_documents(
    warehouse: Warehouse,
    fetches: DataFrame,
    run_time: datetime,
    start_date: date | None = None,
    end_date: date | None = None,
) -> IngestReport:
    """Run the daily load, optionally limited to fetches whose requested date is in the given range."""
    return load_raw_layer(
        warehouse,
        parse_and_materialise(filter_by_requested_date(fetches, start_date, end_date)),
        run_time,
    )
