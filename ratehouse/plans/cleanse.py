"""Merge staging into the cleansed layer."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ratehouse.functions.dates import timestamp_literal
from ratehouse.functions.sql import all_not_null
from ratehouse.operators.merge import last_per_key
from ratehouse.schemas import (
    ODS_RATES,
    RATE_COLUMNS,
    RATE_KEY,
    REJECTED_STAGING,
    STG_RATES,
)
from ratehouse.session import run_concurrently
from ratehouse.sources.table import WriteResult
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

# Break ties on `event_ts` by row content, so that deduplication is deterministic.
_VERSION_ORDER = ("event_ts", "value", "nominal", "name", "val_id", "num_code")


@dataclass(frozen=True)
class CleanseReport:
    """The upsert result, the number of rejected staging rows, and the cleansed layer's row count after the merge."""

    rates: WriteResult
    rejected: int
    row_count: int


def merge_staging(
    warehouse: Warehouse, staging: DataFrame, run_time: datetime
) -> CleanseReport:
    """Upsert the latest complete staging row for each rate. Rates absent from staging are left unchanged.

    The quarantine table is overwritten with this run's incomplete rows, including duplicates.
    """
    is_complete = all_not_null(RATE_COLUMNS)
    latest_rates = last_per_key(
        staging.where(is_complete).selectExpr(*STG_RATES.columns),
        RATE_KEY,
        _VERSION_ORDER,
    )
    quarantine_result, upsert_result = run_concurrently(
        lambda: warehouse[REJECTED_STAGING].replace(
            staging.where(f"NOT {is_complete}")
        ),
        lambda: warehouse[ODS_RATES].upsert(
            latest_rates.withColumn("load_ts", timestamp_literal(run_time))
        ),
    )
    report = CleanseReport(
        upsert_result, quarantine_result.inserted, warehouse[ODS_RATES].count()
    )
    log.info("Merged staging: %s", report)
    return report
