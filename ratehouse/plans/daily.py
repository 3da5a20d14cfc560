"""Orchestrate the daily jobs. A failed step stops downstream steps, and a restart reruns them safely."""

import logging
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from ratehouse import schemas
from ratehouse.functions.dates import as_utc
from ratehouse.functions.rates import JUMP_THRESHOLD
from ratehouse.operators.frames import union_by_name, aggregate_by
from ratehouse.plans.alerts import append_alerts
from ratehouse.plans.capture import (
    apply_published_writes,
    publish_snapshot,
    publish_writes,
)
from ratehouse.plans.cleanse import merge_staging
from ratehouse.plans.facts import load_star
from ratehouse.plans.ingest import (
    archive_payloads,
    parse_and_materialise,
    quarantine_fetches,
)
from ratehouse.plans.mart import refresh_mart, get_window_start
from ratehouse.session import run_concurrently
from ratehouse.streaming.sinks import start_staging_sink
from ratehouse.views.fetches import IS_PARSEABLE
from ratehouse.views.star import STAR_TABLES
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = (
    schemas.RAW_PAYLOADS,
    schemas.RAW_RATES,
    schemas.STAGED_RATES,
    schemas.ODS_RATES,
    schemas.DIM_DATE,
    schemas.DIM_CURRENCY,
    schemas.FACT_RATES,
    schemas.MART_TOP_RATES,
    schemas.RATE_ALERTS,
)


@dataclass(frozen=True)
class TableLoadStats:
    """A table's row counts before and after a load, and the number of rows inserted, updated and rejected."""

    table_name: str
    rows_before: int
    inserted: int
    updated: int
    rejected: int
    rows_after: int


def run_warehouse_load(
    warehouse: Warehouse, staging: DataFrame, run_time: datetime
) -> list[TableLoadStats]:
    """Merge staging into the cleansed layer, then load the star schema from it."""
    counts_before = warehouse.row_counts(schemas.ODS_RATES, *STAR_TABLES)
    cleanse_report = merge_staging(warehouse, staging, run_time)
    star_report = load_star(warehouse, run_time)
    load_results = {
        schemas.ODS_RATES: (cleanse_report.rates, cleanse_report.rejected),
        schemas.DIM_DATE: (star_report.dates, 0),
        schemas.DIM_CURRENCY: (star_report.currencies, 0),
        schemas.FACT_RATES: (star_report.facts, star_report.dropped),
    }
    counts_after = warehouse.row_counts(*load_results)
    return [
        TableLoadStats(
            spec.name,
            counts_before[spec.name],
            result.inserted,
            result.updated,
            rejected,
            counts_after[spec.name],
        )
        for spec, (result, rejected) in load_results.items()
    ]


def run_reporting(
    warehouse: Warehouse, run_time: datetime, threshold: Decimal = JUMP_THRESHOLD
) -> DataFrame:
    """Refresh the mart, then append alerts. Return total and newly written row counts per month for both tables."""
    alerts_table = warehouse[schemas.RATE_ALERTS]
    previous_max_id = alerts_table.read().selectExpr("nvl(max(alert_id), 0)").scalar()
    refresh_mart(warehouse, run_time)
    append_alerts(warehouse, run_time, threshold)

    is_refreshed = f"month_start >= DATE'{get_window_start(as_utc(run_time).date())}'"
    mart = (
        warehouse[schemas.MART_TOP_RATES]
        .read()
        .selectExpr("month_start", f"{is_refreshed} AS is_refreshed")
    )
    alerts = alerts_table.read().selectExpr(
        "trunc(rate_date, 'month') AS month_start", "alert_id"
    )
    return aggregate_by(
        union_by_name(
            [mart, alerts.withColumn("is_new", alerts.alert_id > previous_max_id)]
        ),
        ["month_start"],
        "count(is_refreshed) AS mart_rows",
        "count_if(is_refreshed) AS refreshed_rows",
        "count(is_new) AS alert_rows",
        "count_if(is_new) AS new_alerts",
    )


def run_daily_pipeline(
    warehouse: Warehouse,
    fetches: DataFrame,
    run_time: datetime,
    threshold: Decimal = JUMP_THRESHOLD,
) -> dict[str, int]:
    """Process fetched documents through every layer to the mart and alerts, and return each layer's row count."""
    parsed_fetches, _ = run_concurrently(
        lambda: parse_and_materialise(fetches),
        lambda: publish_snapshot(warehouse, run_time),
    )
    # Writes are published before they are applied, so first apply any left pending by an interrupted run.
    apply_published_writes(warehouse)
    run_concurrently(
        lambda: publish_writes(warehouse, parsed_fetches, run_time),
        lambda: archive_payloads(
            warehouse, parsed_fetches.where(IS_PARSEABLE), run_time
        ),
        lambda: quarantine_fetches(warehouse, parsed_fetches),
    )
    run_concurrently(
        lambda: apply_published_writes(warehouse),
        lambda: start_staging_sink(
            warehouse, warehouse[schemas.PUBLISHED_CHANGES].stream()
        ).awaitTermination(),
    )
    warehouse[schemas.STAGED_RATES].compact()
    merge_staging(warehouse, warehouse[schemas.STAGED_RATES].read(), run_time)
    load_star(warehouse, run_time)
    refresh_mart(warehouse, run_time)
    append_alerts(warehouse, run_time, threshold)
    row_counts = warehouse.row_counts(*LAYERS)
    log.info("Finished the daily run: %s", row_counts)
    return row_counts
