"""Append alerts for sharp rate increases. Alerts are immutable: later corrections neither update nor duplicate them."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from ratehouse.functions.dates import as_utc, timestamp_literal
from ratehouse.functions.rates import JUMP_THRESHOLD, change_pct, rose_by
from ratehouse.operators.keys import fill_surrogate_keys
from ratehouse.operators.merge import anti_join
from ratehouse.schemas import FACT_RATES, OVERSIZED_JUMPS, RATE_ALERTS, RATE_KEY
from ratehouse.session import checkpoint_and_count
from ratehouse.views.star import Star, get_month_boundary_rows
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlertReport:
    """The new alerts, with counts of appended alerts, jumps too large to store, and total rows in the alert table."""

    alerts: DataFrame
    appended: int
    oversized: int
    row_count: int


def _append_new_alerts(
    warehouse: Warehouse,
    rate_changes: DataFrame,
    run_time: datetime,
    threshold: Decimal,
) -> AlertReport:
    """Append alerts for qualifying increases that have none yet, and record the run time in the same commit."""
    table = warehouse[RATE_ALERTS]
    existing_alerts = table.read()
    increases = rate_changes.where(rose_by(threshold)).withColumn(
        "change_pct", change_pct()
    )
    cast_pct = f"try_cast(change_pct AS {RATE_ALERTS.columns['change_pct']})"
    new_jumps, overflow_count = checkpoint_and_count(
        anti_join(increases, existing_alerts, RATE_KEY), f"{cast_pct} IS NULL"
    )
    if overflow_count:
        warehouse[OVERSIZED_JUMPS].upsert(new_jumps.where(f"{cast_pct} IS NULL"))

    alerts = new_jumps.where(f"{cast_pct} IS NOT NULL").selectExpr(
        *rate_changes.columns, f"{cast_pct} AS change_pct"
    )
    alerts_with_ids = fill_surrogate_keys(
        alerts.selectExpr("*", "bigint(NULL) AS alert_id"),
        "alert_id",
        RATE_KEY,
        existing_alerts,
    )
    result = table.append(
        alerts_with_ids.withColumn("created_at", timestamp_literal(run_time)),
        {"last_run": as_utc(run_time).isoformat()},
    )
    report = AlertReport(alerts, result.inserted, overflow_count, table.count())
    log.info(
        "Appended %d alerts and set aside %d; the log holds %d.",
        report.appended,
        overflow_count,
        report.row_count,
    )
    return report


def append_alerts(
    warehouse: Warehouse, run_time: datetime, threshold: Decimal = JUMP_THRESHOLD
) -> AlertReport:
    """Alert on every increase of at least `threshold` over a currency's previous recorded rate."""
    rate_changes = (
        Star.of(warehouse).steps().selectExpr(*RATE_KEY, "prev_value", "new_value")
    )
    return _append_new_alerts(warehouse, rate_changes, run_time, threshold)


def append_incremental_alerts(
    warehouse: Warehouse,
    run_time: datetime,
    threshold: Decimal = JUMP_THRESHOLD,
    last_run: datetime | None = None,
) -> AlertReport:
    """Alert only on increases that involve a fact loaded after `last_run`, which defaults to the stored watermark.

    An alert's `cause` is 'own' if its own fact is new, or 'previous' if a late-arriving previous fact changed the
    comparison. For months without new facts, only each currency's first and last fact are shuffled.
    """
    watermark = (
        as_utc(last_run).isoformat()
        if last_run
        else warehouse[RATE_ALERTS].marks.get("last_run")
    )

    def is_new(load_ts_col: str) -> str:
        return (
            f"({load_ts_col} IS NULL OR {load_ts_col} > TIMESTAMP'{watermark}')"
            if watermark
            else "true"
        )

    star = Star.of(warehouse)
    changed_months = (
        star.facts.where(is_new("load_ts"))
        .selectExpr(FACT_RATES.month)
        .distinct()
        .collect()
    )
    in_changed_month = FACT_RATES.in_months([month for (month,) in changed_months])
    boundary_facts = get_month_boundary_rows(
        star.facts.where(f"NOT {in_changed_month}"),
        ["currency_key"],
        FACT_RATES.month,
        "rate_date_key",
    )
    rate_changes = (
        replace(
            star, facts=star.facts.where(in_changed_month).unionByName(boundary_facts)
        )
        .steps()
        .where(f"{is_new('load_ts')} OR {is_new('prev_load_ts')}")
        .selectExpr(
            *RATE_KEY,
            f"if({is_new('load_ts')}, 'own', 'previous') AS cause",
            "prev_value",
            "new_value",
        )
    )
    return _append_new_alerts(warehouse, rate_changes, run_time, threshold)
