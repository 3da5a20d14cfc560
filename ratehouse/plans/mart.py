"""Refresh the mart of top currencies by monthly average rate."""

from dataclasses import replace
from datetime import date, datetime

from ratehouse.functions.dates import as_utc, timestamp_literal
from ratehouse.schemas import FACT_RATES, MART_TOP_RATES
from ratehouse.session import run_concurrently
from ratehouse.sources.table import WriteResult
from ratehouse.views.star import TOP_N, Star, get_monthly_top_rates
from ratehouse.warehouse import Warehouse

MONTHS_BACK = 4


def get_window_start(run_date: date, months_back: int = MONTHS_BACK) -> date:
    """Return the first day of the oldest month in the refresh window."""
    year, month = divmod(run_date.year * 12 + run_date.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def refresh_mart(
    warehouse: Warehouse,
    run_time: datetime,
    months_back: int = MONTHS_BACK,
    top_n: int = TOP_N,
) -> WriteResult:
    """Atomically overwrite all months from the window start onwards. Older months are frozen and not rewritten."""
    window_start = get_window_start(as_utc(run_time).date(), months_back)
    mart = warehouse[MART_TOP_RATES]
    star = Star.of(warehouse)
    window_dates = star.dates.where(
        f"full_date >= DATE'{window_start}' AND month_start >= DATE'{window_start}'"
    )
    fact_months, mart_months = run_concurrently(
        lambda: [
            month
            for (month,) in window_dates.selectExpr("date_key div 100")
            .distinct()
            .collect()
        ],
        mart.months,
    )
    facts = (
        warehouse[FACT_RATES]
        .read(fact_months)
        .where(f"rate_date_key >= {min(fact_months, default=0) * 100}")
    )
    filtered_star = replace(star, dates=window_dates, facts=facts)
    top_rates = get_monthly_top_rates(
        filtered_star.rates(), "rate_value", top_n
    ).withColumn("refreshed_at", timestamp_literal(run_time))
    return mart.replace_months(
        top_rates,
        [
            month
            for month in mart_months
            if month >= window_start.year * 100 + window_start.month
        ],
    )
