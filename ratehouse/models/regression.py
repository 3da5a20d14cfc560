"""Per-currency least-squares regression using Spark's regression aggregates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode

from ratehouse.functions.dates import date_range
from ratehouse.operators.frames import aggregate_by
from ratehouse.views.returns import (
    BY_CODE_AND_DATE,
    MIN_RETURNS,
    EPSILON,
    compute_unit_rates,
)


def forecast_trend(
    rates: DataFrame,
    start_date: date,
    end_date: date,
    horizon: int = 7,
    min_rows: int = 10,
) -> DataFrame:
    """Fit a linear trend to each currency's log unit rate, and forecast the `horizon` days after `end_date`."""
    forecast_end = end_date + timedelta(horizon)
    day_offset = f"datediff(rate_date, DATE'{end_date}')"
    train_filter = f"FILTER (WHERE {day_offset} <= 0)"
    trends = aggregate_by(
        compute_unit_rates(rates).where(
            f"rate_date BETWEEN DATE'{start_date}' AND DATE'{forecast_end}'"
        ),
        ["char_code"],
        f"count(*) {train_filter} AS train_rows",
        f"regr_intercept(ln(unit_rate), {day_offset}) {train_filter} AS level",
        f"regr_slope(ln(unit_rate), {day_offset}) {train_filter} AS slope",
        f"map_from_entries(collect_list(struct(rate_date, unit_rate)) FILTER (WHERE {day_offset} > 0)) AS actuals",
    )
    forecast_dates = explode(date_range(end_date + timedelta(1), forecast_end))
    forecast_rows = trends.where(f"train_rows >= {min_rows}").withColumn(
        "rate_date", forecast_dates
    )
    return forecast_rows.selectExpr(
        "char_code",
        "rate_date AS forecast_date",
        "train_rows",
        f"exp(level + slope * {day_offset}) AS forecast",
        "actuals[rate_date] AS actual",
    )


def compute_base_betas(
    rates: DataFrame, base_code: str, min_observations: int = MIN_RETURNS
) -> DataFrame:
    """Regress each currency's log returns on the base currency's, using only dates on which both have a rate."""
    unit_rates = compute_unit_rates(rates)
    is_base = col("char_code") == base_code
    # Safe to broadcast: a single currency has at most one rate per calendar day.
    base_rates = broadcast(
        unit_rates.where(is_base).selectExpr("rate_date", "unit_rate AS base_rate")
    )
    log_returns = (
        unit_rates.where(~is_base)
        .join(base_rates, "rate_date")
        .selectExpr(
            "char_code",
            f"ln(unit_rate / lag(unit_rate) OVER ({BY_CODE_AND_DATE})) AS y",
            f"ln(base_rate / lag(base_rate) OVER ({BY_CODE_AND_DATE})) AS x",
        )
    )
    regressions = aggregate_by(
        log_returns,
        ["char_code"],
        "count(y) AS observations",
        "regr_intercept(y, x) AS alpha",
        "regr_slope(y, x) AS beta",
        "regr_r2(y, x) AS r_squared",
        "least(stddev_samp(x), stddev_samp(y)) AS spread",
    )
    return regressions.where(
        f"observations >= {min_observations} AND spread > {EPSILON}"
    ).drop("spread")
