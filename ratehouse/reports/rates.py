"""Time series reports per currency. Each series has at most one row per day, which bounds window partition size."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ratehouse.functions.dates import weekdays_between
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.series import Series, find_consecutive_runs
from ratehouse.schemas import RATE_KEY
from ratehouse.views.returns import BY_CODE_AND_DATE, log_returns, compute_unit_rates
from ratehouse.views.star import Star


def get_rates_as_of(star: Star, as_of_date: date) -> DataFrame:
    """Return each currency's latest rate on or before `as_of_date` and its age, or nulls if there is none."""
    latest_rates = aggregate_by(
        star.dated(star.facts).where(f"rate_date <= DATE'{as_of_date}'"),
        ["currency_key"],
        "max(rate_date) AS rate_date",
        "max_by(rate_value, rate_date) AS rate_value",
    )
    age_expr = f"datediff(DATE'{as_of_date}', rate_date)"
    return star.currencies.join(latest_rates, "currency_key", "left").selectExpr(
        "currency_key",
        "char_code",
        "nominal",
        "rate_date",
        "rate_value",
        f"{age_expr} AS age_days",
    )


def forward_fill_rates(rates: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Forward-fill rates for every day in the date range that falls between a code's first and last rate."""
    intervals = rates.selectExpr(
        *RATE_KEY,
        "value",
        "nominal",
        f"greatest(rate_date, DATE'{start_date}') AS since",
        f"least(nvl(date_sub(lead(rate_date) OVER ({BY_CODE_AND_DATE}), 1), rate_date), DATE'{end_date}') AS until",
    )
    daily_rates = intervals.where("since <= until").selectExpr(
        "*", "explode(sequence(unix_date(since), unix_date(until))) AS day"
    )
    return daily_rates.selectExpr(
        "char_code",
        "date_from_unix_date(day) AS calendar_date",
        "rate_date AS source_date",
        "value",
        "nominal",
        "unix_date(rate_date) < day AS is_filled",
    )


def compute_cross_rates(
    rates: DataFrame, base_code: str, max_age_days: int = 7
) -> DataFrame:
    """Convert unit rates to a base currency using its latest rate within `max_age_days`; null if there is none."""
    unit_rates = compute_unit_rates(rates)
    base_rates = unit_rates.where(col("char_code") == base_code).selectExpr(
        "rate_date AS base_date",
        "unit_rate",
        f"explode(sequence(rate_date, date_add(rate_date, {max_age_days}))) AS day",
    )
    base_lookup = aggregate_by(
        base_rates,
        ["day"],
        "max(base_date) AS base_date",
        "max_by(unit_rate, base_date) AS base_rate",
    )
    # Safe to broadcast: the lookup has one row per calendar day, regardless of the number of currencies.
    return unit_rates.join(
        broadcast(base_lookup), expr("rate_date = day"), "left"
    ).selectExpr(*RATE_KEY, "base_date", "unit_rate / base_rate AS cross_rate")


def find_series_gaps(rates: DataFrame) -> DataFrame:
    """Return gaps between a code's consecutive rates that include at least one weekday."""
    gaps = rates.selectExpr(
        "char_code",
        f"date_add(lag(rate_date) OVER ({BY_CODE_AND_DATE}), 1) AS gap_start",
        "date_sub(rate_date, 1) AS gap_end",
    ).selectExpr("*", "datediff(gap_end, gap_start) + 1 AS missing_days")
    return gaps.withColumn(
        "missing_weekdays", weekdays_between("gap_start", "gap_end")
    ).where("missing_weekdays > 0")


def find_constant_runs(rates: DataFrame, min_records: int = 5) -> DataFrame:
    """Return runs of at least `min_records` consecutive rates in which a code's value and nominal are unchanged."""
    series = Series(
        rates.select(*RATE_KEY, "value", "nominal"), ["char_code"], ["rate_date"]
    )
    return (
        find_consecutive_runs(series, ["value", "nominal"])
        .where(f"run_length >= {min_records}")
        .selectExpr(
            "char_code",
            "rate_date AS first_date",
            "run_end.rate_date AS last_date",
            "run_length AS record_count",
            "value",
            "nominal",
            "next_run IS NULL AS is_open",
        )
    )


def compute_rolling_volatility(rates: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the mean unit rate and standard deviation of log returns over a trailing window of calendar days."""
    window = f"OVER (PARTITION BY char_code ORDER BY rate_date RANGE BETWEEN {window_days - 1} PRECEDING AND CURRENT ROW)"
    return log_returns(rates).selectExpr(
        *RATE_KEY,
        f"count(*) {window} AS rate_count",
        f"avg(unit_rate) {window} AS avg_unit_rate",
        f"stddev_samp(log_return) {window} AS volatility",
    )
