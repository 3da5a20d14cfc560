"""Monthly aggregates and rankings. Ranks are dense, in descending order, and based on unrounded averages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ratehouse.functions.rates import change_pct, exact_mean
from ratehouse.operators.frames import evaluate_once, aggregate_by
from ratehouse.operators.ranking import add_dense_rank, top_n_per_period
from ratehouse.schemas import RATE, RATE_KEY
from ratehouse.views.star import (
    MONTH_AND_CODE,
    TOP_N,
    Star,
    get_monthly_top_rates,
    compute_monthly_means,
)


def summarise_by_month(star: Star) -> DataFrame:
    """Compute the rate count and the average, open, close, low and high rate per code and month."""
    return aggregate_by(
        star.rates(),
        MONTH_AND_CODE,
        "count(*) AS rate_count",
        f"cast({exact_mean('rate_value')} AS {RATE}) AS avg_rate",
        "min_by(rate_value, rate_date) AS open_rate",
        "max_by(rate_value, rate_date) AS close_rate",
        "min(rate_value) AS low_rate",
        "max(rate_value) AS high_rate",
    )


def rank_by_unit_rate(
    rates: DataFrame, start_date: date, top_n: int = TOP_N
) -> DataFrame:
    """Return each month's top codes by average unit rate, which is comparable across different nominals."""
    unit_rates = rates.where(
        f"rate_date >= DATE'{start_date}' AND nominal > 0"
    ).selectExpr(
        "trunc(rate_date, 'month') AS month_start",
        "char_code",
        "cast(value / cast(nominal AS decimal(18,0)) AS decimal(24,10)) AS unit_rate",
    )
    ranked = top_n_per_period(
        compute_monthly_means(unit_rates, "unit_rate", scale=10),
        ["month_start"],
        "mean",
        top_n,
        "rank_in_month",
    )
    return ranked.selectExpr(
        *MONTH_AND_CODE,
        "cast(mean AS decimal(20,6)) AS avg_unit_rate",
        "rate_count",
        "rank_in_month",
    )


def find_rank_changes(star: Star, top_n: int = TOP_N) -> DataFrame:
    """Classify the rank movement of codes ranked within `top_n` in a month or the previous calendar month."""
    ranks = add_dense_rank(
        compute_monthly_means(star.rates(), "rate_value"),
        ["month_start"],
        "mean",
        "char_code",
        "place",
    )
    stack_expr = (
        "stack(2, month_start, place, NULL, add_months(month_start, 1), NULL, place)"
    )
    rank_pairs = aggregate_by(
        ranks.selectExpr(
            "char_code", f"{stack_expr} AS (month_start, place, place_before)"
        ),
        MONTH_AND_CODE,
        "max(place) AS rank_in_month",
        "max(place_before) AS prev_rank",
    )
    movement_expr = f"""
        CASE WHEN prev_rank IS NULL OR prev_rank > {top_n} THEN 'entered'
             WHEN rank_in_month IS NULL OR rank_in_month > {top_n} THEN 'left'
             WHEN rank_in_month < prev_rank THEN 'up'
             WHEN rank_in_month > prev_rank THEN 'down'
             ELSE 'same'
        END"""
    months_with_facts = broadcast(ranks.select("month_start").distinct())
    top_ranked = rank_pairs.where(f"least(rank_in_month, prev_rank) <= {top_n}").join(
        months_with_facts, "month_start"
    )
    return top_ranked.selectExpr("*", f"{movement_expr} AS movement")


def detect_mart_drift(star: Star, mart: DataFrame, cutoff_date: date) -> DataFrame:
    """Compare mart months before `cutoff_date` with recomputed values, reporting the first difference per row."""
    month_filter = f"month_start < DATE'{cutoff_date}'"
    stored = mart.where(month_filter).selectExpr(
        *MONTH_AND_CODE, "avg_rate AS stored_avg", "rank_in_month AS stored_rank"
    )
    recomputed = get_monthly_top_rates(
        star.rates().where(month_filter), "rate_value"
    ).selectExpr(
        *MONTH_AND_CODE, "avg_rate AS fresh_avg", "rank_in_month AS fresh_rank"
    )
    finding_expr = """
        CASE WHEN fresh_rank IS NULL THEN 'only_stored'
             WHEN stored_rank IS NULL THEN 'only_fresh'
             WHEN stored_rank <> fresh_rank THEN 'rank_changed'
             WHEN stored_avg <> fresh_avg THEN 'average_changed'
             ELSE 'same'
        END"""
    return stored.join(recomputed, list(MONTH_AND_CODE), "full").selectExpr(
        *MONTH_AND_CODE,
        "stored_avg",
        "fresh_avg",
        "stored_rank",
        "fresh_rank",
        f"{finding_expr} AS finding",
    )


def get_top_movers(star: Star, top_n: int = TOP_N) -> DataFrame:
    """Return each day's largest increases and decreases, ranked by percentage change to four decimal places."""
    changes = evaluate_once(star.steps(), "change_pct", change_pct()).where(
        "change_pct <> 0"
    )
    magnitudes = changes.selectExpr(
        "*", "if(change_pct > 0, 'up', 'down') AS direction", "abs(change_pct) AS size"
    )
    return top_n_per_period(
        magnitudes, ["rate_date", "direction"], "size", top_n, "move_rank"
    ).select(*RATE_KEY, "direction", "change_pct", "move_rank")
