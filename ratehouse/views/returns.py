"""Per-unit currency rates and their log returns."""

from datetime import date

from pyspark.sql import DataFrame

from ratehouse.operators.frames import aggregate_by

# A currency has at most one rate per day, so window partition size is bounded by the number of days.
BY_CODE_AND_DATE = "PARTITION BY char_code ORDER BY rate_date"

# Returns smaller than this are treated as rounding noise rather than price moves.
EPSILON = 1e-9
MIN_RETURNS = 20
MIN_MOVES = 40


def compute_unit_rates(rates_df: DataFrame) -> DataFrame:
    """Filter to rates with a positive value and nominal, and add the per-unit price as `unit_rate`."""
    return rates_df.where("value > 0 AND nominal > 0").selectExpr(
        "rate_date",
        "char_code",
        "nominal",
        "value",
        "double(value) / nominal AS unit_rate",
    )


def log_returns(rates_df: DataFrame) -> DataFrame:
    """Return unit rates with the `log_return` since the currency's previous rate (null if none), spanning date gaps."""
    return compute_unit_rates(rates_df).selectExpr(
        "*", f"ln(unit_rate / lag(unit_rate) OVER ({BY_CODE_AND_DATE})) AS log_return"
    )


def build_return_vectors(
    rates_df: DataFrame, start_date: date, end_date: date, min_moves: int = MIN_MOVES
) -> DataFrame:
    """Build a zero-filled daily `returns` vector per currency that moved on at least `min_moves` days in the range."""
    returns_df = log_returns(rates_df.where(f"rate_date <= DATE'{end_date}'"))
    return_maps_df = aggregate_by(
        returns_df.where(f"rate_date >= DATE'{start_date}' AND log_return IS NOT NULL"),
        ["char_code"],
        "map_from_entries(collect_list(struct(rate_date, log_return))) AS by_day",
        f"count_if(abs(log_return) > {EPSILON}) AS moves",
    )
    return return_maps_df.where(f"moves >= {min_moves}").selectExpr(
        "char_code",
        f"transform(sequence(DATE'{start_date}', DATE'{end_date}'), day -> nvl(by_day[day], 0D)) AS returns",
    )
