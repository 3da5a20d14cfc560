"""Per-currency alert bands, computed by sigma clipping."""

from pyspark.sql import DataFrame

from ratehouse.functions.sql import let, named_struct
from ratehouse.operators.frames import aggregate_by
from ratehouse.views.returns import MIN_RETURNS, EPSILON, log_returns


def _summary_stats_sql(values_sql: str, passes_sql: str) -> str:
    """Build SQL for the min, max, count, mean and sample standard deviation of an array of at least two returns.

    The array itself is omitted, because Spark copies the `aggregate` accumulator at every step.
    """
    mean_sql = "aggregate(kept, 0D, (total, x) -> total + x) / size(kept)"
    stats = {
        "lowest": "array_min(kept)",
        "highest": "array_max(kept)",
        "kept_count": "bigint(size(kept))",
        "mean": "mean",
        "deviation": "sqrt(aggregate(kept, 0D, (total, x) -> total + (x - mean) * (x - mean)) / (size(kept) - 1))",
        "passes": passes_sql,
    }
    return let("kept", values_sql, let("mean", mean_sql, named_struct(stats)))


def sigma_clipped_bands(
    rates: DataFrame, num_sigmas: float = 3.0, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each currency's band by iteratively dropping returns beyond `num_sigmas` standard deviations of the mean.

    A currency has at most one return per day, so all passes run within a single row and the table is shuffled once.
    """
    if num_sigmas < 1 or min_returns < 2:
        raise ValueError("A band needs at least one deviation and two returns.")

    def in_band_sql(value: str) -> str:
        return (
            f"abs({value} - state.mean) <= {num_sigmas}D * state.deviation + {EPSILON}"
        )

    converged = f"{in_band_sql('state.lowest')} AND {in_band_sql('state.highest')}"
    inliers = f"filter(returns, x -> x >= state.lowest AND x <= state.highest AND {in_band_sql('x')})"
    next_state = _summary_stats_sql(inliers, "state.passes + 1")
    # Every pass but the last drops at least one return, so the number of returns bounds the number of passes.
    band = f"aggregate(returns, {_summary_stats_sql('returns', '0')}, (state, unused) -> if({converged}, state, {next_state}))"
    returns_by_code = aggregate_by(
        log_returns(rates),
        ["char_code"],
        "sort_array(collect_list(log_return)) AS returns",
    )
    return (
        returns_by_code.where(f"size(returns) >= {min_returns}")
        .selectExpr(
            "char_code",
            "bigint(size(returns)) AS return_count",
            f"inline(array({band}))",
        )
        .selectExpr(
            "char_code",
            "return_count",
            "kept_count",
            "passes AS rounds",
            f"mean - {num_sigmas}D * deviation AS lower_bound",
            f"mean + {num_sigmas}D * deviation AS upper_bound",
        )
    )
