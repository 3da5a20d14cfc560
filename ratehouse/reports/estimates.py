"""Approximate aggregates computed from mergeable sketches, whose size is independent of data volume."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trunc

from ratehouse.functions.dates import millis_to_utc_date
from ratehouse.operators.frames import aggregate_by
from ratehouse.views.changes import LAG_MS, LOG_ORDER, get_valid_messages
from ratehouse.views.star import Star

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
_REGISTER_BITS = 15
# With this many counters, the error in a frequent item's count is under 0.03 percent of all rows.
_SKETCH_COUNTERS = 10_000
_MERGE_GROUPS = 64


def _compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    *exact_aggs: str,
) -> DataFrame:
    quantiles_expr = f"array({', '.join(map(str, quantiles.values()))})"
    aggregated = aggregate_by(
        df,
        keys,
        *exact_aggs,
        f"percentile_approx({column}, {quantiles_expr}, {_QUANTILE_ACCURACY}) AS found",
    )
    return aggregated.selectExpr(
        "* EXCEPT (found)",
        *(f"found[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def estimate_replication_lag(change_log: DataFrame) -> DataFrame:
    """Estimate percentiles of commit-to-arrival lag per feed and UTC day, excluding snapshot reads."""
    messages = (
        get_valid_messages(change_log)
        .where("op <> 'r'")
        .withColumn("arrival_date", millis_to_utc_date("unix_millis(arrived_at)"))
    )
    lags = messages.selectExpr(
        *LOG_ORDER, "feed", "arrival_date", f"{LAG_MS} AS lag_ms"
    ).distinct()
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    daily_stats = _compute_quantiles(
        lags,
        ["feed", "arrival_date"],
        "lag_ms",
        quantiles,
        "count(*) AS messages",
        "max(lag_ms) AS max_ms",
    )
    return daily_stats.select("feed", "arrival_date", "messages", *quantiles, "max_ms")


def estimate_change_quantiles(star: Star) -> DataFrame:
    """Estimate monthly percentiles of the signed relative change between consecutive rates."""
    rate_pairs = star.steps().where("prev_value <> 0")
    changes = rate_pairs.selectExpr(
        "month_start", "double(new_value - prev_value) / double(prev_value) AS change"
    )
    quantiles = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return _compute_quantiles(
        changes, ["month_start"], "change", quantiles, "count(*) AS changes"
    )


def estimate_distinct_keys(change_log: DataFrame) -> DataFrame:
    """Estimate distinct rate key and code counts in valid messages, per UTC arrival month and overall ('all')."""
    messages = get_valid_messages(change_log).withColumn(
        "month_start", trunc(millis_to_utc_date("unix_millis(arrived_at)"), "month")
    )
    monthly_sketches = aggregate_by(
        messages,
        ["month_start"],
        "count(*) AS log_rows",
        f"hll_sketch_agg(xxhash64(rate_date, char_code), {_REGISTER_BITS}) AS rate_keys",
        f"hll_sketch_agg(xxhash64(char_code), {_REGISTER_BITS}) AS currencies",
    )
    return aggregate_by(
        monthly_sketches.selectExpr(
            "*", "explode(array(date_format(month_start, 'yyyy-MM'), 'all')) AS period"
        ),
        ["period"],
        "sum(log_rows) AS log_rows",
        "hll_sketch_estimate(hll_union_agg(rate_keys)) AS rate_keys",
        "hll_sketch_estimate(hll_union_agg(currencies)) AS currencies",
    )


def estimate_frequent_codes(
    change_log: DataFrame, min_fraction: float = 0.0015
) -> DataFrame:
    """Return the codes estimated to account for at least `min_fraction` of valid change log rows.

    Per-task sketches are merged in two stages so that no single task has to merge all of them.
    """
    partial_sketches = aggregate_by(
        get_valid_messages(change_log).selectExpr(
            "char_code", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        ),
        ["merge_group"],
        "count(*) AS log_rows",
        f"approx_top_k_accumulate(char_code, {_SKETCH_COUNTERS}) AS sketch",
    )
    # Group by a constant so that empty partitions do not emit an empty sketch, which Spark cannot serialise.
    merged = aggregate_by(
        partial_sketches,
        [lit(True)],
        "sum(log_rows) AS total_rows",
        f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS}) AS sketch",
    )
    counts_expr = f"inline(approx_top_k_estimate(sketch, {_SKETCH_COUNTERS})) AS (char_code, estimated_rows)"
    return merged.selectExpr(counts_expr, "total_rows").where(
        f"estimated_rows >= {min_fraction} * total_rows"
    )
