"""Alternative alert rules for large rate changes, and reports for evaluating the warehouse's alerts."""

from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, when
from pyspark.sql.pandas.types import from_arrow_type

from ratehouse.functions.rates import JUMP_THRESHOLD, change_pct, fell_by, rose_by
from ratehouse.functions.sql import decimal_literal
from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.schemas import RATE, RATE_KEY
from ratehouse.views.returns import BY_CODE_AND_DATE, compute_unit_rates
from ratehouse.views.star import MONTH_AND_CODE, Star

SWEEP_THRESHOLDS = tuple(map(Decimal, ("0.01", "0.02", "0.03", "0.05", "0.10", "0.20")))

# Values are represented as integer ticks (1 tick = 0.0001) so that comparisons are exact.
_DRIFT_SCHEMA = pa.struct(
    {
        "char_code": pa.string(),
        "rate_date": pa.date32(),
        "alert_no": pa.int32(),
        "anchor_date": pa.date32(),
        "anchor_ticks": pa.int64(),
        "ticks": pa.int64(),
    }
)


def find_rate_jumps(star: Star, threshold: Decimal = JUMP_THRESHOLD) -> DataFrame:
    """Return increases and decreases of at least `threshold` from each currency's previous recorded rate."""
    direction = when(rose_by(threshold), "up").when(fell_by(threshold), "down")
    rate_changes = star.steps().withColumns(
        {"direction": direction, "change_pct": change_pct()}
    )
    return rate_changes.where("direction IS NOT NULL").select(
        *RATE_KEY, "direction", "change_pct", "prev_value", "new_value"
    )


def classify_unit_rate_jumps(
    rates: DataFrame, threshold: Decimal = JUMP_THRESHOLD
) -> DataFrame:
    """Classify jumps by what increased: the quoted value ('nominal_only'), unit rate ('hidden') or both ('real')."""
    steps = compute_unit_rates(rates).selectExpr(
        *RATE_KEY,
        f"lag(value) OVER ({BY_CODE_AND_DATE}) AS prev_value",
        "value AS new_value",
        f"lag(nominal) OVER ({BY_CODE_AND_DATE}) AS prev_nominal",
        "nominal",
    )
    # Cross-multiply by the nominals to compare unit rates without division.
    prev_scaled_sql = "(prev_value * nominal)"
    new_scaled_sql = "(new_value * prev_nominal)"
    flagged = steps.withColumns(
        {
            "quoted": rose_by(threshold),
            "per_unit": rose_by(threshold, prev_scaled_sql, new_scaled_sql),
        }
    )
    return flagged.where("quoted OR per_unit").selectExpr(
        *RATE_KEY,
        "CASE WHEN quoted AND per_unit THEN 'real' WHEN quoted THEN 'nominal_only' ELSE 'hidden' END AS verdict",
        "double(new_value - prev_value) / double(prev_value) AS quoted_change",
        f"double({new_scaled_sql} - {prev_scaled_sql}) / double({prev_scaled_sql}) AS unit_change",
        "prev_nominal",
        "nominal",
    )


def audit_alerts(
    alerts: DataFrame, star: Star, threshold: Decimal = JUMP_THRESHOLD
) -> DataFrame:
    """Revalidate each stored alert against the current facts and flag duplicates of earlier alerts."""
    steps = star.steps().selectExpr(*RATE_KEY, "prev_value", "new_value")
    first_alert_per_rate = aggregate_by(
        alerts, RATE_KEY, "min(alert_id) AS first_alert"
    ).join(steps, list(RATE_KEY), "left")
    stored_alerts = alerts.selectExpr(
        "alert_id", *RATE_KEY, "change_pct AS stored_change"
    )
    status_sql = """
        CASE WHEN new_value IS NULL THEN 'no_fact'
             WHEN current_change IS NULL THEN 'undefined'
             WHEN rose THEN 'holds'
             ELSE 'void'
        END"""
    return (
        join_group_aggregates(stored_alerts, first_alert_per_rate, RATE_KEY)
        .withColumns({"current_change": change_pct(), "rose": rose_by(threshold)})
        .selectExpr(
            "alert_id",
            *RATE_KEY,
            f"{status_sql} AS status",
            "stored_change",
            "current_change",
            "alert_id > first_alert AS is_repeat",
        )
    )


def sweep_thresholds(
    star: Star, thresholds: Sequence[Decimal] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the alerts each threshold would have raised per month, and the currencies affected.

    All thresholds are aggregated in one pass per currency and month, so only the counts need to be unpivoted.
    """
    alert_count_exprs = [
        count_if(rose_by(threshold)).alias(f"alerts_{i}")
        for i, threshold in enumerate(thresholds)
    ]
    comparisons = star.steps().where("prev_value <> 0")
    monthly_counts = comparisons.groupBy(*MONTH_AND_CODE).agg(
        expr("count(*) AS comparisons"), *alert_count_exprs
    )
    scale = max(
        2, *(-Decimal(str(threshold)).as_tuple().exponent for threshold in thresholds)
    )
    stack_args = ", ".join(
        f"cast({decimal_literal(threshold)} AS decimal({scale + 2},{scale})), alerts_{i}"
        for i, threshold in enumerate(thresholds)
    )
    unpivot_sql = f"stack({len(thresholds)}, {stack_args}) AS (threshold, alerts)"
    return aggregate_by(
        monthly_counts.selectExpr("month_start", "comparisons", unpivot_sql),
        ["month_start", "threshold"],
        "sum(comparisons) AS comparisons",
        "sum(alerts) AS alerts",
        "count_if(alerts > 0) AS currencies",
    )


def _detect_drift_in_batches(
    threshold: Decimal, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield drift alerts for batches of (code, day, nominal, ticks) rows, which must be sorted by code and day."""
    numerator, denominator = Decimal(str(threshold)).as_integer_ratio()
    anchor_code = anchor_day = anchor_nominal = anchor_ticks = alert_no = None
    for batch in batches:
        alerts = []
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        for code, day, nominal, ticks in zip(*columns):
            if code != anchor_code:
                alert_no = 0
            elif nominal == anchor_nominal:
                if abs(ticks - anchor_ticks) * denominator < anchor_ticks * numerator:
                    continue
                alert_no += 1
                alerts.append((code, day, alert_no, anchor_day, anchor_ticks, ticks))
            anchor_code = code
            anchor_day = day
            anchor_nominal = nominal
            anchor_ticks = ticks
        yield pa.RecordBatch.from_struct_array(pa.array(alerts, _DRIFT_SCHEMA))


def compute_drift_alerts(
    rates: DataFrame, threshold: Decimal = JUMP_THRESHOLD
) -> DataFrame:
    """Return alerts for rates that drift at least `threshold` from an anchor rate, which resets on each alert.

    A currency's first rate and each change of nominal set the anchor without an alert. Each anchor depends on the
    previous one, which a window function cannot express, so tasks scan sorted partitions with only the anchor as state.
    """
    rate_ticks = compute_unit_rates(rates).selectExpr(
        "char_code",
        "unix_date(rate_date) AS day",
        "nominal",
        "bigint(value * 10000) AS ticks",
    )
    sorted_rates = rate_ticks.repartition("char_code").sortWithinPartitions(
        "char_code", "day"
    )
    return sorted_rates.mapInArrow(
        partial(_detect_drift_in_batches, threshold), from_arrow_type(_DRIFT_SCHEMA)
    ).selectExpr(
        "char_code",
        "rate_date",
        "alert_no",
        "if(ticks > anchor_ticks, 'up', 'down') AS direction",
        "anchor_date",
        f"cast(anchor_ticks * 0.0001 AS {RATE}) AS anchor_value",
        f"cast(ticks * 0.0001 AS {RATE}) AS value",
    )
