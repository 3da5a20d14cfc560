"""Rebuild the mart and alert log that a series of daily runs would have produced, without executing each run.

The change log is first reduced to at most one version per rate and run, so the data per currency is bounded by the
number of rate dates and run dates. Each mart month reflects the data as of its last refresh, and each alert comes
from the first run that would have detected the increase.
"""

from bisect import bisect_left, insort
from datetime import date, datetime, time
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, greatest, lit, trunc

from ratehouse.functions.dates import (
    DAY_MS,
    date_key,
    epoch_millis,
    in_fact_range,
    millis_to_utc_date,
)
from ratehouse.functions.rates import JUMP_THRESHOLD, change_pct, rose_by
from ratehouse.functions.sql import struct_of
from ratehouse.operators.keys import fill_surrogate_keys
from ratehouse.operators.merge import first_per_key, last_per_key
from ratehouse.plans.mart import MONTHS_BACK
from ratehouse.schemas import MART_TOP_RATES, RATE, RATE_ALERTS, RATE_KEY
from ratehouse.session import write_scratch_table, run_concurrently
from ratehouse.views.changes import LOG_ORDER, get_upsert_messages
from ratehouse.views.star import get_monthly_top_rates
from ratehouse.warehouse import Warehouse

_RATE_STEP_SCHEMA = f"rate_date date, char_code string, run_date date, prev_value {RATE}, new_value {RATE}"


def _get_rate_versions(
    change_log: DataFrame,
    first_run_date: date,
    last_run_date: date,
    start_offset_ms: int,
) -> DataFrame:
    """Return each rate's value as of every `run_date` that has new messages for it."""
    next_run_date = date_add(
        millis_to_utc_date(f"(unix_millis(arrived_at) - {start_offset_ms})"), 1
    )
    upserts = (
        get_upsert_messages(change_log)
        .withColumn("run_date", greatest(next_run_date, lit(first_run_date)))
        .where(
            in_fact_range(date_key("rate_date")) & (col("run_date") <= last_run_date)
        )
    )
    latest_per_run = last_per_key(
        upserts.select(*RATE_KEY, "run_date", *LOG_ORDER, "value"),
        [*RATE_KEY, "run_date"],
        LOG_ORDER,
    )
    running_latest_sql = f"max({struct_of([*LOG_ORDER, 'value'])}) OVER (PARTITION BY {', '.join(RATE_KEY)} ORDER BY run_date)"
    return latest_per_run.selectExpr(
        *RATE_KEY, "run_date", f"({running_latest_sql}).value AS value"
    )


def _compute_new_rate_steps(versions: pa.Table) -> pa.Table:
    """For one currency, pair each new rate version with the previous and next rates known as of its run.

    Late-arriving rates fill gaps and change which dates are adjacent, so a window over the versions cannot do this.
    """
    versions = versions.sort_by("run_date")
    run_days, rate_days = (
        versions[name].cast(pa.int32()).to_pylist()
        for name in ("run_date", "rate_date")
    )
    known_days, index_by_day, prev_indices, curr_indices = [], {}, [], []
    for _, indices in groupby(range(len(rate_days)), run_days.__getitem__):
        new_index_by_day = {rate_days[index]: index for index in indices}
        for day in new_index_by_day.keys() - index_by_day.keys():
            insort(known_days, day)
        index_by_day |= new_index_by_day
        for end_pos in {
            bisect_left(known_days, day) + offset
            for day in new_index_by_day
            for offset in (0, 1)
        } - {0, len(known_days)}:
            prev_indices.append(index_by_day[known_days[end_pos - 1]])
            curr_indices.append(index_by_day[known_days[end_pos]])
    prev_indices, curr_indices, latest_run_indices = (
        pa.array(indices, pa.int64())
        for indices in (
            prev_indices,
            curr_indices,
            map(max, prev_indices, curr_indices),
        )
    )
    step_cols = [
        versions["run_date"].take(latest_run_indices),
        versions["value"].take(prev_indices),
        versions["value"].take(curr_indices),
    ]
    keys = versions.select(RATE_KEY).take(curr_indices)
    return pa.table(
        [*keys.columns, *step_cols], [*RATE_KEY, "run_date", "prev_value", "new_value"]
    )


def replay_runs(
    warehouse: Warehouse,
    change_log: DataFrame,
    first_run_date: date,
    last_run_date: date,
    threshold: Decimal = JUMP_THRESHOLD,
    start_time: time = time(6),
) -> None:
    """Overwrite the mart and alert log by simulating daily runs at `start_time` (UTC), starting from empty tables.

    Like staging, each run applies the rows that arrived before it in log order and ignores deletes. `refreshed_at`
    and `created_at` identify the run that wrote each row.
    """
    start_offset_ms = epoch_millis(datetime.combine(date(1970, 1, 1), start_time))
    versions = write_scratch_table(
        _get_rate_versions(change_log, first_run_date, last_run_date, start_offset_ms),
        "versions",
    )

    def to_run_timestamp(run_date_sql: str):
        return expr(
            f"timestamp_millis(unix_date({run_date_sql}) * {DAY_MS}L + {start_offset_ms})"
        )

    last_refresh_sql = f"least(last_day(add_months(month_start, {MONTHS_BACK})), DATE'{last_run_date}')"
    on_time_versions = versions.withColumn(
        "month_start", trunc("rate_date", "month")
    ).where(f"run_date <= {last_refresh_sql}")
    top_rates = get_monthly_top_rates(
        last_per_key(on_time_versions, RATE_KEY, ["run_date"]), "value"
    )

    increases = (
        versions.groupBy("char_code")
        .applyInArrow(_compute_new_rate_steps, _RATE_STEP_SCHEMA)
        .where(rose_by(threshold))
    )
    valid_increases = increases.withColumn(
        "change_pct", change_pct().try_cast(RATE_ALERTS.columns["change_pct"])
    ).dropna()
    alerts = first_per_key(valid_increases, RATE_KEY, ["run_date"]).selectExpr(
        "*", "bigint(NULL) AS alert_id"
    )
    alerts = fill_surrogate_keys(
        alerts, "alert_id", RATE_KEY, warehouse.spark.range(0).toDF("alert_id")
    )
    run_concurrently(
        lambda: warehouse[MART_TOP_RATES].replace(
            top_rates.withColumn("refreshed_at", to_run_timestamp(last_refresh_sql))
        ),
        lambda: warehouse[RATE_ALERTS].replace(
            alerts.withColumn("created_at", to_run_timestamp("run_date"))
        ),
    )
