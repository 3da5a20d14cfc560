"""Streaming jobs that incrementally maintain alerts and the monthly mart directly from the change log.

Both upsert each micro-batch into a table of latest rate values, then recompute only the affected currency codes.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse import schemas
from ratehouse.functions.rates import JUMP_THRESHOLD, change_pct, rose_by
from ratehouse.operators.frames import ensure_parallelism
from ratehouse.operators.merge import diff_snapshots
from ratehouse.schemas import RATE_KEY
from ratehouse.session import write_scratch_table
from ratehouse.sources.table import Table
from ratehouse.streaming.runner import Source, StreamOptions, start_stream
from ratehouse.views.changes import get_latest_changes, get_upsert_messages
from ratehouse.views.returns import BY_CODE_AND_DATE
from ratehouse.views.star import rank_monthly_means, compute_monthly_means
from ratehouse.warehouse import Warehouse

_ALERT_VALUE_COLUMNS = ("prev_date", "change_pct", "prev_value", "new_value")


def _upsert_latest_values(
    values_table: Table, upserts_df: DataFrame
) -> tuple[DataFrame, tuple[int, ...]]:
    """Store the latest value per rate key in the batch and return the affected currency codes and months."""
    # Materializing the batch gives Spark the size statistics it needs to decide whether to broadcast the codes.
    latest_df = write_scratch_table(get_latest_changes(upserts_df, "value"), "batch")
    return latest_df.select("char_code"), values_table.append(latest_df).months


def _find_rises(rates_df: DataFrame, threshold: Decimal) -> DataFrame:
    lagged_df = rates_df.selectExpr(
        *RATE_KEY,
        f"lag(rate_date) OVER ({BY_CODE_AND_DATE}) AS prev_date",
        f"lag(value) OVER ({BY_CODE_AND_DATE}) AS prev_value",
        "value AS new_value",
    )
    return lagged_df.where(rose_by(threshold)).withColumn("change_pct", change_pct())


def start_live_alerts(
    warehouse: Warehouse,
    log: Source,
    threshold: Decimal = JUMP_THRESHOLD,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that maintains rate increase alerts. Corrections and late data update or retract them.

    Each micro-batch writes only the changed alerts, at most two per input rate. A retraction is written as a
    tombstone row with null value columns.
    """
    values_table = warehouse[schemas.LIVE_ALERT_VALUES]
    alerts_table = warehouse[schemas.LIVE_ALERTS]

    def process_batch(batch_df: DataFrame) -> None:
        codes_df, months = _upsert_latest_values(
            values_table,
            get_upsert_messages(ensure_parallelism(batch_df), [options.source]),
        )
        if months:
            current_alerts_df = _find_rises(
                values_table.read(matching=codes_df), threshold
            )
            diff_df = diff_snapshots(
                alerts_table.read(matching=codes_df),
                current_alerts_df,
                RATE_KEY,
                _ALERT_VALUE_COLUMNS,
            )
            alerts_table.revise(
                diff_df.selectExpr(
                    *RATE_KEY,
                    *(f"after_{name} AS {name}" for name in _ALERT_VALUE_COLUMNS),
                )
            )

    return start_stream(warehouse, "live_alerts", log, process_batch, options)


def start_live_mart(
    warehouse: Warehouse,
    log: Source,
    first_day: date,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that maintains each month's top currencies by average rate, from `first_day` onward.

    Corrections replace the original values. Each micro-batch recomputes averages only for its own currency codes,
    then re-ranks the affected months from the stored averages.
    """
    values_table = warehouse[schemas.LIVE_MART_VALUES]
    means_table = warehouse[schemas.LIVE_MEANS]

    def process_batch(batch_df: DataFrame) -> None:
        upserts_df = get_upsert_messages(
            ensure_parallelism(batch_df), [options.source]
        ).where(f"rate_date >= DATE'{first_day}'")
        codes_df, months = _upsert_latest_values(values_table, upserts_df)
        if months:
            rates_df = values_table.read(months, codes_df).selectExpr(
                "*", "trunc(rate_date, 'month') AS month_start"
            )
            means_table.revise(compute_monthly_means(rates_df, "value"))
            warehouse[schemas.LIVE_MART].replace_months(
                rank_monthly_means(means_table.read(months)), months
            )

    return start_stream(warehouse, "live_mart", log, process_batch, options)
