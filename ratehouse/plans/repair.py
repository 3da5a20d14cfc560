"""Repair every layer from the source table, including the deletes and frozen months that the daily jobs skip.

Each table's changes are journalled before they are applied. The repair is idempotent: a restart finds either the
same changes or none, so it produces the same tables and the same journal.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from ratehouse import schemas
from ratehouse.functions.dates import as_utc, timestamp_literal, date_key, epoch_millis
from ratehouse.functions.sql import struct_of
from ratehouse.plans.alerts import append_alerts
from ratehouse.plans.dimensions import upsert_currencies, upsert_dates
from ratehouse.plans.facts import split_by_fact_range
from ratehouse.schemas import (
    FACT_RATES,
    ODS_RATES,
    RATE,
    RATE_ALERTS,
    RATE_ATTRIBUTES,
    REPAIR_JOURNAL,
    TableSpec,
)
from ratehouse.session import write_scratch_table, run_concurrently
from ratehouse.views.star import Star, get_monthly_top_rates
from ratehouse.warehouse import Warehouse


class _RepairJob:
    def __init__(self, warehouse: Warehouse, run_time: datetime):
        self._warehouse = warehouse
        self._run_time = run_time

    def _journal(self, spec: TableSpec, changes: DataFrame) -> None:
        entries = changes.withColumns(
            {
                "run_time": timestamp_literal(self._run_time),
                "table_name": lit(spec.name),
            }
        )
        self._warehouse[REPAIR_JOURNAL].insert_absent(entries)

    def _restate(
        self,
        spec: TableSpec,
        old_rows: DataFrame,
        new_rows: DataFrame,
        compare_cols: Sequence[str],
        timestamp_col: str,
    ) -> None:
        """Overwrite the table with `new_rows`, journalling `compare_cols[0]`. Unchanged rows keep their timestamp."""
        join_keys = list(dict.fromkeys([*spec.key, "char_code"]))
        date_col = spec.key[0]
        old_values = old_rows.selectExpr(
            *join_keys, f"{struct_of(compare_cols)} AS old", timestamp_col
        )
        joined = write_scratch_table(
            old_values.join(
                new_rows.selectExpr(*join_keys, f"{struct_of(compare_cols)} AS new"),
                join_keys,
                "full",
            ),
            "repair",
        )
        changes = joined.withColumn(
            "date_key",
            date_key(date_col) if spec.columns[date_col] == "date" else col(date_col),
        )
        action_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS action"
        value_exprs = (
            f"{side}.{compare_cols[0]} AS {side}_value" for side in ("old", "new")
        )
        self._journal(
            spec,
            changes.where("NOT old <=> new").selectExpr(
                "date_key", "char_code", action_sql, *value_exprs
            ),
        )
        row_timestamp = when(expr("old <=> new"), col(timestamp_col)).otherwise(
            timestamp_literal(self._run_time)
        )
        self._warehouse[spec].replace(
            joined.where("new IS NOT NULL").select(
                *join_keys, "new.*", row_timestamp.alias(timestamp_col)
            )
        )

    def cleansed_layer(self, source: DataFrame) -> None:
        compare_cols = list(dict.fromkeys(["value", *RATE_ATTRIBUTES]))
        self._restate(
            ODS_RATES,
            self._warehouse[ODS_RATES].read(),
            source,
            compare_cols,
            "load_ts",
        )

    def star(self) -> None:
        warehouse = self._warehouse
        rates = self._warehouse[ODS_RATES].read()
        in_range, out_of_range = split_by_fact_range(rates)
        existing_star = Star.of(warehouse)
        orphaned_facts = existing_star.facts.join(
            existing_star.currencies, "currency_key", "left_anti"
        )
        run_concurrently(
            lambda: upsert_dates(warehouse, rates),
            lambda: upsert_currencies(warehouse, rates, as_utc(self._run_time).date()),
            lambda: warehouse[schemas.OUT_OF_RANGE_RATES].replace(out_of_range),
            lambda: warehouse[schemas.ORPHANED_FACTS].upsert(orphaned_facts),
        )
        star = Star.of(warehouse)
        facts = in_range.join(
            star.currencies.select("char_code", "currency_key"), "char_code"
        )
        facts = facts.withColumnRenamed("value", "rate_value")
        self._restate(
            FACT_RATES, star.coded(star.facts), facts, ["rate_value"], "load_ts"
        )

    def mart(self) -> None:
        spec = schemas.MART_TOP_RATES
        top_rates = get_monthly_top_rates(
            Star.of(self._warehouse).rates(), "rate_value"
        )
        self._restate(
            spec,
            self._warehouse[spec].read(),
            top_rates,
            ["avg_rate", "rank_in_month"],
            "refreshed_at",
        )

    def alerts(self) -> None:
        """Append and journal missing alerts. IDs are assigned on append, so checkpoint the previous max ID first."""
        journal = self._warehouse[REPAIR_JOURNAL]
        alerts = self._warehouse[RATE_ALERTS]
        if journal.marks.get("run_ms") != (run_ms := epoch_millis(self._run_time)):
            last_alert_id = alerts.read().selectExpr("nvl(max(alert_id), 0)").first()[0]
            journal.append(
                journal.read().where("false"),
                {"run_ms": run_ms, "last_alert": last_alert_id},
            )
        append_alerts(self._warehouse, self._run_time)
        new_alerts = alerts.read().where(col("alert_id") > journal.marks["last_alert"])
        value_exprs = (
            f"cast(NULL AS {RATE}) AS old_value",
            f"cast(change_pct AS {RATE}) AS new_value",
        )
        new_alerts = new_alerts.withColumn("date_key", date_key("rate_date"))
        self._journal(
            RATE_ALERTS,
            new_alerts.selectExpr(
                "date_key", "char_code", "'insert' AS action", *value_exprs
            ),
        )


def repair_warehouse(
    warehouse: Warehouse, source: DataFrame, run_time: datetime
) -> DataFrame:
    """Sync the cleansed layer with the source rates, propagate the changes and return this run's journal.

    Facts are fully synced, every month of the mart is restated, and missing alerts are added; existing alerts are kept.
    Rates outside the fact table's date range and existing facts with no matching currency are quarantined.
    """
    repair = _RepairJob(warehouse, run_time)
    repair.cleansed_layer(source)
    repair.star()
    repair.mart()
    repair.alerts()
    return (
        warehouse[REPAIR_JOURNAL]
        .read()
        .where(col("run_time") == timestamp_literal(run_time))
        .drop("run_time")
    )
