"""Test each report against hand-computed results on small datasets with ties, nulls and boundary values.

Expected results list the output rows; for data quality checks, only the failing rows are listed.
Dates in 2025 omit the year, and `-` represents null.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Observation

from ratehouse import schemas
from ratehouse.functions.dates import epoch_millis
from ratehouse.reports import queries
from ratehouse.reports.checks import observe_key_resolution
from ratehouse.schemas import (
    MART_TOP_RATES,
    ODS_RATES,
    RATE_ALERTS,
    RATE_CHANGES,
    RAW_RATES,
    STG_RATES,
)
from tests.made_up import make_envelope, make_message, make_rate, utc, write_inputs
from tests.support import records


def day(text: str) -> date:
    return date.fromisoformat(text if len(text) > 5 else f"2025-{text}")


def series(code: str, points: str, **others) -> list[dict]:
    """Build rate rows from date=value pairs such as '06-02=100'; the value defaults to 1."""
    pairs = (point.partition("=") for point in points.split())
    return [
        make_rate(day(date_str), code, value or 1, **others)
        for date_str, _, value in pairs
    ]


def make_ods_tables(*row_groups: list[dict]) -> dict:
    return {ODS_RATES: sum(row_groups, [])}


def star(*row_groups: list[dict], without: tuple[str, ...] = ()) -> dict:
    """Build star schema tables from rate rows, with sequential currency keys starting at 1.

    Dates and currency codes in `without` are omitted from the dimension tables.
    """
    rates = [
        row | {"date_key": int(f"{row['rate_date']:%Y%m%d}")}
        for row in sum(row_groups, [])
    ]
    currency_keys = {
        code: key
        for key, code in enumerate(dict.fromkeys(row["char_code"] for row in rates), 1)
    }
    dates_by_key = {
        row["date_key"]: row["rate_date"]
        for row in rates
        if shown(row["rate_date"]) not in without
    }
    return {
        schemas.FACT_RATES: [
            {
                "rate_date_key": row["date_key"],
                "currency_key": currency_keys[row["char_code"]],
                "rate_value": row["value"],
            }
            for row in rates
        ],
        schemas.DIM_DATE: [
            dict(
                zip(
                    schemas.DIM_DATE.columns,
                    (key, rate_date, rate_date.replace(day=1), 2025, rate_date.month),
                )
            )
            for key, rate_date in dates_by_key.items()
        ],
        schemas.DIM_CURRENCY: [
            make_rate(None, code, 0, currency_key=currency_keys[code])
            for code in currency_keys.keys() - without
        ],
    }


def make_cdc_log(*changes: str) -> dict:
    """Build CDC messages in offset order from 'op lsn code value [ts_ms [feed]]' strings.

    All rates are dated 06-02, and a duplicate of the first message is appended.
    """

    def make_row(
        offset: int,
        op: str,
        lsn: str,
        code: str,
        value: str,
        ts_ms: str = "0",
        feed: str = "a",
    ) -> dict:
        return make_message(
            offset,
            make_envelope(
                op, int(lsn), make_rate(day("06-02"), code, value), int(ts_ms)
            ),
            feed=f"feed_{feed}",
        )

    rows = [make_row(offset, *change.split()) for offset, change in enumerate(changes)]
    return {RATE_CHANGES: rows + rows[:1]}


def alerts(*row_groups: list[dict]) -> dict:
    alert_values = {
        "change_pct": Decimal("0.5"),
        "prev_value": Decimal(2),
        "new_value": Decimal(3),
    }
    return {
        RATE_ALERTS: [
            row | alert_values | {"alert_id": alert_id}
            for alert_id, row in enumerate(sum(row_groups, []), 1)
        ]
    }


def mart(*rows: str) -> dict:
    parsed_rows = (
        (day(month), code, Decimal(mean), int(rank))
        for month, code, mean, rank in map(str.split, rows)
    )
    return {
        MART_TOP_RATES: [dict(zip(MART_TOP_RATES.columns, row)) for row in parsed_rows]
    }


def shown(value) -> str:
    if isinstance(value, datetime):
        return str(epoch_millis(value))
    if isinstance(value, Decimal | float):
        return f"{value:.6f}".rstrip("0").rstrip(".")
    return "-" if value is None else str(value).removeprefix("2025-").replace(" ", "_")


EVENT_TS_MS = epoch_millis(utc(2025, 10, 1))
SNAPSHOT_TS_MS = epoch_millis(utc(2026, 1, 19))
# Currency A rises by exactly 5%, rises by just under 5%, falls by exactly 5%, drops to zero, then rises from zero.
RATE_CHANGE_TABLES = star(
    series(
        "A", "06-01=100 06-03=105 06-04=110.2499 06-05=200 06-06=190 06-07=0 06-08=9"
    ),
    series("LOST", "06-01=1 06-05=2"),
    without=("06-05", "LOST"),
)
SEVEN_CODE_VALUE_PAIRS = list(zip("ABCDEFG", (9, 9, 8, 7, 6, 5, 4)))

CASES = {
    "alert_threshold_sweep": (
        RATE_CHANGE_TABLES,
        "06-01 0.01 4 2 1; 06-01 0.02 4 2 1; 06-01 0.03 4 2 1; 06-01 0.05 4 1 1; 06-01 0.1 4 0 0; 06-01 0.2 4 0 0",
    ),
    "two_way_jump_alerts": (
        RATE_CHANGE_TABLES,
        "06-03 A up 0.05 100 105; 06-06 A down -0.05 200 190; 06-07 A down -1 190 0",
    ),
    "stored_alert_audit": (
        RATE_CHANGE_TABLES | alerts(series("A", "06-03 06-03 06-04 06-05 06-08")),
        """1 06-03 A holds 0.5 0.05 False; 2 06-03 A holds 0.5 0.05 True; 3 06-04 A void 0.5 0.05 False;
        4 06-05 A no_fact 0.5 - False; 5 06-08 A undefined 0.5 - False""",
    ),
    "check_fact_references": (
        RATE_CHANGE_TABLES,
        "20250605 1 200 True False; 20250601 2 1 False True; 20250605 2 2 True True",
    ),
    "fact_resolve_keys": (
        RATE_CHANGE_TABLES
        | make_ods_tables(series("A", "06-01 06-05"), series("a", "06-01 06-05")),
        "06-01 A 20250601 1 1 resolved; 06-05 A - 1 1 no_date; 06-01 a 20250601 - 1 no_currency; 06-05 a - - 1 neither",
    ),
    "calendar_filled_rates": (
        make_ods_tables(
            series("A", "05-10=0 05-19=2"),
            series("B", "2026-01-30=-3 2026-02-05=4"),
            series("C", "05-01"),
        ),
        "A 05-18 05-10 0 1 True; A 05-19 05-19 2 1 False; B 2026-01-30 2026-01-30 -3 1 False",
    ),
    "change_churn_by_currency": (
        make_cdc_log("r 1 A 1", "u 2 A 7", "u 2 A 1", "d 3 A 1", "u 4 A 1", "c 5 a 1"),
        "A 1 1 0 2 1 1; a 1 0 1 0 0 0",
    ),
    "check_partition_range": (
        star(series("A", "2029-12-31 2030-01-01"))
        | {STG_RATES: [*series("A", "2019-12-31 2020-01-01") * 2, {}]},
        "fact_rates 20300101 after 1; stg_rates 20191231 before 2",
    ),
    "check_unique_keys": (
        alerts(series("A", "06-01 06-01"))
        | {STG_RATES: [*series("A", "06-01") * 3, *series("A ", "06-01"), {}, {}]},
        "rate_alerts 06-01 A 2 2; stg_rates 06-01 A 3 1",
    ),
    "check_required_columns": (
        make_ods_tables(series("", "06-01=0", name=None) * 2, series("A", "06-01")),
        "ods_rates name 3 2 False",
    ),
    "check_declared_columns": (
        alerts(series(None, "06-01"), series("", "06-01")),
        "rate_alerts char_code 2 1 False",
    ),
    "check_declared_keys": (
        mart("06-01 A 1 1", "06-01 A 2 1", "06-01 A 2 1", "06-01 a 1 1"),
        "mart_top_rates month_start,_char_code 1 2 False",
    ),
    "check_date_dimension": (
        star(series("A", "12-31 2026-01-01")),
        "20260101 year_num 2025 2026 1",
    ),
    "code_spelling_variants": (
        make_ods_tables(
            *map(
                series,
                ("ABC", " abc", "АВС", "A BC"),
                ("06-01", "06-01 06-03", "06-02 06-04", "06-01"),
            )
        ),
        "ABC ABC _abc 1 06-01 06-01; _abc ABC _abc 2 06-01 06-03; АВС ABC _abc 2 06-02 06-04",
    ),
    "cross_rates_to_base": (
        make_ods_tables(
            series("ZQX", "06-01=20 06-07=0", nominal=10),
            series("A", "05-31=3 06-08=3 06-09=3"),
        ),
        "06-01 ZQX 06-01 1; 05-31 A - -; 06-08 A 06-01 1.5; 06-09 A - -",
    ),
    "cumulative_move_alerts": (
        make_ods_tables(
            series("A", "06-01=100 06-02=103 06-03=105 06-04=0 06-05=99.75"),
            series("A", "06-06=900", nominal=10),
        ),
        "A 06-03 1 up 06-01 100 105; A 06-05 2 down 06-03 105 99.75",
    ),
    "currency_dimension_history": (
        make_ods_tables(
            series("A", "06-01 06-09 06-20"), series("A", "06-12", name="coin")
        ),
        """A 1 007 V1 Coin 1 06-01 06-11 False 2; A 2 007 V1 coin 1 06-12 06-19 False 1;
        A 3 007 V1 Coin 1 06-20 9999-12-31 True 1""",
    ),
    "currency_lineage": (
        make_ods_tables(
            *(
                series(code, date_str, val_id="1")
                for code, date_str in (("A", "06-01"), ("C", "06-01"))
            ),
            *(
                series(code, "06-02", val_id=val_id)
                for code, val_id in (("C", "2"), ("B", "2"), ("D", ""), ("E", ""))
            ),
        ),
        "A A 3 B; B A 3 B; C A 3 B; D D 1 D; E E 1 E",
    ),
    "daily_top_movers": (
        star(
            *(
                series(code, f"06-01=2 06-02={value}")
                for code, value in [*SEVEN_CODE_VALUE_PAIRS, ("H", 1), ("I", 2)]
            )
        ),
        """06-02 A up 3.5 1; 06-02 B up 3.5 1; 06-02 C up 3 2; 06-02 D up 2.5 3; 06-02 E up 2 4; 06-02 F up 1.5 5;
        06-02 H down -0.5 1""",
    ),
    "dual_feed_reconcile": (
        make_cdc_log(
            "u 1 A 1 86399999",
            "u 1 A 1 86400000 b",
            "d 2 A 1 86400000 b",
            "r 3 A 1",
            "u 4 A 1 0 c",
            "c 5 B 1",
        ),
        "1970-01-01 2 1 1 0 1; 1970-01-02 1 0 0 1 0",
    ),
    "frozen_mart_drift": (
        star(
            *(
                series(code, f"08-31={value} 09-01")
                for code, value in SEVEN_CODE_VALUE_PAIRS[:4]
            )
        )
        | mart(
            "08-01 A 9 1", "08-01 B 8 1", "08-01 C 1 3", "08-01 X 1 1", "09-01 X 1 1"
        ),
        """08-01 A 9 9 1 1 same; 08-01 B 8 9 1 1 average_changed; 08-01 C 1 8 3 2 rank_changed;
        08-01 D - 7 - 3 only_fresh; 08-01 X 1 - 1 - only_stored""",
    ),
    "frozen_rate_runs": (
        make_ods_tables(
            series(
                "A", "06-01=0 06-02=0 06-09=0 06-10=0 06-11=0 06-12 06-13 06-14 06-15"
            ),
            series("A", "06-16 06-17 06-18 06-19 06-20", nominal=10),
        ),
        "A 06-01 06-11 5 0 1 False; A 06-16 06-20 5 1 10 True",
    ),
    "ignored_deletes_audit": (
        make_cdc_log(
            "d 2 A 1 7", "u 1 A 1", "d 3 B 1", "c 4 B 1", "d 5 C 1 9", "d 6 D 1"
        )
        | make_ods_tables(*(series(code, "06-02=4") for code in "ABC"))
        | star(series("A", "06-02")),
        "06-02 A 4 2 7 True; 06-02 C 4 5 9 False",
    ),
    "latest_rates_lookup": (
        star(
            series("A", "12-20=0 12-27 12-29"),
            series("B", "12-28=5"),
            series("C", "12-29"),
            without=("12-27",),
        ),
        "1 A 1 12-20 0 8; 2 B 1 12-28 5 0; 3 C 1 - - -",
    ),
    "layer_freshness": (
        star(series("A", "2026-01-31"))
        | {
            RAW_RATES: series("A", "2026-01-29 2026-02-01"),
            STG_RATES: [*series("B", "06-01", name=None), {}],
        },
        "A 2026-01-29 - - 2026-01-31 -2; B - 06-01 - - -",
    ),
    "layer_reconciliation": (
        make_ods_tables(series("A", "06-01=3"), series("C", "06-01=4"))
        | {
            RAW_RATES: series("A", "06-01=2") + series("B", "06-01=5"),
            STG_RATES: [
                *series("A", "06-01=9"),
                *series("A", "06-01=1 06-01=2", event_ts=utc(2025, 6, 1)),
                *series("B", "06-01=5", name=None),
            ],
        },
        "raw_to_stg 06-01 1 0 1 0 5; stg_to_ods 06-01 0 1 0 1 -5; ods_to_fact 06-01 0 0 2 0 7",
    ),
    "monthly_rank_movements": (
        star(
            *(series(code, f"06-30={value}") for code, value in SEVEN_CODE_VALUE_PAIRS),
            *(
                series(code, f"07-01={value}")
                for code, value in zip("ACBG", (9, 9, 8, 7))
            ),
        ),
        """06-01 A 1 - entered; 06-01 B 1 - entered; 06-01 C 2 - entered; 06-01 D 3 - entered; 06-01 E 4 - entered;
        06-01 F 5 - entered; 07-01 A 1 1 same; 07-01 C 1 2 up; 07-01 B 2 1 down; 07-01 G 3 6 entered;
        07-01 D - 3 left; 07-01 E - 4 left; 07-01 F - 5 left""",
    ),
    "monthly_rate_summary": (
        star(series("A", "06-01=0 06-02=50 06-30=-0.0001 07-01=2"), without=("06-02",)),
        "06-01 A 2 -0.0001 0 -0.0001 -0.0001 0; 07-01 A 1 2 2 2 2 2",
    ),
    "per_unit_jump_alerts": (
        make_ods_tables(
            series("A", "06-01=100 06-02=0 06-03=105 06-05=210"),
            series("A", "06-04=1050", nominal=10),
        ),
        "06-03 A real 0.05 0.05 1 1; 06-04 A nominal_only 9 0 1 10; 06-05 A hidden -0.8 1 10 1",
    ),
    "rate_revision_history": (
        make_cdc_log(
            "u 2 A 9 20", "c 1 A 5 10", "u 2 A 5 20", "d 3 A 5 30", "c 4 A 5 40"
        ),
        "06-02 A 1 5 2 1 10 30; 06-02 A 2 - 1 3 30 40; 06-02 A 3 5 1 4 40 -",
    ),
    "rate_series_gaps": (
        make_ods_tables(series("A", "06-06 06-09=0 06-10 06-17"), series("B", "06-12")),
        "A 06-11 06-16 6 4",
    ),
    "rates_as_known_at": (
        make_cdc_log(
            *(f"c 1 {code} 1 {EVENT_TS_MS - 1}" for code in "ABC"),
            *(
                f"{change} {EVENT_TS_MS}"
                for change in ("u 2 A 2", "d 2 B 1", "u 2 C 1", "c 2 D 1", "c 2 E 1")
            ),
            "d 1 E 1",
        ),
        "06-02 A 1 2 revised; 06-02 B 1 - deleted; 06-02 C 1 1 same",
    ),
    "rolling_rate_volatility": (
        make_ods_tables(series("A", "06-01=1 06-02=2 06-03=0 06-30=1 07-02=1")),
        "06-01 A 1 1 -; 06-02 A 2 1.5 -; 06-30 A 3 1.333333 0.980258; 07-02 A 2 1 0.490129",
    ),
    "stale_replay_report": (
        make_cdc_log("u 5 A 1", "u 5 A 2", "u 3 A 3", "u 4 A 4", "u 1 a 5"),
        "2 0 06-02 A 3 5 3 2 False; 3 0 06-02 A 4 5 4 2 True",
    ),
    "lost_changes_audit": (
        make_cdc_log(
            "u 2 SAME 2",
            "c 1 SAME 1",
            "c 1 STALE 1",
            "c 1 KEPT 4",
            "c 1 GONE 1",
            f"d 2 GONE 1 {SNAPSHOT_TS_MS - 1}",
            f"c 1 LATE 5 {SNAPSHOT_TS_MS}",
        )
        | {
            RAW_RATES: series("SAME", "06-02=2")
            + series("STALE", "06-02=3")
            + series("LATE", "06-02=5")
        },
        "06-02 STALE update 1 3; 06-02 KEPT delete 4 -; 06-02 LATE create - 5",
    ),
    "top_five_per_unit": (
        make_ods_tables(
            series("A", "08-31=99 09-01=10", nominal=3),
            series("B", "09-02=20", nominal=6),
            series("C", "09-01=0 09-02=-1"),
            series("D", "09-01=99", nominal=0),
        ),
        "09-01 A 3.333333 1 1; 09-01 B 3.333333 1 1; 09-01 C -0.5 2 2",
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(spark, tmp_path, name):
    tables, expected = CASES[name]
    result = records(getattr(queries, name)(spark, write_inputs(tmp_path, tables)))
    actual_lines = [
        " ".join(map(shown, row.values())) for row in result if not row.get("passed")
    ]
    assert sorted(actual_lines) == sorted(line.strip() for line in expected.split(";"))


def test_key_resolution_metrics_are_observed_during_read(spark):
    observation = Observation()
    observe_key_resolution(
        spark.sql("VALUES ('resolved'), ('no_date'), ('neither') AS rates(outcome)"),
        observation,
    ).collect()
    assert observation.get == {"read": 3, "resolved": 1, "dropped": 2}
