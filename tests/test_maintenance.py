"""Test validated loads, repairs, replays, topic records and conversions against hand-written expected results."""

import json
from dataclasses import astuple
from datetime import date
from decimal import Decimal

import pytest

from ratehouse import schemas
from ratehouse.plans import mart
from ratehouse.plans.constraints import validate_and_load
from ratehouse.plans.conversion import convert_ledger
from ratehouse.plans.repair import repair_warehouse
from ratehouse.plans.replay import replay_runs
from ratehouse.plans.topic import publish_changes
from ratehouse.sources.kafka import to_ordered_kafka_records
from tests.made_up import make_envelope, frame, make_message, make_rate, utc
from tests.support import (
    to_multiset,
    group_by_key,
    records,
    track_shuffle_records,
    session_settings,
)

MAY_DAYS = [date(2025, 5, day) for day in range(1, 10)]


def make_fact_row(date_key: int | None, currency_key: int) -> dict:
    return {
        "rate_date_key": date_key,
        "currency_key": currency_key,
        "rate_value": Decimal(1),
    }


def test_constraint_violation_rejects_only_the_affected_table(spark, warehouse):
    date_row = {
        "date_key": 20250501,
        "full_date": MAY_DAYS[0],
        "month_start": MAY_DAYS[0],
        "year_num": 2025,
        "month_num": 5,
    }
    rows_by_table = {
        schemas.FACT_RATES: [
            make_fact_row(20250501, 1),
            make_fact_row(20300101, 1),
            make_fact_row(20250501, 2),
            make_fact_row(None, 1),
            make_fact_row(None, 1),
        ],
        schemas.DIM_DATE: [date_row, date_row | {"date_key": 20250502}],
        schemas.DIM_CURRENCY: [make_rate(MAY_DAYS[0], "A", 0, currency_key=1)],
        schemas.STG_RATES: [
            make_rate(MAY_DAYS[0], "A", 1),
            make_rate(MAY_DAYS[0], "A", 1, name=None),
            make_rate(MAY_DAYS[0], "A ", 1),
        ],
    }
    warehouse[schemas.DIM_DATE].replace(frame(spark, schemas.DIM_DATE, [date_row]))
    for _ in range(2):
        load_results = validate_and_load(
            warehouse,
            {spec: frame(spark, spec, rows) for spec, rows in rows_by_table.items()},
        )
        assert list(map(astuple, load_results)) == [
            ("dim_date", 2, 0, 2, 0, 0, False, 1),
            ("dim_currency", 1, 0, 0, 0, 0, True, 1),
            ("stg_rates", 3, 1, 2, 0, 0, False, 0),
            ("fact_rates", 5, 2, 0, 4, 1, False, 0),
        ]
    rejected_rows = (
        warehouse[schemas.REFUSED_ROWS].read().where("broken = 'date_range'").collect()
    )
    assert [json.loads(row.row_json)["rate_date_key"] for row in rejected_rows] == [
        20300101
    ]


def test_valid_table_is_shuffled_only_for_key_check_and_write(spark, warehouse):
    rates = frame(
        spark,
        schemas.ODS_RATES,
        [make_rate(day, f"C{n}", 1) for day in MAY_DAYS for n in range(100)],
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_shuffle_records(spark) as shuffles:
        (load_result,) = validate_and_load(warehouse, {schemas.ODS_RATES: rates})
    assert (
        astuple(load_result) == ("ods_rates", 900, 0, 0, 0, 0, True, 900)
        and shuffles.count(900) == 2
    )
    assert to_multiset(warehouse[schemas.ODS_RATES].read()) == to_multiset(rates)


def test_validated_load_handles_null_keys_duplicates_hot_key_and_empty_input(
    spark, warehouse
):
    currencies = [
        (1, "A"),
        (1, "A"),
        (2, "B"),
        (3, "B"),
        (None, "C"),
        (None, "D"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    rows_by_table = {
        schemas.DIM_CURRENCY: [
            make_rate(MAY_DAYS[0], code, 0, currency_key=key)
            for key, code in currencies
        ],
        schemas.RAW_RATES: [make_rate(MAY_DAYS[0], None, 1), make_rate(None, "A", 1)]
        * 2,
        schemas.STG_RATES: [
            make_rate(MAY_DAYS[0], code, n)
            for n in range(50)
            for code in ("HOT", f"C{n}")
        ],
        schemas.ODS_RATES: [],
    }
    load_results = validate_and_load(
        warehouse,
        {spec: frame(spark, spec, rows) for spec, rows in rows_by_table.items()},
    )
    assert list(map(astuple, load_results)) == [
        ("dim_currency", 9, 4, 4, 0, 0, False, 0),
        ("raw_rates", 4, 4, 0, 0, 0, False, 0),
        ("stg_rates", 100, 0, 50, 0, 0, False, 0),
        ("ods_rates", 0, 0, 0, 0, 0, True, 0),
    ]
    rejected_rows = (
        warehouse[schemas.REFUSED_ROWS]
        .read()
        .where("table_name = 'stg_rates'")
        .collect()
    )
    assert sorted(json.loads(row.row_json)["value"] for row in rejected_rows) == list(
        range(50)
    )


def test_replayed_runs_use_only_data_available_at_run_time(spark, warehouse):
    arrivals = [
        (utc(2025, 5, 1), MAY_DAYS[0], 100),
        (utc(2025, 5, 3, 6), MAY_DAYS[2], 104),
        (utc(2025, 5, 5, 5, 59), MAY_DAYS[3], 208),
        (utc(2025, 5, 6), MAY_DAYS[3], 104),
        (utc(2025, 5, 7, 6), MAY_DAYS[1], 80),
        (utc(2025, 9, 30, 6), MAY_DAYS[0], 900),
    ]
    log = [
        make_message(
            n, make_envelope("u", n, make_rate(day, "A", value)), arrived_at=arrived_at
        )
        for n, (arrived_at, day, value) in enumerate(arrivals)
    ]
    replay_runs(
        warehouse,
        frame(spark, schemas.RATE_CHANGES, log),
        MAY_DAYS[1],
        date(2025, 12, 1),
    )
    assert to_multiset(
        warehouse[schemas.RATE_ALERTS].read(), "rate_date", "change_pct", "created_at"
    ) == {
        (MAY_DAYS[3], 1, utc(2025, 5, 5, 6)): 1,
        (MAY_DAYS[2], Decimal("0.3"), utc(2025, 5, 8, 6)): 1,
    }
    assert to_multiset(warehouse[schemas.MART_TOP_RATES].read()) == {
        (MAY_DAYS[0], "A", 97, 1, utc(2025, 9, 30, 6)): 1
    }


def test_topic_records_are_deduplicated_and_in_commit_order(spark):
    changes = [
        make_envelope(
            "ud"[lsn % 2], lsn, make_rate(MAY_DAYS[0], f"C{lsn % 3 and lsn}", 1)
        )
        for lsn in range(90, 0, -1)
    ]
    payloads = [*changes, f" {changes[0]}", "broken", None]
    log = frame(
        spark,
        schemas.RATE_CHANGES,
        [make_message(n, payload, record_key="?") for n, payload in enumerate(payloads)]
        * 2,
    )
    publish_result = publish_changes(log, "fx")
    rows = records(publish_result.records)
    assert publish_result.left_out == 2 and sorted(
        row["record_value"] for row in rows
    ) == sorted(payloads[1:-2])
    assert {(row["lsn"], row["seq"]) for row in rows if row["char_code"] == "C0"} == {
        (3 * n, n) for n in range(1, 31)
    }
    assert all(
        json.loads(row["record_key"])
        == {"rate_date": 20209, "char_code": row["char_code"]}
        for row in rows
    )

    kafka_records = records(to_ordered_kafka_records(publish_result.records))
    assert set(to_multiset(kafka_records, "topic", "partition")) == {
        ("fx.raw.daily_rates", partition) for partition in range(3)
    }
    for key_records in group_by_key(kafka_records, "key").values():
        lsns = [json.loads(row["value"])["source"]["lsn"] for row in key_records]
        assert lsns == sorted(lsns) and len(to_multiset(key_records, "partition")) == 1


def test_ledger_conversion_is_exact_and_uses_as_of_rate(spark, warehouse):
    max_rate = "99999999999999.9999"
    rates = [
        make_rate(MAY_DAYS[1], "A", "0.005"),
        make_rate(MAY_DAYS[3], "A", 0),
        make_rate(MAY_DAYS[4], "A", 9, nominal=0),
        make_rate(MAY_DAYS[6], "A", "49.999", nominal=10_000),
        make_rate(MAY_DAYS[0], "B", max_rate),
    ]
    cases = [
        ("A", MAY_DAYS[0], "1", None, "no_rate"),
        ("A", MAY_DAYS[1], "0.01", "0.0001", "converted"),
        ("A", MAY_DAYS[5], "-0.01", "-0.0001", "converted"),
        ("A", MAY_DAYS[6], "0.01", "0", "converted"),
        (
            "B",
            MAY_DAYS[8],
            "9999999999999999.99",
            "999999999999999998000000000000.0000",
            "converted",
        ),
        ("a", MAY_DAYS[8], "1", None, "no_rate"),
        *(
            (*entry, None, "incomplete")
            for entry in (
                ("A", MAY_DAYS[8], None),
                (None, MAY_DAYS[8], "1"),
                ("A", None, "1"),
            )
        ),
    ]
    entries = [
        (n, code, day, amount and Decimal(amount))
        for n, (code, day, amount, _, _) in enumerate(cases)
    ]
    ledger = spark.createDataFrame(entries, schemas.LEDGER.ddl)
    counts = convert_ledger(warehouse, ledger, frame(spark, schemas.ODS_RATES, rates))
    assert counts == {"converted": 4, "no_rate": 2, "incomplete": 3}
    actual = to_multiset(
        warehouse[schemas.CONVERTED_LEDGER].read(), "entry_id", "home_amount", "status"
    )
    assert actual == {
        (n, home_amount and Decimal(home_amount), status): 1
        for n, (*_, home_amount, status) in enumerate(cases)
    }
