"""Compare sketch-based approximate aggregates with exact results."""

from collections import Counter

import pytest

from ratehouse.catalog import get_sql_statement
from ratehouse.functions.dates import epoch_millis
from ratehouse.reports import estimates, queries
from tests.made_up import VALID_ENVELOPE
from tests.support import group_by_key, records


def assert_approx_quantile(estimate, values, quantile, rank_error, tolerance=0):
    assert any(abs(value - estimate) <= tolerance for value in values)
    assert (
        sum(value < estimate - tolerance for value in values) / len(values)
        <= quantile + rank_error
    )
    assert (
        sum(value <= estimate + tolerance for value in values) / len(values)
        >= quantile - rank_error
    )


@pytest.fixture
def valid_rows(duck) -> list[dict]:
    return records(duck.sql(get_sql_statement("valid_rows")))


def test_replication_lag(spark, data_dir, valid_rows):
    messages = {
        (row["log_offset"], row["log_partition"]): row
        for row in valid_rows
        if row["op"] != "r"
    }
    by_feed_day = group_by_key(
        ({**row, "day": row["arrived_at"].date()} for row in messages.values()),
        "feed",
        "day",
    )
    actual = records(queries.approx_replication_lag(spark, data_dir))
    assert len(actual) == len(by_feed_day)
    for row in actual:
        lags = [
            epoch_millis(msg["arrived_at"]) - msg["ts_ms"]
            for msg in by_feed_day[row["feed"], row["arrival_date"]]
        ]
        assert (row["messages"], row["max_ms"]) == (len(lags), max(lags))
        for percentile in (50, 95, 99):
            assert_approx_quantile(
                row[f"p{percentile}_ms"], lags, percentile / 100, 0.005
            )


def test_change_quantiles(spark, data_dir, duck):
    steps_by_month = group_by_key(
        records(duck.sql(get_sql_statement("fact_steps")).filter("base > 0")),
        "month_start",
    )
    actual = records(queries.approx_change_quantiles(spark, data_dir))
    assert len(actual) == len(steps_by_month)
    for row in actual:
        changes = [
            float(step["gain"] / step["base"])
            for step in steps_by_month[(row["month_start"],)]
        ]
        assert row["changes"] == len(changes)
        for percentile in (1, 50, 95, 99):
            estimate = row[f"p{percentile:02d}"]
            assert_approx_quantile(
                estimate,
                changes,
                percentile / 100,
                0.002,
                1e-12 * max(1, abs(estimate)),
            )


def test_distinct_keys(spark, data_dir, valid_rows):
    rows_by_period = group_by_key(
        ({**row, "month": f"{row['arrived_at']:%Y-%m}"} for row in valid_rows), "month"
    )
    rows_by_period[("all",)] = valid_rows
    actual = records(queries.approx_distinct_changed_keys(spark, data_dir))
    assert len(actual) == len(rows_by_period)
    for row in actual:
        rows = rows_by_period[(row["period"],)]
        assert row["log_rows"] == len(rows)
        assert row["rate_keys"] == pytest.approx(
            len(group_by_key(rows, "rate_date", "char_code")), rel=0.05, abs=2
        )
        assert row["currencies"] == pytest.approx(
            len(group_by_key(rows, "char_code")), rel=0.05, abs=2
        )


def assert_heavy_hitters(actual: list[dict], exact_counts: Counter):
    total = exact_counts.total()
    reported = {row["char_code"]: row for row in actual}
    assert {
        code for code, count in exact_counts.items() if count >= 0.002 * total
    } <= reported.keys()
    for code, row in reported.items():
        assert row["total_rows"] == total and exact_counts[code] >= 0.001 * total
        assert abs(row["estimated_rows"] - exact_counts[code]) <= 0.001 * total


def test_frequent_codes(spark, data_dir, valid_rows):
    actual = records(queries.approx_busiest_currencies(spark, data_dir))
    assert_heavy_hitters(actual, Counter(row["char_code"] for row in valid_rows))


def test_frequent_codes_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = """CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 480 = 1 THEN 'BUSY' WHEN id % 1200 = 2 THEN 'CALM'
              ELSE string(id) END"""
    codes_df = spark.range(120_000).selectExpr(f"{code_expr} AS code")
    log_df = codes_df.selectExpr(
        f"replace('{VALID_ENVELOPE}', 'AAA', code) AS record_value"
    )
    assert_heavy_hitters(
        records(estimates.estimate_frequent_codes(log_df)),
        Counter(row["code"] for row in records(codes_df)),
    )
