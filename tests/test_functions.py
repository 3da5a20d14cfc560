"""Edge-case tests for column expressions."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lit

from ratehouse import schemas
from ratehouse.functions import dates, documents, envelopes, rates
from ratehouse.plans.mart import get_window_start
from ratehouse.reports.changes import detect_schema_drift
from ratehouse.reports.documents import explode_document_entries
from ratehouse.views.changes import parse_messages
from ratehouse.views.star import get_monthly_top_rates
from tests.made_up import (
    VALID_ENVELOPE,
    INVALID_ENVELOPES,
    make_document,
    entry,
    make_envelope,
    fetch,
    frame,
    make_message,
    make_rate,
    utc,
)
from tests.support import to_multiset, records


def test_decoding_matches_windows_1251_for_every_byte(spark):
    payload = bytes(range(256))
    decoded_df = (
        spark.range(1)
        .select(lit(payload).alias("payload"))
        .select(documents.decode_payload("payload"))
    )
    assert decoded_df.first()[0] == payload.decode("windows-1251", "ignore")


def test_parses_values_and_nominals(spark):
    cases = [
        ("80,9155", "1", "80.9155", 1),
        ("2,00005", " 10 ", "2.0001", 10),
        ("-2.00005", "-7", "-2.0001", -7),
        ("", "x", "0", 1),
        (None, None, "0", 1),
        ("\t1,5\n", "1.5", "1.5", 1),
        ("99999999999999,9999", "2147483647", "99999999999999.9999", 2147483647),
        ("99999999999999,99995", "2147483648", None, 1),
        *((text, "", None, 1) for text in (" ", "abc", "nan", "1,000,5", "-", ",")),
    ]
    payload = make_document(
        *(entry(value=value, nominal=nominal) for value, nominal, _, _ in cases)
    )
    entries_df = explode_document_entries(
        frame(spark, schemas.RATE_DOCUMENTS, [fetch(1, payload)])
    ).orderBy("entry_no")
    expected = [
        (value and Decimal(value), nominal, value is None)
        for _, _, value, nominal in cases
    ]
    assert [
        (row.value, row.nominal, row.is_bad) for row in entries_df.collect()
    ] == expected


def test_invalid_envelopes_have_expected_rejection_reasons(spark):
    log_df = frame(
        spark,
        schemas.RATE_CHANGES,
        [make_message(n, text) for n, (text, _) in enumerate(INVALID_ENVELOPES)],
    )
    parsed_rows = parse_messages(log_df).orderBy("log_offset").collect()
    assert [(row.record_value, row.reason) for row in parsed_rows] == INVALID_ENVELOPES


def test_fast_path_matches_json_parser_for_standard_layout(spark):
    values = ("0.0001", "12.34565", "9999999999999.9", "7.0")
    rows = [make_rate(date(2025, 5, 18), "Я :{}", value) for value in values]
    originals = [
        make_envelope("u", lsn, row, compact=True) for lsn, row in enumerate(rows)
    ]
    edits = [
        (pos, skip, char)
        for pos in range(len(originals[0]))
        for skip in (0, 1)
        for char in ["", *'09-.e ,"}\\\né']
    ]
    texts = originals + [
        text[:pos] + char + text[pos + skip :]
        for text in originals
        for pos, skip, char in edits
    ]

    log_df = frame(
        spark,
        schemas.RATE_CHANGES,
        [make_message(n, text) for n, text in enumerate(texts)],
    )
    standard_df = log_df.where(envelopes.has_standard_layout("record_value"))
    indented_df = standard_df.withColumn(
        "record_value", concat(lit(" "), "record_value")
    )
    assert {offset for (offset,) in to_multiset(standard_df, "log_offset")} > set(
        range(len(originals))
    )
    assert indented_df.where(envelopes.has_standard_layout("record_value")).isEmpty()
    assert to_multiset(parse_messages(standard_df).drop("record_value")) == to_multiset(
        parse_messages(indented_df).drop("record_value")
    )


def test_values_are_rounded_without_floating_point_error(spark):
    cases = {
        "1.23456789012345678e13": "12345678901234.5678",
        "9.99999999999999999e13": "99999999999999.9999",
        "9.999999999999999995e13": None,
        "-5e-5": "-0.0001",
        "0.00004" + "9" * 50: "0",
        "1e-999999999": "0",
        "1e999999999": None,
    }
    rows = [
        make_message(n, VALID_ENVELOPE.replace("1.5", number))
        for n, number in enumerate(cases)
    ]
    log_df = frame(spark, schemas.RATE_CHANGES, rows)
    actual = [
        (row.value, row.reason)
        for row in parse_messages(log_df).orderBy("log_offset").collect()
    ]
    assert actual == [
        (Decimal(value), None) if value else (None, "bad_type")
        for value in cases.values()
    ]


def test_duplicate_json_keys_are_allowed_with_default_session_config(spark):
    bad_type_json = VALID_ENVELOPE.replace(
        '"nominal": 1', '"x": 1, "x": 2, "nominal": "1"'
    )
    valid_json = VALID_ENVELOPE.replace(
        '"before": null', '"x": 1, "x": 2, "before": "n/a"'
    )

    def make_log_df():
        return frame(
            spark.newSession(),
            schemas.RATE_CHANGES,
            [make_message(1, bad_type_json), make_message(2, valid_json)],
        )

    assert set(to_multiset(parse_messages(make_log_df()), "log_offset", "reason")) == {
        (1, "bad_type"),
        (2, None),
    }
    assert set(
        to_multiset(detect_schema_drift(make_log_df()), "field_name", "problem")
    ) == {("nominal", "wrong_type"), ("x", "unknown")}


def test_truncated_envelopes_are_rejected_as_invalid_json(spark):
    fragments = [VALID_ENVELOPE[:end] for end in range(len(VALID_ENVELOPE))]
    fragments += [VALID_ENVELOPE[start:] for start in range(1, len(VALID_ENVELOPE))]
    log_df = frame(
        spark,
        schemas.RATE_CHANGES,
        [make_message(n, text) for n, text in enumerate(fragments)],
    )
    assert to_multiset(parse_messages(log_df), "reason") == {
        ("not_json",): len(fragments)
    }


@pytest.mark.parametrize(
    "previous, value, change, rose, fell",
    [
        ("100", "105", "0.05", True, False),
        ("100", "104.9999", "0.05", False, False),
        ("100", "95", "-0.05", False, True),
        ("-100", "-105", "0.05", True, False),
        ("-100", "100", "-2", False, True),
        ("10", "0", "-1", False, True),
        ("0", "5", None, False, False),
        ("2", "1.9999", "-0.0001", False, False),
        ("0.0001", "99999999999999.9999", "999999999999999998", True, False),
    ],
)
def test_rate_changes_and_thresholds_use_exact_arithmetic(
    spark, previous, value, change, rose, fell
):
    df = spark.sql(
        f"SELECT {previous}::decimal(18,4) AS prev_value, {value}::decimal(18,4) AS new_value"
    )
    result_df = df.select(
        rates.change_pct(),
        rates.rose_by(rates.JUMP_THRESHOLD),
        rates.fell_by(rates.JUMP_THRESHOLD),
    )
    assert tuple(result_df.first()) == (change and Decimal(change), rose, fell)


def test_ranking_uses_unrounded_averages(spark):
    series = {
        "A": ["1", "1", "1.0001"],
        "B": ["1", "1", "1", "1.0001"],
        "C": ["1", "1", "1.0001"] * 2,
        "D": ["1"],
    }
    rows = [
        (date(2025, 5, 1), code, Decimal(value))
        for code, values in series.items()
        for value in values
    ]
    rates_df = spark.createDataFrame(
        rows, "month_start date, char_code string, value decimal(18,4)"
    )
    ranked_df = get_monthly_top_rates(rates_df, "value", places=2)
    assert set(to_multiset(ranked_df, "char_code", "avg_rate", "rank_in_month")) == {
        ("A", 1, 1),
        ("C", 1, 1),
        ("B", 1, 2),
    }


def test_weekdays_between(spark):
    spans = [
        (date(1969, 12, 20) + timedelta(offset), length)
        for offset in range(21)
        for length in (*range(16), 400)
    ]
    df = spark.createDataFrame(
        [(start, start + timedelta(length - 1)) for start, length in spans],
        "a date, b date",
    )
    expected = [
        sum((start + timedelta(n)).weekday() < 5 for n in range(length))
        for start, length in spans
    ]
    assert [
        count for (count,) in df.select(dates.weekdays_between("a", "b")).collect()
    ] == expected


def test_epoch_millis_convert_to_utc_or_null_on_overflow(spark):
    df = spark.createDataFrame(
        [(-1,), (86_399_999,), (2**63 - 1,), (-(2**63),)], "ms bigint"
    )
    result_df = df.select(
        dates.millis_to_timestamp("ms").alias("moment"),
        dates.millis_to_utc_date("ms").alias("day"),
    )
    assert [
        tuple(row.values())
        for row in records(result_df.withColumn("hour", dates.epoch_hour("moment")))
    ] == [
        (utc(1969, 12, 31, 23, 59, 59, 999_000), date(1969, 12, 31), -1),
        (utc(1970, 1, 1, 23, 59, 59, 999_000), date(1970, 1, 1), 23),
        (None, None, None),
        (None, None, None),
    ]


def test_mart_window():
    assert get_window_start(date(2026, 1, 31)) == date(2025, 9, 1)
    assert get_window_start(date(2025, 5, 1)) == date(2025, 1, 1)
    assert get_window_start(date(2025, 12, 31), months_back=0) == date(2025, 12, 1)
