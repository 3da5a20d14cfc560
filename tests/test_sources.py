"""Test external sources without servers, using local files for the publisher and embedded Derby for databases."""

import json
import uuid
from datetime import date, timedelta
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.request import urlopen

import pytest

from ratehouse import schemas
from ratehouse.defaults import RUN_TIME
from ratehouse.plans.backfill import backfill_missing_days, fetch_missing_days
from ratehouse.reports.queries import landed_files_scan
from ratehouse.session import CHECKPOINT_SETTING, get_shared_dir
from ratehouse.sources.kafka import to_change_log
from ratehouse.sources.landing import read_landed
from ratehouse.sources.publisher import Publisher
from ratehouse.views.changes import get_valid_messages
from tests.made_up import VALID_ENVELOPE, make_document, entry
from tests.support import to_multiset, read_input_rows

DAYS = [date(2025, 6, 1) + timedelta(n) for n in range(4)]


def test_missing_days_are_fetched_and_backfilled(warehouse, tmp_path):
    for day in DAYS[:3]:
        file = tmp_path / f"publisher/7/{day:%d/%m/%Y}"
        file.parent.mkdir(parents=True)
        file.write_bytes(make_document(entry(value=str(day.day))))
    publisher = Publisher(
        f"{tmp_path.as_uri()}/publisher/{{board_id}}/{{date_req}}", pause_seconds=0
    )

    assert (
        fetch_missing_days(
            warehouse, publisher, DAYS[0], DAYS[3], new_boards=[7]
        ).inserted
        == 4
    )
    backfill_missing_days(
        warehouse, warehouse[schemas.RATE_DOCUMENTS].read(), RUN_TIME, DAYS[0], DAYS[3]
    )
    assert set(
        to_multiset(warehouse[schemas.RAW_RATES].read(), "rate_date", "value")
    ) == {(day, day.day) for day in DAYS[:3]}

    assert fetch_missing_days(warehouse, publisher, DAYS[0], DAYS[3]).inserted == 1
    documents_df = warehouse[schemas.RATE_DOCUMENTS].read()
    assert len(to_multiset(documents_df, "fetch_id")) == 5 and to_multiset(
        documents_df, "http_status"
    ) == {(200,): 3, (None,): 2}


def test_each_request_has_a_timeout_and_one_retry(spark):
    statuses_by_url = {
        "0": [200],
        "1": [503, 200],
        "2": [None, 200],
        "3": [None, 404, 200],
        "4": [500, None, 200],
    }

    def fake_opener(url: str, timeout: float):
        status = statuses_by_url[url].pop(0) if timeout == 30 else 400
        if status == 200:
            return urlopen("data:,ok")
        raise (
            HTTPError(url, status, "refused", None, None) if status else TimeoutError()
        )

    requests_df = spark.range(5).selectExpr(
        "id AS fetch_id", "id AS board_id", "DATE'2025-06-01' AS rate_date"
    )
    responses = (
        Publisher("{board_id}", pause_seconds=0, opener=fake_opener)
        .fetch(requests_df)
        .orderBy("fetch_id")
        .collect()
    )
    assert [(row.http_status, row.payload) for row in responses] == [
        *[(200, b"ok")] * 3,
        (404, None),
        (None, None),
    ]


def test_each_successful_fetch_writes_one_landing_file(spark, data_dir):
    successful_fetches = (
        row
        for row in read_input_rows(data_dir, schemas.RATE_DOCUMENTS)
        if row["http_status"] in range(200, 300)
    )
    expected = {
        (row["fetch_id"], len(row["payload"])): 1
        for row in successful_fetches
        if row["payload"]
    }
    assert (
        to_multiset(landed_files_scan(spark, data_dir), "fetch_id", "byte_count")
        == expected
    )


def test_single_task_handles_many_requests(spark):
    requests_df = spark.range(300).selectExpr(
        "id AS fetch_id", "id AS board_id", "DATE'2025-06-01' AS rate_date"
    )
    responses_df = Publisher("data:,{board_id}", tasks=1).fetch(requests_df)
    assert to_multiset(responses_df, "fetch_id", "payload") == {
        (n, str(n).encode()): 1 for n in range(300)
    }


def test_read_landed_ignores_missing_directory_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.xml").write_text("<notes/>")
    assert (
        read_landed(spark, str(tmp_path)).count()
        == read_landed(spark, str(tmp_path / "absent")).count()
        == 0
    )


def test_converts_kafka_records_to_change_log_rows(spark):
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
                 headers array<struct<key: string, value: binary>>"""
    header_variants = (None, [("trace", b"1")], [("trace", b"1"), ("feed", b"feed_b")])
    records = [
        (None, VALID_ENVELOPE.encode(), "rates", 2, offset, RUN_TIME, headers)
        for offset, headers in enumerate(header_variants)
    ]
    change_log_df = to_change_log(spark.createDataFrame(records, kafka_schema))
    assert change_log_df.dtypes == list(schemas.RATE_CHANGES.columns.items())
    assert to_multiset(get_valid_messages(change_log_df), "feed", "char_code") == {
        ("rates", "AAA"): 2,
        ("feed_b", "AAA"): 1,
    }


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert [get_shared_dir(configured_session)] == checkpoint_dirs == ["hdfs:///shared"]
