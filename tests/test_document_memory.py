"""Tests that Python workers process documents in bounded chunks, regardless of partition size."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import array_size, col

from ratehouse import schemas
from ratehouse.catalog import get_named_queries
from ratehouse.functions import documents
from tests.made_up import make_document, entry, fetch, write_inputs
from tests.support import records, session_settings

BOARDS, MOST_BYTES = 100, 400_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MOST_BATCH_BYTES = 5_000_000


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write synthetic 100 KB documents for each board: a valid fetch, its correction, and a bad value the next day."""
    padding, fetches = f"<!--{'x' * 100_000}-->", []
    for board in range(BOARDS):
        for index, (day, value) in enumerate([(1, "1,5"), (1, "2,5"), (2, "abc")]):
            payload = make_document(entry(value=value), padding)
            fetches.append(
                fetch(
                    3 * board + index,
                    payload,
                    board_id=board,
                    rate_date=date(2025, 12, day),
                )
            )
    return write_inputs(
        tmp_path_factory.mktemp("bulky"), {schemas.RATE_DOCUMENTS: fetches}
    )


@pytest.fixture
def run_in_portions(spark, bulky_dir, monkeypatch):
    """Return a query runner that collects rows and fails if more than `MOST_BYTES` are parsed or decoded at once."""

    def with_size_limit(func):
        def wrapper(payloads: pa.Array) -> pa.Array:
            if payloads.nbytes > MOST_BYTES:
                raise ValueError(f"{payloads.nbytes} bytes at once")
            return func(payloads)

        return wrapper

    for name in ("_parse_batch", "_decode_batch"):
        monkeypatch.setattr(documents, name, with_size_limit(getattr(documents, name)))
    return lambda name: records(get_named_queries()[name](spark, bulky_dir))


@pytest.fixture
def run_in_small_batches(spark, run_in_portions, monkeypatch):
    """Like `run_in_portions`, but use a single task and fail if an Arrow batch reaches `MOST_BATCH_BYTES`."""
    split_batch = documents._portions

    def split_with_size_check(batch: pa.Array):
        if batch.nbytes >= MOST_BATCH_BYTES:
            raise ValueError(f"A batch of {batch.nbytes} bytes")
        return split_batch(batch)

    monkeypatch.setattr(documents, "_portions", split_with_size_check)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    spark.conf.unset(BATCH_SETTING)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield run_in_portions


def test_chunking_preserves_documents_and_row_alignment(spark):
    entry_counts = [None, 0, 5000, 1, None, 1500, 1500, 1500, 2, None]
    payloads = [
        None if count is None else make_document(*[entry()] * count)
        for count in entry_counts
    ]
    df = spark.createDataFrame(
        list(enumerate(payloads)), "id int, payload binary"
    ).coalesce(1)
    entries = documents.parse_document(col("payload")).entries
    assert sorted(
        map(
            tuple,
            df.select(
                "id", array_size(entries), documents.decode_payload("payload")
            ).collect(),
        )
    ) == [
        (index, entry_counts[index], payload and payload.decode(documents.CHARSET))
        for index, payload in enumerate(payloads)
    ]


def test_daily_run_reads_documents_in_chunks(run_in_portions):
    actual = [
        (row["kind"], row["char_code"], row["figure"])
        for row in run_in_portions("daily_run_end_to_end")
    ]
    assert actual == [("top5", "AAA", 2.5)]


def test_backfill_reads_documents_in_chunks(run_in_portions):
    loaded_ids = [
        row["fetch_id"]
        for row in run_in_portions("catchup_backfill")
        if row["status"] == "loaded"
    ]
    assert sorted(loaded_ids) == list(range(0, 3 * BOARDS, 3))


def test_quarantine_reads_documents_in_chunks(run_in_portions):
    actual = sorted(
        (row["fetch_id"], row["reason"]) for row in run_in_portions("fetch_quarantine")
    )
    assert actual == [(3 * board + 2, "bad_value") for board in range(BOARDS)]


def test_revisions_read_documents_in_chunks(run_in_portions):
    actual = sorted(
        (row["fetch_id"], row["change_kind"])
        for row in run_in_portions("refetch_revisions")
    )
    assert actual == [(3 * board + 1, "changed") for board in range(BOARDS)]


def test_refetch_plan_reads_documents_in_chunks(run_in_portions):
    attempted = sorted(
        (row["board_id"], row["date_req"])
        for row in run_in_portions("refetch_plan")
        if row["attempts"]
    )
    assert attempted == [(board, "02/12/2025") for board in range(BOARDS)]


def test_archive_reads_documents_in_chunks(run_in_portions):
    archive = run_in_portions("payload_archive_upsert")
    actual = sorted(
        (row["board_id"], row["rate_date"].day, "2,5" in row["payload"])
        for row in archive
    )
    assert actual == [
        (board, day, day == 1) for board in range(BOARDS) for day in (1, 2)
    ]


def test_preserves_configured_arrow_batch_size(spark, run_in_portions):
    with session_settings(spark, {BATCH_SETTING: "32m"}):
        assert len(run_in_portions("fetch_quarantine")) == BOARDS
        assert spark.conf.get(BATCH_SETTING) == "32m"


def test_backfill_limits_arrow_batch_size(run_in_small_batches):
    loaded_ids = [
        row["fetch_id"]
        for row in run_in_small_batches("catchup_backfill")
        if row["status"] == "loaded"
    ]
    assert sorted(loaded_ids) == list(range(0, 3 * BOARDS, 3))


def test_quarantine_limits_arrow_batch_size(run_in_small_batches):
    actual = sorted(
        (row["fetch_id"], row["reason"])
        for row in run_in_small_batches("fetch_quarantine")
    )
    assert actual == [(3 * board + 2, "bad_value") for board in range(BOARDS)]


def test_revisions_limit_arrow_batch_size(run_in_small_batches):
    actual = sorted(
        (row["fetch_id"], row["change_kind"])
        for row in run_in_small_batches("refetch_revisions")
    )
    assert actual == [(3 * board + 1, "changed") for board in range(BOARDS)]


def test_refetch_plan_limits_arrow_batch_size(run_in_small_batches):
    plan = run_in_small_batches("refetch_plan")
    attempted = sorted(
        (row["board_id"], row["date_req"]) for row in plan if row["attempts"]
    )
    assert attempted == [(board, "02/12/2025") for board in range(BOARDS)]


def test_archive_limits_arrow_batch_size(run_in_small_batches):
    archive = run_in_small_batches("payload_archive_upsert")
    actual = sorted(
        (row["board_id"], row["rate_date"].day, "2,5" in row["payload"])
        for row in archive
    )
    assert actual == [
        (board, day, day == 1) for board in range(BOARDS) for day in (1, 2)
    ]
