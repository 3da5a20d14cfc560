"""Backfill the board days that have no stored document."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from ratehouse.operators.frames import aggregate_by
from ratehouse.operators.keys import fill_surrogate_keys
from ratehouse.plans.ingest import (
    archive_payloads,
    load_rates,
    filter_by_requested_date,
)
from ratehouse.schemas import (
    BACKFILL_OUTCOMES,
    BOARD_DAY_KEY,
    RATE_DOCUMENTS,
    RAW_PAYLOADS,
)
from ratehouse.session import (
    checkpoint,
    write_scratch_table,
    run_concurrently,
    get_parallelism,
)
from ratehouse.sources.publisher import Publisher
from ratehouse.sources.table import WriteResult
from ratehouse.views.fetches import (
    FETCH_ORDER,
    IS_VALID_FETCH,
    find_days_without_payload,
    validate_fetches,
)
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)


def fetch_missing_days(
    warehouse: Warehouse,
    publisher: Publisher,
    start_date: date,
    end_date: date,
    new_boards: Sequence[int] = (),
) -> WriteResult:
    """Fetch every board day without a stored payload from the publisher and append the responses to the landing table."""
    landing_table = warehouse[RATE_DOCUMENTS]
    boards = warehouse.spark.range(1).select(
        explode(lit(list(new_boards)).cast("array<bigint>")).alias("board_id")
    )
    missing_days = find_days_without_payload(
        warehouse[RAW_PAYLOADS].read(), start_date, end_date, boards
    )
    requests = missing_days.selectExpr("*", "bigint(NULL) AS fetch_id")
    result = landing_table.append(
        publisher.fetch(
            fill_surrogate_keys(
                requests, "fetch_id", BOARD_DAY_KEY, landing_table.read()
            )
        )
    )
    log.info("Landed %d fetches.", result.inserted)
    return result


def _select_fetch_attempts(
    fetches: DataFrame, payloads: DataFrame, max_retries: int
) -> DataFrame:
    """Return the first `1 + max_retries` fetches of each missing day, deduplicated and numbered by `try_no`."""
    try_no = f"row_number() OVER (PARTITION BY {', '.join(BOARD_DAY_KEY)} ORDER BY {', '.join(FETCH_ORDER)})"
    attempts = (
        fetches.select(*BOARD_DAY_KEY, *FETCH_ORDER)
        .distinct()
        .selectExpr("*", f"{try_no} AS try_no")
        .where(f"try_no <= {1 + max_retries}")
        .join(payloads, list(BOARD_DAY_KEY), "left_anti")
    )
    responses = attempts.join(
        fetches.select("fetch_id", "http_status", "payload"), "fetch_id"
    )
    return responses.distinct().repartition(
        get_parallelism(fetches.sparkSession), "fetch_id"
    )


def _compute_outcomes(missing_days: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the outcome of each missing day from its first valid fetch attempt, if any."""
    attempt_stats = aggregate_by(
        attempts,
        BOARD_DAY_KEY,
        "max(try_no) AS made",
        f"min(struct(try_no, fetch_id, size(entries.entry_no) AS entries)) FILTER (WHERE {IS_VALID_FETCH}) AS sound",
    )
    return missing_days.join(attempt_stats, list(BOARD_DAY_KEY), "left").selectExpr(
        *BOARD_DAY_KEY,
        "CASE WHEN sound IS NOT NULL THEN 'loaded' WHEN made > 0 THEN 'failed' ELSE 'missing' END AS status",
        "coalesce(sound.try_no, made, 0) AS tries",
        "sound.fetch_id",
        "bigint(nvl(sound.entries, 0)) AS row_count",
    )


def backfill_missing_days(
    warehouse: Warehouse,
    fetches: DataFrame,
    run_time: datetime,
    start_date: date,
    end_date: date,
    max_retries: int = 1,
) -> DataFrame:
    """Load each board day in the date range that has no stored payload, and return the outcome per day.

    A day's fetches are tried in chronological order until one is valid or the retries are exhausted. The status
    is 'loaded', 'failed' or, if the day has no fetches, 'missing'. A failed day does not block the others.
    """
    payloads = warehouse[RAW_PAYLOADS].read()
    missing_days = find_days_without_payload(payloads, start_date, end_date, fetches)
    attempts = _select_fetch_attempts(
        filter_by_requested_date(fetches, start_date, end_date), payloads, max_retries
    )
    validated_attempts = write_scratch_table(validate_fetches(attempts), "tries")
    outcomes = checkpoint(_compute_outcomes(missing_days, validated_attempts))
    fetches_to_load = validated_attempts.join(outcomes, "fetch_id", "left_semi")
    run_concurrently(
        lambda: load_rates(warehouse, fetches_to_load, run_time),
        lambda: warehouse[BACKFILL_OUTCOMES].upsert(outcomes),
    )
    # A stored payload marks a day as complete, so payloads are written last.
    archive_result = archive_payloads(warehouse, fetches_to_load, run_time)
    log.info("Caught up on %d board days.", archive_result.inserted)
    return outcomes
