"""Publish the raw rate table and its writes as a JSON change data capture (CDC) feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, when

from ratehouse.functions.dates import timestamp_literal, epoch_millis
from ratehouse.functions.envelopes import message_key, message_value, row_image
from ratehouse.operators.merge import diff_snapshots, last_per_key
from ratehouse.operators.series import Series, running_count
from ratehouse.schemas import (
    DERIVED_CHANGES,
    PUBLISHED_CHANGES,
    RATE_ATTRIBUTES,
    RATE_KEY,
    RAW_RATES,
)
from ratehouse.session import checkpoint, write_scratch_table, run_concurrently
from ratehouse.sources.table import Table
from ratehouse.views.changes import (
    get_latest_changes,
    get_upsert_messages,
    get_valid_messages,
)
from ratehouse.views.fetches import WRITE_ORDER, explode_rate_writes
from ratehouse.warehouse import Warehouse

FEED = "daily_load"
LOG_PARTITIONS = 3
# Each publication reserves a block of this many LSNs; a change's `seq` is its position in the block.
_LSN_BLOCK_SIZE = 10**12
# Offsets are assigned per hash bucket and interleaved across buckets. A rate's writes are split into chunks, each
# hashed to one bucket and given its own offset range, so that even a hot key cannot overload a single task.
_NUM_BUCKETS = 2**16
_WRITES_PER_CHUNK = 2**22
_OFFSETS_PER_CHUNK = _NUM_BUCKETS * 2**31


def _get_last_offset(change_log: Table) -> int:
    """Return the highest offset assigned so far. The log is scanned only if its `last_offset` mark is missing."""
    if "last_offset" in change_log.marks:
        return change_log.marks["last_offset"]
    return (
        0
        if change_log.is_empty
        else change_log.read().selectExpr("max(log_offset)").first()[0]
    )


def _publish(warehouse: Warehouse, changes: DataFrame, run_time: datetime) -> None:
    """Append `changes`, which must have `op`, `seq` and `fetch_id` columns, as the next publication.

    Offsets are deterministic given the log and the changes. They increase with `seq` within a rate key, which is
    the only ordering required.
    """
    change_log = warehouse[PUBLISHED_CHANGES]
    key_sql = ", ".join(RATE_KEY)
    publication = change_log.marks.get("publications", 0)
    chunk_expr = f"(seq div {_WRITES_PER_CHUNK})"
    bucket_expr = f"pmod(xxhash64({key_sql}, {chunk_expr}), {_NUM_BUCKETS})"
    offset_in_chunk = f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY {key_sql}, seq) * {_NUM_BUCKETS}L + {bucket_expr}"
    with_offsets = changes.selectExpr(
        "*",
        f"{offset_in_chunk} + {chunk_expr} * {_OFFSETS_PER_CHUNK} AS log_offset",
        f"pmod(hash({key_sql}), {LOG_PARTITIONS}) AS log_partition",
        f"{publication} AS publication",
        f"{publication * _LSN_BLOCK_SIZE}L + seq AS lsn",
        f"{epoch_millis(run_time)}L AS ts_ms",
        f"'{FEED}' AS feed",
    )
    last_offset = lit(_get_last_offset(change_log))
    messages = with_offsets.withColumns(
        {
            "log_offset": with_offsets.log_offset + last_offset,
            "arrived_at": timestamp_literal(run_time),
            "record_key": message_key(),
            "record_value": message_value(lit(None), row_image()),
        }
    )
    change_log.append(
        messages,
        {
            "publications": publication + 1,
            "last_offset": greatest(F.max("log_offset"), last_offset),
        },
    )


def publish_snapshot(warehouse: Warehouse, run_time: datetime) -> None:
    """Publish the initial snapshot, one 'r' message per stored rate, unless it has already been published."""
    if "publications" not in warehouse[PUBLISHED_CHANGES].marks:
        rates = (
            warehouse[RAW_RATES]
            .read()
            .selectExpr("*", "'r' AS op", "0L AS seq", "bigint(NULL) AS fetch_id")
        )
        _publish(warehouse, rates, run_time)


def _get_unpublished_writes(change_log: Table, writes: DataFrame) -> DataFrame:
    """Return writes from fetches not yet in the log, plus each affected rate's latest write so that it stays last."""
    if change_log.marks.get("publications", 0) <= 1:
        return writes
    published_fetches = (
        change_log.read().selectExpr("fetch_id", "true AS is_published").distinct()
    )
    writes = write_scratch_table(
        writes.join(published_fetches, "fetch_id", "left"), "writes"
    )
    unpublished = writes.where("is_published IS NULL")
    return unpublished.unionByName(
        last_per_key(writes, RATE_KEY, WRITE_ORDER).join(
            unpublished, list(RATE_KEY), "left_semi"
        )
    )


def publish_writes(
    warehouse: Warehouse, parsed_fetches: DataFrame, run_time: datetime
) -> None:
    """Publish the writes from valid, unpublished fetches; `apply_published_writes` applies them afterwards.

    Each message carries its `fetch_id`, so a fetch is marked as published atomically with its messages, regardless
    of the run time. `seq` numbers a rate's writes in this publication from 1. The first write of a rate that is not
    yet stored is a create; all others are updates.
    """
    writes = _get_unpublished_writes(
        warehouse[PUBLISHED_CHANGES], explode_rate_writes(parsed_fetches)
    ).distinct()
    _, series = run_concurrently(
        lambda: publish_snapshot(warehouse, run_time),
        lambda: Series.unbounded(writes, RATE_KEY, WRITE_ORDER),
    )
    # Only a rate's first write is matched against the existing rates, which also avoids join skew on hot keys.
    existing_keys = (
        warehouse[RAW_RATES]
        .read_near(series.rows)
        .selectExpr(*RATE_KEY, "1L AS seq", "true AS is_stored")
    )
    changes = series.look(seq=running_count()).rows.join(
        existing_keys, [*RATE_KEY, "seq"], "left"
    )
    _publish(
        warehouse,
        changes.selectExpr("*", "if(seq = 1 AND is_stored IS NULL, 'c', 'u') AS op"),
        run_time,
    )


def apply_published_writes(warehouse: Warehouse) -> None:
    """Upsert published but unapplied writes into the raw rate table, keeping it consistent with the change log."""
    change_log = warehouse[PUBLISHED_CHANGES]
    rates = warehouse[RAW_RATES]
    published_count = change_log.marks.get("publications", 0)
    applied_count = rates.marks.get("publications", 1)
    if published_count > applied_count:
        writes = get_upsert_messages(
            change_log.read().where(f"publication >= {applied_count}")
        )
        rates.upsert(
            get_latest_changes(writes, *RATE_ATTRIBUTES, "arrived_at AS load_ts"),
            {"publications": published_count},
        )


def read_published_messages(warehouse: Warehouse) -> DataFrame:
    """Read the published log as a consumer would, with dates as epoch days and values as doubles."""
    return get_valid_messages(warehouse[PUBLISHED_CHANGES].read()).selectExpr(
        "unix_date(rate_date) AS epoch_day",
        "char_code",
        f"lsn % {_LSN_BLOCK_SIZE} AS seq",
        "op",
        "lsn",
        *(name for name in RATE_ATTRIBUTES if name != "value"),
        "double(value) AS value",
    )


def publish_snapshot_diff(
    warehouse: Warehouse,
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Diff two snapshots of a rate table, write the changes as JSON envelopes, and return the changes.

    Use this for sources without a change log. Each rate changes at most once, so the run time serves as the LSN.
    """
    changes = checkpoint(
        diff_snapshots(old_snapshot, new_snapshot, RATE_KEY, RATE_ATTRIBUTES)
    )
    run_ms = epoch_millis(run_time)
    key_exprs = (
        f"{name} AS {side}_{name}" for side in ("before", "after") for name in RATE_KEY
    )
    before = when(expr("op <> 'c'"), row_image(prefix="before_"))
    after = when(expr("op <> 'd'"), row_image(prefix="after_"))
    messages = changes.selectExpr(
        "*", *key_exprs, f"{run_ms}L AS lsn", f"{run_ms}L AS ts_ms"
    ).withColumns(
        {"record_key": message_key(), "record_value": message_value(before, after)}
    )
    warehouse[DERIVED_CHANGES].replace(messages)
    return changes
