"""Streaming sinks that keep rate and change tables up to date.

Each batch appends its latest write per rate along with that write's position, and the highest position wins on
read (merge-on-read). Write cost therefore depends on batch size rather than table size, and replayed or
late batches are safe.
"""

import hashlib
import json
import logging
import re
from dataclasses import replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse import schemas
from ratehouse.functions.dates import epoch_millis, millis_to_timestamp
from ratehouse.functions.envelopes import SourceTable, matches_source_table
from ratehouse.operators.frames import ensure_parallelism
from ratehouse.operators.merge import last_per_key
from ratehouse.plans.change_log import write_dead_letters
from ratehouse.plans.ingest import quarantine_fetches
from ratehouse.schemas import RATE_ATTRIBUTES, RATE_COLUMNS, RATE_KEY
from ratehouse.session import checkpoint, run_concurrently
from ratehouse.sources.table import Table
from ratehouse.streaming.runner import Source, StreamOptions, start_stream
from ratehouse.views.changes import (
    LOG_ORDER,
    IS_VALID,
    Scope,
    get_latest_changes,
    parse_messages,
    get_upsert_messages,
    get_valid_messages,
)
from ratehouse.views.fetches import IS_VALID_FETCH, validate_fetches, get_latest_rates
from ratehouse.warehouse import Warehouse

_log = logging.getLogger(__name__)


def _checkpoint_parsed_batch(
    df: DataFrame, raw_column: str, valid_condition: str
) -> DataFrame:
    """Checkpoint a parsed batch for reuse by its consumers, keeping the raw text only for rejected rows."""
    return checkpoint(
        df.selectExpr(
            f"* EXCEPT ({raw_column})",
            f"if({valid_condition}, NULL, {raw_column}) AS {raw_column}",
        )
    )


def start_document_ingest(
    warehouse: Warehouse, fetches: Source, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Load rates from valid fetches as they arrive and quarantine the rest. Older fetches never overwrite newer ones."""
    rates_table = warehouse[schemas.STREAMED_RATES]

    def process_batch(batch_df: DataFrame) -> None:
        validated_df = _checkpoint_parsed_batch(
            validate_fetches(ensure_parallelism(batch_df)), "payload", IS_VALID_FETCH
        )
        run_concurrently(
            lambda: quarantine_fetches(warehouse, validated_df),
            lambda: rates_table.append(get_latest_rates(validated_df)),
        )

    return start_stream(warehouse, "document_ingest", fetches, process_batch, options)


def _append_to_staging(staging: Table, parsed: DataFrame) -> None:
    upserts_df = parsed.where(f"{IS_VALID} AND op <> 'd'").selectExpr(
        *RATE_COLUMNS, *LOG_ORDER, "arrived_at AS event_ts"
    )
    staging.append(last_per_key(upserts_df, RATE_KEY, LOG_ORDER, staging.spec.earliest))


def start_staging_sink(
    warehouse: Warehouse, log: Source, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the change log into staging in log order, ignoring deletes and dead-lettering invalid messages.

    A rate's `event_ts` is the arrival time of its first row. The staging schema is fixed: extra fields are
    dropped, and the sink fails before starting if the stored table has different columns.
    """
    staging_table = warehouse[schemas.STAGED_RATES]

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = parse_messages(ensure_parallelism(batch_df), [options.source]).drop(
            "source_schema", "source_table"
        )
        parsed_df = _checkpoint_parsed_batch(parsed_df, "record_value", IS_VALID)
        run_concurrently(
            lambda: write_dead_letters(warehouse, parsed_df),
            lambda: _append_to_staging(staging_table, parsed_df),
        )

    return start_stream(warehouse, "staging_sink", log, process_batch, options)


@cache
def staging_of(source: SourceTable) -> schemas.TableSpec:
    """Return a source table's staging table spec. A hash suffix prevents collisions between sanitised names."""
    digest = hashlib.sha256(json.dumps(source).encode()).hexdigest()[:12]
    slug = re.sub("[^a-z0-9]+", "_", "_".join(source).lower())[:100]
    return replace(schemas.STAGED_RATES, name=f"staged_{slug}_{digest}")


def start_multi_table_sink(
    warehouse: Warehouse,
    log: Source,
    scope: Scope,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Load each in-scope table into its `staging_of` table as `start_staging_sink` would, parsing the log once.

    Messages from other tables are recorded in `skipped_messages` and counted. All other invalid messages are
    dead-lettered.
    """
    staging_tables = {source: warehouse[staging_of(source)] for source in scope}
    skipped_table = warehouse[schemas.SKIPPED_MESSAGES]
    is_other_table = "reason <=> 'out_of_scope' AND source_schema IS NOT NULL AND source_table IS NOT NULL"

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = _checkpoint_parsed_batch(
            parse_messages(ensure_parallelism(batch_df), scope),
            "record_value",
            IS_VALID,
        )
        skipped_result, *_ = run_concurrently(
            lambda: skipped_table.insert_absent(
                parsed_df.where(is_other_table)
                .select(*skipped_table.spec.columns)
                .distinct()
            ),
            lambda: write_dead_letters(
                warehouse, parsed_df.where(f"NOT ({is_other_table})")
            ),
            *(
                partial(
                    _append_to_staging,
                    table,
                    parsed_df.where(matches_source_table([source])),
                )
                for source, table in staging_tables.items()
            ),
        )
        _log.info(
            "Skipped %d new messages of tables outside the scope.",
            skipped_result.inserted,
        )

    return start_stream(warehouse, "multi_table_sink", log, process_batch, options)


def start_replica(
    warehouse: Warehouse,
    log: Source,
    snapshot: DataFrame,
    snapshot_time: datetime,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Load a snapshot once, then apply subsequent upserts in commit order so that stale replays are ignored."""
    replica_table = warehouse[schemas.RATE_REPLICA]
    if "snapshot_ms" not in replica_table.marks:
        null_position_exprs = (
            f"cast(NULL AS {replica_table.spec.columns[name]}) AS {name}"
            for name in replica_table.spec.newest_by
        )
        replica_table.replace(
            snapshot.selectExpr("*", *null_position_exprs),
            {"snapshot_ms": epoch_millis(snapshot_time)},
        )
    since_snapshot = f"ts_ms >= {replica_table.marks['snapshot_ms']}"

    def process_batch(batch_df: DataFrame) -> None:
        upserts_df = get_upsert_messages(
            ensure_parallelism(batch_df), [options.source]
        ).where(since_snapshot)
        replica_table.append(get_latest_changes(upserts_df, *RATE_ATTRIBUTES))

    return start_stream(warehouse, "replica", log, process_batch, options)


def start_mirror(
    warehouse: Warehouse, log: Source, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Apply all changes, including deletes, in commit order.

    A deleted rate is kept as a tombstone (op 'd') so that replaying an older write cannot restore it.
    """
    mirror_table = warehouse[schemas.LIVE_MIRROR]

    def process_batch(batch_df: DataFrame) -> None:
        mirror_table.append(
            get_latest_changes(
                get_valid_messages(ensure_parallelism(batch_df), [options.source]),
                "op",
                *RATE_ATTRIBUTES,
            )
        )

    return start_stream(warehouse, "mirror", log, process_batch, options)


def read_mirrored_rates(warehouse: Warehouse) -> DataFrame:
    """Return the non-deleted rates maintained by `start_mirror`, each with the LSN of its latest write."""
    return (
        warehouse[schemas.LIVE_MIRROR]
        .read()
        .where("op <> 'd'")
        .select(*schemas.RATE_MIRROR.columns)
    )


def start_clean_log(
    warehouse: Warehouse, log: Source, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append each change once, deduplicating across feeds regardless of how late duplicates arrive."""
    clean_table = warehouse[schemas.CLEAN_CHANGES]

    def process_batch(batch_df: DataFrame) -> None:
        changes_df = get_valid_messages(
            ensure_parallelism(batch_df), [options.source]
        ).withColumn("changed_at", millis_to_timestamp("ts_ms"))
        clean_table.insert_absent(
            changes_df.selectExpr(*clean_table.spec.columns).distinct(),
            look_up_by=[*RATE_KEY, "lsn"],
        )

    return start_stream(warehouse, "clean_log", log, process_batch, options)
