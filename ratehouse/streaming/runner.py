"""Run a batch function on each micro-batch of a stream.

Spark's checkpointing delivers every batch at least once, and every batch function in this package is
idempotent, which together gives exactly-once semantics. State is kept in warehouse tables rather than a
state store because input may arrive arbitrarily late, so no state could ever be evicted.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse.functions.envelopes import DAILY_RATES, SourceTable
from ratehouse.retry import Retry
from ratehouse.sources.table import AppendStream
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

Source = DataFrame | AppendStream


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, retry and source settings for a stream.

    `every` is the trigger interval, such as "1 minute". If unset, the stream stops after processing all
    available input. `source` is the captured table that a change log stream follows.
    """

    every: str | None = None
    retry: Retry = Retry()
    source: SourceTable = DAILY_RATES


def start_stream(
    warehouse: Warehouse,
    name: str,
    source: Source,
    process_batch: Callable[[DataFrame], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream, or resume it from the warehouse checkpoint stored under `name`."""

    def process_with_retries(batch_df: DataFrame, batch_id: int) -> None:
        for df in (
            source.rows_of(batch_df) if isinstance(source, AppendStream) else [batch_df]
        ):
            options.retry.run(partial(process_batch, df))
        log.info("Stream %s applied batch %d.", name, batch_id)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    stream_df = source.commits if isinstance(source, AppendStream) else source
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.checkpoint_folder(name)
    )
    return writer.foreachBatch(process_with_retries).trigger(**trigger).start()
