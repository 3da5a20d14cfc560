"""Publish captured changes to a Kafka topic as keyed records."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from ratehouse.functions.envelopes import DAILY_RATES, SourceTable, message_key
from ratehouse.operators.series import Series, running_count
from ratehouse.plans.capture import LOG_PARTITIONS
from ratehouse.schemas import RATE_KEY
from ratehouse.session import write_scratch_table, run_concurrently
from ratehouse.sources.kafka import send_records
from ratehouse.views.changes import (
    COMMIT_ORDER,
    LOG_ORDER,
    IS_VALID,
    deduplicate_changes,
    parse_messages,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """The records produced for the topic, and the number of invalid messages skipped."""

    records: DataFrame
    left_out: int


def publish_changes(
    change_log: DataFrame,
    prefix: str,
    brokers: str | None = None,
    source: SourceTable = DAILY_RATES,
) -> PublishReport:
    """Build one record per change from its latest delivery, and send the records if `brokers` is set.

    The topic is `prefix.schema.table`. Records are partitioned by rate key only, and `seq` numbers each key's records
    in commit order. A restarted run resends the same records, so delivery is at-least-once.
    """
    parsed = parse_messages(change_log, [source]).select(
        *RATE_KEY, *COMMIT_ORDER, "record_value", "reason"
    )
    parsed = write_scratch_table(parsed, "messages")
    changes, invalid_count = run_concurrently(
        lambda: Series.unbounded(
            deduplicate_changes(parsed.where(IS_VALID), "record_value"),
            RATE_KEY,
            ["lsn"],
        ),
        parsed.where(f"NOT {IS_VALID}").select(*LOG_ORDER).distinct().count,
    )
    records = changes.look(seq=running_count()).rows.select(
        *RATE_KEY,
        "lsn",
        "seq",
        lit(".".join([prefix, *source])).alias("topic"),
        pmod(F.hash(*RATE_KEY), lit(LOG_PARTITIONS)).alias("topic_partition"),
        message_key().alias("record_key"),
        "record_value",
    )
    if brokers:
        send_records(records, brokers)
    _log.info("Left %d invalid messages out of the topic.", invalid_count)
    return PublishReport(records, invalid_count)
