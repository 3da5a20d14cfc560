"""Tables built in batch from the change log: the dead-letter table and a mirror of the source."""

from pyspark.sql import DataFrame

from ratehouse.schemas import DEAD_LETTERS, RATE_ATTRIBUTES, RATE_MIRROR
from ratehouse.sources.table import WriteResult
from ratehouse.views.changes import IS_VALID, get_latest_changes, get_valid_messages
from ratehouse.warehouse import Warehouse


def write_dead_letters(warehouse: Warehouse, parsed_messages: DataFrame) -> WriteResult:
    """Store each invalid message once with its rejection reason. All log columns are kept to allow replay."""
    invalid_messages = parsed_messages.where(f"NOT {IS_VALID}").selectExpr(
        *DEAD_LETTERS.columns
    )
    return warehouse[DEAD_LETTERS].insert_absent(invalid_messages.distinct())


def rebuild_mirror(warehouse: Warehouse, change_log: DataFrame) -> WriteResult:
    """Rebuild the source table's mirror from the change log. Unlike staging, it honours deletes and commit order."""
    latest_changes = get_latest_changes(
        get_valid_messages(change_log), "op", *RATE_ATTRIBUTES
    )
    return warehouse[RATE_MIRROR].replace(latest_changes.where("op <> 'd'"))
