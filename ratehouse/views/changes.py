"""Parse the JSON change data capture (CDC) log into typed change rows.

A *message* is identified by its log position (log_offset, log_partition); rows sharing a position are duplicates.
It is *valid* if it comes from a table in *scope*, has an LSN and a commit time, and contains a complete,
well-typed row (op r, c or u) or key (op d). A *change* is identified by (rate_date, char_code, lsn) and may be
delivered by several messages. Parsing keeps duplicates; callers deduplicate after projecting to fewer columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.functions.envelopes import (
    DAILY_RATES,
    SourceTable,
    allow_duplicate_json_keys,
    matches_source_table,
    extract_fields,
    has_standard_layout,
    json_epoch_day,
    json_integer,
    json_object,
    json_rate,
    json_text,
    split_message,
)
from ratehouse.functions.sql import all_not_null, let, named_struct
from ratehouse.operators.frames import evaluate_once
from ratehouse.operators.merge import last_per_key
from ratehouse.schemas import LOG_POSITION, RATE_COLUMNS, RATE_KEY

LOG_ORDER = tuple(LOG_POSITION)
COMMIT_ORDER = ("lsn", *LOG_POSITION)
IS_VALID = "reason IS NULL"
LAG_MS = "try_subtract(unix_millis(arrived_at), ts_ms)"

Scope = Collection[SourceTable]

# Fields are variants because a typed read would silently coerce 840 to "840" and "1.5" to 1.5.
_ENVELOPE_SCHEMA = """struct<
    op: variant,
    ts_ms: variant,
    source: struct<schema: variant, table: variant, lsn: variant>,
    before: struct<rate_date: variant, char_code: variant>,
    after: struct<rate_date: variant, val_id: variant, num_code: variant, char_code: variant,
                  nominal: variant, name: variant, value: variant>>"""


def _build_typed_fields_sql(json_column: str) -> dict[str, str]:
    """Build SQL that casts each field of the `sent` envelope to its target type, or null if missing or invalid."""
    op = json_text("sent.op")

    def build_image_field_sql(name: str) -> str:
        return f"if({op} = 'd', {f'sent.before.{name}' if name in RATE_KEY else 'NULL'}, sent.after.{name})"

    return {
        "source_schema": json_text("sent.source.schema"),
        "source_table": json_text("sent.source.table"),
        "op": op,
        "lsn": json_integer("sent.source.lsn"),
        "ts_ms": json_integer("sent.ts_ms"),
        **{name: json_text(build_image_field_sql(name)) for name in RATE_COLUMNS},
        "rate_date": json_epoch_day(build_image_field_sql("rate_date")),
        "nominal": json_integer(build_image_field_sql("nominal"), "int"),
        "value": json_rate(build_image_field_sql("value"), json_column),
    }


def _build_parse_sql(json_column: str) -> str:
    """Build SQL for a struct of a message's fields and its first validation error (`fault`), ignoring scope."""

    def build_image_check_sql(predicate_template: str) -> str:
        image_columns = {"before": RATE_KEY, "after": RATE_COLUMNS}
        key_check, row_check = (
            " AND ".join(
                predicate_template.format(side=side, name=name)
                for name in image_columns[side]
            )
            for side in image_columns
        )
        return f"if(typed.op = 'd', {key_check}, {row_check})"

    error_sql = f"""
        CASE WHEN {json_column} IS NULL THEN 'no_value'
             WHEN sent IS NULL THEN 'not_json'
             WHEN (typed.op IN ('r', 'c', 'u', 'd') AND {all_not_null(["lsn", "ts_ms"], "typed.")}) IS NOT TRUE
                 THEN 'bad_envelope'
             WHEN {build_image_check_sql("typed.{name} IS NOT NULL")} THEN NULL
             WHEN {build_image_check_sql("sent.{side}.{name} IS NOT NULL AND NOT is_variant_null(sent.{side}.{name})")}
                 THEN 'bad_type'
             ELSE 'missing_field'
        END"""
    typed_fields = _build_typed_fields_sql(json_column)
    result_struct = named_struct(
        {**{name: f"typed.{name}" for name in typed_fields}, "fault": error_sql}
    )
    return let(
        "sent",
        json_object(json_column, _ENVELOPE_SCHEMA),
        let("typed", named_struct(typed_fields), result_struct),
    )


def parse_messages(log_df: DataFrame, scope: Scope = (DAILY_RATES,)) -> DataFrame:
    """Add each message's source, `op`, `lsn`, `ts_ms` and rate columns, and its first validation error as `reason`.

    A single JSON parser handles validation. Messages in the standard layout can only fail the scope check, so they
    take a string-splitting fast path that yields the same fields in about a third of the time.
    """
    allow_duplicate_json_keys(log_df.sparkSession)
    fast_path_fields = extract_fields("pieces")
    json_column = "record_value"
    log_df = log_df.drop("reason", *fast_path_fields)
    parsed_df = evaluate_once(
        log_df,
        "parsed",
        F.expr(
            f"if({has_standard_layout(json_column)}, NULL, {_build_parse_sql(json_column)})"
        ),
    )
    parsed_df = evaluate_once(
        parsed_df,
        "pieces",
        F.expr(f"if(parsed IS NULL, {split_message(json_column)}, NULL)"),
    )
    fields = {
        name: f"if(parsed IS NULL, {expr}, parsed.{name})"
        for name, expr in fast_path_fields.items()
    }
    in_scope = matches_source_table(
        scope, fields["source_schema"], fields["source_table"]
    )
    fields["reason"] = (
        f"if({in_scope} OR parsed.fault IN ('no_value', 'not_json'), parsed.fault, 'out_of_scope')"
    )
    return parsed_df.selectExpr(
        *log_df.columns, *(f"{expr} AS {name}" for name, expr in fields.items())
    )


def get_valid_messages(log_df: DataFrame, scope: Scope = (DAILY_RATES,)) -> DataFrame:
    """Return the valid messages, including deletes."""
    return (
        parse_messages(log_df, scope)
        .where(IS_VALID)
        .drop("reason", "record_key", "record_value")
    )


def get_upsert_messages(log_df: DataFrame, scope: Scope = (DAILY_RATES,)) -> DataFrame:
    """Return the valid messages that contain a full row, for sinks that ignore deletes."""
    return get_valid_messages(log_df, scope).where("op <> 'd'")


def deduplicate_changes(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per change, taking `columns` from its last message in log order."""
    return last_per_key(
        messages_df.selectExpr(*RATE_KEY, *COMMIT_ORDER, *columns),
        [*RATE_KEY, "lsn"],
        LOG_ORDER,
    )


def get_latest_changes(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Return each rate's latest change with the given columns, ordering by LSN so that stale replays are ignored."""
    return last_per_key(
        messages_df.selectExpr(*RATE_KEY, *COMMIT_ORDER, *columns),
        RATE_KEY,
        COMMIT_ORDER,
    )
