"""Parse and serialize the JSON envelopes of the change data capture (CDC) log."""

import re
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json

from ratehouse.functions.dates import FIRST_EPOCH_DAY, LAST_EPOCH_DAY
from ratehouse.functions.sql import let, named_struct, text_literal
from ratehouse.schemas import RATE, RATE_COLUMNS, RATE_KEY


class SourceTable(NamedTuple):
    """Schema and table name of a CDC source, as they appear in envelopes."""

    schema: str
    table: str


DAILY_RATES = SourceTable("raw", "daily_rates")
# Rate columns in envelope field order.
IMAGE_FIELDS = (
    "rate_date",
    "val_id",
    "num_code",
    "char_code",
    "nominal",
    "name",
    "value",
)

# Template that nearly all CDC messages follow, and a pattern per placeholder that guarantees a valid message.
_STANDARD_LAYOUT = (
    '{"before":null,"after":{"rate_date":<rate_date>,"val_id":"<val_id>","num_code":"<num_code>",'
    '"char_code":"<char_code>","nominal":<nominal>,"name":"<name>","value":<value>},'
    '"source":{"schema":"<source_schema>","table":"<source_table>","lsn":<lsn>},"op":"<op>","ts_ms":<ts_ms>}'
)
_PLAIN_TEXT_PATTERN = r'[^",\\\x00-\x1f]*+'
_STANDARD_FIELD_PATTERNS = {
    "op": "[rcu]",
    "rate_date": "[1-9][0-9]{0,5}+",
    "nominal": "[1-9][0-9]{0,8}+",
    "value": r"(?!0[0-9])[0-9]{1,13}+\.[0-9]{1,20}+",
    **dict.fromkeys(["lsn", "ts_ms"], "(?!0[0-9])[0-9]{1,18}+"),
    **dict.fromkeys(
        ["source_schema", "source_table", "val_id", "num_code", "char_code", "name"],
        _PLAIN_TEXT_PATTERN,
    ),
}
_FIELD_TYPES = {"lsn": "bigint", "ts_ms": "bigint", **RATE_COLUMNS}


def has_standard_layout(message: str) -> str:
    """Build SQL that checks for a valid message in the exact standard layout, with no escapes or commas in strings."""
    pattern = re.sub(
        r"<(\w+)>",
        lambda match: _STANDARD_FIELD_PATTERNS[match[1]],
        re.escape(_STANDARD_LAYOUT),
    )
    return rf"{message} RLIKE r'^{pattern}\z'"


def split_message(message: str) -> str:
    """Build SQL that splits a standard-layout message on commas."""
    return f"split({message}, ',')"


def extract_fields(parts: str) -> dict[str, str]:
    """Build SQL that extracts the source, `op`, `lsn`, `ts_ms` and each rate column from a split message."""
    field_exprs = {}
    for index, template in enumerate(_STANDARD_LAYOUT.split(",")):
        if match := re.fullmatch(r"(.*)<(\w+)>(.*)", template):
            (prefix, name, suffix), part = match.groups(), f"binary({parts}[{index}])"
            field_exprs[name] = (
                f"string(substring({part}, {len(prefix) + 1}, length({part}) - {len(prefix + suffix)}))"
            )
    field_exprs["rate_date"] = f"date_from_unix_date(int({field_exprs['rate_date']}))"
    return {
        name: f"cast({expr} AS {_FIELD_TYPES.get(name, 'string')})"
        for name, expr in field_exprs.items()
    }


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(json_col: str, schema: str) -> str:
    """Build SQL that parses JSON with a struct schema, or null unless the input is exactly one complete object."""
    # Spark's JSON parsers stop after the first value. To reject trailing content, parse the input as the first
    # element of an array whose second element must be the input's own hash, which trailing content cannot forge.
    checksum = f"xxhash64({json_col})"
    validated_expr = f"if(try_variant_get(items, '$[1]', 'bigint') = {checksum}, try_variant_get(items, '$[0]', '{schema}'), NULL)"
    return let(
        "items",
        f"try_parse_json(concat('[', {json_col}, ',', {checksum}, ']'))",
        validated_expr,
    )


def matches_source_table(
    sources: Collection[SourceTable],
    schema_col: str = "source_schema",
    table_col: str = "source_table",
) -> str:
    """Build SQL that checks whether the schema and table columns exactly match one of `sources`."""
    literals = (map(text_literal, source) for source in sources)
    return f"({' OR '.join(f'{schema_col} <=> {schema} AND {table_col} <=> {table}' for schema, table in literals) or 'false'})"


def json_integer(variant: str, sql_type: str = "bigint") -> str:
    """Build SQL that casts a JSON integer variant to `sql_type`, or null if it is out of range or not an integer."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS {sql_type}), NULL)"


def json_epoch_day(variant: str) -> str:
    """Build SQL that converts a JSON integer variant of days since the Unix epoch to a date."""
    in_range = (
        f"try_cast({variant} AS int) BETWEEN {FIRST_EPOCH_DAY} AND {LAST_EPOCH_DAY}"
    )
    return f"if({in_range}, date_from_unix_date({json_integer(variant, 'int')}), NULL)"


def json_rate(variant: str, message: str) -> str:
    """Build SQL that casts `variant`, the `after.value` field of `message`, to a rate, or null if not a number."""
    # Variants store numbers with an exponent or over 38 digits as doubles, so reparse those from the raw JSON.
    return f"""
        CASE left(schema_of_variant({variant}), 7)
            WHEN 'DECIMAL' THEN try_cast({variant} AS {RATE})
            WHEN 'BIGINT' THEN try_cast({variant} AS {RATE})
            WHEN 'DOUBLE' THEN if(abs(double({variant})) BETWEEN 1e-9 AND 1e15,
                from_json({message}, 'after struct<value: {RATE}>').after.value, try_cast({variant} AS {RATE}))
        END"""


def json_text(variant: str) -> str:
    """Build SQL that extracts a JSON string from a variant, or null for any other type."""
    # Strings are the only JSON values that can be cast to binary.
    return f"string(try_cast({variant} AS binary))"


def is_json_number(variant: str) -> str:
    """Build SQL that checks whether a variant is a JSON number."""
    return f"left(schema_of_variant({variant}), 7) IN ('DECIMAL', 'DOUBLE', 'BIGINT')"


def is_json_integer(variant: str) -> str:
    """Build SQL that checks whether a variant is a JSON integer. Integers over 64 bits are parsed as decimals."""
    return (
        rf"schema_of_variant({variant}) RLIKE r'^(BIGINT|DECIMAL\((19|[23][0-9]),0\))'"
    )


def row_image(field_names: Iterable[str] = IMAGE_FIELDS, prefix: str = "") -> Column:
    """Build a CDC row image from the `prefix + name` columns, encoding the date as days since the Unix epoch."""
    fields = {name: prefix + name for name in field_names}
    return F.expr(
        named_struct({**fields, "rate_date": f"unix_date({prefix}rate_date)"})
    )


def message_key() -> Column:
    """Serialize a rate's date and code as the JSON message key."""
    return to_json(row_image(RATE_KEY))


def message_value(
    before: Column, after: Column, source: SourceTable = DAILY_RATES
) -> Column:
    """Serialize a row with `op`, `lsn` and `ts_ms` columns as a JSON envelope, preserving numeric precision."""
    source_struct = struct(
        lit(source.schema).alias("schema"), lit(source.table).alias("table"), "lsn"
    )
    envelope = struct(
        before.alias("before"),
        after.alias("after"),
        source_struct.alias("source"),
        "op",
        "ts_ms",
    )
    return to_json(envelope, {"ignoreNullFields": "false"})
