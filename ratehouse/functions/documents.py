"""Decode and parse the publisher's XML rate documents."""

from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, date_format, decode, expr, translate
from pyspark.sql.pandas.types import from_arrow_type

from ratehouse.schemas import RATE

CHARSET = "windows-1251"

# XML format: the entry tag, its id attribute, its child tags and the root's date attribute.
_ENTRY_TAG = "Valute"
_ID_ATTRIBUTE = "ID"
_CHILD_TAGS = {
    "num_code": "NumCode",
    "char_code": "CharCode",
    "nominal": "Nominal",
    "name": "Name",
    "value": "Value",
}
_DATE_ATTRIBUTE = "Date"

_ENTRY_TYPE = pa.struct([(field, pa.string()) for field in ("val_id", *_CHILD_TAGS)])
_DOCUMENT_TYPE = pa.struct([("date", pa.string()), ("entries", pa.list_(_ENTRY_TYPE))])

_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*$"
_DECIMAL_PATTERN = r"(?U)^\s*([+-]?(?:[0-9]++[.,]?[0-9]*|[.,][0-9]+))\s*$"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 256 << 10


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless a limit is already configured.

    A worker holds one batch in memory while receiving the next, and by default each grows with the task's input,
    up to 64 MB. Spark only exposes this limit as a session config.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _portions(payloads: pa.Array) -> Iterator[pa.Array]:
    """Split payloads into consecutive chunks, each exceeding `_CHUNK_BYTES` by at most its last payload."""
    start = chunk_bytes = 0
    for end, length in enumerate(pc.binary_length(payloads).to_pylist(), 1):
        chunk_bytes += length or 0
        if chunk_bytes >= _CHUNK_BYTES or end == len(payloads):
            yield payloads[start:end]
            start, chunk_bytes = end, 0


def _map_payloads(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    payload: str | Column,
) -> Column:
    """Apply `func` to a payload column as an Arrow UDF, one small chunk of payloads at a time.

    Converting a full batch to Python objects takes many times its Arrow size, and the worker retains that memory.
    To limit peak usage, each chunk's result is returned to Spark before the next chunk is processed.
    """

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _portions(batch))

    return arrow_udf(map_chunks, from_arrow_type(return_type))(payload)


def _payload_to_text(payload: bytes | str | None) -> str | None:
    return payload.decode(CHARSET, "ignore") if isinstance(payload, bytes) else payload


def _decode_batch(payloads: pa.Array) -> pa.Array:
    return pa.array(map(_payload_to_text, payloads.to_pylist()), pa.string())


def decode_payload(payload: str) -> Column:
    """Decode a binary payload to a string, dropping bytes that are undefined in the charset.

    Spark's `decode` only supports windows-1251 behind a legacy session flag, and cannot drop invalid bytes.
    """
    return _map_payloads(_decode_batch, pa.string(), payload)


def decoded_length(payload: str) -> Column:
    """Compute the output length of `decode_payload` without running it: each valid byte is one character."""
    undefined_chars = "".join(
        chr(byte) for byte in range(256) if not _payload_to_text(bytes([byte]))
    )
    return F.length(translate(decode(payload, "ISO-8859-1"), undefined_chars, "")).cast(
        "bigint"
    )


def _parse(payload: bytes | str | None) -> tuple | None:
    try:
        root = ElementTree.fromstring(_payload_to_text(payload) or "")
    except ElementTree.ParseError:
        return None
    entries = [
        (entry.get(_ID_ATTRIBUTE), *map(entry.findtext, _CHILD_TAGS.values()))
        for entry in root.findall(_ENTRY_TAG)
    ]
    return root.get(_DATE_ATTRIBUTE), entries


def _parse_batch(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [_parse(payload) for payload in payloads.to_pylist()], _DOCUMENT_TYPE
    )


def parse_document(payload: Column) -> Column:
    """Parse a binary or string XML payload into `date` and `entries` with string fields, or null if malformed.

    This uses an Arrow UDF because `from_xml` stops reading at the root's closing tag and therefore accepts
    documents with trailing content. The UDF also runs in about a third of the time of `from_xml`.
    """
    return _map_payloads(_parse_batch, _DOCUMENT_TYPE, payload)


def cast_entries(entries: str) -> Column:
    """Cast an array of raw entries to their target types and add a 1-based `entry_no`.

    A nominal that is not a 32-bit integer defaults to 1, and a missing or empty value defaults to 0; both cases
    are flagged. Any other value that is not a plain decimal number within range becomes null.
    """
    nominal_expr = (
        f"try_cast(regexp_extract(entry.nominal, r'{_INTEGER_PATTERN}') AS int)"
    )
    value_expr = f"try_cast(replace(regexp_extract(entry.value, r'{_DECIMAL_PATTERN}'), ',', '.') AS {RATE})"
    is_value_missing = "coalesce(entry.value, '') = ''"
    return expr(f"""
        transform({entries}, (entry, place) -> struct(
            place + 1 AS entry_no,
            entry.char_code AS char_code,
            entry.val_id AS val_id,
            entry.num_code AS num_code,
            coalesce({nominal_expr}, 1) AS nominal,
            entry.name AS name,
            if({is_value_missing}, 0, {value_expr}) AS value,
            {nominal_expr} IS NULL AS nominal_defaulted,
            {is_value_missing} AS value_defaulted))
    """)


def document_date(text: str) -> Column:
    """Parse a strict dd.MM.yyyy date, returning null for invalid dates and other formats."""
    pattern = r"^([0-9]{2})\.([0-9]{2})\.((?!0000)[0-9]{4})\z"
    iso_date = f"regexp_replace({text}, r'{pattern}', '$3-$2-$1')"
    return expr(f"if({text} RLIKE r'{pattern}', try_cast({iso_date} AS date), NULL)")


def format_request_date(day: str) -> Column:
    """Format a date as dd/MM/yyyy for requests to the publisher."""
    return date_format(day, "dd/MM/yyyy")
