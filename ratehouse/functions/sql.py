"""Helpers that build SQL fragments for use in other expressions."""

from collections.abc import Iterable, Mapping
from decimal import Decimal


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the given columns. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(columns)})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return struct_of(f"{expr} AS {name}" for name, expr in fields.items())


def all_not_null(columns: Iterable[str], prefix: str = "") -> str:
    """Build a predicate that checks that all columns, optionally qualified by `prefix`, are non-null."""
    return "(" + " AND ".join(f"{prefix}{name} IS NOT NULL" for name in columns) + ")"


def decimal_literal(number: Decimal | float) -> str:
    """Format a number as an exact decimal literal, so values like 0.05 are not approximated as doubles."""
    return f"{Decimal(str(number)):f}BD"


def text_literal(text: str) -> str:
    """Build a string literal, hex-encoded so that quotes and escape sequences cannot be misinterpreted."""
    return f"string(X'{text.encode().hex()}')"
