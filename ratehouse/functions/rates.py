"""Exact decimal arithmetic on rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ratehouse.functions.sql import decimal_literal

# Minimum increase over the previous recorded rate that triggers an alert, as a fraction.
JUMP_THRESHOLD = Decimal("0.05")


def change_pct(previous: str = "prev_value", current: str = "new_value") -> Column:
    """Compute (current - previous) / previous to four decimal places, or null if `previous` is null or zero."""
    return expr(
        f"cast(({current} - {previous}) / nullif({previous}, 0) AS decimal(24,4))"
    )


def _change_meets_threshold(threshold: Decimal, previous: str, delta: str) -> Column:
    # Cross-multiply instead of dividing to keep the comparison exact, including for negative rates.
    signed_delta = f"if({previous} > 0, {delta}, -{delta})"
    return expr(
        f"{previous} <> 0 AND {signed_delta} >= {decimal_literal(threshold)} * abs({previous})"
    )


def rose_by(
    threshold: Decimal, previous: str = "prev_value", current: str = "new_value"
) -> Column:
    """Check whether the unrounded relative change is at least `threshold`. False if `previous` is zero."""
    return _change_meets_threshold(threshold, previous, f"({current} - {previous})")


def fell_by(
    threshold: Decimal, previous: str = "prev_value", current: str = "new_value"
) -> Column:
    """Check whether the unrounded relative change is at most `-threshold`. False if `previous` is zero."""
    return _change_meets_threshold(threshold, previous, f"({previous} - {current})")


def exact_mean(value_col: str, scale: int = 4) -> str:
    """Build SQL for the mean of a decimal column with the given `scale`, adding ten decimal places.

    Distinct means of up to 100,000 values each remain distinct at that precision, so rankings match those of
    the exact means. Spark's built-in `avg` adds only four decimal places and would introduce false ties.
    """
    return f"cast(sum({value_col}) AS decimal(28,{scale})) / cast(count({value_col}) AS decimal(9,0))"
