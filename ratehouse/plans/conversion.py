"""Convert a ledger of foreign-currency amounts into the home currency."""

import logging

from pyspark.sql import DataFrame

from ratehouse.operators.frames import union_by_name
from ratehouse.operators.joins import join_group_aggregates
from ratehouse.schemas import CONVERTED_LEDGER, LEDGER
from ratehouse.warehouse import Warehouse

log = logging.getLogger(__name__)

_BOOKING_KEY = ("char_code", "booking_date")


def _join_rates_as_of(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each distinct currency code and booking date with the latest valid rate as of that date.

    The window sorts only distinct codes and dates, so its size is bounded by the number of days, not of bookings.
    """
    valid_rates = rates.where("value > 0 AND nominal > 0").selectExpr(
        "char_code",
        "rate_date AS booking_date",
        "struct(rate_date, value, nominal) AS rate",
    )
    effective_rate = "last(rate, true) OVER (PARTITION BY char_code ORDER BY booking_date, rate IS NULL) AS in_force"
    timeline = union_by_name(
        [valid_rates, bookings.select(*_BOOKING_KEY).dropna().distinct()]
    ).selectExpr("*", effective_rate)
    return timeline.where("rate IS NULL").select(*_BOOKING_KEY, "in_force.*")


def convert_entries(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each entry with the rate effective on its booking date (however old), its `home_amount` and `status`.

    The status is 'incomplete' if the amount, currency code or date is null, and 'no_rate' if the currency has no
    rate with a positive value and nominal on or before that date.
    """
    # Spark would round the quotient to six decimal places first. Subtracting the remainder avoids double rounding.
    product = "amount * value"
    unit = "(nominal * 0.0001)"
    rounding = (
        f"if(2 * abs({product} % {unit}) >= {unit}, if(amount < 0, -0.0001, 0.0001), 0)"
    )
    home_amount = f"cast(({product} - {product} % {unit}) / nominal AS decimal(37,4)) + {rounding}"
    status = """
        CASE WHEN amount IS NULL OR char_code IS NULL OR booking_date IS NULL THEN 'incomplete'
             WHEN value IS NULL THEN 'no_rate'
             ELSE 'converted'
        END"""
    entries = ledger.select(*LEDGER.columns)
    return join_group_aggregates(
        entries, _join_rates_as_of(entries, rates), _BOOKING_KEY, "left"
    ).selectExpr(
        "*",
        f"cast({home_amount} AS decimal(38,4)) AS home_amount",
        f"{status} AS status",
    )


def convert_ledger(
    warehouse: Warehouse, ledger: DataFrame, rates: DataFrame
) -> dict[str, int]:
    """Convert the ledger, overwrite the converted ledger table, and return the number of entries per status."""
    table = warehouse[CONVERTED_LEDGER]
    table.replace(convert_entries(ledger, rates))
    status_counts = dict(table.read().groupBy("status").count().collect())
    log.info("Converted the ledger: %s", status_counts)
    return status_counts
