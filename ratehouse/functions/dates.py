"""Date and time expressions, all independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
OPEN_END_DATE = date.max

# Range of valid yyyymmdd date keys for the fact table.
FACT_DATE_KEY_RANGE = range(20200101, 20300101)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FIRST_EPOCH_DAY = (date.min - _EPOCH.date()).days
LAST_EPOCH_DAY = (date.max - _EPOCH.date()).days
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def date_key(date_col: str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return expr(
        f"bigint(year({date_col})) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def date_parts(date_col: str) -> list[Column]:
    """Derive the date dimension columns from a date."""
    exprs = (
        f"{date_col} AS full_date",
        f"trunc({date_col}, 'month') AS month_start",
        f"year({date_col}) AS year_num",
        f"month({date_col}) AS month_num",
    )
    return [date_key(date_col).alias("date_key"), *map(expr, exprs)]


def in_fact_range(key: Column) -> Column:
    """Check whether a yyyymmdd key is within the fact table's date range."""
    return key.between(FACT_DATE_KEY_RANGE[0], FACT_DATE_KEY_RANGE[-1])


def outside_fact_date_range(date_col: str) -> Column:
    """Check whether a date is outside the fact table's range, in a form that allows Parquet predicate pushdown."""
    start_date, end_date = (
        date.fromisoformat(str(key))
        for key in (FACT_DATE_KEY_RANGE.start, FACT_DATE_KEY_RANGE.stop)
    )
    return expr(f"{date_col} < DATE'{start_date}' OR {date_col} >= DATE'{end_date}'")


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of dates from `start_date` to `end_date` inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The last day {end_date} lies before the first day {start_date}."
        )
    return expr(f"sequence(DATE'{start_date}', DATE'{end_date}')")


def _if_in_timestamp_range(millis: str, expression: str) -> Column:
    return expr(
        f"if({millis} BETWEEN {-_MAX_TIMESTAMP_MS} AND {_MAX_TIMESTAMP_MS}, {expression}, NULL)"
    )


def _floor_div(dividend: str, divisor: int) -> str:
    return f"({dividend} - pmod({dividend}, {divisor})) div {divisor}"


def millis_to_timestamp(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null on overflow."""
    return _if_in_timestamp_range(millis, f"timestamp_millis({millis})")


def millis_to_utc_date(millis: str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return _if_in_timestamp_range(
        millis, f"date_from_unix_date(int({_floor_div(millis, DAY_MS)}))"
    )


def epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return expr(_floor_div(f"unix_millis({timestamp_col})", HOUR_MS))


def weekdays_between(start_col: str, end_col: str) -> Column:
    """Count weekdays (Monday to Friday) in an inclusive date range without generating a date sequence."""

    def weekdays_before(date_expr: str) -> str:
        monday_offset = f"(unix_date({date_expr}) - weekday({date_expr}) + 3)"
        return f"({monday_offset} div 7 * 5 + least(weekday({date_expr}), 5))"

    return expr(
        f"int({weekdays_before(f'date_add({end_col}, 1)')} - {weekdays_before(start_col)})"
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return lit(as_utc(dt))


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime to whole milliseconds since the Unix epoch."""
    return (as_utc(dt) - _EPOCH) // timedelta(milliseconds=1)
