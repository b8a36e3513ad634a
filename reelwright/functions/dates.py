"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, extract, last_day, lit, trunc, unix_micros


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_wall_time(instant: Column | str) -> Column:
    """Convert a zoned timestamp to ``timestamp_ntz`` in UTC, correctly even in a DST overlap."""
    microsecond = expr("INTERVAL '0.000001' SECOND")
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + microsecond * unix_micros(
        instant
    )


def cast_to_date(column: str) -> Column:
    return col(column).cast("date")


def month_start(column: str) -> Column:
    return trunc(cast_to_date(column), "month")


def month_end(column: str) -> Column:
    return last_day(cast_to_date(column))


def first_of_month(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def full_seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of whole 24-hour periods (not calendar days) from ``start`` to ``end``."""
    return extract(lit("DAY"), end - start).cast("long")
