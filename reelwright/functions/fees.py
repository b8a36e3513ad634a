"""Due-date and late-fee rules, as column expressions over rentals joined to films."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_interval, try_add, when

from reelwright.functions.dates import full_days_between
from reelwright.functions.money import MONEY_TYPE

LATE_FEE_PER_DAY = Decimal("1.00")

# A copy counts as lost when it is overdue by more than this many rental periods.
RENTAL_PERIODS_UNTIL_LOST = 2


def due_date() -> Column:
    """Return the rental's due date, or null if adding the rental duration overflows."""
    return try_add("rental_date", make_interval(days=col("rental_duration")))


def days_late(as_of: Column) -> Column:
    """Return the whole days overdue at ``as_of``, or 0 if it is null or before the due date."""
    return when(as_of > due_date(), full_days_between(due_date(), as_of)).otherwise(0)


def late_fee(days: Column) -> Column:
    return (days * lit(LATE_FEE_PER_DAY)).cast(MONEY_TYPE)


def is_lost(days_overdue: Column) -> Column:
    return (
        days_overdue > col("rental_duration").cast("long") * RENTAL_PERIODS_UNTIL_LOST
    )
