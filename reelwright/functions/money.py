"""Exact monetary arithmetic. Totals are ``decimal(18,2)``; floating point is never used."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)

# Spark adds 10 digits of precision to a decimal sum, and uses 64-bit arithmetic up to precision 18.
_FAST_SUM_DECIMAL_TYPE = DecimalType(8, 2)


def sum_amounts(column: str) -> Column:
    """Aggregate function: sum individual prices or payments."""
    return F.sum(col(column).cast(_FAST_SUM_DECIMAL_TYPE))


def sum_totals(column: str) -> Column:
    """Aggregate function: sum pre-aggregated totals."""
    return F.sum(column).cast(MONEY_TYPE)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast the amount to ``MONEY_TYPE``, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY_TYPE)


def format_dollars(amount: Column) -> Column:
    """Format an amount as dollars with two decimals and no thousands separator: ``$12345.60``."""
    return concat(lit("$"), amount.cast(MONEY_TYPE).cast("string"))
