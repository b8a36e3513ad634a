"""Customer billing: balances, statements, overdue charges and rewards.

A rental costs its film's rate, plus the late fee for each full 24 hours it was returned after
its due date. Open rentals have no late fee yet. Rentals with no matching inventory or film row
cannot be priced and are excluded.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from reelwright import defaults
from reelwright.functions.dates import (
    first_of_month,
    month_end,
    month_start,
    timestamp_ntz_literal,
)
from reelwright.functions.fees import days_late, due_date, is_lost, late_fee
from reelwright.functions.money import MONEY_TYPE, amount_or_zero, sum_amounts
from reelwright.operators.frames import union_all
from reelwright.plans import trade
from reelwright.schema import PAYMENT_DEDUP_KEY
from reelwright.sources.tables import Source, Tables, open_tables


def customer_balance(
    spark: SparkSession, source: Source, *, as_of: datetime = defaults.MID_YEAR_CUTOFF
) -> DataFrame:
    """Return each customer's rental fees plus late fees minus payments, through ``as_of`` inclusive.

    A rental that started by ``as_of`` contributes its full late fee, even if it was returned later.
    """
    db = open_tables(spark, source)
    totals = _aggregate_totals(
        ledger(db).filter(col("booked_at") <= timestamp_ntz_literal(as_of)),
        "customer_id",
    )
    customer_totals = (
        db["renter"].select("customer_id").join(totals, "customer_id", "left")
    )
    balance = col("rental_fees") + col("late_fees") - col("payments")
    return customer_totals.withColumns(
        {
            name: amount_or_zero(name)
            for name in ("rental_fees", "late_fees", "payments")
        }
    ).withColumn("balance", balance.cast(MONEY_TYPE))


def monthly_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's charges, payments and closing balance for every month with activity.

    The running balance is computed over monthly aggregates, so even the high-volume walk-in
    account has only one row per month in its window partition.
    """
    entries = ledger(open_tables(spark, source))
    monthly_totals = _aggregate_totals(
        entries, "customer_id", month_end("booked_at").alias("month_end")
    ).select(
        "customer_id",
        "month_end",
        amount_or_zero(col("rental_fees") + col("late_fees")).alias("charges"),
        amount_or_zero("payments").alias("payments"),
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("month_end")
    closing_balance = F.sum(col("charges") - col("payments")).over(cumulative_window)
    return monthly_totals.withColumn(
        "closing_balance", closing_balance.cast(MONEY_TYPE)
    )


def overdue_charges(
    spark: SparkSession, source: Source, *, as_of: datetime = defaults.YEAR_END_CUTOFF
) -> DataFrame:
    """Return open rentals past their due date, with the late fee accrued by ``as_of``.

    A copy overdue by more than twice its rental period is considered lost and also incurs the
    replacement cost.
    """
    rentals = trade.get_rentals_with_terms(open_tables(spark, source))
    days_overdue = col("days_overdue")
    return (
        rentals.filter(
            col("return_date").isNull() & (due_date() < timestamp_ntz_literal(as_of))
        )
        .withColumn("days_overdue", days_late(timestamp_ntz_literal(as_of)))
        .select(
            "rental_id",
            "customer_id",
            "film_id",
            due_date().alias("due_date"),
            days_overdue,
            late_fee(days_overdue).alias("late_fee"),
            amount_or_zero(when(is_lost(days_overdue), col("replacement_cost"))).alias(
                "replacement_charge"
            ),
        )
    )


def audit_rental_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals that are unpaid, underpaid or overpaid, regardless of which customer paid.

    ``repeated_payments`` counts duplicates: payments that differ from another only by ID.
    """
    db = open_tables(spark, source)
    distinct_payment_count = count_distinct(*PAYMENT_DEDUP_KEY)
    payment_totals = (
        db["payment"]
        .groupBy("rental_id")
        .agg(
            sum_amounts("amount").alias("received"),
            (count("*") - distinct_payment_count).alias("repeats"),
        )
    )
    charged = (col("rental_rate") + late_fee(days_late(col("return_date")))).cast(
        MONEY_TYPE
    )
    status = (
        when(col("received").isNull(), "unpaid")
        .when(col("received") < col("charged"), "underpaid")
        .otherwise("overpaid")
    )
    return (
        trade.get_rentals_with_terms(db)
        .select("rental_id", "customer_id", charged.alias("charged"))
        .join(payment_totals, "rental_id", "left")
        .select(
            "rental_id",
            "customer_id",
            "charged",
            amount_or_zero("received").alias("paid"),
            status.alias("status"),
            zeroifnull("repeats").alias("repeated_payments"),
        )
        .filter(col("charged") != col("paid"))
    )


def rewards_report(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date = defaults.REWARDS_DATE,
    min_purchases: int = defaults.REWARD_MIN_PURCHASES,
    min_amount: Decimal = defaults.REWARD_MIN_AMOUNT,
) -> DataFrame:
    """Return customers who earned a reward in the calendar month three months before the report."""
    is_eligible = is_reward_eligible(min_purchases, min_amount)
    db = open_tables(spark, source)
    paid_at = col("payment_date")
    period_start, period_end = (
        timestamp_ntz_literal(first_of_month(report_date, offset))
        for offset in (-3, -2)
    )
    period_payments = db["payment"].filter(
        (paid_at >= period_start) & (paid_at < period_end)
    )
    eligible_customers = monthly_payments(period_payments).filter(is_eligible)
    return db["renter"].join(eligible_customers, "customer_id", "left_semi")


def monthly_payments(payments: DataFrame) -> DataFrame:
    """Aggregate ``purchases`` and ``total_paid`` by customer and month, in batch or streaming."""
    grouped = payments.groupBy(
        "customer_id", month_start("payment_date").alias("month_start")
    )
    return grouped.agg(
        count("*").alias("purchases"), sum_amounts("amount").alias("total_paid")
    )


def is_reward_eligible(min_purchases: int, min_amount: Decimal) -> Column:
    """Check that ``purchases`` and ``total_paid`` exceed their minimums, which must be nonzero."""
    if min_purchases == 0 or min_amount == 0:
        raise ValueError("min_purchases and min_amount must not be zero")
    return (col("purchases") > min_purchases) & (col("total_paid") > lit(min_amount))


def ledger(db: Tables) -> DataFrame:
    """Union charges and payments so that both can be aggregated with a single shuffle."""
    charges = trade.get_rentals_with_terms(db).select(
        "customer_id",
        col("rental_date").alias("booked_at"),
        "rental_rate",
        days_late(col("return_date")).alias("days_late"),
    )
    payments = db["payment"].select(
        "customer_id", col("payment_date").alias("booked_at"), "amount"
    )
    return union_all([charges, payments])


def _aggregate_totals(entries: DataFrame, *keys: Column | str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        sum_amounts("rental_rate").alias("rental_fees"),
        late_fee(F.sum("days_late")).alias("late_fees"),
        sum_amounts("amount").alias("payments"),
    )
