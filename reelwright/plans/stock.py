"""Inventory availability queries. A copy is on loan if any of its rentals has no return date.

In migrated collections, the placeholder for a missing return date is treated as null.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    greatest,
    lit,
    min_by,
    sort_array,
    stack,
    when,
)

from reelwright.functions.dates import cast_to_date
from reelwright.operators.joins import flag_matches
from reelwright.plans import trade
from reelwright.sources.tables import Source, Tables, open_tables


def inventory_in_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return every copy with an ``in_stock`` flag. Copies that were never rented are in stock."""
    db = open_tables(spark, source)
    on_loan_df = _get_open_rentals(db).select("inventory_id").distinct()
    return flag_matches(trade.copies(db), on_loan_df, "inventory_id", "on_loan").select(
        "inventory_id", "film_id", "store_id", (~col("on_loan")).alias("in_stock")
    )


def inventory_held_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return every copy with the customer of its lowest-id open rental, or null if in stock."""
    db = open_tables(spark, source)
    borrower_id = min_by("customer_id", "rental_id").alias("customer_id")
    borrowers_df = _get_open_rentals(db).groupBy("inventory_id").agg(borrower_id)
    return (
        db["inventory"]
        .select("inventory_id")
        .join(borrowers_df, "inventory_id", "left")
    )


def film_in_stock(
    spark: SparkSession,
    source: Source,
    *,
    film_id: int | None = None,
    store_id: int | None = None
) -> DataFrame:
    """Return the copies in stock, optionally filtered by film and store."""
    return _filter_copies(
        spark, source, col("in_stock"), film_id=film_id, store_id=store_id
    )


def film_not_in_stock(
    spark: SparkSession,
    source: Source,
    *,
    film_id: int | None = None,
    store_id: int | None = None
) -> DataFrame:
    """Return the copies on loan, optionally filtered by film and store."""
    return _filter_copies(
        spark, source, ~col("in_stock"), film_id=film_id, store_id=store_id
    )


def film_stock_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Return arrays of the in-stock and on-loan inventory ids for each film and store.

    Each row holds all of one store's copies of one film. ``film_in_stock`` and
    ``film_not_in_stock`` return the same data with one row per copy.
    """

    def collect_ids_where(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, col("inventory_id"))))

    return (
        inventory_in_stock(spark, source)
        .groupBy("film_id", "store_id")
        .agg(
            collect_ids_where(col("in_stock")).alias("in_stock_ids"),
            collect_ids_where(~col("in_stock")).alias("on_loan_ids"),
        )
    )


def daily_copies_on_loan(spark: SparkSession, source: Source) -> DataFrame:
    """Count loans started, ended and open at end of day, for each store and day with activity.

    A rental whose return date precedes its rental date ends on the rental date. The running total
    is computed after the daily aggregation, so even the busiest store's window partition has at
    most one row per calendar day.
    """
    db = open_tables(spark, source)
    start_date = cast_to_date("rental_date")
    return_date = cast_to_date("return_date")
    end_date = when(return_date.isNotNull(), greatest(start_date, return_date))
    loan_events = stack(lit(2), start_date, lit(True), end_date, lit(False)).alias(
        "day", "begins"
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    return (
        db["rental"]
        .join(trade.copies(db), "inventory_id")
        .select("store_id", loan_events)
        .filter(col("day").isNotNull())
        .groupBy("store_id", "day")
        .agg(
            count_if("begins").alias("loans_begun"),
            count_if(~col("begins")).alias("loans_ended"),
        )
        .withColumn(
            "on_loan", F.sum(col("loans_begun") - col("loans_ended")).over(store_window)
        )
    )


def _get_open_rentals(db: Tables) -> DataFrame:
    return db["rental"].filter(col("return_date").isNull())


def _filter_copies(
    spark: SparkSession, source: Source, condition: Column, **id_filters: int | None
) -> DataFrame:
    for column, value in id_filters.items():
        if value is not None:
            condition &= col(column) == value
    return inventory_in_stock(spark, source).filter(condition).drop("in_stock")
