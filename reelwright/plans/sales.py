"""Sales and rental aggregates by store, country and special feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, zeroifnull

from reelwright.functions.dates import month_end, month_start
from reelwright.functions.money import amount_or_zero, sum_amounts, sum_totals
from reelwright.operators.ranking import top_k_per_group
from reelwright.plans import trade
from reelwright.sources.tables import Source, open_tables


def top_films_per_store(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return each store's most rented films, with their rental revenue at that store."""
    db = open_tables(spark, source)
    store_film_totals = (
        db["rental"]
        .join(trade.sum_sales_by(db, "rental_id"), "rental_id", "left")
        .groupBy("inventory_id")
        .agg(count("*").alias("rentals"), sum_totals("sales").alias("sales"))
        .join(trade.copies(db), "inventory_id")
        .groupBy("store_id", "film_id")
        .agg(
            F.sum("rentals").alias("total_rentals"),
            amount_or_zero(F.sum("sales")).alias("total_sales"),
        )
        .join(db["film"].select("film_id", "title"), "film_id")
    )
    return top_k_per_group(
        store_film_totals, "store_id", "total_rentals", "film_id", limit
    ).select("store_id", "position", "film_id", "title", "total_rentals", "total_sales")


def monthly_sales_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payment count, distinct paying customers and sales by month and country.

    The country is that of the store that owns the copy. Unmatched payments are grouped under a
    null country, so the rows sum to total sales.
    """
    db = open_tables(spark, source)
    copies = trade.copies(db).join(trade.get_store_locations(db), "store_id")
    rental_countries = (
        db["rental"].join(copies, "inventory_id").select("rental_id", "country")
    )
    return (
        db["payment"]
        .join(rental_countries, "rental_id", "left")
        .groupBy("country", month_start("payment_date").alias("month_start"))
        .agg(
            month_end("month_start").alias("month_end"),
            count("*").alias("payments"),
            count_distinct("customer_id").alias("customers"),
            sum_amounts("amount").alias("total_sales"),
        )
    )


def unwind_special_features(spark: SparkSession, source: Source) -> DataFrame:
    """Explode special features and count occurrences, distinct films and rentals per feature."""
    db = open_tables(spark, source)
    return (
        db["film"]
        .join(trade.count_rentals_per_film(db), "film_id", "left")
        .select("film_id", "rentals", explode("special_features").alias("feature"))
        .filter(col("feature").isNotNull())
        .groupBy("film_id", "rentals", "feature")
        .agg(count("*").alias("mentions"))
        .groupBy("feature")
        .agg(
            F.sum("mentions").alias("mentions"),
            count("*").alias("films"),
            zeroifnull(F.sum("rentals")).alias("rentals"),
        )
    )
