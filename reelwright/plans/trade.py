"""Joins of rentals and payments to inventory and films, shared by reports and views.

The two large tables are pre-aggregated before each join, so a popular copy or film contributes
one row to the join rather than millions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelwright.functions.money import sum_amounts, sum_totals
from reelwright.sources.tables import Tables


def copies(db: Tables) -> DataFrame:
    """Return ``inventory_id, film_id, store_id`` for every physical copy."""
    return db["inventory"].select("inventory_id", "film_id", "store_id")


def get_store_locations(db: Tables) -> DataFrame:
    """Return ``store_id, manager_staff_id, city, country`` for stores with a matching address."""
    stores_df = db["store"].select("store_id", "manager_staff_id", "address_id")
    addresses_df = db["address"].select("address_id", "city", "country")
    return stores_df.join(addresses_df, "address_id").drop("address_id")


def count_rentals_per_film(db: Tables) -> DataFrame:
    """Return ``film_id, rentals`` for each rented film id, including ids missing from ``film``."""
    rentals_per_copy_df = (
        db["rental"].groupBy("inventory_id").agg(count("*").alias("rentals"))
    )
    return (
        rentals_per_copy_df.join(copies(db), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rentals").alias("rentals"))
    )


def sum_sales_by(db: Tables, key: str) -> DataFrame:
    """Sum payments into ``sales``, grouped by ``key``: the customer, staff or rental id."""
    return db["payment"].groupBy(key).agg(sum_amounts("amount").alias("sales"))


def sum_sales_per_copy(db: Tables) -> DataFrame:
    """Return ``copies`` with their total rental ``sales``, excluding copies with no payments."""
    return (
        sum_sales_by(db, "rental_id")
        .join(db["rental"], "rental_id")
        .groupBy("inventory_id")
        .agg(sum_totals("sales").alias("sales"))
        .join(copies(db), "inventory_id")
    )


def sum_copy_sales_by(db: Tables, key: str) -> DataFrame:
    """Sum payments into ``sales``, grouped by the rented copy's ``film_id`` or ``store_id``."""
    return sum_sales_per_copy(db).groupBy(key).agg(sum_totals("sales").alias("sales"))


def get_rentals_with_terms(db: Tables) -> DataFrame:
    """Inner join rentals to copies and films, adding rental duration, rate and replacement cost."""
    terms_df = db["film"].select(
        "film_id", "rental_duration", "rental_rate", "replacement_cost"
    )
    return db["rental"].join(copies(db).join(terms_df, "film_id"), "inventory_id")
