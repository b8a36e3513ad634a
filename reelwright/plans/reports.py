"""The nine standard reports, A to I, on the catalogue, staff and customers.

Counts include both open and returned rentals, and sums include refunds and duplicate payments.
Names and titles are not unique, so people and films are grouped by ID unless stated otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from reelwright.functions.money import format_dollars
from reelwright.operators.joins import prefiltered_left_join
from reelwright.operators.ranking import desc_with_tiebreaker, top_k
from reelwright.plans import trade, views
from reelwright.sources.tables import Source, open_tables


def total_films(spark: SparkSession, source: Source) -> DataFrame:
    """Report A: return a single row with the number of catalogue films and physical copies."""
    db = open_tables(spark, source)
    copy_count = db["inventory"].agg(count("*")).scalar()
    return (
        db["film"]
        .agg(count("*").alias("total_films"))
        .withColumn("total_inventory", copy_count)
    )


def films_per_location(spark: SparkSession, source: Source) -> DataFrame:
    """Report B: count distinct titles per store. Films that share a title count once."""
    db = open_tables(spark, source)
    return (
        trade.copies(db)
        .join(db["film"], "film_id")
        .groupBy("store_id")
        .agg(count_distinct("title").alias("films_per_store"))
    )


def top_actors(spark: SparkSession, source: Source, *, limit: int = 10) -> DataFrame:
    """Report C: return the actors with the most credits. Unmatched IDs have null names."""
    db = open_tables(spark, source)
    return _top_by_event_count(
        db["film_actor"], db["actor"], "actor_id", "film_count", limit
    )


def revenue_per_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Report D: return revenue per staff member, highest first. Unmatched IDs have null names."""
    db = open_tables(spark, source)
    return (
        trade.sum_sales_by(db, "staff_id")
        .join(db["staff"], "staff_id", "left")
        .select(
            "staff_id",
            "first_name",
            "last_name",
            col("sales").alias("total_revenue"),
            format_dollars(col("sales")).alias("revenue_text"),
        )
        .orderBy(desc_with_tiebreaker("total_revenue", "staff_id"))
    )


def top_customers_by_rentals(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Report E: return the customers with the most rentals. Unmatched IDs have null names."""
    db = open_tables(spark, source)
    return _top_by_event_count(
        db["rental"], db["renter"], "customer_id", "rental_count", limit
    )


def top_customers_by_spending(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Report F: return the highest-spending customers with their home store.

    IDs with no matching account are dropped after ranking, so the result may have fewer than
    ``limit`` rows.
    """
    db = open_tables(spark, source)
    return (
        top_k(trade.sum_sales_by(db, "customer_id"), "sales", "customer_id", limit)
        .join(db["renter"], "customer_id")
        .withColumnRenamed("sales", "total_spent")
        .select("customer_id", "first_name", "last_name", "store_id", "total_spent")
        .transform(top_k, "total_spent", "customer_id", limit)
    )


def most_watched_movies(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Report G: return the most rented films in the catalogue, summed across all copies."""
    db = open_tables(spark, source)
    films = trade.count_rentals_per_film(db).join(db["film"], "film_id")
    rental_counts = films.select(
        "film_id", "title", col("rentals").alias("total_rentals")
    )
    return top_k(rental_counts, "total_rentals", "film_id", limit)


def top_categories(spark: SparkSession, source: Source, *, limit: int = 3) -> DataFrame:
    """Report H: return the most rented categories, grouped by name.

    A rental counts towards every category of its film.
    """
    db = open_tables(spark, source)
    categories = (
        trade.count_rentals_per_film(db)
        .join(db["film"].select("film_id"), "film_id")
        .join(db["film_category"], "film_id")
        .groupBy(col("category_name").alias("category"))
        .agg(F.sum("rentals").alias("total_rentals"))
    )
    return top_k(categories, "total_rentals", "category", limit)


def customer_view(
    spark: SparkSession, source: Source, *, offset: int = 0, limit: int = 10
) -> DataFrame:
    """Report I: return one page of the customer list, ordered by ID.

    Uses the materialised ``customer_list`` table if the source has one.
    """
    db = open_tables(spark, source)
    customers = (
        db["customer_list"] if "customer_list" in db else views.customer_list(spark, db)
    )
    return customers.orderBy("id").offset(offset).limit(limit)


def _top_by_event_count(
    events: DataFrame, people: DataFrame, key: str, count_col: str, limit: int
) -> DataFrame:
    top_counts = top_k(
        events.groupBy(key).agg(count("*").alias(count_col)), count_col, key, limit
    )
    enriched = prefiltered_left_join(top_counts, people, key).select(
        key, "first_name", "last_name", count_col
    )
    return top_k(enriched, count_col, key, limit)
