"""Control reports on the relational tables, to validate the standard reports and preview changes.

Several compute a standard report's metric differently: grouping by ID instead of by name, or
dropping unmatched IDs before ranking instead of after. A mismatch between the two results
indicates duplicate names or missing rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from reelwright.defaults import SHORT_FILM_MINUTES
from reelwright.operators.ranking import desc_with_tiebreaker, top_k
from reelwright.operators.running import number_rows
from reelwright.plans import trade
from reelwright.plans.short_films import is_short
from reelwright.sources.tables import Source, open_tables


def film_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the number of films in the catalogue."""
    return open_tables(spark, source)["film"].agg(count("*").alias("total_films"))


def distinct_films_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct film IDs per store, including IDs missing from the catalogue."""
    inventory = open_tables(spark, source)["inventory"]
    return inventory.groupBy("store_id").agg(
        count_distinct("film_id").alias("films_per_store")
    )


def top_known_actors(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the actors with the most credits, excluding IDs with no matching actor row."""
    db = open_tables(spark, source)
    credit_counts = (
        db["film_actor"].groupBy("actor_id").agg(count("*").alias("film_count"))
    )
    actors = credit_counts.join(db["actor"], "actor_id").select(
        "actor_id", "first_name", "last_name", "film_count"
    )
    return top_k(actors, "film_count", "actor_id", limit)


def revenue_per_known_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per staff member, excluding IDs with no matching staff row."""
    db = open_tables(spark, source)
    return (
        trade.sum_sales_by(db, "staff_id")
        .join(db["staff"], "staff_id")
        .select("staff_id", "first_name", "last_name", col("sales").alias("revenue"))
    )


def top_customer_ids(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the customer IDs with the most rentals."""
    rental = open_tables(spark, source)["rental"]
    rental_counts = rental.groupBy("customer_id").agg(count("*").alias("rental_count"))
    return top_k(rental_counts, "rental_count", "customer_id", limit)


def top_spenders_with_store(
    spark: SparkSession, source: Source, *, limit: int = 10
) -> DataFrame:
    """Return the highest-spending customers among those whose account and home store both exist."""
    db = open_tables(spark, source)
    customers = db["renter"].join(db["store"], "store_id", "left_semi")
    customer_spend = (
        trade.sum_sales_by(db, "customer_id")
        .join(customers, "customer_id")
        .withColumnRenamed("sales", "total_spent")
        .select("customer_id", "first_name", "last_name", "store_id", "total_spent")
    )
    return top_k(customer_spend, "total_spent", "customer_id", limit)


def film_view_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return every rented film in the catalogue with its rental count and 1-based rank."""
    db = open_tables(spark, source)
    films = trade.count_rentals_per_film(db).join(db["film"], "film_id")
    view_counts = films.select("film_id", "title", col("rentals").alias("view_count"))
    return number_rows(
        view_counts, desc_with_tiebreaker("view_count", "film_id"), "position"
    )


def top_categories_by_id(
    spark: SparkSession, source: Source, *, limit: int = 3
) -> DataFrame:
    """Return the most rented category IDs, each labelled with its first name in sort order."""
    db = open_tables(spark, source)
    films = trade.count_rentals_per_film(db).join(
        db["film"].select("film_id"), "film_id"
    )
    categories = (
        db["film_category"]
        .join(films, "film_id", "left")
        .groupBy("category_id")
        .agg(
            F.min("category_name").alias("category"),
            F.sum("rentals").alias("view_count"),
        )
        .filter(col("view_count").isNotNull())
    )
    return top_k(categories, "view_count", "category_id", limit)


def password_hashes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each staff member's stored password hash."""
    staff = open_tables(spark, source)["staff"]
    return staff.select("staff_id", "first_name", "last_name", "password")


def copies_per_store(spark: SparkSession, source: Source) -> DataFrame:
    """Count copies per store, excluding copies whose film is no longer in the catalogue."""
    db = open_tables(spark, source)
    matched_copies = trade.copies(db).join(db["film"], "film_id", "left_semi")
    return matched_copies.groupBy("store_id").agg(count("*").alias("total_films"))


def short_film_count(
    spark: SparkSession, source: Source, *, minutes: int = SHORT_FILM_MINUTES
) -> DataFrame:
    """Return a single row with the number of films that a purge would delete."""
    short_films = open_tables(spark, source)["film"].filter(is_short(minutes))
    return short_films.agg(count("*").alias("short_films"))


def short_film_rentals(
    spark: SparkSession, source: Source, *, minutes: int = SHORT_FILM_MINUTES
) -> DataFrame:
    """Return a single row with the number of rentals that a purge would delete."""
    db = open_tables(spark, source)
    short_films = db["film"].filter(is_short(minutes))
    rental_counts = trade.count_rentals_per_film(db).join(
        short_films, "film_id", "left_semi"
    )
    return rental_counts.agg(
        zeroifnull(F.sum("rentals")).alias("total_short_film_rentals")
    )


def preview_short_film_purge(
    spark: SparkSession, source: Source, *, minutes: int = SHORT_FILM_MINUTES
) -> DataFrame:
    """Return a single row with the number of films and rentals that a purge would delete."""
    db = open_tables(spark, source)
    rental_count = short_film_rentals(spark, db, minutes=minutes).scalar()
    film_count_df = short_film_count(spark, db, minutes=minutes)
    return film_count_df.withColumn("total_short_film_rentals", rental_count)
