"""Identify short films and the rows that reference them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull

from reelwright.defaults import SHORT_FILM_MINUTES
from reelwright.operators.frames import union_all
from reelwright.plans import trade
from reelwright.sources.tables import Source, Tables, open_tables

# Tables with a foreign key to film, mapped to the column that identifies a row within one film.
FILM_CHILD_TABLES = {
    "inventory": "inventory_id",
    "film_actor": "actor_id",
    "film_category": "category_id",
}


def is_short(minutes: int) -> Column:
    """Check that ``length`` is below ``minutes``. Null yields false, so it is safe to negate."""
    return col("length").isNotNull() & (col("length") < minutes)


def get_short_film_ids(db: Tables, minutes: int) -> DataFrame:
    return db["film"].filter(is_short(minutes)).select("film_id")


def orphans_after_purge(
    spark: SparkSession, source: Source, *, minutes: int = SHORT_FILM_MINUTES
) -> DataFrame:
    """Return the copies, credits, category links and payments orphaned by a non-cascading purge.

    ``row_id`` is the inventory, actor, category or payment ID. Only payments have an ``amount``.
    """
    db = open_tables(spark, source)
    short_film_ids = get_short_film_ids(db, minutes)
    child_dfs = [
        db[table]
        .join(short_film_ids, "film_id", "left_semi")
        .select(lit(table).alias("table_name"), "film_id", col(id_col).alias("row_id"))
        for table, id_col in FILM_CHILD_TABLES.items()
    ]
    copies = trade.copies(db).join(short_film_ids, "film_id", "left_semi")
    rentals = db["rental"].join(copies, "inventory_id").select("rental_id", "film_id")
    payments = (
        db["payment"]
        .join(rentals, "rental_id")
        .select(
            lit("payment").alias("table_name"),
            "film_id",
            col("payment_id").alias("row_id"),
            "amount",
        )
    )
    return union_all([*child_dfs, payments])


def short_film_dependents(
    spark: SparkSession, source: Source, *, minutes: int = SHORT_FILM_MINUTES
) -> DataFrame:
    """Return each short film with counts of the copies, credits and categories that reference it."""
    db = open_tables(spark, source)
    films = db["film"].filter(is_short(minutes)).select("film_id", "title")
    for table, count_col in zip(
        FILM_CHILD_TABLES, ("copies", "credits", "categories"), strict=True
    ):
        counts = db[table].groupBy("film_id").agg(count("*").alias(count_col))
        films = films.join(counts, "film_id", "left").withColumn(
            count_col, zeroifnull(count_col)
        )
    return films
