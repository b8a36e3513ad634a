"""Build denormalized collections of nested documents that can be queried without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reelwright.operators.joins import lookup_join
from reelwright.operators.nesting import nest_children, nest_children_paginated
from reelwright.runtime import scratch_scope, scratch_table
from reelwright.sources.formats import JSON
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location, Warehouse

PAGE_SIZE = 1_000


def nest_film_documents(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Write one document per film, with its actors, categories and copies as arrays sorted by id.

    Each array is aggregated separately to avoid join fan-out. Use ``nest_film_copies`` for films
    with too many copies to fit in one document.
    """
    db, warehouse = open_job(spark, source, target)
    credits = db["film_actor"].join(db["actor"], "actor_id", "left")
    films = db["film"].select("film_id", "title")
    for name, children, fields in (
        ("actors", credits, ("actor_id", "first_name", "last_name")),
        ("categories", db["film_category"], ("category_id", "category_name")),
        ("copies", db["inventory"], ("inventory_id", "store_id")),
    ):
        films = nest_children(films, children, "film_id", fields, name)
    return _publish_documents(films, warehouse, "film_documents")


@scratch_scope()
def nest_film_copies(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each film's copies, sorted by id and paginated to limit document size."""
    db, warehouse = open_job(spark, source, target)
    fields = ("inventory_id", "store_id")
    pages = nest_children_paginated(
        db["film"].select("film_id", "title"),
        db["inventory"].select("film_id", *fields),
        "film_id",
        fields,
        "copies",
        order=["inventory_id"],
        page_size=page_size,
    )
    return _publish_documents(pages, warehouse, "film_copies")


@scratch_scope()
def nest_customer_rentals(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each customer's rentals, oldest first and paginated to limit document size."""
    db, warehouse = open_job(spark, source, target)
    fields = ("rental_id", "inventory_id", "rental_date", "return_date")
    pages = nest_children_paginated(
        db["renter"].select("customer_id"),
        db["rental"].select("customer_id", *fields),
        "customer_id",
        fields,
        "rentals",
        order=["rental_date", "rental_id"],
        page_size=page_size,
    )
    pages_with_counts = pages.select(
        "customer_id", "page", size("rentals").alias("rental_count"), "rentals"
    )
    return _publish_documents(pages_with_counts, warehouse, "customer_rentals")


@scratch_scope()
def nest_film_casts(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each film's actors, sorted by name and paginated to limit document size.

    Credits with no matching ``actor`` row are dropped.
    """
    db, warehouse = open_job(spark, source, target)
    fields = ("actor_id", "first_name", "last_name")
    pages = nest_children_paginated(
        db["film"].select("film_id", "title"),
        scratch_table(
            db["film_actor"].join(db["actor"], "actor_id").select("film_id", *fields)
        ),
        "film_id",
        fields,
        "actors",
        order=["first_name", "last_name", "actor_id"],
        page_size=page_size,
    )
    return _publish_documents(pages, warehouse, "film_casts")


@scratch_scope()
def nest_actor_films(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write each actor's films, sorted by category and title, paginated to limit document size."""
    db, warehouse = open_job(spark, source, target)
    fields = ("category_name", "category_id", "title", "film_id")
    titles = db["film"].select("film_id", "title").join(db["film_category"], "film_id")
    pages = nest_children_paginated(
        db["actor"].select("actor_id", "first_name", "last_name"),
        scratch_table(
            lookup_join(db["film_actor"], titles, "film_id").select("actor_id", *fields)
        ),
        "actor_id",
        fields,
        "films",
        order=fields,
        page_size=page_size,
    )
    return _publish_documents(pages, warehouse, "actor_films")


def _publish_documents(
    documents: DataFrame, warehouse: Warehouse, name: str
) -> DataFrame:
    return warehouse.publish({name: documents}, file_format=JSON)[name]
