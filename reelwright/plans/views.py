"""The seven denormalised views that the migration materialises alongside the tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from reelwright.functions.money import sum_totals
from reelwright.functions.text import capitalize_first, sorted_string_agg, full_name
from reelwright.operators.joins import lookup_join
from reelwright.operators.ranking import desc_with_tiebreaker
from reelwright.plans import trade
from reelwright.sources.tables import Source, Tables, open_tables


def actor_info(spark: SparkSession, source: Source) -> DataFrame:
    """Each actor's filmography as one text, as in ``Fable: A, B, Heist: C``; null without films.

    Titles are joined per category first, so a star's credits are shared among several tasks. For
    a filmography that outgrows a row, there is ``nest_actor_films``.
    """
    db = open_tables(spark, source)
    titles_df = (
        db["film"].select("film_id", "title").join(db["film_category"], "film_id")
    )
    filmographies_df = (
        lookup_join(db["film_actor"], titles_df, "film_id")
        .groupBy("actor_id", "category_id", "category_name")
        .agg(
            concat("category_name", lit(": "), sorted_string_agg("title")).alias(
                "piece"
            )
        )
        .groupBy("actor_id")
        .agg(sorted_string_agg("piece", distinct=True).alias("film_info"))
    )
    actors_df = db["actor"].select("actor_id", "first_name", "last_name")
    return actors_df.join(filmographies_df, "actor_id", "left")


def customer_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return contact details for customers with an address. ``notes`` is ``active`` or empty."""
    db = open_tables(spark, source)
    notes = when(col("activebool"), "active").otherwise("").alias("notes")
    return _build_contact_list(db["renter"], db["address"], "customer_id", notes)


def staff_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return contact details for staff members with an address."""
    db = open_tables(spark, source)
    return _build_contact_list(db["staff"], db["address"], "staff_id")


def film_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the film catalogue with price and cast, one row per film and category name.

    Films with no category or no matching actor are excluded. Use ``nest_film_casts`` for casts
    too large for a single row.
    """
    return _build_film_catalogue(open_tables(spark, source), full_name)


def film_list_capitalized(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``film_list`` with actor names capitalised and concatenated, e.g. ``ZoraKvell``."""
    db = open_tables(spark, source)
    return _build_film_catalogue(
        db, lambda first, last: concat(capitalize_first(first), capitalize_first(last))
    )


def sales_by_film_category(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales per category name, highest first. A payment counts in each category of its film."""
    db = open_tables(spark, source)
    return (
        trade.sum_copy_sales_by(db, "film_id")
        .join(db["film"].select("film_id"), "film_id")
        .join(db["film_category"], "film_id")
        .groupBy(col("category_name").alias("category"))
        .agg(sum_totals("sales").alias("total_sales"))
        .orderBy(desc_with_tiebreaker("total_sales", "category"))
    )


def sales_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Sum sales by the rented copy's store, with location and manager, in country, city order."""
    db = open_tables(spark, source)
    managers_df = db["staff"].select(
        col("staff_id").alias("manager_staff_id"), full_name().alias("manager")
    )
    stores_df = trade.get_store_locations(db).join(managers_df, "manager_staff_id")
    return (
        trade.sum_copy_sales_by(db, "store_id")
        .join(stores_df, "store_id")
        .orderBy("country", "city", "store_id")
        .select(
            "store_id",
            concat("city", lit(","), "country").alias("store"),
            "manager",
            col("sales").alias("total_sales"),
        )
    )


def _build_contact_list(
    people_df: DataFrame,
    addresses_df: DataFrame,
    id_column: str,
    *extra_columns: Column
) -> DataFrame:
    return people_df.join(addresses_df, "address_id").select(
        col(id_column).alias("id"),
        full_name().alias("name"),
        "address",
        col("postal_code").alias("zip code"),
        "phone",
        "city",
        "country",
        *extra_columns,
        col("store_id").alias("sid"),
    )


def _collect_film_casts(db: Tables) -> DataFrame:
    """Collect each film's actor names as ``film_id, cast``. Shared by both film list views."""
    credits_df = db["film_actor"].join(db["actor"], "actor_id")
    cast = collect_list(struct("first_name", "last_name"))
    return credits_df.groupBy("film_id").agg(cast.alias("cast"))


def _build_film_catalogue(
    db: Tables, format_name: Callable[[Column, Column], Column]
) -> DataFrame:
    """Build a film list. Same-named categories share one row, repeating the cast for each."""
    actor_names = transform(
        "cast", lambda actor: format_name(actor["first_name"], actor["last_name"])
    )
    category_counts_df = db["film_category"].groupBy("film_id", "category_name").count()
    repeated_names = transform(
        "names", lambda name: array_repeat(name, col("count").cast("int"))
    )
    casts_df = (
        _collect_film_casts(db)
        .select("film_id", sort_array(actor_names).alias("names"))
        .join(category_counts_df, "film_id")
        .select(
            "film_id",
            "category_name",
            array_join(flatten(repeated_names), ", ").alias("actors"),
        )
    )
    return casts_df.join(db["film"], "film_id").select(
        col("film_id").alias("fid"),
        "title",
        "description",
        col("category_name").alias("category"),
        col("rental_rate").alias("price"),
        "length",
        "rating",
        "actors",
    )


class View(NamedTuple):
    build: Callable[[SparkSession, Source], DataFrame]
    key: tuple[str, ...]
    reads: frozenset[str]


_CATALOGUE_TABLES = frozenset({"actor", "film", "film_actor", "film_category"})
_SALES_TABLES = frozenset({"inventory", "payment", "rental"})

VIEWS = {
    "actor_info": View(actor_info, ("actor_id",), _CATALOGUE_TABLES),
    "customer_list": View(customer_list, ("id",), frozenset({"address", "renter"})),
    "film_list": View(film_list, ("fid", "category"), _CATALOGUE_TABLES),
    "film_list_capitalized": View(
        film_list_capitalized, ("fid", "category"), _CATALOGUE_TABLES
    ),
    "sales_by_film_category": View(
        sales_by_film_category, ("category",), _SALES_TABLES | {"film", "film_category"}
    ),
    "sales_by_store": View(
        sales_by_store, ("store_id",), _SALES_TABLES | {"address", "staff", "store"}
    ),
    "staff_list": View(staff_list, ("id",), frozenset({"address", "staff"})),
}


@contextmanager
def all_views(spark: SparkSession, db: Tables) -> Iterator[dict[str, DataFrame]]:
    """Yield every view whose input tables are all in ``db``, keyed by view name.

    For the duration of the context, the payment-rental join shared by the two sales views and the
    casts shared by the two film lists are cached.
    """
    table_names = set(db)
    with ExitStack() as cleanup:
        if _SALES_TABLES <= table_names:
            cleanup.callback(trade.sum_sales_per_copy(db).persist().unpersist)
        if _CATALOGUE_TABLES <= table_names:
            cleanup.callback(_collect_film_casts(db).persist().unpersist)
        yield {
            name: view.build(spark, db)
            for name, view in VIEWS.items()
            if view.reads <= table_names
        }
