"""Delete short films using plain, cascading or restricted semantics.

Each job is idempotent and publishes all the tables it changes atomically.
"""

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, when

from reelwright.defaults import SHORT_FILM_MINUTES
from reelwright.operators.frames import create_summary_df
from reelwright.operators.joins import split_by_key_bitmap, anti_join
from reelwright.plans.short_films import (
    FILM_CHILD_TABLES,
    is_short,
    short_film_dependents,
    get_short_film_ids,
)
from reelwright.runtime import run_concurrently, scratch_scope, scratch_table
from reelwright.sources.tables import Source, Tables, open_job, get_row_count
from reelwright.sources.warehouse import Location


@scratch_scope()
def purge_short_films(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Delete short films and their rentals, and return row counts before and after.

    Their inventory, credits, category links and payments are left as orphans; use
    ``orphans_after_purge`` to list them.
    """
    db, warehouse = open_job(spark, source, target)
    remaining = _delete_films_and_rentals(
        db, minutes, _materialize_short_film_inventory(db, minutes)
    )
    return _summarize_row_counts(spark, db, warehouse.publish(remaining), remaining)


def purge_short_films_cascade(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Delete short films and cascade to their inventory, rentals, credits and category links.

    Payments are retained; ``new_orphans`` counts those whose rental was deleted.
    """
    db, warehouse = open_job(spark, source, target)
    inventory_ids = _materialize_short_film_inventory(db, minutes)
    remaining = _delete_films_and_rentals(db, minutes, inventory_ids)
    for table in FILM_CHILD_TABLES:
        remaining[table] = anti_join(
            db[table], get_short_film_ids(db, minutes), "film_id"
        )
    tables_after = ChainMap({"payment": db["payment"]}, warehouse.publish(remaining))

    deleted_rentals = db["rental"].join(inventory_ids, "inventory_id", "left_semi")
    orphan_count = (
        db["payment"].join(deleted_rentals, "rental_id", "left_semi").agg(count("*"))
    )
    new_orphans = when(col("table_name") == "payment", orphan_count.scalar()).otherwise(
        0
    )
    counts = _summarize_row_counts(spark, db, tables_after, [*remaining, "payment"])
    return counts.withColumn("new_orphans", new_orphans)


def restricted_film_delete(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Delete unreferenced short films, and return every short film with its reference counts."""
    db, warehouse = open_job(spark, source, target)
    is_unreferenced = greatest("copies", "credits", "categories") == 0
    results = scratch_table(
        short_film_dependents(spark, db, minutes=minutes).withColumn(
            "deleted", is_unreferenced
        )
    )
    remaining_films = anti_join(db["film"], results.filter("deleted"), "film_id")
    warehouse.publish({"film": remaining_films})
    return results


def _materialize_short_film_inventory(db: Tables, minutes: int) -> DataFrame:
    """Materialize the inventory ids of short films.

    This gives Spark size statistics, so it can filter rentals with a broadcast join when the
    result is small.
    """
    inventory = db["inventory"].join(
        get_short_film_ids(db, minutes), "film_id", "left_semi"
    )
    return scratch_table(inventory.select("inventory_id"))


def _delete_films_and_rentals(
    db: Tables, minutes: int, inventory_ids: DataFrame
) -> dict[str, DataFrame]:
    """Return ``film`` and ``rental`` without the short films and their rentals.

    Rentals are scanned twice so that only rows that may match ``inventory_ids`` are shuffled.
    """
    candidates, unmatched = split_by_key_bitmap(
        db["rental"], inventory_ids, "inventory_id"
    )
    return {
        "film": db["film"].filter(~is_short(minutes)),
        "rental": unmatched.unionByName(
            anti_join(candidates, inventory_ids, "inventory_id")
        ),
    }


def _summarize_row_counts(
    spark: SparkSession, before: Tables, after: Tables, names: Iterable[str]
) -> DataFrame:
    def count_rows(name: str) -> tuple:
        rows_before = get_row_count(before, name)
        rows_after = get_row_count(after, name)
        return name, rows_before, rows_before - rows_after, rows_after

    return create_summary_df(
        spark,
        run_concurrently(spark, count_rows, names).values(),
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )
