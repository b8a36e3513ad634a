"""Merge dump files into stored tables.

Each job publishes the updated table together with its quarantined lines. Duplicate and
out-of-order deliveries do not affect the result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from reelwright.defaults import RUN_TIME
from reelwright.functions.dates import timestamp_ntz_literal
from reelwright.jobs.restore import build_quarantine_tables
from reelwright.operators.joins import (
    flag_matches,
    split_by_key_bitmap,
    prefiltered_left_join,
    anti_join,
)
from reelwright.operators.running import number_rows
from reelwright.operators.updates import (
    latest_per_key,
    update_by_key,
    upsert,
    apply_schema_defaults,
)
from reelwright.runtime import Scratch, scratch_scope, scratch_table
from reelwright.schema import COLUMN_DEFAULTS, TABLES
from reelwright.sources import dumps
from reelwright.sources.tables import Source, union_with_existing, open_job
from reelwright.sources.warehouse import Location

# Sort order for picking the latest version of a rental. An existing row has no file name, so any
# dump line takes precedence on a tie.
RENTAL_VERSION_COLUMNS = ("last_update", *dumps.LINE_KEY)

# Table that maps each loaded `new_film` line to its assigned film id.
APPENDED_FILMS = "appended_films"


def merge_rental_dump(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Upsert rentals from the dump, keeping the latest version of each.

    Returns the merged table, with ``action`` set to ``inserted``, ``updated`` or ``unchanged``.
    """
    db, warehouse = open_job(spark, source, target)
    with Scratch() as scratch:
        decoded = scratch.table(dumps.decode(db["dump_lines"], "rental"))
        versions = dumps.get_valid_rows(decoded, "rental")
        changes = scratch_table(get_upsert_rows(db["rental"], versions, "rental_id"))
        merged = upsert(db["rental"], changes.drop("action"), ["rental_id"])
        published = warehouse.publish(
            {"rental": merged, **build_quarantine_tables("rental", decoded)}
        )
    return (
        published.as_tables()["rental"]
        .join(changes.select("rental_id", "action"), "rental_id", "left")
        .fillna({"action": "unchanged"})
    )


def update_customers_with_stamp(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply each customer's latest exported change and set its ``last_update`` to ``run_time``.

    Changes for unknown customers are ignored. Returns all customers with an ``updated`` flag.
    """
    db, warehouse = open_job(spark, source, target)
    decoded = scratch_table(dumps.decode(db["dump_lines"], "renter"))
    export_order = ("exported_at", *dumps.LINE_KEY)
    changes = (
        latest_per_key(
            dumps.get_valid_rows(decoded, "renter"), ["customer_id"], export_order
        )
        .drop(*export_order)
        .withColumn("last_update", timestamp_ntz_literal(run_time))
    )
    renter = update_by_key(db["renter"], changes, "customer_id")
    published = warehouse.publish(
        {"renter": renter, **build_quarantine_tables("renter", decoded)}
    )
    return flag_matches(published["renter"], changes, "customer_id", "updated")


@scratch_scope()
def append_films_with_defaults(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append ``new_film`` lines to ``film``, assigning ids in file order and applying defaults.

    Loaded lines are recorded in the same commit and skipped on later runs. Returns the full
    ``film`` table, with ``is_new`` marking the films added by this run.
    """
    db, warehouse = open_job(spark, source, target)
    film = db["film"]
    decoded = scratch_table(dumps.decode(db["dump_lines"], "new_film"))
    incoming = dumps.get_valid_rows(decoded, "new_film")
    if APPENDED_FILMS in db:
        incoming = anti_join(incoming, db[APPENDED_FILMS], *dumps.LINE_KEY)

    max_id = film.agg(zeroifnull(F.max("film_id"))).first()[0]
    numbered = number_rows(incoming, dumps.LINE_KEY, "film_id", start=max_id + 1)
    appended = union_with_existing(
        db, APPENDED_FILMS, numbered.select(*dumps.LINE_KEY, "film_id")
    )

    raw_films = numbered.drop(*dumps.LINE_KEY, "exported_at")
    new_films = apply_schema_defaults(
        raw_films, TABLES["film"], get_column_defaults("film", run_time)
    )
    published = warehouse.publish(
        {
            "film": film,
            APPENDED_FILMS: appended,
            **build_quarantine_tables("new_film", decoded),
        },
        append={"film": new_films},
    )
    return published["film"].withColumn("is_new", col("film_id") > max_id)


def get_upsert_rows(target_df: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``versions`` to insert or update in ``target_df``, with their ``action``.

    The version with the latest ``last_update`` is used, with nulls treated as oldest. On a tie, or
    if that column is absent, the last dump line is used. Columns that exist only in ``target_df``
    keep their values.
    """
    timestamp_cols = [column for column in versions.columns if column == "last_update"]
    latest = scratch_table(
        latest_per_key(versions, [key], [*timestamp_cols, *dumps.LINE_KEY])
    )
    existing = col("stored")
    preserved_cols = {
        column: existing[column]
        for column in target_df.columns
        if column not in versions.columns
    }
    should_update = struct(*target_df.columns) != existing
    for ts_col in timestamp_cols:
        should_update &= existing[ts_col].isNull() | (col(ts_col) >= existing[ts_col])
    action = when(existing.isNull(), "inserted").when(should_update, "updated")
    candidates, _ = split_by_key_bitmap(target_df, latest, key)
    return (
        prefiltered_left_join(
            latest, candidates.select(key, struct("*").alias("stored")), key
        )
        .withColumns(preserved_cols)
        .select(*target_df.columns, action.alias("action"))
        .filter(col("action").isNotNull())
    )


def get_column_defaults(table: str, run_time: datetime) -> dict[str, object]:
    """Return the default values for columns omitted from a new row of ``table``."""
    date_defaults = {
        "create_date": run_time.date(),
        "last_update": timestamp_ntz_literal(run_time),
    }
    return {**COLUMN_DEFAULTS.get(table, {}), **date_defaults}
