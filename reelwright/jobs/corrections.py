"""Update the rows of a table that match a predicate."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelwright.defaults import RUN_TIME
from reelwright.functions.dates import timestamp_ntz_literal
from reelwright.operators.updates import update_rows
from reelwright.schema import PRIMARY_KEYS
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location


def update_table(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    table: str,
    values: Mapping[str, str],
    where: str = "true",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Set columns to SQL expressions in the rows that match ``where`` and return the stored table.

    If the table has a ``last_update`` column, it is set to ``run_time`` in those rows. Primary key
    columns cannot be updated, since that would orphan the rows that reference them.
    """
    if key_columns := set(values) & set(PRIMARY_KEYS.get(table, ())):
        raise ValueError(
            f"Cannot assign the primary key of {table}: {', '.join(sorted(key_columns))}"
        )
    db, warehouse = open_job(spark, source, target)
    assignments = {column: expr(value) for column, value in values.items()}
    if "last_update" in db[table].columns:
        assignments["last_update"] = timestamp_ntz_literal(run_time)
    return warehouse.publish({table: update_rows(db[table], assignments, expr(where))})[
        table
    ]


def align_active_flags(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync each account's legacy ``active`` flag with ``activebool``, which the views use."""
    return update_table(
        spark,
        source,
        target,
        table="renter",
        values={"active": "int(activebool)"},
        where="active IS DISTINCT FROM int(activebool)",
        run_time=run_time,
    )
