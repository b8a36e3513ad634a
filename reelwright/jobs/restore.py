"""Load dump files into dedicated typed tables and quarantine malformed lines.

Each loaded row retains its source ``file_name`` and ``line_no``, and all versions of an id are
kept. Each run overwrites the tables that it loads, so reruns are idempotent.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, map_from_arrays, when, zeroifnull
from pyspark.sql.types import StructType

from reelwright.operators.frames import union_all
from reelwright.runtime import scratch_scope, scratch_table
from reelwright.schema import DUMP_LAYOUTS, TABLES
from reelwright.sources import dumps
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location, Warehouse

QUARANTINE = "quarantine"


@scratch_scope()
def restore_dump(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load all dump files and return file, line, loaded and rejected row counts per table."""
    db, warehouse = open_job(spark, source, target)
    _validate_target_tables_replaceable(warehouse, DUMP_LAYOUTS)
    lines = db["dump_lines"]
    # Partition by destination so that each write below scans only its own rows.
    destination = when(col("reason").isNull(), col("table_name")).otherwise(QUARANTINE)
    decoded = scratch_table(
        dumps.decode(lines).withColumn("goes_to", destination), ["goes_to"]
    )
    partitions = {
        name: decoded.filter(col("goes_to") == name)
        for name in (*DUMP_LAYOUTS, QUARANTINE)
    }
    tables = {
        table: _select_loadable_rows(partitions[table], table) for table in DUMP_LAYOUTS
    }
    snapshot = warehouse.publish(
        {**tables, QUARANTINE: dumps.get_rejected_lines(partitions[QUARANTINE])}
    )

    row_counts = lit([snapshot.stored[table].rows for table in tables]).cast(
        "array<long>"
    )
    rows_loaded = zeroifnull(
        map_from_arrays(lit(list(tables)), row_counts)[col("table_name")]
    )
    source_files = lines.select("table_name", "file_name").distinct()
    return (
        union_all([source_files, snapshot[QUARANTINE].select("table_name", "reason")])
        .groupBy("table_name")
        .agg(
            count("file_name").alias("files"),
            (rows_loaded + count("reason")).alias("data_lines"),
            rows_loaded.alias("rows_loaded"),
            count("reason").alias("rows_rejected"),
        )
    )


@scratch_scope()
def load_dump(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    table: str,
    columns: str | None = None,
) -> DataFrame:
    """Load the dump files of a single table and return the published, typed rows.

    For a table with no known schema, pass ``columns`` as DDL: ``id bigint NOT NULL, name string``.
    """
    db, warehouse = open_job(spark, source, target)
    _validate_target_tables_replaceable(warehouse, [table])
    schema = (
        StructType.fromDDL(columns) if columns else {**TABLES, **DUMP_LAYOUTS}[table]
    )
    decoded = scratch_table(dumps.decode(db["dump_lines"], table, schema))
    tables = {
        table: _select_loadable_rows(decoded, table),
        **build_quarantine_tables(table, decoded),
    }
    return warehouse.publish(tables)[table]


def load_film_dump(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load the film dump files, parsing escaped text, prices and feature arrays."""
    return load_dump(spark, source, target, table="film")


def load_staff_dump(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Load the staff dump files, parsing single-character booleans and hex-encoded pictures."""
    return load_dump(spark, source, target, table="staff")


def quarantine_dump_lines(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Quarantine every rejected dump line with its reason and first invalid column.

    The reason is ``unknown_table``, ``field_count``, ``missing_value`` or ``bad_value``.
    """
    db, warehouse = open_job(spark, source, target)
    rejected = dumps.get_rejected_lines(dumps.decode(db["dump_lines"]))
    return warehouse.publish({QUARANTINE: rejected})[QUARANTINE]


def build_quarantine_tables(table: str, decoded: DataFrame) -> dict[str, DataFrame]:
    """Return a table's rejected lines, keyed by the name of its quarantine table."""
    return {f"{table}_{QUARANTINE}": dumps.get_rejected_lines(decoded)}


def _validate_target_tables_replaceable(
    warehouse: Warehouse, tables: Iterable[str]
) -> None:
    for table in tables:
        if (
            table in warehouse.current
            and "line_no" not in warehouse.current[table].columns
        ):
            raise ValueError(
                f"The target's {table} table was not loaded from dumps; use another"
            )


def _select_loadable_rows(decoded: DataFrame, table: str) -> DataFrame:
    return dumps.get_valid_rows(decoded, table).drop("exported_at")
