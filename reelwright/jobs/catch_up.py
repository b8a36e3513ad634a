"""Incrementally update a completed migration from later dump files."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelwright.jobs.merges import get_upsert_rows
from reelwright.jobs.migration import migrate_database, normalized
from reelwright.jobs.reporting import get_report_warehouse
from reelwright.jobs.restore import QUARANTINE
from reelwright.operators.comparison import count_changes
from reelwright.operators.frames import create_summary_df
from reelwright.operators.normalize import get_null_placeholders, fill_null_placeholders
from reelwright.operators.updates import upsert
from reelwright.plans.views import VIEWS, all_views
from reelwright.runtime import (
    run_concurrently,
    scratch_scope,
    scratch_table,
    write_and_count,
)
from reelwright.schema import DUMP_LAYOUTS, PRIMARY_KEYS, TABLES
from reelwright.sources import dumps
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location, StoredTable, Warehouse

_DUMPED_TABLES = [name for name in DUMP_LAYOUTS if name in TABLES]


@scratch_scope()
def catch_up_migration(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Upsert the source's dump lines into the target's collections and refresh its views.

    The latest version of each row is kept and new ids are inserted in a single commit, so the
    target matches a full migration of the updated tables. The source only needs ``dump_lines``,
    unless the initial migration is incomplete, in which case that runs first. Malformed lines are
    written to the ``quarantine`` report. Returns change counts for each collection.
    """
    db, warehouse = open_job(spark, source, target)
    if not {*TABLES, *VIEWS} <= set(warehouse.current):
        migrate_database(spark, {name: db[name] for name in TABLES}, warehouse.root)
        warehouse = Warehouse(spark, warehouse.root)
    before = warehouse.current
    decoded_df = scratch_table(dumps.decode(db["dump_lines"]))
    change_counts = {}

    def upsert_table(name: str) -> StoredTable:
        incoming = normalized(
            {name: dumps.get_valid_rows(decoded_df, name)}, [name], fill_missing=False
        )
        incoming_df = fill_null_placeholders(
            incoming[name], get_null_placeholders(before[name].schema)
        )
        upserts_df = get_upsert_rows(before[name], incoming_df, *PRIMARY_KEYS[name])
        changes_df, change_counts[name] = write_and_count(
            scratch_table, upserts_df.drop("action")
        )
        if not change_counts[name]:
            return before.stored[name]
        return warehouse.write(
            name, upsert(before[name], changes_df, PRIMARY_KEYS[name])
        )

    written = run_concurrently(spark, upsert_table, _DUMPED_TABLES)
    merged = ChainMap(
        {name: before.read(table) for name, table in written.items()}, before
    )
    with all_views(spark, merged) as views:
        written |= run_concurrently(
            spark, lambda name: warehouse.write(name, views[name]), views
        )
    get_report_warehouse(warehouse).publish(
        {QUARANTINE: dumps.get_rejected_lines(decoded_df)}
    )
    after = warehouse.commit(written)

    def summarize_changes(name: str) -> tuple:
        rows_before = before.stored[name].rows
        rows_after = after.stored[name].rows
        removed = 0
        updated = change_counts.get(name, 0) - (rows_after - rows_before)
        if name in VIEWS:
            removed, updated = count_changes(
                before[name], after[name], VIEWS[name].key
            ).first()
        inserted = rows_after - rows_before + removed
        open_rentals = None
        if name == "rental":
            open_rentals = (
                after.as_tables()[name].filter(col("return_date").isNull()).count()
            )
        return name, rows_before, inserted, updated, removed, rows_after, open_rentals

    return create_summary_df(
        spark,
        run_concurrently(spark, summarize_changes, [*TABLES, *VIEWS]).values(),
        "collection string, rows_before bigint, rows_inserted bigint, rows_updated bigint,"
        " rows_removed bigint, rows_after bigint, open_rentals bigint",
    )
