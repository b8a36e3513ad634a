"""Materialized views, stored as collections that reflect base table changes only on refresh."""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwright.defaults import SHORT_FILM_MINUTES
from reelwright.jobs.purges import purge_short_films
from reelwright.operators.comparison import count_changes
from reelwright.operators.frames import union_all
from reelwright.plans.views import VIEWS, all_views
from reelwright.sources.formats import JSON
from reelwright.sources.tables import Source, Tables, open_job, count_table_rows
from reelwright.sources.warehouse import Location, Snapshot, Warehouse


def materialize_views(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Materialize all views from the source in a single commit and return their document counts."""
    db, warehouse = open_job(spark, source, target)
    snapshot = _publish_views(warehouse, db)
    return count_table_rows(snapshot, [name for name in VIEWS if name in snapshot])


def refresh_stale_views(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    minutes: int = SHORT_FILM_MINUTES,
) -> DataFrame:
    """Purge short films, refresh the views and report the removed and changed rows per view.

    The baseline is the views in the target; if any are missing, all are materialized first.
    """
    db, warehouse = open_job(spark, source, target)
    if not all(name in warehouse.current for name in VIEWS):
        _publish_views(warehouse, db)
    baseline = warehouse.current

    purge_short_films(spark, db, warehouse.root, minutes=minutes)
    warehouse = Warehouse(spark, warehouse.root)
    purged_tables = {name: warehouse.current[name] for name in ("film", "rental")}
    refreshed = _publish_views(warehouse, ChainMap(purged_tables, db))

    return union_all(
        count_changes(baseline[name], refreshed[name], view.key).select(
            lit(name).alias("view_name"),
            lit(baseline.stored[name].rows).cast("long").alias("rows_frozen"),
            lit(refreshed.stored[name].rows).cast("long").alias("rows_refreshed"),
            "rows_removed",
            "rows_changed",
        )
        for name, view in VIEWS.items()
    )


def _publish_views(warehouse: Warehouse, db: Tables) -> Snapshot:
    with all_views(warehouse.spark, db) as views:
        return warehouse.publish(views, file_format=JSON)
