"""The end-to-end pipeline: migrate, report, update and purge."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs.migration import migrate_database
from reelwright.jobs.purges import purge_short_films
from reelwright.jobs.reporting import get_report_warehouse, run_reports
from reelwright.jobs.updates import run_updates
from reelwright.operators.comparison import count_changes
from reelwright.operators.frames import create_summary_df
from reelwright.runtime import run_concurrently, scratch_scope
from reelwright.schema import PRIMARY_KEYS
from reelwright.sources.tables import Source
from reelwright.sources.warehouse import Location, Warehouse

_logger = logging.getLogger(__name__)

STAGES = {
    "migrate": migrate_database,
    "report": run_reports,
    "update": run_updates,
    "purge": purge_short_films,
}


@scratch_scope()
def run_all_stages(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Run the migrate, report, update and purge stages, each on the previous stage's output.

    A failure stops the run. Completed stages are checkpointed in the target, so a restart resumes
    from the failed stage. Each stage's result is saved as the ``<stage>_summary`` report. Returns
    each collection's post-migration, final and modified document counts.
    """
    root = Warehouse(spark, target).root
    for stage, job in STAGES.items():
        if stage in Warehouse(spark, root).current.progress:
            _logger.info("Skipping the finished stage %s", stage)
            continue
        summary = job(spark, source if stage == "migrate" else root, root)
        warehouse = Warehouse(spark, root)
        get_report_warehouse(warehouse).publish({f"{stage}_summary": summary})
        warehouse.publish(progress={stage: warehouse.current.version})
        _logger.info("Finished stage %s", stage)
    return _summarize_stage_results(Warehouse(spark, root))


def _summarize_stage_results(warehouse: Warehouse) -> DataFrame:
    """Return migrated, final and modified row counts per collection.

    Only the update stage changes values, so only the collections it rewrote are compared.
    """
    final = warehouse.current
    migrated = warehouse.snapshot(final.progress["migrate"])
    updated = warehouse.snapshot(final.progress["update"])

    def summarize_collection(name: str) -> tuple:
        rows_modified = 0
        if updated.stored[name] != migrated.stored[name]:
            changes = count_changes(migrated[name], final[name], PRIMARY_KEYS[name])
            rows_modified = changes.first()["rows_changed"]
        return name, migrated.stored[name].rows, final.stored[name].rows, rows_modified

    return create_summary_df(
        warehouse.spark,
        run_concurrently(
            warehouse.spark, summarize_collection, sorted(migrated)
        ).values(),
        "collection string, rows_migrated bigint, rows_final bigint, rows_modified bigint",
    )
