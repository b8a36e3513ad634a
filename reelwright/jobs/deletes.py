"""Bulk deletes across multiple tables with ON DELETE RESTRICT semantics."""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    zeroifnull,
)

from reelwright.jobs.reporting import get_report_warehouse
from reelwright.operators.frames import union_all
from reelwright.operators.joins import anti_join
from reelwright.runtime import run_concurrently, scratch_scope, scratch_table
from reelwright.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, ForeignKey
from reelwright.sources.tables import Source, Tables, open_job
from reelwright.sources.warehouse import Location

_DELETE_REQUEST_KEY = ("row_id", "second_id")


@scratch_scope()
def restricted_bulk_delete(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    request: DataFrame,
) -> DataFrame:
    """Delete the rows listed in ``request`` (``table_name, row_id``) unless they are referenced.

    ``film_actor`` and ``film_category`` have composite keys and also need ``second_id``. The
    request is deduplicated and unknown keys are ignored. Child tables are evaluated before their
    parents, so a row deleted by the same request does not block its parent. All deletions are
    published atomically. Returns the ``deletions`` report: each requested row, whether it was
    ``deleted``, and the count and tables of the rows that block it.
    """
    db, warehouse = open_job(spark, source, target)
    id_cols = [
        col(column).cast("long")
        for column in _DELETE_REQUEST_KEY
        if column in request.columns
    ]
    request = scratch_table(request.select("table_name", *id_cols).distinct())
    names = [
        name
        for (name,) in request.select("table_name").distinct().take(len(TABLES) + 1)
    ]
    if invalid_tables := [
        n for n in names if n not in TABLES or len(PRIMARY_KEYS[n]) > len(id_cols)
    ]:
        raise ValueError(
            f"The request does not give whole keys of known tables for {invalid_tables}"
        )

    remaining = {name: db[name] for name in TABLES if name in db}
    reports = [_evaluate_delete_requests(request.limit(0), [], remaining)]

    def evaluate_table(name: str) -> DataFrame:
        key = PRIMARY_KEYS[name]
        requested = request.filter(col("table_name") == name).select(
            *_DELETE_REQUEST_KEY[: len(key)]
        )
        matched = (
            db[name]
            .select(*key)
            .toDF(*requested.columns)
            .join(requested, requested.columns, "left_semi")
        )
        return scratch_table(
            _evaluate_delete_requests(
                matched, _get_referencing_foreign_keys(name), remaining
            )
        )

    sorter = TopologicalSorter(
        {
            name: [fk.child for fk in _get_referencing_foreign_keys(name)]
            for name in names
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        for name, results in run_concurrently(
            spark, evaluate_table, set(ready) & set(names)
        ).items():
            key = PRIMARY_KEYS[name]
            deleted = results.filter("deleted").withColumnsRenamed(
                dict(zip(_DELETE_REQUEST_KEY, key))
            )
            remaining[name] = anti_join(db[name], deleted, *key)
            reports.append(results.withColumn("table_name", lit(name)))
        sorter.done(*ready)

    report_warehouse = get_report_warehouse(warehouse)
    report = report_warehouse.write("deletions", union_all(reports))
    warehouse.publish({name: remaining[name] for name in names})
    return report_warehouse.commit({"deletions": report})["deletions"]


def _get_referencing_foreign_keys(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == table and fk.enforced]


def _evaluate_delete_requests(
    requested: DataFrame, foreign_keys: list[ForeignKey], remaining: Tables
) -> DataFrame:
    """Flag each requested row as deleted or blocked by referencing rows.

    Child rows are aggregated per parent before the join, so a hot key still joins to one row.
    """
    with_blockers = requested.withColumns({"rows": lit(None), "tables": lit(None)})
    if foreign_keys:
        child_counts = union_all(
            remaining[fk.child]
            .groupBy(col(fk.column).alias("row_id"))
            .agg(count("*").alias("rows"), lit(fk.child).alias("child"))
            for fk in foreign_keys
        )
        blockers = child_counts.groupBy("row_id").agg(
            F.sum("rows").alias("rows"),
            sort_array(collect_set("child")).alias("tables"),
        )
        with_blockers = requested.join(blockers, "row_id", "left")
    return with_blockers.select(
        *requested.columns,
        col("rows").isNull().alias("deleted"),
        zeroifnull("rows").cast("long").alias("blocking_rows"),
        coalesce("tables", array().cast("array<string>")).alias("blocked_by"),
    )
