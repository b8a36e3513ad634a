"""Remap surrogate keys across multiple tables with ON UPDATE CASCADE semantics."""

from collections import ChainMap
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, greatest, lit

from reelwright.defaults import RUN_TIME
from reelwright.functions.dates import timestamp_ntz_literal
from reelwright.operators.comparison import compute_fingerprint
from reelwright.operators.frames import union_all
from reelwright.operators.joins import anti_join
from reelwright.operators.skew import find_hot_keys, salted_join
from reelwright.operators.updates import update_rows
from reelwright.runtime import run_concurrently, scratch_scope, scratch_table
from reelwright.schema import FOREIGN_KEYS, SURROGATE_KEYS, TABLES
from reelwright.sources.tables import Source, Tables, open_job
from reelwright.sources.warehouse import Location

# Table that records the key changes applied by the latest renumbering.
KEY_CHANGES = "key_changes"


class KeyConflictError(ValueError):
    """Raised when key changes are not one-to-one or would leave a dangling reference."""


@scratch_scope()
def renumber_database(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    changes: DataFrame,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply all ``changes`` (``table_name, old_id, new_id``) simultaneously in one atomic commit.

    Ids may be swapped or shifted. An ``old_id`` that matches no row is ignored, so existing orphans
    remain orphans. Changed rows have ``last_update`` set to ``run_time``. The target checkpoints
    each set of changes with its run time, so restarts are idempotent. Returns every row's old and
    new ids.
    """
    db, warehouse = open_job(spark, source, target)
    changes = scratch_table(changes.select("table_name", "old_id", "new_id").distinct())
    step = f"renumber {run_time} {compute_fingerprint(changes)[1]}"
    if step not in warehouse.current.progress:
        table_names = [
            name
            for (name,) in changes.select("table_name").distinct().take(len(TABLES))
        ]
        valid_changes = run_concurrently(
            spark, lambda name: _validate_key_changes(db, name, changes), table_names
        )

        def remap_table(table: str) -> DataFrame:
            changes_by_column = _get_changes_by_column(table, valid_changes)
            df = remap_ids(db[table], changes_by_column, SURROGATE_KEYS.get(table))
            assignments = (
                {"last_update": timestamp_ntz_literal(run_time)}
                if "last_update" in df.columns
                else {}
            )
            return update_rows(df, assignments, col("_changed")).drop(
                "_before", "_changed"
            )

        affected_tables = [
            table for table in TABLES if _get_changes_by_column(table, valid_changes)
        ]
        tables = run_concurrently(spark, remap_table, affected_tables)
        tables[KEY_CHANGES] = union_all([changes.limit(0), *valid_changes.values()])
        warehouse.publish(tables, progress={step: warehouse.current.version + 1})
    return _compare_old_and_new_ids(
        ChainMap(warehouse.snapshot(warehouse.current.progress[step]), db)
    )


def remap_ids(
    df: DataFrame, changes: Mapping[str, DataFrame], primary_key: str | None = None
) -> DataFrame:
    """Remap each column named in ``changes`` using its ``old_id, new_id`` mapping.

    Adds ``_before``, which lists the old ids, and ``_changed``, which flags rows where any id
    changed. Old ids are shuffled only if ``_before`` is read. Joins on columns other than
    ``primary_key`` are salted because foreign keys can be skewed, e.g. by the walk-in account.
    """
    fk_columns = [column for column in changes if column != primary_key]
    hot_keys = run_concurrently(
        df.sparkSession, lambda column: find_hot_keys(df, column), fk_columns
    )
    remapped = df.withColumn("_changed", lit(False))
    for column, mapping in changes.items():
        new_ids = mapping.select(col("old_id").alias(column), "new_id")
        joined = salted_join(
            remapped, new_ids, column, "left", hot_keys.get(column, {})
        )
        new_id = coalesce("new_id", column)
        is_changed = col("_changed") | ~new_id.eqNullSafe(col(column))
        remapped = joined.withColumns(
            {f"_new_{column}": new_id, "_changed": is_changed}
        ).drop("new_id")
    return remapped.select(
        *(
            col(f"_new_{name}").alias(name) if name in changes else name
            for name in df.columns
        ),
        _concat_ids(df).alias("_before"),
        "_changed",
    )


@scratch_scope()
def refuse_clashes(db: Tables, table: str, changes: DataFrame) -> None:
    """Raise ``KeyConflictError`` unless old and new ids are non-null and map one-to-one.

    Unchanged ids are treated as mapping to themselves. Ids referenced only by orphans count as in
    use; otherwise a renumbered row would become their parent. New ids that also appear as old ids
    are freed by ``changes``, so only the rest need to be looked up in the tables.
    """
    unpivoted = changes.select("old_id", "new_id").unpivot([], None, "side", "id")
    id_counts = unpivoted.groupBy("id").agg(
        *(count_if(col("side") == f"{side}_id").alias(side) for side in ("old", "new"))
    )
    is_invalid = (greatest("old", "new") > 1) | col("id").isNull()
    candidates = scratch_table(id_counts.filter(is_invalid | (col("old") == 0)))
    if candidates.isEmpty():
        return
    referenced_ids = [
        db[fk.child].select(fk.column) for fk in FOREIGN_KEYS if fk.parent == table
    ]
    used_ids = union_all(
        df.toDF("id")
        for df in [db[table].select(SURROGATE_KEYS[table]), *referenced_ids]
    )
    if (
        conflict := candidates.filter(is_invalid).first()
        or candidates.join(used_ids.distinct(), "id").first()
    ):
        side = "old_id" if conflict["old"] > conflict["new"] else "new_id"
        raise KeyConflictError(
            f"{table}: {side} {conflict['id']} is null or not unique"
        )


def _validate_key_changes(db: Tables, table: str, changes: DataFrame) -> DataFrame:
    """Return the changes that match a row of ``table``, raising if they violate a constraint."""
    if table not in SURROGATE_KEYS:
        raise ValueError(f"{table} is not a table with ids of its own")
    existing_ids = db[table].select(col(SURROGATE_KEYS[table]).alias("old_id"))
    table_changes = scratch_table(
        changes.filter(col("table_name") == table).join(
            existing_ids, "old_id", "left_semi"
        )
    )
    refuse_clashes(db, table, table_changes)
    changed_ids = table_changes.filter(col("old_id") != col("new_id"))
    for fk in FOREIGN_KEYS:
        if fk.parent == table and fk.enforced and not fk.cascades:
            referenced_ids = (
                db[fk.child].select(col(fk.column).alias("old_id")).distinct()
            )
            if violation := changed_ids.join(referenced_ids, "old_id").first():
                raise KeyConflictError(
                    f"{fk.child} names {table} {violation['old_id']}, which must stay"
                )
    return table_changes


def _get_changes_by_column(table: str, changes: Tables) -> dict[str, DataFrame]:
    """Map each affected surrogate or cascading foreign key column of ``table`` to its changes."""
    parents = {
        fk.column: fk.parent for fk in FOREIGN_KEYS if fk.child == table and fk.cascades
    }
    if table in SURROGATE_KEYS:
        parents[SURROGATE_KEYS[table]] = table
    return {
        column: changes[parent]
        for column, parent in parents.items()
        if parent in changes
    }


def _get_id_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column.endswith("_id")]


def _concat_ids(df: DataFrame) -> Column:
    return concat_ws(",", *_get_id_columns(df))


def _compare_old_and_new_ids(db: Tables) -> DataFrame:
    """Return each row's old and new ids, deriving the old ids by inverting the recorded changes."""
    inverse = db[KEY_CHANGES].selectExpr(
        "table_name", "new_id AS old_id", "old_id AS new_id"
    )
    changed_tables = inverse.select("table_name").distinct().collect()
    inverse_by_table = {
        name: inverse.filter(col("table_name") == name) for (name,) in changed_tables
    }

    def compare_table_ids(table: str) -> DataFrame:
        df = db[table]
        last_update = col("last_update") if "last_update" in df.columns else lit(None)
        ids = df.select(
            *_get_id_columns(df), last_update.cast("timestamp_ntz").alias("stamp")
        )
        changes_by_column = _get_changes_by_column(table, inverse_by_table)
        return remap_ids(ids, changes_by_column, SURROGATE_KEYS.get(table)).select(
            lit(table).alias("table_name"),
            _concat_ids(df).alias("old_ids"),
            col("_before").alias("new_ids"),
            col("stamp").alias("last_update"),
        )

    return union_all(
        run_concurrently(inverse.sparkSession, compare_table_ids, TABLES).values()
    )
