"""Atomically append rows to tables with surrogate keys, preserving referential integrity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from reelwright.defaults import RUN_TIME
from reelwright.jobs.merges import get_column_defaults
from reelwright.jobs.renumbering import remap_ids
from reelwright.operators.comparison import compute_fingerprint
from reelwright.operators.frames import create_summary_df, union_all
from reelwright.operators.joins import filter_by_key_range
from reelwright.operators.running import number_rows
from reelwright.operators.updates import apply_schema_defaults
from reelwright.runtime import run_concurrently, scratch_scope, scratch_table
from reelwright.schema import FOREIGN_KEYS, SURROGATE_KEYS, TABLES
from reelwright.sources.tables import Source, Tables, open_job, open_tables
from reelwright.sources.warehouse import Location

# Table that maps each incoming id in the latest batch to its assigned surrogate key.
APPENDED_ROWS = "appended_rows"

_APPENDED_ROWS_SCHEMA = (
    "table_name string, row_id bigint, delivered_id bigint, customer_id bigint, rental_id bigint,"
    " activebool boolean, create_date date, last_update timestamp_ntz"
)


@scratch_scope()
def append_related_rows(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    deliveries: Source,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Atomically append each table in ``deliveries`` to the table of the same name.

    Rows are assigned their table's next surrogate keys in order of incoming id, and foreign keys
    within the batch are remapped to match. Missing columns are filled with their defaults; a
    missing required column with no default is an error. The target records a fingerprint of each
    batch, so reruns are idempotent. Returns the appended rows as stored, with both their incoming
    and assigned ids.
    """
    db, warehouse = open_job(spark, source, target)
    deliveries = open_tables(spark, deliveries, schemas={})
    if not deliveries or not set(deliveries) <= set(SURROGATE_KEYS):
        raise ValueError(f"Deliveries must be for some of {', '.join(SURROGATE_KEYS)}")

    def stage_table(name: str) -> tuple[DataFrame, tuple]:
        df = apply_schema_defaults(
            deliveries[name], TABLES[name], get_column_defaults(name, run_time)
        )
        df, key = scratch_table(df), SURROGATE_KEYS[name]
        if df.agg(count_distinct(key) < count("*")).first()[0]:
            raise ValueError(f"A delivered {key} is null or not unique")
        return df.withColumnRenamed(key, "delivered_id"), compute_fingerprint(df)

    def assign_surrogate_keys(name: str) -> DataFrame:
        max_id = db[name].agg(zeroifnull(F.max(SURROGATE_KEYS[name]))).first()[0]
        return number_rows(
            staged[name][0], ["delivered_id"], "row_id", start=max_id + 1
        )

    staged = run_concurrently(spark, stage_table, sorted(deliveries))
    idempotency_key = f"append {sum(checksum for _, (_, checksum) in staged.values())}"
    if idempotency_key not in warehouse.current.progress:
        new_rows = run_concurrently(spark, assign_surrogate_keys, staged)
        remapped = run_concurrently(
            spark, lambda name: _remap_foreign_keys(db, name, new_rows), new_rows
        )
        id_mapping_df = union_all(
            df.select(lit(name).alias("table_name"), "row_id", "delivered_id")
            for name, df in new_rows.items()
        )
        warehouse.publish(
            {**{name: db[name] for name in remapped}, APPENDED_ROWS: id_mapping_df},
            append=remapped,
            progress={idempotency_key: warehouse.current.version + 1},
        )

    snapshot = warehouse.snapshot(warehouse.current.progress[idempotency_key])
    empty_df = create_summary_df(spark, [], _APPENDED_ROWS_SCHEMA)
    appended_df = union_all(
        [
            empty_df,
            *(
                _select_appended_rows(snapshot, name, empty_df.columns)
                for name in staged
            ),
        ]
    )
    return appended_df.withColumn("create_date", col("create_date").cast("date"))


def _remap_foreign_keys(db: Tables, name: str, new_rows: Tables) -> DataFrame:
    """Remap foreign keys to parents in the same batch and align the rows to the table's schema."""
    id_mappings = {
        fk.column: new_rows[fk.parent].selectExpr(
            "delivered_id AS old_id", "row_id AS new_id"
        )
        for fk in FOREIGN_KEYS
        if fk.child == name and fk.parent in new_rows
    }
    remapped_df = remap_ids(new_rows[name], id_mappings).drop(
        "_before", "_changed", "delivered_id"
    )
    return union_all(
        [
            db[name].limit(0),
            remapped_df.withColumnRenamed("row_id", SURROGATE_KEYS[name]),
        ]
    )


def _select_appended_rows(snapshot: Tables, name: str, columns: list[str]) -> DataFrame:
    id_mapping_df = snapshot[APPENDED_ROWS].filter(col("table_name") == name)
    df = snapshot[name].withColumn("row_id", col(SURROGATE_KEYS[name]))
    appended_df = filter_by_key_range(df, id_mapping_df, "row_id").join(
        id_mapping_df, "row_id"
    )
    return appended_df.select(
        [column for column in columns if column in appended_df.columns]
    )
