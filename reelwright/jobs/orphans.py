"""Restore referential integrity in a partially loaded database by recursively removing orphans.

Removal proceeds in rounds, recorded in the ``wave`` column. Wave 1 removes rows whose parent is
missing, and each later wave removes rows whose parent was removed in the previous one. A row's
wave is therefore the minimum wave of its parents plus one, so each large table can be searched
once instead of once per wave. Only ``store`` and ``staff``, which have circular foreign keys,
require iteration.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, least, lit, zeroifnull

from reelwright.operators.frames import union_all
from reelwright.operators.joins import anti_join
from reelwright.plans.audits import audit_foreign_keys
from reelwright.runtime import Scratch, run_concurrently, scratch_table, write_and_count
from reelwright.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, ForeignKey
from reelwright.sources.tables import Source, Tables, union_with_existing, open_job
from reelwright.sources.warehouse import Location

# Tables processed after `store`, in topological order (parents before children).
_TABLES_BY_DEPENDENCY_LEVEL = (
    ("film_actor", "film_category", "inventory", "renter", "staff"),
    ("rental",),
    ("payment",),
)


def remove_orphans_until_valid(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Publish the tables without orphans and append the removed rows to ``<table>_orphans``.

    Nothing is published unless the written tables pass a foreign key audit. Returns each table's
    row count before and after, its direct orphan count, and its last removal wave.
    """
    db, warehouse = open_job(spark, source, target)
    orphans = find_orphans(spark, db)
    outputs = {name: db[name] for name in TABLES}
    for name, orphan_df in orphans.items():
        outputs[name] = anti_join(db[name], orphan_df, *PRIMARY_KEYS[name])
        outputs[f"{name}_orphans"] = union_with_existing(
            db, f"{name}_orphans", orphan_df
        )

    written = run_concurrently(
        spark, lambda name: warehouse.write(name, outputs[name]), outputs
    )
    _validate_no_orphans(
        spark, {name: warehouse.current.read(written[name]) for name in TABLES}
    )
    warehouse.commit(written)

    empty_df = orphans["store"].limit(0)
    return union_all(
        orphans.get(name, empty_df).agg(
            lit(name).alias("table_name"),
            (count("*") + written[name].rows).alias("rows_before"),
            count_if(col("wave") == 1).alias("direct_orphans"),
            lit(written[name].rows).cast("long").alias("rows_after"),
            zeroifnull(F.max("wave")).alias("last_round"),
        )
        for name in TABLES
    )


def find_orphans(spark: SparkSession, db: Tables) -> dict[str, DataFrame]:
    """Return the rows to remove from each table with a foreign key, with their 1-based ``wave``."""
    orphans = {
        "store": db["store"].join(_compute_store_removal_waves(db).dropna(), "store_id")
    }

    def find_table_orphans(table: str) -> DataFrame:
        # Materialize the keys so Spark has size statistics and can broadcast them if small.
        orphan_keys = run_concurrently(
            spark,
            lambda fk: scratch_table(_find_orphan_key_values(db, fk, orphans)),
            _get_foreign_keys(table),
        )
        return scratch_table(_find_orphan_rows(db[table], orphan_keys))

    for level in _TABLES_BY_DEPENDENCY_LEVEL:
        orphans.update(run_concurrently(spark, find_table_orphans, level))
    return orphans


def _get_foreign_keys(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == table]


def _find_orphan_key_values(db: Tables, fk: ForeignKey, orphans: Tables) -> DataFrame:
    """Return foreign key values whose parent is missing or removed.

    ``doomed_in`` holds the wave in which rows with that value are removed.
    """
    parent_id = col(fk.parent_key).alias(fk.column)
    fk_values = db[fk.child].select(fk.column).distinct()
    missing = anti_join(fk_values, db[fk.parent].select(parent_id), fk.column)
    orphan_keys = missing.withColumn("doomed_in", lit(1))
    if fk.parent in orphans:
        orphan_keys = orphan_keys.union(
            orphans[fk.parent].select(parent_id, col("wave") + 1)
        )
    return orphan_keys


def _find_orphan_rows(
    df: DataFrame, orphan_keys: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    with_wave = df.withColumn("wave", lit(None).cast("int"))
    for fk, fk_values in orphan_keys.items():
        min_wave = least("wave", "doomed_in").alias("wave")
        with_wave = with_wave.join(fk_values, fk.column, "left").select(
            *df.columns, min_wave
        )
    return with_wave.filter(col("wave").isNotNull())


def _compute_store_removal_waves(db: Tables) -> DataFrame:
    """Return ``store_id, wave``, with a null wave for stores that are kept.

    A store is removed two waves after the store that employs its manager. Pointer jumping doubles
    the distance covered along that chain on each iteration, so long chains converge quickly.
    """
    scratch = Scratch()
    chain = scratch.table(_init_store_removal_waves(db))
    wave_offset, new_orphan_count = 2, True
    while new_orphan_count:
        ancestors = chain.select(
            col("store_id").alias("depends_on"),
            col("depends_on").alias("further_on"),
            (col("wave") + wave_offset).alias("inherited"),
        )
        next_chain = chain.join(ancestors, "depends_on", "left").select(
            "store_id",
            col("further_on").alias("depends_on"),
            coalesce("wave", "inherited").alias("wave"),
            (col("wave").isNull() & col("inherited").isNotNull()).alias("is_new"),
        )
        previous_chain = chain
        chain, new_orphan_count = write_and_count(
            scratch.table, next_chain, where=col("is_new")
        )
        scratch.release(previous_chain)
        wave_offset *= 2
    return scratch.keep(chain).select("store_id", "wave")


def _init_store_removal_waves(db: Tables) -> DataFrame:
    """Return each store with its manager's store (``depends_on``) and its initial ``wave``.

    The wave is set only if the store or its manager is a direct orphan.
    """
    orphans = {}
    for table in ("staff", "store"):
        orphan_keys = {
            fk: _find_orphan_key_values(db, fk, orphans)
            for fk in _get_foreign_keys(table)
        }
        orphans[table] = _find_orphan_rows(db[table], orphan_keys)
    manager_stores = db["staff"].selectExpr(
        "staff_id AS manager_staff_id", "store_id AS depends_on"
    )
    return (
        db["store"]
        .join(manager_stores, "manager_staff_id", "left")
        .join(orphans["store"], "store_id", "left")
        .select("store_id", "depends_on", "wave")
    )


def _validate_no_orphans(spark: SparkSession, db: Tables) -> None:
    if violations := [
        row for row in audit_foreign_keys(spark, db).collect() if row["orphan_rows"]
    ]:
        raise RuntimeError(
            f"Orphans remain, so the source must have changed meanwhile: {violations}"
        )
