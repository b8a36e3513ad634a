"""Update customer ids and cascade the changes to rentals and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from reelwright.jobs.renumbering import refuse_clashes, remap_ids
from reelwright.operators.frames import union_all
from reelwright.operators.joins import anti_join
from reelwright.operators.skew import salted_join
from reelwright.plans.people import find_duplicate_accounts
from reelwright.runtime import run_concurrently, scratch_scope, scratch_table
from reelwright.schema import FOREIGN_KEYS, PRIMARY_KEYS
from reelwright.sources.tables import Source, Tables, union_with_existing, open_job
from reelwright.sources.warehouse import Location

_CHILD_TABLES = tuple(fk.child for fk in FOREIGN_KEYS if fk.parent == "renter")
_CUSTOMER_TABLES = ("renter", *_CHILD_TABLES)


def propagate_key_changes(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    changes: DataFrame
) -> DataFrame:
    """Atomically apply ``changes`` (``old_id, new_id``) to customers, rentals and payments.

    Ids may be swapped or shifted, but such a mapping is not idempotent and must not be reapplied
    to its own output. Returns every stored account, rental and payment with its old and new
    customer id.
    """
    db, warehouse = open_job(spark, source, target)
    changes = scratch_table(changes.select("old_id", "new_id").distinct())
    refuse_clashes(db, "renter", changes)
    published = warehouse.publish(_remap_customer_ids(db, _CUSTOMER_TABLES, changes))

    reverse_mapping = changes.withColumnRenamed("new_id", "customer_id")
    old_id = coalesce("old_id", "customer_id")
    row_id = when(col("table_name") == "renter", old_id).otherwise(col("row_id"))
    return salted_join(
        _select_customer_ids(published), reverse_mapping, "customer_id", "left"
    ).select(
        "table_name",
        row_id.alias("row_id"),
        old_id.alias("old_customer_id"),
        "customer_id",
    )


@scratch_scope()
def merge_duplicate_customers(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Deduplicate customer accounts and reassign the duplicates' rentals and payments.

    Each person keeps the account with the lowest id; the rest move to ``closed_accounts``. Returns
    the row count and distinct customer count for each of the three updated tables.
    """
    db, warehouse = open_job(spark, source, target)
    duplicates = find_duplicate_accounts(db["renter"])
    merged = _remap_customer_ids(db, _CHILD_TABLES, duplicates.toDF("old_id", "new_id"))
    merged["renter"] = anti_join(db["renter"], duplicates, "customer_id")
    closed = union_with_existing(
        db, "closed_accounts", db["renter"].join(duplicates, "customer_id")
    )
    published = warehouse.publish({**merged, "closed_accounts": closed})
    return union_all(
        published[table].agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
        )
        for table in _CUSTOMER_TABLES
    )


def _remap_customer_ids(
    db: Tables, tables: tuple[str, ...], changes: DataFrame
) -> dict[str, DataFrame]:
    def remap_table(table: str) -> DataFrame:
        return remap_ids(db[table], {"customer_id": changes}).drop(
            "_before", "_changed"
        )

    return run_concurrently(changes.sparkSession, remap_table, tables)


def _select_customer_ids(db: Tables) -> DataFrame:
    return union_all(
        db[table].select(
            lit(table).alias("table_name"),
            col(PRIMARY_KEYS[table][0]).alias("row_id"),
            "customer_id",
        )
        for table in _CUSTOMER_TABLES
    )
