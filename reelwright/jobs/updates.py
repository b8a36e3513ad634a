"""The update stage: password rotation and a new store, published and verified together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from reelwright.jobs.credentials import compare_passwords, with_random_passwords
from reelwright.jobs.reporting import get_report_warehouse
from reelwright.jobs.stores import NEW_STORE, NewStore, check_transfer, publish_transfer
from reelwright.operators.frames import create_summary_df
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location


def run_updates(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    store: NewStore = NEW_STORE,
) -> DataFrame:
    """Rotate all passwords, open a store and transfer all inventory to it in a single commit.

    Both changes are then verified against the published snapshot. The old and new hashes are
    written to the ``password_changes`` report, and a single summary row is returned.
    """
    db, warehouse = open_job(spark, source, target)
    snapshot = publish_transfer(
        warehouse, db, store, staff=with_random_passwords(db["staff"])
    )

    reports = {"password_changes": compare_passwords(db["staff"], snapshot["staff"])}
    password_changes = get_report_warehouse(warehouse).publish(reports)[
        "password_changes"
    ]
    password_totals = password_changes.agg(
        count("*"), count_if(col("old_password").isNull()), count_if("changed")
    ).first()
    transfer = check_transfer(snapshot, store.address)
    stores_after = snapshot.stored["store"].rows
    return create_summary_df(
        spark,
        [
            (
                *password_totals,
                transfer.store_id,
                stores_after,
                transfer.copies,
                transfer.status,
            )
        ],
        "staff_rows bigint, passwords_missing_before bigint, passwords_changed bigint, "
        "new_store_id bigint, stores_after bigint, copies_transferred bigint, status string",
    )
