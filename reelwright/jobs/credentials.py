"""Update staff passwords. Only hashes are ever shuffled, stored or returned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reelwright.functions.passwords import hash_password, random_password_hash
from reelwright.operators.joins import flag_matches
from reelwright.operators.updates import update_by_key, update_rows
from reelwright.runtime import scratch_table
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location


def rotate_credentials(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Reset every staff password to a random secret and return the old and new hashes.

    The plaintext is discarded, so this locks every account until ``set_supplied_passwords`` runs.
    """
    db, warehouse = open_job(spark, source, target)
    snapshot = warehouse.publish({"staff": with_random_passwords(db["staff"])})
    return compare_passwords(db["staff"], snapshot["staff"])


def set_supplied_passwords(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    secrets: DataFrame
) -> DataFrame:
    """Set staff passwords from ``secrets``, a DataFrame of ``staff_id, secret``.

    Raises ``ValueError`` before writing to the target if a secret is null or a staff member has
    conflicting secrets. Returns all staff, with ``matched`` set for those found in ``secrets``.
    """
    hashes_df = scratch_table(
        secrets.select("staff_id", hash_password("secret").alias("password")).distinct()
    )
    is_invalid = (count("*") > 1) | (count("password") == 0)
    if (
        not hashes_df.groupBy("staff_id")
        .agg(is_invalid.alias("unclear"))
        .filter("unclear")
        .isEmpty()
    ):
        raise ValueError(
            "Each staff member in the table of secrets needs exactly one secret"
        )

    db, warehouse = open_job(spark, source, target)
    snapshot = warehouse.publish(
        {"staff": update_by_key(db["staff"], hashes_df, "staff_id")}
    )
    return flag_matches(snapshot["staff"], hashes_df, "staff_id", "matched").select(
        "staff_id", "username", "password", "matched", "last_update"
    )


def with_random_passwords(staff_df: DataFrame) -> DataFrame:
    return update_rows(staff_df, {"password": random_password_hash()})


def compare_passwords(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each staff member in ``after_df`` with their previous hash and a ``changed`` flag."""
    old_passwords_df = before_df.select(
        "staff_id", col("password").alias("old_password")
    )
    is_changed = ~col("password").eqNullSafe(col("old_password"))
    return after_df.join(old_passwords_df, "staff_id", "left").select(
        "staff_id",
        "first_name",
        "last_name",
        "old_password",
        "password",
        is_changed.alias("changed"),
        "last_update",
    )
