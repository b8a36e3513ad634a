"""Streaming jobs that maintain collections and aggregates from the payment feed."""

import zlib
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from reelwright import defaults, files
from reelwright.functions.dates import cast_to_date
from reelwright.functions.money import sum_amounts, sum_totals
from reelwright.plans import trade
from reelwright.plans.billing import is_reward_eligible, monthly_payments
from reelwright.runtime import scratch_scope, scratch_table
from reelwright.schema import PAYMENT_DEDUP_KEY
from reelwright.sources.formats import JSON
from reelwright.sources.ranges import read_matching_ranges, write_range_partitioned
from reelwright.sources.tables import ParquetFolder, Tables, open_job
from reelwright.sources.warehouse import Location, Snapshot, Warehouse
from reelwright.streaming.feeds import process_available_batches, read_feed
from reelwright.streaming.live_tables import LiveTable

STAFF_REVENUE = LiveTable("staff_revenue", ("staff_id",))
DAILY_STORE_SALES = LiveTable("daily_store_sales", ("store_id", "day"), in_ranges=True)
MONTHLY_REWARDS = LiveTable("monthly_rewards", ("customer_id", "month_start"))

FOLDERS_BEFORE_COMPACTING = 20


def stream_migrate_payments(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Append each new payment to the payment collection exactly once and return the collection."""
    warehouse = Warehouse(spark, target)
    warehouse.declare("payment", ParquetFolder(spark, source)["payment"].schema, JSON)
    if (
        warehouse.current.stored["payment"].rows
        and "payment" not in warehouse.current.progress
    ):
        raise ValueError(
            "The target has payments that another job stored; they would be doubled"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not warehouse.current.has_reached("payment", batch_id):
            warehouse.publish(
                append={"payment": batch_df}, progress={"payment": batch_id}
            )
        if (
            len(warehouse.current.stored["payment"].folders)
            >= FOLDERS_BEFORE_COMPACTING
        ):
            warehouse.compact("payment")

    process_available_batches(
        read_feed(warehouse, source, "payment"), warehouse, "payment", process_batch
    )
    return warehouse.current["payment"]


def stream_revenue_per_staff(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Maintain deduplicated payment counts, revenue and last payment date per staff member."""
    db, warehouse = open_job(spark, source, target)
    staff_df = db["staff"].select("staff_id", "first_name", "last_name")
    totals_df = (
        read_feed(warehouse, source, "payment")
        .select(*PAYMENT_DEDUP_KEY)
        .dropDuplicates()
        .groupBy("staff_id")
        .agg(
            count("*").alias("bookings"),
            sum_amounts("amount").alias("total_revenue"),
            F.max("payment_date").alias("last_payment"),
        )
    )

    def add_staff_names(df: DataFrame) -> DataFrame:
        return df.join(staff_df, "staff_id", "left").select(
            *staff_df.columns, *totals_df.columns[1:]
        )

    return STAFF_REVENUE.follow(warehouse, totals_df, enrich=add_staff_names)


def stream_daily_store_sales(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Maintain payment counts and sales per store and day, including late-arriving payments.

    Each batch is pre-aggregated by rental and joined to only the matching ``rental_id`` range
    partitions of the store lookup; a stream-static join could do neither. The batch totals are
    then added to the stored daily totals.
    """
    db, warehouse = open_job(spark, source, target)
    lookups = _refresh_rental_store_lookup(
        Warehouse(spark, f"{warehouse.root}/_lookups"), db
    )
    schema_ddl = "store_id bigint, day date, payments bigint, total_sales decimal(18,2)"
    warehouse.declare(DAILY_STORE_SALES.base, StructType.fromDDL(schema_ddl))
    key_columns = list(DAILY_STORE_SALES.key)
    agg_exprs = F.sum("payments").alias("payments"), sum_totals("total_sales").alias(
        "total_sales"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = scratch_table(
            batch_df.groupBy("rental_id", cast_to_date("payment_date").alias("day"))
            .agg(
                count("*").alias("payments"), sum_amounts("amount").alias("total_sales")
            )
            .join(
                read_matching_ranges(lookups, "rental_stores", batch_df, "rental_id"),
                "rental_id",
            )
            .groupBy(key_columns)
            .agg(*agg_exprs)
        )
        existing_df = DAILY_STORE_SALES.read_keys(warehouse.current, batch_totals_df)
        updated_df = (
            batch_totals_df.unionByName(existing_df)
            .groupBy(key_columns)
            .agg(*agg_exprs)
        )
        DAILY_STORE_SALES.upsert(warehouse, updated_df, batch_id)

    payments_df = read_feed(warehouse, source, "payment").select(
        "rental_id", "amount", "payment_date"
    )
    process_available_batches(
        payments_df, warehouse, DAILY_STORE_SALES.name, process_batch
    )
    return DAILY_STORE_SALES.read(warehouse.current)


def stream_monthly_rewards(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    min_purchases: int = defaults.REWARD_MIN_PURCHASES,
    min_amount: Decimal = defaults.REWARD_MIN_AMOUNT,
) -> DataFrame:
    """Maintain each month's reward-eligible customers, removing any that a refund disqualifies."""
    is_eligible = is_reward_eligible(min_purchases, min_amount)
    db, warehouse = open_job(spark, source, target)
    monthly_df = monthly_payments(read_feed(warehouse, source, "payment"))
    # Purchase counts never decrease, so a month with too few purchases has no reward to retract.
    candidates_df = monthly_df.filter(col("purchases") > min_purchases)
    return MONTHLY_REWARDS.follow(
        warehouse,
        candidates_df,
        enrich=lambda df: df.join(db["renter"], "customer_id", "left_semi"),
        remove=~is_eligible,
    )


@scratch_scope()
def _refresh_rental_store_lookup(lookups: Warehouse, db: Tables) -> Snapshot:
    """Rebuild the ``rental_id`` to ``store_id`` lookup table if its source files have changed."""
    input_files = [sorted(db[name].inputFiles()) for name in ("rental", "inventory")]
    # A directory gains new files, but a single-file table is overwritten under the same name.
    mtimes = [
        files.get_modification_time(lookups.spark, paths[0])
        for paths in input_files
        if paths
    ]
    fingerprint = zlib.crc32(repr((input_files, mtimes)).encode())
    if lookups.current.progress.get("edition") != fingerprint:
        lookup_df = (
            db["rental"]
            .join(trade.copies(db), "inventory_id")
            .select("rental_id", "store_id")
        )
        table = write_range_partitioned(
            lookups, "rental_stores", scratch_table(lookup_df), "rental_id"
        )
        lookups.commit({"rental_stores": table}, {"edition": fingerprint})
    return lookups.current
