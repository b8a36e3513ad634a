"""Streaming jobs that maintain tables from the rental and rental dump line feeds."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    make_dt_interval,
    min_by,
    stack,
    struct,
    unix_date,
    when,
)

from reelwright.functions.dates import cast_to_date, timestamp_ntz_literal
from reelwright.jobs.merges import RENTAL_VERSION_COLUMNS
from reelwright.operators.frames import union_all
from reelwright.operators.updates import latest_per_key
from reelwright.runtime import scratch_table
from reelwright.sources import dumps
from reelwright.sources.tables import open_tables
from reelwright.sources.warehouse import Location, Warehouse
from reelwright.streaming.feeds import process_available_batches, read_feed
from reelwright.streaming.live_tables import LiveTable

STOCK_STATUS = LiveTable("stock_status", ("inventory_id",))
UNPAID_RENTALS = LiveTable("unpaid_rentals", ("rental_id",))
LIVE_RENTAL = LiveTable("rental", ("rental_id",), in_ranges=True)
LIVE_RENTAL_QUARANTINE = LiveTable("rental_quarantine", dumps.LINE_KEY)

PAYMENT_WINDOW_DAYS = 7


def stream_stock_status(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Maintain the stock status, current holder and last renter of each rented inventory item."""
    warehouse = Warehouse(spark, target)
    is_open = col("return_date").isNull()
    last_rental = F.max(struct("rental_date", "rental_id", "customer_id"))
    status_df = (
        read_feed(warehouse, source, "rental")
        .groupBy("inventory_id")
        .agg(
            count("*").alias("rentals"),
            count_if(is_open).alias("open_rentals"),
            (count_if(is_open) == 0).alias("in_stock"),
            min_by("customer_id", when(is_open, col("rental_id"))).alias("held_by"),
            last_rental["rental_date"].alias("last_rental_date"),
            last_rental["customer_id"].alias("last_customer_id"),
        )
    )
    return STOCK_STATUS.follow(warehouse, status_df)


def stream_unpaid_rentals(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain a table of rentals with no positive payment in the week after the rental date.

    A qualifying payment removes the rental regardless of arrival order. Returns the rentals whose
    payment window ended before ``as_of``; if it is omitted, the streams are assumed complete.

    Events are bucketed into fixed weeks. A rental's payment window spans the end of one bucket and
    the start of the next, so the state only needs the last payment in the first bucket and the
    first payment in the second. Unlike with a stream-stream join, this state does not grow with
    the number of payments for a rental.
    """
    warehouse = Warehouse(spark, target)
    rentals_df = read_feed(warehouse, source, "rental").select(
        "rental_id",
        _week_bucket("rental_date").alias("week"),
        "customer_id",
        "rental_date",
    )
    paid_at = col("payment_date")
    week = _week_bucket("payment_date")
    payment_buckets = stack(
        lit(2), week, paid_at, lit(None), week - 1, lit(None), paid_at
    )
    payments_df = (
        read_feed(warehouse, source, "payment")
        .filter(col("amount") > 0)
        .select(
            "rental_id",
            payment_buckets.alias("week", "paid_that_week", "paid_next_week"),
        )
    )

    rental_date = F.max("rental_date")
    pay_by = rental_date + make_dt_interval(lit(PAYMENT_WINDOW_DAYS))
    is_paid = (F.max("paid_that_week") >= rental_date) | (
        F.min("paid_next_week") <= pay_by
    )
    payment_status_df = (
        union_all([rentals_df, payments_df])
        .groupBy("rental_id", "week")
        .agg(
            F.max("customer_id").alias("customer_id"),
            rental_date.alias("rental_date"),
            when(is_paid, None).otherwise(pay_by).alias("pay_by"),
        )
        .filter(col("rental_date").isNotNull())
        .drop("week")
    )
    unpaid_df = UNPAID_RENTALS.follow(
        warehouse, payment_status_df, remove=col("pay_by").isNull()
    )
    return (
        unpaid_df
        if as_of is None
        else unpaid_df.filter(col("pay_by") < timestamp_ntz_literal(as_of))
    )


def stream_dump_upserts(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Upsert incoming dump lines into a copy of the rental table and quarantine malformed lines.

    A late-arriving older version never overwrites a newer one. Returns the rentals that appear in
    any valid line, with the file name and line number of the latest version. Both are null if the
    original row is still the latest.
    """
    warehouse = Warehouse(spark, target)
    if LIVE_RENTAL.base not in warehouse.current:
        lineage_defaults = {
            "file_name": lit(None).cast("string"),
            "line_no": lit(None).cast("long"),
            "dumped": lit(False),
        }
        original_df = open_tables(spark, source)["rental"].withColumns(lineage_defaults)
        LIVE_RENTAL.replace(warehouse, {LIVE_RENTAL.base: original_df})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = scratch_table(dumps.decode(batch_df, "rental"))
        LIVE_RENTAL_QUARANTINE.upsert(
            warehouse, dumps.get_rejected_lines(decoded_df), batch_id
        )

        valid_df = dumps.get_valid_rows(decoded_df, "rental").drop("exported_at")
        keys_df = scratch_table(valid_df.select("rental_id").distinct())
        existing_df = LIVE_RENTAL.read_keys(warehouse.current, keys_df)
        latest_df = latest_per_key(
            union_all([existing_df, valid_df]), ["rental_id"], RENTAL_VERSION_COLUMNS
        )
        LIVE_RENTAL.upsert(
            warehouse, latest_df.withColumn("dumped", lit(True)), batch_id
        )

    lines_df = read_feed(warehouse, source, "dump_lines").filter(
        col("table_name") == "rental"
    )
    process_available_batches(lines_df, warehouse, LIVE_RENTAL.name, process_batch)
    return LIVE_RENTAL.read(warehouse.current).filter("dumped").drop("dumped")


def _week_bucket(column: str) -> Column:
    return floor(unix_date(cast_to_date(column)) / PAYMENT_WINDOW_DAYS)
