"""Pre-load validation of delivered dump files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    size,
    struct,
    when,
)

from reelwright.functions.money import MONEY_TYPE, amount_or_zero
from reelwright.operators.normalize import strip_time_zones
from reelwright.schema import TABLES
from reelwright.sources import dumps
from reelwright.sources.tables import Source, open_tables


def dump_file_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivered file's export time in UTC, data line count and integrity checks.

    A nonzero ``repeated_lines`` indicates a duplicate delivery. A file is ``complete`` if it has
    an end marker and no gaps in its line numbers.
    """
    deduplicated_lines = (
        open_tables(spark, source)["dump_lines"]
        .groupBy("file_name", "table_name", "line_no")
        .agg(
            F.min("exported_at").alias("exported_at"),
            count("*").alias("deliveries"),
            bool_or(dumps.is_data_line()).alias("is_data"),
            bool_or(col("raw_line") == dumps.END_MARKER).alias("is_end"),
        )
    )
    has_no_gap = (F.min("line_no") == 1) & (F.max("line_no") == count("*"))
    return strip_time_zones(
        deduplicated_lines.groupBy("file_name", "table_name").agg(
            F.min("exported_at").alias("exported_at"),
            count_if("is_data").alias("data_lines"),
            F.sum(col("deliveries") - 1).alias("repeated_lines"),
            (bool_or("is_end") & has_no_gap).alias("complete"),
        )
    )


def reconcile_payment_dump(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each valid payment line as ``new``, ``same`` or ``altered`` against stored payments.

    ``amount_difference`` is the net change in total payments that loading the line would cause.
    """
    db = open_tables(spark, source)
    compared_columns = TABLES["payment"].names[1:]
    stored_payments = db["payment"].select(
        "payment_id", struct(*compared_columns).alias("stored")
    )
    changed_columns = array_compact(
        array(
            *(when(col(name) != col("stored")[name], name) for name in compared_columns)
        )
    )
    status = (
        when(col("stored").isNull(), "new")
        .when(size("changed_columns") == 0, "same")
        .otherwise("altered")
    )
    return (
        dumps.get_valid_rows(dumps.decode(db["dump_lines"], "payment"), "payment")
        .join(stored_payments, "payment_id", "left")
        .withColumn("changed_columns", changed_columns)
        .select(
            *dumps.LINE_KEY,
            "payment_id",
            status.alias("status"),
            "changed_columns",
            (col("amount") - amount_or_zero("stored.amount"))
            .cast(MONEY_TYPE)
            .alias("amount_difference"),
        )
    )
