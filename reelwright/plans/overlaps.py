"""Detect overlapping rentals of the same copy with a sweep line instead of a self-join.

Each copy's checkout and return events are scanned in reverse chronological order. At a checkout,
the active rentals are those whose return has been scanned but whose checkout has not, and the
earliest of them is the earliest of all rentals whose return has been scanned. A running sum and a
running minimum are therefore enough, at a cost independent of the number of overlaps.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_first,
    lit,
    stack,
    struct,
    when,
)

from reelwright.operators.running import (
    preceding_min,
    with_running_aggregates,
    preceding_sum,
)
from reelwright.sources.tables import Source, open_tables


def audit_overlapping_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Return rentals that started before earlier rentals of the same copy had ended.

    ``blockers`` counts those earlier rentals and ``first_blocker_id`` identifies the earliest.
    Overlaps come from duplicate scans and unrecorded returns, and make stock and current-holder
    queries unreliable.
    """
    is_return = col("is_return")
    has_duration = col("lasts").cast("int")
    # An open rental's null return is treated as the latest event. A return with the same timestamp
    # as a checkout is treated as happening first.
    reverse_time_order = [desc_nulls_first("at"), asc("is_return"), desc("rental_id")]
    events = with_running_aggregates(
        _build_rental_events(open_tables(spark, source)["rental"]),
        "inventory_id",
        reverse_time_order,
        still_out=preceding_sum(when(is_return, 1).otherwise(-has_duration)),
        earliest=preceding_min(when(is_return, struct("rental_date", "rental_id"))),
    )
    overlap_count = col("still_out") - has_duration
    return events.filter(~is_return & (overlap_count > 0)).select(
        "rental_id",
        "inventory_id",
        "rental_date",
        overlap_count.alias("blockers"),
        col("earliest.rental_id").alias("first_blocker_id"),
    )


def _build_rental_events(rental: DataFrame) -> DataFrame:
    """Emit a checkout event per rental, plus a return event if it is open or ends after it starts."""
    has_duration = col("return_date").isNull() | (
        col("return_date") > col("rental_date")
    )
    stacked_events = stack(lit(2), "rental_date", lit(False), "return_date", lit(True))
    return rental.select(
        "inventory_id",
        "rental_id",
        "rental_date",
        has_duration.alias("lasts"),
        stacked_events.alias("at", "is_return"),
    ).filter(col("lasts") | ~col("is_return"))
