"""Approximate metrics with bounded error, computed from sketches that merge across tasks."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    percentile_approx,
)

from reelwright.functions.dates import full_seconds_between
from reelwright.plans import trade
from reelwright.sources.tables import Source, open_tables

# 2**14 HyperLogLog registers give a standard error of 0.8% and use at most 16 kB, even for the
# largest store.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000

_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def approx_store_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's rental count and approximate distinct counts of customers and films."""
    db = open_tables(spark, source)
    return (
        db["rental"]
        .join(trade.copies(db), "inventory_id")
        .groupBy("store_id")
        .agg(
            count("*").alias("rentals"),
            _approx_distinct_count("customer_id").alias("approx_customers"),
            _approx_distinct_count("film_id").alias("approx_films"),
        )
    )


def approx_most_rented_films(
    spark: SparkSession, source: Source, *, min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return the films that account for at least ``min_share`` of all rentals.

    The counts are exact in this implementation. Pre-aggregating rentals per copy before the
    inventory join shuffles fewer rows than feeding every joined rental to a frequent-items sketch.
    """
    rental_counts = trade.count_rentals_per_film(open_tables(spark, source))
    return rental_counts.select(
        "film_id",
        col("rentals").alias("approx_rentals"),
        rental_counts.agg(F.sum("rentals")).scalar().alias("all_rentals"),
    ).filter(col("approx_rentals") >= col("all_rentals") * lit(min_share))


def approx_rental_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 time to return for each allowed rental period.

    Open rentals and rentals whose return date precedes their rental date are excluded.
    """
    rentals = trade.get_rentals_with_terms(open_tables(spark, source))
    elapsed_seconds = full_seconds_between(col("rental_date"), col("return_date"))
    quantiles = percentile_approx(
        elapsed_seconds, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        rentals.filter(col("return_date") >= col("rental_date"))
        .groupBy("rental_duration")
        .agg(
            count("*").alias("rentals"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _approx_distinct_count(column: str) -> Column:
    """Return an order-independent HyperLogLog count that uses little memory for small groups.

    The estimate of a sketch that was never merged depends on insertion order. Unioning the sketch
    with itself forces it to estimate from its registers alone.
    """
    sketch = hll_sketch_agg(column, _REGISTER_BITS)
    return hll_sketch_estimate(hll_union(sketch, sketch))
