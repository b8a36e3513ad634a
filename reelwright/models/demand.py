"""Forecast daily rentals per film category for the next four weeks.

The forecast is the product of three components: the category's rental volume in the last four
weeks, its day-of-week share, and a seasonal factor based on the chain-wide change in rentals over
the same weeks last year.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from reelwright.defaults import FORECAST_START
from reelwright.functions.dates import cast_to_date
from reelwright.models.quality import publish_with_quality
from reelwright.plans import trade
from reelwright.runtime import scratch_scope, scratch_table
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location

_log = logging.getLogger(__name__)

HORIZON_WEEKS = 4
HORIZON_DAYS = 7 * HORIZON_WEEKS

# Exactly 52 weeks, so year-over-year comparisons fall on the same weekday.
_DAYS_PER_YEAR = 364

# Pseudo-count that shrinks a category's weekday distribution towards the chain-wide one.
_PATTERN_PRIOR = 2_000

# Pseudo-count added to both of last year's periods to shrink the seasonal factor towards 1.
_SEASON_PRIOR = 100


@scratch_scope()
def forecast_category_rentals(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    start: date = FORECAST_START,
) -> DataFrame:
    """Forecast rentals per category and day from ``start`` onwards, using only earlier rentals.

    ``category_forecast_quality`` reports the total absolute error against ``actual_rentals`` for
    both the model and a baseline that predicts the category's daily mean over the last four weeks.
    With fewer than 392 days of history, ``seasonal_factor`` is null and no seasonal adjustment is
    applied.
    """
    db, warehouse = open_job(spark, source, target)
    inventory_categories = trade.copies(db).join(db["film_category"], "film_id")
    daily_rentals = scratch_table(
        db["rental"]
        .select(
            "inventory_id",
            datediff(cast_to_date("rental_date"), lit(start)).alias("offset"),
        )
        .join(inventory_categories, "inventory_id")
        .groupBy("category_id", "offset")
        .agg(F.count("*").alias("rentals"))
    )
    history = daily_rentals.filter(col("offset") < 0)
    forecast = scratch_table(
        _forecast(history)
        .join(daily_rentals, ["category_id", "offset"], "left")
        .select(
            "category_id",
            date_add(lit(start), "offset").alias("day"),
            "forecast_rentals",
            zeroifnull("rentals").alias("actual_rentals"),
            "flat_rentals",
            "seasonal_factor",
        )
    )
    metrics = forecast.agg(
        F.sum("actual_rentals").alias("actual_rentals"),
        F.sum(F.abs(col("forecast_rentals") - col("actual_rentals"))).alias("error"),
        F.sum(F.abs(col("flat_rentals") - col("actual_rentals"))).alias(
            "baseline_error"
        ),
        F.max("seasonal_factor").alias("seasonal_factor"),
    )
    return publish_with_quality(
        warehouse,
        "category_forecast",
        forecast.drop("flat_rentals", "seasonal_factor"),
        metrics,
    )


def _forecast(history: DataFrame) -> DataFrame:
    """Return model and baseline forecasts per category and ``offset`` (days from the start)."""
    offset = col("offset")
    in_last_year = offset >= -_DAYS_PER_YEAR
    weekday_counts = array(
        *(_rentals(in_last_year & (pmod(offset, 7) == day)) for day in range(7))
    )
    chain_weekday_counts, first_offset, last_year_before, last_year_during = (
        history.agg(
            weekday_counts,
            zeroifnull(F.min(offset)),
            _rentals(
                offset.between(-_DAYS_PER_YEAR - HORIZON_DAYS, -_DAYS_PER_YEAR - 1)
            ),
            _rentals(
                offset.between(-_DAYS_PER_YEAR, -_DAYS_PER_YEAR + HORIZON_DAYS - 1)
            ),
        ).first()
    )
    chain_shares = lit(
        [
            (count + 1) / (sum(chain_weekday_counts) + 7)
            for count in chain_weekday_counts
        ]
    )
    seasonal_factor = None
    if first_offset <= -_DAYS_PER_YEAR - HORIZON_DAYS:
        seasonal_factor = (last_year_during + _SEASON_PRIOR) / (
            last_year_before + _SEASON_PRIOR
        )
    else:
        _log.warning(
            "%d days of history are too few to allow for the season", -first_offset
        )

    weekday = offset % 7
    smoothed_count = get("by_weekday", weekday) + _PATTERN_PRIOR * get(
        chain_shares, weekday
    )
    weekday_share = smoothed_count / (col("last_year") + _PATTERN_PRIOR)
    return (
        history.groupBy("category_id")
        .agg(
            weekday_counts.alias("by_weekday"),
            _rentals(in_last_year).alias("last_year"),
            _rentals(offset >= -HORIZON_DAYS).alias("recent"),
        )
        .withColumn("offset", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
        .select(
            "category_id",
            "offset",
            (
                col("recent") / HORIZON_WEEKS * weekday_share * (seasonal_factor or 1)
            ).alias("forecast_rentals"),
            (col("recent") / HORIZON_DAYS).alias("flat_rentals"),
            lit(seasonal_factor).cast("double").alias("seasonal_factor"),
        )
    )


def _rentals(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("rentals"))))
