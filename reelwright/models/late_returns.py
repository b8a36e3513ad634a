"""Predict, at checkout, the probability that a rental will be returned late.

The model is a logistic regression on three target-encoded features: the historical late-return
rate by customer, by film and by rental duration. Rates based on few rentals are smoothed towards
the chain-wide rate, which is also the cold-start value for new customers and films.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit, log, zeroifnull

from reelwright.defaults import MODEL_CUTOFF
from reelwright.functions.dates import timestamp_ntz_literal
from reelwright.functions.fees import due_date
from reelwright.models.quality import publish_with_quality
from reelwright.operators.frames import create_summary_df
from reelwright.operators.skew import salted_join
from reelwright.plans import trade
from reelwright.runtime import run_concurrently, scratch_scope, scratch_table
from reelwright.sources.tables import Source, open_job
from reelwright.sources.warehouse import Location

# Columns to target-encode, and the smoothing pseudo-count (in rentals) for each.
_PRIOR_RENTALS = {"customer_id": 4, "film_id": 20, "rental_duration": 20}

# Predictions are binned to this many decimal places to compute ROC AUC.
_PROBABILITY_DIGITS = 3


@scratch_scope()
def predict_late_returns(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    cutoff: datetime = MODEL_CUTOFF,
) -> DataFrame:
    """Train on rentals returned before ``cutoff`` and score those starting at or after it.

    ``was_late`` is the ground-truth label, null while the rental is open. ``late_returns_quality``
    reports the ROC AUC, the mean predicted probability and the observed late-return rate.
    """
    db, warehouse = open_job(spark, source, target)
    cutoff_ts = timestamp_ntz_literal(cutoff)
    rentals = scratch_table(
        trade.get_rentals_with_terms(db).select(
            "rental_id",
            *_PRIOR_RENTALS,
            (col("return_date") > due_date()).alias("was_late"),
            (col("rental_date") >= cutoff_ts).alias("is_new"),
            ((col("rental_date") < cutoff_ts) & (col("return_date") < cutoff_ts)).alias(
                "is_finished"
            ),
        )
    )
    history = rentals.filter("is_finished")
    n_rentals, n_late = history.agg(count("*"), count_if("was_late")).first()
    base_rate = (n_late + 1) / (n_rentals + 2)
    stats_by_key = run_concurrently(
        spark, lambda key: _aggregate_history(history, key), _PRIOR_RENTALS
    )

    has_both_classes = 0 < n_late < n_rentals
    probability = (
        _fit(_join_history_stats(history, stats_by_key), base_rate)
        if has_both_classes
        else lit(base_rate)
    )
    new_rentals = _join_history_stats(rentals.filter("is_new"), stats_by_key)
    predictions = scratch_table(
        new_rentals.select(
            "rental_id", probability.alias("late_probability"), "was_late"
        )
    )
    return publish_with_quality(
        warehouse, "late_returns", predictions, _quality(predictions)
    )


def _aggregate_history(history: DataFrame, key: str) -> DataFrame:
    counts = count("*").alias(f"{key}_rentals"), count_if("was_late").alias(
        f"{key}_late"
    )
    return scratch_table(history.groupBy(key).agg(*counts))


def _join_history_stats(
    rentals: DataFrame, stats_by_key: dict[str, DataFrame]
) -> DataFrame:
    return (
        salted_join(rentals, stats_by_key["customer_id"], "customer_id", "left")
        .join(stats_by_key["film_id"], "film_id", "left")
        .join(stats_by_key["rental_duration"], "rental_duration", "left")
    )


def _smoothed_log_odds(key: str, base_rate: float, *, without_own: bool) -> Column:
    """Return the smoothed late-return rate for ``key`` as log-odds.

    Training rows must set ``without_own`` (leave-one-out encoding) to avoid target leakage.
    """
    n_rentals = zeroifnull(f"{key}_rentals")
    n_late = zeroifnull(f"{key}_late")
    if without_own:
        n_rentals = n_rentals - 1
        n_late = n_late - col("was_late").cast("long")
    prior = _PRIOR_RENTALS[key]
    return log(
        (n_late + prior * base_rate) / (n_rentals - n_late + prior * (1 - base_rate))
    )


def _fit(history: DataFrame, base_rate: float) -> Column:
    """Fit the model and return a probability expression for rentals joined to their history stats.

    Coefficients are rounded so that scores do not depend on the summation order across tasks.
    """
    features = array(
        *(
            _smoothed_log_odds(key, base_rate, without_own=True)
            for key in _PRIOR_RENTALS
        )
    )
    training_df = scratch_table(
        history.select(
            features.alias("features"), col("was_late").cast("double").alias("label")
        )
    )
    # If all rentals share a key value, its leave-one-out feature varies only with the row's own
    # label. Standardisation would amplify that difference and leak the target.
    regression = LogisticRegression(regParam=1e-3, standardization=False, maxIter=30)
    model = regression.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    logit = lit(round(model.intercept, 4))
    for key, weight in zip(_PRIOR_RENTALS, model.coefficients, strict=True):
        logit += round(float(weight), 4) * _smoothed_log_odds(
            key, base_rate, without_own=False
        )
    return 1 / (1 + exp(-logit))


def _quality(predictions: DataFrame) -> DataFrame:
    """Compute evaluation metrics from a probability histogram, which keeps driver memory bounded."""
    histogram = (
        predictions.groupBy(F.round("late_probability", _PROBABILITY_DIGITS))
        .agg(count_if("was_late"), count_if(~col("was_late")))
        .collect()
    )
    n_late = n_on_time = 0
    concordant_pairs = expected_late = 0.0
    for probability, bin_late, bin_on_time in sorted(histogram):
        concordant_pairs += bin_late * (n_on_time + bin_on_time / 2)
        expected_late += probability * (bin_late + bin_on_time)
        n_late = n_late + bin_late
        n_on_time = n_on_time + bin_on_time
    n_labelled = n_late + n_on_time
    auc = concordant_pairs / (n_late * n_on_time) if n_late and n_on_time else None
    late_rates = (
        (expected_late / n_labelled, n_late / n_labelled)
        if n_labelled
        else (None, None)
    )
    return create_summary_df(
        predictions.sparkSession,
        [(n_labelled, auc, *late_rates)],
        "known_outcomes bigint, area_under_roc double, mean_probability double, late_share double",
    )
