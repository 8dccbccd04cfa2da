"""Predict whether listings sell from their property type, rooms, location and agency."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.functions.dates import midnight
from verandah.listings.history import URL, is_sold
from verandah.models.ridge import PROPERTY_FEATURES, fit_logistic, fit_ridge
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize

# Price is excluded to avoid target leakage: whether it is disclosed depends on the outcome.
CATEGORIES = (
    *PROPERTY_FEATURES,
    "state",
    "city",
    "postcode",
    "agency_id",
    "agency_name",
)
# Individual outcomes are noisy, so a category needs dozens of them to move its estimate.
SHRINKAGE = 40.0


def predict_outcomes(
    listings: DataFrame, cutoff: date, logistic: bool = False
) -> DataFrame:
    """Train on listings before `cutoff`; return `sold` and the predicted `probability` for the rest.

    By default a single ridge fit is mapped onto the logistic curve. Full `logistic` regression costs
    about five such fits; it ranks listings similarly and reproduces the training base rate.
    """
    labelled = require_not_null(listings, "result").withColumn("sold", is_sold())
    outcomes = materialize(labelled.select(URL, "execution_time", "sold", *CATEGORIES))
    is_before_cutoff = F.col("execution_time") < midnight(cutoff)
    training = outcomes.filter(is_before_cutoff).withColumnRenamed("sold", "label")
    holdout = outcomes.filter(~is_before_cutoff)
    base_rate = training.agg(F.avg(F.col("label").cast("double"))).first()[0]
    if base_rate in (None, 0.0, 1.0):
        return holdout.select(
            URL, "sold", F.lit(base_rate).cast("double").alias("probability")
        )
    slope = base_rate * (1 - base_rate)
    if logistic:
        model = fit_logistic(training, CATEGORIES, SHRINKAGE * slope)
        log_odds = F.col("prediction")
    else:
        model = fit_ridge(training, CATEGORIES, {}, SHRINKAGE)
        log_odds = _tangent_log_odds(F.col("prediction"), base_rate)
    probability = 1 / (1 + F.exp(-log_odds))
    return model.predict(holdout).select(URL, "sold", probability.alias("probability"))


def _tangent_log_odds(prediction: Column, base_rate: float) -> Column:
    """Convert a linear prediction to log-odds by linearising the logit at the base rate."""
    return math.log(base_rate / (1 - base_rate)) + (prediction - base_rate) / (
        base_rate - base_rate**2
    )
