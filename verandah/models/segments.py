"""Demographic segmentation of postcodes using k-means clustering."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.census.figures import postcode_figures
from verandah.codes import MEDIAN_METRICS
from verandah.listings.history import URL
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize

log = logging.getLogger(__name__)

# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-6
# Restart with a new seed while the fraction of unexplained variance exceeds this.
GOOD_FIT_THRESHOLD = 0.35

_NO_LIMIT = 2**31 - 1
_STARTS, _HOPELESS_STARTS = 5, 100


def cluster_postcodes(census: DataFrame, count: int = 8) -> DataFrame:
    """Assign a `segment` to each postcode with all four medians, using standardised features."""
    feature_cols = [metric.column for metric in MEDIAN_METRICS]
    metrics = postcode_figures(census.filter("value > 0"), MEDIAN_METRICS)
    complete = materialize(
        require_not_null(metrics, *feature_cols).sortWithinPartitions("postcode")
    )
    num_clusters = min(count, complete.select(*feature_cols).distinct().count())
    if num_clusters < 2:
        return complete.select("postcode", F.lit(0).alias("segment"))

    assembled = VectorAssembler(inputCols=feature_cols, outputCol="figures").transform(
        complete
    )
    scaler = StandardScaler(inputCol="figures", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = _fit_with_restarts(
        scaled, num_clusters, variance=len(feature_cols) * (complete.count() - 1)
    )
    return model.transform(scaled).select("postcode", "segment")


def _fit_with_restarts(
    features_df: DataFrame, count: int, variance: float
) -> KMeansModel:
    """Return the first fit within `GOOD_FIT_THRESHOLD`, or else the best of `_STARTS` fits.

    Fits with an empty cluster are discarded.
    """
    options = {
        "solver": "row",
        "maxIter": _NO_LIMIT,
        "tol": TOLERANCE,
        "predictionCol": "segment",
    }
    candidates = []
    for seed in range(_HOPELESS_STARTS):
        model = KMeans(k=count, seed=seed, **options).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) < count:
            continue
        if model.summary.trainingCost <= GOOD_FIT_THRESHOLD * variance:
            return model
        candidates.append(model)
        if len(candidates) == _STARTS:
            best_model = min(
                candidates, key=lambda candidate: candidate.summary.trainingCost
            )
            unexplained_ratio = best_model.summary.trainingCost / variance
            log.warning(
                "postcodes form no tight segments: %.2f of their variance is left",
                unexplained_ratio,
            )
            return best_model
    raise ArithmeticError(f"every start left one of {count} segments empty")


def with_listing_counts(postcodes: DataFrame, records: DataFrame) -> DataFrame:
    """Add the number of distinct listings per postcode."""
    counts = records.groupBy("postcode").agg(
        F.count_distinct(URL).alias("listing_count")
    )
    return postcodes.join(counts, "postcode", "left").fillna({"listing_count": 0})
