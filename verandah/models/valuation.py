"""Home valuation: ridge regression of log price on type, rooms, location, time and census data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.census.figures import postcode_figures
from verandah.codes import MEDIAN_METRICS
from verandah.functions.dates import midnight, period_start
from verandah.functions.text import upper_code
from verandah.listings.history import URL, is_sold
from verandah.models.ridge import PROPERTY_FEATURES, fit_ridge
from verandah.operators.joins import enrich
from verandah.operators.quantiles import exact_quantiles
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize

CATEGORIES = (*PROPERTY_FEATURES, "state", "city", "postcode", "suburb")
# A price that differs from the expected one by more than this factor is treated as a typo.
PRICE_OUTLIER_FACTOR = 5.0
SHRINKAGE = 1.0


def with_valuation(
    listings: DataFrame, census: DataFrame, is_training: Column
) -> DataFrame:
    """Add `valuation`, from a model trained on the `is_training` rows with a positive price.

    Valuations are clamped to the range of the training prices, and are null only if there are no
    training rows. Prices outside the training set do not affect the result.
    """
    metrics = postcode_figures(census.filter("value > 0"), MEDIAN_METRICS)
    homes = listings.select(URL, "execution_time", "price", *CATEGORIES).fillna(
        {"postcode": ""}
    )
    enriched = materialize(enrich(homes, metrics, ["postcode"]))
    inliers = _drop_price_outliers(enriched.filter(is_training & (F.col("price") > 0)))
    repartitioned = inliers.repartition(
        get_shuffle_partitions(listings.sparkSession), URL
    )
    train_df = materialize(repartitioned.withColumn("label", F.log("price")))
    numeric_features = {
        metric.column: F.log(metric.column) for metric in MEDIAN_METRICS
    }
    numeric_features["year"] = F.unix_date(F.to_date("execution_time")) / 365.25
    summary = train_df.agg(
        F.min("label"), F.max("label"), *map(F.avg, numeric_features.values())
    )
    min_label, max_label, *means = summary.first()
    # Centre the features so that a missing value is effectively imputed with the mean.
    centred = {
        name: value - (mean or 0.0)
        for (name, value), mean in zip(numeric_features.items(), means)
    }
    model = fit_ridge(train_df, CATEGORIES, centred, SHRINKAGE)
    log_value = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return model.predict(enriched).select(
        *enriched.columns, F.exp(log_value).alias("valuation")
    )


def predict_prices(sales: DataFrame, census: DataFrame, cutoff: date) -> DataFrame:
    """Return actual and predicted prices for sales from `cutoff` on, training on earlier sales."""
    is_training = F.col("execution_time") < midnight(cutoff)
    holdout = with_valuation(sales, census, is_training).filter(~is_training)
    return holdout.selectExpr(URL, "price", "valuation AS predicted_price")


def sold_with_prices(listings: DataFrame, census: DataFrame) -> DataFrame:
    """Return every sold listing with its `price`, `estimated_price` and `price_status`.

    `listings` has one row per listing, with a null price if it never disclosed one. The
    `price_status` is `disclosed`, `withheld`, or `mistyped` if the price is far from the estimate.
    """
    valuations = with_valuation(
        listings.filter(is_sold()), census, F.isnotnull("price")
    )
    status = (
        F.when(F.isnull("price"), "withheld")
        .when(_is_plausible(against="valuation"), "disclosed")
        .otherwise("mistyped")
    )
    return valuations.select(
        URL,
        F.to_date("execution_time").alias("sale_date"),
        upper_code("state").alias("state"),
        F.nullif("postcode", F.lit("")).alias("postcode"),
        "property_type",
        "bedrooms",
        "price",
        F.round("valuation").alias("estimated_price"),
        status.alias("price_status"),
    )


def monthly_turnover(sales: DataFrame) -> DataFrame:
    """Aggregate the output of `sold_with_prices` into total sales value per state and month.

    Mistyped prices are also replaced by estimates, since one can outweigh a whole month's sales.
    """
    monthly = sales.groupBy(
        "state", period_start("sale_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("sale_count"),
        F.expr("count_if(price_status = 'withheld') AS withheld_count"),
        F.expr("count_if(price_status = 'mistyped') AS mistyped_count"),
        F.expr("sum(IF(price_status = 'disclosed', price, 0D)) AS disclosed_value"),
        F.expr(
            "sum(IF(price_status = 'disclosed', 0D, estimated_price)) AS estimated_value"
        ),
    )
    return monthly.selectExpr("*", "disclosed_value + estimated_value AS turnover")


def _is_plausible(against: str) -> Column:
    return (F.col("price") / F.col(against)).between(
        1 / PRICE_OUTLIER_FACTOR, PRICE_OUTLIER_FACTOR
    )


def _drop_price_outliers(sales: DataFrame) -> DataFrame:
    medians = exact_quantiles(sales, ["postcode"], "price", median=0.5).select(
        "postcode", "median"
    )
    return enrich(sales, medians, ["postcode"], "inner").filter(
        _is_plausible(against="median")
    )
