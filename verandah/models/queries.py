"""Entry points that fit models to the captured datasets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from verandah.analytics.properties import repeat_sales
from verandah.census.inputs import read_census
from verandah.codes import MEDIAN_METRICS
from verandah.listings.history import get_latest_records, with_last_disclosed_price
from verandah.listings.inputs import read_sales
from verandah.models import forecast, outcome, premium, price_index, segments, valuation
from verandah.sources.captures import read_capture, read_feed

TRAINING_CUT = date(2024, 1, 1)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly repeat-sales price index, which controls for the mix of properties sold."""
    return price_index.repeat_sales_index(repeat_sales(read_sales(spark, data_dir)))


def agency_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's price premium, controlling for postcode price levels."""
    return premium.estimate_agency_premiums(read_sales(spark, data_dir))


def predict_sale_price(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUT
) -> DataFrame:
    """Train a valuation model on sales before `cutoff` and predict prices for the rest."""
    census = read_census(spark, data_dir, MEDIAN_METRICS)
    return valuation.predict_prices(read_sales(spark, data_dir), census, cutoff)


def predict_sale_outcome(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUT,
    logistic: bool = False,
) -> DataFrame:
    """Train on listing outcomes before `cutoff` and predict sale probabilities for the rest."""
    return outcome.predict_outcomes(
        get_latest_records(read_feed(spark, data_dir)), cutoff, logistic
    )


def postcode_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postcodes into eight demographic segments and add each postcode's listing count."""
    postcodes = segments.cluster_postcodes(read_census(spark, data_dir, MEDIAN_METRICS))
    return segments.with_listing_counts(postcodes, read_feed(spark, data_dir))


def estimate_withheld_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every sold listing that never disclosed one."""
    return (
        _sold_with_prices(spark, data_dir)
        .filter("price IS NULL")
        .drop("price", "price_status")
    )


def market_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sale prices per state and month, using estimates for withheld and mistyped prices."""
    return valuation.monthly_turnover(_sold_with_prices(spark, data_dir))


def forecast_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's weekly sales and clearance rate for the next 13 weeks."""
    return forecast.forecast_sales(read_feed(spark, data_dir))


def forecast_backtest(
    spark: SparkSession, data_dir: str, origins: int = 8
) -> DataFrame:
    """Compare forecast errors with a flat baseline over the archive's last `origins` quarters."""
    return forecast.backtest(
        read_capture(spark, data_dir, "listing_archive"), origins=origins
    )


def _sold_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = with_last_disclosed_price(read_feed(spark, data_dir))
    return valuation.sold_with_prices(
        listings, read_census(spark, data_dir, MEDIAN_METRICS)
    )
