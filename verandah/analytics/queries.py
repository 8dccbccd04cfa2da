"""Market analytics queries that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.analytics import (
    agencies,
    comparables,
    demographics,
    lifecycle,
    prices,
    properties,
    sketches,
)
from verandah.census.decoding import decode_by_name
from verandah.census.inputs import read_census, read_cubes
from verandah.codes import INCOME, RENT
from verandah.listings.inputs import read_history, read_sales
from verandah.sources.captures import read_feed
from verandah.sources.scratch import make_scratch_path
from verandah.sources.tables import write_new_table


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each listing in one row, with its first and last timestamps, results and prices."""
    return lifecycle.listing_lifecycle(read_feed(spark, data_dir))


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each listing's result and price, with validity periods."""
    return lifecycle.listing_versions(read_feed(spark, data_dir))


def result_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of transitions between listing results."""
    return lifecycle.result_transitions(read_feed(spark, data_dir))


def weekly_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week listing changes per city: added, returned, continuing and gone."""
    return lifecycle.weekly_snapshot_changes(read_feed(spark, data_dir))


def weekly_clearance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly and rolling four-week share of reported listings that sold, per state."""
    return lifecycle.weekly_clearance_rate(read_history(spark, data_dir))


def agency_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current record per agency."""
    return agencies.agency_dimension(read_feed(spark, data_dir))


def agency_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten agencies by sale count per state and quarter."""
    return agencies.market_share(read_sales(spark, data_dir))


def agent_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales to individual agents, splitting shared listings evenly."""
    return agencies.agent_league(read_sales(spark, data_dir))


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sale counts and prices, with subtotals from property type up to the whole market."""
    return prices.rollup(read_sales(spark, data_dir))


def suburb_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and quartile prices per suburb and property type."""
    return prices.quartiles(read_sales(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly median prices with month-on-month and year-on-year ratios."""
    return prices.monthly_trend(read_sales(spark, data_dir))


def trailing_postcode_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale price with its postcode's mean over the preceding 90 days."""
    return prices.compare_to_trailing_mean(read_sales(spark, data_dir))


def top_sales_by_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-priced sales per suburb and year."""
    return prices.dearest_by_suburb(read_sales(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale prices far enough from their local median to be likely data entry errors."""
    return prices.find_outliers(read_sales(spark, data_dir))


def clipped_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per postcode after iterative sigma clipping removes all outliers."""
    return prices.clipped_means(read_sales(spark, data_dir))


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales on a 0.01-degree grid for a price map."""
    return prices.aggregate_by_grid_cell(read_sales(spark, data_dir))


def nearest_comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sale's three nearest recent sales of the same type and bedrooms within 2 km."""
    return comparables.nearest_comparables(read_sales(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair successive sales at the same address and compute the change in price."""
    return properties.repeat_sales(read_sales(spark, data_dir))


def property_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve listing URLs to physical properties across address corrections and resales."""
    return properties.resolve_property_identity(read_feed(spark, data_dir))


def property_details_one_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing-week to a single set of census figures, even for multi-state postcodes."""
    history = read_history(spark, data_dir)
    return demographics.with_one_census_match(history, read_census(spark, data_dir))


def postcode_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postcode's median price and its income, rent, mortgage and household ratios."""
    return demographics.affordability(
        read_sales(spark, data_dir), read_census(spark, data_dir)
    )


def price_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sale prices per decile of postcodes ranked by family income."""
    incomes = read_census(spark, data_dir, [INCOME])
    return demographics.price_by_income_decile(read_sales(spark, data_dir), incomes)


def price_census_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each census metric and log sale price, per state."""
    return demographics.price_correlation(
        read_sales(spark, data_dir), read_census(spark, data_dir)
    )


def rent_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the rent figure known at the time of sale, ignoring later revisions."""
    rents = decode_by_name(
        read_cubes(spark, data_dir).filter(F.col("metric") == RENT.name)
    )
    return demographics.with_rent_as_of_sale(read_sales(spark, data_dir), rents)


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings and agencies per state and month without deduplicating first."""
    return sketches.monthly_distinct_counts(read_feed(spark, data_dir))


def approx_rolling_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per city and week, and estimate 13-week listing counts from those alone."""
    weekly = sketches.weekly_listing_sketches(read_feed(spark, data_dir))
    return sketches.rolling_listing_counts(
        write_new_table(weekly, make_scratch_path(spark, "listing-sketches"))
    )


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per state and property type."""
    return sketches.price_percentiles(read_history(spark, data_dir))
