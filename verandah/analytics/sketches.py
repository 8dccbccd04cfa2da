"""Approximate aggregations using small, mergeable sketches. Only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verandah.functions.dates import period_start
from verandah.functions.text import folded, upper_code
from verandah.listings.history import URL, filter_priced_results
from verandah.operators.shaping import require_not_null

# 2^14 HyperLogLog buckets: at most 16 KiB per sketch, with a standard error of 0.8%.
HLL_BUCKET_BITS = 14
# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000


def monthly_distinct_counts(records: DataFrame) -> DataFrame:
    """Count raw feed rows and estimate distinct listings and agencies per state and month."""
    month = period_start("execution_time", "month").alias("month_start")
    return records.groupBy(upper_code("state").alias("state"), month).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(_distinct_sketch(URL)).alias("approx_listings"),
        F.hll_sketch_estimate(_distinct_sketch("agency_name")).alias("approx_agencies"),
    )


def weekly_listing_sketches(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of listing URLs per city and week."""
    week = period_start("execution_time", "week").alias("week_start")
    by_city_week = require_not_null(records, URL).groupBy(
        folded("city").alias("city"), week
    )
    return by_city_week.agg(_distinct_sketch(URL).alias("sketch"))


def rolling_listing_counts(sketches: DataFrame, weeks: int = 13) -> DataFrame:
    """Estimate distinct listings per city over the trailing `weeks` by merging weekly sketches."""
    by_city = Window.partitionBy("city").orderBy(F.unix_date("week_start"))
    trailing = by_city.rangeBetween(-7 * (weeks - 1), 0)
    return sketches.select(
        "city",
        "week_start",
        F.count("*").over(trailing).cast("int").alias("weeks_covered"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing)).alias(
            "approx_listings"
        ),
    )


def price_percentiles(
    history: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate price percentiles per state and property type, with one row per percentile."""
    keys = [upper_code(name).alias(name) for name in ("state", "property_type")]
    prices = F.percentile_approx(
        "price", [percent / 100 for percent in percents], RANK_ACCURACY
    )
    groups = (
        filter_priced_results(history)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(percents)), prices).alias("prices"),
        )
    )
    exploded = groups.select("*", F.explode("prices").alias("percent", "approx_price"))
    return exploded.select(
        "state", "property_type", "percent", "row_count", "approx_price"
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because `hll_sketch_agg` ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_BUCKET_BITS
    )
