"""Gold layer: six data marts built from the silver tables.

Counts and averages are over listing-weeks, not distinct properties. State is uppercased only after
grouping, so `Nsw` and `NSW` produce two rows that are both labelled `NSW`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah import schemas
from verandah.listings.history import URL, filter_priced_results
from verandah.operators import moments
from verandah.operators.joins import enrich
from verandah.operators.shaping import require_not_null
from verandah.plans.warehouse import Warehouse
from verandah.session import run_concurrently
from verandah.sources.scratch import materialize

PERFORMANCE_KEY = ("state", "property_type", "bedrooms")

_SORT_KEYS = {
    "agencies": ("state", "agency_name"),
    "status_results": ("state", "postcode", "suburb", "result"),
    "average_price": ("state", "suburb", "property_type"),
    "property_performance": PERFORMANCE_KEY,
}
_DETAIL_COLUMN_RENAMES = {
    "id": "property_id",
    "bedrooms": "bedroom",
    "bathrooms": "bathroom",
    URL: "listing_url",
    "rent_payment": "medican_rent_payment",
    "mortgage_payment": "median_mortgage_payment",
}


def listing_count(listings_df: DataFrame) -> DataFrame:
    """Count listing-weeks per state and postcode."""
    return _uppercase_state(
        listings_df.groupBy("state", "postcode").agg(
            F.count("*").alias("listing_count")
        )
    )


def agencies(listings_df: DataFrame) -> DataFrame:
    """Count listing-weeks with a non-null identifier per named agency and state."""
    agency_listings_df = require_not_null(listings_df, "agency_name")
    grouped = agency_listings_df.groupBy(
        "agency_name", "agency_profile_page_url", "state"
    )
    return _uppercase_state(grouped.agg(F.count("identifier").alias("property_count")))


def status_results(listings_df: DataFrame) -> DataFrame:
    """Count listing-weeks with a non-null identifier per state, postcode, suburb and result."""
    grouped = listings_df.groupBy("state", "postcode", "suburb", "result")
    return _uppercase_state(grouped.agg(F.count("identifier").alias("count")))


def average_price(listings_df: DataFrame) -> DataFrame:
    """Compute the mean sale price, in whole dollars, per state, suburb and property type."""
    grouped = filter_priced_results(listings_df).groupBy(
        "state", "suburb", "property_type"
    )
    mean_price = F.round(moments.exact_mean("price"))
    return _uppercase_state(
        grouped.agg(mean_price.alias("average_price"), F.count("*").alias("count"))
    )


def property_performance(listings_df: DataFrame) -> DataFrame:
    """Compute the sale price mean and sample stddev per state, property type and bedroom count."""
    totals_df = (
        filter_priced_results(listings_df)
        .groupBy(*PERFORMANCE_KEY)
        .agg(*moments.build_totals_aggregates("price"))
    )
    return performance_from_totals(totals_df)


def performance_from_totals(totals_df: DataFrame) -> DataFrame:
    """`property_performance` from each group's `moments.TOTALS`."""
    return _uppercase_state(
        moments.with_mean_and_stddev(totals_df).selectExpr(
            *PERFORMANCE_KEY,
            "round(mean) AS average_price",
            "round(deviation) AS std_price",
            "count",
        )
    )


def property_details(listings_df: DataFrame, census_df: DataFrame) -> DataFrame:
    """Left join listing-weeks to combined census data on postcode. Multiple matches fan out."""
    enriched_df = enrich(
        listings_df, census_df.drop("state", "state_abbr"), ["postcode"]
    )
    details_df = _uppercase_state(enriched_df).withColumnsRenamed(
        _DETAIL_COLUMN_RENAMES
    )
    return details_df.select(*schemas.GOLD["property_details"].names)


def sort_order(mart: str) -> list[Column]:
    """Return a mart's sort columns, if any: bedrooms descending, others ascending nulls first."""
    return [
        F.desc(key) if key == "bedrooms" else F.asc(key)
        for key in _SORT_KEYS.get(mart, ())
    ]


def sort_mart(mart: str, rows: DataFrame) -> DataFrame:
    """Sort the rows by the mart's `sort_order`, if it has one."""
    sort_cols = sort_order(mart)
    return rows.orderBy(*sort_cols) if sort_cols else rows


def publish(warehouse: Warehouse, mart: str, rows: DataFrame) -> None:
    """Overwrite a mart's gold table."""
    warehouse.table("gold", mart).replace(sort_mart(mart, rows))


def refresh(warehouse: Warehouse) -> None:
    """Rebuild all six marts from the stored silver tables.

    The two location marts share pre-aggregated counts, and the two price marts share totals.
    """
    listings_df = warehouse.silver_listings().read()
    census_df = warehouse.table("silver", "census_combined").read()

    def build_location_marts() -> dict[str, DataFrame]:
        count_exprs = F.count("identifier").alias("count"), F.count("*").alias("rows")
        result_counts_df = materialize(
            listings_df.groupBy(*_SORT_KEYS["status_results"]).agg(*count_exprs)
        )
        postcode_counts_df = result_counts_df.groupBy("state", "postcode").agg(
            F.sum("rows").alias("listing_count")
        )
        return {
            "status_results": _uppercase_state(result_counts_df),
            "listing_count": _uppercase_state(postcode_counts_df),
        }

    def build_price_marts() -> dict[str, DataFrame]:
        grouped = filter_priced_results(listings_df).groupBy(*PERFORMANCE_KEY, "suburb")
        totals_df = materialize(grouped.agg(*moments.build_totals_aggregates("price")))
        suburb_totals_df, performance_totals_df = (
            totals_df.groupBy(*_SORT_KEYS[mart]).agg(*moments.merge_totals())
            for mart in ("average_price", "property_performance")
        )
        average_price_df = _uppercase_state(suburb_totals_df).withColumn(
            "average_price", F.round(moments.mean_of_totals())
        )
        return {
            "average_price": average_price_df,
            "property_performance": performance_from_totals(performance_totals_df),
        }

    def build_and_publish(builder: Callable[[], dict[str, DataFrame]]) -> None:
        run_concurrently(
            warehouse.spark,
            (partial(publish, warehouse, *item) for item in builder().items()),
        )

    builders = [
        build_location_marts,
        build_price_marts,
        lambda: {"agencies": agencies(listings_df)},
        lambda: {"property_details": property_details(listings_df, census_df)},
    ]
    run_concurrently(
        warehouse.spark, (partial(build_and_publish, builder) for builder in builders)
    )


def _uppercase_state(mart: DataFrame) -> DataFrame:
    return mart.withColumn("state", F.upper("state"))
