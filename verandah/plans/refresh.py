"""End-to-end warehouse refresh in a single Spark application.

Every step is idempotent and reads only persisted state, so an interrupted run can be resumed by
rerunning it.
"""

from functools import partial

from pyspark.sql import DataFrame

from verandah.plans import bronze, gold, silver, sync
from verandah.plans.warehouse import LISTINGS_TABLE, Warehouse
from verandah.session import run_concurrently
from verandah.sources.landing import LandingZone


def refresh_listings(
    landing: LandingZone, warehouse: Warehouse, records: DataFrame | None = None
) -> None:
    """Load bronze and silver listings from the landing files, or from flat `records` if given."""
    if records is None:
        bronze.load_listing_files(landing, warehouse)
    else:
        bronze.load_listing_records(records, warehouse)
    silver.load_listings(
        warehouse.table("bronze", LISTINGS_TABLE).read(), warehouse.silver_listings()
    )


def refresh_census(landing: LandingZone, warehouse: Warehouse) -> None:
    """Load the bronze and silver census tables from the landing files."""
    bronze.load_census_files(landing, warehouse)
    silver.load_census(warehouse)


def refresh_silver(
    landing: LandingZone, warehouse: Warehouse, records: DataFrame | None = None
) -> None:
    """Run `refresh_listings` and `refresh_census` concurrently, leaving gold unchanged."""
    jobs = [
        partial(refresh_listings, landing, warehouse, records),
        partial(refresh_census, landing, warehouse),
    ]
    run_concurrently(warehouse.spark, jobs)


def refresh_warehouse(
    landing: LandingZone, warehouse: Warehouse, records: DataFrame | None = None
) -> None:
    """Refresh all 19 tables. Gold is rebuilt only after both silver loads succeed."""
    refresh_silver(landing, warehouse, records)
    gold.refresh(warehouse)


def daily_run(
    listing_responses: DataFrame,
    census_responses: DataFrame,
    landing: LandingZone,
    warehouse: Warehouse,
) -> None:
    """Ingest new listing and census responses, then refresh the warehouse."""
    sync.sync_feeds(listing_responses, census_responses, landing)
    refresh_warehouse(landing, warehouse)
