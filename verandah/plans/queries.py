"""Warehouse jobs that run on the captured inputs in a data directory.

Each function writes to a new scratch directory on shared storage and returns the job's output.
Incremental jobs replay the captured input in several batches, split at the `cutoff_dates`.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah import schemas
from verandah.census.inputs import read_census
from verandah.census.messages import summarise_messages, parse_cube
from verandah.codes import MEDIAN_METRICS, METRICS
from verandah.listings.history import (
    HISTORY_KEY,
    URL,
    weekly_history,
    with_numeric_agency,
)
from verandah.listings.inputs import read_history, read_store
from verandah.listings.records import parse_lines, filter_valid_records
from verandah.operators import views
from verandah.operators.joins import enrich
from verandah.operators.shaping import union_by_name
from verandah.plans import (
    census_release,
    export,
    gold,
    maintenance,
    refresh,
    silver,
    sync,
)
from verandah.plans.incremental_mart import PerformanceMart
from verandah.plans.warehouse import LISTINGS_TABLE, Warehouse
from verandah.session import run_concurrently
from verandah.sources import replay
from verandah.sources.captures import read_capture, read_documents, read_feed
from verandah.sources.landing import (
    PAYLOAD,
    LandingZone,
    land_append,
    land_files,
    scan_lines,
)
from verandah.sources.scratch import materialize, make_scratch_path
from verandah.sources.tables import PartitionedTable

# Default cutoff dates for the incremental runs that precede the final load of a replay.
LOAD_CUTS = (date(2023, 3, 15), date(2023, 11, 15))

HIGH_RENT_OFFER = """
    SELECT property_type, bedrooms,
           count(*) AS listing_weeks, count(price) AS priced,
           min(price) AS min_price, max(price) AS max_price
    FROM listing_history
    WHERE postcode IN (
        SELECT postcode FROM census_rows WHERE metric = 'med_rent_weekly' AND value >= 500
    )
    GROUP BY property_type, bedrooms
"""

_STORED_OBSERVATION_COLUMNS = ("record_id", "execution_time", "postcode", "price")
_MART_TOTALS = {
    "listing_count": "sum(listing_count)",
    "agencies": "sum(property_count)",
    "status_results": "sum(count)",
    "average_price": "sum(count)",
    "property_performance": "sum(count)",
    "property_details": "count(median_age)",
}


def sync_listings(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2023, 7, 1),),
) -> DataFrame:
    """Ingest the listing responses in batches and return the valid records in the landing zone."""
    landing = _create_empty_landing(spark)
    responses = read_documents(spark, data_dir, "listing_responses")
    for batch in replay.split_by_arrival(responses, "fetched_at", cutoff_dates):
        sync.sync_listings(batch, landing)
    return filter_valid_records(
        parse_lines(scan_lines(spark, landing.listings))
    ).selectExpr(
        "record_id AS response_id",
        "element_index",
        "city",
        "execution_time",
        *schemas.LISTING_FIELDS,
    )


def sync_census(
    spark: SparkSession,
    data_dir: str,
    cutoff_dates: Sequence[date] = (date(2024, 3, 25),),
) -> DataFrame:
    """Ingest the census responses in batches and return each metric's landed line."""
    landing = _create_empty_landing(spark)
    responses = read_documents(spark, data_dir, "census_responses")
    for batch in replay.split_by_arrival(responses, "fetched_at", cutoff_dates):
        sync.sync_census(batch, landing)
    lines = scan_lines(spark, landing.census).selectExpr(
        "from_json(line, 'metric string, record_id bigint, fetched_at string') AS stamps",
        "line",
        "line AS text",
    )
    return summarise_messages(parse_cube(lines, "text", member=PAYLOAD)).selectExpr(
        "stamps.metric",
        "stamps.record_id AS response_id",
        "CAST(stamps.fetched_at AS timestamp_ntz) AS fetched_at",
        "message_id",
        "observation_count",
        "line",
    )


def silver_listings(
    spark: SparkSession, data_dir: str, cutoff_dates: Sequence[date] = LOAD_CUTS
) -> DataFrame:
    """Load silver listings incrementally, starting each run from the table's latest week."""
    return _load_silver_incrementally(spark, data_dir, cutoff_dates, "week_start").drop(
        "record_id"
    )


def silver_listings_by_week_number(
    spark: SparkSession, data_dir: str, cutoff_dates: Sequence[date] = LOAD_CUTS
) -> DataFrame:
    """Load silver listings by week number alone, to show the data lost by ignoring the year."""
    silver_df = _load_silver_incrementally(
        spark, data_dir, cutoff_dates, "week_of_year"
    )
    return silver_df.select(
        URL, "result", "week_of_year", "execution_time", "id", "postcode", "price"
    )


def silver_listings_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import an existing silver table and load it incrementally from its latest week onwards."""
    merged = maintenance.catch_up(
        read_history(spark, data_dir), _import_existing_store(spark, data_dir)
    )
    return merged.select(
        *HISTORY_KEY, "action", *_STORED_OBSERVATION_COLUMNS, "agency_id"
    )


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full history into an existing silver table, recovering missed records."""
    table = _import_existing_store(spark, data_dir)
    return maintenance.merge_history(read_history(spark, data_dir), table).select(
        *HISTORY_KEY,
        "action",
        *_STORED_OBSERVATION_COLUMNS,
        "agency_id",
        *schemas.COORDINATE_FIELDS,
    )


def repair_listing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an existing silver table by key."""
    deduplicated = maintenance.repair(_import_existing_store(spark, data_dir))
    return deduplicated.select(
        *HISTORY_KEY, *_STORED_OBSERVATION_COLUMNS, "removed_rows"
    )


def reconcile_listing_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys for which an existing silver table differs from a full rebuild."""
    return maintenance.reconcile(
        read_store(spark, data_dir), read_history(spark, data_dir)
    )


def silver_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weeks with drift in an existing silver table and flag those needing a backfill."""
    return maintenance.drift_by_week(
        read_store(spark, data_dir), read_history(spark, data_dir)
    )


def backfill_weeks(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2023, 1, 2),
    last_week: date = date(2023, 3, 27),
) -> DataFrame:
    """Backfill a range of weeks in an existing silver table from the feed."""
    table = _import_existing_store(spark, data_dir)
    maintenance.backfill(read_history(spark, data_dir), table, first_week, last_week)
    is_rebuilt = F.col("week_start").between(first_week, last_week).alias("rebuilt")
    return table.read().select(
        *HISTORY_KEY, is_rebuilt, *_STORED_OBSERVATION_COLUMNS, "agency_id"
    )


def reset_slim_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate silver listings with the slim 17-column schema and reload it."""
    slim_table = silver.reset_slim_listings(
        read_history(spark, data_dir), Warehouse.scratch(spark)
    )
    return slim_table.read()


def gold_listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish listing-week counts by state and postcode."""
    return _publish_mart(
        "listing_count", gold.listing_count(read_history(spark, data_dir))
    )


def gold_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish listing-week counts by agency and state."""
    return _publish_mart("agencies", gold.agencies(read_history(spark, data_dir)))


def gold_status_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sale outcome counts by state, postcode and suburb."""
    return _publish_mart(
        "status_results", gold.status_results(read_history(spark, data_dir))
    )


def gold_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average sale price by state, suburb and property type."""
    return _publish_mart(
        "average_price", gold.average_price(read_history(spark, data_dir))
    )


def gold_property_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean and standard deviation of price by state, property type and bedrooms."""
    mart = gold.property_performance(read_history(spark, data_dir))
    return _publish_mart("property_performance", mart)


def gold_property_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every listing-week, enriched with the census medians for its postcode."""
    census = materialize(read_census(spark, data_dir, MEDIAN_METRICS).drop("row_key"))
    by_metric = {
        metric: census.filter(F.col("metric") == metric.name)
        for metric in MEDIAN_METRICS
    }
    mart = gold.property_details(
        read_history(spark, data_dir), silver.census_combined(by_metric)
    )
    return _publish_mart("property_details", mart)


def incremental_property_performance(
    spark: SparkSession, data_dir: str, cutoff_dates: Sequence[date] = LOAD_CUTS
) -> DataFrame:
    """Update the property performance mart incrementally, using only each batch's changes."""
    mart = PerformanceMart(Warehouse.scratch(spark))
    batches = replay.split_by_arrival(
        read_feed(spark, data_dir), "landed_at", cutoff_dates
    )
    for batch_id, batch in enumerate(batches):
        mart.apply(batch, batch_id)
    return mart.read()


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds from the landing zone through gold and return all 19 tables' row counts."""
    landing = _create_empty_landing(spark)
    warehouse = Warehouse.scratch(spark)
    restore_jobs = (_restore_listing_files, _restore_census_files)
    run_concurrently(
        spark, (partial(job, spark, data_dir, landing) for job in restore_jobs)
    )
    refresh.refresh_warehouse(landing, warehouse)
    return warehouse.row_counts()


def resume_warehouse_refresh(
    spark: SparkSession, data_dir: str, cutoff_date: date = LOAD_CUTS[-1]
) -> DataFrame:
    """Refresh once, stop a second refresh before gold, rerun it and return the listing counts."""
    landing = _create_empty_landing(spark)
    warehouse = Warehouse.scratch(spark)
    _restore_census_files(spark, data_dir, landing)
    initial_feed, full_feed = replay.build_cumulative_snapshots(
        read_feed(spark, data_dir), "landed_at", [cutoff_date]
    )
    refresh.refresh_warehouse(landing, warehouse, initial_feed)
    refresh.refresh_silver(landing, warehouse, full_feed)
    refresh.refresh_warehouse(landing, warehouse, full_feed)
    return warehouse.table("gold", "listing_count").read()


def daily_run_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on both services' responses and return the property details mart."""
    warehouse = Warehouse.scratch(spark)
    refresh.daily_run(
        read_documents(spark, data_dir, "listing_responses"),
        read_documents(spark, data_dir, "census_responses"),
        _create_empty_landing(spark),
        warehouse,
    )
    return warehouse.table("gold", "property_details").read()


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = HIGH_RENT_OFFER
) -> DataFrame:
    """Run SQL on `listing_history` and `census_rows`. The default query covers high-rent areas."""
    return views.sql_over_views(
        spark,
        statement,
        listing_history=read_history(spark, data_dir),
        census_rows=read_census(spark, data_dir),
    )


def sorted_listing_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full history, globally sorted, with each row's position."""
    history = read_history(spark, data_dir)
    return export.export_sorted(
        history, output_dir or make_scratch_path(spark, "export")
    )


def _create_empty_landing(spark: SparkSession) -> LandingZone:
    return LandingZone(make_scratch_path(spark, "landing"))


def _restore_listing_files(
    spark: SparkSession, data_dir: str, landing: LandingZone
) -> None:
    land_append(read_documents(spark, data_dir, "listing_lines"), landing.listings)


def _restore_census_files(
    spark: SparkSession, data_dir: str, landing: LandingZone
) -> None:
    lines = read_capture(spark, data_dir, "census_landing")
    land_files(lines, landing.census, under=["metric"])


def _import_existing_store(spark: SparkSession, data_dir: str) -> PartitionedTable:
    table = Warehouse.scratch(spark).silver_listings()
    table.replace(read_store(spark, data_dir))
    return table


def _load_silver_incrementally(
    spark: SparkSession, data_dir: str, cutoff_dates: Sequence[date], period_column: str
) -> DataFrame:
    table = Warehouse.scratch(spark).silver_listings(period_column)
    for snapshot in replay.build_cumulative_snapshots(
        read_feed(spark, data_dir), "landed_at", cutoff_dates
    ):
        silver.load_listings(weekly_history(snapshot, period_column), table)
    return table.read()


def _publish_mart(mart_name: str, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    gold.publish(warehouse, mart_name, df)
    return gold.sort_mart(mart_name, warehouse.table("gold", mart_name).read())
