"""Data-quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from verandah.census.inputs import read_census
from verandah.codes import KNOWN_CITIES, MEDIAN_METRICS
from verandah.listings.history import URL
from verandah.listings.inputs import read_history
from verandah.operators.shaping import find_unknown_values
from verandah.quality import feed_checks, landing_checks
from verandah.sources.captures import read_capture, read_documents, read_feed
from verandah.sources.scratch import make_scratch_path
from verandah.sources.tables import write_new_table


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of landed payloads and flag those declared in the schema."""
    return landing_checks.profile_payload_schema(
        read_documents(spark, data_dir, "listing_lines")
    )


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed lines excluded from silver to a quarantine table, with the reason."""
    rejected = landing_checks.get_rejected_lines(
        read_documents(spark, data_dir, "listing_lines")
    )
    quarantine_df = rejected.select("line_id", "file_path", "reason", "line")
    return write_new_table(quarantine_df, make_scratch_path(spark, "quarantine"))


def listing_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each captured listing response is usable and how many records it yields."""
    responses = read_documents(spark, data_dir, "listing_responses")
    return landing_checks.listing_response_audit(responses)


def census_landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each census landing file is read by the warehouse and whether it is stale."""
    lines = read_capture(spark, data_dir, "census_landing")
    responses = read_documents(spark, data_dir, "census_responses")
    return landing_checks.census_landing_inventory(lines, responses)


def reject_unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records requested for a city outside the allow-list; empty if the check passes."""
    unknown_city_df = find_unknown_values(
        read_feed(spark, data_dir), "city", KNOWN_CITIES
    )
    return unknown_city_df.select("record_id", "city", "execution_time", URL)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed row counts per week: redelivered, dropped, superseded or kept."""
    return feed_checks.row_count_audit(read_feed(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the feed."""
    return feed_checks.profile_text_columns(read_feed(spark, data_dir))


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving records that a nightly incremental load would miss."""
    return feed_checks.find_late_rows(read_feed(spark, data_dir))


def daily_sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetch counts, record counts and ingestion delay per city and day."""
    return feed_checks.daily_sync_health(read_feed(spark, data_dir))


def recover_missing_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose postcodes for the records that bronze drops because their postcode is null."""
    return feed_checks.propose_postcodes(read_feed(spark, data_dir))


def census_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the census join's match status and fan-out for each listing postcode."""
    census = read_census(spark, data_dir, MEDIAN_METRICS)
    return feed_checks.census_join_audit(read_history(spark, data_dir), census)
