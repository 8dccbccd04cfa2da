"""Entry points that run the streaming jobs on the captured datasets in a data directory.

Each function replays a dataset as deliveries split at the `cutoffs` dates. The job processes one
delivery and stops, then resumes from its checkpoint when the next one arrives.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.census.figures import postcode_figures
from verandah.census.inputs import read_census
from verandah.codes import MEDIAN_METRICS
from verandah.listings.history import URL
from verandah.operators.skew import cluster_by
from verandah.plans.warehouse import Warehouse
from verandah.sources import replay
from verandah.sources.captures import read_capture, read_feed
from verandah.sources.landing import land_files, stream_lines
from verandah.sources.scratch import make_scratch_path
from verandah.sources.tables import write_new_table
from verandah.streaming.event_time import (
    CityActivityJob,
    ListingSessionsJob,
    SoldAfterUnsoldJob,
)
from verandah.streaming.routing import CensusEnrichmentJob, LandingRouter
from verandah.streaming.tables import (
    CensusFiguresJob,
    CurrentListingsJob,
    SilverListingsJob,
)

# Default dates at which a replayed stream stops and resumes.
DEFAULT_CUTOFF_DATES = (date(2023, 11, 15),)

_OBSERVATION_COLUMNS = ("record_id", "landed_at", "execution_time", "result", "price")
_LANDING_ORDER = ("landed_at", "record_id")


def stream_listings(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFF_DATES
) -> DataFrame:
    """Incrementally merge landed records into silver listings, including late-arriving records."""
    warehouse = Warehouse.scratch(spark)
    job = SilverListingsJob(
        warehouse.silver_listings(), make_scratch_path(spark, "silver-checkpoint")
    )
    _replay_by_arrival(read_feed(spark, data_dir), "landed_at", cutoffs, job.catch_up)
    return job.read().drop("record_id")


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route landed lines to the record and reject tables, and return the counts per file.

    The dataset has no arrival times, so the file whose path sorts last is the second delivery.
    """
    lines_df = read_capture(spark, data_dir, "listing_lines")
    landing_dir = make_scratch_path(spark, "landing")
    job = LandingRouter(spark, make_scratch_path(spark, "routed-lines"))
    is_first_delivery = F.col("file_path") < lines_df.agg(F.max("file_path")).first()[0]
    for delivery_df in (
        lines_df.filter(is_first_delivery),
        lines_df.filter(~is_first_delivery),
    ):
        land_files(cluster_by(delivery_df, ["file_path"]), landing_dir)
        job.catch_up(stream_lines(spark, landing_dir))
    return job.read()


def stream_current_listings(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFF_DATES
) -> DataFrame:
    """Maintain a table of each listing's latest state and last known price."""
    job = CurrentListingsJob(spark, make_scratch_path(spark, "current-listings"))
    records_df = read_feed(spark, data_dir).select(
        *_OBSERVATION_COLUMNS, URL, "postcode", "agency_name"
    )
    _replay_by_arrival(records_df, "landed_at", cutoffs, job.catch_up)
    return job.read()


def stream_city_activity(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFF_DATES
) -> DataFrame:
    """Count each city's records and sales in sliding 14-day windows."""
    job = CityActivityJob(spark, make_scratch_path(spark, "city-activity"))
    records_df = read_feed(spark, data_dir).select(*_OBSERVATION_COLUMNS, "city")
    _replay_by_arrival(
        records_df, "landed_at", cutoffs, job.catch_up, order=_LANDING_ORDER
    )
    return job.read()


def stream_listing_spells(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFF_DATES
) -> DataFrame:
    """Sessionize each listing's observations using a ten-day inactivity gap."""
    job = ListingSessionsJob(spark, make_scratch_path(spark, "listing-spells"))
    records_df = read_feed(spark, data_dir).select(*_OBSERVATION_COLUMNS, URL)
    _replay_by_arrival(
        records_df, "landed_at", cutoffs, job.catch_up, order=_LANDING_ORDER
    )
    return job.read()


def stream_sold_after_failing(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFF_DATES
) -> DataFrame:
    """Detect listings that sell within 60 days of being reported unsold."""
    job = SoldAfterUnsoldJob(spark, make_scratch_path(spark, "sold-after-failing"))
    _replay_by_arrival(
        read_feed(spark, data_dir).select(*_OBSERVATION_COLUMNS, URL),
        "landed_at",
        cutoffs,
        job.catch_up,
    )
    return job.read()


def stream_census_enrichment(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFF_DATES
) -> DataFrame:
    """Enrich incoming listing records with the census figures for their postcode."""
    base_dir = make_scratch_path(spark, "census-enrichment")
    census_df = postcode_figures(
        read_census(spark, data_dir, MEDIAN_METRICS), MEDIAN_METRICS
    )
    job = CensusEnrichmentJob(
        write_new_table(census_df, f"{base_dir}/figures"), base_dir
    )
    records_df = read_feed(spark, data_dir).select(
        *_OBSERVATION_COLUMNS, URL, "postcode"
    )
    _replay_by_arrival(records_df, "landed_at", cutoffs, job.catch_up)
    return job.read()


def stream_census_figures(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = DEFAULT_CUTOFF_DATES
) -> DataFrame:
    """Decode incoming census responses and keep the latest value for each cell."""
    job = CensusFiguresJob(spark, make_scratch_path(spark, "census-figures"))
    _replay_by_arrival(
        read_capture(spark, data_dir, "census_responses"),
        "fetched_at",
        cutoffs,
        job.catch_up,
    )
    return job.read()


def _replay_by_arrival(
    df: DataFrame,
    arrival_col: str,
    cutoffs: Sequence[date],
    run_job: Callable[[DataFrame], None],
    order: Sequence[str] = (),
) -> None:
    input_dir = make_scratch_path(df.sparkSession, "inbox")
    replay.replay_stream(
        replay.split_by_arrival(df, arrival_col, cutoffs), input_dir, run_job, order
    )
