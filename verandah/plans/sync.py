"""Ingestion of captured listing and census responses into the landing zone."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.census.figures import RESPONSE_ORDER
from verandah.census.messages import is_message
from verandah.codes import KNOWN_CITIES
from verandah.functions import json_text
from verandah.functions.evaluation import evaluate_once
from verandah.listings.records import ingest_array_responses, parse_responses
from verandah.operators.ranking import dedup_by_key
from verandah.operators.tally import Report, ObservedMetrics
from verandah.session import run_concurrently
from verandah.sources.landing import (
    PAYLOAD,
    LandingZone,
    envelope,
    land_append,
    land_overwrite,
)


def sync_listings(
    responses: DataFrame, landing: LandingZone, cities: Collection[str] = KNOWN_CITIES
) -> Report:
    """Append one line per listing in the responses to the landing directory.

    Responses that are not JSON arrays are skipped. Responses for unknown cities are still ingested,
    since their listings are valid. Both cases are counted in the returned report, and every
    response for an unknown city is logged to the `landing.unknown_cities` table.
    """
    is_unknown_city = ~F.trim("city").isin(*cities)
    observed = ObservedMetrics(
        parse_responses(responses),
        faults=["not_an_array", "unknown_city"],
        responses=F.count("*"),
        not_an_array=F.count_if(F.isnull("elements")),
        unknown_city=F.count_if(is_unknown_city),
    )
    unknown_city_df = responses.filter(is_unknown_city).select(
        "response_id", "city", "fetched_at"
    )
    write_jobs = [
        partial(
            land_append,
            ingest_array_responses(observed.rows, landing.payload),
            landing.listings,
        ),
        partial(unknown_city_df.write.parquet, landing.unknown_cities, mode="append"),
    ]
    run_concurrently(responses.sparkSession, write_jobs)
    return observed.report("listings sync", unknown_city_table=landing.unknown_cities)


def ingest_document_responses(
    messages: DataFrame, payload_field: str = PAYLOAD
) -> DataFrame:
    """Return the `metric` and landing `line` for each metric's latest response."""
    latest_responses = dedup_by_key(messages, ["metric"], RESPONSE_ORDER)
    fetched_at = F.col("fetched_at")
    line = envelope(
        json_text.strip_line_breaks(F.col("body")),
        F.col("response_id"),
        fetched_at,
        F.col("metric"),
        fetched_at.cast("string").alias("fetched_at"),
        member=payload_field,
    )
    return latest_responses.select("metric", line.alias("line"))


def sync_census(responses: DataFrame, landing: LandingZone) -> Report:
    """Overwrite each metric's landing partition with its latest valid message.

    Metrics without a valid message are left unchanged, so a failed fetch never erases good data.
    """
    observed = ObservedMetrics(
        responses.withColumn("is_message", evaluate_once(is_message(F.col("body")))),
        faults=["not_a_message"],
        responses=F.count("*"),
        not_a_message=F.count_if(~F.col("is_message")),
    )
    lines = ingest_document_responses(
        observed.rows.filter("is_message"), landing.payload
    )
    land_overwrite(lines, landing.census, by="metric")
    return observed.report("census sync")


def sync_feeds(
    listings: DataFrame, census: DataFrame, landing: LandingZone
) -> list[Report]:
    """Ingest the listing and census responses concurrently."""
    jobs = [
        partial(sync_listings, listings, landing),
        partial(sync_census, census, landing),
    ]
    return run_concurrently(listings.sparkSession, jobs)
