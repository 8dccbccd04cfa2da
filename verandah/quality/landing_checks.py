"""Data-quality checks for captured responses and the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.census.messages import summarise_messages, is_message, parse_cube
from verandah.codes import KNOWN_CITIES, METRICS
from verandah.functions import json_text
from verandah.functions.dates import as_instant
from verandah.listings.records import DECLARED_MEMBERS, parse_lines, parse_responses
from verandah.operators.joins import enrich
from verandah.operators.ranking import first_record_per_source
from verandah.sources.landing import PAYLOAD

_FIELD_KEYS = ("field_name", "json_type")


def profile_payload_schema(
    lines: DataFrame, payload_field: str = PAYLOAD, counted: bool = False
) -> DataFrame:
    """Return the line count and the first and last file for each payload field and JSON type.

    Set `counted` for pre-aggregated lines: `copies`, `first_file`, `last_file` replace `file_path`.
    """
    fields = F.inline(json_text.member_types(F.col("line"), payload_field)).alias(
        *_FIELD_KEYS
    )
    if counted:
        field_counts = lines.select("copies", "first_file", "last_file", fields)
    else:
        per_file = (
            lines.select("file_path", fields).groupBy(*_FIELD_KEYS, "file_path").count()
        )
        field_counts = per_file.selectExpr(
            *_FIELD_KEYS,
            "count AS copies",
            "file_path AS first_file",
            "file_path AS last_file"
        )
    return field_counts.groupBy(*_FIELD_KEYS).agg(
        F.sum("copies").alias("line_count"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
        # `mode` makes Spark use hash-based aggregation; string min/max alone would sort every row.
        F.mode(F.col("field_name").isin(*DECLARED_MEMBERS)).alias("declared"),
    )


def validate_lines(lines: DataFrame, payload_field: str = PAYLOAD) -> DataFrame:
    """Parse the lines and add the first `reason`, if any, that excludes each from silver."""
    return parse_lines(lines, payload_field).selectExpr(
        "*",
        """CASE WHEN fault IS NOT NULL THEN fault
                WHEN postcode IS NULL THEN 'no_postcode'
                WHEN execution_time IS NULL THEN 'bad_time' END AS reason""",
    )


def get_rejected_lines(lines: DataFrame, payload_field: str = PAYLOAD) -> DataFrame:
    """Return the lines that cannot be loaded into silver, each with its rejection `reason`."""
    return (
        validate_lines(lines, payload_field)
        .select(*lines.columns, "reason")
        .filter(F.isnotnull("reason"))
    )


def listing_response_audit(responses: DataFrame) -> DataFrame:
    """Report each response's `status` and how many elements a sync would ingest and skip."""
    flagged = responses.withColumns(
        {
            "answered": F.isnotnull("body"),
            "known_city": F.trim("city").isin(*KNOWN_CITIES),
        }
    )
    return parse_responses(flagged).selectExpr(
        "response_id",
        "city",
        "fetched_at",
        "known_city",
        """CASE WHEN NOT answered THEN 'no_answer'
                WHEN elements IS NULL THEN 'not_an_array'
                WHEN array_size(elements) = 0 THEN 'empty'
                ELSE 'usable' END AS status""",
        "coalesce(array_size(array_compact(elements)), 0) AS record_count",
        "coalesce(array_size(filter(elements, e -> e IS NULL)), 0) AS skipped_count",
    )


def census_landing_inventory(
    lines: DataFrame, responses: DataFrame, payload_field: str = PAYLOAD
) -> DataFrame:
    """List each census landing file with its content counts, `role` and `is_stale` flag.

    The warehouse reads only each metric's `current` file, so a `leftover` file that sorts after
    it is ignored even if it is newer. Files for unknown metrics are `unused`. A file is stale if
    the captured responses contain a newer message for its metric.
    """
    timestamped = lines.selectExpr(
        "*", "from_json(line, 'emitted_at bigint').emitted_at AS emitted_at"
    )
    by_file = summarise_messages(
        parse_cube(timestamped, "line", payload_field)
    ).groupBy("metric", "file_path")
    file_stats = by_file.agg(
        F.count("*").alias("line_count"),
        F.count_if("is_message").alias("message_count"),
        F.zeroifnull(F.sum("observation_count")).alias("observation_count"),
        F.expr("max(emitted_at) FILTER (WHERE is_message) AS emitted_at"),
    )
    first_files = first_record_per_source(lines, "metric").selectExpr(
        "metric", "file_path AS first_file"
    )
    messages = responses.filter(is_message(F.col("body")))
    latest_fetches = messages.groupBy("metric").agg(
        F.max("fetched_at").alias("newest_fetched_at")
    )

    role = (
        F.when(~F.col("metric").isin([metric.name for metric in METRICS]), "unused")
        .when(F.expr("file_path = first_file"), "current")
        .otherwise("leftover")
    )
    latest_fetch_ms = F.unix_millis(as_instant(F.col("newest_fetched_at")))
    is_stale = F.coalesce(
        latest_fetch_ms > F.col("emitted_at"), latest_fetch_ms.isNotNull()
    )
    inventory = enrich(
        file_stats, first_files.join(latest_fetches, "metric", "left"), ["metric"]
    )
    status_columns = {"role": role, "is_stale": is_stale}
    return inventory.withColumns(status_columns).drop("first_file", "emitted_at")
