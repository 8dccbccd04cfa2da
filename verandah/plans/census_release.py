"""Apply a new census release to an existing warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.census.decoding import decode_by_name
from verandah.census.figures import RESPONSE_ORDER, census_rows
from verandah.census.messages import is_message, parse_cube
from verandah.codes import MEDIAN_METRICS, METRICS
from verandah.operators.joins import enrich
from verandah.operators.ranking import dedup_by_key
from verandah.operators.shaping import union_by_name
from verandah.plans import bronze, gold, silver
from verandah.plans.warehouse import Warehouse
from verandah.sources.scratch import materialize

log = logging.getLogger(__name__)


def apply_release(responses_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite each metric's rows from its latest message and return the changed postcodes.

    Metrics without a message keep their rows. Property details are recomputed only for postcodes
    whose values changed. They are written before the census tables used for change detection, so
    the next run can complete an interrupted one.
    """
    known_metrics_df = responses_df.filter(
        F.col("metric").isin([metric.name for metric in METRICS])
    )
    messages_df = known_metrics_df.filter(is_message(F.col("body")))
    latest_df = materialize(dedup_by_key(messages_df, ["metric"], RESPONSE_ORDER))
    released_metrics = {row.metric for row in latest_df.select("metric").collect()}
    release_df = materialize(census_rows(decode_by_name(parse_cube(latest_df, "body"))))
    median_dfs = {
        metric: (
            release_df.filter(F.col("metric") == metric.name)
            if metric.name in released_metrics
            else warehouse.table("bronze", metric.bronze_table).read()
        )
        for metric in MEDIAN_METRICS
    }
    combined_table = warehouse.table("silver", "census_combined")
    new_combined_df = materialize(silver.census_combined(median_dfs))
    changed_postcodes_df = materialize(
        find_changed_postcodes(combined_table.read(), new_combined_df)
    )

    if changed_count := changed_postcodes_df.count():
        details_table = warehouse.table("gold", "property_details")
        listings_df = enrich(
            warehouse.silver_listings().read(),
            changed_postcodes_df,
            ["postcode"],
            "semi",
        )
        unchanged_df = enrich(
            details_table.read(), changed_postcodes_df, ["postcode"], "anti"
        )
        details_table.replace(
            unchanged_df.unionByName(
                gold.property_details(listings_df, new_combined_df)
            )
        )
    bronze.load_census_rows(
        release_df, warehouse, [m for m in METRICS if m.name in released_metrics]
    )
    silver.load_census_metrics(warehouse)
    combined_table.replace(new_combined_df)
    log.info(
        "census release: metrics=%d, restated_postcodes=%d",
        len(released_metrics),
        changed_count,
    )
    return changed_postcodes_df


def find_changed_postcodes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return postcodes where the row count for any combination of medians has changed."""
    signed_df = union_by_name(
        [before_df.withColumn("sign", F.lit(-1)), after_df.withColumn("sign", F.lit(1))]
    )
    grouped = signed_df.groupBy(
        "postcode", *(metric.column for metric in MEDIAN_METRICS)
    )
    diff_df = grouped.agg(F.sum("sign").alias("surplus")).filter("surplus != 0")
    return diff_df.select("postcode").distinct()
