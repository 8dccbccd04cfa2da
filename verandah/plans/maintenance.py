"""Detect and repair drift in the incrementally loaded silver listings table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah import schemas
from verandah.listings.history import HISTORY_KEY, RECORD_ORDER, with_numeric_agency
from verandah.operators.joins import join_on
from verandah.operators.merge import (
    high_water_mark,
    merge_with_actions,
    get_affected_partitions,
)
from verandah.operators.ranking import aggregate_by_key
from verandah.operators.shaping import flatten_struct
from verandah.plans.silver import get_pending_listings
from verandah.sources.scratch import materialize
from verandah.sources.tables import PartitionedTable


def catch_up(history_df: DataFrame, silver_table: PartitionedTable) -> DataFrame:
    """Upsert history from silver's latest week onwards. Return all rows with their merge action."""
    return merge_with_actions(
        silver_table, get_pending_listings(history_df, silver_table), HISTORY_KEY
    )


def merge_history(history_df: DataFrame, silver_table: PartitionedTable) -> DataFrame:
    """Upsert all history, including late and missed rows. Return all rows with their action."""
    return merge_with_actions(
        silver_table, with_numeric_agency(history_df), HISTORY_KEY
    )


def backfill(
    history_df: DataFrame,
    silver_table: PartitionedTable,
    start_date: date,
    end_date: date,
) -> None:
    """Rebuild from history only the partitions whose `week_start` is in the inclusive date range.

    Existing partitions in the range that have no history rows are emptied.
    """
    in_range_df = history_df.filter(F.col("week_start").between(start_date, end_date))
    rebuilt_df = materialize(
        with_numeric_agency(in_range_df).select(*silver_table.schema.names)
    )
    existing_weeks = {
        week for week in silver_table.partitions() if start_date <= week <= end_date
    }
    silver_table.replace_partitions(rebuilt_df)
    for week in existing_weeks - get_affected_partitions(rebuilt_df, silver_table):
        silver_table.replace_partition(week, rebuilt_df.limit(0))


def repair(silver_table: PartitionedTable) -> DataFrame:
    """Keep the latest row per key, rewriting only the partitions that contain duplicates.

    Returns the deduplicated rows, with the number of duplicates dropped per key in `removed_rows`.
    """
    value_cols = [name for name in silver_table.schema.names if name not in HISTORY_KEY]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*RECORD_ORDER)).alias("row")
    duplicate_count = (F.count("*") - 1).alias("removed_rows")
    aggregated_df = aggregate_by_key(
        silver_table.read(), HISTORY_KEY, latest_row, duplicate_count
    )
    deduped_df = materialize(flatten_struct(aggregated_df, "row"))
    if affected_weeks := get_affected_partitions(
        deduped_df.filter("removed_rows > 0"), silver_table
    ):
        silver_table.replace_partitions(
            deduped_df.filter(F.col(silver_table.partition_by).isin(*affected_weeks))
        )
    return deduped_df


def reconcile(silver_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return keys that differ between silver and a rebuilt history, with their `stored_rows` count.

    `status` is the first match among `missing` (not in silver), `extra` (only in silver),
    `repeated` (duplicated in silver) and `changed` (a listing field differs).
    """
    value_struct = F.struct(
        *(name for name in schemas.LISTING_FIELDS if name not in HISTORY_KEY)
    )
    actual_df = aggregate_by_key(
        silver_df,
        HISTORY_KEY,
        F.count("*").alias("stored_rows"),
        F.any_value(value_struct).alias("have"),
    )
    expected_df = with_numeric_agency(history_df).select(
        *HISTORY_KEY, value_struct.alias("want")
    )
    comparison_df = join_on(
        actual_df, expected_df, HISTORY_KEY, "full", nulls_match=True
    ).selectExpr(
        *HISTORY_KEY,
        """CASE WHEN have IS NULL THEN 'missing'
                WHEN want IS NULL THEN 'extra'
                WHEN stored_rows > 1 THEN 'repeated'
                WHEN have <> want THEN 'changed' END AS status""",
        "coalesce(stored_rows, 0) AS stored_rows",
    )
    return comparison_df.filter(F.isnotnull("status"))


def drift_by_week(silver_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Count `reconcile` mismatches per week and flag the weeks that need a backfill.

    The next incremental load only upserts rows from silver's latest week onwards. It does not
    update earlier weeks or delete rows.
    """
    latest_week = high_water_mark(silver_df, "week_start")
    statuses = ("missing", "changed", "repeated", "extra")
    count_exprs = (
        F.expr(f"count_if(status = '{status}') AS {status}_keys") for status in statuses
    )
    weekly_counts_df = (
        reconcile(silver_df, history_df).groupBy("week_start").agg(*count_exprs)
    )
    is_before_latest_week = (
        F.lit(False) if latest_week is None else F.col("week_start") < latest_week
    )
    needs_deletes = F.expr("repeated_keys + extra_keys > 0")
    return weekly_counts_df.withColumn(
        "needs_backfill", is_before_latest_week | needs_deletes
    )
