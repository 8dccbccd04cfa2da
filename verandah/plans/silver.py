"""Silver layer: incrementally loaded listing history and census tables for reporting."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah import schemas
from verandah.census.figures import state_abbreviation
from verandah.codes import AGE, MEDIAN_METRICS, METRICS, Metric
from verandah.functions.dates import reporting_sunday
from verandah.functions.keys import surrogate_key
from verandah.listings.history import HISTORY_KEY, URL, with_numeric_agency
from verandah.operators.joins import left_join_all
from verandah.operators.merge import merge_into, filter_from_high_water_mark
from verandah.plans.warehouse import Warehouse
from verandah.session import run_concurrently
from verandah.sources.tables import PartitionedTable, Table


def get_pending_listings(bronze: DataFrame, silver: PartitionedTable) -> DataFrame:
    """Return the bronze rows to merge: those at or after silver's high-water mark."""
    pending = filter_from_high_water_mark(
        bronze, silver.partition_by, silver.high_water_mark()
    )
    return with_numeric_agency(pending)


def load_listings(bronze: DataFrame, silver: PartitionedTable) -> None:
    """Incrementally upsert bronze listings into silver, creating the table on the first run.

    The cost scales with the latest periods rather than the full history. The trade-off is that
    late-arriving rows for earlier periods are skipped; `plans.maintenance` recovers those.
    """
    silver.create()
    merge_into(
        silver,
        get_pending_listings(bronze, silver),
        [URL, "result", silver.partition_by],
    )


def reset_slim_listings(history: DataFrame, warehouse: Warehouse) -> Table:
    """Drop silver listings, recreate it with the slim schema and load the history into it."""
    wide_table = warehouse.silver_listings()
    slim_table = Table(
        warehouse.spark, wide_table.path, schemas.SLIM_LISTINGS, wide_table.name
    )
    wide_table.create(replace=True)
    slim_table.create(replace=True)
    derived_columns = {
        "listing_sk": surrogate_key(*HISTORY_KEY),
        "listing_week_ending": reporting_sunday("execution_time"),
        "price": F.col("price").try_cast("int"),
        "insert_datetime": F.current_timestamp(),
    }
    slim_table.append(history.withColumns(derived_columns))
    return slim_table


def transform_census_metric(bronze: DataFrame, value_column: str) -> DataFrame:
    """Add the state abbreviation to one metric's rows and rename `value` to `value_column`."""
    return bronze.select(
        "state",
        state_abbreviation().alias("state_abbr"),
        "postcode",
        F.col("value").alias(value_column),
    )


def census_combined(
    bronze: Mapping[Metric, DataFrame], keys: Sequence[str] = ("postcode",)
) -> DataFrame:
    """Left join the other three median metrics onto the age rows, one column per metric.

    Joining on postcode alone fans a postcode that spans two states out to 16 rows, which existing
    reports expect. Add `state` to the join keys to get two rows.
    """
    other_metric_dfs = (
        bronze[metric].select(*keys, F.col("value").alias(metric.column))
        for metric in MEDIAN_METRICS
        if metric != AGE
    )
    combined = left_join_all(
        transform_census_metric(bronze[AGE], AGE.column), other_metric_dfs, keys
    )
    return combined.select(*schemas.SILVER["census_combined"].names)


def load_census_metrics(warehouse: Warehouse) -> None:
    """Overwrite the five per-metric silver census tables from bronze."""

    def load_metric(metric: Metric) -> None:
        bronze = warehouse.table("bronze", metric.bronze_table).read()
        silver = warehouse.table("silver", metric.silver_table)
        silver.replace(transform_census_metric(bronze, metric.silver_table))

    run_concurrently(
        warehouse.spark, (partial(load_metric, metric) for metric in METRICS)
    )


def load_census_combined(warehouse: Warehouse) -> None:
    """Overwrite the combined silver census table from bronze."""
    bronze = {
        m: warehouse.table("bronze", m.bronze_table).read() for m in MEDIAN_METRICS
    }
    warehouse.table("silver", "census_combined").replace(census_combined(bronze))


def load_census(warehouse: Warehouse) -> None:
    """Overwrite all six silver census tables from bronze."""
    jobs = (load_census_metrics, load_census_combined)
    run_concurrently(warehouse.spark, (partial(job, warehouse) for job in jobs))
