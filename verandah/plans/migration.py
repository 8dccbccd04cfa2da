"""Migrate an earlier deployment's silver listings table from the legacy schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah import schemas
from verandah.functions.dates import parse_iso_time
from verandah.listings.history import HISTORY_KEY, with_identifier, with_week
from verandah.operators.ranking import dedup_by_key
from verandah.operators.shaping import require_not_null
from verandah.operators.tally import Report, ObservedMetrics
from verandah.sources.tables import PartitionedTable


def migrate_silver(legacy_path: str, silver_table: PartitionedTable) -> Report:
    """Overwrite silver with converted, deduplicated legacy rows. The legacy table is not modified.

    The row with the latest `execution_time` is kept for each key. Legacy rows have no record ID,
    so ties go to the greater field values. Rows with unparseable timestamps cannot be assigned a
    week and are skipped. The report counts both removed duplicates and skipped rows.
    """
    legacy_df = silver_table.spark.read.schema(schemas.LEGACY_SILVER_LISTINGS).parquet(
        legacy_path
    )
    converted_df = legacy_df.select(
        *(
            F.col(schemas.camel_case(name)).alias(name)
            for name in schemas.LISTING_FIELDS
        ),
        "city",
        parse_iso_time(F.col("execution_time")).alias("execution_time"),
        F.lit(None).alias("record_id"),
    )
    metrics = ObservedMetrics(
        converted_df,
        faults=["unreadable_times"],
        unreadable_times=F.count_if(F.isnull("execution_time")),
        readable=F.count("execution_time"),
    )
    valid_df = with_week(require_not_null(metrics.rows, "execution_time"))
    deduped_df = dedup_by_key(
        valid_df, HISTORY_KEY, ["execution_time", *schemas.LISTING_FIELDS, "city"]
    )
    silver_table.replace(with_identifier(deduped_df))
    duplicate_count = metrics.result()["readable"] - silver_table.read().count()
    return metrics.report("silver migration", removed_repeats=duplicate_count)


def with_origin(silver_df: DataFrame) -> DataFrame:
    """Replace `record_id` with `origin`: `migrated` if the ID is null, otherwise `loaded`."""
    origin = F.when(F.isnull("record_id"), "migrated").otherwise("loaded")
    return silver_df.withColumn("origin", origin).drop("record_id")
