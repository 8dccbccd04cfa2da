"""Listing queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.functions import dates
from verandah.sources.captures import read_feed


def reporting_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ISO week and the Sunday that labels that week in reports."""
    fetch_date = F.to_date("execution_time").alias("fetch_date")
    records = read_feed(spark, data_dir).select("record_id", fetch_date).distinct()
    return records.withColumns(
        {
            "iso_year": dates.iso_year("fetch_date"),
            "week_of_year": F.weekofyear("fetch_date"),
            "reporting_sunday": dates.reporting_sunday("fetch_date").cast("string"),
        }
    )
