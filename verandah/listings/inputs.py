"""Read listing history and sales from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from verandah.listings.history import sales, weekly_history, with_identifier, with_week
from verandah.sources.captures import read_capture, read_feed


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full feed and return its weekly history."""
    return weekly_history(read_feed(spark, data_dir))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full feed and return its sales."""
    return sales(read_feed(spark, data_dir))


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver rows from a previous deployment and add the derived silver columns."""
    return with_identifier(with_week(read_capture(spark, data_dir, "listing_store")))
