"""Readers for the captured input datasets, each stored as a Parquet table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from verandah import schemas
from verandah.operators.shaping import flatten_struct


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured dataset using its schema from `schemas.CAPTURES`."""
    return spark.read.schema(schemas.CAPTURES[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured dataset of JSON documents into at least one partition per core.

    JSON compresses well, so a dataset that needs many cores to parse may fit in one file split.
    """
    documents_df = read_capture(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    if documents_df.rdd.getNumPartitions() >= num_cores:
        return documents_df
    return documents_df.repartition(num_cores, documents_df.columns[0])


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listing feed as flattened records, one per listing, fetch and delivery."""
    return flatten_struct(read_capture(spark, data_dir, "listing_feed"), "geo_location")
