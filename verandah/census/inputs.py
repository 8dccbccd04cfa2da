"""Readers for the census data in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from verandah.census.figures import census_rows, decode_landing
from verandah.census.messages import parse_cube
from verandah.codes import METRICS, Metric
from verandah.sources.captures import read_capture, read_documents


def read_census(
    spark: SparkSession, data_dir: str, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Read the current census rows for the given metrics from the captured landing folder."""
    return census_rows(
        decode_landing(read_capture(spark, data_dir, "census_landing"), metrics)
    )


def read_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all captured census responses and parse each body into a cube."""
    return parse_cube(read_documents(spark, data_dir, "census_responses"), "body")
