"""Census queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.census import decoding, figures, messages
from verandah.census.inputs import read_census, read_cubes
from verandah.sources.scratch import materialize, make_scratch_path
from verandah.sources.tables import write_new_table

_OBSERVATION = ("response_id", "observation_key")


def parse_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each captured response with a validity flag, message metadata and counts."""
    return messages.summarise_messages(read_cubes(spark, data_dir).drop("fetched_at"))


def explode_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all messages to one row per observation without decoding the keys."""
    observations_df = messages.explode_observations(read_cubes(spark, data_dir))
    return observations_df.select(*_OBSERVATION, "metric", "value")


def dimension_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's code lists as an index-to-label lookup table."""
    return messages.dimension_dictionary(
        read_cubes(spark, data_dir).drop("metric", "fetched_at")
    )


def decode_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the state, postcode and value of valid observations, locating dimensions by id."""
    return _stored_observations(decoding.decode_by_name(read_cubes(spark, data_dir)))


def decode_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode state, postcode and value by fixed position in five- and six-dimension messages."""
    return _stored_observations(
        decoding.decode_by_position(read_cubes(spark, data_dir))
    )


def decode_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every dimension's code and label for each observation, regardless of cube layout."""
    return decoding.decode_all_dimensions(
        read_cubes(spark, data_dir).drop("metric", "fetched_at")
    )


def validate_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses and observations that cannot be decoded, with the failure reason."""
    invalid_df = decoding.decode_by_name(read_cubes(spark, data_dir)).filter(
        F.isnotnull("fault")
    )
    return invalid_df.selectExpr(*_OBSERVATION, "metric", "fault AS reason")


def nest_as_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export valid observations as JSON Lines, with each document keyed by postcode."""
    valid_df = decoding.sound(decoding.decode_by_name(read_cubes(spark, data_dir)))
    nested_df = decoding.nest_as_json(valid_df)
    documents_df = materialize(
        nested_df.select(*_OBSERVATION, "postcode", "state", "value", "document")
    )
    documents_df.select("document").write.text(
        output_dir or make_scratch_path(spark, "census-documents")
    )
    return documents_df


def census_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that the statistics service revised between consecutive fetches."""
    decoded_df = decoding.decode_by_name(read_cubes(spark, data_dir))
    return figures.find_revisions(figures.response_figures(decoded_df))


def census_wide_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot all five metrics into columns, with exactly one row per state and postcode."""
    return figures.pivot_by_state(read_census(spark, data_dir))


def _stored_observations(decoded_df: DataFrame) -> DataFrame:
    """Write valid observations and log rejected row counts in a single pass over the messages."""
    decode_metrics = decoding.count_decode_outcomes(decoded_df)
    valid_df = decoding.sound(decode_metrics.rows).select(
        *_OBSERVATION, *figures.CELL_KEY, "value"
    )
    stored_df = write_new_table(
        valid_df, make_scratch_path(decoded_df.sparkSession, "census-observations")
    )
    decode_metrics.report("census decoding")
    return stored_df
