"""Parse SDMX-JSON messages into cubes.

A valid message is one complete JSON object whose `data` field is an object. It contains a list of
dimensions, each with its own code list, and a sparse map of observations. An observation key, such
as `0:17:0:2:0`, has one index into each dimension's code list.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.functions import json_text
from verandah.functions.evaluation import evaluate_once
from verandah.functions.text import matches

CUBE = "cube"

_MESSAGE_FIELDS = """
    meta: struct<id: string>,
    data: struct<
        dataSets: array<struct<observations: map<string, variant>>>,
        structure: struct<
            name: string,
            dimensions: struct<observation: array<struct<
                id: string, values: array<struct<id: string, name: string>>>>>>>"""


def parse_cube(df: DataFrame, json_col: str, member: str | None = None) -> DataFrame:
    """Replace a JSON string column with the `cube` struct, which is null for invalid messages.

    If the message is wrapped in an envelope, `member` names the field that holds it. The cube has
    `message_id`, `title`, `data_set_count`, `dimensions` and the first data set's `observations`.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    quoted_df = df.select(
        *passthrough_cols,
        json_text.quote_leading_numbers(F.col(json_col)).alias("_text"),
    )
    parsed_df = quoted_df.select(*passthrough_cols, _message(member).alias("_message"))
    return parsed_df.select(*passthrough_cols, _cube().alias(CUBE))


def is_message(text: Column) -> Column:
    """Check whether the text is a valid message without building its cube."""
    return json_text.parse_object(text, "data: struct<>")["data"].isNotNull()


def passthrough_columns(cubes: DataFrame) -> list[str]:
    """Return the non-cube columns, which identify the source and are kept on every derived row."""
    return [name for name in cubes.columns if name != CUBE]


def with_measure(observations_df: DataFrame) -> DataFrame:
    """Replace `entry` with `measure` (the original numeric text) and `value` (cast to double).

    The measure is the entry's first element if it is a number, quoted or not, and null otherwise.
    """
    extracted_df = observations_df.withColumn(
        "entry", F.try_variant_get("entry", "$[0]", "string")
    )
    measure = F.when(matches("entry", json_text.NUMBER_PATTERN), F.col("entry"))
    return extracted_df.withColumns(
        {"measure": measure, "value": measure.cast("double")}
    ).drop("entry")


def summarise_messages(cubes: DataFrame) -> DataFrame:
    """Return a validity flag for each input row, plus metadata and counts for valid messages."""
    return cubes.selectExpr(
        *passthrough_columns(cubes),
        "cube IS NOT NULL AS is_message",
        "cube.message_id",
        "cube.title",
        "cube.data_set_count",
        "array_size(cube.dimensions) AS dimension_count",
        "array_join(cube.dimensions.id, ',') AS dimension_ids",
        "bigint(array_size(cube.observations)) AS observation_count",
    )


def explode_observations(cubes: DataFrame) -> DataFrame:
    """Explode cubes to one row per observation without decoding the keys."""
    observations = F.inline("cube.observations").alias("observation_key", "entry")
    return with_measure(cubes.select(*passthrough_columns(cubes), observations))


def dimension_dictionary(cubes: DataFrame) -> DataFrame:
    """Return one row per dimension code, with the position and index used in observation keys."""
    passthrough_cols = passthrough_columns(cubes)
    dimensions_df = cubes.select(
        *passthrough_cols,
        F.posexplode("cube.dimensions").alias("dimension_position", "dimension"),
    )
    codes_df = dimensions_df.selectExpr(
        *passthrough_cols,
        "dimension_position",
        "dimension.id AS dimension_id",
        "dimension.values",
    ).select(
        *passthrough_cols,
        "dimension_position",
        "dimension_id",
        F.posexplode("values").alias("code_index", "code"),
    )
    return codes_df.selectExpr(
        *passthrough_cols,
        "dimension_position",
        "code_index",
        "dimension_id",
        "code.id AS code_id",
        "code.name AS label",
    )


@cache
def _message(member: str | None) -> Column:
    text = F.col("_text")
    if member is None:
        return evaluate_once(json_text.parse_object(text, _MESSAGE_FIELDS))
    return evaluate_once(
        json_text.parse_object(text, f"`{member}`: struct<{_MESSAGE_FIELDS}>")[member]
    )


@cache
def _cube() -> Column:
    observations = F.expr("map_entries(get(_message.data.dataSets, 0).observations)")
    entries = json_text.deduplicate_entries(observations)
    cube = F.struct(
        F.expr("_message.meta.id AS message_id"),
        F.expr("_message.data.structure.name AS title"),
        F.expr("coalesce(array_size(_message.data.dataSets), 0) AS data_set_count"),
        F.expr(
            "coalesce(_message.data.structure.dimensions.observation, array()) AS dimensions"
        ),
        F.coalesce(entries, F.array()).alias("observations"),
    )
    return evaluate_once(F.when(F.isnotnull("_message.data"), cube))
