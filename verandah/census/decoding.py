"""Decode observation keys into dimension labels.

Every message carries its own code lists, so keys are resolved within the message's row before
exploding. This avoids both a shuffle and copying the code lists for each observation.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.census.messages import passthrough_columns, with_measure
from verandah.functions import json_text
from verandah.functions.evaluation import evaluate_once
from verandah.operators.tally import ObservedMetrics

_IS_DIGITS = r"RLIKE r'\A[0-9]+\z'"
_KEY_PART_CHECKS = {
    "short_key": "{piece} IS NULL",
    "not_a_number": "{piece} NOT " + _IS_DIGITS,
    "out_of_range": "(try_cast({piece} AS int) < {size}) IS NOT TRUE",
}

MESSAGE_ERRORS = ("unreadable", "no_observations", "missing_dimension")
KEY_ERRORS = tuple(_KEY_PART_CHECKS)

# Source dimension id for each decoded column.
PLACE_DIMENSIONS = {"state": "STATE", "postcode": "REGION"}
# Usual positions of those dimensions, keyed by the message's dimension count.
PLACE_POSITIONS = {5: {"state": 3, "postcode": 1}, 6: {"state": 4, "postcode": 2}}

_LABELLED_OBSERVATIONS = """
    transform(observations, o -> struct(o.key, o.value, transform(axes, axis -> get(
        axis.codes,
        try_cast(substring_index(substring_index(o.key, ':', axis.at + 1), ':', -1) AS int)
    ).name)))"""


def decode_by_name(
    cubes: DataFrame, dimensions: Mapping[str, str] = PLACE_DIMENSIONS
) -> DataFrame:
    """Decode observation labels using the first dimension that matches each given id.

    Invalid rows are kept and flagged in `fault` (see `_decode`). Use `sound` to filter them out.
    """
    positions = {
        column: F.nullif(F.array_position("cube.dimensions.id", dimension_id), F.lit(0))
        - 1
        for column, dimension_id in dimensions.items()
    }
    return _decode(cubes, positions)


def decode_by_position(
    cubes: DataFrame, layouts: Mapping[int, Mapping[str, int]] = PLACE_POSITIONS
) -> DataFrame:
    """Decode like `decode_by_name`, but locate dimensions by fixed position instead of id."""
    dimension_count = F.array_size("cube.dimensions")
    positions = {
        column: F.coalesce(
            *(
                F.when(dimension_count == n, layout[column])
                for n, layout in layouts.items()
            )
        )
        for column in next(iter(layouts.values()))
    }
    return _decode(cubes, positions)


def sound(decoded_df: DataFrame) -> DataFrame:
    """Return the observations that decoded without errors."""
    return decoded_df.filter(F.isnull("fault")).drop("fault")


def count_decode_outcomes(decoded_df: DataFrame) -> ObservedMetrics:
    """Attach observed metrics that count valid rows and each error type."""
    error_counts = {
        name: F.expr(f"count_if(fault = '{name}')")
        for name in MESSAGE_ERRORS + KEY_ERRORS
    }
    return ObservedMetrics(
        decoded_df,
        faults=list(error_counts),
        sound=F.count_if(F.isnull("fault")),
        **error_counts,
    )


def decode_all_dimensions(cubes: DataFrame) -> DataFrame:
    """Return one row per observation and dimension, for keys with one valid part per dimension."""
    passthrough_cols = passthrough_columns(cubes)
    # `zip_with` pads the shorter array with nulls, so a key of the wrong length gets a null code.
    observations_df = cubes.selectExpr(
        *passthrough_cols,
        f"""inline(transform(cube.observations, o -> struct(
                o.key AS observation_key,
                o.value AS entry,
                zip_with(split(o.key, ':'), cube.dimensions, (piece, d) -> struct(
                    d.id AS dimension_id,
                    get(d.values, IF(piece {_IS_DIGITS}, try_cast(piece AS int), NULL)) AS code
                )) AS codes)))""",
    )
    valid_df = with_measure(
        observations_df.filter("forall(codes, c -> c.code IS NOT NULL)")
    )
    exploded_df = valid_df.select(
        *passthrough_cols,
        "observation_key",
        "value",
        F.posexplode("codes").alias("dimension_position", "c"),
    )
    return exploded_df.selectExpr(
        *passthrough_cols,
        "observation_key",
        "dimension_position",
        "c.dimension_id",
        "c.code.id AS code_id",
        "c.code.name AS label",
        "value",
    )


def nest_as_json(observations_df: DataFrame) -> DataFrame:
    """Add `document`, such as `{"0800":{"med_rent_weekly":410.0,"state":"Northern Territory"}}`.

    Observations without a postcode have no name to be filed under and are left out.
    """
    metric_json = json_text.build_object(
        (F.col("metric"), json_text.literal(F.col("value"))),
        (F.lit("state"), json_text.literal(F.col("state"))),
    )
    document = json_text.build_object((F.col("postcode"), metric_json))
    return observations_df.filter(F.isnotnull("postcode")).withColumn(
        "document", document
    )


def _decode(cubes: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
    """Return one row per observation with a label per `positions` entry, its measure and `fault`.

    `fault` is the first of `KEY_ERRORS` that applies to a requested key part, or null. A message
    with one of the `MESSAGE_ERRORS` yields a single row instead, with a null `observation_key`.
    """
    passthrough_cols = passthrough_columns(cubes)
    position_array = F.array(*positions.values()).cast("array<int>")
    # Each element of `axes` holds a requested dimension's position in the key and its code list.
    prepared_df = cubes.withColumn("wanted", position_array).selectExpr(
        *passthrough_cols,
        "cube.observations",
        "transform(wanted, at -> struct(at, get(cube.dimensions, at).values AS codes)) AS axes",
        """CASE WHEN cube IS NULL THEN 'unreadable'
                WHEN array_size(cube.observations) = 0 THEN 'no_observations'
                WHEN exists(wanted, at -> at IS NULL) THEN 'missing_dimension' END AS fault""",
    )
    # Only the lookup needs the code lists. Validate keys after the explode, where codegen applies.
    labelled_df = prepared_df.selectExpr(
        *passthrough_cols,
        "fault",
        "transform(axes, axis -> struct(axis.at, array_size(axis.codes) AS size)) AS _bounds",
        f"IF(fault IS NULL, {_LABELLED_OBSERVATIONS}, NULL) AS labelled",
    )
    observations = F.inline_outer("labelled").alias(
        "observation_key", "entry", "_labels"
    )
    exploded_df = labelled_df.select(
        *passthrough_cols, "fault", "_bounds", observations
    )
    decoded_df = exploded_df.withColumn(
        "_pieces", evaluate_once(F.split("observation_key", ":"))
    ).select(
        *passthrough_cols,
        "observation_key",
        *(
            F.get("_labels", index).alias(column)
            for index, column in enumerate(positions)
        ),
        "entry",
        F.coalesce("fault", *_key_errors(len(positions))).alias("fault"),
    )
    return with_measure(decoded_df)


def _key_errors(dimension_count: int) -> Iterator[Column]:
    """Yield a column per check and dimension, in `KEY_ERRORS` order: the error name or null."""
    for error_name, condition in _KEY_PART_CHECKS.items():
        for index in range(dimension_count):
            key_part = f"get(_pieces, _bounds[{index}].at)"
            code_count = f"_bounds[{index}].size"
            yield F.when(
                F.expr(condition.format(piece=key_part, size=code_count)), error_name
            )
