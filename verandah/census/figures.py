"""Census metrics by state and postcode, from the landing folder or the response archive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.census.decoding import decode_by_name, sound
from verandah.census.messages import parse_cube
from verandah.codes import METRICS, OTHER_STATE, STATE_ABBREVIATIONS, Metric
from verandah.functions.keys import row_hash
from verandah.functions.text import map_codes
from verandah.operators.ranking import first_record_per_source
from verandah.operators.sequences import with_window_measures, previous_value
from verandah.operators.shaping import require_not_null
from verandah.sources.landing import PAYLOAD
from verandah.sources.scratch import materialize

CELL_KEY = ("metric", "state", "postcode")
RESPONSE_ORDER = ("fetched_at", "response_id")


def state_abbreviation(state_col: str = "state") -> Column:
    """Map a census state name to its abbreviation."""
    return map_codes(F.col(state_col), STATE_ABBREVIATIONS, OTHER_STATE)


def decode_landing(
    lines_df: DataFrame,
    metrics: Sequence[Metric] = METRICS,
    payload_field: str = PAYLOAD,
) -> DataFrame:
    """Decode the first landed line of each metric, ignoring any leftover lines and files."""
    filtered_df = lines_df.filter(
        F.col("metric").isin([metric.name for metric in metrics])
    )
    first_lines_df = first_record_per_source(filtered_df, "metric").select(
        "metric", "line"
    )
    return decode_by_name(parse_cube(first_lines_df, "line", payload_field))


def census_rows(decoded_df: DataFrame) -> DataFrame:
    """Convert valid observations to warehouse rows with a hash key and truncated integer value."""
    truncated_value = F.expr("""IF(measure LIKE ANY ('%e%', '%E%'),
              try_cast(value AS bigint),
              try_cast(substring_index(measure, '.', 1) AS bigint))""")
    return sound(decoded_df).select(
        row_hash(*CELL_KEY, "measure").alias("row_key"),
        *CELL_KEY,
        truncated_value.alias("value"),
    )


def pivot_by_state(census_df: DataFrame) -> DataFrame:
    """Pivot to one row per state and postcode with the maximum value of each metric."""
    presence_flags = (f"max(int(metric = '{metric.name}'))" for metric in METRICS)
    return census_df.groupBy("state", "postcode").agg(
        *_aggregate_per_metric(F.max, METRICS),
        F.expr(f"{' + '.join(presence_flags)} AS metrics_present"),
    )


def postcode_figures(
    census_df: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return one row per postcode with each metric averaged across the states it spans."""
    by_postcode = require_not_null(census_df, "postcode").groupBy("postcode")
    return by_postcode.agg(*_aggregate_per_metric(F.avg, metrics))


def metric_figures(census_df: DataFrame) -> DataFrame:
    """Return `postcode_figures` in long format: one non-null `figure` per metric and postcode."""
    non_null_df = require_not_null(census_df, "postcode", "value")
    return non_null_df.groupBy("metric", "postcode").agg(F.avg("value").alias("figure"))


def response_figures(decoded_df: DataFrame) -> DataFrame:
    """Return the maximum `value` of the valid observations for each response and `CELL_KEY`."""
    return (
        sound(decoded_df)
        .groupBy(*CELL_KEY, *RESPONSE_ORDER)
        .agg(F.max("value").alias("value"))
    )


def find_revisions(figures_df: DataFrame) -> DataFrame:
    """Return the `response_figures` rows whose value changed since that cell's previous fetch."""
    previous = previous_value(F.struct("fetched_at", "value"))
    lagged_df = with_window_measures(
        materialize(figures_df), CELL_KEY, RESPONSE_ORDER, before=previous
    )
    return lagged_df.filter(
        "before IS NOT NULL AND value IS DISTINCT FROM before.value"
    ).selectExpr(
        *CELL_KEY,
        "response_id",
        "fetched_at",
        "before.fetched_at AS previous_fetched_at",
        "before.value AS old_value",
        "value AS new_value",
    )


def _aggregate_per_metric(
    agg_func: Callable[[Column], Column], metrics: Sequence[Metric]
) -> list[Column]:
    return [
        agg_func(F.expr(f"IF(metric = '{metric.name}', value, NULL)")).alias(
            metric.column
        )
        for metric in metrics
    ]
