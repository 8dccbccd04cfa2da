"""How listings appear, change and leave the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verandah.functions.dates import period_start
from verandah.functions.text import folded, upper_code
from verandah.listings.history import RECORD_ORDER, URL, is_sold
from verandah.operators.ranking import aggregate_by_key
from verandah.operators.sequences import (
    next_value,
    with_window_measures,
    previous_value,
    sum_before,
    total,
)
from verandah.operators.shaping import require_not_null
from verandah.operators.skew import find_hot_keys


def listing_lifecycle(records: DataFrame) -> DataFrame:
    """Return one row per listing with its first and last observations and first sale time."""
    order = F.struct(*RECORD_ORDER)
    priced_order = F.when(F.isnotnull("price"), order)
    return aggregate_by_key(
        _select_listing_records(records).distinct(),
        [URL],
        F.min("execution_time").alias("first_seen"),
        F.max("execution_time").alias("last_seen"),
        F.min_by("result", order).alias("first_result"),
        F.max_by("result", order).alias("last_result"),
        F.count("*").alias("sightings"),
        F.size(_weeks_seen()).cast("bigint").alias("weeks_seen"),
        F.min_by("price", priced_order).alias("first_price"),
        F.max_by("price", priced_order).alias("last_price"),
        F.min(F.when(is_sold(), F.col("execution_time"))).alias("sold_at"),
    )


def listing_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging consecutive records with the same result and price."""
    observations = _select_listing_records(records)
    one = F.lit(1)
    hot_keys = find_hot_keys(observations, [URL])
    state = F.struct("result", "price")
    ordered = with_window_measures(
        observations.distinct(),
        [URL],
        RECORD_ORDER,
        hot_keys,
        state_before=previous_value(state),
        place=sum_before(one),
        places=total(one),
    )
    versions = with_window_measures(
        ordered.filter(~state.eqNullSafe(F.col("state_before"))).drop("state_before"),
        [URL],
        RECORD_ORDER,
        hot_keys,
        earlier_versions=sum_before(one),
        successor=next_value(F.struct("execution_time", "place")),
    )
    return versions.selectExpr(
        URL,
        "int(earlier_versions + 1) AS version",
        "result",
        "price",
        "execution_time AS valid_from",
        "successor.execution_time AS valid_to",
        "coalesce(successor.place, places) - place AS sightings",
    )


def result_transitions(records: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration in days of transitions between result codes."""
    # A duplicate record sorts next to its original and has the same result, so adds no transition.
    observations = require_not_null(_select_listing_records(records), "result").drop(
        "price"
    )
    previous = previous_value(F.struct("result", "execution_time"))
    lagged = with_window_measures(observations, [URL], RECORD_ORDER, before=previous)
    transition_keys = (
        F.expr("before.result AS from_result"),
        F.expr("result AS to_result"),
    )
    transitions = lagged.filter("result <> before.result")
    transition_stats = transitions.groupBy(*transition_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(URL).alias("listings"),
        F.avg(F.datediff("execution_time", "before.execution_time")).alias("mean_days"),
    )
    total_outgoing = F.sum("transitions").over(Window.partitionBy("from_result"))
    return transition_stats.withColumn("share", F.col("transitions") / total_outgoing)


def weekly_snapshot_changes(records: DataFrame) -> DataFrame:
    """Count week-over-week listing changes per city: added, returned, continuing and gone."""
    observations = require_not_null(records, URL).withColumn("city", folded("city"))
    sorted_weeks = F.sort_array(_weeks_seen()).alias("weeks")
    listing_weeks = aggregate_by_key(
        observations, ["city", URL], sorted_weeks
    ).selectExpr(
        "city",
        """inline(transform(weeks, (week, i) -> struct(
               week,
               CASE WHEN i = 0 THEN 'added'
                    WHEN get(weeks, i - 1) = week - 7 THEN 'continuing'
                    ELSE 'returned' END AS arrival,
               get(weeks, i + 1) IS DISTINCT FROM week + 7 AS leaves)))""",
    )
    changes = listing_weeks.selectExpr(
        "city",
        "stack(2, week, arrival, IF(leaves, week + 7, NULL), 'gone') AS (week_start, change)",
    )
    change_types = ("added", "returned", "continuing", "gone")
    return (
        require_not_null(changes, "week_start")
        .groupBy("city", "week_start")
        .agg(
            F.expr("count_if(change <> 'gone') AS listed"),
            *(
                F.expr(f"count_if(change = '{change}') AS {change}")
                for change in change_types
            ),
        )
    )


def weekly_outcomes(listings: DataFrame, area: Column, name: str) -> DataFrame:
    """Count listings `reported` with a result and those that `sold`, per area and `week_start`."""
    reported = require_not_null(listings.withColumn(name, area), URL, "result", name)
    outcomes = reported.groupBy(name, "week_start", URL).agg(
        F.bool_or(is_sold()).alias("sold")
    )
    return outcomes.groupBy(name, "week_start").agg(
        F.count("*").alias("reported"), F.count_if("sold").alias("sold")
    )


def weekly_clearance_rate(history: DataFrame) -> DataFrame:
    """Compute the weekly and rolling four-week share of reported listings that sold, per state."""
    four_weeks = (
        Window.partitionBy("state")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return weekly_outcomes(history, upper_code("state"), "state").withColumns(
        {
            "clearance_rate": F.col("sold") / F.col("reported"),
            "four_week_rate": F.sum("sold").over(four_weeks)
            / F.sum("reported").over(four_weeks),
        }
    )


def _select_listing_records(records: DataFrame) -> DataFrame:
    return require_not_null(records, URL).select(URL, *RECORD_ORDER, "result", "price")


def _weeks_seen() -> Column:
    # The set is bounded by the number of calendar weeks, however many records a listing has.
    return F.collect_set(period_start("execution_time", "week"))
