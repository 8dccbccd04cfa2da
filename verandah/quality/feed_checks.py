"""Volume, timeliness and content checks for listing records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verandah.codes import AGE, MEDIAN_METRICS
from verandah.functions.dates import period_start, seconds_between
from verandah.functions.text import folded, matches, non_blank
from verandah.listings.history import HISTORY_KEY, URL, weekly_history, with_week
from verandah.operators.joins import enrich
from verandah.operators.shaping import require_not_null


def row_count_audit(records: DataFrame) -> DataFrame:
    """Count the rows landed per week and how many were dropped, superseded or kept in bronze."""
    dedup_key = F.when(F.isnotnull("postcode"), F.struct(URL, "result"))
    weekly_counts = records.groupBy(
        period_start("execution_time", "week").alias("week_start")
    ).agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.count("postcode").alias("rows_with_postcode"),
        F.count_distinct(dedup_key).alias("kept_rows"),
    )
    return weekly_counts.selectExpr(
        "*",
        "landed_rows - rows_with_postcode AS dropped_rows",
        "rows_with_postcode - kept_rows AS superseded_rows",
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile nulls, blanks, padding, spelling variants and length per text column in one scan."""
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    value_counts = (
        df.unpivot([], text_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table is still profiled.
    placeholder_rows = df.sparkSession.sql(
        "SELECT explode(:names) AS column_name, string(NULL) AS value, 0L AS count",
        {"names": F.lit(text_columns)},
    )
    return (
        value_counts.unionByName(placeholder_rows)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(trim(value) = '', count, 0)) AS blank_count"),
            F.expr("sum(IF(trim(value) NOT IN ('', value), count, 0)) AS padded_count"),
            F.count("value").alias("distinct_count"),
            F.count_distinct(folded("value")).alias("folded_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def find_late_rows(records: DataFrame) -> DataFrame:
    """Find late-arriving records that a nightly load skips as older than silver's high-water mark.

    `would_win` flags records that survive deduplication, so silver is incorrect without them.
    """
    valid_records = with_week(require_not_null(records, "postcode"))
    dated_records = valid_records.withColumn("landed_on", F.to_date("landed_at"))
    # This unpartitioned window processes only one row per calendar day.
    prior_days_window = Window.orderBy("landed_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_max_weeks = dated_records.groupBy("landed_on").agg(
        F.max("week_start").alias("newest")
    )
    high_water_marks = daily_max_weeks.select(
        "landed_on", F.max("newest").over(prior_days_window).alias("mark")
    )
    late_records = (
        enrich(dated_records, high_water_marks, ["landed_on"], "inner")
        .filter("week_start < mark")
        .withColumn("days_late", F.datediff("landed_on", "execution_time"))
        .select("record_id", *HISTORY_KEY, "mark", "days_late")
        .distinct()
    )
    history_ids = weekly_history(records).select(
        "record_id", F.lit(True).alias("would_win")
    )
    return late_records.join(history_ids, "record_id", "left").fillna(
        {"would_win": False}
    )


def daily_sync_health(records: DataFrame) -> DataFrame:
    """Report fetches, records, redeliveries and delay per city and day, filling in missing days."""
    delay = F.floor(seconds_between(F.col("execution_time"), F.col("landed_at"))).cast(
        "bigint"
    )
    fetch_stats = records.groupBy(folded("city").alias("city"), "execution_time").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("record_id").alias("record_count"),
        F.max(delay).alias("delay"),
    )
    daily_stats = fetch_stats.groupBy(
        "city", F.to_date("execution_time").alias("day")
    ).agg(
        F.count("*").alias("fetch_count"),
        F.sum("record_count").alias("record_count"),
        F.expr("sum(row_count - record_count) AS redelivered"),
        F.max("delay").alias("delay"),
    )
    next_day = F.lead("day").over(Window.partitionBy("city").orderBy("day"))
    with_gaps = daily_stats.withColumn(
        "quiet_days", F.zeroifnull(F.datediff(next_day, "day") - 1)
    )
    gap_filled = with_gaps.selectExpr("*", "explode(sequence(0, quiet_days)) AS gap")
    return gap_filled.selectExpr(
        "city",
        "date_add(day, gap) AS fetch_date",
        "IF(gap = 0, fetch_count, 0) AS fetch_count",
        "IF(gap = 0, record_count, 0) AS record_count",
        "IF(gap = 0, redelivered, 0) AS redelivered",
        "IF(gap = 0, delay, NULL) AS max_delay_seconds",
        "gap AS days_since_fetch",
    )


def propose_postcodes(records: DataFrame) -> DataFrame:
    """Propose the suburb's most frequent postcode for each record that is missing one."""
    location_keys = ("state", "suburb")
    normalised = records.withColumns(
        {name: F.lower(non_blank(name)) for name in location_keys}
    )
    valid_records = require_not_null(normalised, *location_keys).filter(
        matches("postcode", "[0-9]{4}")
    )
    postcode_counts = valid_records.groupBy(*location_keys, "postcode").agg(
        F.count_distinct("record_id").alias("cast")
    )
    top_postcodes = postcode_counts.groupBy(*location_keys).agg(
        F.min_by("postcode", F.struct(-F.col("cast"), "postcode")).alias(
            "proposed_postcode"
        ),
        F.max("cast").alias("votes"),
        (F.max("cast") / F.sum("cast")).alias("vote_share"),
    )
    missing_postcode_df = (
        normalised.filter(F.isnull("postcode"))
        .select("record_id", URL, *location_keys)
        .distinct()
    )
    return enrich(missing_postcode_df, top_postcodes, location_keys).drop(
        *location_keys
    )


def census_join_audit(history: DataFrame, census: DataFrame) -> DataFrame:
    """Report match status and fan-out per postcode for the property details mart's census join."""
    other_columns = [metric.column for metric in MEDIAN_METRICS if metric != AGE]
    census_counts = census.groupBy("postcode").agg(
        *(F.count_if(F.col("metric") == m.name).alias(m.column) for m in MEDIAN_METRICS)
    )
    listing_counts = history.groupBy("postcode").agg(F.count("*").alias("listing_rows"))
    fan_out_expr = " * ".join(
        [AGE.column, *(f"greatest({name}, 1)" for name in other_columns)]
    )
    joined_counts = listing_counts.join(census_counts, "postcode", "left").selectExpr(
        "*",
        f"coalesce({AGE.column}, 0) AS age_rows",
        f"greatest({fan_out_expr}, 1) AS fan_out",
    )
    return joined_counts.selectExpr(
        "postcode",
        "listing_rows",
        "age_rows",
        "fan_out",
        "listing_rows * fan_out AS detail_rows",
        f"""CASE WHEN age_rows = 0 THEN 'unmatched'
                 WHEN fan_out > 1 THEN 'multiplied'
                 WHEN 0 IN ({", ".join(other_columns)}) THEN 'incomplete'
                 ELSE 'matched' END AS status""",
    )
