"""Agency dimension, market share and agent sales reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verandah.functions.dates import period_start
from verandah.functions.text import folded, non_blank
from verandah.listings.history import RECORD_ORDER, URL, with_numeric_agency
from verandah.operators.moments import exact_mean
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize


def agency_dimension(records_df: DataFrame) -> DataFrame:
    """Return one row per numeric agency ID with its latest non-blank name and profile URL."""

    def latest_non_null(col_name: str) -> Column:
        sort_key = F.when(F.isnotnull(col_name), F.struct(*RECORD_ORDER))
        return F.max_by(col_name, sort_key).alias(col_name)

    attribute_cols = ("agency_name", "agency_profile_page_url")
    valid_df = require_not_null(with_numeric_agency(records_df), "agency_id")
    cleaned_df = valid_df.withColumns(
        {name: non_blank(name) for name in attribute_cols}
    )
    # Agencies have few name and URL variants, so this yields about one row per agency and fetch.
    fetches_df = cleaned_df.groupBy("agency_id", *attribute_cols, "execution_time").agg(
        F.max("record_id").alias("record_id")
    )
    current_df = fetches_df.groupBy("agency_id").agg(
        *map(latest_non_null, attribute_cols),
        F.count_distinct(F.lower("agency_name")).alias("name_count"),
        F.min("execution_time").alias("first_seen"),
        F.max("execution_time").alias("last_seen"),
    )
    listing_counts_df = valid_df.groupBy("agency_id").agg(
        F.count_distinct(URL).alias("listing_count")
    )
    return current_df.join(listing_counts_df, "agency_id").select(
        "agency_id",
        *attribute_cols,
        "name_count",
        "listing_count",
        "first_seen",
        "last_seen",
    )


def market_share(sales_df: DataFrame, leaders: int = 10) -> DataFrame:
    """Return the top agencies by sale count per state and quarter. Ties share a rank."""
    market_keys = ["state", "quarter_start"]
    cleaned_df = sales_df.select(
        F.upper(non_blank("state")).alias("state"),
        period_start("execution_time", "quarter").alias("quarter_start"),
        F.upper(non_blank("agency_name")).alias("agency_name"),
        "price",
    )
    by_agency = require_not_null(cleaned_df, "state", "agency_name").groupBy(
        *market_keys, "agency_name"
    )
    agencies_df = materialize(
        by_agency.agg(
            F.count("*").alias("sale_count"), exact_mean("price").alias("mean_price")
        )
    )
    rank = F.rank().over(Window.partitionBy(*market_keys).orderBy(F.desc("sale_count")))
    top_df = agencies_df.withColumn("agency_rank", rank).filter(
        F.col("agency_rank") <= leaders
    )
    totals_df = agencies_df.groupBy(*market_keys).agg(
        F.sum("sale_count").alias("market_size")
    )
    shares_df = top_df.join(totals_df, market_keys).selectExpr(
        "*", "sale_count / market_size AS share"
    )
    return shares_df.drop("market_size")


def agent_league(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales by agency and agent, splitting each sale's price equally among its agents."""
    agent_names = F.array_remove(
        F.array_distinct(F.transform(F.split("agent", ","), folded)), ""
    )
    teams_df = sales_df.select(
        folded("agency_name").alias("agency_name"), "price", agent_names.alias("names")
    )
    agent_sales_df = teams_df.withColumn("team_size", F.array_size("names")).selectExpr(
        "agency_name", "price", "team_size", "explode(names) AS agent_name"
    )
    return agent_sales_df.groupBy("agency_name", "agent_name").agg(
        F.count("*").alias("sale_count"),
        F.expr("count_if(team_size = 1) AS solo_count"),
        F.expr("sum(price / team_size) AS credited_value"),
    )
