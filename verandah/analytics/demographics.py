"""Analytics that join listings and sales to census figures by postcode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.analytics.prices import median_prices
from verandah.census.decoding import sound
from verandah.census.figures import (
    RESPONSE_ORDER,
    metric_figures,
    postcode_figures,
    state_abbreviation,
    pivot_by_state,
)
from verandah.codes import INCOME, METRICS
from verandah.functions.text import upper_code
from verandah.listings.history import URL
from verandah.operators.as_of import as_of_join
from verandah.operators.joins import enrich
from verandah.operators.quantiles import with_quantile_bands
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize

WEEKS_PER_YEAR = 52
MONTHS_PER_YEAR = 12


def with_one_census_match(history: DataFrame, census: DataFrame) -> DataFrame:
    """Join each listing-week to a single set of census figures for its postcode.

    If a postcode spans several states, prefer the listing's state and fall back to the first
    state alphabetically.
    """
    figures = F.struct(
        F.col("state").alias("census_state"), *(metric.column for metric in METRICS)
    )
    candidate = F.struct(F.isnull("state").alias("unnamed"), figures.alias("figures"))
    per_state = pivot_by_state(census).groupBy(
        "postcode", state_abbreviation().alias("code")
    )
    # The map has at most one entry per state abbreviation.
    lookup = (
        per_state.agg(F.min(candidate).alias("candidate"))
        .groupBy("postcode")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(code, candidate.figures))) AS by_state"
            ),
            F.expr("min(candidate).figures AS fallback"),
        )
    )
    state_match = F.try_element_at("by_state", upper_code("state"))
    listing_cols = ("record_id", URL, "postcode", "price")
    enriched = enrich(
        history.select(*listing_cols, "state"), lookup, ["postcode"]
    ).withColumns(
        {
            "state_matched": state_match.isNotNull(),
            "match": F.coalesce(state_match, "fallback"),
        }
    )
    return enriched.select(
        *listing_cols,
        "match.census_state",
        "state_matched",
        *(f"match.{m.column}" for m in METRICS),
    )


def affordability(sales: DataFrame, census: DataFrame) -> DataFrame:
    """Compute each postcode's median price and its income, rent, mortgage and household ratios."""
    medians = median_prices(require_not_null(sales, "postcode"), ["postcode"])
    yearly_income = f"{WEEKS_PER_YEAR} * median_income"
    return medians.join(postcode_figures(census), "postcode", "left").selectExpr(
        *medians.columns,
        f"try_divide(median_price, {yearly_income}) AS price_to_income",
        f"try_divide({WEEKS_PER_YEAR} * rent_payment, median_price) AS gross_yield",
        f"try_divide({MONTHS_PER_YEAR} * mortgage_payment, {yearly_income}) AS mortgage_burden",
        "try_divide(1000 * sale_count, households) AS sales_per_1000_households",
    )


def price_by_income_decile(sales: DataFrame, census: DataFrame) -> DataFrame:
    """Compute the sale count and median price per decile of postcodes ranked by family income."""
    incomes = metric_figures(census.filter(F.col("metric") == INCOME.name)).filter(
        "figure > 0"
    )
    deciles = materialize(
        with_quantile_bands(incomes, ["metric"], "figure", bands=10, name="decile")
    )
    decile_stats = deciles.groupBy("decile").agg(
        F.count("*").alias("postcode_count"),
        F.min("figure").alias("min_income"),
        F.max("figure").alias("max_income"),
    )
    sales_with_decile = enrich(
        sales.select("postcode", "price"), deciles, ["postcode"], "inner"
    )
    medians = median_prices(sales_with_decile, ["decile"])
    return decile_stats.join(medians, "decile", "left").fillna({"sale_count": 0})


def price_correlation(sales: DataFrame, census: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of postcode figures with log price, per state and metric."""
    log_prices = require_not_null(sales, "state").select(
        upper_code("state").alias("state"),
        "postcode",
        F.log("price").alias("log_price"),
    )
    pairs = enrich(log_prices, metric_figures(census), ["postcode"], "inner")
    # `corr` fails on a constant column; return NULL in that case instead.
    correlation = F.expr(
        """IF(min(figure) < max(figure) AND min(log_price) < max(log_price),
              try_divide(covar_pop(figure, log_price), stddev_pop(figure) * stddev_pop(log_price)),
              NULL) AS correlation"""
    )
    return pairs.groupBy("state", "metric").agg(
        F.count("*").alias("pair_count"), correlation
    )


def with_rent_as_of_sale(sales: DataFrame, decoded_rents: DataFrame) -> DataFrame:
    """Add the postcode's latest published rent as of each sale, and the resulting gross yield."""
    rents = (
        require_not_null(sound(decoded_rents), "value")
        .groupBy("postcode", *RESPONSE_ORDER)
        .agg(F.avg("value").alias("weekly_rent"))
    )
    facts = sales.select(URL, "postcode", "execution_time", "price")
    return as_of_join(
        facts, rents, ["postcode"], "execution_time", RESPONSE_ORDER
    ).selectExpr(
        *facts.columns,
        "response_id",
        "weekly_rent",
        f"{WEEKS_PER_YEAR} * weekly_rent / price AS gross_yield",
    )
