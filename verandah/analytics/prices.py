"""Sale price statistics by location, property type and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verandah.functions.dates import period_start
from verandah.functions.geo import has_valid_coordinates
from verandah.functions.text import non_blank, upper_code
from verandah.listings.history import URL
from verandah.operators.clipping import sigma_clip
from verandah.operators.joins import enrich
from verandah.operators.moments import exact_sum
from verandah.operators.quantiles import exact_quantiles
from verandah.operators.ranking import top_per_key
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize

SEGMENT = ("state", "suburb", "property_type")


def median_prices(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `sale_count` and the exact `median_price` per key."""
    medians = exact_quantiles(sales, keys, "price", median_price=0.5)
    return medians.selectExpr(*keys, "count AS sale_count", "median_price")


def rollup(sales: DataFrame) -> DataFrame:
    """Roll up counts and prices over `SEGMENT`; `depth` is the number of grouping keys in use."""
    # A rollup replicates its input once per level, so pre-aggregate to the finest grain first.
    segment_stats = (
        _normalise_codes(sales, SEGMENT)
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("count"),
            exact_sum("price").alias("sum"),
            F.min("price").alias("min"),
            F.max("price").alias("max"),
        )
    )
    levels = segment_stats.rollup(*SEGMENT).agg(
        (len(SEGMENT) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("count").alias("sale_count"),
        (F.sum("sum").cast("double") / F.sum("count")).alias("mean_price"),
        F.min("min").alias("min_price"),
        F.max("max").alias("max_price"),
    )
    return levels.select(
        "depth", *SEGMENT, "sale_count", "mean_price", "min_price", "max_price"
    )


def quartiles(sales: DataFrame) -> DataFrame:
    """Compute exact price quartiles per `SEGMENT`, which are robust to mistyped prices."""
    quantiles = {"lower_quartile": 0.25, "median_price": 0.5, "upper_quartile": 0.75}
    segments = exact_quantiles(
        _normalise_codes(sales, SEGMENT), SEGMENT, "price", **quantiles
    )
    return segments.selectExpr(*SEGMENT, "count AS sale_count", *quantiles)


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly medians per state and type, with month-on-month and year-on-year ratios."""
    keys = ("state", "property_type")
    dated = _normalise_codes(sales, keys).withColumn(
        "month_start", period_start("execution_time", "month")
    )
    month_number = 12 * F.year("month_start") + F.month("month_start")
    by_month = Window.partitionBy(*keys).orderBy(month_number)

    def lag_ratio(lag: int) -> Column:
        return F.col("median_price") / F.max("median_price").over(
            by_month.rangeBetween(-lag, -lag)
        )

    medians = median_prices(dated, [*keys, "month_start"])
    return medians.withColumns(
        {"month_ratio": lag_ratio(1), "year_ratio": lag_ratio(12)}
    )


def compare_to_trailing_mean(sales: DataFrame, days: int = 90) -> DataFrame:
    """Compare each sale price with its postcode's mean over the preceding `days`."""
    dated = materialize(
        require_not_null(sales, "postcode").select(
            URL, "postcode", F.to_date("execution_time").alias("sale_date"), "price"
        )
    )
    # The window slides over daily totals, so even the busiest postcode has one row per day.
    by_day = Window.partitionBy("postcode").orderBy(F.unix_date("sale_date"))
    trailing_window = by_day.rangeBetween(-days, -1)
    daily = dated.groupBy("postcode", "sale_date").agg(
        F.count("*").alias("count"), exact_sum("price").alias("sum")
    )
    count = F.sum("count").over(trailing_window)
    trailing_stats = daily.select(
        "postcode",
        "sale_date",
        F.zeroifnull(count).alias("prior_count"),
        (F.sum("sum").over(trailing_window).cast("double") / count).alias("prior_mean"),
    )
    return enrich(dated, trailing_stats, ["postcode", "sale_date"]).selectExpr(
        *dated.columns, "prior_count", "prior_mean", "price / prior_mean AS price_ratio"
    )


def dearest_by_suburb(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` highest-priced sales per suburb and year."""
    keys = ("state", "suburb")
    normalised = sales.withColumns({name: F.upper(non_blank(name)) for name in keys})
    dated = require_not_null(normalised, *keys).withColumn(
        "sale_year", F.year("execution_time")
    )
    top = top_per_key(
        dated, [*keys, "sale_year"], [F.desc("price"), URL], count, "price_rank"
    )
    return top.select(
        *keys, "sale_year", "price_rank", URL, "price", "property_type", "bedrooms"
    )


def find_outliers(
    sales: DataFrame, factor: float = 5.0, min_peers: int = 5
) -> DataFrame:
    """Find sales priced over `factor` times above or below their postcode and type's median."""
    peer_keys = ["postcode", "property_type"]
    valid_sales = materialize(
        require_not_null(sales, *peer_keys).select(URL, *peer_keys, "price")
    )
    medians = median_prices(valid_sales, peer_keys).filter(
        F.col("sale_count") >= min_peers
    )
    price = F.col("price").cast("double")
    median = F.col("median_price")
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    flagged = enrich(valid_sales, medians, peer_keys, "inner").select(
        *valid_sales.columns,
        F.expr("sale_count AS peer_count"),
        median,
        direction.alias("direction")
    )
    return require_not_null(flagged, "direction")


def clipped_means(sales: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the mean price per postcode after iterative sigma clipping removes all outliers."""
    clipped = sigma_clip(sales, ["postcode"], "price", sigmas)
    return clipped.withColumnsRenamed({"mean": "mean_price", "sweeps": "rounds"})


def aggregate_by_grid_cell(sales: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Compute each grid cell's count and median, and its 3x3 neighbourhood's count and mean."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    located = sales.filter(has_valid_coordinates(latitude, longitude)).select(
        F.floor(latitude * cells_per_degree).cast("int").alias("y"),
        F.floor(longitude * cells_per_degree).cast("int").alias("x"),
        "price",
    )
    cells = exact_quantiles(located, ["y", "x"], "price", median=0.5)
    offsets = F.explode(F.lit([-1, 0, 1]))
    neighbourhoods = (
        cells.withColumn("dy", offsets)
        .withColumn("dx", offsets)
        .groupBy(F.expr("y + dy AS cell_y"), F.expr("x + dx AS cell_x"))
        .agg(
            F.expr("max(count) FILTER (WHERE dy = 0 AND dx = 0) AS sale_count"),
            F.expr("max(median) FILTER (WHERE dy = 0 AND dx = 0) AS median_price"),
            F.sum("count").alias("area_count"),
            (F.sum("sum").cast("double") / F.sum("count")).alias("area_mean_price"),
        )
    )
    return require_not_null(neighbourhoods, "sale_count")


def _normalise_codes(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    return sales.withColumns({name: upper_code(name) for name in columns})
