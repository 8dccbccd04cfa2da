"""Forecast weekly sales and clearance rate per city.

The market is strongly seasonal and the history is short, so a week's forecast is the smoothed sales
of the same week a year earlier, scaled by the last quarter's year-over-year growth. Small cities
are shrunk towards the market-wide forecast. With under a year of history, the forecast falls back
to the last quarter's mean. Weeks that were not fetched are treated as missing rather than zero, and
fetches with outlier dates are ignored. All windows have one row per week or per city.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verandah.functions.dates import period_start
from verandah.functions.text import folded
from verandah.listings.history import URL, is_sold
from verandah.operators.shaping import require_not_null
from verandah.sources.scratch import materialize

WEEKS_PER_QUARTER = 13
WEEKS_PER_YEAR = 52
# Smoothing weights for last year's weeks, keyed by offset from the forecast week.
SEASON_WEIGHTS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}
# Pseudo-count of listings used to smooth growth and clearance rate, which stabilises small cities.
PRIOR_LISTINGS = 50
# Annual sales at which a city's own forecast and the market forecast get equal weight.
PRIOR_SALES = 2_000
# Fetches further than this from all others are outliers, unless their volume is near a typical day's.
ISOLATED_FETCH_GAP = timedelta(days=7)
# Z-score for the central 80% of a normal distribution.
_Z_80 = 1.2816
# Z-score for the central 50%.
_Z_50 = 0.6745

_FORECAST_KEYS = ["origin", "city"]


def count_weekly_results(records: DataFrame) -> DataFrame:
    """Count newly `sold` listings and all newly `reported` outcomes per city and week.

    Unlike in the weekly history, a result that is still listed the next week is counted once.
    """
    outcomes = require_not_null(records, URL, "result").groupBy(
        folded("city").alias("city"), URL, is_sold().alias("sold")
    )
    first_reports = outcomes.agg(
        period_start(F.min("execution_time"), "week").alias("week_start")
    )
    return first_reports.groupBy("city", "week_start").agg(
        F.count("*").alias("reported"), F.count_if("sold").alias("sold")
    )


def forecast_sales(
    records: DataFrame, horizon_weeks: int = WEEKS_PER_QUARTER
) -> DataFrame:
    """Forecast sales (with an 80% interval) and clearance rate for the weeks after the last fetch."""
    results, last_day = _get_trimmed_results(records)
    forecast = _forecast(results, [last_day] if last_day else [], horizon_weeks)
    return forecast.drop("origin", "recent_mean", "recent_rate")


def backtest(
    records: DataFrame, horizon_weeks: int = WEEKS_PER_QUARTER, origins: int = 1
) -> DataFrame:
    """Compare forecasts with actuals per city and forecast `origin`.

    Origins are `horizon_weeks` apart, the latest one horizon before the end of the last full week.
    The `flat` errors are for a baseline that repeats the preceding quarter's average, and
    `range_coverage` is the share of weeks inside the prediction interval. Missing weeks are skipped.
    """
    results, last_day = _get_trimmed_results(records)
    end_dates = (
        [last_day - timedelta(days=last_day.isoweekday() % 7)] if last_day else []
    )
    origin_dates = [
        end - timedelta(weeks=horizon_weeks * (n + 1))
        for end in end_dates
        for n in range(origins)
    ]
    actuals = (
        _build_calendar(results, end_dates, 0)
        .select("city", "week_start", "reported", "sold")
        .dropna()
    )
    with_actuals = _forecast(results, origin_dates, horizon_weeks).join(
        actuals, ["city", "week_start"]
    )
    return with_actuals.groupBy("city", "origin").agg(
        F.expr("count(*) AS scored_weeks"),
        F.expr("sum(sold) AS actual_total"),
        F.expr("sum(forecast_sales) AS forecast_total"),
        F.expr("avg(abs(forecast_sales - sold)) AS weekly_error"),
        F.expr("avg(abs(recent_mean - sold)) AS flat_error"),
        F.expr("avg(int(sold BETWEEN sales_low AND sales_high)) AS range_coverage"),
        F.expr(
            "avg(abs(forecast_clearance_rate - try_divide(sold, reported))) AS rate_error"
        ),
        F.expr("avg(abs(recent_rate - try_divide(sold, reported))) AS flat_rate_error"),
    )


def _get_trimmed_results(records: DataFrame) -> tuple[DataFrame, date | None]:
    """Trim outlier fetch dates at both ends; return `count_weekly_results` and the last date kept."""
    day = F.to_date("execution_time")
    daily_counts = sorted(
        records.filter(F.year(day).between(1, 9998)).groupBy(day).count().collect()
    )
    clusters: list[list[tuple[date, int]]] = []
    for fetch_date, count in daily_counts:
        if not clusters or fetch_date - clusters[-1][-1][0] > ISOLATED_FETCH_GAP:
            clusters.append([])
        clusters[-1].append((fetch_date, count))
    # Use the record-weighted mean of the daily counts, which small outlier days barely affect.
    typical_count = sum(n**2 for _, n in daily_counts) / max(
        1, sum(n for _, n in daily_counts)
    )
    valid_days = [
        d
        for cluster in clusters
        if 2 * sum(n for _, n in cluster) >= typical_count
        for d, _ in cluster
    ]
    first_day = min(valid_days, default=None)
    last_day = max(valid_days, default=None)
    return (
        materialize(
            count_weekly_results(records.filter(day.between(first_day, last_day)))
        ),
        last_day,
    )


def _build_calendar(
    results: DataFrame, origins: Sequence[date], horizon_weeks: int
) -> DataFrame:
    """Build a weekly date spine per city up to each origin's horizon, with nulls for missing counts.

    A week is treated as missing if it is incomplete, has too few results to have been fetched, or
    follows an unfetched week and so includes its results. A city with no valid weeks keeps its counts.
    """
    by_city = Window.partitionBy(*_FORECAST_KEYS)
    by_market = Window.partitionBy("origin", "week_start")
    origin_week = period_start("origin", "week")
    with_origins = results.withColumn(
        "origin", F.explode(F.lit(list(origins)).cast("array<date>"))
    )
    history = with_origins.filter("week_start <= origin")
    calendar = (
        history.groupBy(*_FORECAST_KEYS)
        .agg(
            (F.datediff(F.min("week_start"), origin_week) / 7)
            .cast("int")
            .alias("first")
        )
        .withColumn("weeks_ahead", F.explode(F.sequence("first", F.lit(horizon_weeks))))
        .withColumn("week_start", F.date_add(origin_week, 7 * F.col("weeks_ahead")))
        .join(history, [*_FORECAST_KEYS, "week_start"], "left")
        .withColumn("usual", F.sum("reported").over(by_city) / (1 - F.col("first")))
        .withColumn(
            "activity",
            F.sum("reported").over(by_market) / F.sum("usual").over(by_market),
        )
    )
    # A gap has almost no results market-wide, or none in a city where several were expected.
    is_gap = F.expr(
        "coalesce(activity < 0.02 OR reported IS NULL AND usual * activity > 3, true)"
    )
    follows_gap = F.lag(is_gap, default=False).over(by_city.orderBy("week_start"))
    flagged = calendar.withColumn(
        "known", F.expr("week_start + 6 <= origin") & ~is_gap & ~follows_gap
    )
    keep_counts = F.col("known") | (
        ~F.bool_or("known").over(by_city) & F.isnotnull("reported")
    )
    return flagged.withColumns(
        {c: F.when(keep_counts, F.zeroifnull(c)) for c in ("reported", "sold")}
    )


def _forecast(
    results: DataFrame, origins: Sequence[date], horizon_weeks: int
) -> DataFrame:
    by_city = Window.partitionBy(*_FORECAST_KEYS)
    by_market = Window.partitionBy("origin", "week_start")
    by_week = by_city.orderBy("week_start")
    adjacent_sales = F.lag("sold").over(by_week) + F.lead("sold").over(by_week)
    # Second differencing removes the local seasonal trend. Scale by the Poisson standard deviation.
    second_diff = F.try_divide(
        2 * F.col("sold") - adjacent_sales, F.sqrt(4 * F.col("sold") + adjacent_sales)
    )
    lagged = _build_calendar(results, origins, horizon_weeks).withColumns(
        {
            "year_before": F.lag("sold", WEEKS_PER_YEAR).over(by_week),
            "season": _seasonal_mean("sold"),
            "season_reported": _seasonal_mean("reported"),
            "bend": F.abs(second_diff),
        }
    )

    def when_recent(
        column: str, condition: str = "true", lookback: int = WEEKS_PER_QUARTER
    ) -> Column:
        return F.expr(
            f"IF(weeks_ahead >= -{lookback} AND sold >= 0 AND {condition}, {column}, NULL)"
        )

    def sum_with_prior(
        column: str, condition: str = "true", prior: Column | int = 1
    ) -> Column:
        return (
            F.zeroifnull(F.sum(when_recent(column, condition)).over(by_city))
            + PRIOR_LISTINGS * prior
        )

    has_last_year = "year_before IS NOT NULL"
    # Damp growth by the fraction of the quarter's valid weeks that have a value a year earlier.
    coverage = F.zeroifnull(F.avg(when_recent(f"int({has_last_year})")).over(by_city))
    growth = (
        sum_with_prior("sold", has_last_year)
        / sum_with_prior("year_before", has_last_year)
    ) ** coverage
    historical_rate = F.try_divide(
        F.sum("sold").over(by_city), F.sum("reported").over(by_city)
    )
    city_forecasts = lagged.withColumns(
        {
            "own": F.col("season") * growth,
            "size": F.avg(when_recent("sold", lookback=WEEKS_PER_YEAR)).over(by_city),
            "recent_mean": F.coalesce(
                F.avg(when_recent("sold")).over(by_city), F.avg("sold").over(by_city)
            ),
            "recent_rate": sum_with_prior("sold", prior=historical_rate)
            / sum_with_prior("reported"),
            "scatter": F.greatest(F.median("bend").over(by_city) / _Z_50, F.lit(1)),
        }
    )

    market_size = F.sum(F.when(F.isnotnull("own"), F.col("size"))).over(by_market)
    top_down_forecast = F.try_divide(
        F.col("size") * F.sum("own").over(by_market), market_size
    )
    city_weight = (
        WEEKS_PER_YEAR * F.col("size") / (WEEKS_PER_YEAR * F.col("size") + PRIOR_SALES)
    )
    blended = city_weight * F.col("own") + (1 - city_weight) * top_down_forecast
    season_rate = F.try_divide(
        F.sum("season").over(by_market), F.sum("season_reported").over(by_market)
    )
    pooled = city_forecasts.withColumns(
        {"sales": F.coalesce(blended, "own", "recent_mean"), "season_rate": season_rate}
    )

    # Apply half of the market's rate change from a year earlier; the other half is treated as noise.
    seasonal_adjustment = (
        F.col("season_rate") - F.avg(when_recent("season_rate")).over(by_city)
    ) / 2
    rate = F.col("recent_rate") + F.zeroifnull(seasonal_adjustment)
    # The weeks used for the seasonal mean are noisy too, which adds this much relative variance.
    extra_variance = (
        sum(w**2 for w in SEASON_WEIGHTS.values()) / sum(SEASON_WEIGHTS.values()) ** 2
    )
    margin = _Z_80 * F.col("scatter") * F.sqrt((1 + extra_variance) * F.col("sales"))
    return pooled.select(
        *_FORECAST_KEYS,
        "week_start",
        "weeks_ahead",
        F.col("sales").alias("forecast_sales"),
        F.greatest(F.col("sales") - margin, F.lit(0)).alias("sales_low"),
        (F.col("sales") + margin).alias("sales_high"),
        F.when(rate < 0, 0)
        .when(rate > 1, 1)
        .otherwise(rate)
        .alias("forecast_clearance_rate"),
        "recent_mean",
        "recent_rate",
    ).filter("weeks_ahead > 0")


def _seasonal_mean(count: str) -> Column:
    """Return the weighted mean of the non-missing weeks around the same week a year earlier."""
    by_week = Window.partitionBy(*_FORECAST_KEYS).orderBy("week_start")
    lags = [
        (w, F.lag(count, WEEKS_PER_YEAR - offset).over(by_week))
        for offset, w in SEASON_WEIGHTS.items()
    ]
    return F.try_divide(
        sum(weight * F.zeroifnull(value) for weight, value in lags),
        sum(weight * value.isNotNull().cast("int") for weight, value in lags),
    )
