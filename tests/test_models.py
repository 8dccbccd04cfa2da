"""Test the models against exact solutions and held-out data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import frame, record, records
from tests.support import as_tuples, assert_same_rows, connect_duckdb
from verandah import definitions
from verandah.analytics.properties import repeat_sales
from verandah.census.inputs import read_census
from verandah.listings.history import URL, sales, with_last_disclosed_price
from verandah.listings.inputs import read_sales
from verandah.models import (
    forecast,
    outcome,
    premium,
    price_index,
    queries,
    segments,
    valuation,
)
from verandah.models.equations import solve_least_squares
from verandah.models.ridge import fit_logistic, fit_ridge
from verandah.sources.captures import read_feed

CUTOFF_DATE = date(2024, 1, 1)


@pytest.fixture(scope="module")
def data_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture
def no_census(spark):
    return frame(spark, [], "metric string, postcode string, value long")


def table(data_dir, definition):
    with connect_duckdb(data_dir) as conn:
        return conn.sql(definitions.load(definition)).df()


def test_agency_premiums_match_exact_ridge_solution(spark, data_dir):
    sales_pdf = table(data_dir, "sales").dropna(subset=["agency_name", "postcode"])
    sales_pdf["agency"] = sales_pdf.agency_name.str.strip(" ").str.upper()
    sales_pdf = sales_pdf[sales_pdf.agency != ""]
    design = pd.get_dummies(sales_pdf[["agency", "postcode"]]).astype(float)
    log_prices = np.log(sales_pdf.price.astype(float))
    normal_matrix = design.T @ design + 10 * np.eye(design.shape[1])
    coefs = dict(
        zip(
            design.columns,
            np.linalg.solve(normal_matrix, design.T @ (log_prices - log_prices.mean())),
        )
    )
    expected = [
        (agency, count, math.exp(coefs[f"agency_{agency}"]))
        for agency, count in Counter(sales_pdf.agency).items()
    ]
    premiums_df = premium.estimate_agency_premiums(read_sales(spark, data_dir))
    assert_same_rows(premiums_df, expected, tolerance=1e-7)


def test_multi_block_least_squares_matches_exact_solution(spark):
    rng, term_names = np.random.default_rng(1), "abcd"
    design = rng.random((30, 4))
    labels = rng.random(30)
    weights = rng.random(30)
    rows = zip(([*zip(term_names, row)] for row in design), labels, weights)
    schema = (
        "terms array<struct<term: string, value: double>>, label double, weight double"
    )
    train_df = frame(spark, rows, schema)
    expected = np.linalg.solve(
        design.T * weights @ design + np.eye(4), design.T * weights @ labels
    )
    assert_same_rows(
        solve_least_squares(train_df, 1.0, block_entries=7),
        zip(term_names, expected.tolist()),
    )


def test_multi_block_solve_with_collinear_features_runs_few_spark_jobs(spark):
    rng = np.random.default_rng(3)
    agency_ids = rng.zipf(1.3, 2_000) % 150
    features_pdf = pd.DataFrame(
        {"id": agency_ids, "name": agency_ids, "city": agency_ids % 5}
    )
    design = pd.get_dummies(features_pdf.astype(str)).assign(intercept=1).astype(float)
    labels = rng.random(2_000) + np.sin(agency_ids)
    terms = (
        [(name, 1.0) for name in design.columns[row > 0]] for row in design.to_numpy()
    )
    schema = (
        "terms array<struct<term: string, value: double>>, label double, weight double"
    )
    train_df = frame(spark, zip(terms, labels, np.ones(2_000)), schema)
    normal_matrix = design.T @ design + 40 * np.diag(design.columns != "intercept")
    expected = np.linalg.solve(normal_matrix, design.T @ labels)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "several blocks")
    try:
        coefs_df = solve_least_squares(train_df, 40.0, block_entries=1_000)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(coefs_df, zip(design.columns, expected.tolist()), tolerance=1e-8)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("several blocks")) < 50
    )


@pytest.fixture(scope="module")
def homes():
    """Synthetic homes with nearly collinear suburb and postcode, which slows a naive solver."""
    rng = np.random.default_rng(2)
    postcodes = rng.zipf(1.3, 2_000) % 400
    homes_pdf = pd.DataFrame(
        {"postcode": postcodes, "suburb": postcodes // 2, "area": rng.random(2_000)}
    )
    homes_pdf["label"] = (
        13 + np.sin(postcodes) + homes_pdf.area + rng.normal(size=2_000)
    )
    dummies = pd.get_dummies(homes_pdf[["postcode", "suburb"]].astype(str))
    return homes_pdf, dummies.assign(one=1).astype(float)


def test_ridge_matches_exact_solution_with_one_coefficient_per_category(spark, homes):
    homes_pdf = homes[0]
    design = homes[1].assign(area=homes[0].area)
    normal_matrix = design.T @ design + np.diag(design.columns != "one")
    exact_coefs = pd.Series(
        np.linalg.solve(normal_matrix, design.T @ homes_pdf.label), design.columns
    )
    train_df = spark.createDataFrame(homes_pdf)
    model = fit_ridge(
        train_df, ["postcode", "suburb"], {"area": F.col("area")}, shrinkage=1.0
    )

    assert model.effects.count() == len(exact_coefs)
    unseen_df = frame(spark, [(-1, None, 0.0, 0.0)], train_df.schema)
    predictions = dict(
        as_tuples(
            model.predict(train_df.union(unseen_df)).select("label", "prediction")
        )
    )
    expected = dict(zip(homes_pdf.label, design @ exact_coefs)) | {
        0.0: exact_coefs["one"]
    }
    assert predictions == pytest.approx(expected, abs=1e-7)


def test_logistic_fit_converges_to_zero_gradient(spark, homes):
    homes_pdf = homes[0].assign(label=homes[0].label > 14)
    design = homes[1]
    model = fit_logistic(
        spark.createDataFrame(homes_pdf), ["postcode", "suburb"], penalty=8.0
    )
    coefs_by_term = {
        term.replace("=", "_"): coef for term, coef in as_tuples(model.effects)
    }
    coefs = pd.Series(coefs_by_term).rename({"intercept": "one"})[design.columns]
    residuals = 1 / (1 + np.exp(-design @ coefs)) - homes_pdf.label
    assert (
        abs(design.T @ residuals + 8.0 * coefs * (design.columns != "one")).max() < 1e-3
    )


def test_repeat_sales_index_matches_least_squares_fit(spark, data_dir):
    pairs_pdf = table(data_dir, "repeat_sales")
    pairs_pdf = pairs_pdf[pairs_pdf.price_ratio.between(0.5, 2)]
    buy_month, sale_month = (
        pairs_pdf[date_col].map(lambda ts: ts.date().replace(day=1))
        for date_col in ("previous_date", "sale_date")
    )
    months = sorted(
        {*buy_month[buy_month != sale_month], *sale_month[buy_month != sale_month]}
    )
    design = np.array(
        [(sale_month == month) * 1.0 - (buy_month == month) for month in months]
    ).T
    coefs = np.linalg.lstsq(design[:, 1:], np.log(pairs_pdf.price_ratio))[0]
    pair_counts = np.count_nonzero(design, axis=0).tolist()
    expected = zip(months, pair_counts, (100 * np.exp([0, *coefs])).tolist())
    assert_same_rows(queries.repeat_sales_index(spark, data_dir), expected)


def test_repeat_sales_index_excludes_months_disconnected_from_base_month(spark):
    resales = [
        (1, 100, 3, 200),
        (2, 100, 3, 160),
        (5, 100, 6, 110),
        (3, 100, 4, 201),
        (4, 5, 4, 6),
    ]
    rows = [
        record(f"u{home_id} {i}", f"2023-0{month}-0{i}", price=price, street_name="Elm")
        | {"street_number": str(home_id)}
        for home_id, resale in enumerate(resales)
        for i, (month, price) in enumerate((resale[:2], resale[2:]), start=1)
    ]
    index_df = price_index.repeat_sales_index(repeat_sales(sales(records(spark, rows))))
    january, february, march = (date(2023, month, 1) for month in (1, 2, 3))
    expected = [(january, 1, 100.0), (february, 1, 125.0), (march, 2, 200.0)]
    assert_same_rows(index_df, expected)


def test_valuation_halves_error_of_median_price_baseline(spark, data_dir):
    sales_pdf = table(data_dir, "sales")
    is_train = sales_pdf.execution_time < pd.Timestamp(CUTOFF_DATE)
    scored_pdf = queries.predict_sale_price(spark, data_dir).toPandas()

    def median_relative_error(estimate):
        return ((estimate - scored_pdf.price).abs() / scored_pdf.price).median()

    assert sorted(scored_pdf[URL]) == sorted(sales_pdf[URL][~is_train])
    assert (
        median_relative_error(scored_pdf.predicted_price)
        <= median_relative_error(sales_pdf.price[is_train].median()) / 2
    )


def test_post_cutoff_prices_do_not_leak_into_valuation(spark, no_census):
    pre_cutoff_rows = [
        record(f"u{i}", price=100 * (2 + i % 3), bedrooms=i % 3) for i in range(30)
    ]
    null_features = dict.fromkeys(["postcode", "state", "property_type", "bedrooms"])

    def get_predictions(train_rows, holdout_price):
        holdout_rows = [
            record("seen", "2024-01-01", price=holdout_price, bedrooms=2),
            record("unseen", "2999-01-01", price=holdout_price, **null_features),
        ]
        scored_df = valuation.predict_prices(
            records(spark, train_rows + holdout_rows), no_census, CUTOFF_DATE
        )
        return dict(as_tuples(scored_df.select(URL, "predicted_price")))

    baseline = get_predictions(pre_cutoff_rows, 1)
    assert baseline == pytest.approx(get_predictions(pre_cutoff_rows, 10**9))
    assert (
        baseline["seen"] == pytest.approx(400, rel=0.05)
        and 199 < baseline["unseen"] < 401
    )
    assert get_predictions(pre_cutoff_rows[:1], 1) == pytest.approx(
        {"seen": 200, "unseen": 200}
    )
    assert get_predictions([], 1) == {"seen": None, "unseen": None}


def test_imputed_prices_approximate_masked_prices_per_sale_and_in_total(
    spark, data_dir
):
    sales_df = read_sales(spark, data_dir)
    is_masked = F.pmod(F.xxhash64(URL), F.lit(4)) == 0
    masked_df = sales_df.withColumn("price", F.when(~is_masked, F.col("price")))
    imputed_df = valuation.sold_with_prices(masked_df, read_census(spark, data_dir))
    comparison_df = sales_df.where(is_masked).join(imputed_df.drop("price"), URL)
    actual, imputed = np.array(
        as_tuples(comparison_df.select("price", "estimated_price"))
    ).T

    assert np.median(abs(imputed - actual) / actual) < 0.15
    is_inlier = abs(np.log(imputed / actual)) < math.log(valuation.PRICE_OUTLIER_FACTOR)
    assert imputed[is_inlier].sum() == pytest.approx(actual[is_inlier].sum(), rel=0.05)


def test_turnover_imputes_undisclosed_and_outlier_prices(spark, no_census):
    rows = [
        record("shown once", "2023-05-01", price=500),
        record("shown once", "2023-05-02"),
        record("usual", "2023-05-02", price=500),
        record("mistyped", "2023-05-02", price=500_000),
        record("withheld", "2023-05-02"),
        record("zero", "2023-05-02", price=0),
        record("unsold", "2023-05-02", result="AUPI", price=9),
    ]
    sales_df = valuation.sold_with_prices(
        with_last_disclosed_price(records(spark, rows)), no_census
    )
    expected = [("NSW", date(2023, 5, 1), 5, 2, 1, 1_000.0, 1_500.0, 2_500.0)]
    assert as_tuples(valuation.monthly_turnover(sales_df)) == expected


@pytest.mark.parametrize(("size", "floor"), [("sf0.01", 0.57), ("sf0.1", 0.64)])
def test_outcome_model_meets_minimum_auc(spark, samples, size, floor):
    scored_pdf = queries.predict_sale_outcome(spark, str(samples / size)).toPandas()
    n_sold = scored_pdf.sold.sum()
    n_unsold = (~scored_pdf.sold).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.sold].mean() - (n_sold + 1) / 2
    ) / n_unsold
    assert auc >= floor
    assert scored_pdf.probability.between(0, 1).all()
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.sold.mean(), abs=0.05
    )


def test_prices_and_post_cutoff_results_do_not_leak_into_outcome_model(spark):
    def score_holdout(train_results, price, holdout_result, logistic=False):
        rows = [
            record(f"u{i}", result=result, bedrooms=i % 2, price=price)
            for i, result in enumerate(train_results)
        ]
        rows.append(
            record(
                "later", "2024-02-01", result=holdout_result, bedrooms=0, price=price
            )
        )
        return (
            outcome.predict_outcomes(records(spark, rows), CUTOFF_DATE, logistic)
            .first()
            .probability
        )

    mixed_results = ["SOLD", "AUPI"] * 20
    assert (
        0.5
        < score_holdout(mixed_results, None, "SOLD")
        == pytest.approx(score_holdout(mixed_results, 5, "AUPI"))
    )
    assert 0.5 < score_holdout(mixed_results, None, "SOLD", logistic=True) < 1
    assert score_holdout(["SOLD"], None, "AUPI") == 1.0
    assert score_holdout([], None, "AUPI") is None


def test_eight_distinct_points_produce_eight_clusters(spark):
    metric_values = [*range(1, 9), *[1] * 200]
    rows = [
        (m.name, str(i), n)
        for i, n in enumerate(metric_values)
        for m in segments.MEDIAN_METRICS
    ]
    census_df = frame(spark, rows, "metric string, postcode string, value long")
    segments_df = segments.cluster_postcodes(census_df)
    assert {row.segment for row in segments_df.collect()} == set(range(8))


def test_forecast_captures_seasonality_and_growth(spark):
    rng = random.Random(1)

    def get_weekly_sales(week):
        return round(
            (30 + 20 * math.sin(2 * math.pi * week / 52)) * (1.5 if week >= 52 else 1)
        )

    rows = [
        record(
            f"u{week} {i}", datetime(2022, 1, 9) + timedelta(weeks=week), result=result
        )
        for week in range(70)
        for i, result in enumerate(
            ["SOLD", "SOLD", "SOLD", "AUPI"] * get_weekly_sales(week)
        )
    ]
    rows += [record(f"new {i}", "2023-05-06", city="Hobart") for i in range(4)]
    forecast_rows = forecast.forecast_sales(
        records(spark, rng.sample(rows, len(rows)))
    ).collect()

    assert len(forecast_rows) == 2 * 13
    for row in forecast_rows:
        expected = (
            4 if row.city == "hobart" else 3 * get_weekly_sales(69 + row.weeks_ahead)
        )
        assert row.week_start == date(2023, 5, 1) + timedelta(weeks=row.weeks_ahead)
        assert row.sales_low < row.forecast_sales == pytest.approx(expected, rel=0.06)
        assert row.forecast_clearance_rate == pytest.approx(
            1 if row.city == "hobart" else 0.75
        )


def test_forecast_outperforms_flat_baseline_on_holdout_weeks(spark, samples):
    metrics_pdf = forecast.backtest(read_feed(spark, str(samples / "sf0.1"))).toPandas()
    assert metrics_pdf.weekly_error.sum() < metrics_pdf.flat_error.sum() / 2
    assert metrics_pdf.forecast_total.sum() == pytest.approx(
        metrics_pdf.actual_total.sum(), rel=0.1
    )
    assert metrics_pdf.range_coverage.mean() >= 0.7


def test_forecast_accuracy_in_two_year_rolling_origin_backtest(spark, samples):
    metrics_pdf = queries.forecast_backtest(spark, str(samples / "sf0.1")).toPandas()
    assert metrics_pdf.origin.nunique() == 8
    assert metrics_pdf.weekly_error.sum() < metrics_pdf.flat_error.sum()
    assert metrics_pdf.rate_error.sum() < 1.02 * metrics_pdf.flat_rate_error.sum()
    assert 0.7 <= metrics_pdf.range_coverage.mean() <= 0.9


def test_forecast_is_robust_to_outlier_dates_and_feed_outages(spark, samples):
    def get_city_totals(df):
        return dict(
            as_tuples(forecast.forecast_sales(df).groupBy("city").sum("forecast_sales"))
        )

    feed_df = read_feed(spark, str(samples / "sf0.1"))
    outliers_df = records(
        spark, [record("stray", "2030-01-01"), record("old", "1969-01-01")]
    )
    baseline = get_city_totals(feed_df)
    assert get_city_totals(feed_df.unionByName(outliers_df)) == pytest.approx(baseline)
    for outage_start in (date(2023, 5, 8), date(2024, 2, 19)):
        incomplete_df = feed_df.where(
            ~F.to_date("execution_time").between(
                outage_start, outage_start + timedelta(13)
            )
        )
        assert get_city_totals(incomplete_df) == pytest.approx(baseline, rel=0.05)
