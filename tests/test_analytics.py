"""Test approximate reports with no exact SQL equivalent, and search paths small inputs miss."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.awkward import write_edge_case_captures
from tests.builders import record, records, write_captures
from tests.support import as_tuples, assert_same_rows, connect_duckdb
from verandah import definitions
from verandah.analytics import queries, sketches
from verandah.analytics.comparables import (
    with_position,
    nearest_comparables,
    search_nearest_neighbours,
)
from verandah.listings.inputs import read_sales


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.01")
    return write_edge_case_captures(tmp_path_factory.mktemp("awkward"))


def run_exact_query(data_dir, statement):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).fetchall()


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """SELECT upper(trim(state)), date_trunc('month', execution_time)::DATE, count(*),
                  count(DISTINCT property_details_url), count(DISTINCT agency_name)
           FROM listing_feed GROUP BY ALL""",
    )
    estimates = queries.approx_distinct_listings(spark, data_dir).collect()
    expected = {
        row[:3]: (approx_count(row[3]), approx_count(row[4])) for row in exact_counts
    }
    assert {row[:3]: row[3:] for row in estimates} == expected


def test_approx_rolling_counts_are_within_tolerance(spark, data_dir):
    weekly_urls = run_exact_query(
        data_dir,
        f"""SELECT lower(trim(city)), week_start, list(property_details_url)
            FROM ({definitions.load("sightings")}) GROUP BY ALL""",
    )
    expected = {}
    for city, week, _ in weekly_urls:
        window = [
            urls
            for c, w, urls in weekly_urls
            if c == city and 0 <= (week - w).days <= 84
        ]
        expected[city, week, len(window)] = approx_count(len(set().union(*window)))
    estimates = queries.approx_rolling_listings(spark, data_dir).collect()
    assert {row[:3]: row.approx_listings for row in estimates} == expected


def test_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    listings_df = spark.range(500_000).selectExpr(
        "'Sydney' AS city",
        "TIMESTAMP_NTZ '2023-05-01' AS execution_time",
        "string(id) AS property_details_url",
    )
    sketches_df = sketches.weekly_listing_sketches(listings_df)
    assert len(sketches_df.first().sketch) < 17_000
    assert sketches.rolling_listing_counts(
        sketches_df
    ).first().approx_listings == approx_count(500_000)


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        f"""SELECT upper(trim(state)), upper(trim(property_type)), list(price)
            FROM ({definitions.load("weekly_history")})
            WHERE sold AND price IS NOT NULL AND state IS NOT NULL GROUP BY ALL""",
    )
    estimates = defaultdict(list)
    for row in (
        queries.approx_price_percentiles(spark, data_dir).orderBy("percent").collect()
    ):
        estimates[row[:2]].append(row[2:])

    assert len(estimates) == len(groups)
    for state, property_type, prices in groups:
        percents, sizes, actual = zip(*estimates[state, property_type])
        assert percents == (10, 25, 50, 75, 90) and set(sizes) == {len(prices)}
        assert list(actual) == sorted(actual) and set(actual) <= set(prices)
        for percent, estimate in zip(percents, actual):
            assert 100 * sum(price < estimate for price in prices) <= (
                percent + 1
            ) * len(prices)
            assert 100 * sum(price <= estimate for price in prices) >= (
                percent - 1
            ) * len(prices)


@pytest.mark.parametrize("cell_mates", [0, 10])
def test_expanding_radius_search_matches_brute_force(spark, tmp_path, cell_mates):
    rng = random.Random(1)

    def build_sale(sale_id):
        centre = rng.choice(
            [(-33.87, 151.2), (-33.87, 151.2), (-16.5, 180), (89.9999, 0)]
        )
        stddev = rng.choice([0, 0.000001, 0.000003, 0.00001, 0.0003, 0.005, 0.03])
        latitude, longitude = (rng.gauss(degrees, stddev) for degrees in centre)
        location = {
            "latitude": min(latitude, 90),
            "longitude": (longitude + 180) % 360 - 180,
        }
        sold_at = datetime(2023, 1, 1) + timedelta(
            days=rng.choice([0, 0, 1, 180, rng.randrange(400)])
        )
        return record(f"u{sale_id}", sold_at, price=sale_id + 1, geo_location=location)

    data_dir = write_captures(
        tmp_path, listing_feed=[build_sale(i) for i in range(900)]
    )
    actual_df = nearest_comparables(read_sales(spark, data_dir), cell_mates=cell_mates)
    assert_same_rows(
        actual_df,
        run_exact_query(data_dir, definitions.load("nearest_comparable_sales")),
    )


def test_search_scales_near_linearly_for_two_dense_clusters(spark, tmp_path):
    rng = random.Random(1)

    def build_clusters(size):
        return [
            record(f"u{day} {sale_id}", f"2023-05-0{day}", price=1, bedrooms=size)
            | {"geo_location": (rng.gauss(latitude, 1e-4), rng.gauss(151, 1e-4))}
            for day, latitude in ((1, -33.87), (2, -33.879))
            for sale_id in range(size)
        ]

    small_clusters = build_clusters(1_000)
    large_clusters = build_clusters(4_000)
    neighbours_df = search_nearest_neighbours(
        with_position(records(spark, small_clusters + large_clusters)),
        count=3,
        radius_m=2_000,
        days=180,
    )
    comparisons = (
        neighbours_df.select("bedrooms", "compared")
        .toPandas()
        .groupby("bedrooms")
        .compared
    )
    assert (
        comparisons.sum()[4_000] < 6 * comparisons.sum()[1_000]
        and comparisons.max()[4_000] < 400
    )

    data_dir = write_captures(tmp_path, listing_feed=small_clusters)
    actual_df = queries.nearest_comparable_sales(spark, data_dir)
    assert_same_rows(
        actual_df,
        run_exact_query(data_dir, definitions.load("nearest_comparable_sales")),
    )


@pytest.fixture(scope="module")
def busy_suburb(tmp_path_factory):
    """Write a year of synthetic sales of one property type, concentrated around one address."""
    rng = random.Random(2)

    def build_sale(sale_id):
        stddev = 10 ** rng.uniform(-6, -1.5)
        location = (rng.gauss(-33.87, stddev), rng.gauss(151.2, stddev))
        sold_at = datetime(2023, 1, 1) + timedelta(days=rng.randrange(365))
        return record(f"u{sale_id}", sold_at, price=sale_id + 1, geo_location=location)

    return write_captures(
        tmp_path_factory.mktemp("busy"), listing_feed=map(build_sale, range(2_000))
    )


def test_dense_area_is_searched_in_one_pass(spark, busy_suburb):
    sales_df = with_position(read_sales(spark, busy_suburb))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "dense market")
    try:
        assert (
            len(
                as_tuples(
                    search_nearest_neighbours(
                        sales_df, count=3, radius_m=2_000, days=180
                    )
                )
            )
            > 1_900
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("dense market")) < 20
    )


def test_sharding_a_dense_area_preserves_results(spark, busy_suburb, either_plan):
    sales_df = with_position(read_sales(spark, busy_suburb))
    neighbours_df = search_nearest_neighbours(
        sales_df, count=3, radius_m=2_000, days=180, share_rows=300
    )
    actual_df = (
        sales_df.join(neighbours_df, ["x", "y", "z", "day"])
        .selectExpr("property_details_url AS url", "posexplode(nearest) AS (place, c)")
        .selectExpr(
            "url", "place + 1", "c.comparable_url", "c.comparable_price", "c.distance_m"
        )
    )
    assert_same_rows(
        actual_df,
        run_exact_query(busy_suburb, definitions.load("nearest_comparable_sales")),
    )
