"""Test warehouse jobs against hand-computed results for ten listings and four census values."""

from datetime import date
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    write_landing_file,
    line,
    build_postcode_message,
    record,
    records,
)
from tests.support import as_tuples, assert_same_rows, data_files
from verandah import schemas
from verandah.codes import MEDIAN_METRICS
from verandah.listings.history import URL, weekly_history, with_identifier, with_week
from verandah.plans import export, gold, maintenance, refresh, silver
from verandah.plans.incremental_mart import PerformanceMart
from verandah.session import temporary_settings
from verandah.sources.landing import LandingZone
from verandah.sources.tables import PartitionedTable

MEMBERS = (
    *("propertyDetailsUrl", "result", "execution_time", "state", "postcode", "suburb"),
    *("propertyType", "bedrooms", "price", "agencyName"),
)
LISTINGS = [
    (
        "u1",
        "SOLD",
        "2022-11-14T06:00:00",
        "Nsw",
        "2000",
        "Alder",
        "House",
        3,
        900_000,
        "Acme",
    ),
    (
        "u1",
        "SOLD",
        "2022-11-15T06:00:00",
        "Nsw",
        "2000",
        "Alder",
        "House",
        3,
        1_000_000,
        "Acme",
    ),
    (
        "u2",
        "SOLD",
        "2022-11-15T06:00:00",
        "Nsw",
        "2000",
        "Alder",
        "House",
        3,
        1_000_001,
        "Acme",
    ),
    (
        "u3",
        "SOLD",
        "2022-11-15T06:00:00",
        "NSW",
        "2000",
        "Alder",
        "House",
        3,
        700_000,
        None,
    ),
    (
        "u4",
        "AUPI",
        "2022-11-15T06:00:00",
        "Vic",
        "3644",
        "Birch",
        "Unit",
        2,
        500_000,
        "Bolt",
    ),
    (
        "u4",
        "SOLD",
        "2022-11-22T06:00:00",
        "Vic",
        "3644",
        "Birch",
        "Unit",
        2,
        None,
        "Bolt",
    ),
    (
        "u5",
        None,
        "2022-11-22T06:00:00",
        "Nt",
        "0800",
        "Cedar",
        "Unit",
        1,
        300_000,
        "Bolt",
    ),
    (
        "u6",
        "SOLD",
        "2022-11-22T06:00:00",
        "Sa",
        None,
        "Dune",
        "House",
        4,
        600_000,
        "Acme",
    ),
    (
        "u7",
        "SOLD",
        "2023-01-01T06:00:00",
        None,
        "5000",
        "Dune",
        "House",
        4,
        650_000,
        "Acme",
    ),
    (
        "u8",
        "SOLD",
        "2023-01-02T06:00:00",
        "Sa",
        "5000",
        "Dune",
        "House",
        None,
        800_000,
        "Acme",
    ),
]
FIGURES = [
    ("New South Wales", "2000", 32),
    ("New South Wales", "3644", 47),
    ("Victoria", "3644", 49),
    ("Northern Territory", "0800", None),
]


@pytest.fixture
def zone(tmp_path):
    lines = [line(dict(zip(MEMBERS, listing)), i) for i, listing in enumerate(LISTINGS)]
    # Include a synthetic malformed line and a record with no fetch timestamp.
    write_landing_file(
        tmp_path,
        "listings/a.jsonl",
        [*lines, "upload failed", line({"postcode": "2000"})],
    )
    for metric in MEDIAN_METRICS:
        write_landing_file(
            tmp_path,
            f"census/{metric.name}/a.jsonl",
            [line(build_postcode_message(FIGURES))],
        )
        write_landing_file(
            tmp_path,
            f"census/{metric.name}/b.jsonl",
            [line(build_postcode_message(FIGURES[:1]))],
        )
    write_landing_file(
        tmp_path, "census/count_households/a.jsonl", [line({"errors": []})]
    )
    return LandingZone(str(tmp_path))


def snapshot_tables(warehouse):
    return {
        key: sorted(as_tuples(t.read()), key=repr)
        for key, t in warehouse.tables().items()
    }


def prices(table):
    return table.read().select(URL, "week_start", "price")


def write_raw_table(spark, warehouse, rows):
    table = warehouse.silver_listings()
    table.replace(with_identifier(with_week(records(spark, rows))))
    return table


def test_refresh_builds_all_tables_and_is_idempotent(spark, zone, warehouse):
    refresh.refresh_warehouse(zone, warehouse)

    row_counts = {
        (layer, name): count for layer, name, count in warehouse.row_counts().collect()
    }
    assert len(row_counts) == 19
    assert {
        key: count for key, count in row_counts.items() if count != len(FIGURES)
    } == {
        ("bronze", "sales_listings"): 9,
        ("bronze", "hhld_size"): 0,
        ("silver", "sales_listings"): 8,
        ("silver", "household_size"): 0,
        ("silver", "census_combined"): 18,
        ("gold", "listing_count"): 6,
        ("gold", "agencies"): 5,
        ("gold", "status_results"): 7,
        ("gold", "average_price"): 3,
        ("gold", "property_performance"): 3,
        ("gold", "property_details"): 38,
    }
    assert_same_rows(
        spark.table(f"{warehouse.prefix}gold.property_performance"),
        [
            ("NSW", "House", 3, 1_000_001.0, 1.0, 2),
            ("NSW", "House", 3, 700_000.0, None, 1),
            ("SA", "House", None, 800_000.0, None, 1),
        ],
    )
    snapshot = snapshot_tables(warehouse)
    assert ("NSW", "Alder", "House", 1_000_001.0, 2) in snapshot[
        "gold", "average_price"
    ]
    assert ("Bolt", None, "NT", 0) in snapshot["gold", "agencies"]
    assert ("NT", "0800", "Cedar", None, 0) in snapshot["gold", "status_results"]

    refresh.refresh_warehouse(zone, warehouse)
    assert snapshot_tables(warehouse) == snapshot


def test_gold_is_unchanged_until_silver_load_succeeds(spark, zone, warehouse):
    def read_listing_counts():
        return as_tuples(warehouse.table("gold", "listing_count").read())

    first_row, second_row = record("u1"), record("u2")
    missing_zone = LandingZone(f"{zone.root}/missing")
    refresh.refresh_warehouse(zone, warehouse, records(spark, [first_row]))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.refresh_warehouse(missing_zone, warehouse)
    with pytest.raises(FileNotFoundError):
        refresh.refresh_warehouse(
            missing_zone, warehouse, records(spark, [first_row, second_row])
        )
    assert warehouse.silver_listings().read().count() == 2
    assert read_listing_counts() == [("NSW", "2000", 1)]

    refresh.refresh_warehouse(zone, warehouse, records(spark, [first_row, second_row]))
    assert read_listing_counts() == [("NSW", "2000", 2)]


def test_silver_reloads_latest_stored_week_and_skips_earlier_weeks(spark, warehouse):
    table = warehouse.silver_listings()
    rows = [record("u1", "2022-12-19", price=1), record(None, "2022-12-26", price=1)]
    silver.load_listings(weekly_history(records(spark, rows)), table)
    closed_week_files = data_files(f"{table.path}/week_start=2022-12-19")

    rows += [record("u1", "2022-12-20", price=2), record(None, "2023-01-01", price=2)]
    rows += [record("u2", "2023-01-02", price=2)]
    silver.load_listings(weekly_history(records(spark, rows)), table)

    assert closed_week_files and closed_week_files <= data_files(table.path)
    assert_same_rows(
        prices(table),
        [
            ("u1", date(2022, 12, 19), 1),
            (None, date(2022, 12, 26), 2),
            ("u2", date(2023, 1, 2), 2),
        ],
    )


def test_week_of_year_load_stalls_at_year_boundary_and_mixes_years(spark, warehouse):
    table = warehouse.silver_listings("week_of_year")
    rows = [record("u1", "2022-12-26", price=1)]
    silver.load_listings(weekly_history(records(spark, rows), "week_of_year"), table)
    rows += [record("u2", "2023-01-02", price=2), record("u1", "2023-12-25", price=3)]
    silver.load_listings(weekly_history(records(spark, rows), "week_of_year"), table)
    assert as_tuples(prices(table)) == [("u1", date(2023, 12, 25), 3)]


def test_reset_slim_listings_overwrites_existing_table(spark, warehouse):
    write_raw_table(spark, warehouse, [record("earlier")])
    coordinates = {"latitude": -33.5, "longitude": 151.25}
    rows = [
        record(
            "a",
            "2022-11-16",
            id=7,
            result="b_c",
            price=2**31 - 1,
            geo_location=coordinates,
        ),
        record("a_b", "2022-11-16", result="c", price=2**31),
        record(None, "2024-03-13", result="x"),
        record("x", "2024-03-13", result=None),
    ]
    table = silver.reset_slim_listings(weekly_history(records(spark, rows)), warehouse)
    slim_df = spark.table(table.name)

    assert data_files(table.path) == data_files(table.location)
    assert slim_df.schema == schemas.SLIM_LISTINGS and len(slim_df.columns) == 17
    assert (
        slim_df.filter("insert_datetime IS NOT NULL")
        .select("listing_sk")
        .distinct()
        .count()
        == 4
    )
    assert_same_rows(
        slim_df.select(URL, "id", "listing_week_ending", "price", "latitude"),
        [
            ("a", "7", date(2022, 11, 13), 2**31 - 1, -33.5),
            ("a_b", None, date(2022, 11, 13), None, None),
            (None, None, date(2024, 3, 17), None, None),
            ("x", None, date(2024, 3, 17), None, None),
        ],
    )


def test_merge_result_matches_stored_table(spark, warehouse):
    duplicate = record(None, "2023-01-02", price=1)
    table = write_raw_table(
        spark, warehouse, [duplicate, duplicate, record("kept", "2023-01-09")]
    )
    history_df = weekly_history(
        records(spark, [record(None, "2023-01-03", price=2), record("new")])
    )
    merged_df = maintenance.merge_history(history_df, table)
    assert_same_rows(merged_df.drop("action"), table.read())
    expected = [(None, 2, "updated")] * 2 + [
        ("kept", None, "kept"),
        ("new", None, "inserted"),
    ]
    assert_same_rows(merged_df.select(URL, "price", "action"), expected)


def test_backfill_clears_partitions_missing_from_history(spark, warehouse):
    weeks = [date(2023, 1, day) for day in (2, 9, 16, 23)]
    table = write_raw_table(
        spark, warehouse, [record("old", str(week), price=1) for week in weeks]
    )
    out_of_range_files = data_files(f"{table.path}/week_start={weeks[0]}")
    history_df = weekly_history(
        records(spark, [record("new", str(w), price=2) for w in weeks[:2]])
    )
    for _ in range(2):
        maintenance.backfill(history_df, table, weeks[1], weeks[2])
        expected = [("old", weeks[0], 1), ("new", weeks[1], 2), ("old", weeks[3], 1)]
        assert_same_rows(prices(table), expected)
    assert out_of_range_files and out_of_range_files <= data_files(table.path)


def test_repair_rewrites_only_partitions_with_duplicates(spark, warehouse):
    latest = record(None, "2023-01-03", price=2, agent="kept with its row")
    rows = [
        record(None, "2023-01-02", price=1),
        latest,
        latest,
        record("sound", "2023-01-09"),
    ]
    table = write_raw_table(spark, warehouse, rows)
    clean_week_files = data_files(f"{table.path}/week_start=2023-01-09")

    deduplicated_df = maintenance.repair(table)
    assert_same_rows(
        deduplicated_df.select(URL, "removed_rows"), [(None, 2), ("sound", 0)]
    )
    assert_same_rows(
        table.read().select("price", "agent"), [(2, latest["agent"]), (None, None)]
    )
    repaired_files = data_files(table.path)
    assert clean_week_files and clean_week_files <= repaired_files
    assert maintenance.repair(table).filter("removed_rows > 0").isEmpty()
    assert data_files(table.path) == repaired_files


def test_incremental_mart_handles_replays_and_interruptions(
    spark, warehouse, monkeypatch
):
    first_batch = [
        record("u1", price=10**18, bedrooms=9),
        record("u2", "2023-05-02", price=4),
    ]
    second_batch = [
        record("u1", "2023-05-03", price=8),
        record("u2", "2023-05-01", price=99),
    ]
    expected = [("NSW", "House", 3, 6.0, 3.0, 2)]
    mart = PerformanceMart(warehouse)
    mart.apply(records(spark, first_batch), 0)

    original_replace_partitions = PartitionedTable.replace_partitions

    def write_then_interrupt(table, df):
        original_replace_partitions(table, df)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "replace_partitions", write_then_interrupt)
        for _ in ("after the ledger", "after the counted sightings"):
            with pytest.raises(InterruptedError):
                mart.apply(records(spark, second_batch), 1)

    for batch, batch_id in ((second_batch, 1), (first_batch, 0), (second_batch, 2)):
        mart.apply(records(spark, batch), batch_id)
        assert as_tuples(mart.read()) == expected


def read_in_name_order(directory):
    return [
        row
        for path in sorted(data_files(directory))
        for row in pq.read_table(path).to_pylist()
    ]


def test_marts_and_exports_are_written_in_sort_order(spark, warehouse, tmp_path):
    keys = list(product(["nsw", "Sa", "VIC"], [None, "Unit", "house"], [4, 0, None]))
    rows = [
        record(
            f"u{i}",
            state=state,
            property_type=prop_type,
            suburb=prop_type,
            bedrooms=bedrooms,
            price=1,
        )
        for i, (state, prop_type, bedrooms) in enumerate(reversed(keys))
    ]
    history_df = weekly_history(records(spark, rows))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        gold.publish(
            warehouse, "property_performance", gold.property_performance(history_df)
        )
        gold.publish(warehouse, "status_results", gold.status_results(history_df))
        export.export_sorted(history_df, str(tmp_path / "export"))

    expected = [
        (state.upper(), prop_type, bedrooms) for state, prop_type, bedrooms in keys
    ]
    for output_dir in (
        warehouse.table("gold", "property_performance").path,
        tmp_path / "export",
    ):
        stored_rows = read_in_name_order(output_dir)
        assert len(data_files(output_dir)) > 1
        assert [
            tuple(row[key] for key in gold.PERFORMANCE_KEY) for row in stored_rows
        ] == expected
    assert [row["row_position"] for row in stored_rows] == list(range(1, len(keys) + 1))
    status_rows = read_in_name_order(warehouse.table("gold", "status_results").path)
    assert [(row["state"], row["suburb"]) for row in status_rows] == [
        key[:2] for key in expected[::3]
    ]
