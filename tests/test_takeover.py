"""Test migration, imports, schema profiling and census releases. Malformed inputs are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.builders import (
    frame,
    write_landing_file,
    line,
    build_postcode_message,
    record,
    records,
)
from tests.support import assert_same_rows, data_files, with_read_counter
from verandah import schemas
from verandah.codes import AGE, RENT
from verandah.listings.history import URL, weekly_history
from verandah.plans import census_release, migration, queries, refresh, silver
from verandah.plans.adoption import LandingImporter
from verandah.quality.landing_checks import profile_payload_schema
from verandah.sources.landing import LandingZone, scan_lines


def test_legacy_migration_deduplicates_and_supports_incremental_loads(
    spark, tmp_path, warehouse
):
    def make_legacy_row(url, fetched_at, **fields):
        return {
            "propertyDetailsUrl": url,
            "result": "SOLD",
            "execution_time": fetched_at,
        } | fields

    rows = [
        make_legacy_row(None, "2023-05-02T06:00:00.000001", price=1),
        make_legacy_row(None, "2023-05-02T06:00:00", price=9),
        *(
            make_legacy_row("tie", "2023-05-01T06:00:00", id=n, price=p)
            for n, p in [(None, 9), (1, 2), (1, 3)]
        ),
        make_legacy_row("open", "2023-05-08T06:00:00", price=4),
        make_legacy_row("lost", "2023-02-30T06:00:00"),
    ]
    source_dir = str(tmp_path / "old")
    table = warehouse.silver_listings()
    frame(spark, rows, schemas.LEGACY_SILVER_LISTINGS).write.parquet(source_dir)
    legacy_files = data_files(source_dir)
    feed_df = records(
        spark, [record("open", "2023-05-09", price=5), record("late", "2023-05-01")]
    )
    expected = [(None, 1, "migrated"), ("tie", 3, "migrated"), ("open", 5, "loaded")]
    for _ in range(2):
        report = migration.migrate_silver(source_dir, table)
        silver.load_listings(weekly_history(feed_df), table)
        assert report == {"unreadable_times": 1, "readable": 6, "removed_repeats": 3}
        stored_df = migration.with_origin(table.read())
        assert_same_rows(stored_df.select(URL, "price", "origin"), expected)
    assert (
        data_files(source_dir) == legacy_files
        and len(schemas.LEGACY_SILVER_LISTINGS) == 25
    )


def test_import_scans_source_directory_once(spark, tmp_path, monkeypatch):
    lines = [
        line({"postcode": "2000", "execution_time": "2023-05-03T06:00:00"}),
        line({}),
        "",
    ]
    write_landing_file(tmp_path, "foreign/a.jsonl", lines)
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "verandah.plans.adoption.scan_lines",
        lambda *args: with_read_counter(scan_lines(*args), rows_read),
    )
    LandingImporter(spark, str(tmp_path / "adopted")).adopt(str(tmp_path / "foreign"))
    assert rows_read.value == len(lines)


def test_schema_profile_counts_valid_and_rejected_lines_including_duplicates(
    spark, tmp_path
):
    valid = line({"postcode": "2000", "execution_time": "2023-05-03T06:00:00"})
    rejected = '{"payload": {"postcode": null, "": 1, "": 1.5}}'
    write_landing_file(tmp_path, "foreign/a.jsonl", [valid, valid, "", valid[:-1]])
    write_landing_file(
        tmp_path, "foreign/b.jsonl", [rejected, line({"postcode": "3000"})]
    )
    write_landing_file(tmp_path, "foreign/c.jsonl", [valid, line(None), line({})])
    write_landing_file(tmp_path, "foreign/d.jsonl", [rejected, valid[:-1]])
    write_landing_file(
        tmp_path,
        "foreign/file_path=__HIVE_DEFAULT_PARTITION__/e.jsonl",
        [line({"x": []})],
    )
    source_dir = str(tmp_path / "foreign")
    importer = LandingImporter(spark, str(tmp_path / "adopted"))
    importer.adopt(source_dir)

    a, b, c, d = (f"file:{source_dir}/{name}.jsonl" for name in "abcd")
    expected = [
        ("postcode", "string", 4, a, c, True),
        ("execution_time", "string", 3, a, c, True),
        ("postcode", "null", 2, b, d, True),
        ("", "decimal", 2, b, d, False),
        ("x", "array", 1, "", "", False),
    ]
    assert_same_rows(importer.fields.read(), expected)
    assert_same_rows(profile_payload_schema(scan_lines(spark, source_dir)), expected)


def test_import_of_empty_source_reports_no_fields(spark, tmp_path):
    write_landing_file(tmp_path, "foreign/a.jsonl", [])
    importer = LandingImporter(spark, str(tmp_path / "adopted"))
    report = importer.adopt(str(tmp_path / "foreign"))
    assert (report["landed"], report["quarantined"], report["repeats"]) == (0, 0, 0)
    assert importer.fields.read().isEmpty() and importer.read().isEmpty()


def test_census_release_updates_changed_postcodes_after_interruption(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_age_message(*observations):
        return build_postcode_message(
            [("Victoria", postcode, age) for postcode, age in observations]
        )

    def interrupt(*_):
        raise InterruptedError

    before = make_age_message(("same", 1), ("new", 2), ("doubled", 3), ("gone", 4))
    after = make_age_message(("same", 1.9), ("new", 5), ("doubled", 3), ("doubled", 3))
    for metric in (AGE, RENT):
        write_landing_file(tmp_path, f"census/{metric.name}/a.jsonl", [line(before)])
    listings = [
        record(name, postcode=name) for name in ("same", "new", "doubled", "gone")
    ]
    refresh.refresh_warehouse(
        LandingZone(str(tmp_path)), warehouse, records(spark, listings)
    )
    fetched_at = datetime(2024, 1, 1)
    responses = [
        (1, AGE.name, fetched_at, json.dumps(after)),
        (2, RENT.name, fetched_at, "failed"),
    ]
    responses_df = frame(spark, responses, schemas.CAPTURES["census_responses"])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver, "load_census_metrics", interrupt)
        census_release.apply_release(responses_df, warehouse)
    for changed_postcodes in (["new", "doubled", "gone"], []):
        assert_same_rows(
            census_release.apply_release(responses_df, warehouse),
            zip(changed_postcodes),
        )
    mart_df = warehouse.table("gold", "property_details").read()
    assert_same_rows(
        mart_df.select("postcode", "median_age", "medican_rent_payment"),
        [
            ("same", 1, 1),
            ("new", 5, 2),
            ("doubled", 3, 3),
            ("doubled", 3, 3),
            ("gone", None, None),
        ],
    )
