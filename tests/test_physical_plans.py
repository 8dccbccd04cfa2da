"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.builders import frame
from tests.support import physical_plan
from verandah.census import decoding
from verandah.census.messages import parse_cube
from verandah.listings.inputs import read_history
from verandah.listings.records import parse_lines, filter_valid_records
from verandah.plans import gold
from verandah.quality.landing_checks import profile_payload_schema
from verandah.sources.captures import read_capture


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.001")


def test_history_pushes_filter_and_group_limit_below_single_shuffle(spark, data_dir):
    post_shuffle, pre_shuffle = physical_plan(read_history(spark, data_dir)).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert re.search(r"WindowGroupLimit .* Final", post_shuffle)
    assert "PushedFilters: [IsNotNull(postcode)]" in pre_shuffle


def test_mart_scan_prunes_unused_columns(spark, data_dir):
    plan = physical_plan(gold.listing_count(read_history(spark, data_dir)))
    scanned_cols = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    dedup_cols = {"property_details_url", "result", "execution_time", "record_id"}
    assert set(scanned_cols) == dedup_cols | {"state", "postcode"}


def test_week_filter_is_pushed_below_shuffle(spark, data_dir):
    recent_df = read_history(spark, data_dir).filter("week_start >= DATE '2024-03-04'")
    assert "2024-03-04" in physical_plan(recent_df).split("Exchange")[1]


def test_downstream_filters_do_not_reparse_json(spark, data_dir):
    valid_df = filter_valid_records(
        parse_lines(read_capture(spark, data_dir, "listing_lines"))
    )
    plan = physical_plan(valid_df.filter("postcode IS NOT NULL AND price > 0"))
    assert sum("from_json(" in operator for operator in plan.split("+- ")) == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_schema_profile_aggregates_counted_lines_without_sort(spark):
    schema = "line string, copies long, first_file string, last_file string"
    lines_df = frame(spark, [("{}", 2, "a.jsonl", "b.jsonl")], schema)
    plan = physical_plan(profile_payload_schema(lines_df, counted=True))
    assert plan.count("Exchange") == 1 and not re.search(r"\bSort", plan)


@pytest.mark.parametrize(
    "decode",
    [
        decoding.decode_by_name,
        decoding.decode_by_position,
        decoding.decode_all_dimensions,
    ],
)
def test_decoding_needs_no_shuffle_join_or_python_udf(spark, data_dir, decode):
    cubes_df = parse_cube(read_capture(spark, data_dir, "census_responses"), "body")
    assert not re.search(
        "Exchange|Join|Python", physical_plan(decode(cubes_df).filter("value > 0"))
    )
