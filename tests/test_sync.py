"""Test syncing responses to the landing zone and parsing them. Malformed inputs are synthetic."""

import json
from datetime import datetime

from tests.builders import frame, line, build_postcode_message
from tests.support import as_tuples, assert_same_rows, data_files, connect_duckdb
from verandah import definitions, schemas
from verandah.listings.records import parse_lines
from verandah.plans import queries, sync
from verandah.sources.landing import LandingZone, scan_lines

MONDAY = datetime(2023, 5, 1, 6)
TUESDAY = datetime(2023, 5, 2, 6, 0, 0, 120)


def landed(spark, landing_dir):
    return [
        json.loads(row.line) for row in scan_lines(spark, str(landing_dir)).collect()
    ]


def parse_texts(spark, *texts):
    return parse_lines(frame(spark, zip(texts), "line string"))


def test_listing_sync_adds_metadata_appends_and_reports_counts(spark, tmp_path, caplog):
    def run_sync(*responses):
        responses_df = frame(spark, responses, schemas.CAPTURES["listing_responses"])
        return sync.sync_listings(responses_df, LandingZone(str(tmp_path)))

    listing = {
        "id": 1,
        "city": "Own",
        "execution_time": 5,
        "extra": {"city": "Kept", "note": "a\nb"},
    }
    body = json.dumps([None, listing], indent=2)
    first_report = run_sync(
        (7, " Melbourne", MONDAY, body), (8, "Sydney", MONDAY, body[:-1])
    )
    second_report = run_sync(
        (9, "Darwin", TUESDAY, "[{}]"), (10, "Sydney", TUESDAY, None)
    )

    table_path = LandingZone(str(tmp_path)).unknown_cities
    common = {"responses": 2, "not_an_array": 1, "unknown_city_table": table_path}
    assert first_report == common | {"unknown_city": 0} and second_report == common | {
        "unknown_city": 1
    }
    assert table_path in caplog.text
    towns = [f"Town {i}" for i in range(30)]
    run_sync(*((20 + i, town, MONDAY, "[]") for i, town in enumerate(towns)))
    assert_same_rows(
        spark.read.parquet(table_path).select("city"), zip(["Darwin", *towns])
    )
    payloads = {
        (e["record_id"], e["element_index"]): e["payload"]
        for e in landed(spark, tmp_path)
    }
    assert payloads == {
        (7, 1): listing
        | {"city": "Melbourne", "execution_time": "2023-05-01T06:00:00.000000"},
        (9, 0): {"city": "Darwin", "execution_time": "2023-05-02T06:00:00.000120"},
    }


def test_sync_preserves_raw_json_in_string_fields(spark, tmp_path):
    values = ["1.50", "800", '["A", "B"]', '{"z":1.50,"a":2}', '[\r\n "A"\n]']
    elements = (
        f'{{"unitNumber"{" " * 100}: {value}, "price": 1e6}}' for value in values
    )
    response = (1, "Sydney", MONDAY, f"[{', '.join(elements)}]")
    responses_df = frame(spark, [response], schemas.CAPTURES["listing_responses"])
    sync.sync_listings(responses_df, LandingZone(str(tmp_path)))
    parsed_df = parse_lines(scan_lines(spark, str(tmp_path))).select(
        "unit_number", "price"
    )
    assert as_tuples(parsed_df) == [(value, None) for value in values]


def test_census_sync_overwrites_only_metrics_with_valid_message(spark, tmp_path):
    def run_sync(*responses):
        responses_df = frame(spark, responses, schemas.CAPTURES["census_responses"])
        return sync.sync_census(responses_df, LandingZone(str(tmp_path)))

    def make_body(value):
        return json.dumps(
            build_postcode_message([("Victoria", "3000", value)]), indent=1
        )

    run_sync((1, "age", MONDAY, make_body(30)), (2, "rent", MONDAY, make_body(400)))
    age_files = data_files(tmp_path / "census/metric=age")
    report = run_sync(
        (3, "age", TUESDAY, make_body(31)[:-5]),
        (4, "rent", TUESDAY, make_body(410)),
        (5, "rent", TUESDAY, make_body(420)),
        (6, "rent", MONDAY, make_body(430)),
    )

    assert report == {"responses": 4, "not_a_message": 1}
    assert age_files and age_files <= data_files(tmp_path)
    assert_same_rows(
        [(e["metric"], e["record_id"], e["payload"]) for e in landed(spark, tmp_path)],
        [
            ("age", 1, json.loads(make_body(30))),
            ("rent", 5, json.loads(make_body(420))),
        ],
    )


def test_sample_census_sync_writes_latest_message_per_metric(spark, samples):
    data_dir = str(samples / "sf0.01")
    latest_sql = f"""
        SELECT metric, response_id, fetched_at, message_id, observation_count, body
        FROM ({definitions.load("parse_cube")}) JOIN census_responses USING (response_id, metric)
        WHERE is_message
        QUALIFY rank() OVER (PARTITION BY metric ORDER BY fetched_at DESC, response_id DESC) = 1"""
    with connect_duckdb(data_dir) as conn:
        expected = [
            (*row, json.loads(body)) for *row, body in conn.sql(latest_sql).fetchall()
        ]
    lines = as_tuples(queries.sync_census(spark, data_dir))
    assert_same_rows(
        [(*row, json.loads(text)["payload"]) for *row, text in lines], expected
    )


def test_invalid_lines_are_classified_by_fault(spark):
    expected_faults = {
        "": "blank",
        "   ": "blank",
        "\t": "malformed",
        "upload interrupted": "malformed",
        line({"id": 1})[:-1]: "malformed",
        line({}) + line({}): "malformed",
        f"[{line({})}]": "malformed",
        "{}": "no_payload",
        line(None): "no_payload",
        line([{}]): "no_payload",
        line('{"id":1}'): "no_payload",
        '{"Payload":{}}': "no_payload",
        line({}): None,
        line({}, record_id="x"): None,
    }
    assert_same_rows(
        parse_texts(spark, *expected_faults).select("line", "fault"),
        expected_faults.items(),
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payload = """{
        "id": 9223372036854775807, "price": "950000", "bedrooms": 2.0, "bathrooms": {"a": [1]},
        "carspaces": 9223372036854775808, "geoLocation": [1, 2], "postcode": 800,
        "unitNumber": 1.50, "streetNumber": 1e2, "agent": ["A", "B"], "state": true, "Suburb": "x",
        "result": "first", "result": "last", "execution_time": 20230501}"""
    row = parse_texts(spark, f'{{"payload": {payload}}}').drop("line").first().asDict()
    assert {name: value for name, value in row.items() if value is not None} == {
        "id": 2**63 - 1,
        "postcode": "800",
        "unit_number": "1.50",
        "street_number": "1e2",
        "agent": '["A", "B"]',
        "state": "true",
        "result": "last",
    }


def test_coordinates_accept_any_json_number_and_duplicate_keys_use_last_value(spark):
    parsed_df = parse_texts(
        spark,
        '{"payload":{"geoLocation":{"latitude":-33,"longitude":1.51e2},"price":1,"price":"x"}}',
        '{"payload":{"geoLocation":{"latitude":"NaN","longitude":150.9875},"price":"","price":2}}',
    )
    expected = [(-33.0, 151.0, None), (None, 150.9875, 2)]
    assert as_tuples(parsed_df.select("latitude", "longitude", "price")) == expected
