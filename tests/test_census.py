"""Test parsing and decoding of census cubes. The malformed messages are synthetic."""

import hashlib
import itertools
import json
import random

import pytest

from tests.builders import frame, line, build_census_message, build_postcode_message
from tests.support import as_tuples, assert_same_rows
from verandah import schemas
from verandah.census import decoding, figures, messages, queries

FIGURES = [
    ("New South Wales", "2000", 32.0),
    ("New South Wales", "3644", 47.5),
    ("Victoria", "3644", 49.0),
    ("Northern Territory", "0800", None),
    (None, None, 1.0),
]


@pytest.fixture
def cubes(spark):
    def parse(*bodies):
        texts = [
            json.dumps(body) if isinstance(body, dict) else body for body in bodies
        ]
        return messages.parse_cube(
            frame(spark, enumerate(texts), "id int, body string"), "body"
        )

    return parse


def places(decoded_df):
    return decoding.sound(decoded_df).select("state", "postcode", "value")


def shuffle_dimensions(message, rng):
    """Return an equivalent cube with its dimensions and their codes randomly reordered."""
    dimensions = message["data"]["structure"]["dimensions"]["observation"]
    order = rng.sample(range(len(dimensions)), len(dimensions))
    codes = [rng.sample(range(len(d["values"])), len(d["values"])) for d in dimensions]
    observations = {
        ":".join(str(codes[d].index(int(key.split(":")[d]))) for d in order): entry
        for key, entry in message["data"]["dataSets"][0]["observations"].items()
    }
    labels = {
        dimensions[d]["id"]: [dimensions[d]["values"][i]["name"] for i in codes[d]]
        for d in order
    }
    return build_census_message(observations, **labels)


def test_decode_by_name_is_independent_of_dimension_and_code_order(cubes):
    rng = random.Random(1)
    encodings = [
        shuffle_dimensions(build_postcode_message(FIGURES), rng) for _ in range(20)
    ]
    assert_same_rows(places(decoding.decode_by_name(cubes(*encodings))), FIGURES * 20)


def test_decode_by_position_supports_two_layouts_and_ignores_ids(cubes):
    six_dim_message = build_census_message(
        {"0:0:1:0:0:0": [7]}, A=["a"], B=["b"], C=["x", "y"], D=["d"], E=["e"], G=["g"]
    )
    four_dim_message = build_census_message(
        {"0:0:0:0": [8]}, A=["a"], REGION=["2000"], C=["c"], STATE=["Victoria"]
    )
    decoded_df = decoding.decode_by_position(
        cubes(build_postcode_message(FIGURES), six_dim_message, four_dim_message)
    )
    assert_same_rows(places(decoded_df), [*FIGURES, ("e", "y", 7.0)])


def test_decode_by_name_supports_custom_dimensions(cubes):
    cube_df = cubes(
        build_census_message({"1:0": [3]}, SEX=["Male", "Female"], AGE=["Under 5"])
    )
    decoded_df = decoding.sound(decoding.decode_by_name(cube_df, {"sex": "SEX"}))
    assert as_tuples(decoded_df.select("sex", "value")) == [("Female", 3.0)]


def test_observation_key_reports_highest_priority_error_across_segments(cubes):
    expected_errors = {
        "0:0": None,
        "000000000000:0:x": None,
        "0": "short_key",
        "x": "short_key",
        "": "short_key",
        "0:": "not_a_number",
        "9:-1": "not_a_number",
        "+0:0": "not_a_number",
        "0: 0": "not_a_number",
        "0:0\n": "not_a_number",
        "0:1": "out_of_range",
        "99999999999999999999:0": "out_of_range",
    }
    cube_df = cubes(
        build_census_message(
            dict.fromkeys(expected_errors, [1]), STATE=["Victoria"], REGION=["3000"]
        )
    )
    decoded_df = decoding.decode_by_name(cube_df)
    assert_same_rows(
        decoded_df.select("observation_key", "fault"), expected_errors.items()
    )
    all_dimensions_df = decoding.decode_all_dimensions(cube_df)
    expected = [("0:0", "Victoria"), ("0:0", "3000")]
    assert_same_rows(all_dimensions_df.select("observation_key", "label"), expected)


def test_invalid_message_produces_one_error_row(cubes):
    valid_json = json.dumps(build_postcode_message(FIGURES))
    cases = [
        (None, "unreadable"),
        (valid_json[:-1], "unreadable"),
        (valid_json + valid_json, "unreadable"),
        ('{"data":"{}"}', "unreadable"),
        ('{"data":{}}', "no_observations"),
        ('{"data":{"dataSets":[null,{"observations":{"0":[1]}}]}}', "no_observations"),
        ('{"meta":3,"data":{"dataSets":{},"structure":[]}}', "no_observations"),
        (
            build_census_message({"0:0": [1], "0:1": [2]}, state=["a"], REGION=["b"]),
            "missing_dimension",
        ),
    ]
    decoded_df = decoding.decode_by_name(cubes(*(body for body, _ in cases)))
    expected = [(i, None, error) for i, (_, error) in enumerate(cases)]
    assert_same_rows(decoded_df.select("id", "observation_key", "fault"), expected)


def test_measure_is_parsed_from_quoted_or_unquoted_leading_number(cubes):
    valid_entries = {"[41]": 41.0, '["-2.5",0]': -2.5, "[1e2]": 100.0}
    invalid_entries = [
        "[]",
        "null",
        "[null,3]",
        '["n/a"]',
        '["NaN"]',
        '[" 1"]',
        "[true]",
        "[[1]]",
        "5",
    ]
    entries = valid_entries | dict.fromkeys([*invalid_entries, '"[5]"', '{"0":5}'])
    members = ",".join(f'"{i}":{entry}' for i, entry in enumerate(entries))
    body = '{"data":{"dataSets":[{"observations":{"0":["replaced"],' + members + "}}]}}"
    exploded_df = messages.explode_observations(cubes(body)).select(
        "observation_key", "value"
    )
    assert_same_rows(
        exploded_df, [(str(i), value) for i, value in enumerate(entries.values())]
    )


def test_malformed_array_element_does_not_affect_other_elements(cubes):
    message = build_census_message({"0:1:0": [5]}, STATE=["Victoria"], REGION=["3000"])
    dimensions = message["data"]["structure"]["dimensions"]["observation"]
    dimensions[1]["values"].insert(0, "stray")
    dimensions.append(7)
    message["data"]["dataSets"].append([])
    assert_same_rows(
        places(decoding.decode_by_name(cubes(message))), [("Victoria", "3000", 5.0)]
    )


def test_census_rows_hashes_raw_measure_and_truncates_value(spark):
    truncated_values = {
        "41.50": 41,
        "-2.9": -2,
        "1e3": 1000,
        "9007199254740993": 2**53 + 1,
        "1e30": None,
    }
    text = line(
        build_postcode_message(
            [("Victoria", "3000", f"<{measure}>") for measure in truncated_values]
        )
    )
    landing_rows = [
        ("a.jsonl", "med_rent_weekly", text.replace('"<', "").replace('>"', ""))
    ]
    decoded_df = figures.decode_landing(
        frame(spark, landing_rows, schemas.CAPTURES["census_landing"])
    )
    expected = [
        (
            hashlib.sha256(
                f"med_rent_weekly||Victoria||3000||{measure}".encode()
            ).hexdigest(),
            value,
        )
        for measure, value in truncated_values.items()
    ]
    assert_same_rows(
        figures.census_rows(decoded_df).select("row_key", "value"), expected
    )


def test_decodes_message_far_larger_than_production_size(cubes):
    postcodes = [f"{i:05}" for i in range(20_000)]
    keys = itertools.product(range(len(postcodes)), range(3))
    large_message = build_census_message(
        {f"{p}:{s}": [p] for p, s in keys}, REGION=postcodes, STATE=["a", "b", "c"]
    )
    decoded_df = places(decoding.decode_by_name(cubes(large_message)))
    assert decoded_df.filter("value = int(postcode)").count() == 60_000


def test_nested_documents_escape_names_and_preserve_nulls(spark):
    rows = [
        ('m"', "08\n00", 'N"T\\', 410.5),
        ("m", "2000", None, None),
        ("m", None, "x", 1.0),
    ]
    observations_df = frame(
        spark, rows, "metric string, postcode string, state string, value double"
    )
    documents = [
        row.document for row in decoding.nest_as_json(observations_df).collect()
    ]
    assert not any("\n" in document for document in documents)
    assert [json.loads(document) for document in documents] == [
        {"08\n00": {'m"': 410.5, "state": 'N"T\\'}},
        {"2000": {"m": None, "state": None}},
    ]


def test_exported_documents_match_decoded_rows(spark, samples):
    data_dir = str(samples / "sf0.001")
    decoded = (
        queries.decode_by_name(spark, data_dir).filter("postcode IS NOT NULL").collect()
    )
    expected = {
        r[:2]: {r.postcode: {r.metric: r.value, "state": r.state}} for r in decoded
    }
    exported = queries.nest_as_json(spark, data_dir).collect()
    assert {row[:2]: json.loads(row.document) for row in exported} == expected
