"""Fuzz both feed parsers with truncated and corrupted JSON, using plain Python as the reference."""

import json
import random
import re

from tests.builders import frame, line, build_postcode_message
from tests.support import assert_same_rows
from verandah.census import decoding, messages
from verandah.listings.records import parse_lines

VARIANTS = 3_000
REPLACEMENTS = [
    "null",
    "true",
    "7",
    "-0.50",
    "1E2",
    '""',
    '"7"',
    '"{}"',
    "[]",
    "[1]",
    "{}",
    "[{}]",
]
REPLACEMENTS += ['["A", "B"]', '{"z":1.50,"a":[[[2, 3], 4]],"z":0}']
VALUE = re.compile(
    r'(?<=[:\[] )(?:"[^"\\]*"|[-\d.]+|\{[^{}]*\}|\[[^\[\]]*\])|\{[^{}]*\}'
)


class Number(str):
    """A JSON number stored as its source text."""


class Object(dict):
    """A JSON object that retains its source text in `written`."""


class Array(list):
    """A JSON array that retains its source text in `written`."""


def with_source_text(parse, container_cls):
    def parse_with_source(text_and_offset, *args):
        value, end = parse(text_and_offset, *args)
        value = container_cls(value)
        value.written = text_and_offset[0][text_and_offset[1] - 1 : end]
        return value, end

    return parse_with_source


def load(text):
    decoder = json.JSONDecoder(parse_int=Number, parse_float=Number)
    decoder.parse_object = with_source_text(decoder.parse_object, Object)
    decoder.parse_array = with_source_text(decoder.parse_array, Array)
    decoder.scan_once = json.scanner.py_make_scanner(decoder)
    try:
        return decoder.decode(text)
    except ValueError:
        return None


def as_text(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else getattr(value, "written", value)
    )


def at(value, *path):
    for segment in path:
        if isinstance(segment, str):
            value = value.get(segment) if isinstance(value, dict) else None
        else:
            value = (
                value[segment]
                if isinstance(value, list) and segment < len(value)
                else None
            )
    return value


def generate_corrupted_variants(text):
    """Return all prefixes of `text`, plus copies with a replaced character, replaced value
    or duplicate key.
    """
    rng = random.Random(1)
    matches = list(VALUE.finditer(text))
    variants = [text[:end] for end in range(len(text) + 1)]
    for _ in range(VARIANTS):
        offset = rng.randrange(len(text))
        match = rng.choice(matches)
        variants.append(
            text[:offset] + rng.choice([*'{}[]",:\\ 0.-', ""]) + text[offset + 1 :]
        )
        variants.append(
            text[: match.start()] + rng.choice(REPLACEMENTS) + text[match.end() :]
        )
    for key in re.finditer(r'"[\w:]+": ', text):
        end = json.JSONDecoder().raw_decode(text, key.end())[1]
        for duplicate_member in (key[0] + value for value in REPLACEMENTS):
            variants.append(
                f"{text[: key.start()]}{duplicate_member}, {text[key.start() :]}"
            )
            variants.append(f"{text[:end]}, {duplicate_member}{text[end:]}")
    return variants


def test_listing_parser_matches_python_reference(spark):
    def parse_reference(text):
        envelope = load(text)
        if not isinstance(envelope, dict):
            return "malformed" if text.strip(" ") else "blank", None, None, None
        payload = envelope.get("payload")
        price = at(payload, "price")
        latitude = at(payload, "geoLocation", "latitude")
        return (
            None if isinstance(payload, dict) else "no_payload",
            (
                int(price)
                if isinstance(price, Number) and re.fullmatch(r"-?\d+", price)
                else None
            ),
            float(latitude) if isinstance(latitude, Number) else None,
            as_text(at(payload, "postcode")),
        )

    location = {"latitude": -33.5, "longitude": 151.25}
    payload = {
        "agent": 'A "B"',
        "price": 950,
        "geoLocation": location,
        "x": [{}],
        "postcode": "0800",
    }
    texts = generate_corrupted_variants(line(payload))
    parsed_df = parse_lines(frame(spark, zip(texts), "line string"))
    actual_df = parsed_df.select("line", "fault", "price", "latitude", "postcode")
    assert_same_rows(actual_df, [(text, *parse_reference(text)) for text in texts])


def test_census_parser_matches_python_reference(spark):
    def iter_valid_observations(text):
        data = at(load(text), "data")
        dimensions = at(data, "structure", "dimensions", "observation")
        observations = at(data, "dataSets", 0, "observations")
        ids = [at(d, "id") for d in dimensions] if isinstance(dimensions, list) else []
        if not (isinstance(observations, dict) and "STATE" in ids and "REGION" in ids):
            return
        for key, entry in observations.items():
            segments = [
                (at(key.split(":"), i), i) for i in map(ids.index, ("STATE", "REGION"))
            ]
            if all(
                is_valid_index(segment, at(dimensions, i, "values"))
                for segment, i in segments
            ):
                measure = at(entry, 0)
                is_number = isinstance(measure, str) and isinstance(
                    load(measure), Number
                )
                yield text, key, measure if is_number else None

    def is_valid_index(segment, codes):
        return (
            (segment or "").isdigit()
            and isinstance(codes, list)
            and int(segment) < len(codes)
        )

    texts = generate_corrupted_variants(
        json.dumps(
            build_postcode_message([("Victoria", "3000", 41.5), ("Tasmania", None, 7)])
        )
    )
    bodies_df = frame(spark, zip(texts, texts), "text string, body string")
    decoded_df = decoding.sound(
        decoding.decode_by_name(messages.parse_cube(bodies_df, "body"))
    )
    expected = [row for text in texts for row in iter_valid_observations(text)]
    assert_same_rows(decoded_df.select("text", "observation_key", "measure"), expected)
    classified_df = bodies_df.select("text", messages.is_message(bodies_df["body"]))
    assert_same_rows(
        classified_df,
        [(text, isinstance(at(load(text), "data"), dict)) for text in texts],
    )
