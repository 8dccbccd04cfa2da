"""Parse the listing service's JSON into flat, typed records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from verandah import schemas
from verandah.functions import json_text
from verandah.functions.dates import format_iso_time, parse_iso_time
from verandah.functions.evaluation import let, evaluate_once
from verandah.sources.landing import PAYLOAD, envelope

_FIELDS = schemas.LISTING_FIELDS | {
    "city": schemas.TEXT,
    "execution_time": schemas.TEXT,
}
# Maps each field to its path in the payload.
_PATHS = (
    {name: schemas.camel_case(name) for name in _FIELDS}
    | {name: f"geoLocation.{name}" for name in schemas.COORDINATE_FIELDS}
    | {"execution_time": "execution_time"}
)
_PAYLOAD = schemas.build_schema(
    **{
        _PATHS[name]: data_type
        for name, data_type in _FIELDS.items()
        if name not in schemas.COORDINATE_FIELDS
    },
    geoLocation=schemas.build_schema(**schemas.COORDINATE_FIELDS),
)
_TEXT_MEMBERS = [member.name for member in _PAYLOAD if member.dataType == schemas.TEXT]

DECLARED_MEMBERS = tuple(_PAYLOAD.names)
RECORD_COLUMNS = ("record_id", "element_index", *_FIELDS)


def parse_lines(lines: DataFrame, member: str = PAYLOAD) -> DataFrame:
    """Parse landing lines with the payload under `member`, adding `RECORD_COLUMNS` and `fault`.

    `fault` is null for a valid line: one complete JSON object whose payload is an object.
    Otherwise it is `blank`, `malformed` or `no_payload`. Missing fields, mistyped numbers and
    invalid timestamps become null without affecting other fields. String fields preserve any
    value verbatim.
    """
    parsed = lines.withColumn("_envelope", _parsed_envelope(member)).selectExpr(
        *lines.columns,
        f"""CASE WHEN _envelope.`{member}` IS NOT NULL THEN NULL
                 WHEN _envelope IS NOT NULL THEN 'no_payload'
                 WHEN trim(line) = '' THEN 'blank'
                 ELSE 'malformed' END AS fault""",
        "_envelope.record_id",
        "_envelope.element_index",
        *(f"_envelope.`{member}`.{path} AS {name}" for name, path in _PATHS.items()),
    )
    return parsed.withColumn("execution_time", parse_iso_time(F.col("execution_time")))


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records from `parse_lines` whose `fault` is null."""
    return parsed.filter(F.isnull("fault")).select(*RECORD_COLUMNS)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body` with `elements`, which is null unless the body is one complete JSON array."""
    return responses.withColumn("elements", _elements()).drop("body")


def ingest_array_responses(parsed: DataFrame, member: str = PAYLOAD) -> DataFrame:
    """Explode the output of `parse_responses` into one landing `line` per JSON object.

    The payload keeps all its members, including those outside the schema, and is enriched with
    the requested city and fetch time. The envelope's `record_id` is the response id, and
    `element_index` is the object's position in the response.
    """
    elements = parsed.select(
        "response_id",
        "city",
        "fetched_at",
        F.posexplode("elements").alias("element_index", "element"),
    )
    return elements.filter(F.isnotnull("element")).select(
        _landing_line(member).alias("line")
    )


def undeclared_members(member: str = PAYLOAD) -> Column:
    """Return the payload members of a valid `line` that are not in the schema, as raw JSON."""
    payload = let(json_text.members(F.col("line"))[member], json_text.members)
    return F.map_filter(payload, lambda name, _: ~name.isin(*DECLARED_MEMBERS))


# Cache these expressions: building one takes as long as parsing tens of thousands of lines.
@cache
def _elements() -> Column:
    return evaluate_once(json_text.array_objects(F.col("body")))


@cache
def _landing_line(member: str) -> Column:
    fetched_at = F.col("fetched_at")
    payload = json_text.with_members(
        F.col("element"),
        _TEXT_MEMBERS,
        city=F.trim("city"),
        execution_time=format_iso_time(fetched_at),
    )
    metadata_cols = (F.col("response_id"), fetched_at, F.col("element_index"))
    return envelope(payload, *metadata_cols, member=member)


@cache
def _parsed_envelope(member: str) -> Column:
    line = F.col("line")
    schema = schemas.build_schema(
        record_id=schemas.LONG, element_index=schemas.INT, **{member: _PAYLOAD}
    )
    fields_ddl = ", ".join(
        f"`{field.name}`:{field.dataType.simpleString()}" for field in schema
    )

    def null_if_reformatted(parsed: Column) -> Column:
        string_values = F.array(*(parsed[member][name] for name in _TEXT_MEMBERS))
        return F.when(
            F.exists(string_values, json_text.may_be_respelt), None
        ).otherwise(parsed)

    fast_path = let(json_text.parse_strict(line, fields_ddl), null_if_reformatted)

    # For the few remaining lines, extract each member's raw text and cast it individually.
    fallback = F.when(json_text.is_object(line), _typed_object(line, schema))
    return evaluate_once(F.coalesce(fast_path, fallback))


def _typed_object(raw_json: Column, schema: StructType) -> Column:
    def cast_fields(members: Column) -> Column:
        values = (
            _typed(members[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        return F.when(F.isnotnull(members), F.struct(*values))

    return let(json_text.extract_members(raw_json, schema.names), cast_fields)


def _typed(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return _typed_object(value["bare"], data_type)
    if data_type == schemas.TEXT:
        return F.coalesce(value["content"], value["bare"])
    # Among unquoted JSON values only numbers can be cast, and integer types need integer literals.
    return value["bare"].try_cast(data_type.simpleString())
