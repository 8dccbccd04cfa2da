"""Test data builders. All listings, agencies and census values are synthetic."""

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from verandah import schemas
from verandah.operators.shaping import flatten_struct

_record_ids = itertools.count(1)


def frame(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, struct_type), struct_type)


def record(
    url: str | None = "u1", at: str | datetime = "2023-05-01", **overrides: object
) -> dict:
    """Build a feed row, defaulting to a sold house in postcode 2000 with no ingestion delay."""
    fetched_at = datetime.fromisoformat(at) if isinstance(at, str) else at
    defaults = {
        "record_id": next(_record_ids),
        "landed_at": fetched_at,
        "execution_time": fetched_at,
        "city": "Sydney",
        "property_details_url": url,
        "result": "SOLD",
        "property_type": "House",
        "bedrooms": 3,
        "state": "Nsw",
        "postcode": "2000",
    }
    return defaults | overrides


def records(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of feed rows with the `geo_location` struct flattened."""
    return flatten_struct(
        frame(spark, rows, schemas.CAPTURES["listing_feed"]), "geo_location"
    )


def build_census_message(
    observations: Mapping[str, object], **dimensions: Sequence[str | None]
) -> dict:
    """Build a census message with the given observations, dimension ids and code names."""
    dimension_specs = [
        {
            "id": name,
            "values": [
                {"id": f"c{i}", "name": label} for i, label in enumerate(labels)
            ],
        }
        for name, labels in dimensions.items()
    ]
    structure = {"name": "Figures", "dimensions": {"observation": dimension_specs}}
    return {
        "meta": {"id": "M1"},
        "data": {
            "dataSets": [{"observations": dict(observations)}],
            "structure": structure,
        },
    }


def build_postcode_message(
    rows: Sequence[tuple[str | None, str | None, object]],
) -> dict:
    """Build a five-dimension census message with one observation per (state, postcode, measure)."""
    states = list(dict.fromkeys(state for state, _, _ in rows))
    postcodes = list(dict.fromkeys(postcode for _, postcode, _ in rows))
    observations = {
        f"0:{postcodes.index(postcode)}:0:{states.index(state)}:{i}": [measure, 0]
        for i, (state, postcode, measure) in enumerate(rows)
    }
    periods = [str(i) for i in range(len(rows))]
    return build_census_message(
        observations,
        MEASURE=["M"],
        REGION=postcodes,
        LEVEL=["P"],
        STATE=states,
        PERIOD=periods,
    )


def line(payload: object, record_id: object = 1) -> str:
    """Wrap a payload in the landing envelope and serialize it as one JSON line."""
    return json.dumps({"record_id": record_id, "emitted_at": 0, "payload": payload})


def write_landing_file(landing_dir: Path, name: str, lines: Iterable[str]) -> None:
    """Write a JSON Lines file, simulating delivery by an external tool."""
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())


def write_captures(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the capture tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in schemas.CAPTURES.items():
        pq.write_table(
            _arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
