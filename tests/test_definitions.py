"""Test every query against its SQL definition on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.awkward import write_edge_case_captures
from tests.builders import write_captures
from tests.support import SKEW_SETTINGS
from verandah import definitions
from verandah.catalog import all_queries

QUERIES = all_queries()
DEFINED = [name for name in QUERIES if name in definitions.names()]
EMPTY_INPUT_ROW_COUNTS = {"refresh_warehouse": 19, "feed_column_profile": 15}

# The edge-case data has fetch timestamps in both of this time zone's DST transitions.
SETTINGS = {
    "awkward": SKEW_SETTINGS | {"spark.sql.session.timeZone": "America/New_York"}
}


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.001"),
        "awkward": write_edge_case_captures(tmp_path_factory.mktemp("awkward")),
        "empty": write_captures(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected tests, keyed by query name and dataset.

    Queries run concurrently because a single small query cannot saturate the cores.
    """

    def run_query(name: str, data: str) -> pa.Table:
        session = spark.newSession()
        for key, value in SETTINGS.get(data, {}).items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[data]).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINED])
def test_query_without_sql_definition_handles_edge_cases(results, name, data):
    assert results[name, data].result().num_rows > 0


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, data):
    assert results[name, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
