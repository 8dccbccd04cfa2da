"""Test that corpus operators with salted shuffles recover from lost shuffle output."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import SKEW_SETTINGS, assert_same_rows
from tests.test_lost_executors import known_shuffles, drop_one_map_output
from verandah.llm import queries
from verandah.session import temporary_settings


@pytest.mark.parametrize("query", [queries.repeated_strings, queries.simhash_groups])
def test_result_is_unchanged_after_task_recomputation(spark, samples, query):
    def run_query():
        return query(spark, str(samples / "sf0.001")).toArrow()

    baseline = run_query()
    initial_shuffles = known_shuffles(spark)
    handled_shuffles = set(initial_shuffles)
    with temporary_settings(spark, SKEW_SETTINGS), ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_query)
        while not future.done():
            drop_one_map_output(spark, handled_shuffles)
            time.sleep(0.002)

    assert handled_shuffles > initial_shuffles
    assert_same_rows(future.result(), baseline)
