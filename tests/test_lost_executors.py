"""Test recovery from shuffle data loss in jobs that distribute rows by partition ID or sampling."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_captures
from tests.support import SKEW_SETTINGS, assert_same_rows, connect_duckdb
from verandah import definitions
from verandah.catalog import all_queries
from verandah.session import temporary_settings


def drop_one_map_output(spark, handled_ids: set[int]) -> None:
    """Simulate executor loss by unregistering one map output from each newly completed shuffle."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    for shuffle_id in known_shuffles(spark) - handled_ids:
        status = tracker.shuffleStatuses().get(shuffle_id)
        if status.isDefined() and status.get().findMissingPartitions().isEmpty():
            map_statuses = status.get().mapStatuses()
            if len(map_statuses):
                tracker.unregisterMapOutput(shuffle_id, 0, map_statuses[0].location())
            handled_ids.add(shuffle_id)


def known_shuffles(spark) -> set[int]:
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))


@pytest.mark.parametrize(
    "name",
    ["listing_versions", "price_outliers", "sorted_listing_export", "upsert_listings"],
)
def test_task_recomputation_preserves_results(spark, tmp_path, name):
    data_dir = write_edge_case_captures(tmp_path)
    existing_ids = known_shuffles(spark)
    handled_ids = set(existing_ids)
    with temporary_settings(spark, SKEW_SETTINGS), ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: all_queries()[name](spark, data_dir).toArrow())
        while not future.done():
            drop_one_map_output(spark, handled_ids)
            time.sleep(0.002)

    assert handled_ids > existing_ids
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(
            future.result(), connection.sql(definitions.load(name)).to_arrow_table()
        )
