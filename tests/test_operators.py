"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.support import SKEW_SETTINGS, as_tuples, assert_same_rows, physical_plan
from verandah import schemas
from verandah.operators import joins, moments, sequences, shaping
from verandah.operators.as_of import as_of_join
from verandah.operators.clipping import sigma_clip
from verandah.operators.components import find_linked_groups
from verandah.operators.merge import (
    high_water_mark,
    filter_from_high_water_mark,
    upsert,
)
from verandah.operators.ordering import with_row_position
from verandah.operators.quantiles import exact_quantiles, with_quantile_bands
from verandah.operators.ranking import dedup_by_key, first_record_per_source
from verandah.operators.skew import find_hot_keys, dedup_within_batches
from verandah.operators.tally import ObservedMetrics
from verandah.operators.views import sql_over_views
from verandah.session import temporary_settings


def skewed_keys(rng, count):
    return rng.choices(
        ["hot", None, *map(str, range(60))], weights=[40, 20, *[1] * 60], k=count
    )


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_unwrap_and_flatten_return_nulls_for_null_struct(spark):
    schema = "id int, payload struct<name: string, geo: struct<y: int, x: int>>"
    df = frame(
        spark, [(1, {"name": "a", "geo": {"y": 2, "x": 3}}), (2, {"name": "b"})], schema
    )
    flat_df = shaping.flatten_struct(
        shaping.unwrap_envelope(df, "payload", keep=["id"]), "geo"
    )
    assert flat_df.columns == ["id", "name", "y", "x"]
    assert as_tuples(flat_df) == [(1, "a", 2, 3), (2, "b", None, None)]


def test_filters_compare_strings_exactly(spark):
    df = frame(spark, [("A",), (" A ",), ("a",), ("",), (None,)], "code string")

    def collect_codes(filtered_df):
        return [row.code for row in filtered_df.collect()]

    assert collect_codes(shaping.require_not_null(df, "code")) == ["A", " A ", "a", ""]
    assert collect_codes(shaping.exclude_codes(df, "code", ["A"])) == [" A ", "a", ""]
    assert collect_codes(shaping.find_unknown_values(df, "code", ["A"])) == [
        "a",
        "",
        None,
    ]


def test_cast_columns_selects_reorders_and_truncates(spark):
    df = frame(spark, [(2.7, 5, "x")], "value double, code int, other string")
    cast_df = shaping.cast_columns(
        df, schemas.build_schema(code=schemas.TEXT, value=schemas.LONG)
    )
    assert as_tuples(cast_df) == [("5", 2)]


def test_dedup_keeps_latest_record_and_groups_null_keys(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, 1),
        ("a", 2, None),
        ("a", 2, 1),
        (None, None, 1),
        (None, 1, 0),
    ]
    deduped_df = dedup_by_key(
        frame(spark, rows, "key string, time int, id int"), ["key"], ["time", "id"]
    )
    assert_same_rows(deduped_df, [("a", 2, 1), (None, 1, 0)])


def test_first_record_per_source_orders_by_file_path_then_line_text(spark):
    rows = [("m", "b", "a"), ("m", "a", "z"), ("m", "a", "Z"), ("n", "c", "x")]
    df = frame(spark, rows, "metric string, file_path string, line string")
    assert_same_rows(
        first_record_per_source(df, "metric"), [("m", "a", "Z"), ("n", "c", "x")]
    )


def test_high_water_mark_filter_is_inclusive(spark):
    df = frame(spark, [(1,), (2,), (3,), (None,)], "week int")
    assert high_water_mark(df, "week") == 3
    assert high_water_mark(df.limit(0), "week") is None
    assert as_tuples(filter_from_high_water_mark(df, "week", 2)) == [(2,), (3,)]
    assert as_tuples(filter_from_high_water_mark(df, "week", None)) == [
        (1,),
        (2,),
        (3,),
    ]


def test_upsert_matches_null_keys_and_keeps_target_duplicates(spark, either_plan):
    target_df = frame(
        spark, [*[(None, 1)] * 5, ("a", 1), ("b", 1)], "key string, value int"
    )
    source_df = frame(spark, [(None, 2), ("a", None), ("c", 2)], target_df.schema)
    expected = [("a", None, "updated"), ("b", 1, "kept"), ("c", 2, "inserted")]
    assert_same_rows(
        upsert(target_df, source_df, ["key"]), expected + [(None, 2, "updated")] * 5
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_enrich_matches_plain_join(spark, either_plan, how):
    fact_df = frame(
        spark, zip(skewed_keys(random.Random(1), 300), range(300)), "key string, n int"
    )
    lookup_df = frame(
        spark, [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], "key string, value int"
    )
    assert_same_rows(
        joins.enrich(fact_df, lookup_df, ["key"], how),
        fact_df.join(lookup_df, "key", how),
    )


def test_large_lookup_uses_salted_join_instead_of_broadcast(spark):
    fact_df = spark.range(4_000, numPartitions=8).selectExpr(
        "IF(id < 0, '', 'hot') AS key", "id"
    )
    lookup_df = frame(spark, [("hot", "x" * 100)], "key string, value string")
    assert "BroadcastHashJoin" in physical_plan(
        joins.enrich(fact_df, lookup_df, ["key"])
    )

    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    broadcast_conf = {joins.BROADCAST_BYTES_SETTING: "100"}
    with temporary_settings(spark, SKEW_SETTINGS | shuffle_conf | broadcast_conf):
        joined_df = joins.enrich(fact_df, lookup_df, ["key"])
        assert "Broadcast" not in physical_plan(joined_df)
        partition_sizes = Counter(as_tuples(joined_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 4_000 and max(partition_sizes.values()) <= 1_000


def test_left_join_all_keeps_left_keys_and_fans_out_on_duplicates(spark):
    left_df = frame(spark, [("a", 1), ("b", None), (None, 3)], "key string, x int")
    right_df = frame(
        spark, [("a", 4), ("a", 5), ("c", 6), (None, 7)], "key string, y int"
    )
    expected = [("a", 1, 4), ("a", 1, 5), ("b", None, None), (None, 3, None)]
    assert_same_rows(joins.left_join_all(left_df, [right_df], ["key"]), expected)


def test_find_hot_keys_returns_keys_above_threshold(spark):
    df = frame(spark, [("a",)] * 4 + [(None,)] * 9 + [("b",)] * 3, "key string")
    assert not find_hot_keys(df, ["key"])
    with temporary_settings(spark, SKEW_SETTINGS):
        hot_keys = find_hot_keys(df, ["key"])
    assert_same_rows(df.filter(hot_keys.holds_row()).distinct(), [("a",), (None,)])


def test_window_measures_are_correct_across_slice_boundaries(spark, either_plan):
    rng = random.Random(2)
    times = rng.sample(range(400), 400)
    values = rng.choices([None, 1, 5], weights=[60, 1, 1], k=400)
    rows = list(zip(skewed_keys(rng, 400), times, values))
    result_df = sequences.with_window_measures(
        frame(spark, rows, "key string, time int, value int"),
        ["key"],
        ["time"],
        last=sequences.previous_value(F.col("value")),
        next=sequences.next_value(F.col("time")),
        before=sequences.sum_before(F.col("value")),
        size=sequences.total(F.lit(1)),
    )

    expected = []
    for key, group in group_by_key(
        (key, (time, value)) for key, time, value in rows
    ).items():
        group.sort()
        for i, (time, value) in enumerate(group):
            preceding = [v for _, v in group[:i] if v is not None]
            next_time = group[i + 1][0] if i + 1 < len(group) else None
            prev_value = preceding[-1] if preceding else None
            expected.append(
                (key, time, value, prev_value, next_time, sum(preceding), len(group))
            )
    assert_same_rows(result_df, expected)


def test_window_measures_distribute_exact_duplicates_across_partitions(spark):
    df = spark.range(4_000, numPartitions=8).selectExpr(
        "'hot' AS key", "id * 0 AS time"
    )
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, SKEW_SETTINGS | shuffle_conf):
        ranked_df = sequences.with_window_measures(
            df, ["key"], ["time"], place=sequences.sum_before(F.lit(1))
        )
        positions, partition_ids = zip(
            *as_tuples(ranked_df.select("place", F.spark_partition_id()))
        )
    assert sorted(positions) == list(range(4_000))
    assert max(Counter(partition_ids).values()) <= 1_000


def test_exact_quantiles_match_numpy(spark, either_plan):
    rng = random.Random(3)
    rows = [
        (key, rng.choice([None, 7, rng.randrange(10**6)]))
        for key in skewed_keys(rng, 600)
    ]
    quantiles = {
        "lowest": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "upper": 0.9,
        "highest": 1.0,
    }
    df = frame(spark, rows, "key string, value long")
    groups = group_by_key(row for row in rows if row[1] is not None)
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", **quantiles),
        [
            (
                key,
                len(group),
                sum(group),
                *np.quantile(group, list(quantiles.values())).tolist(),
            )
            for key, group in groups.items()
        ],
    )


def test_tied_values_get_same_quantile_band(spark, either_plan):
    rng = random.Random(8)
    rows = [(key, rng.randrange(12)) for key in skewed_keys(rng, 300)]
    banded_df = with_quantile_bands(
        frame(spark, rows, "key string, value int"), ["key"], "value", 4, "band"
    )
    groups = group_by_key(rows)
    expected = [
        (
            key,
            value,
            1 + 4 * sum(other < value for other in groups[key]) // len(groups[key]),
        )
        for key, value in rows
    ]
    assert_same_rows(banded_df, expected)


def test_moments_stay_exact_at_int64_limits_and_after_retraction(spark):
    max_long = 2**63 - 1
    groups = {
        "ordinary": [1_000_000, 1_000_001, 650_000],
        "close and huge": [max_long, max_long - 1, max_long - 5],
        "far apart": [max_long, -max_long - 1, max_long, 0],
        "around a split": [10**9 - 1, 10**9, -(10**9) + 1],
        "equal": [5, 5],
        "single": [9],
    }
    rows = [(key, value, 1) for key, values in groups.items() for value in values]
    rows += [(key, max_long, weight) for key in groups for weight in (1, -1)]
    grouped = frame(spark, rows, "key string, value long, weight int").groupBy("key")
    result_df = moments.with_mean_and_stddev(
        grouped.agg(*moments.build_totals_aggregates("value", "weight"))
    )
    expected = [
        (
            key,
            float(statistics.mean(values)),
            statistics.stdev(values) if values[1:] else None,
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        result_df.select("key", "mean", "deviation"), expected, tolerance=1e-14
    )


def test_as_of_join_matches_latest_update_at_or_before_event_time(spark, either_plan):
    rng = random.Random(4)
    facts = [(key, rng.randrange(20)) for key in skewed_keys(rng, 200)]
    updates = [
        (key, rng.randrange(3, 20), i) for i, key in enumerate(skewed_keys(rng, 80))
    ]
    joined_df = as_of_join(
        frame(spark, facts, "key string, at int"),
        frame(spark, updates, "key string, since int, id int"),
        ["key"],
        "at",
        ["since", "id"],
    )

    def get_latest_update(key, ts):
        matches = (
            row[1:]
            for row in updates
            if key is not None and row[0] == key and row[1] <= ts
        )
        return max(matches, default=(None, None))

    assert_same_rows(joined_df, [(*fact, *get_latest_update(*fact)) for fact in facts])


def test_connected_components_handle_long_chains_and_large_cliques(spark, either_plan):
    nodes = random.Random(5).sample(range(1_000), 140)
    chain = nodes[:70]
    clique = nodes[70:130]
    isolated = nodes[130:]
    memberships = [
        (node, str(pair)) for pair in itertools.pairwise(chain) for node in pair
    ]
    memberships += [(node, "crowd") for node in clique * 2] + [
        (n, f"own {n}") for n in isolated
    ]
    result_df = find_linked_groups(
        frame(spark, memberships, "node int, link string"), "node", "link"
    )
    expected = [
        (node, min(group)) for group in (chain, clique) for node in sorted(group)[1:]
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("tail", [3, 1_000])
def test_sigma_clip_matches_exact_iterative_clipping(spark, either_plan, tail):
    def clip(values):
        sample = values
        for iterations in itertools.count():
            mean = Fraction(sum(sample), len(sample))
            sum_squares = sum((value - mean) ** 2 for value in sample)
            inliers = [
                v
                for v in sample
                if (v - mean) ** 2 * (len(sample) - 1) <= 9 * sum_squares
            ]
            if inliers == sample:
                return len(sample), len(values) - len(sample), float(mean), iterations
            sample = inliers

    rng = random.Random(6)
    groups = {
        "heavy tail": [round(rng.lognormvariate(10, 0.5)) for _ in range(300)],
        "one per sweep": [*range(30), *(10**power for power in range(3, 9))],
        "both sides": [-900, *range(60), 950, 950],
        "on the limit": [100, *[109] * 17, 118],
        "equal": [4, 4, 4],
        "single": [1],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = frame(spark, [*rows, (None, 1), ("single", None)], "key string, value long")
    clipped_df = sigma_clip(df, ["key"], "value", sigmas=3, tail=tail)
    assert_same_rows(
        clipped_df, [(key, *clip(values)) for key, values in groups.items()]
    )


def test_row_positions_are_consecutive_across_partitions(spark):
    values = random.Random(7).sample(range(500), 500)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = with_row_position(
            frame(spark, zip(values), "n int"), [F.desc("n")], "position"
        )
        assert ranked_df.rdd.getNumPartitions() > 1
        assert as_tuples(ranked_df) == [(499 - i, i + 1) for i in range(500)]


def test_observed_metrics_are_correct_when_stage_output_is_empty(spark, tmp_path):
    metrics = ObservedMetrics(spark.range(10), rows_seen=F.count("*"))
    metrics.rows.filter("id < 0").groupBy("id").count().write.parquet(
        str(tmp_path / "out")
    )
    assert metrics.result() == {"rows_seen": 10}


def test_sql_over_views_resolves_dataframes_by_name(spark):
    query = "SELECT count(*) FROM few JOIN many USING (id)"
    count_df = sql_over_views(spark, query, few=spark.range(3), many=spark.range(1, 9))
    assert as_tuples(count_df) == [(2,)]


def test_dedup_within_batches_keeps_one_row_per_key_per_batch(spark):
    key = F.when(F.col("id") % 3 == 0, F.col("id")).when(F.col("id") % 3 == 1, -1)
    df = spark.range(30_000, numPartitions=3).select(
        key.alias("key"), F.lit("x").alias("_row")
    )
    key_counts = Counter(row.key for row in dedup_within_batches(df, ["key"]).collect())
    assert key_counts == dict.fromkeys(range(0, 30_000, 3), 1) | {-1: 3, None: 3}
    assert dedup_within_batches(df.filter("key < -1"), ["key"]).collect() == []
