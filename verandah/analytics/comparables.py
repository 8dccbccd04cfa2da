"""Exact nearest-neighbour search for recent sales with the same property type and bedrooms.

A self-join of all sales within range of each other would be quadratic in the market's density.
Instead, sales are partitioned into areas that can be searched independently:

* Sales with the same type, bedrooms, position and day have the same comparables, so they are
  deduplicated into one *query point* (`spot` in column names).
* An *area* combines a type and bedroom count with a grid cube and a period. A query point belongs
  to one area, and each sale is replicated as a *candidate* (`offer`) to every area within range.
* Skewed areas are salted into buckets (`share`) to bound the number of rows a task holds.
* Within a task, each query point traverses a k-d tree of its area's candidates, pruning nodes that
  cannot improve the result.
"""

import sys
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.analytics.cell_tree import find_nearest_sales
from verandah.functions import geo
from verandah.listings.history import URL
from verandah.operators.joins import enrich, salted_join
from verandah.operators.ranking import top_per_key
from verandah.operators.shaping import require_not_null
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize, materialize_as_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 6
# Approximate limit on query points, and separately on candidates, per salt bucket of an area.
ROWS_PER_SALT_BUCKET = 100_000
# Grid cube side length, in search radii. Larger cubes mean fewer sales are replicated across cubes.
_CUBE_RADII = 8

_PROPERTY_KEY = ["property_type", "bedrooms"]
_POINT = [*geo.AXES, "day"]
_QUERY_POINT_KEY = [*geo.AXES, *_PROPERTY_KEY, "day"]
_NEAREST_SCHEMA = (
    "array<struct<distance_m: int, comparable_url: string, comparable_price: bigint>>"
)


def nearest_comparables(
    sales: DataFrame,
    count: int = 3,
    radius_m: int = 2_000,
    days: int = 180,
    cell_mates: int = LEAF_SIZE,
) -> DataFrame:
    """Find each sale's `count` nearest sales of the same type and bedrooms in the prior `days`.

    Distances are rounded to metres, and ties are broken by the lowest URL. `cell_mates` is the
    maximum k-d tree leaf size; it affects performance only.
    """
    located = with_position(sales)
    neighbours = search_nearest_neighbours(located, count, radius_m, days, cell_mates)
    matched = salted_join(located.drop("price"), neighbours, _QUERY_POINT_KEY, "inner")
    return matched.select(URL, F.posexplode("nearest")).selectExpr(
        URL,
        "pos + 1 AS nearness",
        "col.comparable_url",
        "col.comparable_price",
        "col.distance_m",
    )


def with_position(sales: DataFrame) -> DataFrame:
    """Add the position in metres and `day`, dropping sales without a type, bedrooms or location."""
    has_coordinates = geo.has_valid_coordinates(F.col("latitude"), F.col("longitude"))
    return materialize(
        require_not_null(sales, *_PROPERTY_KEY)
        .filter(has_coordinates)
        .withColumns(geo.position("latitude", "longitude"))
        .withColumn("day", F.unix_date(F.to_date("execution_time")))
        .select(*_QUERY_POINT_KEY, URL, "price")
    )


def search_nearest_neighbours(
    located: DataFrame,
    count: int,
    radius_m: int,
    days: int,
    cell_mates: int = LEAF_SIZE,
    share_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return the `nearest` sales for each query point whose area has at least one candidate.

    `compared` counts a query point's distance computations, to both tree nodes and sales.
    `share_rows` is the salt bucket size; it bounds task memory without affecting `nearest`.
    """
    candidates = materialize_as_table(
        top_per_key(located, _QUERY_POINT_KEY, [URL], count, "place")
    )
    area_rows = _assign_areas(candidates, radius_m + 0.501, days)
    area_counts = area_rows.groupBy("area").agg(
        F.expr("count_if(is_spot) AS spots"), F.expr("count_if(NOT is_spot) AS offers")
    )
    areas = materialize(
        area_counts.filter("spots > 0 AND offers > 0")
        .withColumn("spot_shares", F.ceil(F.col("spots") / share_rows))
        .withColumn("offer_shares", F.ceil(F.col("offers") / share_rows))
    )
    num_rows = (
        areas.selectExpr("sum(spots * offer_shares + offers * spot_shares)").first()[0]
        or 0
    )
    # Most areas are tiny, so they are searched in batches, keyed by `lot`.
    num_partitions = get_shuffle_partitions(located.sparkSession)
    num_batches = max(num_partitions, ceil(num_rows / share_rows))
    salted = _salt_areas(
        enrich(area_rows, areas.drop("spots", "offers"), ["area"], "inner")
    )
    batched = salted.withColumn("lot", F.pmod("area", F.lit(num_batches))).repartition(
        num_partitions, "lot"
    )

    search = partial(
        _search_batch, count=count, radius_m=radius_m, days=days, cell_mates=cell_mates
    )
    template = located.selectExpr(
        *_QUERY_POINT_KEY,
        f"CAST(NULL AS {_NEAREST_SCHEMA}) AS nearest",
        "0L AS compared",
    )
    neighbours = batched.groupBy("lot").applyInArrow(
        lambda lot: search(lot), template.schema
    )
    return neighbours.groupBy(*_QUERY_POINT_KEY).agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("nearest"))), 1, count).alias(
            "nearest"
        ),
        F.sum("compared").alias("compared"),
    )


def _assign_areas(candidates: DataFrame, buffer_m: float, days: int) -> DataFrame:
    """Assign each query point to its `area` and replicate candidates to every area within range."""

    def cube_index(metres: Column) -> Column:
        return F.floor(metres / (_CUBE_RADII * buffer_m))

    def period_index(day: Column) -> Column:
        return F.floor(day / max(1, days))

    grid_key = [
        *(cube_index(F.col(axis)) for axis in geo.AXES),
        period_index(F.col("day")),
    ]
    query_rows = candidates.filter("place = 1").select(
        *_QUERY_POINT_KEY, F.xxhash64(*_PROPERTY_KEY, *grid_key).alias("area")
    )
    ranges = {
        f"cube_{a}": (cube_index(F.col(a) - buffer_m), cube_index(F.col(a) + buffer_m))
        for a in geo.AXES
    }
    ranges["period"] = (
        period_index(F.col("day") + 1),
        period_index(F.col("day") + days),
    )
    replicated = candidates.withColumn("price", F.col("price").cast("bigint"))
    for name, (first, last) in ranges.items():
        replicated = replicated.withColumn(name, F.explode(F.sequence(first, last)))
    candidate_rows = replicated.select(
        *_POINT, URL, "price", F.xxhash64(*_PROPERTY_KEY, *ranges).alias("area")
    )
    return query_rows.withColumn("is_spot", F.lit(True)).unionByName(
        candidate_rows.withColumn("is_spot", F.lit(False)), allowMissingColumns=True
    )


def _salt_areas(area_rows: DataFrame) -> DataFrame:
    """Salt each `area` so every query bucket is paired with every candidate bucket exactly once."""

    def assign_salt(should_hash: Column, keys: list[str], count_col: str) -> Column:
        salt = F.pmod(F.xxhash64(*keys), count_col)
        all_salts = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.explode(F.when(should_hash, F.array(salt)).otherwise(all_salts))

    return (
        area_rows.withColumn(
            "spot_share", assign_salt(F.col("is_spot"), _POINT, "spot_shares")
        )
        .withColumn(
            "offer_share", assign_salt(~F.col("is_spot"), [URL], "offer_shares")
        )
        .withColumn("area", F.xxhash64("area", "spot_share", "offer_share"))
        .select("area", "is_spot", *_QUERY_POINT_KEY, URL, "price")
    )


def _search_batch(
    lot: pa.Table, count: int, radius_m: int, days: int, cell_mates: int
) -> pa.Table:
    """Find the `nearest` candidates in the same area for each query point in a batch."""

    def to_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.column_stack([rows[name].to_numpy() for name in _POINT]),
            rows["area"].to_numpy(),
        )

    candidates = lot.filter(pc.invert(lot["is_spot"])).sort_by(URL)
    queries = lot.filter(
        pc.and_(lot["is_spot"], pc.is_in(lot["area"], candidates["area"].unique()))
    )
    distances = indices = np.zeros((0, count), np.int64)
    comparisons = np.zeros(0, np.int64)
    if len(queries):
        distances, indices, comparisons = find_nearest_sales(
            *to_arrays(candidates),
            *to_arrays(queries),
            count,
            radius_m,
            days,
            cell_mates,
        )
    in_range = distances <= radius_m
    matches = candidates.select([URL, "price"]).take(indices[in_range])
    comparables = pa.StructArray.from_arrays(
        [
            distances[in_range].astype(np.int32),
            *(field.combine_chunks() for field in matches.columns),
        ],
        ["distance_m", "comparable_url", "comparable_price"],
    )
    nearest = pa.ListArray.from_arrays(
        np.append(0, in_range.sum(axis=1).cumsum()), comparables
    )
    results = {"nearest": nearest, "compared": comparisons}
    return pa.table({name: queries[name] for name in _QUERY_POINT_KEY} | results)
