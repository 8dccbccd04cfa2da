"""Exact top-k search by integer inner product, over a bit-sliced index.

The index is a table with one row per block of vectors. Each pair of a query block and an index
block (a tile) is scored in a task of bounded size, which emits only its top k rows per query.
Nothing is broadcast, so both sides may be of any size.
"""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.llm import bit_slices
from verandah.llm.batches import map_slices
from verandah.llm.inputs import deduplicate_by_id
from verandah.operators.ranking import top_per_key
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize_as_table

# Small enough for the bitmaps of a whole query batch to fit in the CPU cache.
_QUERY_BATCH_SIZE = 8


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each component x of `embedding` to floor(scale * x).

    A vector is dropped if it is null, contains a null or non-finite value, or has a squared norm
    that would overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_embeddings = deduplicate_by_id(embeddings, "vec_id", "embedding").filter(
        squared_norm_bound < 2.0**63
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a bit-sliced index of quantised vectors that can be stored and reused across searches.

    Each row contains a block's sorted `ids`, each dimension's minimum (`lowest`), and `depth`
    bitmaps per dimension that encode the offsets from that minimum.
    """

    def encode_blocks(batch: pa.RecordBatch) -> Sequence:
        rows = []
        for block, members in zip(batch["block"].to_pylist(), batch["members"]):
            ids, values = _unpack_block(members)
            min_values = values.min(axis=0)
            slices = bit_slices.slice_attributes(values - min_values)
            rows.append((block, ids, min_values, len(slices), slices.tobytes()))
        return list(zip(*rows))

    schema = "block long, ids array<long>, lowest array<long>, depth int, slices binary"
    return map_slices(_group_into_blocks(vectors, block_rows), encode_blocks, schema)


def search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 512
) -> DataFrame:
    """Return up to k top matches per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` are quantised vectors. Self-matches (same id) are excluded, and ties are broken by
    ascending id. Shorter vectors are treated as zero-padded.
    """

    def search_tiles(batch: pa.RecordBatch) -> Sequence:
        results = (_search_tile(tile, k) for tile in batch.to_struct_array())
        return [
            np.concatenate(column)
            for column in zip(*(chunk for result in results for chunk in result))
        ]

    index = materialize_as_table(index)
    query_blocks = materialize_as_table(
        _group_into_blocks(queries, block_queries).withColumnRenamed("block", "asked")
    )
    max_index_block = index.agg(F.max("block")).first()[0] or 0
    max_query_block = query_blocks.agg(F.max("asked")).first()[0] or 0
    num_partitions = min(
        (max_index_block + 1) * (max_query_block + 1),
        get_shuffle_partitions(index.sparkSession),
    )

    def replicate_blocks(
        df: DataFrame, other_block_col: str, max_block: int
    ) -> DataFrame:
        replicated = df.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_block))),
        )
        return replicated.repartition(num_partitions, "block", "asked").hint("merge")

    tiles = replicate_blocks(index, "asked", max_query_block).join(
        replicate_blocks(query_blocks, "block", max_index_block), ["block", "asked"]
    )
    candidates = map_slices(
        tiles, search_tiles, "query_id long, vec_id long, score long"
    )
    top_matches = top_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _group_into_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    num_blocks = max(1, ceil(vectors.count() / block_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block")
    partitioned = vectors.select(
        block, F.struct("vec_id", "vector").alias("member")
    ).repartition("block")
    return partitioned.groupBy("block").agg(F.collect_list("member").alias("members"))


def _unpack_block(
    members: pa.ListScalar, min_width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted ids and its vectors as a matrix of at least `min_width` columns."""
    ids, vectors = members.values.flatten()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), max(min_width, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    order = np.argsort(ids.to_numpy())
    return ids.to_numpy()[order], matrix[order]


def _search_tile(tile: pa.StructScalar, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    ids = tile["ids"].values.to_numpy()
    min_values = tile["lowest"].values.to_numpy()
    slices = np.frombuffer(tile["slices"].as_py(), "<u8")
    slices = slices.reshape(tile["depth"].as_py(), len(min_values), -1)
    query_ids, queries = _unpack_block(tile["members"], len(min_values))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_ids = query_ids[start : start + _QUERY_BATCH_SIZE]
        weights = queries[start : start + _QUERY_BATCH_SIZE, : len(min_values)]
        sums, constant = bit_slices.weighted_sums(slices, weights)
        query_idx, row_idx = bit_slices.top_rows(
            sums, bit_slices.to_bitmaps(ids != batch_ids[:, None]), k
        )
        scores = (
            bit_slices.read_values(sums, query_idx, row_idx)
            + (constant + weights @ min_values)[query_idx]
        )
        yield batch_ids[query_idx], ids[row_idx], scores
