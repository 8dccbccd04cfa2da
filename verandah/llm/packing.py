"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of n tokens costs
n + n * n / `attention_parity`. Documents are hash-partitioned by id into pools of bounded size,
which mixes sources and avoids skew from a large source. Each pool uses the minimum number of
sequences, and its pieces are assigned longest first to the lowest-cost sequence with enough
capacity. The result does not depend on the input partitioning.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.llm.batches import arrow_schema, slices
from verandah.llm.inputs import document_bytes
from verandah.llm.tokens import ID_BYTES, Encoder, pack_ids

# The length at which attention costs as much as the other layers: 6 times a hidden size of 768.
ATTENTION_PARITY = 4608

_POOLS_PER_TASK = 16
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)


class Placement(NamedTuple):
    """The sequence and offset assigned to `length` tokens of a document, beginning at `start`."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def estimate_training_cost[Length: (int, Column)](
    length: Length, attention_parity: int
) -> Length:
    """Estimate the compute cost of a piece, in units of one token without attention."""
    return length + length * length / attention_parity


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    attention_parity: int = ATTENTION_PARITY,
    pool_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the tokens into sequences as pieces.

    Returns one row per piece: `doc_id`, `start`, `length`, `ids` (little-endian uint32),
    `doc_tokens`, `sequence_id` and `offset`. Null or empty text produces only `end_id`, and ties
    are broken by the smaller id. Each pool holds about `pool_bytes` of text and needs less than one
    sequence of padding.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer = sc.broadcast(Encoder.load(tokenizer_path))
    texts = document_bytes(documents)
    # Add a fixed per-document overhead, since even empty documents use memory.
    total_bytes = texts.agg(F.sum(F.length("text") + 64)).first()[0]
    n_pools = ceil((total_bytes or 1) / pool_bytes)
    schema = arrow_schema(_PIECE_SCHEMA)

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer.value)
        eos = pack_ids([end_id])
        chunks = (chunk for batch in batches for chunk in slices(batch))
        rows = (
            row
            for chunk in chunks
            for row in zip(*(c.to_pylist() for c in chunk.columns))
        )
        for pool, group in groupby(rows, itemgetter(0)):
            encoded = [
                (i, encoder.encode(t.decode(errors="replace")) + eos)
                for _, i, t in group
            ]
            lengths = [len(ids) // ID_BYTES for _, ids in encoded]
            pieces = []
            for doc_index, start, length, sequence, offset in assign_to_sequences(
                lengths, capacity, attention_parity
            ):
                doc_id, ids = encoded[doc_index]
                piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                position = (sequence * n_pools + pool, offset)
                pieces.append(
                    (doc_id, start, length, piece_ids, lengths[doc_index], *position)
                )
            yield pa.record_batch(list(zip(*pieces)), schema=schema)

    n_partitions = max(
        ceil(n_pools / _POOLS_PER_TASK), min(n_pools, sc.defaultParallelism)
    )
    with_pool = texts.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(n_pools)).alias("pool"), "*"
    )
    partitioned = with_pool.repartitionById(
        n_partitions, (F.col("pool") % n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("pool", "doc_id").mapInArrow(
        pack_pools, _PIECE_SCHEMA
    )


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, attention_parity: int
) -> Iterator[Placement]:
    """Assign documents, longest first, to the lowest-cost sequence with enough capacity.

    A document that fits nowhere is split to fill the emptiest sequence, and the rest is requeued.
    """
    pieces = sorted((-length, doc_index, 0) for doc_index, length in enumerate(lengths))
    by_usage = [(0, 0.0, sequence) for sequence in range(ceil(sum(lengths) / capacity))]
    # Piece lengths never increase, so a sequence that fits one piece also fits any later piece.
    candidates_by_cost = []
    while pieces:
        neg_length, doc_index, start = heapq.heappop(pieces)
        length = -neg_length
        while by_usage and by_usage[0][0] + length <= capacity:
            used, cost, sequence = heapq.heappop(by_usage)
            heapq.heappush(candidates_by_cost, (cost, sequence, used))
        if candidates_by_cost:
            cost, sequence, used = heapq.heappop(candidates_by_cost)
        else:
            used, cost, sequence = heapq.heappop(by_usage)
            length = capacity - used
            heapq.heappush(pieces, (neg_length + length, doc_index, start + length))
        yield Placement(doc_index, start, length, sequence, used)
        cost += estimate_training_cost(length, attention_parity)
        heapq.heappush(by_usage, (used + length, cost, sequence))


def assemble_sequences(
    pieces: DataFrame,
    capacity: int = 1024,
    pad_id: int = 0,
    attention_parity: int = ATTENTION_PARITY,
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Each row has the sequence's `ids` and `cost`, and the `doc_ids` and `lengths` of its pieces in
    order. A sequence is padded to `capacity` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        ).alias("pieces"),
        F.sum("length").alias("tokens"),
        F.sum(estimate_training_cost(F.col("length"), attention_parity)).alias("cost"),
    )
    pad_length = F.when(
        F.bit_count("tokens") > 1, capacity - F.col("tokens")
    ).otherwise(0)
    padding = F.unhex(F.repeat(F.lit(pack_ids([pad_id]).hex()), pad_length.cast("int")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        "cost",
    )
