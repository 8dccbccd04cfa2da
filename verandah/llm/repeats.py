"""Exact substring deduplication across a corpus, using a distributed suffix array.

A substring of length n is a duplicate if and only if its suffix shares an n-byte prefix with an
adjacent suffix in sorted order. Suffixes are sorted per bucket, never globally:

1. Partition suffixes into buckets by anchor, which co-locates equal substrings. Only offsets are
   shuffled at this stage. A bucket whose anchor occurs once has no duplicates and is skipped.
2. Shuffle the text of the remaining buckets and sort it in bounded-size blocks with the
   difference-cover sorter.
3. Split oversized buckets into sub-buckets. Each emits a 128-bit digest per distinct substring,
   and the digests are matched to find duplicates across sub-buckets.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from verandah.functions.evaluation import let
from verandah.llm import anchors
from verandah.llm.batches import (
    arrow_schema,
    binary_buffers,
    map_slices,
    run_starts,
    slices,
)
from verandah.llm.inputs import document_bytes
from verandah.llm.suffix_sort import SuffixSorter
from verandah.operators.joins import salted_join
from verandah.operators.skew import find_hot_keys
from verandah.session import get_shuffle_partitions
from verandah.sources.scratch import materialize_as_table

_MATCH_SCHEMA = "doc_id long, start long, end long, digest binary"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, bucket_bytes: int = 512 * 1024
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal removed `spans` (`start` and
    exclusive `end`) and the `kept` bytes. Text is processed as UTF-8 bytes, so a removal may split
    a character. Substrings never cross documents, but may repeat or overlap within one. All
    occurrences are removed, including the first, and matching uses only the original input.
    `bucket_bytes` limits how much is sorted together and does not affect the result.
    """
    if min_bytes < anchors.MIN_LENGTH:
        raise ValueError(f"min_bytes must be at least {anchors.MIN_LENGTH}")
    texts = document_bytes(documents)
    candidates = _bucket_candidate_segments(
        _split_into_segments(texts, min_bytes), min_bytes, bucket_bytes
    )
    matches = _sort_buckets(_with_segment_text(candidates, texts, min_bytes), min_bytes)
    digest_window = Window.partitionBy(
        "digest", F.when(F.isnull("digest"), F.xxhash64("doc_id", "start"))
    )
    duplicate_runs = (
        matches.withColumn("parts", F.count("*").over(digest_window))
        .filter("digest IS NULL OR parts > 1")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )
    with_spans = texts.join(duplicate_runs, "doc_id", "left").withColumn(
        "spans", _merge_spans(F.col("runs"))
    )
    return with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        let(F.col("text"), lambda text: _remove_spans(text, F.col("spans"))).alias(
            "kept"
        ),
    )


def _split_into_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    def segment_batch(batch: pa.RecordBatch) -> Sequence:
        doc_ids = batch["doc_id"].to_numpy()
        segments = anchors.segments(*binary_buffers(batch["text"]), min_bytes)
        return [
            np.concatenate(c)
            for c in zip(*((doc_ids[idx], *rest) for idx, *rest in segments))
        ]

    return map_slices(
        texts,
        segment_batch,
        "doc_id long, start int, suffixes int, anchor long, places int",
    )


def _bucket_candidate_segments(
    segments: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Return segments with a repeated anchor and their `bucket`; `crowded` flags split buckets."""
    repeated_anchors = materialize_as_table(
        segments.groupBy("anchor")
        .agg(
            F.sum("places").alias("occurrences"),
            F.ceil(F.sum(F.col("suffixes") + min_bytes - 1) / bucket_bytes).alias(
                "parts"
            ),
        )
        .filter("occurrences > 1")
    )
    hot_keys = find_hot_keys(
        repeated_anchors.filter("parts > 1"), ["anchor"], weight="occurrences"
    )
    sub_bucket = F.pmod(F.xxhash64("doc_id", "start"), "parts")
    return salted_join(
        segments.drop("places"), repeated_anchors, ["anchor"], "inner", hot=hot_keys
    ).select(
        "doc_id",
        "start",
        "suffixes",
        F.xxhash64("anchor", sub_bucket).alias("bucket"),
        (F.col("parts") > 1).alias("crowded"),
    )


def _with_segment_text(
    segments: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    def extract_segments(text: Column) -> Column:
        def attach_text(segment: Column) -> Column:
            segment_text = F.substring(
                text, segment["start"] + 1, segment["suffixes"] + min_bytes - 1
            )
            return segment.withField("text", segment_text).dropFields("suffixes")

        return F.transform("places", attach_text)

    segment_struct = F.struct("start", "suffixes", "bucket", "crowded")
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.collect_list(segment_struct).alias("places")
    )
    return texts.join(segments_by_doc, "doc_id").select(
        "doc_id", F.inline(let(F.col("text"), extract_segments))
    )


def _sort_buckets(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate spans (null digest) and digests of split buckets' distinct substrings."""
    schema = arrow_schema(_MATCH_SCHEMA)

    def sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_bucket(batches):
            for columns in _sort_block(block, min_bytes):
                yield pa.record_batch(list(columns), schema=schema)

    partitioned = segments.repartition(
        get_shuffle_partitions(segments.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        sort_blocks, _MATCH_SCHEMA
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by bucket so that no bucket spans multiple batches."""
    pending = []
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        last_bucket_start = np.flatnonzero(run_starts(chunk["bucket"].to_numpy()))[-1]
        if last_bucket_start:
            yield pa.concat_batches([*pending, chunk.slice(0, last_bucket_start)])
            pending = []
        pending.append(chunk.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _sort_block(block: pa.RecordBatch, length: int) -> Iterator[tuple]:
    data, offsets = binary_buffers(block["text"])
    sizes = np.diff(offsets)
    counts = sizes - length + 1
    suffixes = np.arange(counts.sum()) + np.repeat(
        np.arange(len(counts)) * (length - 1), counts
    )
    sorter = SuffixSorter(data, length)
    is_duplicate = np.zeros(len(data), bool)
    is_representative = np.zeros(len(data), bool)
    for sorted_suffixes in sorter.buckets(suffixes):
        matches_previous = sorter.same_as_previous(sorted_suffixes)
        is_duplicate[sorted_suffixes] = matches_previous | np.roll(matches_previous, -1)
        is_representative[sorted_suffixes] = ~matches_previous

    def to_document_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_idx = np.searchsorted(offsets, positions, side="right") - 1
        start = (
            block["start"].to_numpy()[segment_idx] + positions - offsets[segment_idx]
        )
        return block["doc_id"].to_numpy()[segment_idx], start

    span_starts, span_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    doc_ids, starts = to_document_offsets(span_starts)
    yield doc_ids, starts, starts + span_ends - span_starts + length - 1, pa.nulls(
        len(span_starts), pa.binary()
    )

    in_split_bucket = np.repeat(block["crowded"].to_numpy(zero_copy_only=False), sizes)
    if len(positions := np.flatnonzero(is_representative & in_split_bucket)):
        doc_ids, starts = to_document_offsets(positions)
        text = data.tobytes()
        digests = [
            xxh3_128_digest(text[pos : pos + length]) for pos in positions.tolist()
        ]
        # Substrings already emitted above are only needed for digest matching, so doc_id is null.
        yield pa.array(
            doc_ids, mask=is_duplicate[positions]
        ), starts, starts + length, digests


def _merge_spans(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_runs = F.filter(runs, lambda run, i: has_gap(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: has_gap(run, F.get(runs, i + 1)))
    spans = F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )
    return F.coalesce(spans, F.array())


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).cast("int")
        end = F.coalesce(F.get(spans, i)["start"], F.length(text)).cast("int")
        return F.substring(text, start + 1, end - start).cast("string")

    # array_join only accepts strings, but preserves their bytes even if they are not valid UTF-8.
    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), ""
    ).cast("binary")
