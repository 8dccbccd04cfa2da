"""Detect training documents that are contaminated with benchmark items.

Spark builds a BM25 index of the items, split into entries of at most `STRIDE` words. Terms are
word bigrams, which preserve word order and give tight score bounds. Each document passage is then
run as a map-side block-max WAND query, so the corpus is scanned but never shuffled. Passages
overlap by 50%, so every quoted entry falls entirely within one passage. Retrieved items are
verified by measuring question and answer overlap with the text around the matching passages.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verandah.llm.batches import arrow_schema, map_rows, slices
from verandah.llm.inputs import (
    deduplicate_by_id,
    null_to_empty,
    utf8,
    exclude_documents,
)
from verandah.llm.wand import BlockMaxIndex
from verandah.llm.words import hash_tokens, words
from verandah.operators.joins import enrich
from verandah.sources.scratch import materialize_as_table

STRIDE = 32
# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

_FULL_SCORE = 1_000_000
_PAIR_MULTIPLIER = 0x2545F4914F6CDD1D
_ENTRY_SCHEMA = "item long, item_id long, question_words int, part int, words array<long>, terms array<long>"
_MATCH_SCHEMA = (
    "doc_id long, item_id long, score double, question_overlap double, answer_overlap double,"
    " leaked boolean"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for retrieving a benchmark item and flagging it as leaked.

    An item is retrieved if a passage scores at least `min_score` times the BM25 self-score of one
    of the item's entries. An item word overlaps if it is in an n-gram of `run_words` words that
    also occurs in the document; a shorter question or answer must match in full. The item is leaked
    if at least `min_overlap` of its question and `min_words` of its words (all, if it has fewer)
    overlap, or if its answer alone meets both thresholds. Items shorter than `run_words` never
    match.
    """

    min_score: float = 0.25
    run_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 13

    def verify(
        self, item_words: list[int], question_words: int, contexts: list[list[int]]
    ) -> tuple[float, float, bool]:
        """Return (question overlap, answer overlap, leaked) for an item against `contexts`."""
        mask = _overlap_mask(item_words, contexts, self.run_words)
        for part in (slice(0, question_words), slice(question_words, None)):
            if 0 < len(item_words[part]) < self.run_words:
                mask[part] |= _overlap_mask(
                    item_words[part], contexts, len(item_words[part])
                )
        question_mask = mask[:question_words]
        answer_mask = mask[question_words:]
        question_overlap, answer_overlap = (
            float(part.mean()) if len(part) else 0.0
            for part in (question_mask, answer_mask)
        )
        question_leaked = question_overlap >= self.min_overlap and mask.sum() >= min(
            self.min_words, len(item_words)
        )
        answer_leaked = (
            answer_overlap >= self.min_overlap and answer_mask.sum() >= self.min_words
        )
        return question_overlap, answer_overlap, bool(question_leaked or answer_leaked)


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`.

    The answer is the last sentence or line, or empty if the text has only one.
    """
    reversed_text = F.reverse(F.rtrim(null_to_empty("text"), F.lit(" \t\r\n")))
    answer, question = (
        F.get(F.split(reversed_text, r"\n| (?=[.?!])", 2), i) for i in (0, 1)
    )
    return benchmark.select(
        "item_id",
        F.reverse(F.coalesce(question, answer)).alias("question"),
        F.when(question.isNotNull(), F.reverse(answer)).otherwise("").alias("answer"),
    )


def find_matches(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return each retrieved (document, item) pair with its best `score`, overlaps and `leaked`.

    `items` has `item_id`, `question` and `answer`. Identical rows are deduplicated, and items with
    a null id are still matched. The index is broadcast in shards of about `shard_words` words, with
    one document scan per shard. BM25 statistics are global, so sharding does not affect results.
    """
    return _match_shards(
        deduplicate_by_id(documents, "doc_id", "text"), items, rule, shard_words
    )


def contamination_report(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each document's `contaminated` flag, leaked item count and top-scoring leaked item."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    match_details = F.struct("score", "question_overlap", "answer_overlap", "item_id")
    leaks = (
        _match_shards(documents, items, rule)
        .filter("leaked")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max(match_details).alias("best"))
    )
    return enrich(documents.select("doc_id"), leaks, ["doc_id"]).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that leak any benchmark item."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    return exclude_documents(
        documents, _match_shards(documents, items, rule).filter("leaked")
    )


def _match_shards(
    documents: DataFrame, items: DataFrame, rule: LeakRule, shard_words: int = 1_000_000
) -> DataFrame:
    entries = materialize_as_table(_build_entries(items, max(rule.run_words, 2)))
    n_entries, total_words = entries.agg(F.count("*"), F.sum(F.size("words"))).first()
    if not n_entries:
        return documents.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    postings = _build_postings(entries, n_entries, total_words / n_entries - 1)
    texts = documents.select(F.col("doc_id").cast("long"), utf8("text"))
    n_shards = ceil(total_words / shard_words)
    shard_filters = (
        F.pmod("item", F.lit(n_shards)) == shard for shard in range(n_shards)
    )
    matches = (
        _search(texts, entries.filter(f), postings.filter(f), rule)
        for f in shard_filters
    )
    return reduce(DataFrame.union, matches)


def _build_entries(items: DataFrame, min_words: int) -> DataFrame:
    def chunk_item(
        item_hash: int, item_id: int, question: bytes, answer: bytes
    ) -> Iterator[tuple]:
        question_tokens = words(question)
        hashes = hash_tokens(question_tokens + words(answer))
        if len(hashes) >= min_words:
            for part, chunk in enumerate(
                np.array_split(hashes, ceil(len(hashes) / STRIDE))
            ):
                yield item_hash, item_id, len(
                    question_tokens
                ), part, chunk, _bigram_hashes(chunk)

    encoded = items.select(
        F.col("item_id").cast("long"), utf8("question"), utf8("answer")
    )
    return map_rows(
        encoded.distinct().select(F.xxhash64("*"), "*"), chunk_item, _ENTRY_SCHEMA
    )


def _build_postings(entries: DataFrame, count: int, mean_terms: float) -> DataFrame:
    """Compute the BM25 weight of each (entry, term), normalised by the entry's total weight."""
    occurrences = entries.select(
        "item",
        _entry_key(),
        F.size("terms").alias("length"),
        F.explode("terms").alias("term"),
    )
    term_freqs = occurrences.groupBy("item", "entry", "length", "term").agg(
        F.count("*").alias("tf")
    )
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))
    tf, df = F.col("tf"), F.col("df")
    idf = F.log1p((count - df + 0.5) / (df + 0.5))
    weight = (
        idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * F.col("length") / mean_terms))
    )
    scaled = F.ceil(weight * _FULL_SCORE)
    impact = F.ceil(
        scaled * _FULL_SCORE / F.sum(scaled).over(Window.partitionBy("item", "entry"))
    )
    return enrich(term_freqs, doc_freqs, ["term"]).select(
        "item", "entry", "term", impact.alias("impact")
    )


def _entry_key() -> Column:
    return F.xxhash64("item", "part").alias("entry")


def _search(
    texts: DataFrame, entries: DataFrame, postings: DataFrame, rule: LeakRule
) -> DataFrame:
    entry_table = (
        entries.drop("terms")
        .withColumn("entry", _entry_key())
        .toArrow()
        .sort_by("entry")
    )
    shard = texts.sparkSession.sparkContext.broadcast(
        (entry_table, postings.drop("item").toArrow())
    )
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _ShardSearcher(*shard.value, rule)
        for batch in batches:
            for chunk in slices(batch):
                if rows := list(
                    searcher.matches(*(c.to_pylist() for c in chunk.columns))
                ):
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    matches = materialize_as_table(
        texts.filter(F.lit(len(entry_table) > 0)).mapInArrow(
            search_partition, _MATCH_SCHEMA
        )
    )
    shard.unpersist()
    return matches


class _ShardSearcher:
    """Searches one index shard within a Spark task."""

    def __init__(self, entries: pa.Table, postings: pa.Table, rule: LeakRule) -> None:
        self.rule, self.entries = rule, entries
        self.item = entries["item"].to_numpy()
        self.reading_order = np.lexsort((entries["part"].to_numpy(), self.item))
        entry_indices = np.searchsorted(
            entries["entry"].to_numpy(), postings["entry"].to_numpy()
        )
        terms = postings["term"].to_numpy()
        impacts = postings["impact"].to_numpy()
        self.index = BlockMaxIndex(terms, entry_indices, impacts)

    def matches(
        self, doc_ids: Sequence[int], texts: Sequence[bytes]
    ) -> Iterator[tuple]:
        documents = [hash_tokens(words(text)) for text in texts]
        for (doc_index, item_hash), scores in self._retrieve(documents).items():
            item_id, item_words, question_words = self._item(item_hash)
            spans = (slice(max(0, p - 1) * STRIDE, (p + 3) * STRIDE) for p in scores)
            contexts = [documents[doc_index][span].tolist() for span in spans]
            score = min(max(scores.values()) / _FULL_SCORE, 1.0)
            result = self.rule.verify(item_words, question_words, contexts)
            yield doc_ids[doc_index], item_id, score, *result

    def _retrieve(
        self, documents: list[np.ndarray]
    ) -> dict[tuple[int, int], dict[int, int]]:
        """Map each retrieved (document index, item hash) to the scores of its matching passages."""
        terms = [_bigram_hashes(document) for document in documents]
        doc_offsets = np.cumsum([0, *map(len, terms)])
        positions, posting_lists = self.index.lists_of(np.concatenate(terms))
        doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
        stride_indices = (positions - doc_offsets[doc_indices]) // STRIDE
        passages = np.concatenate([stride_indices, np.maximum(stride_indices - 1, 0)])
        queries = passages * len(documents) + np.tile(doc_indices, 2)
        threshold = max(1, ceil(self.rule.min_score * _FULL_SCORE))
        candidates = defaultdict(dict)
        for query, entry, score in self.index.search(
            queries, np.tile(posting_lists, 2), threshold
        ):
            passage, doc_index = divmod(query, len(documents))
            scores = candidates[doc_index, self.item[entry]]
            scores[passage] = max(score, scores.get(passage, 0))
        return candidates

    def _item(self, item_hash: int) -> tuple[int | None, list[int], int]:
        bounds = (
            self.item.searchsorted(item_hash, s, self.reading_order)
            for s in ("left", "right")
        )
        rows = self.reading_order[slice(*bounds)].tolist()
        item_words = np.concatenate(
            [self.entries["words"][row].values for row in rows]
        ).tolist()
        item_id, question_words = (
            self.entries[c][rows[0]].as_py() for c in ("item_id", "question_words")
        )
        return item_id, item_words, question_words


def _bigram_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes[:-1] * _PAIR_MULTIPLIER + hashes[1:]


def _ngrams(hashes: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(hashes[i:] for i in range(n)))


def _overlap_mask(
    item_words: list[int], contexts: list[list[int]], ngram_size: int
) -> np.ndarray:
    context_ngrams = {
        ngram for context in contexts for ngram in _ngrams(context, ngram_size)
    }
    mask = np.zeros(len(item_words), bool)
    for start, ngram in enumerate(_ngrams(item_words, ngram_size)):
        if ngram in context_ngrams:
            mask[start : start + ngram_size] = True
    return mask
