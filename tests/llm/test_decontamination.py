"""Test WAND retrieval against exhaustive scoring, and leak detection on synthetic documents."""

import random

import numpy as np
import pytest

from tests.builders import frame
from tests.llm.corpus import documents, random_text, sample_rows
from tests.support import as_tuples, assert_same_rows
from verandah.llm import decontamination, queries
from verandah.llm.wand import BlockMaxIndex
from verandah.llm.words import words


@pytest.mark.parametrize("block_size", [1, 3, 64])
@pytest.mark.parametrize("threshold", [1, 120, 400, 10**6])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(1)
    impacts = rng.geometric(0.03, (60, 90)) * (
        rng.random((60, 90)) < rng.random((60, 1)) ** 2
    )
    query_term_mask = rng.random((200, 60)) < rng.random((200, 1)) / 2
    term_ids, entry_ids = np.nonzero(impacts)
    index = BlockMaxIndex(
        term_ids * 7 - 100, entry_ids, impacts[term_ids, entry_ids], block_size
    )

    query_ids, query_terms = np.tile(np.nonzero(query_term_mask), 2)
    in_index, posting_lists = index.lists_of(query_terms * 7 - 100)
    scores = query_term_mask @ impacts
    expected = [(q, e, scores[q, e]) for q, e in zip(*np.nonzero(scores >= threshold))]
    assert (
        sorted(index.search(query_ids[in_index], posting_lists, threshold)) == expected
    )


def test_words_normalizes_case_punctuation_and_width():
    tokens = words("“Straße”—ＡＢ_c,\N{NO-BREAK SPACE}42 日本".encode())
    assert [word.decode() for word in tokens] == [
        "strasse",
        "ab",
        "c",
        "42",
        "日",
        "本",
    ]


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Two? Three.\n", "Line\nnext", "Only one.", "", None]
    items_df = decontamination.split_items(
        frame(spark, enumerate(texts), "item_id long, text string")
    )
    expected = [
        ("One. Two?", "Three."),
        ("Line", "next"),
        ("Only one.", ""),
        ("", ""),
        ("", ""),
    ]
    assert as_tuples(items_df.select("question", "answer")) == expected


@pytest.mark.parametrize("shard_words", [150, 1_000_000])
def test_detects_injected_leaks_regardless_of_shard_size(spark, shard_words):
    rng = random.Random(2)
    question, answer, long_question, null_id_question = (
        random_text(rng, n) for n in (30, 16, 300, 20)
    )
    rows = [
        (1, question, answer),
        (1, question, answer),
        (2, long_question, "yes"),
        (None, null_id_question, None),
    ]
    rows += [(3, None, ""), (4, "ba co", None)]
    items_df = frame(spark, rows, "item_id long, question string, answer string")
    edited_words = question.split()
    edited_words[14] = "changed"
    leaks = {
        f"{question}? {answer}.": (1, 1.0, 1.0),
        question.upper().replace(" ", " ,\n"): (1, 1.0, 0.0),
        answer: (1, 0.0, 1.0),
        " ".join(edited_words): (1, 29 / 30, 0.0),
        f"{long_question} Answer: yes": (2, 1.0, 1.0),
        null_id_question: (None, 1.0, 0.0),
    }
    texts = [
        f"{random_text(rng, 11 * i)} {leak} {random_text(rng, 40)}"
        for i, leak in enumerate(leaks)
    ]
    texts += [f"{random_text(rng, 200_000)} {question}"]
    clean_texts = [
        None,
        "",
        "ba co",
        " ".join(sorted(question.split())),
        " ".join(edited_words[:8]),
    ]

    docs = documents(spark, texts + clean_texts)
    matches_df = decontamination.find_matches(docs, items_df, shard_words=shard_words)
    expected = [(i, *leak) for i, leak in enumerate([*leaks.values(), (1, 1.0, 0.0)])]
    assert_same_rows(matches_df.filter("leaked").drop("score", "leaked"), expected)


def test_flags_only_sample_documents_containing_benchmark_items(spark, samples):
    sf_dir = samples / "sf0.01"
    items = [row["text"].lower() for row in sample_rows(sf_dir, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower() for row in sample_rows(sf_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    report_df = queries.benchmark_contamination(spark, str(sf_dir))
    assert any(flag for _, flag in expected)
    assert_same_rows(report_df.select("doc_id", "contaminated"), expected)
