"""Test that packed pieces round-trip and that sequence assignment matches a brute-force search."""

import math
import os
import random
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, random_text, sample_rows
from tests.support import assert_same_rows
from verandah.llm import packing, queries
from verandah.llm.tokens import Encoder, pack_ids


def tokenize(texts, path=None):
    tokenizer = Tokenizer.from_file(path or queries.get_tokenizer_path())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *" \n\t\r\x1c\x85\xa0\0'.=-",
        "'s",
        "'LL",
        "the",
        "é",
        "日本",
        "😀",
        "12",
        "٣",
        "ing",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)]
    texts += [
        "a <|endoftext|> b",
        "x" * 50_000,
        " " * 50_000 + "x",
        "=" * 700,
        random_text(rng, 2_000),
    ]
    encoder = Encoder(*Encoder.load(path))
    assert list(map(encoder.encode, texts)) == list(
        map(pack_ids, tokenize(texts, path))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    num_sequences = math.ceil(sum(lengths) / 32)
    sequence_sizes = [0] * num_sequences
    costs = [0.0] * num_sequences
    packed_counts = [0] * len(lengths)
    for doc_idx, start, length, sequence_idx, offset in packing.assign_to_sequences(
        lengths, 32, 16
    ):
        remaining = lengths[doc_idx] - packed_counts[doc_idx]
        assert remaining == max(
            total - packed for total, packed in zip(lengths, packed_counts)
        )
        if candidates := [
            s for s in range(num_sequences) if sequence_sizes[s] + remaining <= 32
        ]:
            assert (sequence_idx, length) == (
                min(candidates, key=costs.__getitem__),
                remaining,
            )
        else:
            assert (
                length == 32 - sequence_sizes[sequence_idx] == 32 - min(sequence_sizes)
            )
        assert (start, offset) == (packed_counts[doc_idx], sequence_sizes[sequence_idx])
        packed_counts[doc_idx] += length
        sequence_sizes[sequence_idx] += length
        costs[sequence_idx] += length + length**2 / 16
    assert packed_counts == lengths


def test_packs_every_token_once_regardless_of_partitioning(spark):
    rng = random.Random(2)
    texts = [None, "", "same", "same", random_text(rng, 20_000)]
    texts += [random_text(rng, rng.randrange(50)) for _ in range(200)]
    docs = documents(spark, texts)
    options = {"capacity": 100, "end_id": 7, "pool_bytes": 50_000}
    pieces_df = packing.pack_documents(docs, queries.get_tokenizer_path(), **options)
    pieces = pieces_df.collect()
    assert_same_rows(
        packing.pack_documents(
            docs.repartition(3), queries.get_tokenizer_path(), **options
        ),
        pieces,
    )

    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(by_document[piece.doc_id])
        by_document[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(by_sequence[piece.sequence_id])
        by_sequence[piece.sequence_id] += piece.ids
    assert by_document == {
        n: pack_ids([*ids, 7]) for n, ids in enumerate(tokenize(texts))
    }
    assert 100 * len(by_sequence) - sum(piece.length for piece in pieces) < 4 * 100

    for sequence in packing.assemble_sequences(pieces_df, capacity=100).collect():
        ids = by_sequence[sequence.sequence_id]
        assert sequence.ids == (
            ids if len(ids).bit_count() == 1 else ids.ljust(400, b"\0")
        )


def test_packs_sample_documents_with_minimal_padding(spark, samples):
    rows = sample_rows(samples / "sf0.001", "documents")
    tokens_by_doc = {
        r["doc_id"]: [*t, 0] for r, t in zip(rows, tokenize(r["text"] for r in rows))
    }
    pieces = queries.packed_pieces(spark, str(samples / "sf0.001")).collect()
    for piece in pieces:
        expected_ids = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (
            piece.ids_crc32 == zlib.crc32(pack_ids(expected_ids))
            and piece.offset + piece.length <= 1024
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        total_tokens / 1024
    )
