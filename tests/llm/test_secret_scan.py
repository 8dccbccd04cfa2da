"""Test the secret scanner against a pure Python reference. All keys and passwords are fake."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, write_corpus
from tests.support import as_tuples, assert_same_rows, physical_plan
from verandah.llm import queries, secret_scan

HEX = "9f3c0a71d2e84b56c7a1f0e93d5b"
RANDOM = "Zk8q1VxR3mN7pTfW0aLc9YbE4uHs"
SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "Q7" * 8,
        "😀",
        "\n",
    ]
    fragments += ["abcde", HEX[:12], HEX, " ", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)]
    texts += [None, "", "token=token = abcdefgh", f"é token={HEX} " * 3_000]
    data_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    result_df = queries.document_secrets(spark, data_dir)

    for doc_id, *counts, digest, spans in as_tuples(result_df):
        expected = find_expected_spans(texts[doc_id])
        expected_strings = [":".join(map(str, span)) for span in expected]
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in SECRET_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected_strings).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.partition(":")[0] in SECRET_PATTERNS
        ] == expected_strings


def test_sliding_window_entropy_matches_brute_force(spark):
    def compute_peak_entropy(text):
        windows = (Counter(text[i : i + 6]).values() for i in range(len(text) - 5))
        return max(
            (-sum(n / 6 * math.log2(n / 6) for n in w) for w in windows), default=None
        )

    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdefg"[: 1 + n % 7], k=1 + n % 40)) for n in range(200)
    ]
    texts += [
        "",
        *("a" * padding + "bcdefg" + "b" * 9 for padding in (16_380, 16_383, 16_384)),
    ]
    entropy = secret_scan.peak_entropy(F.col("text"), "abcdefg", 6)
    result_df = documents(spark, texts).select("doc_id", entropy)
    assert_same_rows(
        result_df, enumerate(map(compute_peak_entropy, texts)), tolerance=1e-8
    )


def test_flags_high_entropy_strings_unless_allow_listed(spark):
    cases = {
        f"é {RANDOM}.": [("entropy_mixed", 2, 30)],
        "a" * 500 + RANDOM: [("hex", 0, 500), ("entropy_mixed", 0, 528)],
        HEX.upper()[:22]: [
            (f"entropy_{name}", 0, 22) for name in ("hex", "upper", "mixed")
        ],
        f"sha256-{RANDOM}": [],
        "3f2b8c1e-9a7d-4e60-b5c4-d1a2f0e98b76": [],
        "org/quick-brown_Fox/jumpsOverLazyDogs2/2024": [],
        "4026083977531332987654": [],
        "40260839775313329876543210": [("hex", 0, 26)],
        "a1" * 11: [],
        "password=example-value": [("assign", 0, 22)],
    }
    docs = documents(spark, cases)
    for row, expected in zip(secret_scan.scan(docs).collect(), cases.values()):
        assert [(span.kind, span.start, span.end) for span in row.spans] == expected
    assert not secret_scan.scan(docs, allow_list=[RANDOM]).first().spans


def test_redact_replaces_each_span_once_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{HEX}" and {RANDOM}\ufeffé': '😀 token = "#" and #\ufeffé',
        f"{HEX} {HEX}": "# #",
        f"secret={HEX}.tail": "secret=#",
        "é token=abcdef " * 20_000: "é token=# " * 20_000,
        "clean": "clean",
        "": "",
        None: None,
    }
    assert_same_rows(
        secret_scan.redact(documents(spark, cases), "#"), enumerate(cases.values())
    )


@pytest.mark.parametrize("operator", [secret_scan.scan, secret_scan.redact])
def test_plan_has_no_python_udf_or_shuffle(spark, samples, operator):
    docs = spark.read.parquet(str(samples / "sf0.001/documents.parquet"))
    assert not re.search("Exchange|Python|Arrow|Pandas", physical_plan(operator(docs)))
