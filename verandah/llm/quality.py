"""Grade document quality with an ordinal model over hashed text features.

Features are word presence, stem frequencies, character-class bigram rates and repetition rates.
Spark extracts and selects features on a bounded sample of the rated documents. The fitted model has
only a few thousand parameters, so documents are scored map-side without a shuffle.
"""

import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.llm import ordinal
from verandah.llm.batches import map_rows
from verandah.llm.inputs import (
    document_bytes,
    deduplicate_by_id,
    utf8,
    exclude_documents,
)
from verandah.llm.words import hash_tokens, words
from verandah.sources.scratch import materialize_as_table

HASH_BITS = 22
# Longer words are stemmed by truncating them to this many bytes.
STEM_BYTES = 6

# Bytes outside these classes, such as those of non-Latin scripts, count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
)
_CHAR_CLASSES += tuple(string.punctuation)
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_RATE_FEATURE_HASHES = hash_tokens(
    [
        *(f"{a[0]} {b[0]}".encode() for a in _CHAR_CLASSES for b in _CHAR_CLASSES),
        b"same word",
        b"same line",
    ]
)
# Scale rates up to a magnitude comparable to the binary word presence features.
_RATE_SCALE = 40
# Stem features saturate at this value. Without a cap, a text full of words that indicate a middle
# grade would overshoot that grade, and the fit would underweight those words for typical texts.
_STEM_LIMIT = 2


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and the thresholds between consecutive ascending `grades`."""

    grades: tuple[int, ...] = ()
    thresholds: tuple[float, ...] = ()
    features: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()

    def at_least(self, grade: int, score: Column) -> Column:
        """Return the probability of `grade` or higher, or null if the model has no grades."""
        if not self.grades:
            return F.lit(None).cast("double")
        n_lower_grades = sum(g < grade for g in self.grades)
        threshold = (-np.inf, *self.thresholds, np.inf)[n_lower_grades]
        return 1 / (1 + F.exp(threshold - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null if the model has no grades."""
        grade_pairs = zip(self.grades, (0, *self.grades))
        terms = [
            (grade - prev) * self.at_least(grade, score) for grade, prev in grade_pairs
        ]
        return sum(terms) if terms else F.lit(None).cast("double")


def extract_text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes and values for a text. Empty text has no features."""
    tokens, lines = words(text), text.splitlines()
    class_ids = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8).astype(
        np.uint16
    )
    bigram_counts = np.bincount(
        class_ids[:-1] * len(_CHAR_CLASSES) + class_ids[1:],
        minlength=len(_RATE_FEATURE_HASHES),
    )
    rates = bigram_counts / max(len(text), 1)
    rates[-2] = sum(map(operator.eq, tokens, tokens[1:])) / max(len(tokens), 1)
    rates[-1] = (len(lines) - len(set(lines))) / max(len(lines), 1)
    stems = Counter([token[:STEM_BYTES] for token in tokens if len(token) > STEM_BYTES])
    nonzero = np.flatnonzero(rates)
    vocabulary = hash_tokens(dict.fromkeys(tokens))
    stem_freqs = np.fromiter(stems.values(), float) / max(len(tokens), 1)
    values = [
        _RATE_SCALE * np.sqrt(rates[nonzero]),
        _STEM_LIMIT * np.tanh(_RATE_SCALE * stem_freqs),
    ]
    features = np.concatenate(
        [_RATE_FEATURE_HASHES[nonzero], ~hash_tokens(stems), vocabulary]
    ) & (2**HASH_BITS - 1)
    return features, np.concatenate([*values, np.ones(len(vocabulary))])


def fit_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_features: int = 4_096,
    penalty: float = 0.5,
) -> QualityModel:
    """Fit the model to `ratings`, which has `doc_id` and an integer `grade` (higher is better).

    Trains on the `max_examples` rated documents with the lowest id hashes, using the top
    `max_features` features, capped at the number of examples. Null grades are ignored, and a
    document with several ratings uses the lowest. If only one grade occurs, it is always predicted.
    """
    texts = document_bytes(documents)
    min_grades = ratings.groupBy("doc_id").agg(
        F.min(F.col("grade").cast("int")).alias("grade")
    )
    rated = min_grades.dropna().join(texts, "doc_id", "left_semi")
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = materialize_as_table(
        map_rows(
            texts.join(F.broadcast(sample), "doc_id"),
            lambda doc_id, text, grade: [(doc_id, grade, *extract_text_features(text))],
            "doc_id long, grade int, feature array<long>, value array<double>",
        )
    )
    doc_grades = examples.select("doc_id", "grade").toArrow().sort_by("doc_id")
    grades, labels = np.unique(doc_grades["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(tuple(grades.tolist()))
    feature_values = examples.select(
        "doc_id", "grade", F.inline(F.arrays_zip("feature", "value"))
    )
    grade_counts = dict(zip(grades.tolist(), np.bincount(labels).tolist()))
    top_features = _select_features(
        feature_values, grade_counts, min(max_features, len(doc_grades))
    )
    entries = (
        feature_values.join(F.broadcast(top_features), "feature")
        .drop("grade")
        .toArrow()
    )
    entries = entries.sort_by([("doc_id", "ascending"), ("feature", "ascending")])
    features, columns = np.unique(entries["feature"].to_numpy(), return_inverse=True)
    rows = np.searchsorted(
        doc_grades["doc_id"].to_numpy(), entries["doc_id"].to_numpy()
    )
    matrix = ordinal.SparseRows(
        rows, columns, entries["value"].to_numpy(), len(features)
    )
    weights, thresholds = ordinal.fit(matrix, labels, penalty)
    return QualityModel(
        *(tuple(x.tolist()) for x in (grades, thresholds, features, weights))
    )


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `expected_grade`, `tail_probability` and `keep` for every input row.

    Rows with null or duplicate ids are graded too. `tail_probability` is the probability of
    `min_grade` or higher, and `keep` is true if it is at least `min_probability`. Whitespace-only
    text gets the lowest grade. A model fitted without ratings predicts nulls and keeps every row.
    """
    features = np.array(model.features, np.int64)
    weights = np.array([*model.weights, 0.0])
    padded_features = np.append(features, -1)

    def score_document(doc_id: int, text: bytes) -> list[tuple[int, float]]:
        doc_features, values = extract_text_features(text)
        indices = np.searchsorted(features, doc_features)
        score = (weights[indices] * (padded_features[indices] == doc_features)) @ values
        return [(doc_id, score if text.strip() else -np.finfo(float).max)]

    scored = map_rows(
        documents.select("doc_id", utf8("text")),
        score_document,
        "doc_id long, score double",
    )
    tail_probability = model.at_least(min_grade, F.col("score"))
    return scored.select(
        "doc_id",
        model.expected_grade(F.col("score")).alias("expected_grade"),
        tail_probability.alias("tail_probability"),
        F.coalesce(tail_probability >= min_probability, F.lit(True)).alias("keep"),
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Drop documents for which `grade_documents` sets `keep` to false."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    graded = grade_documents(documents, model, min_grade, min_probability)
    return exclude_documents(
        documents, materialize_as_table(graded.filter("NOT keep").select("doc_id"))
    )


def _select_features(
    feature_values: DataFrame, grade_counts: dict[int, int], max_features: int
) -> DataFrame:
    """Select the features that best separate a grade from all higher grades, by chi-square score.

    Features must occur in at least two documents. Each grade boundary is scored separately so that
    an easily separated boundary does not mask the signal for a harder one.
    """

    def chi_square(grade: int) -> Column:
        n_examples = sum(count for g, count in grade_counts.items() if g >= grade)
        prior = grade_counts[grade] / n_examples
        value = F.when(F.col("grade") >= grade, F.col("value"))
        covariance = F.sum(value * ((F.col("grade") == grade).cast("int") - prior))
        variance = F.sum(value * value) - F.pow(F.sum(value), 2) / n_examples
        return F.pow(covariance, 2) / (variance + 1) / (prior * (1 - prior))

    score = F.round(
        F.array_max(F.array(*map(chi_square, sorted(grade_counts)[:-1]))), 6
    )
    scored = feature_values.groupBy("feature").agg(
        score.alias("strength"), F.count("*").alias("n")
    )
    ranked = scored.filter("n > 1").orderBy(F.desc("strength"), "feature")
    return ranked.limit(max_features).select("feature")
