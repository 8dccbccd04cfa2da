"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.llm import (
    decontamination,
    main_text,
    packing,
    quality,
    repeats,
    revisits,
    secret_scan,
    simhash,
    url_filter,
    vector_search,
)
from verandah.llm.inputs import read_table, read_texts
from verandah.sources.scratch import make_scratch_path

JUNK, OFFENSIVE, CLEAN = 0, 1, 2
TOKENIZER_FILE = "byte_bpe_50k.json"
LISTED_URLS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks a benchmark item, with its top-scoring leaked item."""
    documents = read_texts(spark, data_dir, "documents")
    return decontamination.contamination_report(
        documents, read_benchmark_items(spark, data_dir)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern secrets, plus all secret spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secret_scan.scan(read_texts(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and group (connected component at Hamming distance <= 2)."""
    documents = read_texts(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        documents, shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with duplicate payloads as revisits, and list the records written."""
    archive_dir = make_scratch_path(spark, "archives")
    revisits.write_deduplicated(
        read_texts(spark, data_dir, "pages"), archive_dir, min_bytes=100
    )
    return revisits.resolve_revisits(revisits.read_captures(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by listed URL prefix, falling back to rules mined from labels."""
    pages = read_table(spark, data_dir, "pages")
    ratings = grades(spark, data_dir).select(
        F.col("doc_id").alias("page_id"), (F.col("grade") < CLEAN).alias("unwanted")
    )
    mined_rules = url_filter.mine_rules(
        url_filter.label_urls(pages, ratings), max_chance=0.05
    )
    return url_filter.classify_urls(pages, LISTED_URLS, mined_rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in cost-balanced sequences of 1,024 tokens."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vectors = vector_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    index = vector_search.build_index(vectors)
    return vector_search.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and `keep` flag."""
    documents = read_texts(spark, data_dir, "documents")
    return quality.grade_documents(
        documents, fit_quality_model(spark, data_dir), min_grade=CLEAN
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate and markup."""
    extracted = main_text.extract(read_texts(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes.

    Returns per-document removal counts and a digest of the remaining text.
    """
    return repeats.remove_duplicate_substrings(
        read_texts(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels to ordinal grades: junk, well written but offensive, clean. Null if unknown."""
    is_high_quality = F.col("quality") == 1
    grade = (
        F.when(~is_high_quality, JUNK)
        .when(is_high_quality & (F.col("toxic") == 1), OFFENSIVE)
        .when(is_high_quality & (F.col("toxic") == 0), CLEAN)
    )
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the ordinal quality model to the labelled documents in `data_dir`."""
    return quality.fit_model(
        read_texts(spark, data_dir, "documents"), grades(spark, data_dir)
    )


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table and split its items into questions and answers."""
    return decontamination.split_items(read_table(spark, data_dir, "benchmark"))


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
