"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the directory with the labels and benchmark tables. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.llm import (
    decontamination,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from verandah.llm.inputs import read_texts
from verandah.sources.scratch import make_scratch_path
from verandah.sources.tables import write_new_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those more likely to be low quality or toxic than clean."""
    model = queries.fit_quality_model(spark, sf_dir)
    return quality.drop_low_quality(docs, model, min_grade=queries.CLEAN)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_benchmark_items(spark, sf_dir)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars`. No rows are dropped."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 1,024-token sequences, returning one row per piece."""
    pieces_df = packing.pack_documents(docs, queries.get_tokenizer_path())
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared scratch space."""
    docs = read_texts(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
