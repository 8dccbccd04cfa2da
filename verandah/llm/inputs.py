"""Corpus table readers and input preparation helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.operators.joins import enrich
from verandah.operators.ranking import dedup_by_key
from verandah.sources.folders import get_size_bytes

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of texts, repartitioning it if it is too small for one split per core."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        get_size_bytes(spark, f"{data_dir}/{name}.parquet")
        < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism, df[0])
    return df


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def utf8(col_name: str) -> Column:
    """Cast a string column to UTF-8 bytes, preserving its name. Nulls become empty bytes."""
    return null_to_empty(col_name).cast("binary").alias(col_name)


def deduplicate_by_id(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Drop null ids and keep the row with the greatest `order_cols` values for each id.

    Checks the id column first so that wide rows are shuffled only when there are duplicates.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").count() == 0:
        return non_null_df
    return dedup_by_key(non_null_df, [key], order_cols)


def document_bytes(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by id and return `doc_id` with `text` as UTF-8 bytes."""
    return deduplicate_by_id(documents, "doc_id", "text").select(
        F.col("doc_id").cast("long"), utf8("text")
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `documents` with `excluded` on `doc_id`, preserving all columns in order."""
    filtered = enrich(documents, excluded.select("doc_id"), ["doc_id"], "left_anti")
    return filtered.select(
        *(f"`{name.replace('`', '``')}`" for name in documents.columns)
    )
