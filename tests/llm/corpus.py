"""Builders for small test corpora. All words, pages and credentials are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import frame
from verandah.llm.batches import arrow_schema

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}

_SYLLABLES = "ba co di fé gu ha ji kö lu ma ne po qui ra se tu vo wi".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate `num_words` random pseudo-words separated by spaces."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return frame(spark, enumerate(texts), "doc_id long, text string")


def sample_rows(data_dir: Path, table_name: str) -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def write_corpus(
    data_dir: Path, extra: Iterable[str] = (), **tables: list[tuple]
) -> str:
    """Write each corpus table as Parquet with `extra` string columns and return the directory."""
    for name, ddl in TABLES.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, schema)
        for column in (column for column in extra if column not in schema.names):
            table = table.append_column(
                column, pa.array([column] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
