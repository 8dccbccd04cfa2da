"""Test every query and pipeline stage on empty tables, nulls, duplicates and column name conflicts.

The secret key in one of the documents is a fake test value.
"""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import TABLES, random_text, write_corpus
from tests.support import as_tuples, assert_same_rows
from verandah import definitions
from verandah.llm import queries
from verandah.llm.inputs import read_table
from verandah.sources.scratch import materialize_as_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt _rank count rank score keep grade unwanted fingerprint component_id item spans pool "
    "start ids host path paths tokens rule digest original vector block text payload a.b"
).split()
# Row-wise operators also produce output for duplicate rows and rows with a null id.
EXPECTED_ROW_COUNTS = {
    "benchmark_contamination": 45,
    "document_secrets": 47,
    "simhash_groups": 45,
    "warc_revisits": 7,
    "url_verdicts": 7,
    "nearest_vectors": 4,
    "quality_grades": 47,
    "page_main_text": 9,
    "repeated_strings": 45,
}
JOBS = {
    name: getattr(queries, name) for name in (*EXPECTED_ROW_COUNTS, "packed_pieces")
}
JOBS["pipeline"] = corpus_pipeline.run


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    item_text = random_text(rng, 30)
    clean_texts = [random_text(rng, 80) for _ in range(30)]
    low_quality_texts = [random_text(rng, 80).replace(" ", " | ") for _ in range(10)]
    leaks = [
        f"{random_text(rng, 50)} {item_text}",
        f"{random_text(rng, 200)} token=made-up-key",
    ]
    texts = [*clean_texts, *low_quality_texts, None, "", clean_texts[0], *leaks]
    documents = [(n, text, None, None, len(text or "")) for n, text in enumerate(texts)]
    pages = [
        (n, f"http://casino.example.net/{n}", f"<p>{clean_texts[n % 2]}")
        for n in range(5)
    ]
    pages += [(5, None, None), (6, "http://example.org/es/", "")]
    vectors = [
        (0, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (1, [-1.0, 0.5]),
        (40, None),
        (2, [None, 1.0]),
    ]
    labels = [(n, int(n < 30), 0) for n in range(40)] + [
        (42, None, 1),
        (43, 1, None),
        (None, 0, 0),
    ]
    return {
        "documents": [*documents, documents[1], (None, random_text(rng, 80))],
        "labels": labels + labels[:2],
        "benchmark": [(1, item_text), (1, item_text), (2, None), (None, "")],
        "pages": [*pages, pages[0], (None, "http://a/", "<p>text")],
        "embeddings": [*vectors, vectors[0], (None, [1.0, 1.0])],
    }


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(samples / "sf0.001"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"),
            CONFLICTING_COLUMNS,
            **build_edge_case_tables(),
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' jobs concurrently, as one small query cannot saturate the cores."""

    def run_job(name: str, dataset: str) -> pa.Table:
        return JOBS[name](spark, folders[dataset]).toArrow()

    module_items = (item for item in request.session.items if item.path == request.path)
    cases = (
        item.callspec.params for item in module_items if "results" in item.fixturenames
    )
    selected_cases = {(case["name"], case["data"]) for case in cases}
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_job, *case) for case in sorted(selected_cases)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_empty_result(results, name, data):
    assert results[name, data].result().num_rows == 0


@pytest.mark.parametrize("data", ["odd"])
@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_handles_edge_case_rows_and_conflicting_columns(results, name, data):
    assert results[name, data].result().num_rows == EXPECTED_ROW_COUNTS[name]


@pytest.mark.parametrize(("name", "data"), [("packed_pieces", "odd")])
def test_duplicate_rows_are_packed_once(results, name, data):
    pieces = as_tuples(results[name, data].result())
    assert sorted(doc_id for doc_id, start, *_ in pieces if start == 0) == list(
        range(45)
    )


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() & definitions.names()))
def test_query_matches_reference_sql(results, folders, name, data):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{folders[data]}/{table}.parquet").create_view(table)
        expected = conn.sql(definitions.load(name)).to_arrow_table()
    assert_same_rows(results[name, data].result(), expected)


def test_each_stage_processes_previous_stage_output(spark, folders):
    docs = read_table(spark, folders["odd"], "documents")
    outputs = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_as_table(stage(spark, docs, folders["odd"]))
        outputs[name] = docs.collect()

    clean_ids = list(range(30))
    duplicate_id = 42
    contaminated_id = 43
    secret_id = 44
    assert {
        name: sorted(row.doc_id for row in rows)
        for name, rows in list(outputs.items())[:4]
    } == {
        "quality_classifier": [*clean_ids, duplicate_id, contaminated_id, secret_id],
        "simhash_near_dedup": [*clean_ids, contaminated_id, secret_id],
        "benchmark_decontamination": [*clean_ids, secret_id],
        "secret_scan": [*clean_ids, secret_id],
    }
    redacted = max(outputs["secret_scan"], key=lambda row: row.doc_id)
    assert redacted.text.endswith(" token=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )
    assert all(redacted[name] == name for name in CONFLICTING_COLUMNS if name != "text")
    assert {piece.doc_id for piece in outputs["packing"]} == {*clean_ids, secret_id}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("simhash_near_dedup", [40]),
        ("benchmark_decontamination", [40, 41]),
        ("secret_scan", [40, 41]),
    ],
)
def test_downstream_stages_handle_null_and_empty_text(spark, folders, stage, kept):
    docs = read_table(spark, folders["odd"], "documents").filter("n_chars = 0")
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, folders["odd"])
    assert sorted(row.doc_id for row in result_df.collect()) == kept
