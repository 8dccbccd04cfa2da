"""Test tables, landing directories and scratch storage."""

from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import frame, write_landing_file, line
from tests.support import as_tuples, assert_same_rows, data_files
from verandah import schemas
from verandah.operators.merge import DuplicateKeyError, merge_into, upsert_latest
from verandah.session import run_concurrently, temporary_settings
from verandah.sources import landing, scratch
from verandah.sources.folders import list_folder
from verandah.sources.tables import PartitionedTable, Table
from verandah.streaming.queries import stream_landing_files

SCHEMA = schemas.build_schema(key=schemas.TEXT, value=schemas.INT, week=schemas.DATE)
KEYS = ["key", "week"]
FIRST = date(2023, 1, 2)
SECOND = date(2023, 1, 9)
THIRD = date(2023, 1, 16)


@pytest.fixture
def rows(spark):
    return partial(frame, spark, schema=SCHEMA)


@pytest.fixture
def name(warehouse):
    return f"{warehouse.prefix}test.rows"


@pytest.fixture
def weekly(spark, tmp_path, rows, name):
    table = PartitionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, name, partition_by="week"
    )
    table.replace(rows([("a", 1, FIRST), (None, 1, SECOND), ("b", 1, SECOND)]))
    return table


def test_missing_table_raises_on_read_but_not_on_read_or_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "missing"), SCHEMA)
    assert table.read_or_empty().schema == SCHEMA and table.read_or_empty().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()


def test_catalog_table_reflects_every_write(spark, tmp_path, rows, name):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, name)
    table.create()
    assert spark.table(name).schema == SCHEMA and spark.table(name).isEmpty()
    table.replace(rows([("a", 1, FIRST)]))
    assert spark.table(name).count() == 1
    table.append(rows([("b", 2, FIRST)]))
    table.create()
    assert_same_rows(spark.table(name), [("a", 1, FIRST), ("b", 2, FIRST)])
    table.create(replace=True)
    assert spark.table(name).isEmpty() and table.read().isEmpty()


def test_failed_replace_preserves_data_and_empty_replace_truncates(
    spark, tmp_path, rows, name
):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, name)
    table.replace(rows([("a", 1, FIRST)]))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn("value", F.raise_error("made-up failure"))
        )
    assert as_tuples(spark.table(name)) == [("a", 2, FIRST)]
    table.replace(table.read().filter("value < 0"))
    assert spark.table(name).isEmpty() and table.read().isEmpty()


def test_catalog_location_updates_when_table_path_changes(spark, tmp_path, rows, name):
    for value in (1, 2):
        Table(spark, str(tmp_path / str(value)), SCHEMA, name).replace(
            rows([("a", value, FIRST)])
        )
        assert as_tuples(spark.table(name)) == [("a", value, FIRST)]
    assert data_files(tmp_path / "1")


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, weekly, rows):
    unaffected_files = data_files(f"{weekly.path}/week={FIRST}")
    source_df = rows([(None, 2, SECOND), ("c", 2, THIRD)])
    expected = [("a", 1, FIRST), (None, 2, SECOND), ("b", 1, SECOND), ("c", 2, THIRD)]
    for _ in range(2):
        merge_into(weekly, source_df, KEYS)
        assert_same_rows(weekly.read(), expected)
        assert_same_rows(spark.table(weekly.name), expected)
    assert unaffected_files and unaffected_files <= data_files(weekly.path)


def test_merge_rejects_duplicate_source_keys_before_writing(weekly, rows):
    files_before = data_files(weekly.path)
    with pytest.raises(DuplicateKeyError, match="2023-01-09"):
        merge_into(
            weekly, rows([("a", 2, FIRST), (None, 2, SECOND), (None, 2, SECOND)]), KEYS
        )
    with pytest.raises(ValueError, match="partition column"):
        merge_into(weekly, rows([]), ["key"])
    assert data_files(weekly.path) == files_before


def test_failed_write_leaves_partitions_unchanged(weekly):
    files_before = data_files(weekly.path)
    failing_df = weekly.read().withColumn("value", F.raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        weekly.replace_partitions(failing_df)
    assert data_files(weekly.path) == files_before


def test_upsert_latest_ignores_stale_rows(weekly, rows):
    source_df = rows([("a", 0, FIRST), ("b", 3, SECOND), ("b", 2, SECOND)])
    upsert_latest(weekly, source_df, KEYS, newest=["value"])
    assert_same_rows(
        weekly.read(), [("a", 1, FIRST), (None, 1, SECOND), ("b", 3, SECOND)]
    )


def test_high_water_mark_skips_empty_partitions(weekly, rows):
    assert weekly.high_water_mark() == SECOND
    weekly.replace_partition(SECOND, rows([]))
    assert weekly.high_water_mark() == FIRST
    weekly.create(replace=True)
    assert weekly.high_water_mark() is None


def test_replace_overwrites_all_partitions_even_in_dynamic_mode(spark, weekly, rows):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        weekly.replace(rows([("c", 1, THIRD)]))
    assert as_tuples(weekly.read()) == [("c", 1, THIRD)]


def test_scan_lines_reads_only_landing_files_and_splits_only_on_line_feeds(
    spark, tmp_path
):
    write_landing_file(tmp_path, "a.jsonl", ["one\rline", ""])
    write_landing_file(tmp_path, "2023/b c+.jsonl", ["nested"])
    write_landing_file(tmp_path, "notes.txt", ["not data"])
    lines_df = landing.scan_lines(spark, str(tmp_path))
    result_df = lines_df.select(F.substring_index("file_path", "/", -1), "line")
    assert_same_rows(
        result_df, [("a.jsonl", "one\rline"), ("a.jsonl", ""), ("b c+.jsonl", "nested")]
    )


def test_scan_metric_lines_reads_plain_and_partitioned_directories(spark, tmp_path):
    write_landing_file(tmp_path, "age/stream/a.jsonl", ["delivered"])
    write_landing_file(tmp_path, "other/a.jsonl", ["unwanted"])
    synced_df = frame(spark, [("rent", "synced")], "metric string, line string")
    landing.land_overwrite(synced_df, str(tmp_path), by="metric")
    lines_df = landing.scan_metric_lines(
        spark, str(tmp_path), ["age", "rent", "absent"]
    )
    assert_same_rows(
        lines_df.select("metric", "line"), [("age", "delivered"), ("rent", "synced")]
    )


def test_land_files_preserves_original_paths(spark, tmp_path):
    paths = ["a/b.jsonl", "a/b.jsonl", "../é %2F+:=*", "001", "_hidden", ""]
    paths += ["/" * 80, "year=2023/é/" * 100, "sha256-0", "__HIVE_DEFAULT_PARTITION__"]
    lines_df = frame(
        spark, [(path, "text") for path in paths], "file_path string, line string"
    )
    landing.land_files(lines_df, str(tmp_path))
    assert_same_rows(landing.scan_lines(spark, str(tmp_path)), lines_df)


def test_scan_jsonl_supports_inferred_and_explicit_schemas(spark, tmp_path):
    write_landing_file(tmp_path, "a.jsonl", [line({"price": 5, "isNew": True})])
    inferred_df = landing.scan_jsonl(spark, str(tmp_path)).select("payload.*")
    assert inferred_df.dtypes == [("isNew", "boolean"), ("price", "bigint")]
    explicit_df = landing.scan_jsonl(
        spark, str(tmp_path), "payload struct<price: string>"
    )
    assert as_tuples(explicit_df.select("payload.*")) == [("5",)]


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first, second = (scratch.make_scratch_path(spark, "job") for _ in range(2))
    assert first != second and first.startswith(scratch.get_shared_dir(spark))


def test_materialize_keeps_size_estimate_bounded_across_iterations(spark):
    df = spark.range(100)
    for _ in range(4):
        df = scratch.materialize_as_table(df.join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    jobs = [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, jobs)
    assert results == [3]


def test_list_folder_preserves_special_characters_in_names(spark, tmp_path):
    assert (
        list_folder(spark, str(tmp_path))
        == list_folder(spark, f"{tmp_path}/none")
        == []
    )
    names = [" a, b ", "50%2F", "line\nbreak", "week=2023-01-02", "x?y#z"]
    for name in names:
        (tmp_path / name).mkdir()
    assert sorted(list_folder(spark, str(tmp_path))) == names
