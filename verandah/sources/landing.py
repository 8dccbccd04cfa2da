"""Landing zone I/O for JSON Lines files in which each record is wrapped in an envelope.

External tools deliver `*.jsonl` files, while Spark writes `part-*.txt`. A delivered file may also
be stored as part files in a `file_path=<original path>` partition, which preserves its path. Paths
too long for a directory name are replaced by their hash and recorded in a sidecar lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verandah import schemas
from verandah.functions.dates import as_instant
from verandah.operators.joins import enrich
from verandah.operators.shaping import empty_frame, union_by_name
from verandah.sources.folders import list_folder, folder_exists, listing_in_one_wave

PAYLOAD = "payload"

_READ_OPTIONS = {
    "pathGlobFilter": "{*.jsonl,part-*.txt}",
    "recursiveFileLookup": "true",
    "lineSep": "\n",
}
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Escaping can triple a value's length, and directory names are limited to 255 bytes.
_MAX_NAME_BYTES = 80
_DIGEST_PREFIX = "sha256-"
_LONG_PATHS_FOLDER = "long_paths"


@dataclass(frozen=True)
class LandingZone:
    """Landing directories for the listing and census feeds under a common root.

    `payload` names the envelope field that holds the record, which varies by ingestion tool.
    """

    root: str
    payload: str = PAYLOAD

    @property
    def listings(self) -> str:
        """Listings directory, which each sync appends to."""
        return f"{self.root}/listings"

    @property
    def census(self) -> str:
        """Census directory, with one subdirectory per metric that each sync overwrites."""
        return f"{self.root}/census"

    @property
    def unknown_cities(self) -> str:
        """Path to the Parquet table of responses landed for cities outside the allow-list."""
        return f"{self.root}/unknown_cities"


def envelope(
    payload: Column,
    record_id: Column,
    emitted_at: Column,
    *extra_cols: Column,
    member: str = PAYLOAD,
) -> Column:
    """Wrap a payload in a JSON envelope. The payload must be JSON text without line breaks."""
    metadata = F.struct(
        record_id.alias("record_id"),
        F.unix_millis(as_instant(emitted_at)).alias("emitted_at"),
        *extra_cols,
    )
    json_prefix = F.regexp_replace(F.to_json(metadata), r"\}\z", "")
    return F.concat(json_prefix, F.lit(f',"{member}":'), payload, F.lit("}"))


def land_append(lines: DataFrame, folder: str, by: Sequence[str] = ()) -> None:
    """Append the `line` column to the directory as text files, partitioned by the `by` columns."""
    _partitioned_writer(lines, by).mode("append").text(folder)


def land_overwrite(lines: DataFrame, folder: str, by: str) -> None:
    """Overwrite only the `by` partitions that are present in `lines`."""
    writer = _partitioned_writer(lines, [by]).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").text(folder)


def land_files(lines: DataFrame, folder: str, under: Sequence[str] = ()) -> None:
    """Append lines so each is read back with its original `file_path`, regardless of length."""
    paths_df = lines.select(_folder_name("file_path").alias("name"), "file_path")
    if not (long_paths_df := paths_df.filter("name != file_path")).isEmpty():
        long_paths_df.distinct().write.mode("append").parquet(
            f"{folder}/{_LONG_PATHS_FOLDER}"
        )
    land_append(lines, folder, by=[*under, "file_path"])


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed lines under the directory as `file_path` and `line` columns."""
    return _with_long_paths(_scan(spark, folder), folder)


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int = 2**40
) -> DataFrame:
    """Stream the same rows as `scan_lines`, reading each file once and batching any backlog."""
    with listing_in_one_wave(spark):
        reader = spark.readStream.options(
            **_READ_OPTIONS, maxBytesPerTrigger=batch_bytes
        )
        return _with_long_paths(_as_lines(reader.text(folder)), folder)


def scan_metric_lines(
    spark: SparkSession, folder: str, metrics: Sequence[str]
) -> DataFrame:
    """Read the lines in each metric's subdirectory, named `<metric>` or `metric=<metric>`."""
    if not folder_exists(spark, folder):
        raise FileNotFoundError(f"there is no landing folder {folder}")
    metric_dfs = [
        _scan(spark, f"{folder}/{entry}").withColumn("metric", F.lit(metric))
        for entry in list_folder(spark, folder)
        if (metric := entry.removeprefix("metric=")) in metrics
    ]
    lines = union_by_name(
        [empty_frame(spark, schemas.CAPTURES["census_landing"]), *metric_dfs]
    )
    return _with_long_paths(lines, folder)


def scan_jsonl(
    spark: SparkSession, folder: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read landed envelopes with Spark's JSON reader, for exploring a new feed.

    If no schema is given, schema inference takes an extra pass over the files.
    """
    return spark.read.options(**_READ_OPTIONS).json(folder, schema=schema)


def _folder_name(column: str) -> Column:
    value = F.col(column).cast("string")
    is_reserved = value.startswith(_DIGEST_PREFIX) | (value == _EMPTY_PARTITION)
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(value, 256))
    return F.when(
        is_reserved | (F.octet_length(value) > _MAX_NAME_BYTES), digest
    ).otherwise(value)


def _partitioned_writer(lines: DataFrame, by: Sequence[str]) -> DataFrameWriter:
    output_df = lines.select(
        *(_folder_name(column).alias(column) for column in by), "line"
    )
    return output_df.write.partitionBy(*by)


def _with_long_paths(lines: DataFrame, folder: str) -> DataFrame:
    spark = lines.sparkSession
    lookup_path = f"{folder}/{_LONG_PATHS_FOLDER}"
    if not folder_exists(spark, lookup_path):
        return lines
    lookup_df = (
        spark.read.parquet(lookup_path).distinct().toDF("file_path", "long_path")
    )
    joined_df = enrich(lines, lookup_df, ["file_path"])
    return joined_df.withColumn("file_path", F.coalesce("long_path", "file_path")).drop(
        "long_path"
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    return _as_lines(spark.read.options(**_READ_OPTIONS).text(folder))


def _as_lines(text_df: DataFrame) -> DataFrame:
    physical_path = _url_decode_path(F.col("_metadata.file_path"))
    partition_value = F.regexp_extract(
        physical_path, f"/file_path=(?:{_EMPTY_PARTITION}|([^/]+))/", 1
    )
    path = F.when(
        physical_path.contains("/file_path="), _url_decode_path(partition_value)
    ).otherwise(physical_path)
    return text_df.select(path.alias("file_path"), F.col("value").alias("line"))


def _url_decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
