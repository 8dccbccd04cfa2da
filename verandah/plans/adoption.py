"""Import a directory of raw listing lines landed by another tool."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah.functions.dates import period_start
from verandah.operators.ranking import aggregate_by_key
from verandah.operators.shaping import union_by_name
from verandah.operators.tally import Report, ObservedMetrics
from verandah.quality.landing_checks import validate_lines, profile_payload_schema
from verandah.schemas import BOOLEAN, LONG, TEXT, build_schema
from verandah.session import run_concurrently, temporary_settings
from verandah.sources.landing import PAYLOAD, LandingZone, land_overwrite, scan_lines
from verandah.sources.scratch import materialize
from verandah.sources.tables import Table

# By default Spark falls back to sort-based aggregation at 128 groups per task, and wide payloads
# have more fields than that.
_HASH_AGGREGATE_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "10000"
}


class LandingImporter:
    """Compacts an external directory into a landing zone at `root`, with three auxiliary tables.

    `fields` profiles the payload schema, `quarantine` holds lines that cannot be loaded into
    silver, and `origins` tracks each landed line's source. `member` names the envelope's payload
    field.
    """

    def __init__(self, spark: SparkSession, root: str, member: str = PAYLOAD) -> None:
        self.spark = spark
        self.landing = LandingZone(root, member)
        lineage_fields = {"copies": LONG, "first_file": TEXT}
        quarantine_schema = build_schema(line=TEXT, reason=TEXT, **lineage_fields)
        self.quarantine = Table(spark, f"{root}/quarantine", quarantine_schema)
        self.origins = Table(
            spark, f"{root}/origins", build_schema(digest=TEXT, **lineage_fields)
        )
        stats_fields = {
            "line_count": LONG,
            "first_file": TEXT,
            "last_file": TEXT,
            "declared": BOOLEAN,
        }
        profile_schema = build_schema(field_name=TEXT, json_type=TEXT, **stats_fields)
        self.fields = Table(spark, f"{root}/fields", profile_schema)

    def adopt(self, source_dir: str) -> Report:
        """Land the deduplicated valid lines, partitioned by week. `source_dir` is not modified."""
        payload_field = self.landing.payload
        is_valid = F.isnull("reason")
        lines_df = scan_lines(self.spark, source_dir)
        deduped_df = aggregate_by_key(
            lines_df,
            ["line"],
            F.count("*").alias("copies"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        )
        week_start = period_start("execution_time", "week").alias("week_start")
        metrics = ObservedMetrics(
            validate_lines(deduped_df, payload_field).select(
                *deduped_df.columns, "reason", week_start
            ),
            faults=["quarantined"],
            landed=F.count_if(is_valid),
            quarantined=F.count_if(~is_valid),
            repeats=F.zeroifnull(F.sum(F.col("copies") - 1)),
        )
        validated_df = materialize(metrics.rows)
        rebalanced_df = validated_df.filter(is_valid).hint("rebalance", "week_start")
        origins_df = validated_df.filter(is_valid).withColumn(
            "digest", F.sha2("line", 256)
        )
        write_tasks = [
            partial(
                land_overwrite, rebalanced_df, self.landing.listings, by="week_start"
            ),
            partial(self.origins.replace, origins_df),
            partial(self.quarantine.replace, validated_df.filter(~is_valid)),
            partial(
                self.fields.replace,
                profile_payload_schema(validated_df, payload_field, counted=True),
            ),
        ]
        with temporary_settings(self.spark, _HASH_AGGREGATE_SETTINGS):
            run_concurrently(self.spark, write_tasks)
        return metrics.report("landing adoption", field_report=self.fields.location)

    def read(self) -> DataFrame:
        """Return all landed lines with their week and all quarantined lines with their reason."""
        week_start = F.regexp_extract(
            "file_path", "/week_start=([^/]+)/[^/]+$", 1
        ).cast("date")
        landed_df = scan_lines(self.spark, self.landing.listings).select(
            F.sha2("line", 256).alias("digest"), "line", week_start.alias("week_start")
        )
        lines_df = union_by_name(
            [landed_df.join(self.origins.read(), "digest"), self.quarantine.read()]
        )
        return lines_df.select("line", "reason", "week_start", "copies", "first_file")
