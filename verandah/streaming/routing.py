"""Stateless streaming jobs that route and enrich incoming records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verandah import schemas
from verandah.listings.history import URL
from verandah.listings.records import parse_lines
from verandah.operators.joins import enrich
from verandah.operators.shaping import require_not_null, union_by_name
from verandah.schemas import LONG, TEXT, TIME
from verandah.sources.landing import PAYLOAD
from verandah.sources.scratch import materialize
from verandah.streaming.runner import (
    append_to_parquet,
    run_foreach_batch,
    make_batch_partitioned_table,
)


class LandingRouter:
    """Parses each landed line once and writes it to either the record or the reject table."""

    def __init__(
        self, spark: SparkSession, base_dir: str, member: str = PAYLOAD
    ) -> None:
        """Initialize the router. `member` names the envelope field that holds the record."""
        self.member = member
        self.records = make_batch_partitioned_table(
            spark,
            f"{base_dir}/records",
            file_path=TEXT,
            record_id=LONG,
            city=TEXT,
            execution_time=TIME,
            **schemas.LISTING_FIELDS,
        )
        self.rejects = make_batch_partitioned_table(
            spark, f"{base_dir}/rejects", file_path=TEXT, fault=TEXT, line=TEXT
        )
        self.checkpoint = f"{base_dir}/checkpoint"

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new lines and stop."""
        run_foreach_batch(stream_df, self.checkpoint, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch and write its valid and rejected rows to their tables."""
        is_rejected = F.isnotnull("fault")
        parsed_df = parse_lines(batch_df, self.member)
        output_df = materialize(
            parsed_df.withColumn("line", F.when(is_rejected, F.col("line")))
        )
        self.records.replace_partition(batch_id, output_df.filter(~is_rejected))
        self.rejects.replace_partition(batch_id, output_df.filter(is_rejected))

    def read(self) -> DataFrame:
        """Return the counts of valid, rejected and priced records per landed file."""
        records_df = self.records.read_or_empty().select("file_path", "price")
        rejects_df = self.rejects.read_or_empty().select("file_path", "fault")
        return (
            union_by_name([records_df, rejects_df])
            .groupBy("file_path")
            .agg(
                F.count_if(F.isnull("fault")).alias("record_count"),
                F.count("fault").alias("reject_count"),
                F.count("price").alias("priced_count"),
            )
        )


class CensusEnrichmentJob:
    """Enriches records that have a postcode with its census figures and appends them to a table."""

    _KEPT = ("record_id", URL, "postcode", "price")

    def __init__(self, census_df: DataFrame, base_dir: str) -> None:
        """Initialize the job. `census_df` has one row per postcode and is re-read on every run."""
        self.figures = census_df
        self.output = f"{base_dir}/enriched"
        self.checkpoint = f"{base_dir}/checkpoint"

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the stream's new records and stop."""
        enriched_df = enrich(
            require_not_null(stream_df, "postcode"), self.figures, ["postcode"]
        )
        output_cols = [*self._KEPT, *self.figures.drop("postcode").columns]
        append_to_parquet(
            enriched_df.select(*output_cols), self.checkpoint, self.output
        )

    def read(self) -> DataFrame:
        """Read the enriched records."""
        return self.figures.sparkSession.read.parquet(self.output)
