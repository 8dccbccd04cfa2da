"""Parquet tables at fixed locations, optionally registered in the catalog.

Data is replaced using Spark's dynamic partition overwrite, which stages new files and swaps them
in on commit. A failed job therefore leaves the table unchanged, and a table can be overwritten by
a query that reads from it. The swap is not atomic, and concurrent writers are not supported.
"""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from verandah.operators.shaping import cast_columns, empty_frame
from verandah.sources.folders import (
    list_folder,
    folder_exists,
    listing_in_one_wave,
    qualify_path,
    get_size_bytes,
)

Partition = date | int

_SLOT, _CURRENT = "version", "current"


@dataclass(frozen=True)
class Table:
    """A table that is read and overwritten in full. Rows are cast to its schema on write.

    Files are stored in a single partition, `location`, to allow dynamic partition overwrite.
    `name` has the form `database.table`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    name: str | None = None

    @property
    def location(self) -> str:
        """Directory containing the table's data files."""
        return f"{self.path}/{_SLOT}={_CURRENT}"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return folder_exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the table. Fails if it does not exist."""
        return self.spark.read.schema(self.schema).parquet(self.location)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing, as on a first run."""
        return self.read() if self.exists() else empty_frame(self.spark, self.schema)

    def create(self, replace: bool = False) -> None:
        """Create an empty table. An existing table is overwritten only if `replace` is set."""
        if replace or not self.exists():
            self._overwrite(empty_frame(self.spark, self.schema))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with `df`."""
        existing_files = set(list_folder(self.spark, self.location))
        output_df = cast_columns(df, self.schema).withColumn(_SLOT, F.lit(_CURRENT))
        _overwrite_partitions(output_df.write.partitionBy(_SLOT), self.path)
        if set(list_folder(self.spark, self.location)) == existing_files:
            # Dynamic partition overwrite is a no-op for empty input, so truncate explicitly.
            self.create(replace=True)
        self.register()

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(df).mode("append").save(self.location)
        self.register()

    def register(self) -> None:
        """Register or refresh the table in the catalog, if it has a name."""
        if self.name is not None:
            self._declare()

    def _overwrite(self, df: DataFrame) -> None:
        """Recreate the table from `df`, including its catalog entry if it has a name."""
        writer = self._writer(df).mode("overwrite")
        if self.name is None:
            writer.save(self.location)
        else:
            self._create_database()
            writer.saveAsTable(self.name, path=qualify_path(self.spark, self.location))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return cast_columns(df, self.schema).write.format("parquet")

    def _create_database(self) -> None:
        database = self.name.rpartition(".")[0]
        parent_dir = qualify_path(self.spark, self.path).rpartition("/")[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{at}}", at=parent_dir
        )

    def _declare(self, clauses: str = "") -> None:
        location = qualify_path(self.spark, self.location)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {{at}}", at=location)
            existing_cols = self.spark.table(self.name).columns
            if new_fields := StructType(
                [field for field in self.schema if field.name not in existing_cols]
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})"
                )
            self.spark.catalog.refreshTable(self.name)
        else:
            self._create_database()
            definition = f"{self.name} ({self.schema.toDDL()}) USING parquet {clauses}"
            self.spark.sql(f"CREATE TABLE {definition} LOCATION {{at}}", at=location)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by a non-null date or integer column.

    Incremental jobs list, read and rewrite only the affected partitions.
    """

    partition_by: str = field(kw_only=True)

    @property
    def location(self) -> str:
        """Root directory containing the partitions."""
        return self.path

    def partitions(self) -> list[Partition]:
        """Return the values of the existing partition directories in ascending order."""
        is_date = isinstance(self.schema[self.partition_by].dataType, DateType)
        parse = date.fromisoformat if is_date else int
        entries = (entry.partition("=") for entry in list_folder(self.spark, self.path))
        return sorted(
            parse(value) for name, _, value in entries if name == self.partition_by
        )

    def high_water_mark(self) -> Partition | None:
        """Return the highest non-empty partition, if any, without a full table scan."""
        partitions_desc = reversed(self.partitions())
        return next(
            (p for p in partitions_desc if not self.read_partitions([p]).isEmpty()),
            None,
        )

    def partition_bytes(self, partition: Partition) -> int:
        """Return the size of an existing partition in bytes."""
        return get_size_bytes(self.spark, self._folder(partition))

    def read(self) -> DataFrame:
        """Read all partitions. Fails if the table does not exist."""
        with listing_in_one_wave(self.spark):
            return super().read()

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, which must exist."""
        if not partitions:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with listing_in_one_wave(self.spark):
            return reader.parquet(
                *(self._folder(partition) for partition in sorted(partitions))
            )

    def replace(self, df: DataFrame) -> None:
        """Drop all partitions and then write `df`, as in an initial full load."""
        self._overwrite(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        existing_partitions = set(self.partitions())
        _overwrite_partitions(self._writer(df), self.path)
        self.register(set(self.partitions()) - existing_partitions)

    def replace_partition(self, partition: Partition, df: DataFrame) -> None:
        """Overwrite one partition with `df`, which may be empty, without a shuffle."""
        data_schema = StructType(
            [f for f in self.schema if f.name != self.partition_by]
        )
        cast_columns(df, data_schema).write.mode("overwrite").parquet(
            self._folder(partition)
        )
        self.register([partition])

    def register(self, new_partitions: Collection[Partition] | None = None) -> None:
        """Register the table and its partitions in the catalog, if it has a name.

        If the table is already registered and `new_partitions` is given, only those are added.
        """
        if self.name is None:
            return
        is_registered = self.spark.catalog.tableExists(self.name)
        self._declare(f"PARTITIONED BY ({self.partition_by})")
        if new_partitions is None or not is_registered:
            self.spark.catalog.recoverPartitions(self.name)
        elif new_partitions:
            clauses = " ".join(
                f"PARTITION ({self.partition_by} = '{value}')"
                for value in new_partitions
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced_df = df.hint("rebalance", self.partition_by)
        writer = super()._writer(rebalanced_df).partitionBy(self.partition_by)
        return writer.option("partitionOverwriteMode", "static")

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.partition_by}={partition}"


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new table at `path`, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _overwrite_partitions(writer: DataFrameWriter, path: str) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
