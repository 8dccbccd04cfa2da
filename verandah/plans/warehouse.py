"""Storage paths and catalog names for the warehouse's 19 tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from verandah import schemas
from verandah.operators.shaping import union_by_name
from verandah.sources.scratch import make_scratch_path
from verandah.sources.tables import PartitionedTable, Table

LISTINGS_TABLE = "sales_listings"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at `<root>/<layer>/<table>` and registered as `<prefix><layer>.<table>`.

    Warehouses that share a catalog need different prefixes; a prefix of None disables catalog
    registration. With `keeps_undeclared`, bronze listings also store payload fields that are not
    declared in any schema, in the `undeclared` column.
    """

    spark: SparkSession
    root: str
    prefix: str | None = ""
    keeps_undeclared: bool = False

    @classmethod
    def scratch(
        cls, spark: SparkSession, keeps_undeclared: bool = False
    ) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, using the catalog only if in-memory."""
        has_persistent_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        )
        prefix = None if has_persistent_catalog else f"run_{uuid.uuid4().hex[:12]}_"
        return cls(
            spark, make_scratch_path(spark, "warehouse"), prefix, keeps_undeclared
        )

    def table(self, layer: str, name: str) -> Table:
        """Return a table defined in `schemas.WAREHOUSE`."""
        if (layer, name) == ("silver", LISTINGS_TABLE):
            return self.silver_listings()
        return Table(self.spark, *self._location(layer, name))

    def silver_listings(self, period_column: str = "week_start") -> PartitionedTable:
        """Return silver listings, partitioned by period: the only table merged, not overwritten."""
        location = self._location("silver", LISTINGS_TABLE)
        return PartitionedTable(self.spark, *location, partition_by=period_column)

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all tables, keyed by layer and name."""
        keys = (
            (layer, name)
            for layer, names in schemas.WAREHOUSE.items()
            for name in names
        )
        return {key: self.table(*key) for key in keys}

    def register(self) -> None:
        """Register the tables that exist in storage with the session catalog."""
        for table in self.tables().values():
            if table.exists():
                table.register()

    def row_counts(self) -> DataFrame:
        """Return the `layer`, `table_name` and `row_count` of every table."""
        return union_by_name(
            table.read().selectExpr(
                f"'{layer}' AS layer",
                f"'{name}' AS table_name",
                "count(*) AS row_count",
            )
            for (layer, name), table in self.tables().items()
        )

    def _location(self, layer: str, name: str) -> tuple[str, StructType, str | None]:
        schema = schemas.WAREHOUSE[layer][name]
        if self.keeps_undeclared and (layer, name) == ("bronze", LISTINGS_TABLE):
            schema = StructType([*schema, schemas.UNDECLARED_FIELD])
        qualified_name = None if self.prefix is None else f"{self.prefix}{layer}.{name}"
        return f"{self.root}/{layer}/{name}", schema, qualified_name
