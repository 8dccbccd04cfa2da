"""Row-level projections and filters. None of them triggers a shuffle."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def unwrap_envelope(
    df: DataFrame, payload_column: str, keep: Iterable[str] = ()
) -> DataFrame:
    """Expand the payload struct into columns, retaining only the envelope columns in `keep`."""
    return df.select(*keep, f"`{payload_column}`.*")


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with its fields. A null struct yields null fields."""
    return df.select("*", f"`{column}`.*").drop(column)


def require_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def exclude_codes(df: DataFrame, column: str, codes: Collection[str]) -> DataFrame:
    """Drop rows where `column` exactly matches one of `codes` or is null."""
    return df.filter(~F.col(column).isin(*codes))


def find_unknown_values(
    df: DataFrame, column: str, allowed: Collection[str]
) -> DataFrame:
    """Return rows where `column` is null or its trimmed value has no exact match in `allowed`."""
    return df.filter(F.isnull(column) | ~F.trim(column).isin(*allowed))


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to the schema's types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
