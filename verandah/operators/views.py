"""Run SQL over DataFrames using temporary views."""

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(
    spark: SparkSession, statement: str, **views: DataFrame
) -> DataFrame:
    """Register each DataFrame as a temporary view named by its keyword, then run the statement."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
