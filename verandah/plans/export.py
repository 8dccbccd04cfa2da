"""Export the listing history in globally sorted order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.listings.history import URL
from verandah.operators.ordering import with_row_position
from verandah.plans import gold
from verandah.sources.tables import write_new_table


def export_sorted(history_df: DataFrame, output_dir: str) -> DataFrame:
    """Write numbered rows sorted by state, property type, bedrooms (descending) and record ID.

    Each file holds one contiguous range, and the file names sort in the same order as the ranges.
    """
    export_df = history_df.select(*gold.PERFORMANCE_KEY, "record_id", URL, "price")
    sort_cols = [*gold.sort_order("property_performance"), "record_id"]
    numbered_df = with_row_position(
        export_df.withColumn("state", F.upper("state")), sort_cols, "row_position"
    )
    return write_new_table(
        numbered_df.select("row_position", *export_df.columns), output_dir
    )
