"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.sources.scratch import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def with_row_position(
    df: DataFrame, order_by: Sequence[Column | str], position_col: str
) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1.

    Each range partition is numbered independently and offset by the row count of the preceding
    partitions. The result stays sorted, both across and within partitions.
    """
    sorted_df = df.orderBy(*order_by)
    numbered = materialize(
        sorted_df.withColumn(position_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(position_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return numbered.withColumn(
        position_col,
        F.get(offset_array, partition_id) + F.col(position_col) % 2**_ROW_OFFSET_BITS,
    )
