"""A repeat-sales price index (Bailey, Muth and Nourse, 1963).

Comparing sales of the same home controls for changes in the mix of homes sold. Spark aggregates the
sales to one row per pair of months, so the linear system's size depends only on the month count.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from verandah.functions.dates import period_start

BASE_VALUE = 100.0
_RESULT_SCHEMA = (
    "array<struct<month_start: date, pair_count: bigint, index_value: double>>"
)


def repeat_sales_index(repeat_sales: DataFrame, max_change: float = 2.0) -> DataFrame:
    """Compute the monthly index for the earliest month of any pair and all months connected to it.

    Same-month pairs are dropped as uninformative. Pairs whose price changed by more than a factor
    of `max_change` are dropped as likely data errors or rebuilt homes.
    """
    pairs = repeat_sales.filter(
        F.col("price_ratio").between(1 / max_change, max_change)
    ).select(
        period_start("previous_date", "month").alias("bought"),
        period_start("sale_date", "month").alias("sold"),
        F.log("price_ratio").alias("growth"),
    )
    by_month_pair = pairs.filter("bought < sold").groupBy("bought", "sold")
    month_pairs = by_month_pair.agg(F.count("*"), F.sum("growth"))
    index = F.array(
        *(F.struct(*map(F.lit, row)) for row in _solve_index(month_pairs.collect()))
    )
    return repeat_sales.sparkSession.tvf.inline(index.cast(_RESULT_SCHEMA))


def _solve_index(month_pairs: Sequence[Row]) -> list[tuple[date, int, float]]:
    if not month_pairs:
        return []
    months = sorted({month for pair in month_pairs for month in pair[:2]})
    month_idx = {month: i for i, month in enumerate(months)}
    pair_counts = np.zeros((len(months), len(months)))
    growth = np.zeros(len(months))
    for bought, sold, count, total_growth in month_pairs:
        pair_counts[month_idx[bought], month_idx[sold]] = pair_counts[
            month_idx[sold], month_idx[bought]
        ] = count
        growth[month_idx[sold]] += total_growth
        growth[month_idx[bought]] -= total_growth

    connected = np.arange(len(months)) == 0
    while (frontier := pair_counts[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    degrees = pair_counts.sum(axis=1)
    free = np.flatnonzero(connected)[1:]
    log_index = np.zeros(len(months))
    log_index[free] = np.linalg.solve(
        (np.diag(degrees) - pair_counts)[np.ix_(free, free)], growth[free]
    )
    values = BASE_VALUE * np.exp(log_index)
    return [
        (months[i], int(degrees[i]), float(values[i]))
        for i in np.flatnonzero(connected)
    ]
