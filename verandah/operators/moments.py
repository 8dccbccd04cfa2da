"""Mean and standard deviation of 64-bit integers from exact, additive totals.

Floating-point totals depend on summation order and drift when values are subtracted, so these
totals use decimals. A square needs up to 38 digits, so each value is split into `high * BASE + low`
and the products of the parts are summed separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

BASE = 10**9

_WIDE_DECIMAL = DecimalType(38, 0)
TOTALS = {
    "count": LongType(),
    "sum_high": _WIDE_DECIMAL,
    "sum_low": _WIDE_DECIMAL,
    "sum_high_high": _WIDE_DECIMAL,
    "sum_high_low": _WIDE_DECIMAL,
    "sum_low_low": _WIDE_DECIMAL,
}


def build_totals_aggregates(value_col: str, weight: str | None = None) -> list[Column]:
    """Build the `TOTALS` aggregates for a non-null column. A weight of -1 retracts a row."""
    weight_sql = f"`{weight}`" if weight else "1"
    high = f"CAST(`{value_col}` DIV {BASE} AS decimal(10,0))"
    low = f"(`{value_col}` % {BASE})"
    terms = {
        "sum_high": high,
        "sum_low": f"CAST({low} AS decimal(10,0))",
        "sum_high_high": f"{high} * {high}",
        "sum_high_low": f"{high} * {low}",
        "sum_low_low": f"CAST({low} * {low} AS decimal(18,0))",
    }
    sums = (
        f"sum(CAST({term} * {weight_sql} AS decimal(38,0))) AS {name}"
        for name, term in terms.items()
    )
    return [F.expr(aggregate) for aggregate in (f"sum({weight_sql}) AS count", *sums)]


def merge_totals() -> list[Column]:
    """Build the aggregates that combine rows of partial `TOTALS`."""
    return [F.sum(name).alias(name) for name in TOTALS]


def mean_of_totals() -> Column:
    """Compute the `exact_mean` of the underlying values from a row of `TOTALS`."""
    return F.expr(f"double(sum_high * {BASE} + sum_low) / count")


def with_mean_and_stddev(totals: DataFrame) -> DataFrame:
    """Add `mean` and the sample standard `deviation` to totals with a positive count.

    The standard deviation is null for a single value.
    """
    # Centre on the mean's integer part to keep squares small and avoid catastrophic cancellation.
    centred = (
        totals.withColumn("_sum", F.expr(f"sum_high * {BASE} + sum_low"))
        .withColumns(
            {
                "_centre": F.expr("_sum DIV count"),
                "_rest": F.expr("double(_sum % count)"),
            }
        )
        .withColumns(
            {
                "_high": F.expr(f"CAST(_centre DIV {BASE} AS decimal(10,0))"),
                "_low": F.expr(f"CAST(_centre % {BASE} AS decimal(10,0))"),
            }
        )
    )

    def sum_products(a: str, b: str) -> str:
        """Build SQL for the sum of (part a - centre's part a) * (part b - centre's part b)."""
        return f"(sum_{a}_{b} - _{a} * sum_{b} - _{b} * sum_{a} + _{a} * _{b} * count)"

    high_high = sum_products("high", "high")
    high_low = sum_products("high", "low")
    low_low = sum_products("low", "low")
    leading_terms = f"try_add(try_multiply({high_high}, {BASE}), 2 * {high_low})"
    exact = f"try_add(try_multiply({leading_terms}, {BASE}), {low_low})"
    # Beyond 38 digits, fall back to doubles, where the low-order term is too small to matter.
    approximate = f"(double({high_high}) * {BASE} + 2 * {high_low}) * {BASE}"
    sum_squares = f"coalesce(double({exact}), {approximate}) - _rest * _rest / count"
    return centred.select(
        *totals.columns,
        F.expr("_centre + _rest / count AS mean"),
        F.expr(f"sqrt(try_divide({sum_squares}, count - 1)) AS deviation"),
    )


def exact_sum(value: Column | str) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow and rounding."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(28,0)"))


def exact_mean(value: Column | str) -> Column:
    """Compute the mean of 64-bit integers, independent of summation order."""
    return F.try_divide(exact_sum(value).cast("double"), F.count(value))
