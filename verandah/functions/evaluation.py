"""Helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so downstream filters and projections do not recompute it.

    Predicate pushdown inlines an ordinary column's expression into every pushed filter, which
    would parse a JSON document several times. Spark never inlines a generator.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it repeatedly."""
    return F.get(F.transform(F.array(value), body), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an integer array, starting from 0.

    Each pass doubles the offset (Hillis-Steele scan). Appending one result at a time would take
    quadratic time.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, apply_step)

    return let(values, scan)
