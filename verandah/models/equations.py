"""L2-regularised least squares with one coefficient (effect) for each of any number of named terms.

The normal equations are aggregated into a table in one pass and solved by conjugate gradients: in a
single task if they fit in one block, otherwise across as many blocks as needed. The terms stay on
the executors, and only a bounded number of effects are held on the driver.
"""

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verandah.models.block_solver import solve_in_blocks
from verandah.sources.scratch import materialize

# The only term that is not penalised.
INTERCEPT = "intercept"
BLOCK_ENTRIES = 2_000_000
# Convergence threshold for the residual norm, relative to the norm of the right-hand side.
TOLERANCE = 1e-10

_MAX_ITERATIONS = 100_000


def term(name: Column | str, value: Column | float = 1.0) -> Column:
    """Build a (`term`, `value`) struct for an example's `terms` array."""
    return F.struct(
        F.lit(name).alias("term"), F.lit(value).cast("double").alias("value")
    )


def solve_least_squares(
    examples: DataFrame, penalty: float, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Fit a weighted ridge regression and return the `effect` of each `term`.

    Each example has distinct `terms`, a `label` and a `weight`. The fit minimises the weighted
    squared error plus `penalty` times the sum of squared effects. `block_entries` limits the work
    per task without affecting the result. Raises ArithmeticError if `TOLERANCE` cannot be reached.
    """
    equations = materialize(_build_normal_equations(examples, penalty))
    num_blocks = ceil(equations.count() / block_entries)
    if num_blocks <= 1:
        return materialize(_solve_one_block(equations))
    return solve_in_blocks(
        equations, num_blocks, isqrt(block_entries), TOLERANCE, _MAX_ITERATIONS
    )


def _build_normal_equations(examples: DataFrame, penalty: float) -> DataFrame:
    """Return sparse entries: row `term`, column `other` (null for the right-hand side), `value`."""
    label = term(F.lit(None).cast("string"), F.col("label"))
    exploded = examples.select("*", F.posexplode("terms").alias("place", "first"))
    # The matrix is symmetric, so only one triangle is aggregated.
    other_terms = F.array_append(F.slice("terms", 1, F.col("place") + 1), label)
    pairs = exploded.select("weight", "first", F.explode(other_terms).alias("second"))
    triangle = pairs.groupBy("first.term", F.col("second.term").alias("other")).agg(
        F.expr("sum(weight * first.value * second.value) AS value")
    )
    is_penalised = (F.col("term") == F.col("other")) & (F.col("term") != INTERCEPT)
    value = F.col("value") + F.when(is_penalised, penalty).otherwise(0)
    mirrored = F.expr(
        "stack(2, term, other, nullif(other, term), term) AS (term, other)"
    )
    return triangle.select(mirrored, value.alias("value")).filter("term IS NOT NULL")


def _solve_one_block(equations: DataFrame) -> DataFrame:
    """Solve for the effects in a single task, using Jacobi-preconditioned conjugate gradients."""

    def solve(block: pa.Table) -> pa.Table:
        rhs = block.filter(block["other"].is_null())
        cells = block.drop_null()
        terms = rhs["term"].combine_chunks()
        row, column = (
            pc.index_in(cells[name], terms).to_numpy() for name in ("term", "other")
        )
        values = cells["value"].to_numpy()
        residual = rhs["value"].to_numpy()
        diagonal = np.bincount(row, values * (row == column))
        solution = direction = np.zeros(len(terms))
        threshold = (TOLERANCE / 100) ** 2 * (residual @ residual)
        prev_gamma = 1.0
        for _ in range(_MAX_ITERATIONS):
            if residual @ residual <= threshold:
                return pa.table({"term": terms, "effect": solution})
            gamma = residual @ (residual / diagonal)
            direction = residual / diagonal + gamma / prev_gamma * direction
            product = np.bincount(row, values * direction[column])
            alpha = gamma / (direction @ product)
            prev_gamma = gamma
            solution = solution + alpha * direction
            residual = residual - alpha * product
        raise ArithmeticError("a block of the normal equations did not converge")

    single_group = equations.withColumn("block", F.lit(0)).groupBy("block")
    return single_group.applyInArrow(solve, "term string, effect double")
