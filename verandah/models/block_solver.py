"""Distributed conjugate gradient solver for normal equations that are too large for one task.

Convergence is slow because the most frequent terms, the *core*, are nearly collinear. A core
submatrix of bounded size is therefore collected to the driver and inverted as a preconditioner.
All other terms are indexed and packed into blocks that stay on their executors. Each iteration is
one job, in which blocks exchange only their contributions to the matrix-vector product.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from verandah.operators.joins import enrich
from verandah.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel block ids for the core and for the right-hand side of the equations.
_CORE, _RIGHT_SIDE = -1, -2
_CELL_DTYPES = {
    "row": np.int32,
    "other_block": np.int32,
    "column": np.int32,
    "value": np.float64,
}
# Row indices into a block's `vectors`. `_GUESS` is the preconditioned residual, and each
# `*_PRODUCT` is the matrix times the preceding vector.
_EFFECT, _RESIDUAL, _DIRECTION, _DIRECTION_PRODUCT, _GUESS, _GUESS_PRODUCT = range(6)
_STEPS_PER_CHECKPOINT = 20


def solve_in_blocks(
    equations: DataFrame,
    num_blocks: int,
    max_core_terms: int,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for the `effect` of each `term`, to a relative residual of at most `tolerance`.

    Uses the Chronopoulos and Gear (1989) variant, which needs one global reduction per iteration.
    """
    terms = materialize(_index_terms(equations, num_blocks, max_core_terms))
    column_terms = terms.selectExpr(
        "term AS other", "block AS other_block", "row AS column"
    )
    cells = enrich(enrich(equations, terms, ["term"], "inner"), column_terms, ["other"])
    cells = cells.fillna({"other_block": _RIGHT_SIDE, "column": 0}).select(
        "block", *_CELL_DTYPES
    )
    in_core = F.col("block") == _CORE
    matrix, inverse, core = _build_core_system(
        cells.filter(in_core & (F.col("other_block") < 0)).toArrow()
    )
    schema = ", ".join(["block int", *(f"{name} binary" for name in _CELL_DTYPES)])
    packed = cells.filter(~in_core).groupBy("block").applyInArrow(_pack_block, schema)
    blocks = packed.rdd.map(_unpack_block).partitionBy(num_blocks).cache()
    state = blocks.mapValues(lambda block_data: (block_data["start"], None))
    alpha = beta = prev_gamma = threshold = 0.0
    try:
        for iteration in range(max_iterations):
            core = _update_vectors(core, alpha, beta, inverse.dot)
            messages = blocks.join(state, num_blocks).flatMap(
                partial(_advance_and_send, alpha, beta, core[_GUESS])
            )
            state = messages.groupByKey(num_blocks).mapValues(_aggregate_messages)
            if (iteration + 1) % _STEPS_PER_CHECKPOINT == 0:
                state.checkpoint()
            totals = (
                state.values()
                .map(_compute_partial_sums)
                .fold(np.zeros(3 + len(matrix)), np.add)
            )
            core[_GUESS_PRODUCT] = matrix @ core[_GUESS] + totals[3:]
            residual_norm_sq, gamma, delta = totals[:3] + _inner_products(core)
            threshold = threshold or tolerance**2 * residual_norm_sq
            if residual_norm_sq <= threshold:
                solved = state.mapValues(lambda held: held[0])
                solved += equations.sparkSession.sparkContext.parallelize(
                    [(_CORE, core)], 1
                )
                effects = solved.flatMap(_extract_effects).toDF(
                    "block int, row int, effect double"
                )
                return materialize(
                    terms.join(effects, ["block", "row"]).select("term", "effect")
                )
            if not np.isfinite(residual_norm_sq):
                break
            beta = gamma / prev_gamma if iteration else 0.0
            alpha, prev_gamma = (
                gamma / (delta - (beta * gamma / alpha if iteration else 0.0)),
                gamma,
            )
    finally:
        blocks.unpersist()
    raise ArithmeticError(
        f"least squares did not converge: {residual_norm_sq:.2g} is left"
    )


def _index_terms(
    equations: DataFrame, num_blocks: int, max_core_terms: int
) -> DataFrame:
    """Assign each term a `block` and a `row` index within that block."""
    diagonal = equations.filter("term = other")
    core = diagonal.orderBy(F.desc("value"), "term").limit(max_core_terms)
    core_lookup = F.broadcast(core.select("term", F.lit(_CORE).alias("block")))
    block = F.coalesce(
        "block", F.pmod(F.xxhash64("term"), F.lit(num_blocks)).cast("int")
    )
    assigned = (
        diagonal.select("term")
        .join(core_lookup, "term", "left")
        .withColumn("block", block)
    )
    row = F.row_number().over(Window.partitionBy("block").orderBy("term")) - 1
    return assigned.withColumn("row", row)


def _build_core_system(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the core matrix, its pseudoinverse and the core's initial vectors."""
    row, other_block, column, value = (cells[name].to_numpy() for name in _CELL_DTYPES)
    in_matrix = other_block == _CORE
    initial_vectors = _init_vectors(row[~in_matrix], value[~in_matrix])
    matrix = np.zeros((initial_vectors.shape[1],) * 2)
    matrix[row[in_matrix], column[in_matrix]] = value[in_matrix]
    scale = np.outer(matrix.diagonal(), matrix.diagonal()) ** -0.5
    return (
        matrix,
        np.linalg.pinv(matrix * scale, hermitian=True, rtol=None) * scale,
        initial_vectors,
    )


def _pack_block(cells: pa.Table) -> pa.Table:
    arrays = {name: [cells[name].to_numpy().tobytes()] for name in _CELL_DTYPES}
    return pa.table({"block": cells["block"][:1]} | arrays)


def _unpack_block(packed: Row) -> tuple[int, dict]:
    """Deserialize a block's cells, giving each referenced term a `slot`, grouped by target block."""
    row, other_block, column, value = (
        np.frombuffer(packed[name], _CELL_DTYPES[name]) for name in _CELL_DTYPES
    )
    in_matrix = other_block != _RIGHT_SIDE
    is_core_column = other_block == _CORE
    on_diagonal = (other_block == packed.block) & (column == row)
    column_keys = other_block[in_matrix].astype(np.int64) * 2**32 + column[in_matrix]
    unique_keys, slot = np.unique(column_keys, return_inverse=True)
    targets, offsets = np.unique(unique_keys // 2**32, return_index=True)
    return packed.block, {
        "start": _init_vectors(row[~in_matrix], value[~in_matrix]),
        "diagonal": np.bincount(row[on_diagonal], value[on_diagonal]),
        "cells": (row[in_matrix], slot.astype(np.int32), value[in_matrix]),
        "core_cells": (
            row[is_core_column],
            column[is_core_column],
            value[is_core_column],
        ),
        "slots": (
            targets.tolist(),
            offsets[1:],
            (unique_keys % 2**32).astype(np.int32),
        ),
    }


def _init_vectors(rows: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    vectors = np.zeros((6, len(rows)))
    vectors[_RESIDUAL, rows] = rhs
    return vectors


def _update_vectors(
    vectors: np.ndarray, step: float, turn: float, precondition: Callable
) -> np.ndarray:
    """Apply one update with alpha = `step` and beta = `turn`. `_GUESS_PRODUCT` is reset to zero."""
    effect, residual, direction, product, preconditioned, preconditioned_product = (
        vectors
    )
    direction = preconditioned + turn * direction
    product = preconditioned_product + turn * product
    effect = effect + step * direction
    residual = residual - step * product
    return np.stack(
        [
            effect,
            residual,
            direction,
            product,
            precondition(residual),
            0 * preconditioned,
        ]
    )


def _advance_and_send(
    step: float, turn: float, core_guess: np.ndarray, joined: tuple
) -> Iterator[tuple]:
    """Update a block, emitting partial products by target block and its vectors under its own key."""
    block, (block_data, (vectors, _)) = joined
    vectors = _update_vectors(
        vectors, step, turn, lambda residual: residual / block_data["diagonal"]
    )
    row, column, value = block_data["core_cells"]
    vectors[_GUESS_PRODUCT] = np.bincount(
        row, value * core_guess[column], vectors.shape[1]
    )
    # The matrix is symmetric, so a block's rows are also its columns.
    (row, slot, value), (targets, offsets, columns) = (
        block_data["cells"],
        block_data["slots"],
    )
    sums = np.bincount(slot, value * vectors[_GUESS][row])
    core_product = np.zeros(len(core_guess))
    for target, rows, partial_product in zip(
        targets, np.split(columns, offsets), np.split(sums, offsets)
    ):
        if target == _CORE:
            core_product[rows] = partial_product
        else:
            yield target, (block, rows, partial_product)
    yield block, (_CORE, vectors, core_product)


def _aggregate_messages(messages: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial products in sender order, so rounding is deterministic across task retries."""
    (_, vectors, core_product), *received = sorted(
        messages, key=lambda message: message[0]
    )
    vectors = vectors.copy()
    for _, rows, partial_product in received:
        vectors[_GUESS_PRODUCT, rows] += partial_product
    return vectors, core_product


def _inner_products(vectors: np.ndarray) -> np.ndarray:
    residual = vectors[_RESIDUAL]
    preconditioned = vectors[_GUESS]
    return np.array(
        [
            residual @ residual,
            residual @ preconditioned,
            preconditioned @ vectors[_GUESS_PRODUCT],
        ]
    )


def _compute_partial_sums(held: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    vectors, core_product = held
    return np.append(_inner_products(vectors), core_product)


def _extract_effects(solved: tuple[int, np.ndarray]) -> list[tuple[int, int, float]]:
    block, vectors = solved
    return [
        (block, row, effect) for row, effect in enumerate(vectors[_EFFECT].tolist())
    ]
