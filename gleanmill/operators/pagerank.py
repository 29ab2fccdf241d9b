"""PageRank with a guaranteed error bound for every node.

Let ``M`` be the damped transition matrix. The scores are proportional to the solution of
``x = 1 + M x``, which handles dangling nodes implicitly. If all residuals ``1 + M x - x`` of an
estimate lie between ``low`` and ``high``, then every node's estimate is between ``1 - high`` and
``1 - low`` times its true value.

Each cycle runs a few fixed-point iterations and restarts from their best linear combination
(reduced rank extrapolation), which saves about half of the shuffles.
"""

import logging
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanmill.functions.columns import all_not_null, sum_of
from gleanmill.operators.joins import join_groups
from gleanmill.operators.union import union_by_name
from gleanmill.scratch import materialize, release

logger = logging.getLogger(__name__)

# Number of iterations between two materialized estimates.
STEPS_PER_CYCLE = 8

_RESIDUAL_COLUMNS = [f"r{step}" for step in range(STEPS_PER_CYCLE + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``.

    ``edges`` must hold distinct ``source``, ``target`` pairs among ``nodes``. Scores sum to 1, and
    each is within the relative ``tolerance`` of the exact solution.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    source_weights = edges.groupBy("source").agg(
        (damping / F.count("*")).alias("share")
    )
    weighted_edges = materialize(join_groups(edges, source_weights, ["source"]))
    # With identical filters on every use, Spark shuffles the edges once per cycle, not per step.
    weighted_edges = weighted_edges.filter(all_not_null("source", "target"))

    state = nodes.select(
        "node", F.lit(0.0).alias("x"), F.lit(1.0).alias(_RESIDUAL_COLUMNS[0])
    )
    if nodes.isEmpty():
        return state.select("node", F.col("x").alias("score"))
    stale_dfs = []
    while True:
        residuals_df = materialize(_propagate_residuals(state, weighted_edges))
        release(*stale_dfs)
        stale_dfs = [residuals_df]
        # Extrapolation usually saves several cycles; the last step alone always converges.
        last_step_weights = np.eye(len(_RESIDUAL_COLUMNS))[-1]
        candidates = [
            _extrapolate(weights)
            for weights in (
                last_step_weights,
                _solve_extrapolation_weights(residuals_df),
            )
        ]
        candidate_stats = residuals_df.agg(
            *[_compute_convergence_stats(*candidate) for candidate in candidates]
        ).first()
        (x, residual), stats = min(
            zip(candidates, candidate_stats), key=lambda pair: pair[1].error
        )
        logger.info("residuals lie between %.2g and %.2g", stats.low, stats.high)
        if stats.high - stats.low < tolerance * (1 - stats.high):
            return residuals_df.select("node", (x / stats.total).alias("score"))
        state = residuals_df.select(
            "node", x.alias("x"), residual.alias(_RESIDUAL_COLUMNS[0])
        )


def _propagate_residuals(state: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    """Add a residual column per iteration of ``x = 1 + M x``, each ``M`` times the previous one.

    Only the latest residual is joined to the edges. All residuals are combined once, at the end.
    """
    step_dfs = [state]
    for prev_col, next_col in pairwise(_RESIDUAL_COLUMNS):
        contributions = step_dfs[-1].join(
            weighted_edges, F.col("node") == F.col("source")
        )
        next_residual = F.sum(F.col(prev_col) * F.col("share")).alias(next_col)
        step_dfs.append(
            contributions.groupBy(F.col("target").alias("node")).agg(next_residual)
        )
    agg_exprs = [
        F.zeroifnull(F.max(name)).alias(name) for name in ("x", *_RESIDUAL_COLUMNS)
    ]
    return union_by_name(step_dfs).groupBy("node").agg(*agg_exprs)


def _solve_extrapolation_weights(residuals_df: DataFrame) -> np.ndarray:
    """Solve for the step weights that sum to 1 and minimize the squared residual."""
    size = len(_RESIDUAL_COLUMNS)
    rows, columns = np.triu_indices(size)
    dot_products = [
        F.expr(f"sum({_RESIDUAL_COLUMNS[i]} * {_RESIDUAL_COLUMNS[j]})")
        for i, j in zip(rows, columns)
    ]
    gram = np.zeros((size, size))
    gram[rows, columns] = gram[columns, rows] = residuals_df.agg(*dot_products).first()
    ridge = np.eye(size) * gram.trace() * 1e-14
    weights = np.linalg.solve(gram + ridge, np.ones(size))
    return weights / weights.sum()


def _extrapolate(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the estimate and residual for a weighted mean of the steps."""

    def combine_residuals(coefficients: np.ndarray) -> Column:
        return sum_of(
            F.col(name) * float(coef)
            for name, coef in zip(_RESIDUAL_COLUMNS, coefficients)
            if coef
        )

    return F.col("x") + combine_residuals(1 - np.cumsum(weights)), combine_residuals(
        weights
    )


def _compute_convergence_stats(x: Column, residual: Column) -> Column:
    return F.struct(
        F.sum(F.abs(residual)).alias("error"),
        F.min(residual).alias("low"),
        F.max(residual).alias("high"),
        F.sum(x).alias("total"),
    )
