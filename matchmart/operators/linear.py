"""Iterative solver for sparse linear systems represented as graphs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    count,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from matchmart.operators.joining import skew_join
from matchmart.operators.picking import union_by_name
from matchmart.runtime import (
    checkpoint,
    fixed_partitions,
    checkpoint_with_metrics,
    spool,
)

# Number of propagation steps between checkpoints.
_STEPS_PER_PASS = 3
# Number of previous passes used to compute the next guess.
_HISTORY_SIZE = 10
# Nodes with more links than this are salted into several buckets (lanes) to spread them over tasks.
LINKS_PER_LANE = 50_000
LINKS_PER_TASK = 500_000

_RELATIVE_CHANGE_SQL = "abs(changes[0]) / greatest(abs(results[0]), 1)"


def solve_fixed_point(
    nodes: DataFrame,
    links: DataFrame,
    by: Sequence[str] = (),
    tolerance: float = 1e-8,
    max_passes: int = 1000,
) -> DataFrame:
    """Solve ``value = constant + sum(weight * source value)`` over each node's incoming links.

    ``nodes`` has ``node``, ``constant`` and an initial guess ``value``. ``links`` has ``node`` (the
    source), ``target`` and ``weight``, and should be cheap to re-read. Both have the ``by``
    columns, which identify independent graphs. Fixed-point iteration of the system must converge.

    Plain iteration can take hundreds of shuffles. Instead, each pass starts from the linear
    combination of recent results that minimizes the residual (Anderson acceleration). The mixing
    weights need only a few inner products, which are collected as metrics while the pass is
    checkpointed; the values themselves stay on the executors. Iteration stops when a pass changes
    no value by more than ``tolerance``, which is relative for magnitudes above 1.

    The links are pre-partitioned, so a pass shuffles only values. Whenever half of the remaining
    graphs have converged, they and their links are excluded from further passes.
    """
    key = [*by, "node"]
    graph_id = xxhash64(lit(0), *by)
    is_unconverged = expr(_RELATIVE_CHANGE_SQL) > tolerance
    metric_exprs = {
        "moving_nodes": count_if(is_unconverged),
        "moving_graphs": approx_count_distinct(when(is_unconverged, graph_id), 0.1),
        "graphs": approx_count_distinct(graph_id, 0.1),
        "products": _residual_inner_products(0),
    }
    state, links = _salt_links(nodes, links, key)
    links, num_partitions = _partition_links(links, key)
    weights, products, converged_dfs = np.ones(1), np.empty((0, 0)), []

    for _ in range(max_passes):
        weights_sql = ", ".join(f"{weight:.17e}" for weight in weights)
        guess = f"reduce(zip_with(results, array({weights_sql}), (a, b) -> a * b), 0D, (a, b) -> a + b)"
        with fixed_partitions(nodes.sparkSession, num_partitions):
            state, metrics = checkpoint_with_metrics(
                _one_pass(state, guess, links, by), **metric_exprs
            )
        if not metrics["moving_nodes"]:
            return union_by_name([*converged_dfs, state]).selectExpr(
                *key, "results[0] AS value"
            )
        products = np.pad(products, (1, 0))[:_HISTORY_SIZE, :_HISTORY_SIZE]
        products[0] = products[:, 0] = metrics["products"][: len(products)]

        if 2 * metrics["moving_graphs"] <= metrics["graphs"]:
            active_graphs_df = spool(
                state.filter(is_unconverged).select(*by).distinct()
            )
            converged_dfs.append(skew_join(state, active_graphs_df, by, "left_anti"))
            links, num_partitions = _partition_links(
                skew_join(links, active_graphs_df, by, "left_semi"), key
            )
            state, metrics = checkpoint_with_metrics(
                skew_join(state, active_graphs_df, by, "left_semi"),
                products=array(*map(_residual_inner_products, range(len(products)))),
            )
            products = np.array([row[: len(products)] for row in metrics["products"]])
        weights = _solve_mixing_weights(products)

    raise ArithmeticError(f"The values did not settle within {max_passes} passes.")


def _salt_links(
    nodes: DataFrame, links: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the initial state and the salted links.

    ``lanes`` is a node's number of salt buckets and ``lane`` is a link's salt. The state's
    ``results`` and ``changes`` hold the values and residuals of recent passes, newest first.
    """
    num_buckets = ceil(count("*") / LINKS_PER_LANE).alias("lanes")
    hot_keys_df = spool(links.groupBy(*key).agg(num_buckets).filter("lanes > 1"))
    nodes, links = (
        skew_join(df, hot_keys_df, key, "left").fillna({"lanes": 1})
        for df in (nodes, links)
    )
    state = nodes.selectExpr(
        *key,
        "constant",
        "lanes",
        "array(value) AS results",
        "array()::ARRAY<DOUBLE> AS changes",
    )
    links = links.selectExpr(
        *key, "pmod(xxhash64(target), lanes) AS lane", "target", "weight"
    )
    return spool(state), links


def _partition_links(links: DataFrame, key: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the links partitioned and sorted by node and salt, and the partition count."""
    links = spool(links)
    # Spark would reshuffle a single partition because its join size estimate is huge.
    num_partitions = 2 + links.count() // LINKS_PER_TASK
    with fixed_partitions(links.sparkSession, num_partitions):
        partitioned_df = links.repartition(*key, "lane").sortWithinPartitions(
            *key, "lane"
        )
        return checkpoint(partitioned_df), num_partitions


def _one_pass(
    state: DataFrame, guess: str, links: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run ``_STEPS_PER_PASS`` propagation steps from ``guess`` and return the updated state.

    Each step partially aggregates before it shuffles.
    """
    key = [*by, "node"]
    constants_df = state.selectExpr(*key, "constant AS value", "lanes")
    values_df = state.selectExpr(*key, f"{guess} AS value", "lanes")
    agg_exprs = F.sum("value").alias("value"), F.max("lanes").alias("lanes")
    for _ in range(_STEPS_PER_PASS):
        salted_df = values_df.selectExpr(
            *key, "explode(sequence(0L, lanes - 1)) AS lane", "value"
        )
        messages_df = links.join(salted_df.hint("merge"), [*key, "lane"])
        messages_df = messages_df.selectExpr(*by, "target", "weight * value", "1L")
        values_df = constants_df.union(messages_df).groupBy(*key).agg(*agg_exprs)

    # A join here would square the optimizer's size estimate on every pass until planning stalls.
    combined_df = union_by_name([state, values_df.drop("lanes")])
    merge_exprs = (
        expr(f"any_value({c}, true) AS {c}")
        for c in combined_df.columns
        if c not in key
    )
    merged_df = combined_df.groupBy(*key).agg(*merge_exprs)
    return merged_df.selectExpr(
        *key,
        "constant",
        "lanes",
        f"slice(array(value) || results, 1, least(size(changes) + 1, {_HISTORY_SIZE})) AS results",
        f"slice(array(value - {guess}) || changes, 1, {_HISTORY_SIZE}) AS changes",
    )


def _residual_inner_products(age: int) -> Column:
    """Return the inner products of the residual from ``age`` passes ago with each stored one."""
    return array(
        *(
            expr(f"sum(changes[{age}] * get(changes, {i}))")
            for i in range(_HISTORY_SIZE)
        )
    )


def _solve_mixing_weights(products: np.ndarray) -> np.ndarray:
    """Return the weights that sum to 1 and minimize the norm of the combined residual.

    ``products`` is the Gram matrix of the residuals.
    """
    scale = 1 / np.sqrt(np.diag(products))
    # Regularize: residuals that cancel exactly are the best case, but make the matrix singular.
    cosines = products * np.outer(scale, scale) + 1e-11 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return weights / weights.sum()
