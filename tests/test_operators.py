"""Tests comparing the generic operators with native windows and brute force on skewed data."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
)

from matchmart.operators import linear, sequences
from matchmart.operators.components import connected_components
from matchmart.operators.linear import solve_fixed_point
from matchmart.operators.neighbours import nearest_neighbours
from matchmart.operators.picking import (
    merge_by_latest_run,
    first_per_group,
    union_by_name,
)
from tests.support.compare import rows_of
from tests.support.rows import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "z", None]
    rows = [(rng.choice(groups), rng.choice([None, *range(9)]), n) for n in range(400)]
    return make_df(spark, rows, "team STRING, score INT, id BIGINT")


def test_slice_by_range_splits_skewed_group_evenly(skewed):
    sliced_df = sequences.slice_by_range(skewed, ["team", "score", "id"])
    sizes = [count for _, count in sliced_df.groupBy(sequences.SLICE).count().collect()]
    assert len(sizes) == 5 and max(sizes) < 120


def test_running_totals_match_native_window(skewed):
    order_by = [desc_nulls_first("score"), "id"]
    window = Window.partitionBy("team").orderBy(*order_by)
    actual_df = sequences.with_running_totals(
        skewed, ["team"], order_by, {"n": lit(1), "sum": col("id")}
    )
    expected_df = skewed.withColumns(
        {"n": row_number().over(window), "sum": F.sum("id").over(window)}
    )
    assert rows_of(actual_df, *expected_df.columns) == rows_of(expected_df)


@pytest.mark.parametrize("rows", [400, 7])
def test_lookback_window_spans_slice_boundaries(skewed, rows):
    def collect_previous_five(window):
        return {"before": collect_list("id").over(window.rowsBetween(-5, -1))}

    subset_df = skewed.filter(col("id") < rows)
    actual_df = sequences.with_lookback_columns(
        subset_df, ["team"], ["score", "id"], 5, collect_previous_five
    )
    expected_df = subset_df.withColumns(
        collect_previous_five(Window.partitionBy("team").orderBy("score", "id"))
    )
    assert rows_of(actual_df, *expected_df.columns) == rows_of(expected_df)


def test_rows_ahead_equals_rank_minus_one(skewed):
    rank = F.rank().over(Window.partitionBy("team").orderBy(desc("score")))
    actual_df = sequences.with_rows_ahead(skewed, ["team"], ["score"])
    assert rows_of(actual_df, "id", "ahead") == rows_of(skewed, "id", rank - 1)


def test_first_per_group_applies_window_group_limit_before_shuffle(skewed, capsys):
    first_per_group(skewed, ["team"], ["id"]).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_merge_by_latest_run_takes_entire_row_from_latest_run(spark):
    schema = "id INT, run_id INT, ord INT, name STRING"
    first_df = make_df(spark, [(1, 1, 9, "old"), (2, 2, 9, None)], schema)
    second_df = make_df(
        spark, [(1, 2, 5, "later"), (1, 2, 4, "earlier"), (2, 2, 1, "unused")], schema
    )
    merged_df = merge_by_latest_run([first_df, second_df], ["id"], ["ord"])
    assert rows_of(merged_df, "id", "name") == [(1, "earlier"), (2, None)]


def test_connected_components_of_long_chain_star_and_separate_graph(spark):
    edges = [(1, n, n + 1) for n in range(1, 300)] + [
        (1, 2**62, -n) for n in range(1, 50)
    ]
    edges += [(2, 5, 6)]
    symmetric_edges = edges + [(graph, b, a) for graph, a, b in edges]
    edges_df = make_df(spark, symmetric_edges, "graph INT, node BIGINT, other BIGINT")
    components_df = (
        connected_components(edges_df, ["graph"])
        .groupBy("graph", "component", "size")
        .count()
    )
    assert rows_of(components_df) == [(1, -49, 50, 50), (1, 1, 300, 300), (2, 5, 2, 2)]


def _make_linear_system(spark, weights, constants):
    nodes = [(node, constant, 0.0) for node, constant in enumerate(constants)]
    edges = [
        (node, target, weights[target, node]) for target, node in np.argwhere(weights)
    ]
    return (
        make_df(spark, nodes, "node BIGINT, constant DOUBLE, value DOUBLE"),
        make_df(spark, edges, "node BIGINT, target BIGINT, weight DOUBLE"),
    )


def test_fixed_point_solves_slowly_converging_system(spark):
    rng = np.random.default_rng(3)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.3)
    weights, constants = 0.99 * weights / weights.sum(axis=0), rng.random(30)
    actual = [
        value
        for _, value in rows_of(
            solve_fixed_point(*_make_linear_system(spark, weights, constants))
        )
    ]
    assert actual == pytest.approx(
        np.linalg.solve(np.eye(30) - weights, constants), rel=1e-6
    )


@pytest.fixture
def passes(monkeypatch, capsys):
    """Record the edges and query plan of each ``solve_fixed_point`` iteration."""
    recorded, original_pass = [], linear._one_pass

    def record_pass(state, estimate, edges_df, group_cols):
        result_df = original_pass(state, estimate, edges_df, group_cols)
        result_df.explain()
        recorded.append((edges_df, capsys.readouterr().out))
        return result_df

    monkeypatch.setattr(linear, "_one_pass", record_pass)
    return recorded


def test_fixed_point_splits_hub_node_and_does_not_reshuffle_edges(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(linear, "LINKS_PER_LANE", 5)
    monkeypatch.setattr(linear, "LINKS_PER_TASK", 50)
    weights = np.zeros((200, 200))
    constants = np.linspace(1, 2, 200)
    weights[1:, 0], weights[0, 1] = 0.4, 0.5

    actual = [
        value
        for _, value in rows_of(
            solve_fixed_point(*_make_linear_system(spark, weights, constants))
        )
    ]

    assert actual == pytest.approx(
        np.linalg.solve(np.eye(200) - weights, constants), rel=1e-7
    )
    edges_df, plan = passes[-1]
    partition_sizes = [
        size for _, size in edges_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 and max(partition_sizes) < 80
    plan_lines = [line for line in plan.splitlines() if "Filter" not in line]
    scan_parents = [
        parent
        for parent, line in pairwise(plan_lines)
        if "Scan" in line and "weight" in line
    ]
    assert scan_parents and all("SortMergeJoin" in parent for parent in scan_parents)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_fixed_point_excludes_converged_graphs_from_later_iterations(spark, passes):
    rng = np.random.default_rng(4)
    weights = rng.random((12, 12)) ** 8
    constants = rng.random(12)
    graphs = [damping * weights / weights.sum(axis=0) for damping in (1e-4, 1e-3, 0.95)]
    systems = [_make_linear_system(spark, graph, constants) for graph in graphs]
    nodes_df, edges_df = (
        union_by_name(df.withColumn("graph", lit(n)) for n, df in enumerate(dfs))
        for dfs in zip(*systems)
    )

    actual = [
        value for *_, value in rows_of(solve_fixed_point(nodes_df, edges_df, ["graph"]))
    ]

    expected = [np.linalg.solve(np.eye(12) - graph, constants) for graph in graphs]
    assert actual == pytest.approx(np.concatenate(expected), rel=1e-6)
    assert (passes[0][0].count(), passes[-1][0].count()) == (3 * 144, 144)


def test_fixed_point_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError):
        solve_fixed_point(
            *_make_linear_system(spark, np.array([[0, 0.9], [0.9, 0]]), [1.0, 2.0]),
            max_passes=1
        )


@pytest.mark.parametrize(("size", "cell_size"), [(900, 32), (4, 32), (1, 32)])
def test_nearest_neighbours_match_brute_force(spark, settings, size, cell_size):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    points = np.random.default_rng(5).normal(size=(size, 4))
    points[: size // 3] = 0.25
    points[:, 0] = np.floor(points[:, 0])
    points[-1] = 40
    rows = [(2**60 + n, list(point)) for n, point in enumerate(points)]

    points_df = make_df(spark, rows, "id BIGINT, point ARRAY<DOUBLE>")
    actual = rows_of(nearest_neighbours(points_df, 5, cell_size))

    distances = np.linalg.norm(points[:, None] - points[None], axis=2)
    assert (
        len(actual)
        == len({(a, b) for a, _, b, _ in actual if a != b})
        == size * min(5, size - 1)
    )
    for point_id, seq, neighbour_id, distance in actual:
        assert distance == pytest.approx(
            distances[point_id - 2**60, neighbour_id - 2**60], abs=1e-8
        )
        assert distance == pytest.approx(
            np.sort(distances[point_id - 2**60])[seq], abs=1e-8
        )
