"""Connected components by iterative graph contraction."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchmart.operators.joining import skew_join
from matchmart.runtime import spool


def connected_components(edges_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its component's smallest node ID (``component``) and ``size``.

    ``edges_df`` has ``node``, ``other`` and the ``by`` columns, which identify independent graphs.
    It must contain every edge in both directions.

    In each iteration, every node picks the first-ranked of itself and its neighbours as its leader,
    and the graph is contracted to those leaders. Ranking by ID collapses hubs immediately; ranking
    by hash, on alternate iterations, shrinks even a long chain by a constant fraction. The number
    of iterations is therefore logarithmic, and no node's adjacency list is collected in one place.
    """
    leader_dfs: list[DataFrame] = []
    edges_df = spool(edges_df.select(*by, "node", "other").distinct())
    for iteration in count():
        leader_dfs.append(spool(_select_leaders(edges_df, by, iteration)))
        edges_df = spool(_contract_edges(edges_df, leader_dfs[-1], by))
        if edges_df.isEmpty():
            break

    members_df = leader_dfs.pop()
    while leader_dfs:
        roots_df = members_df.selectExpr(*by, "node AS leader", "leader AS final")
        members_df = skew_join(leader_dfs.pop(), roots_df, [*by, "leader"], "left")
        members_df = members_df.selectExpr(
            *by, "node", "coalesce(final, leader) AS leader"
        )
    components_df = members_df.groupBy(*by, "leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(members_df, components_df, [*by, "leader"]).drop("leader")


def _select_leaders(
    edges_df: DataFrame, by: Sequence[str], iteration: int
) -> DataFrame:
    rank_sql = f"xxhash64(candidate, {iteration})" if iteration % 2 else "candidate"
    candidates_df = edges_df.selectExpr(
        *by, "node", "explode(array(node, other)) AS candidate"
    )
    return candidates_df.groupBy(*by, "node").agg(
        expr(f"min_by(candidate, {rank_sql}) AS leader")
    )


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    for _ in range(2):
        edges_df = skew_join(edges_df, leaders_df, [*by, "node"])
        edges_df = edges_df.selectExpr(*by, "other AS node", "leader AS other")
    return edges_df.filter("node != other").distinct()
