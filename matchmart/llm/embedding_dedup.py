"""Cluster near-duplicate embeddings by cosine similarity, using a small-world graph per shard.

Identical vectors are deduplicated into one node, and nodes are hash-partitioned into shards so that
a large cluster of near-duplicates is spread across all of them. Every vector then queries every
shard's graph. Each task loads two shards and emits only a link count per node and a spanning
forest, never the full set of links.

Searching every shard costs ``vectors * shards`` searches, so shards should be as large as a task's
memory allows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from matchmart.llm.small_world import SmallWorld
from matchmart.llm.tasks import Columns, map_groups, store
from matchmart.llm.vector_shards import (
    Shard,
    SearchTarget,
    find_clusters,
    link_shards,
    tune_beam_width,
    normalize_vectors,
)
from matchmart.operators.components import connected_components
from matchmart.operators.joining import skew_join
from matchmart.operators.picking import first_per_group, union_by_name

# Shard even small inputs, so that the search is parallelized over ten tasks (one per shard pair).
MIN_SHARDS = 4
# Maximum number of shards that each shard is paired with per shuffle, which bounds disk usage.
PARTNER_SHARDS_PER_BATCH = 8

_VALID_EMBEDDING_SQL = """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x != 0)"""


def find_near_duplicate_vectors(
    vectors: DataFrame, target: SearchTarget = SearchTarget(), shard_bytes: int = 2**26
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each ``vec_id`` and ``embedding`` row.

    Two rows are linked if the search finds the pair and their cosine similarity, in double
    precision, is at least the target's threshold. A component's id is its minimum ``vec_id``, and
    that row is kept. Vectors that are null, empty or zero, or contain a null or non-finite value,
    are never linked, and vectors of different dimensions are not linked to each other. Duplicate
    rows are linked to one another. A null id is never the id of a component that has a non-null id.
    Empty input yields no rows.

    A shard holds about ``shard_bytes`` of vectors and edges, and a task uses about four times that.
    """
    digest = expr(
        f"IF({_VALID_EMBEDDING_SQL}, (xxhash64(embedding), xxhash64(1, embedding)), NULL) AS digest"
    )
    hashed_df = vectors.select(col("vec_id").cast("long"), "embedding", digest)
    members_df = store(hashed_df.drop("embedding"))
    groups = members_df.filter("digest IS NOT NULL").groupBy("digest")
    groups = groups.agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
    groups = store(groups.withColumn("node", monotonically_increasing_id()))
    deduplicated_df = first_per_group(
        hashed_df.select("digest", "embedding"), ["digest"], ["digest"]
    )
    nodes = deduplicated_df.join(groups, "digest").select("node", "copies", "embedding")

    links_df = search_all_shards(build_index(nodes, target, shard_bytes), target)
    components_df = _summarize_components(groups, links_df)
    component_sql = "IF(digest IS NULL, vec_id, component_id)"
    return skew_join(members_df, components_df, ["digest"], "left").selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        f"{component_sql} AS component_id",
        f"vec_id <=> {component_sql} AS kept",
    )


def build_index(nodes: DataFrame, target: SearchTarget, shard_bytes: int) -> DataFrame:
    """Return each ``node`` with its ``shard``, position (``place``), ``edges`` and ``beam`` width."""
    nodes = store(nodes.withColumn("length", size("embedding")))
    required_shards = ceil(count("*") * (8 * col("length") + 256) / shard_bytes)
    shard_counts_df = nodes.groupBy("length").agg(
        greatest(required_shards, lit(MIN_SHARDS)).alias("shards")
    )
    sharded_df = skew_join(nodes, shard_counts_df, ["length"]).selectExpr(
        "node",
        "copies",
        "embedding",
        "shards",
        "pmod(xxhash64(embedding), shards) AS shard",
    )
    input_schema = ", ".join(map(" ".join, sharded_df.dtypes))
    schema = f"{input_schema}, place INT, edges ARRAY<BINARY>, crowd BIGINT, beam INT"
    sharded_df = sharded_df.selectExpr(
        "*", "concat_ws('/', size(embedding), shard) AS task"
    )
    random_order = [xxhash64(lit(1), "embedding")]
    build_fn = partial(_build_shard_index, target)
    return store(
        map_groups(sharded_df, "task", random_order, build_fn, schema, spread=True)
    )


def search_all_shards(index: DataFrame, target: SearchTarget) -> DataFrame:
    """Return rows of a linked ``node``, partial ``n_links``, and an ``other`` node in its component.

    Shards are paired round-robin: round ``t`` pairs those whose ids sum to ``t`` modulo the shard
    count, so every pair is searched exactly once.
    """
    num_rounds = index.agg(F.max("shards")).first()[0] or 1
    schema = "node BIGINT, other BIGINT, n_links BIGINT"
    accumulated = []
    for first_round in range(0, num_rounds, PARTNER_SHARDS_PER_BATCH):
        last_round_sql = f"least({first_round + PARTNER_SHARDS_PER_BATCH}, shards) - 1"
        pair_key_sql = (
            "size(embedding), least(shard, partner), greatest(shard, partner)"
        )
        replicated_df = (
            index.filter(col("shards") > first_round)
            .selectExpr(
                "*", f"explode(sequence({first_round}L, {last_round_sql})) AS turn"
            )
            .selectExpr(
                "* EXCEPT (turn, shards)", "pmod(turn - shard, shards) AS partner"
            )
            .selectExpr("* EXCEPT (partner)", f"concat_ws('/', {pair_key_sql}) AS task")
        )
        link_fn = partial(_link_shards, target)
        links_df = map_groups(
            replicated_df, "task", ["shard", "place"], link_fn, schema, spread=True
        )
        grouped = union_by_name([*accumulated, links_df]).groupBy("node", "other")
        accumulated = [store(grouped.agg(F.sum("n_links").alias("n_links")))]
    return accumulated[0]


def _build_shard_index(
    target: SearchTarget, _: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches)).drop_columns("task")
    graph = SmallWorld.build(_extract_unit_vectors(rows))
    clusters = find_clusters(graph, target)
    beam_width = tune_beam_width(graph, clusters, target)
    positions = range(len(rows))
    edges = [
        [layer[i].tobytes() for layer in graph.layers if i < len(layer)]
        for i in positions
    ]
    yield *rows.columns, positions, edges, clusters, [beam_width] * len(rows)


def _link_shards(
    target: SearchTarget, task: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    _, first_shard, second_shard = task.split("/")
    shard_batches = [
        rows.filter(pc.field("shard") == int(shard_id))
        for shard_id in dict.fromkeys([first_shard, second_shard])
    ]
    if all(map(len, shard_batches)):
        n_links, roots = link_shards(
            [_deserialize_shard(batch) for batch in shard_batches], target
        )
        nodes = rows["node"].to_numpy()
        has_links = n_links > 0
        yield nodes[has_links], nodes[roots[has_links]], n_links[has_links]


def _deserialize_shard(rows: pa.RecordBatch) -> Shard:
    vectors = _extract_unit_vectors(rows)
    layer_counts = rows["edges"].value_lengths().to_numpy()
    layers = []
    for level in range(layer_counts[0]):
        adjacency_lists = pc.list_element(
            rows["edges"][: (layer_counts > level).sum()], level
        ).to_pylist()
        layers.append(
            np.frombuffer(b"".join(adjacency_lists), np.int32).reshape(
                len(adjacency_lists), -1
            )
        )
    graph = SmallWorld(vectors.astype(np.float32), layers)
    copies, clusters = (rows[name].to_numpy() for name in ("copies", "crowd"))
    return Shard(vectors, copies, graph, clusters, rows["beam"][0].as_py())


def _extract_unit_vectors(rows: pa.RecordBatch) -> np.ndarray:
    return normalize_vectors(
        rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
    )


def _summarize_components(groups: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return, per ``digest``, each vector's link count and the minimum id in its component."""
    forest_df = links_df.filter("node != other")
    symmetric_edges_df = forest_df.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(symmetric_edges_df).join(
        link_counts_df, "node"
    )
    assigned_df = groups.join(components_df, "node", "left").selectExpr(
        "digest",
        "least_id",
        "copies - 1 + nvl(n_links, 0) AS n_links",
        "nvl(component, node) AS component",
    )
    assigned_df = store(assigned_df)
    component_ids_df = assigned_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return skew_join(assigned_df, component_ids_df, ["component"]).select(
        "digest", "n_links", "component_id"
    )
