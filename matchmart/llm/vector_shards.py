"""Per-task operations on vector shards: tuning the search beam width and linking shards."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from matchmart.llm.small_world import SmallWorld

# Graphs use single precision, so searches also return candidates this close to the threshold.
_ROUNDING_TOLERANCE = 1e-4
_INITIAL_BEAM_WIDTH = 8
_COSINE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class SearchTarget:
    """Cosine ``threshold`` for a link, and the ``recall`` required on ``audit_size`` queries."""

    threshold: float = 0.9
    recall: float = 0.95
    audit_size: int = 256


class Shard(NamedTuple):
    """Distinct float64 unit vectors, their row counts (``copies``) and their search index."""

    vectors: np.ndarray
    copies: np.ndarray
    graph: SmallWorld
    crowds: np.ndarray
    beam: int

    def members(self, cluster_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node indices of each of the given clusters."""
        order = np.argsort(self.crowds, kind="stable")
        starts, ends = np.searchsorted(
            self.crowds[order], [cluster_ids, cluster_ids + 1]
        ).tolist()
        return (order[start:end] for start, end in zip(starts, ends))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_clusters(graph: SmallWorld, target: SearchTarget) -> np.ndarray:
    """Label each node with the lowest node index in its cluster.

    Clusters are the connected components of the edges that meet the similarity threshold. A
    cluster of near-duplicates may be far larger than the beam width, so a search that reaches one
    member makes them all candidates.
    """
    roots = np.arange(len(graph.vectors))
    _union_pairs(roots, graph.short_edges(target.threshold))
    return roots


def tune_beam_width(
    graph: SmallWorld, cluster_ids: np.ndarray, target: SearchTarget
) -> int:
    """Find the smallest beam width that meets the recall target on synthetic queries.

    Real links may be too rare to appear in a sample, so the queries are placed exactly at the
    threshold, which is the greatest distance a link can span.
    """
    if graph.vectors.shape[1] < 2:
        return _INITIAL_BEAM_WIDTH
    rng = np.random.default_rng(len(cluster_ids))
    sampled_nodes = rng.integers(len(cluster_ids), size=target.audit_size)
    centres = graph.vectors[sampled_nodes]
    noise = rng.standard_normal(centres.shape)
    noise = normalize_vectors(noise - np.vecdot(noise, centres)[:, None] * centres)
    queries = target.threshold * centres + np.sqrt(1 - target.threshold**2) * noise

    beam_width = _INITIAL_BEAM_WIDTH
    while beam_width < len(cluster_ids):
        rows, nodes = np.concatenate(
            [*graph.search(queries, beam_width, target.threshold - _ROUNDING_TOLERANCE)]
        ).T
        recalled = np.unique(
            rows[cluster_ids[nodes] == cluster_ids[sampled_nodes[rows]]]
        )
        if len(recalled) >= target.recall * len(sampled_nodes):
            break
        beam_width += beam_width // 2
    return beam_width


def link_shards(
    shards: list[Shard], target: SearchTarget
) -> tuple[np.ndarray, np.ndarray]:
    """Find the links within one shard or between two, numbering nodes consecutively across both.

    Returns, for each node, the number of rows it is linked to and the lowest node index in its
    connected component. Beam widths are doubled until recall, estimated against a brute-force
    search, meets the target.
    """
    left, right = shards[0], shards[-1]
    beam_factor = 1
    while True:
        candidates = _find_candidate_cluster_pairs(left, right, beam_factor, target)
        if left is right:
            candidates = np.sort(candidates, axis=1)
        else:
            candidates = np.concatenate(
                [
                    candidates,
                    _find_candidate_cluster_pairs(right, left, beam_factor, target)[
                        :, ::-1
                    ],
                ]
            )
        n_links, roots = _summarise_links(
            shards,
            _verify_candidates(left, right, np.unique(candidates, axis=0), target),
        )
        exhaustive = all(
            beam_factor * shard.beam >= len(shard.vectors) for shard in shards
        )
        if (
            exhaustive
            or _estimate_recall(left, right, n_links, target) >= target.recall
        ):
            return n_links, roots
        beam_factor *= 2


def _find_candidate_cluster_pairs(
    query_shard: Shard, index_shard: Shard, beam_factor: int, target: SearchTarget
) -> np.ndarray:
    """Query one shard's graph with each vector of another and return the distinct cluster pairs."""
    hits = index_shard.graph.search(
        query_shard.vectors,
        beam_factor * index_shard.beam,
        target.threshold - _ROUNDING_TOLERANCE,
    )
    n_nodes = len(index_shard.crowds)
    pair_keys = [
        np.unique(
            query_shard.crowds[batch[:, 0]] * n_nodes + index_shard.crowds[batch[:, 1]]
        )
        for batch in hits
    ]
    return np.column_stack(np.divmod(np.unique(np.concatenate(pair_keys)), n_nodes))


def _verify_candidates(
    left: Shard, right: Shard, candidates: np.ndarray, target: SearchTarget
) -> Iterator[np.ndarray]:
    """Yield bounded batches of links between candidate clusters, using exact cosine similarity."""
    offset = len(left.vectors)
    if left is right:
        non_singletons = np.flatnonzero(np.bincount(left.crowds) > 1)
        candidates = np.concatenate(
            [
                candidates[candidates[:, 0] != candidates[:, 1]],
                np.column_stack([non_singletons, non_singletons]),
            ]
        )
        offset = 0
    buffer, buffer_size = [], 0
    for left_nodes, right_nodes in zip(
        left.members(candidates[:, 0]), right.members(candidates[:, 1])
    ):
        same_cluster = left is right and left_nodes[0] == right_nodes[0]
        right_matrix = right.vectors[right_nodes].T
        step = _COSINE_BATCH_SIZE // len(right_nodes) + 1
        for start in range(0, len(left_nodes), step):
            is_similar = (
                left.vectors[left_nodes[start : start + step]] @ right_matrix
                >= target.threshold
            )
            rows, cols = np.nonzero(
                np.triu(is_similar, start + 1) if same_cluster else is_similar
            )
            buffer.append(
                np.column_stack([left_nodes[rows + start], right_nodes[cols] + offset])
            )
            if (buffer_size := buffer_size + len(rows) + 16) >= _COSINE_BATCH_SIZE:
                yield np.concatenate(buffer)
                buffer, buffer_size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _summarise_links(
    shards: list[Shard], links: Iterator[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    row_counts = np.concatenate([shard.copies for shard in shards])
    n_links = np.zeros_like(row_counts)
    roots = np.arange(len(row_counts))
    for pairs in links:
        np.add.at(n_links, pairs.ravel(), row_counts[pairs[:, ::-1].ravel()])
        _union_pairs(roots, pairs)
    return n_links, roots


def _estimate_recall(
    left: Shard, right: Shard, n_links: np.ndarray, target: SearchTarget
) -> float:
    """Estimate recall on a sample, averaged per node so that large clusters do not dominate."""
    sample = np.random.default_rng(len(n_links)).permutation(len(left.vectors))[
        : target.audit_size
    ]
    batches = np.array_split(
        sample, len(sample) * len(right.vectors) // _COSINE_BATCH_SIZE + 1
    )
    recalls = []
    for batch in batches:
        is_similar = left.vectors[batch] @ right.vectors.T >= target.threshold
        if left is right:
            is_similar[np.arange(len(batch)), batch] = False
        expected = is_similar @ right.copies
        recalls.extend(n_links[batch][expected > 0] / expected[expected > 0])
    return np.mean(recalls) if recalls else 1.0


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union the sets of each pair in place.

    On both entry and exit, ``roots`` maps every node to the lowest node index in its set.
    """
    first, second = roots[pairs.T]
    while (is_disjoint := first != second).any():
        first = first[is_disjoint]
        second = second[is_disjoint]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
        first, second = roots[first], roots[second]
