"""Per-shard nearest-neighbour search graph, built in batches with the Vamana algorithm (Subramanya et al., 2019).

Vectors are L2-normalised and compared by cosine distance. A graph is stored as a matrix with one adjacency list per
row, padded with ``NO_NODE``.
"""

from dataclasses import dataclass

import numpy as np

from pricewright.llm.arrays import offsets_to_parent_indices, find_run_offsets

NO_NODE = -1

_BATCH_SIZE = 256
_N_ENTRY_POINTS = 32

# Each beam slot is packed into one integer. From high to low bits: distance, node id, expanded flag.
_EMPTY_SLOT = np.int64(2**63 - 1)


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    A node is pruned to ``degree`` neighbours and may grow to 1.5 times that before it is pruned again. A
    ``relaxation`` (Vamana's alpha) above 1 retains some neighbours that are also reachable through a closer one.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2

    def __post_init__(self) -> None:
        if min(self.degree, self.build_beam, self.relaxation) < 1:
            raise ValueError(
                "The degree, the beam and the relaxation must be at least 1"
            )


def build_graph(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build a graph over distinct, shuffled vectors. Return it with entry points from which every node is reachable."""
    graph = np.full((len(vectors), settings.degree * 3 // 2), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(vectors):
        nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE), len(vectors)),
        )
        entry_points = np.arange(min(n_inserted, _N_ENTRY_POINTS))
        _, visited = beam_search(
            vectors, graph, entry_points, vectors[nodes], settings.build_beam
        )
        graph[nodes, : settings.degree] = robust_prune(
            vectors, nodes, visited, settings
        )
        _add_reverse_edges(vectors, graph, nodes, settings)
        n_inserted += len(nodes)

    reachable = np.arange(len(vectors)) < _N_ENTRY_POINTS
    frontier = entry_points = np.flatnonzero(reachable)
    while len(frontier):
        frontier = np.setdiff1d(graph[frontier], [NO_NODE])
        frontier = frontier[~reachable[frontier]]
        reachable[frontier] = True
    return graph, np.append(entry_points, np.flatnonzero(~reachable))


def beam_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, return the ``beam_width`` nearest nodes found, sorted by distance, and all expanded nodes.

    Each step expands the nearest unexpanded node in every beam, until none remain.
    """
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, NO_NODE] = True
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    visited = []
    while len(active):
        rows, columns = np.nonzero(~seen[active[:, None], candidates])
        query_indices = active[rows]
        nodes = candidates[rows, columns]
        seen[query_indices, nodes] = True
        distances = np.abs(
            1
            - np.einsum(
                "nd,nd->n",
                vectors.take(nodes, axis=0),
                queries.take(query_indices, axis=0),
            )
        )
        packed_candidates = np.full(candidates.shape, _EMPTY_SLOT)
        packed_candidates[rows, columns] = (
            distances.view(np.int32).astype(np.int64) << 32 | nodes << 1
        )
        beams[active] = merged = np.sort(
            np.hstack([beams[active], packed_candidates]), axis=1
        )[:, :beam_width]

        next_slots = (merged & 1).argmin(axis=1)
        has_unexpanded = beams[active, next_slots] & 1 == 0
        active = active[has_unexpanded]
        next_slots = next_slots[has_unexpanded]
        beams[active, next_slots] |= 1
        visited.append(np.full(len(queries), NO_NODE))
        visited[-1][active] = expanded = _decode_node_ids(beams[active, next_slots])
        candidates = graph[expanded]
    return _decode_node_ids(beams), np.column_stack(visited)


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours from its distinct candidates, nearest first, favouring diverse directions.

    A candidate's occlusion factor is its distance to the node divided by its distance to the closest selected
    neighbour. Candidates with a factor of at most 1 are selected first, then those with a factor of at most
    ``settings.relaxation`` fill the remaining slots.
    """
    rows = np.arange(len(nodes))
    distances = np.where(
        candidates == NO_NODE,
        np.inf,
        1 - np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes]),
    )
    order = distances.argsort(axis=1, kind="stable")[
        :, : 2 * max(settings.build_beam, settings.degree)
    ]
    candidates = np.take_along_axis(candidates, order, 1)
    distances = np.take_along_axis(distances, order, 1)
    candidate_vectors = vectors[candidates]
    pairwise_distances = np.maximum(
        1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1), 1e-7
    )
    occlusion = np.where(candidates == NO_NODE, np.float32(np.inf), np.float32(0))
    neighbours = np.full((len(nodes), settings.degree), NO_NODE)
    for slot in range(settings.degree):
        tiers = (occlusion > 1).view(np.int8) + (occlusion > settings.relaxation).view(
            np.int8
        )
        selected = tiers.argmin(axis=1)
        neighbours[:, slot] = np.where(
            tiers[rows, selected] < 2, candidates[rows, selected], NO_NODE
        )
        np.maximum(
            occlusion, distances / pairwise_distances[rows, selected], out=occlusion
        )
        occlusion[rows, selected] = np.inf
    return neighbours


def _decode_node_ids(packed_slots: np.ndarray) -> np.ndarray:
    return packed_slots.astype(np.int32) >> 1


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add a reverse edge for each outgoing edge of ``nodes``, then prune any adjacency list that overflows."""
    rows, columns = np.nonzero(graph[nodes] != NO_NODE)
    edges = np.sort(graph[nodes[rows], columns].astype(np.int64) << 32 | nodes[rows])
    run_offsets = find_run_offsets(edges >> 32)
    targets = edges[run_offsets[:-1]] >> 32
    target_indices = offsets_to_parent_indices(run_offsets)
    incoming = np.full((len(targets), np.diff(run_offsets).max()), NO_NODE, np.int32)
    incoming[target_indices, np.arange(len(edges)) - run_offsets[target_indices]] = (
        edges.astype(np.int32)
    )
    merged = np.sort(np.hstack([graph[targets], incoming]), axis=1)[:, ::-1]
    graph[targets] = merged[:, : graph.shape[1]]
    overflow_rows = np.flatnonzero(merged[:, graph.shape[1]] != NO_NODE)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        graph[targets[batch]] = NO_NODE
        graph[targets[batch], : settings.degree] = robust_prune(
            vectors, targets[batch], merged[batch], settings
        )
