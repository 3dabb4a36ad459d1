"""Connected components and hop counts within a single grid tile or bounded-size graph."""

import numpy as np

UNREACHED = np.iinfo(np.int64).max


def neighbour_table(
    x: np.ndarray, y: np.ndarray, offsets: list[tuple[int, int]]
) -> np.ndarray:
    """Return the index of each cell's neighbour at each offset, or -1 if there is none."""
    x = x.astype(np.int64) - x.min()
    y = y.astype(np.int64) - y.min()
    stride = y.max() + 2
    cell_keys = x * stride + y
    order = np.argsort(cell_keys)
    neighbour_keys = cell_keys[:, None] + np.array(
        [dx * stride + dy for dx, dy in offsets]
    )
    indices = order[
        np.searchsorted(cell_keys[order], neighbour_keys).clip(max=len(cell_keys) - 1)
    ]
    return np.where(cell_keys[indices] == neighbour_keys, indices, -1)


def component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given edges between ``src`` and ``dst``."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        crosses_components = parent[src] != parent[dst]
        src = parent[src][crosses_components]
        dst = parent[dst][crosses_components]
    return parent


def propagate_labels(
    labels: np.ndarray, neighbours: np.ndarray, edge_weight: int
) -> np.ndarray:
    """Relax each label to the minimum of itself and its neighbours' labels plus ``edge_weight``, until convergence."""
    labels = labels.copy()
    frontier = np.flatnonzero(labels != UNREACHED)
    while len(frontier):
        targets, candidate_labels = np.broadcast_arrays(
            neighbours[frontier], labels[frontier, None] + edge_weight
        )
        improved = (targets >= 0) & (candidate_labels < labels[targets])
        np.minimum.at(labels, targets[improved], candidate_labels[improved])
        frontier = np.unique(targets[improved])
    return labels
