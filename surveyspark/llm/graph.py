"""A directed graph over vectors in which a greedy walk finds near neighbours.

All functions work on many points at once. Nearness is the squared distance between rows.
"""

from __future__ import annotations

import numpy as np

#: Nodes whose neighbours are read at a time in each search, and searches that advance together.
WIDE, TOGETHER = 4, 256


def distances(x: np.ndarray, norms: np.ndarray, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distance, less the point's own square, of each point to each of its ids."""
    return norms[ids] - 2 * np.matmul(x[ids], points[:, :, None])[:, :, 0]


def beam_search(x: np.ndarray, norms: np.ndarray, edges: np.ndarray, entry: np.ndarray, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The `beam` nearest nodes found from the entries for each point, nearest first, and their distances.

    In each step the nearest nodes that weren't read yet give their neighbours, until all nodes in the beam
    are read. `edges` holds the neighbours of each node, filled up with the node itself. Places left in the
    beam hold an infinite distance.
    """
    rows = np.arange(len(points))[:, None]
    seen = np.zeros((len(points), len(x)), bool)
    ids = np.broadcast_to(entry, (len(points), len(entry)))
    seen[rows, ids] = True
    near = distances(x, norms, points, ids)
    missing = max(0, beam - len(entry))
    ids = np.pad(ids, ((0, 0), (0, missing)))
    near = np.pad(near, ((0, 0), (0, missing)), constant_values=np.inf)
    fresh = np.isfinite(near)
    found_ids, found = np.zeros((len(points), beam), np.int64), np.full((len(points), beam), np.inf, x.dtype)
    active = np.arange(len(points))
    while len(active):
        order = np.argsort(near, axis=1, kind="stable")[:, :beam]
        at = np.arange(len(active))[:, None]
        ids, near, fresh = ids[at, order], near[at, order], fresh[at, order]
        going = fresh.any(axis=1)
        done = active[~going]
        found_ids[done], found[done] = ids[~going], near[~going]
        active, ids, near, fresh = active[going], ids[going], near[going], fresh[going]
        if not len(active):
            break
        at = np.arange(len(active))[:, None]
        read = np.argsort(~fresh, axis=1, kind="stable")[:, :WIDE]
        useful = fresh[at, read]
        fresh[at, read] = False
        new = np.where(useful[:, :, None], edges[ids[at, read]], ids[:, :1, None]).reshape(len(active), -1)
        new.sort(axis=1)
        known = seen[active[:, None], new]
        known[:, 1:] |= new[:, 1:] == new[:, :-1]
        seen[active[:, None], new] = True
        width = int((~known).sum(axis=1).max(initial=0))
        if width == 0:
            continue
        order = np.argsort(known, axis=1, kind="stable")[:, :width]
        new, known = new[at, order], known[at, order]
        far = distances(x, norms, points[active], new)
        far[known] = np.inf
        ids, near = np.concatenate((ids, new), axis=1), np.concatenate((near, far), axis=1)
        fresh = np.concatenate((fresh, ~known), axis=1)
    return found_ids, found


def pruned(x: np.ndarray, norms: np.ndarray, own: np.ndarray, ids: np.ndarray, degree: int, relax: float) -> np.ndarray:
    """At most `degree` diverse neighbours for each node among its candidates.

    The nearest candidate stays; it removes those that lie nearer to it, by the factor `relax`, than to the
    node. Then the nearest of the rest stays, and so on. Candidates equal to the node count as no candidate.
    """
    ids = np.sort(ids, axis=1)
    void = ids == own[:, None]
    void[:, 1:] |= ids[:, 1:] == ids[:, :-1]
    near = np.maximum(distances(x, norms, x[own], ids) + norms[own][:, None], 0)
    near[void] = np.inf
    order = np.argsort(near, axis=1, kind="stable")
    at = np.arange(len(own))[:, None]
    ids, near = ids[at, order], near[at, order]
    vectors, sizes = x[ids], norms[ids]
    between = np.maximum(sizes[:, :, None] + sizes[:, None, :] - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1)), 0)
    closer = between * relax**2 <= near[:, None, :]
    alive = np.isfinite(near)
    out = np.repeat(own[:, None], degree, axis=1)
    row = np.arange(len(own))
    for k in range(degree):
        pick = alive.argmax(axis=1)
        some = alive[row, pick]
        if not some.any():
            break
        out[some, k] = ids[row, pick][some]
        alive &= ~closer[row, pick]
        alive[row, pick] = False
    return out


def build_graph(x: np.ndarray, degree: int = 32, beam: int = 64, relax: float = 1.2, seed: int = 7) -> tuple[np.ndarray, int]:
    """Neighbours of every node (filled up with the node itself), and the node where searches enter.

    Nodes join in random order, in growing batches. Each searches the graph so far for candidates, keeps a
    diverse choice of them, and becomes a candidate of its neighbours in turn.
    """
    n = len(x)
    norms = np.einsum("ij,ij->i", x, x)
    edges = np.repeat(np.arange(n)[:, None], degree, axis=1)
    entry = int(np.argmin(norms - 2 * x @ x.mean(axis=0))) if n else 0
    order = np.random.default_rng(seed).permutation(n)
    order = order[order != entry]
    done = 0
    while done < len(order):
        batch = order[done : done + max(1, min(done, TOGETHER))]
        done += len(batch)
        ids, near = beam_search(x, norms, edges, np.array([entry]), x[batch], beam)
        ids = np.where(np.isfinite(near), ids, batch[:, None])
        edges[batch] = pruned(x, norms, batch, ids, degree, relax)
        back, front = np.repeat(batch, degree), edges[batch].ravel()
        back, front = back[back != front], front[back != front]
        by_node = np.argsort(front, kind="stable")
        back, front = back[by_node], front[by_node]
        nodes, start, size = np.unique(front, return_index=True, return_counts=True)
        place = np.arange(len(front)) - np.repeat(start, size)
        offered = np.repeat(nodes[:, None], size.max(initial=0), axis=1)
        offered[np.repeat(np.arange(len(nodes)), size), place] = back
        held = (edges[nodes] != nodes[:, None]).sum(axis=1)
        room = held + size <= degree
        for i in np.flatnonzero(room):
            edges[nodes[i], held[i] : held[i] + size[i]] = offered[i, : size[i]]
        full = np.flatnonzero(~room)
        for first in range(0, len(full), TOGETHER):
            some = full[first : first + TOGETHER]
            edges[nodes[some]] = pruned(x, norms, nodes[some], np.concatenate((edges[nodes[some]], offered[some]), axis=1), degree, relax)
    return edges, entry
