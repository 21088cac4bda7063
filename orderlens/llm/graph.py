"""Hierarchical navigable small-world graphs, built and searched in batches with numpy.

Vectors are ordered so that each layer's members are a prefix of the next layer's. A search
keeps a beam of the best vectors found so far for every query and expands all queries' best
unvisited vectors at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 32
# Vectors of the top layer, which is searched whole.
TOP = 1024


class Graph(NamedTuple):
    """Unit vectors, the layer sizes from top to bottom, and each layer's neighbour lists (-1: none)."""

    vectors: np.ndarray
    sizes: list[int]
    links: list[np.ndarray]


def build(vectors: np.ndarray) -> Graph:
    """Link unit vectors layer by layer; each layer is entered through the one above it."""
    sizes = [len(vectors)]
    while sizes[0] > TOP:
        sizes.insert(0, max(TOP, sizes[0] // NEIGHBOURS))
    graph = Graph(vectors, [], [])
    for size in sizes:
        links = np.full((size, 2 * NEIGHBOURS), -1, np.int32)
        done = 0
        while done < size:
            # The first batch, compared whole, holds all members of the layer above. Later ones are
            # larger and larger, so each meets a graph that already spans the data.
            stop = min(size, done + done // 2) if done else min(size, max([TOP, *graph.sizes]))
            new = np.arange(done, stop)
            if done:
                partial = Graph(vectors, [*graph.sizes, done], [*graph.links, links[:done]])
                found, near = search(partial, vectors[new], BUILD_BEAM)
            else:
                near = vectors[new] @ vectors[new].T
                np.fill_diagonal(near, -np.inf)
                found = np.argsort(-near, axis=1)[:, :BUILD_BEAM]
                near = np.take_along_axis(near, found, axis=1)
                found = np.where(np.isfinite(near), found, -1)
            for part in np.array_split(np.arange(len(new)), len(new) // 2048 + 1):
                links[new[part], :NEIGHBOURS] = _spread(vectors, found[part], near[part], NEIGHBOURS)
            _link_back(vectors, links, new)
            done = stop
        graph.sizes.append(size)
        graph.links.append(links)
    return graph


def _spread(vectors: np.ndarray, found: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Choose neighbours that are nearer to the vector than to each other, so that tight groups stay connected to the rest.

    Places left over go to the nearest others, without which some vectors could not be reached.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)
    own = vectors[found]
    between = own @ own.transpose(0, 2, 1)
    chosen = np.zeros(found.shape, bool)
    for k in range(found.shape[1]):
        closest = np.where(chosen, between[:, k], -np.inf).max(axis=1)
        chosen[:, k] = (found[:, k] >= 0) & (near[:, k] > closest) & (chosen.sum(axis=1) < most)
    first = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    out = np.take_along_axis(found, first, axis=1)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Add the new vectors to their neighbours' lists, and choose again where a list overflows."""
    source = np.repeat(new, NEIGHBOURS)
    target = links[new, :NEIGHBOURS].reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ij,ij->i", vectors[source], vectors[target])
    order = np.lexsort([-near, target])
    source, target = source[order], target[order]
    touched, start, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(start, counts)
    width = links.shape[1]
    more = np.full((len(touched), width), -1, np.int32)
    fits = place < width
    more[np.repeat(np.arange(len(touched)), counts)[fits], place[fits]] = source[fits]
    for rows in np.array_split(np.arange(len(touched)), len(touched) // 2048 + 1):
        both = np.hstack([links[touched[rows]], more[rows]])
        near = np.einsum("ijk,ik->ij", vectors[both], vectors[touched[rows]])
        links[touched[rows]] = _spread(vectors, both, np.where(both >= 0, near, -np.inf), width)


def search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors found for each query and their cosines, best first (-1 and -inf: none)."""
    parts = [_search(graph, queries[i : i + 1024], beam) for i in range(0, len(queries), 1024)]
    return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])


def _search(graph: Graph, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    near = queries @ graph.vectors[: graph.sizes[0]].T
    found = np.argpartition(-near, min(beam, near.shape[1]) - 1, axis=1)[:, :beam]
    near = np.take_along_axis(near, found, axis=1)
    order = np.argsort(-near, axis=1)
    found, near = np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)
    for layer, links in enumerate(graph.links[1:], 1):
        width = beam if layer == len(graph.links) - 1 else 4
        found, near = _walk(graph.vectors, links, queries, found[:, :width], near[:, :width], width)
    return found, near


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, found: np.ndarray, near: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    pad = ((0, 0), (0, beam - found.shape[1]))
    ids, sims = np.pad(found, pad, constant_values=-1).astype(np.int32), np.pad(near, pad, constant_values=-np.inf).astype(np.float32)
    seen = ids < 0
    visited = np.zeros((len(queries), len(links)), bool)
    np.put_along_axis(visited, found, True, axis=1)
    active = np.arange(len(queries))
    while True:
        ahead = np.where(seen[active], -np.inf, sims[active])
        # The two best unvisited vectors of each beam are expanded together.
        best = np.argpartition(-ahead, min(2, beam) - 1, axis=1)[:, :2]
        open_ = np.isfinite(np.take_along_axis(ahead, best, axis=1))
        going = open_.any(axis=1)
        active, best, open_ = active[going], best[going], open_[going]
        if not len(active):
            return ids, sims
        seen[active[:, None], best] = True
        nexts = links[np.where(open_, ids[active[:, None], best], 0)]
        nexts = np.where(open_[:, :, None], nexts, -1).reshape(len(active), -1)
        nexts = np.sort(nexts, axis=1)
        nexts[:, 1:][nexts[:, 1:] == nexts[:, :-1]] = -1
        row, column = np.nonzero((nexts >= 0) & ~visited[active[:, None], nexts])
        new = nexts[row, column]
        visited[active[row], new] = True
        values = np.full(nexts.shape, -np.inf, np.float32)
        values[row, column] = np.einsum("ij,ij->i", vectors[new], queries[active[row]])
        all_ids, all_sims = np.hstack([ids[active], nexts]), np.hstack([sims[active], values])
        order = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(all_ids, order, axis=1)
        sims[active] = np.take_along_axis(all_sims, order, axis=1)
        seen[active] = np.take_along_axis(np.hstack([seen[active], np.zeros(nexts.shape, bool)]), order, axis=1) | ~np.isfinite(sims[active])
