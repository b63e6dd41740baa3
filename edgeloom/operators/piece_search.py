"""Vectorized breadth-first search from many origins over the small subgraphs of one task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgeloom.functions.arrow import encode_endpoints

# Origins are searched in blocks, each limited to roughly this many edge traversals.
_BLOCK_STEPS = 1_000_000


class ReachabilityBlock(NamedTuple):
    """BFS results for a block of origins.

    Each visit records a ``vertex`` at distance ``hops`` from an ``origin``. Each traversal records
    an ``edge`` from visit index ``tail`` to visit index ``head``. Both are sorted by ascending
    distance.
    """

    origin: np.ndarray
    vertex: np.ndarray
    hops: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    edge: np.ndarray


class SubgraphBatch:
    """A batch of whole subgraphs, with vertices indexed by subgraph and then by ascending id.

    An id shared by several subgraphs is a separate vertex in each.
    """

    def __init__(self, edges: pa.Table) -> None:
        ids, src, dst = encode_endpoints(edges)
        subgraph = pc.index_in(
            edges["piece"], value_set=pc.unique(edges["piece"])
        ).to_numpy()
        endpoints = np.tile(subgraph.astype(np.int64), 2) * len(ids) + np.concatenate(
            [src, dst]
        )
        keys, endpoints = np.unique(endpoints, return_inverse=True)
        self.piece = vertex_subgraph = keys // len(ids)
        self.ids = ids.take(keys % len(ids))
        self.size = len(keys)
        self.src, self.dst = np.split(endpoints, 2)
        self._place = np.arange(self.size) - np.searchsorted(
            vertex_subgraph, vertex_subgraph
        )
        self._room = np.maximum(np.bincount(subgraph), np.bincount(vertex_subgraph))[
            vertex_subgraph
        ]

    def search(
        self, origins: np.ndarray, src: np.ndarray, dst: np.ndarray
    ) -> Iterator[ReachabilityBlock]:
        """Run a BFS from each distinct origin. Edges ``src -> dst`` must not cross subgraphs."""
        origins = np.unique(origins)
        adjacency = _Arcs(src, self.size)
        block_ids = np.cumsum(self._room[origins]) // _BLOCK_STEPS
        for block_origins in np.split(origins, np.flatnonzero(np.diff(block_ids)) + 1):
            if len(block_origins):
                yield self._search_block(block_origins, adjacency, dst)

    def _search_block(
        self, origins: np.ndarray, adjacency: "_Arcs", dst: np.ndarray
    ) -> ReachabilityBlock:
        sizes = self._room[origins]
        offsets = np.cumsum(sizes) - sizes
        visit_idx = np.full(sizes.sum(), -1, dtype=np.int32)
        origin_idx = np.arange(len(origins))
        frontier = origins
        visit_idx[offsets + self._place[origins]] = origin_idx
        levels, start = [], 0
        while len(frontier):
            tail, edge = adjacency.leaving(frontier)
            slots = offsets[origin_idx[tail]] + self._place[dst[edge]]
            unvisited = np.flatnonzero(visit_idx[slots] < 0)
            unvisited = unvisited[np.unique(slots[unvisited], return_index=True)[1]]
            visit_idx[slots[unvisited]] = (
                start + len(frontier) + np.arange(len(unvisited))
            )
            hops = np.full(len(frontier), len(levels), dtype=np.int32)
            levels.append(
                (
                    origins[origin_idx],
                    frontier,
                    hops,
                    start + tail,
                    visit_idx[slots],
                    edge,
                )
            )
            origin_idx, frontier, start = (
                origin_idx[tail[unvisited]],
                dst[edge[unvisited]],
                start + len(frontier),
            )
        return ReachabilityBlock(*map(np.concatenate, zip(*levels, strict=True)))


def propagate_until_stable(
    values: np.ndarray,
    is_start: np.ndarray,
    edges: tuple[np.ndarray, np.ndarray, np.ndarray],
    extend: np.ufunc,
    merge: np.ufunc,
) -> np.ndarray:
    """Propagate ``values`` from the start vertices along ``(src, dst, weight)`` edges until stable.

    Each edge sends ``extend(value, weight)``, which ``merge`` combines into the destination value.
    """
    src, dst, weight = edges
    adjacency = _Arcs(src, len(values))
    changed = np.flatnonzero(is_start)
    while len(changed):
        _, edge = adjacency.leaving(changed)
        destinations = dst[edge]
        previous_values = values[destinations]
        merge.at(values, destinations, extend(values[src[edge]], weight[edge]))
        changed = np.unique(destinations[values[destinations] != previous_values])
    return values


class _Arcs:
    """Adjacency index for looking up edges by source vertex."""

    def __init__(self, src: np.ndarray, size: int) -> None:
        self._order = np.argsort(src, kind="stable")
        self._degree = np.bincount(src, minlength=size)
        self._end = np.cumsum(self._degree)

    def leaving(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each outgoing edge's source position in ``vertices`` and its edge index."""
        degree = self._degree[vertices]
        tail = np.repeat(np.arange(len(vertices)), degree)
        offsets = self._end[vertices] - np.cumsum(degree)
        return tail, self._order[np.arange(len(tail)) + offsets[tail]]
