"""Graph algorithms that run on the bounded subset of edges held by a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from ambit.functions.mercator import RADIUS_METRES
from ambit.kernels.shapes import offsets_of, parent_indices, local_indices

# Odd 64-bit multiplier for hashing node IDs, so that sorted chains contract as fast as random ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SOURCE_BATCH_SIZE = 32


def component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest node ID in the connected component of each node 0..n_nodes-1, given the edges a-b."""
    root = np.arange(n_nodes)
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (grandparent := root[root])).any():
            root = grandparent
    return root


def _find_component_leaders(batches: list[pa.RecordBatch], seed: int) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = (endpoints.view(np.uint64) + np.uint64(seed)) * HASH_MULTIPLIER
    _, first_indices, inverse = np.unique(
        (hashes ^ (hashes >> np.uint64(32))) * HASH_MULTIPLIER,
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes[component_roots(len(nodes), *np.split(inverse, 2))],
        }
    )


def local_leaders(
    batches: Iterator[pa.RecordBatch], edges_at_once: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Buffer the edges (a, b) into chunks and assign one leader to each connected component within a chunk."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered >= edges_at_once:
            yield _find_component_leaders(buffered, seed)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield _find_component_leaders(buffered, seed)


def _complex_coordinates(table: pa.Table, prefix: str = "") -> np.ndarray:
    return table[f"{prefix}lon"].to_numpy() + 1j * table[f"{prefix}lat"].to_numpy()


def shortest_paths(seeds: pa.Table, arcs: pa.Table, limit: float) -> pa.Table:
    """Compute shortest distances up to `limit` from each `start` to the nodes (lon, lat), extending those in `seeds`.

    All sources are searched together: each iteration relaxes the outgoing arcs of nodes whose distance just improved.
    """
    all_coords = np.concatenate(
        [
            _complex_coordinates(arcs),
            _complex_coordinates(arcs, "next_"),
            _complex_coordinates(seeds),
        ]
    )
    node_coords, node_ids = np.unique(all_coords, return_inverse=True)
    tails, heads, seed_nodes = np.split(node_ids, [len(arcs), 2 * len(arcs)])
    tail_order = np.argsort(tails)
    out_degrees = np.bincount(tails, minlength=len(node_coords))
    node_deltas = (heads - tails)[tail_order]
    lengths = arcs["length"].to_numpy()[tail_order]
    arc_offsets = offsets_of(out_degrees)

    # Each state encodes a (source, node) pair as a flat index.
    _, seed_rows, source_indices = np.unique(
        seeds["start"].to_numpy(), return_index=True, return_inverse=True
    )
    distances = np.full(len(seed_rows) * len(node_coords), np.inf)
    frontier = source_indices * len(node_coords) + seed_nodes
    distances[frontier] = seeds["distance"].to_numpy()
    while len(frontier):
        nodes = frontier % len(node_coords)
        parents = parent_indices(frontier_offsets := offsets_of(out_degrees[nodes]))
        out_arcs = arc_offsets[nodes][parents] + local_indices(frontier_offsets)
        states = frontier[parents] + node_deltas[out_arcs]
        new_distances = distances[frontier][parents] + lengths[out_arcs]
        improved = (new_distances <= limit) & (new_distances < distances[states])
        np.minimum.at(distances, states[improved], new_distances[improved])
        frontier = np.unique(states[improved])

    reached = np.flatnonzero(distances < np.inf)
    source, node = np.divmod(reached, len(node_coords))
    columns = {
        "lon": node_coords[node].real,
        "lat": node_coords[node].imag,
        "distance": distances[reached],
    }
    source_rows = seeds.take(seed_rows[source])
    return pa.table(
        {
            name: columns[name] if name in columns else source_rows[name]
            for name in seeds.column_names
        }
    )


def travelled_totals(seeds: pa.Table, arcs: pa.Table, radii: Sequence[int]) -> pa.Table:
    """Compute `n_nodes` and `road_length` per `start` and `buffer_size`. `arcs` must include every reachable arc.

    Nearby sources are searched in small batches, each using only the arcs around it.
    """
    margin = np.degrees(1.001 * max(radii) / RADIUS_METRES)
    tails = _complex_coordinates(arcs)
    seed_coords = _complex_coordinates(seeds)
    cells = np.round(seed_coords / (2 * margin))
    totals = []
    for cell in np.unique(cells):
        seed_rows = np.flatnonzero(cells == cell)
        for batch in np.array_split(seed_rows, -(-len(seed_rows) // SOURCE_BATCH_SIZE)):
            in_bbox = np.ones(len(arcs), bool)
            for tail_coords, batch_coords in (
                (tails.real, seed_coords[batch].real),
                (tails.imag, seed_coords[batch].imag),
            ):
                in_bbox &= (tail_coords >= batch_coords.min() - margin) & (
                    tail_coords <= batch_coords.max() + margin
                )
            nearby_arcs = arcs.filter(in_bbox)
            totals.extend(
                _sum_reachable_lengths(
                    shortest_paths(seeds.take(batch), nearby_arcs, max(radii)),
                    nearby_arcs,
                    radii,
                )
            )
    return pa.concat_tables(totals)


def _sum_reachable_lengths(
    reached: pa.Table, arcs: pa.Table, radii: Sequence[int]
) -> Iterator[pa.Table]:
    """Yield the reachable node count and road length per source, as one table per radius.

    An edge with both endpoints reached appears as two arcs, so each is weighted by half.
    """
    all_coords = np.concatenate(
        [
            _complex_coordinates(arcs),
            _complex_coordinates(arcs, "next_"),
            _complex_coordinates(reached),
        ]
    )
    node_coords, node_ids = np.unique(all_coords, return_inverse=True)
    tails, heads, nodes = np.split(node_ids, [len(arcs), 2 * len(arcs)])
    source_ids, source_indices = np.unique(
        reached["start"].to_numpy(), return_inverse=True
    )
    distances = np.full((len(source_ids), len(node_coords)), np.inf)
    distances[source_indices, nodes] = reached["distance"].to_numpy()
    source, arc = np.nonzero((distances < np.inf)[:, tails])
    tail_dist = distances[source, tails[arc]]
    head_dist = distances[source, heads[arc]]
    lengths = arcs["length"].to_numpy()[arc]
    for radius in radii:
        reachable_lengths = np.minimum(
            lengths,
            np.maximum(radius - tail_dist, 0) + np.maximum(radius - head_dist, 0),
        )
        columns = {
            "start": source_ids,
            "buffer_size": np.full(len(source_ids), radius, np.int32),
            "n_nodes": (distances <= radius).sum(1),
            "road_length": np.bincount(
                source, reachable_lengths / (1 + (head_dist < np.inf)), len(source_ids)
            ).astype(float),
        }
        yield pa.table(columns).take(np.unique(source))
