"""Distance kernels for batches of vectors with the same dimension."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from ambit.kernels.graph import HASH_MULTIPLIER
from ambit.kernels.shapes import offsets_of, parent_indices, unnest

DISTANCE_BATCH_SIZE = 1 << 22
ROW_BATCH_SIZE = 2048
# Rounding error of a squared distance computed from dot products, relative to the sum of the two squared norms.
ROUNDING_TOLERANCE = 1e-12


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(vectors):
        return np.zeros((0, 0))
    _, values = unnest(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return values.to_numpy().reshape(len(vectors), len(values) // len(vectors))


def as_lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel())
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1),
        0,
    )


def nearest_centre_indices(
    points: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each point's `count` nearest centres, nearest first."""
    chunks = np.array_split(
        points, 1 + len(points) * len(centres) // DISTANCE_BATCH_SIZE
    )
    return np.concatenate(
        [
            np.argsort(squared_distances(chunk, centres), axis=1, kind="stable")[
                :, :count
            ]
            for chunk in chunks
        ]
    )


def closest_centres(vectors: pa.Array, centres: np.ndarray, count: int) -> pa.Array:
    return as_lists(
        nearest_centre_indices(to_matrix(vectors), centres, count).astype(np.int32)
    )


def find_candidate_centres(
    vectors: pa.Array, bounds: pa.Array, centres: np.ndarray
) -> pa.Array:
    """For each vector, return the centres whose Voronoi cells may contain a point within its distance bound.

    All points assigned to another centre lie beyond the hyperplane halfway between it and the vector's nearest centre.
    """
    n_chunks = 1 + len(vectors) * len(centres) // DISTANCE_BATCH_SIZE
    sizes = []
    indices = []
    for points, bound in zip(
        *(
            np.array_split(rows, n_chunks)
            for rows in (to_matrix(vectors), bounds.to_numpy())
        )
    ):
        sq_dists = squared_distances(points, centres)
        centre_dists = (
            np.sqrt(squared_distances(centres[sq_dists.argmin(1)], centres)) + 1e-6
        )
        is_candidate = sq_dists - sq_dists.min(1, keepdims=True) <= 2 * centre_dists * (
            bound[:, None] + 1e-6
        )
        sizes.append(is_candidate.sum(1))
        indices.append(np.nonzero(is_candidate)[1].astype(np.int32))
    return pa.ListArray.from_arrays(
        offsets_of(np.concatenate(sizes)), np.concatenate(indices)
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), ROW_BATCH_SIZE)
    )


def sum_partition(
    batches: Iterator[pa.RecordBatch], term: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Sum `term` over a partition's vector blocks, yielding rows of flat index (`place`) and partial sum (`part`)."""
    total = sum(term(to_matrix(block["vector"])) for block in _iter_blocks(batches))
    if np.ndim(total):
        yield pa.record_batch({"place": np.arange(total.size), "part": total.ravel()})


def scatter_product(points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return points.T @ (points @ directions)


def _squared_distances_by_start(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances indexed by (point, k-means restart, centre)."""
    return squared_distances(points, centres.reshape(-1, points.shape[1])).reshape(
        len(points), *centres.shape[:2]
    )


def sample_seed_candidates(
    batches: Iterator[pa.RecordBatch], seeds: np.ndarray, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's highest-priority vector for each of `count` weighted k-means++ draws per restart.

    Each vector is weighted by its squared distance to the nearest seed. Its random values are derived from
    its `digest`, so the sample does not depend on the partitioning.
    """
    salts = np.random.default_rng(seeds.shape[1]).integers(
        2**64, size=len(seeds) * count, dtype=np.uint64
    )
    max_priority = np.full(len(salts), -1.0)
    samples = np.zeros((len(salts), seeds.shape[2]))
    for block in _iter_blocks(batches):
        points = to_matrix(block["vector"])
        hashes = (
            block["digest"].to_numpy().view(np.uint64)[:, None] ^ salts
        ) * HASH_MULTIPLIER
        exp_variates = -np.log(
            (((hashes ^ (hashes >> 32)) * HASH_MULTIPLIER >> 12) + 0.5) / 2**52
        )
        weights = (
            _squared_distances_by_start(points, seeds).min(2).repeat(count, 1)
            if seeds.size
            else 1
        )
        improved = (priority := weights / exp_variates).max(0) > max_priority
        max_priority[improved], samples[improved] = (
            priority.max(0)[improved],
            points[priority.argmax(0)[improved]],
        )
    if max_priority[0] >= 0:
        yield pa.record_batch(
            {
                "race": np.arange(len(salts)),
                "pace": max_priority,
                "vector": as_lists(samples),
            }
        )


def candidate_costs(
    points: np.ndarray, seeds: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return, per restart and candidate, the total squared distance to the nearest seed if the candidate is added."""
    min_sq_dists = _squared_distances_by_start(points, seeds).min(
        2, keepdims=True, initial=np.inf
    )
    return np.minimum(
        min_sq_dists, _squared_distances_by_start(points, candidates)
    ).sum(0)


def cluster_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return, per restart and centre, the count, total squared distance and vector sum of the assigned points."""
    distances = _squared_distances_by_start(points, centres)
    members = (
        distances.argmin(2, keepdims=True) == np.arange(centres.shape[1])
    ).astype(float)
    return np.dstack(
        [
            members.sum(0),
            (members * distances).sum(0),
            np.tensordot(members, points, (0, 0)),
        ]
    )


def find_nearest_neighbours(queries: pa.Table, items: pa.Table, count: int) -> pa.Table:
    """Return the `count` nearest items for each query, with exact distances."""
    points = to_matrix(queries["vector"])
    candidates = to_matrix(items["vector"])
    nearest = (
        nearest_centre_indices(points, candidates, count)
        if len(points) and len(candidates)
        else np.zeros((len(points), 0), int)
    )
    distances = np.array(
        [np.linalg.norm(points - candidates[column], axis=1) for column in nearest.T]
    )
    query_ids = np.repeat(queries["query_id"].to_numpy(), nearest.shape[1])
    return pa.table(
        {
            "query_id": query_ids,
            "item_id": items["item_id"].to_numpy()[nearest.ravel()],
            "distance": distances.T.ravel(),
        }
    )


def pack_rows(rows: pa.Table) -> pa.Table:
    """Serialize rows that share a `pack_no` into a single LZ4-compressed Arrow IPC blob."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
    ) as writer:
        writer.write_table(rows.combine_chunks())
    return pa.table(
        {"pack_no": rows["pack_no"][:1], "pack": [sink.getvalue().to_pybytes()]}
    )


def matches_within_bounds(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """For each pair of packs, yield each query's `count` nearest items within `bound` from its inverted `lists`."""
    for batch in batches:
        for packs in zip(batch["query_pack"], batch["item_pack"]):
            queries, items = (
                pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
                for packed in packs
            )
            if pairs := list(_iter_candidate_pairs(queries, items, count)):
                rows, item_ids, distances = map(np.concatenate, zip(*pairs))
                order = np.lexsort((item_ids, distances, rows))
                top_k = order[
                    np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
                    < count
                ]
                query_ids = queries["query_id"].take(rows[top_k])
                yield pa.record_batch(
                    {
                        "query_id": query_ids,
                        "item_id": item_ids[top_k],
                        "distance": distances[top_k],
                    }
                )


def _iter_candidate_pairs(
    queries: pa.RecordBatch, items: pa.RecordBatch, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query rows, item ids, exact distances) per inverted list. Dot products are only used to prefilter."""
    points = to_matrix(queries["vector"])
    candidates = to_matrix(items["vector"])
    item_ids = items["item_id"].to_numpy()
    offsets, probe_lists = unnest(queries["lists"])
    probe_rows = parent_indices(offsets)
    probe_lists = probe_lists.to_numpy()
    item_lists = items["home"].to_numpy()
    query_sq_norms, item_sq_norms = (
        np.einsum("ij,ij->i", rows, rows) for rows in (points, candidates)
    )
    thresholds = queries["bound"].to_numpy() ** 2 - query_sq_norms
    for list_id in np.unique(item_lists):
        query_rows = probe_rows[probe_lists == list_id]
        item_rows = np.flatnonzero(item_lists == list_id)
        scaled_items = -2 * candidates[item_rows].T
        step = min(ROW_BATCH_SIZE, 1 + DISTANCE_BATCH_SIZE // len(item_rows))
        for start in range(0, len(query_rows), step):
            rows = query_rows[start : start + step]
            scores = points[rows] @ scaled_items
            scores += item_sq_norms[item_rows]
            tolerance = ROUNDING_TOLERANCE * (
                query_sq_norms[rows] + item_sq_norms[item_rows].max()
            )
            has_candidates = scores.min(1) <= thresholds[rows] + tolerance
            rows, scores, tolerance = (
                rows[has_candidates],
                scores[has_candidates],
                tolerance[has_candidates],
            )
            if len(item_rows) >= count:
                thresholds[rows] = np.minimum(
                    thresholds[rows], np.partition(scores, count - 1)[:, count - 1]
                )
            candidate_pairs = np.argwhere(
                scores <= (thresholds[rows] + tolerance)[:, None]
            )
            for pairs in np.array_split(
                candidate_pairs, 1 + len(candidate_pairs) // ROW_BATCH_SIZE
            ):
                query_idx = rows[pairs[:, 0]]
                item_idx = item_rows[pairs[:, 1]]
                yield query_idx, item_ids[item_idx], np.linalg.norm(
                    points[query_idx] - candidates[item_idx], axis=1
                )
