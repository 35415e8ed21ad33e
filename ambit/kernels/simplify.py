"""Douglas-Peucker simplification, vectorized over a batch of lines one recursion level at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ambit.kernels.shapes import from_arrow, parent_indices


def kept_vertices(lines: pa.Array, tolerances: pa.Array) -> pa.Array:
    """Return the indices of the retained vertices for each part of each line. The lines must be valid."""
    shapes = from_arrow(lines)
    offsets = shapes.ring_offsets
    points = shapes.x + 1j * shapes.y
    part_idx = parent_indices(offsets)
    tolerance = tolerances.to_numpy()[parent_indices(shapes.vertex_offsets)]
    keep_mask = np.zeros(len(points), bool)
    keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True

    pending = np.flatnonzero(~keep_mask)
    chord_start = offsets[part_idx[pending]]
    chord_end = offsets[part_idx[pending] + 1] - 1
    while len(pending):
        chord = points[chord_end] - points[chord_start]
        to_vertex = points[pending] - points[chord_start]
        projection = np.clip(
            (to_vertex * chord.conjugate()).real
            / np.maximum(np.abs(chord) ** 2, 1e-300),
            0,
            1,
        )
        distance = np.abs(to_vertex - projection * chord)
        is_span_start = np.diff(chord_start, prepend=-1) != 0
        starts = np.flatnonzero(is_span_start)
        span_idx = np.cumsum(is_span_start) - 1
        max_distance = np.maximum.reduceat(distance, starts)[span_idx]
        farthest = np.minimum.reduceat(
            np.where(distance == max_distance, pending, len(points)), starts
        )[span_idx]
        should_split = max_distance > tolerance[pending]
        keep_mask[farthest[should_split]] = True
        still_pending = should_split & (pending != farthest)
        chord_start = np.where(pending > farthest, farthest, chord_start)[still_pending]
        chord_end = np.where(pending < farthest, farthest, chord_end)[still_pending]
        pending = pending[still_pending]

    kept_idx = np.flatnonzero(keep_mask)
    local_idx = (kept_idx - offsets[part_idx[kept_idx]]).astype(np.int32)
    by_part = pa.ListArray.from_arrays(
        np.searchsorted(kept_idx, offsets).astype(np.int32), pa.array(local_idx)
    )
    return pa.ListArray.from_arrays(shapes.shape_offsets, by_part)
