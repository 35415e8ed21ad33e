"""Vectorised geometric predicates between edges of the same shape, evaluated for a batch of shapes.

Points are complex numbers, x + iy. NumPy sorts these by real and then imaginary part, so
`group + 1j * value` also serves as a composite sort key that groups a batch by shape.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

PAIR_BATCH_SIZE = 1 << 18
ORIENTATION_ERROR_BOUND = 4e-16


def orientation_sign(a: np.ndarray, b: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1 where `point` is left of a->b, -1 where right and 0 where collinear, using exact arithmetic if needed."""
    direction, to_point = b - a, point - a
    det_left = direction.real * to_point.imag
    det_right = direction.imag * to_point.real
    signs = np.sign(det_left - det_right)
    for row in np.flatnonzero(
        (
            np.abs(det_left - det_right)
            < ORIENTATION_ERROR_BOUND * (np.abs(det_left) + np.abs(det_right))
        )
        & (point != b)
    ):
        (ax, ay), (bx, by), (x, y) = (
            (Fraction(p[row].real), Fraction(p[row].imag)) for p in (a, b, point)
        )
        exact_det = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        signs[row] = (exact_det > 0) - (exact_det < 0)
    return signs


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs (i, j) with starts[i] <= j < stops[i], in batches to limit memory use."""
    counts = stops - starts
    split_indices = np.flatnonzero(np.diff(np.cumsum(counts) // PAIR_BATCH_SIZE)) + 1
    for rows in np.split(np.arange(len(counts)), split_indices):
        sizes = counts[rows]
        yield np.repeat(rows, sizes), np.arange(sizes.sum()) + np.repeat(
            stops[rows] - np.cumsum(sizes), sizes
        )


def find_intersecting_edges(
    group: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find pairs (i, j) of edges in the same group that intersect or touch, using a west-to-east sweep line.

    The third array has four rows of orientation signs: a[j] and b[j] against edge i, then a[i] and b[i] against edge j.
    """
    xmin_keys = group + 1j * np.minimum(a.real, b.real)
    order = np.argsort(xmin_keys, kind="stable")
    stops = np.searchsorted(
        xmin_keys[order], (group + 1j * np.maximum(a.real, b.real))[order], "right"
    )
    ymin = np.minimum(a.imag, b.imag)[order]
    ymax = np.maximum(a.imag, b.imag)[order]
    intersections = []
    for first, second in _expand_ranges(np.arange(len(order)) + 1, stops):
        y_overlaps = (ymin[first] <= ymax[second]) & (ymin[second] <= ymax[first])
        i, j = order[first[y_overlaps]], order[second[y_overlaps]]
        signs = np.array(
            [
                orientation_sign(a[edge], b[edge], end[other])
                for edge, other in ((i, j), (j, i))
                for end in (a, b)
            ]
        )
        intersects = (signs[0] * signs[1] <= 0) & (signs[2] * signs[3] <= 0)
        intersections.append((i[intersects], j[intersects], signs[:, intersects]))
    return tuple(np.concatenate(column, axis=-1) for column in zip(*intersections))


def find_west_ray_crossings(
    point_group: np.ndarray,
    points: np.ndarray,
    edge_group: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find (point, edge) pairs in the same group where a westward ray cast from just above the point crosses the edge."""
    y_keys = point_group + 1j * points.imag
    order = np.argsort(y_keys)
    starts, stops = (
        np.searchsorted(y_keys[order], edge_group + 1j * bound(a.imag, b.imag))
        for bound in (np.minimum, np.maximum)
    )
    crossings = []
    for edge, rank in _expand_ranges(starts, stops):
        point = order[rank]
        crosses = (
            orientation_sign(a[edge], b[edge], points[point]) * (b[edge] - a[edge]).imag
            < 0
        )
        crossings.append((point[crosses], edge[crosses]))
    return tuple(np.concatenate(column) for column in zip(*crossings))


def split_edges(
    a: np.ndarray, b: np.ndarray, edge: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segments (edge, start, end) from each split point to the next one on its edge, or to the edge's end."""
    order = np.lexsort(
        (split_points.imag, split_points.real, np.abs(split_points - a[edge]), edge)
    )
    edge, start = edge[order], split_points[order]
    end = b[edge]
    rows_with_next = np.flatnonzero(edge[1:] == edge[:-1])
    end[rows_with_next] = start[rows_with_next + 1]
    nondegenerate = start != end
    return edge[nondegenerate], start[nondegenerate], end[nondegenerate]
