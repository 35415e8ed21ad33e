"""Vectorized OGC validity checks for a batch of shapes."""

from __future__ import annotations

import numpy as np

from ambit.kernels.edges import (
    find_west_ray_crossings,
    find_intersecting_edges,
    split_edges,
)
from ambit.kernels.graph import component_roots
from ambit.kernels.shapes import LINE, POLYGON, Shapes, parent_indices


class _GeometryValidator:
    """Ordered validity checks. Each applies only to shapes that passed the earlier ones, tracked in `open_case`.

    `part`, `shape` and `code` hold the part index, shape index and type code of every ring in the batch.
    """

    def __init__(self, shapes: Shapes, codes: np.ndarray):
        self.shapes = shapes
        self.reason = np.full(len(codes), None, object)
        self.open_case = np.diff(shapes.vertex_offsets) > 0
        self.part = parent_indices(shapes.part_offsets)
        self.shape = parent_indices(shapes.shape_offsets)[self.part]
        self.code = codes[self.shape]

    def reject(self, rings: np.ndarray, reason: str) -> None:
        rows = self.shape[rings]
        self.reason[rows[self.open_case[rows]]] = reason
        self.open_case[rows] = False

    def check_vertices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Validate each ring independently and return the edges (ring, start, end) of the polygons that pass."""
        x, y, offsets = self.shapes[:3]
        ring = parent_indices(offsets)
        is_valid = np.isfinite(x) & (np.abs(y) < 90)
        self.reject(ring[~is_valid], "coordinate is not finite or lies beyond a pole")
        points = np.where(is_valid, x, 0) + 1j * np.where(is_valid, y, 0)

        starts = np.flatnonzero((ring[1:] == ring[:-1]) & (points[1:] != points[:-1]))
        n_edges = np.bincount(ring[starts], minlength=len(self.code))
        self.reject((self.code == LINE) & (n_edges < 1), "line without length")
        nonempty = np.flatnonzero((self.code == POLYGON) & (n_edges > 0))
        self.reject(
            nonempty[points[offsets[nonempty]] != points[offsets[nonempty + 1] - 1]],
            "ring is not closed",
        )
        self.reject(
            (self.code == POLYGON) & (n_edges < 3), "ring has fewer than three vertices"
        )

        starts = starts[
            ((self.code == POLYGON) & self.open_case[self.shape])[ring[starts]]
        ]
        return ring[starts], points[starts], points[starts + 1]

    def check_contacts(
        self, ring: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Reject intersections other than touch points between different rings, and return those as (edge, point)."""
        i, j, sides = find_intersecting_edges(self.shape[ring], a, b)
        self.reject(ring[i[sides.all(axis=0)]], "edges cross")
        overlap_start = np.maximum(np.minimum(a[i], b[i]), np.minimum(a[j], b[j]))
        overlap_end = np.minimum(np.maximum(a[i], b[i]), np.maximum(a[j], b[j]))
        collinear = ~sides.any(axis=0)
        self.reject(
            ring[i[collinear & (overlap_start != overlap_end)]],
            "edges run along each other",
        )

        index_gap = np.abs(i - j)
        adjacent = (index_gap == 1) | (
            index_gap == np.bincount(ring, minlength=1)[ring[i]] - 1
        )
        self.reject(ring[i[(ring[i] == ring[j]) & ~adjacent]], "ring touches itself")

        touch = (ring[i] != ring[j]) & self.open_case[self.shape[ring[i]]]
        i, j = i[touch], j[touch]
        point = np.select(
            [collinear[touch], *(sides[:, touch] == 0)],
            [overlap_start[touch], a[j], b[j], a[i], b[i]],
        )
        return np.concatenate([i, j]), np.tile(point, 2)

    def check_nesting(
        self,
        ring: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
        edge: np.ndarray,
        contact: np.ndarray,
    ) -> None:
        """Detect misplaced holes and overlapping parts by ray casting.

        Between two touch points a ring stays on one side of every other ring, so one probe per section is enough.
        """
        multi_ring = (
            np.bincount(self.shape, minlength=len(self.reason)) > 1
        ) & self.open_case
        first = np.flatnonzero(
            (np.diff(ring, prepend=-1) > 0) & multi_ring[self.shape[ring]]
        )
        probe_edge, start, end = split_edges(
            a, b, np.concatenate([edge, first]), np.concatenate([contact, a[first]])
        )
        probe_ring = ring[probe_edge]
        probe, crossed = find_west_ray_crossings(
            self.shape[probe_ring], (start + end) / 2, self.shape[ring], a, b
        )
        pairs, crossings = np.unique(
            probe * len(self.part) + ring[crossed], return_counts=True
        )
        probe, enclosing_ring = np.divmod(pairs[crossings % 2 == 1], len(self.part))

        is_shell = np.diff(self.part, prepend=-1) > 0
        sign = np.where(is_shell[enclosing_ring], 1, -1) * (
            enclosing_ring != probe_ring[probe]
        )
        same_part = self.part[enclosing_ring] == self.part[probe_ring[probe]]
        depth, other_depth = (
            np.bincount(probe, sign * mask, len(probe_ring))
            for mask in (same_part, ~same_part)
        )
        self.reject(
            probe_ring[~is_shell[probe_ring] & (depth != 1)],
            "hole lies outside its shell or inside another hole",
        )
        self.reject(
            probe_ring[is_shell[probe_ring] & (other_depth != 0)], "parts overlap"
        )

    def check_interior(self, ring: np.ndarray, contact: np.ndarray) -> None:
        """Reject disconnected interiors, which occur exactly when a part's rings and touch points form a cycle."""
        _, node = np.unique(
            np.column_stack([self.part[ring], contact.real, contact.imag]),
            axis=0,
            return_inverse=True,
        )
        ring, node = np.unique([ring, node + len(self.part)], axis=1)
        root = component_roots(len(self.part) + len(node), ring, node)
        cyclic = np.bincount(root[ring], minlength=len(root)) >= np.bincount(
            root, minlength=len(root)
        )
        self.reject(ring[cyclic[root[ring]]], "holes cut the interior apart")


def find_validation_errors(shapes: Shapes, codes: np.ndarray) -> np.ndarray:
    """Return the validation error for each shape, or None if it is valid. Empty shapes are valid."""
    validator = _GeometryValidator(shapes, codes)
    ring, a, b = validator.check_vertices()
    if len(ring):
        edge, contact = validator.check_contacts(ring, a, b)
        validator.check_nesting(ring, a, b, edge, contact)
        if len(edge):
            validator.check_interior(ring[edge], contact)
    return validator.reason
