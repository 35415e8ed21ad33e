"""Flat-array representation of a batch of geometries, with conversions to and from Arrow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# WKB type codes for single geometries, and the offset to the corresponding multi-geometry codes.
POINT, LINE, POLYGON = 1, 2, 3
MULTI_TYPE_OFFSET = 3
TYPE_CODES = {"point": POINT, "line": LINE, "polygon": POLYGON}


class Shapes(NamedTuple):
    """Flat vertex coordinates with one offset array per nesting level (shapes -> parts -> rings -> vertices)."""

    x: np.ndarray
    y: np.ndarray
    ring_offsets: np.ndarray
    part_offsets: np.ndarray
    shape_offsets: np.ndarray

    @property
    def vertex_offsets(self) -> np.ndarray:
        """Offsets of each shape's vertices in the coordinate arrays."""
        return self.ring_offsets[self.part_offsets[self.shape_offsets]]


def offsets_of(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent group."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element within its group."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def type_codes(kinds: pa.Array) -> np.ndarray:
    encoded = kinds.dictionary_encode()
    return np.array([TYPE_CODES[kind] for kind in encoded.dictionary.to_pylist()], int)[
        encoded.indices.to_numpy()
    ]


def from_lists(shapes: list[list[list]]) -> Shapes:
    """Flatten nested lists of (x, y) vertices."""
    parts = [part for shape in shapes for part in shape]
    rings = [ring for part in parts for ring in part]
    vertices = np.array([vertex for ring in rings for vertex in ring], float).reshape(
        -1, 2
    )
    offsets = (
        offsets_of([len(item) for item in level]) for level in (rings, parts, shapes)
    )
    return Shapes(vertices[:, 0], vertices[:, 1], *offsets)


def unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list array.

    Empty nested arrays arrive from the JVM without an offsets buffer, which crashes Arrow's built-in
    functions, so they are never accessed or returned.
    """
    offsets = offsets_of(
        lists.value_lengths().fill_null(0).to_numpy() if len(lists) else []
    )
    return offsets, (
        lists.flatten() if offsets[-1] else pa.array([], lists.type.value_type)
    )


def from_arrow(shapes: pa.Array) -> Shapes:
    shape_offsets, parts = unnest(shapes)
    part_offsets, rings = unnest(parts)
    (ring_offsets, x), (_, y) = map(unnest, rings.flatten())
    return Shapes(x.to_numpy(), y.to_numpy(), ring_offsets, part_offsets, shape_offsets)


def to_arrow(shapes: Shapes) -> pa.Array:
    coordinates = [
        pa.ListArray.from_arrays(shapes.ring_offsets, pa.array(values))
        for values in (shapes.x, shapes.y)
    ]
    rings = pa.StructArray.from_arrays(coordinates, ["xs", "ys"])
    return pa.ListArray.from_arrays(
        shapes.shape_offsets, pa.ListArray.from_arrays(shapes.part_offsets, rings)
    )
