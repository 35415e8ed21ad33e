"""Well-known binary codec: decodes 2D WKB and EWKB, and encodes little-endian multi-geometries.

Both directions are vectorized over a batch. Decoding takes one iteration per ring of the shape with the most rings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ambit.kernels.shapes import (
    MULTI_TYPE_OFFSET,
    POINT,
    POLYGON,
    Shapes,
    from_arrow,
    offsets_of,
    parent_indices,
    local_indices,
    to_arrow,
    type_codes,
)
from ambit.kernels.validity import find_validation_errors

# The EWKB type flag indicating that an SRID follows, and the size of a vertex (two doubles).
SRID_FLAG = 0x20000000
VERTEX_BYTES = 16


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element i is the value starting at byte i. `data` must end with eight padding bytes."""
    return np.ndarray(len(data) - 7, dtype, data, strides=1)


class _BatchReader:
    """Tracks the read position and byte order of each blob in a batch. Reading past the end marks a blob `broken`."""

    def __init__(self, blobs: pa.Array):
        _, offsets, data = pa.concat_arrays(
            [blobs.fill_null(b""), pa.array([bytes(8)], blobs.type)]
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(blobs) + 2)
        self.data = np.frombuffer(data, np.uint8, offsets[-1])
        self.at = offsets[:-2].copy()
        self.ends = offsets[1:-1]
        self.big_endian, self.broken = np.zeros((2, len(blobs)), bool)

    def skip(self, rows: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Advance the read positions by `n_bytes` and return the start offsets of the skipped bytes."""
        starts = np.minimum(self.at[rows], self.ends[rows])
        self.at[rows] += n_bytes
        self.broken[rows] |= self.at[rows] > self.ends[rows]
        return starts

    def integers(self, rows: np.ndarray) -> np.ndarray:
        values = _unaligned_view(self.data, "<u4")[self.skip(rows, 4)]
        return np.where(self.big_endian[rows], values.byteswap(), values).astype(
            np.int64
        )

    def counts(self, rows: np.ndarray, has_count: np.ndarray) -> np.ndarray:
        """Read a count field where `has_count` is true, defaulting to 1 elsewhere."""
        counts = np.ones(len(rows), np.int64)
        counts[has_count] = self.integers(rows[has_count])
        return counts

    def type_codes(self, rows: np.ndarray) -> np.ndarray:
        """Read the next geometry header of each row and return its type code."""
        byte_order = self.data[self.skip(rows, 1)]
        self.big_endian[rows] = byte_order == 0
        self.broken[rows] |= byte_order > 1
        codes = self.integers(rows)
        self.skip(rows, np.where(codes & SRID_FLAG, 4, 0))
        return codes & ~SRID_FLAG


def parse(blobs: pa.Array, codes: np.ndarray) -> tuple[Shapes, np.ndarray]:
    """Parse a batch of blobs. Those that are malformed or of the wrong type become empty shapes and are flagged."""
    reader = _BatchReader(blobs.cast(pa.large_binary()))
    rows = np.arange(len(blobs))
    starts = reader.at.copy()
    is_multi = reader.type_codes(rows) == codes + MULTI_TYPE_OFFSET
    parts_left = reader.counts(rows, is_multi)
    rings_left = np.zeros(len(rows), np.int64)
    # Rewind single geometries so that each is parsed as a one-part multi-geometry.
    reader.at[~is_multi] = starts[~is_multi]

    parts = [np.empty((2, 0), np.int64)]
    rings = [np.empty((4, 0), np.int64)]
    while len(
        rows := rows[~reader.broken[rows] & (parts_left[rows] + rings_left[rows] > 0)]
    ):
        new_part_rows = rows[rings_left[rows] == 0]
        type_mismatch = reader.type_codes(new_part_rows) != codes[new_part_rows]
        reader.broken[new_part_rows[type_mismatch]] = True
        parts_left[new_part_rows] -= 1
        rings_left[new_part_rows] = reader.counts(
            new_part_rows, codes[new_part_rows] == POLYGON
        )
        parts.append([new_part_rows, rings_left[new_part_rows]])

        ring_rows = rows[rings_left[rows] > 0]
        n_vertices = reader.counts(ring_rows, codes[ring_rows] != POINT)
        rings_left[ring_rows] -= 1
        byte_offsets = reader.skip(ring_rows, VERTEX_BYTES * n_vertices)
        rings.append(
            [ring_rows, n_vertices, byte_offsets, reader.big_endian[ring_rows]]
        )
    unreadable = reader.broken | (reader.at != reader.ends)

    def collect_readable(chunks: list) -> np.ndarray:
        records = np.hstack(chunks)
        records = records[:, ~unreadable[records[0]]]
        return records[:, np.argsort(records[0], kind="stable")]

    (part_rows, part_sizes), (_, ring_sizes, ring_starts, big_endian) = (
        collect_readable(parts),
        collect_readable(rings),
    )
    ring = parent_indices(coord_offsets := offsets_of(2 * ring_sizes))
    raw_coords = _unaligned_view(reader.data, "<u8")[
        ring_starts[ring] + 8 * local_indices(coord_offsets)
    ]
    coords = np.where(big_endian[ring], raw_coords.byteswap(), raw_coords).view("<f8")
    offsets = map(
        offsets_of,
        (ring_sizes, part_sizes, np.bincount(part_rows, minlength=len(blobs))),
    )
    return Shapes(coords[0::2], coords[1::2], *offsets), unreadable


def decode(kinds: pa.Array, blobs: pa.Array) -> pa.Array:
    """Return each blob's status, reason, vertex count, bounding box and parts.

    Duplicates within the batch are decoded only once.
    """
    codes = type_codes(kinds)
    blob_ids = blobs.dictionary_encode("encode").indices.to_numpy()
    _, unique_idx, inverse = np.unique(
        blob_ids * MULTI_TYPE_OFFSET + codes, return_index=True, return_inverse=True
    )
    return _decode_and_validate(blobs.take(unique_idx), codes[unique_idx]).take(inverse)


def _decode_and_validate(blobs: pa.Array, codes: np.ndarray) -> pa.Array:
    shapes, unreadable = parse(blobs, codes)
    missing = blobs.is_null().to_numpy(zero_copy_only=False)
    reason = find_validation_errors(shapes, codes)
    status = np.where(np.equal(reason, None), "valid", "invalid").astype(object)
    status[unreadable], reason[unreadable] = (
        "unreadable",
        "not a complete two-dimensional geometry of the layer's kind",
    )
    status[missing], reason[missing] = "missing", "no geometry"

    n_vertices = np.diff(shapes.vertex_offsets)
    columns = {
        "status": pa.array(status, pa.string()),
        "reason": pa.array(reason, pa.string()),
        "n_vertices": pa.array(n_vertices),
    }
    for bound, ufunc in (("min", np.minimum), ("max", np.maximum)):
        for axis, values in (("x", shapes.x), ("y", shapes.y)):
            extrema = np.zeros(len(codes))
            extrema[n_vertices > 0] = ufunc.reduceat(
                values, shapes.vertex_offsets[:-1][n_vertices > 0]
            )
            columns[axis + bound] = pa.array(extrema, mask=n_vertices == 0)
    return pa.StructArray.from_arrays(
        [*columns.values(), to_arrow(shapes)], [*columns, "parts"]
    )


def encode(kinds: pa.Array, parts: pa.Array) -> pa.Array:
    shapes = from_arrow(parts)
    codes = type_codes(kinds)
    part_codes = codes[parent_indices(shapes.shape_offsets)]
    is_polygon = part_codes == POLYGON
    has_count = part_codes[parent_indices(shapes.part_offsets)] != POINT
    levels = (shapes.shape_offsets, shapes.part_offsets, shapes.ring_offsets)
    header_sizes = (
        np.full(len(codes), 9),
        np.where(is_polygon, 9, 5),
        np.where(has_count, 4, 0),
    )

    # Accumulate byte sizes bottom-up (vertices to shapes), then derive write positions top-down.
    cum_bytes = [np.arange(len(shapes.x) + 1) * VERTEX_BYTES]
    for offsets, header_size in zip(levels[::-1], header_sizes[::-1]):
        cum_bytes.insert(0, offsets_of(header_size) + cum_bytes[0][offsets])
    starts = [cum_bytes[0][:-1]]
    for offsets, header_size, child_pos in zip(levels, header_sizes, cum_bytes[1:]):
        starts.append(
            (starts[-1] + header_size - child_pos[offsets[:-1]])[
                parent_indices(offsets)
            ]
            + child_pos[:-1]
        )
    shape_pos, part_pos, ring_pos, vertex_pos = starts

    data = np.zeros(cum_bytes[0][-1] + 8, np.uint8)
    integers = _unaligned_view(data, "<u4")
    doubles = _unaligned_view(data, "<f8")
    data[shape_pos], integers[shape_pos + 1], integers[shape_pos + 5] = (
        1,
        codes + MULTI_TYPE_OFFSET,
        np.diff(shapes.shape_offsets),
    )
    data[part_pos], integers[part_pos + 1] = 1, part_codes
    integers[part_pos[is_polygon] + 5] = np.diff(shapes.part_offsets)[is_polygon]
    integers[ring_pos[has_count]] = np.diff(shapes.ring_offsets)[has_count]
    doubles[vertex_pos], doubles[vertex_pos + 8] = shapes.x, shapes.y
    buffers = [None, pa.py_buffer(cum_bytes[0].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(codes), buffers)
