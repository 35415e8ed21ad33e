"""In-memory input tables and brute-force reference implementations of the spatial queries shared by many jobs."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.support import shapes

TAGS = {
    "point": ["highway"],
    "line": ["highway", "waterway", "aerialway", "man_made"],
    "polygon": ["aeroway", "amenity", "building", "landuse", "natural_tag", "tourism"],
}
RADII = (100, 500, 1000)


@dataclass(eq=False)
class Shape:
    kind: str
    row: dict
    parts: list
    status: str

    @property
    def fid(self):
        return self.row["ogc_fid"]

    @cached_property
    def points(self):
        return shapes.get_vertices(self.parts or [])

    @cached_property
    def box(self):
        return (*self.points.min(0), *self.points.max(0))

    @cached_property
    def paths(self):
        return [np.array(ring) for part in self.parts for ring in part]


def signed_edge_distances(ring, points):
    """Return each point's unnormalised signed distance to each edge of a convex anticlockwise ring (positive inside)."""
    return shapes.cross(np.diff(ring, axis=0), points[:, None] - ring[:-1])


def clip_path(ring, path):
    """Clip a path to a convex ring, returning the indices and clipped endpoints of the intersecting segments."""
    start_dist = signed_edge_distances(ring, path[:-1])
    end_dist = signed_edge_distances(ring, path[1:])
    t_cross = start_dist / np.where(start_dist == end_dist, 1, start_dist - end_dist)
    t_enter = np.where(start_dist < 0, t_cross, 0).max(1)
    t_exit = np.where(end_dist < 0, t_cross, 1).min(1)
    (indices,) = np.nonzero(
        ~((start_dist < 0) & (end_dist < 0)).any(1) & (t_enter <= t_exit)
    )
    deltas = np.diff(path, axis=0)[indices]
    return (
        indices,
        path[indices] + deltas * t_enter[indices, None],
        path[indices] + deltas * t_exit[indices, None],
    )


def connected_components(nodes, edges):
    """Map each node to the (smallest node, size) of its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            smaller, larger = sorted((components[src], components[dst]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(component): min(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    }
    return {
        node: (min_nodes[id(component)], len(component))
        for node, component in components.items()
    }


class ReferenceModel:
    def __init__(self, data_dir, jts):
        self.data_dir, self.jts = data_dir, jts
        for name in ("table", "_decode", "geometry", "piece", "contribution"):
            setattr(self, name, cache(getattr(self, name)))

    def table(self, name):
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    def locations(self, name="sensor_locations"):
        return [
            tuple(row.values())
            for row in self.table(name)
            if abs(row["lon"]) <= 180 and abs(row["lat"]) <= 85
        ]

    @cached_property
    def good_lines(self):
        """Valid location lines as (line id, sensor id, lon, lat), in delivery order."""
        decimal_pattern = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
        line_pattern = re.compile(
            rf' *("?)([+-]?\d+)\1 *, *("?)({decimal_pattern})\3 *, *("?)({decimal_pattern})\5 *\r?',
            re.ASCII,
        )
        matches = [
            (row["line_id"], line_pattern.fullmatch(row["line_text"] or ""))
            for row in self.table("location_lines")
            if row["line_no"] != 1
        ]
        lines = [
            (line_id, int(match[2]), float(match[4]), float(match[6]))
            for line_id, match in matches
            if match
        ]
        return sorted(
            line
            for line in lines
            if -(2**63) <= line[1] < 2**63
            and abs(line[2]) <= 180
            and abs(line[3]) <= 85
        )

    def _decode(self, kind, wkb):
        parts = None if wkb is None else shapes.from_wkb(kind, wkb)
        if parts is None:
            return None, "missing" if wkb is None else "unreadable"
        return parts, "valid" if self.jts.is_valid(kind, parts) else "invalid"

    def shape(self, kind, row):
        return Shape(kind, row, *self._decode(kind, row["wkb_geometry"]))

    def edit_shape(self, edit):
        try:
            wkb = bytes.fromhex(edit["wkb_hex"] or "")
        except ValueError:
            wkb = b""
        return self.shape(edit["geom_type"], {**edit, "wkb_geometry": wkb})

    @cached_property
    def layers(self):
        return [
            self.shape(kind, row) for kind in TAGS for row in self.table(f"map_{kind}s")
        ]

    @cached_property
    def edits(self):
        edits_by_id = {
            edit["edit_id"]: edit
            for edit in self.table("map_edits")
            if edit["geom_type"] in TAGS
        }
        return sorted(
            edits_by_id.values(), key=lambda edit: (edit["edited_at"], edit["edit_id"])
        )

    @cached_property
    def edited_layers(self):
        shapes_by_key = {(shape.kind, shape.fid): shape for shape in self.layers}
        for edit in self.edits:
            shapes_by_key[edit["geom_type"], edit["ogc_fid"]] = (
                None if edit["edit_kind"] == "delete" else self.edit_shape(edit)
            )
        return [shape for shape in shapes_by_key.values() if shape]

    def usable(self, kind=None, **tag_filters):
        """Return valid, non-empty shapes whose tags have the allowed values; `...` matches any non-null value."""
        return [
            shape
            for shape in self.layers
            if shape.status == "valid"
            and len(shape.points)
            and kind in (None, shape.kind)
            if all(
                shape.row[tag] is not None
                and (values is ... or shape.row[tag] in values)
                for tag, values in tag_filters.items()
            )
        ]

    def features(self, edited=False):
        """Map valid shapes to their (tag, value) pairs that pass the frequency filter."""
        layers = self.edited_layers if edited else self.layers
        tags = {
            shape: [
                (tag.removesuffix("_tag"), shape.row[tag]) for tag in TAGS[shape.kind]
            ]
            for shape in layers
        }
        return self.frequent(tags)

    def frequent(self, tags):
        counts = Counter(
            (shape.kind, *pair)
            for shape, pairs in tags.items()
            for pair in pairs
            if pair[1] not in (None, "yes")
        )
        frequent_tags = {
            shape: [pair for pair in pairs if counts[shape.kind, *pair] > 30]
            for shape, pairs in tags.items()
        }
        return {
            shape: pairs
            for shape, pairs in frequent_tags.items()
            if pairs and shape.status == "valid"
        }

    def geometry(self, shape):
        return self.jts.read(shape.kind, shape.parts)

    def piece(self, shape, buffer):
        """Return the parts of a polygon's intersection with a buffer, or None if they are disjoint."""
        ring = shapes.make_buffer_ring(*buffer)
        outside = signed_edge_distances(ring, shape.points) < 0
        if not outside.any() or outside.all(0).any():
            return None if outside.any() else shape.parts
        intersection = self.jts.intersection(
            self.geometry(shape), self.jts.polygon(ring)
        )
        return None if intersection.isEmpty() else self.jts.parts(intersection)

    def contribution(self, shape, buffer):
        ring = shapes.make_buffer_ring(*buffer)
        geodesic = buffer[-1]
        if shape.kind == "point":
            return (
                1.0
                if (signed_edge_distances(ring, shape.points) >= 0).all(1).any()
                else None
            )
        if shape.kind == "polygon":
            clipped_parts = self.piece(shape, buffer)
            return (
                None if clipped_parts is None else shapes.area(clipped_parts, geodesic)
            )
        length_fn = shapes.ground_length if geodesic else shapes.planar_length
        lengths = np.concatenate(
            [length_fn(*clip_path(ring, path)[1:]) for path in shape.paths]
        )
        return float(lengths.sum()) if len(lengths) else None

    def pairs(self, locations, candidates, radii=RADII, geodesic=False):
        """Yield (location, radius, shape, value) for each intersecting shape and buffer."""
        candidates = [shape for shape in candidates if len(shape.points)]
        bboxes = np.array([shape.box for shape in candidates]).reshape(-1, 4)
        for location in locations:
            for radius in radii:
                buffer = (*location[1:], radius, geodesic)
                ring = shapes.make_buffer_ring(*buffer)
                for index in np.flatnonzero(
                    (
                        (bboxes[:, :2] <= ring.max(0)) & (bboxes[:, 2:] >= ring.min(0))
                    ).all(1)
                ):
                    if (
                        value := self.contribution(candidates[index], buffer)
                    ) is not None:
                        yield location, radius, candidates[index], value

    def context(self, locations=None, edited=False, geodesic=False, features=None):
        """Sum the context values by (id, kind, tag, tag value, radius)."""
        features = self.features(edited) if features is None else features
        totals = defaultdict(float)
        for location, radius, shape, value in self.pairs(
            self.locations() if locations is None else locations,
            features,
            RADII,
            geodesic,
        ):
            for tag in features[shape]:
                totals[location[0], shape.kind, *tag, radius] += value
        return dict(totals)

    @cached_property
    def columns(self):
        return sorted({key[1:] for key in self.context()})

    def vectors(self, name="sensor_locations"):
        """Return a location table's ids and context vectors, aligned to the sensors' feature columns."""
        locations = self.locations(name)
        context = self.context(locations)
        ids = [location[0] for location in locations]
        return ids, np.array(
            [
                [context.get((location_id, *column), 0.0) for column in self.columns]
                for location_id in ids
            ]
        )

    def z_scores(self, name="sensor_locations"):
        (ids, vectors), (_, sensor_vectors) = self.vectors(name), self.vectors()
        return dict(
            zip(
                ids,
                (vectors - sensor_vectors.mean(0))
                / np.where(
                    sensor_vectors.std(0) < 0.001, np.inf, sensor_vectors.std(0)
                ),
            )
        )

    def enclosures(self, polygons):
        """Yield (sensor id, polygon, is on boundary) for each sensor inside a polygon or on its boundary."""
        bboxes = np.array([shape.box for shape in polygons]).reshape(-1, 4)
        for sensor_id, *position in self.locations():
            point = self.jts.read("point", [[[position]]])
            for index in np.flatnonzero(
                ((bboxes[:, :2] <= position) & (bboxes[:, 2:] >= position)).all(1)
            ):
                if self.geometry(polygons[index]).intersects(point):
                    yield sensor_id, polygons[index], self.geometry(
                        polygons[index]
                    ).touches(point)

    @cached_property
    def readings(self):
        raw_pdf = pq.read_table(
            f"{self.data_dir}/pm25_readings.parquet",
            columns=["sensor_id", "observed_at", "pm25"],
        ).to_pandas()
        valid_pdf = raw_pdf[raw_pdf.pm25.between(0, 1000)].drop_duplicates()
        return valid_pdf.assign(
            hour=valid_pdf.observed_at.dt.floor("h").dt.tz_localize(None)
        )

    @cached_property
    def hourly_means(self):
        """Mean PM2.5 as a Series indexed by sensor and hour, for sensors with a valid location."""
        located_pdf = self.readings[
            self.readings.sensor_id.isin([location[0] for location in self.locations()])
        ]
        return located_pdf.groupby(["sensor_id", "hour"]).pm25.mean()

    @cached_property
    def levels(self):
        return self.hourly_means.groupby("sensor_id").mean().to_dict()
