"""Edge-case rows appended to the smallest sample dataset. All of them, including the corrupt ones, are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.shapes import make_buffer_ring, make_rectangle, to_wkb

NAN = math.nan
FIRST_ID = 9_000_000
START_TIME = datetime(2024, 3, 4, tzinfo=UTC)
EDGE_CASE_STRINGS = ("", ' says "hi", twice ', "allée\r\nß")


def at(east, north):
    """Return (lon, lat) for an offset from the centre of the test area, given in thousandths of a degree."""
    return round(10 + east / 1000, 7), round(50 + north / 1000, 7)


def make_ring(*vertices):
    return [at(*vertex) for vertex in (*vertices, vertices[0])]


def box(west, south, east, north):
    return make_rectangle(*at(west, south), *at(east, north))


def make_star_ring(east, north, radius, n_vertices):
    angles = np.arange(n_vertices) * 2 * math.pi / n_vertices
    radii = radius * (1 + 0.1 * np.sin(37 * angles))
    return make_ring(
        *zip(east + radii * np.cos(angles), north + radii * np.sin(angles))
    )


def make_sensors():
    rng = np.random.default_rng(1)
    positions = [at(0, 0)] * 8
    positions += [at(*(3 + rng.random(2) / 4)) for _ in range(40)]
    positions += [at(100 + 4.1 * step, 0.01 * step**1.5) for step in range(30)]
    positions += [
        at(40, 40),
        at(20, 40),
        at(30, 20),
        at(2, -2),
        at(-30, 3),
        at(-21, -5),
    ]
    positions += [
        (179.999, 10.0),
        (-179.999, 10.001),
        (180.0, 10.0021),
        (-179.9985, 9.9987),
        (5.0, 84.99),
        (0.0, -0.0),
        (-70.0, -33.0),
    ]
    positions += [(NAN, 50.0), (10.0, 90.0), (-999.0, -999.0), (math.inf, 0.0)]
    ids = [-7, *range(FIRST_ID + 1, FIRST_ID + len(positions))]
    return [
        {"sensor_id": sensor_id, "lon": lon, "lat": lat}
        for sensor_id, (lon, lat) in zip(ids, positions)
    ]


def make_extra_sensors():
    rows = [
        (FIRST_ID + 1, *at(0, 0)),
        (FIRST_ID + 2, *at(5, 5)),
        (FIRST_ID + 3, 60.0, 60.0),
        (FIRST_ID + 4, NAN, 1.0),
        (2**62, *at(-3, 1)),
    ]
    return [dict(zip(("sensor_id", "lon", "lat"), row)) for row in rows]


def grid_points():
    positions = [
        at(0, 0),
        at(0, 0),
        at(3, 3),
        at(62, 61),
        at(62, 61),
        at(75, 61),
        (179.9999, 10.0),
        (200.0, 0.0),
    ]
    return [
        {"grid_id": FIRST_ID + n, "lon": lon, "lat": lat}
        for n, (lon, lat) in enumerate(positions)
    ]


def location_lines():
    csv_lines = [
        "1,10.0,50.0",
        "2,10.001,50.001\r",
        "2,10.001,50.001",
        '"2" , "1.0003e1",+50.',
        "3,.5,-0.0",
        "3,0.5,0",
        "+4,10,50",
        "-5,180,-85",
    ]
    csv_lines += [
        None,
        "",
        "  \r",
        "6;10;50",
        "6,10",
        "6,10,50,",
        '"6,1",10,50',
        ",,",
        '6,"",50',
        "6,NaN,50",
        "6,1d,50",
        "6,0x1p3,50",
        "6.0,10,50",
    ]
    csv_lines += [
        '6," 10",50',
        '6,""10"",50',
        "6,10,50\r\r",
        "6,\t10,50",
        "#6,10,50",
        "٦,10,50",
        "9223372036854775808,10,50",
        "6,1e999,50",
    ]
    csv_lines += [
        "6,10,85.0001",
        "sensor_id,lon,lat",
        "9223372036854775807,10.002,50",
        "6,10," + "5" * 20_000,
        "," * 30_000,
    ]
    return [
        {
            "line_id": FIRST_ID + n,
            "file_name": "odd.csv",
            "line_no": n + 1,
            "line_text": text,
        }
        for n, text in enumerate(csv_lines)
    ]


VALID_POLYGONS = {
    "buffer inside a hole": [[box(20, 20, 60, 60), box(28, 28, 52, 52)]],
    "island in a hole": [
        [box(-12, -9, -2, -1), box(-10, -8, -4, -2)[::-1]],
        [box(-8, -6, -6, -4)],
    ],
    "comb": [
        [
            make_ring(
                (-20, 8),
                *[
                    (x + dx, y)
                    for x in range(-20, 20, 2)
                    for dx, y in ((0, 1), (0.7, 1), (0.7, 7), (2, 7))
                ],
                (20, 8),
            )
        ]
    ],
    "corner on a sensor": [[box(0, 0, 15, 2)]],
    "opposite corner on a sensor": [[box(-15, -2, 0, 0)[::-1]]],
    "many vertices": [
        [make_star_ring(-25, 0, 18, 700), make_star_ring(-25, 0, 5, 200)]
    ],
    "hole touches shell": [[box(1, -6, 5, -2), make_ring((1, -4), (3, -5), (3, -3))]],
    "parts touch twice": [
        [make_ring((6, -6), (8, -6), (7, -5), (8, -4), (6, -4))],
        [box(8, -6, 9, -4)],
    ],
    "repeated vertices": [[make_ring((1, 1), (1, 1), (2, 1), (2, 2), (2, 2))]],
    "covers the town": [[box(-150, -40, 150, 70)]],
    "empty": [],
    "empty part": [[]],
}
INVALID_POLYGONS = {
    "bow tie": [[make_ring((0, 0), (2, 2), (2, 0), (0, 2))]],
    "open": [[box(0, 0, 2, 2)[:-1]]],
    "spike": [[make_ring((0, 0), (2, 0), (2, 2), (4, 4), (2, 2), (0, 2))]],
    "touches itself": [[make_ring((0, 0), (4, 0), (4, 4), (2, 0), (0, 4))]],
    "no area": [[make_ring((0, 0), (1, 0), (2, 0))]],
    "one vertex": [[[at(0, 0)]]],
    "hole outside": [[box(0, 0, 2, 2), box(3, 3, 4, 4)]],
    "hole across the shell": [[box(0, 0, 2, 2), box(1, 1, 4, 4)]],
    "hole leaves through corners": [
        [box(0, 0, 2, 2), make_ring((2, 0), (3, 1), (2, 2), (1, 1))]
    ],
    "hole in a hole": [[box(0, 0, 9, 9), box(1, 1, 8, 8), box(2, 2, 3, 3)]],
    "interior cut": [[box(0, 0, 4, 4), make_ring((0, 2), (2, 1), (4, 2), (2, 3))]],
    "parts overlap": [[box(0, 0, 2, 2)], [box(1, 0, 3, 2)]],
    "part in a part": [[box(0, 0, 9, 9)], [box(1, 1, 3, 2)]],
    "parts share an edge": [[box(0, 0, 2, 2)], [box(2, 0, 4, 2)]],
    "not a number": [[[at(0, 0), at(2, 0), (NAN, 50.0), at(2, 2), at(0, 0)]]],
    "at the pole": [[[(0.0, 90.0)] * 4]],
}


def map_polygons():
    shapes = [
        *VALID_POLYGONS.values(),
        *INVALID_POLYGONS.values(),
        *[[[box(2, 2, 6, 5)]]] * 4,
    ]
    rows = [
        {
            "landuse": "meadow",
            "wkb_geometry": to_wkb("polygon", parts, "<>"[n % 2], srid=n % 3 == 0),
        }
        for n, parts in enumerate(shapes)
    ]
    rows[9]["landuse"] = "farmland"
    valid_wkb = to_wkb("polygon", [[box(0, 0, 1, 1)]])
    corrupt_blobs = (
        None,
        b"",
        valid_wkb[:-3],
        valid_wkb + b"\0",
        b"\2" + valid_wkb[1:],
        valid_wkb[:5] + b"\xff" * 4,
        to_wkb("line", [[box(0, 0, 1, 1)]]),
    )
    rows += [{"landuse": "meadow", "wkb_geometry": blob} for blob in corrupt_blobs]
    rows += [
        {
            "building": "shed",
            "amenity": "school",
            "wkb_geometry": to_wkb("polygon", [[box(n, 61, n + 0.5, 62)]]),
        }
        for n in range(55, 85)
    ]
    rows += [
        {
            "tourism": "park",
            "wkb_geometry": to_wkb(
                "polygon", VALID_POLYGONS["covers the town"] if n == 0 else []
            ),
        }
        for n in range(31)
    ]
    rows += [
        {
            "natural_tag": "plain",
            "amenity": "everything",
            "wkb_geometry": to_wkb(
                "polygon", [[make_rectangle(7.0, 48.0, 12.0, 51.5)]], single=True
            ),
        }
    ]
    districts = (
        [[make_ring((-9, -9), (3, -9), (0, 0), (5, 9), (-9, 9))]],
        [[make_ring((3, -9), (50, -9), (50, 45), (5, 9), (0, 0)), box(8, 0, 12, 4)]],
    )
    return rows + [
        {"boundary": "administrative", "wkb_geometry": to_wkb("polygon", parts)}
        for parts in (*districts, VALID_POLYGONS["comb"])
    ]


def map_lines():
    def make_road(highway, *linestrings, **wkb_options):
        return {
            "highway": highway,
            "wkb_geometry": to_wkb(
                "line",
                [[[at(*vertex) for vertex in line]] for line in linestrings],
                **wkb_options,
            ),
        }

    rows = [
        make_road("residential", [(x, y) for x in range(-12, 13, 3)])
        for y in range(-6, 7, 2)
    ]
    rows += [
        make_road("residential", [(x, y) for y in range(-6, 7, 2)], order=">")
        for x in range(-12, 13, 3)
    ]
    rows += [
        make_road("primary", [(3, -9), (0, 0), (5, 9)]),
        make_road("primary", [(3, -9), (0, 0), (5, 9)], single=True, srid=True),
        make_road("secondary", [(5, 9), (0, 0), (3, -9)]),
        make_road(
            "residential", [(-20, 1), (20, 1), (20, 1), (-20, 1)], [(70, 70), (71, 71)]
        ),
        make_road("motorway", [(-400, -202), (400, 195)]),
        make_road("trunk", [(x / 10, 3 + math.sin(x / 7)) for x in range(-300, 300)]),
        make_road("residential", [(0, 0), (0, 0)]),
        make_road("residential", [(0, 0), (1, 1)], []),
        make_road("primary"),
        make_road("primary", []),
    ]
    rows += [make_road("track", [(200 + n, 0), (201 + n, 0)]) for n in range(60)]
    rows += [
        {**make_road(None, [(n / 4, -8), (n / 3, 8)]), "waterway": value}
        for value in EDGE_CASE_STRINGS
        for n in range(31)
    ]
    hstore_strings = [
        '"a\\"b"=>"x=>\\\\,\n","k"=>"1","k"=>"2","y"=>"yes",""=>""',
        '"k"=>"1",',
        '"k"=>"1", "j"=>"2"',
        'x"k"=>"1"',
        '"k"=>"1"\n',
        "",
    ]
    rows += [
        {**make_road(None, [(300, n), (301, n)]), "other_tags": text}
        for text in hstore_strings
        for n in range(31)
    ]
    return rows + [
        {
            **make_road(None, [(300, 0), (302, 0)]),
            "other_tags": '"k"=>"1","note"=>"' + 'long \\" ' * 9000 + '"',
        }
    ]


def map_points():
    buffer_ring = make_buffer_ring(*at(0, 0), 500)
    multipoints = [[at(n - 15, n % 7 - 3)] for n in range(31)]
    multipoints += [
        [at(0, 0), at(0.1, 0), at(50, 0)],
        [at(-30, 0), at(30, 0)],
        [],
        [(NAN, 50.0)],
    ]
    multipoints += [
        [tuple(at(0, 0) + ((buffer_ring[3] + buffer_ring[4]) / 2 - at(0, 0)) * factor)]
        for factor in (0.99999, 1.00001)
    ]
    return [
        {
            "highway": "stop",
            "wkb_geometry": to_wkb("point", [[[point]] for point in points]),
        }
        for points in multipoints
    ]


def map_edits():
    def make_edit(
        edit_id_offset, minute, edit_kind, geom_type, fid_offset, wkb_hex=None, **tags
    ):
        edited_at = START_TIME + timedelta(minutes=minute)
        return dict(
            edit_id=FIRST_ID + edit_id_offset,
            edited_at=edited_at,
            edit_kind=edit_kind,
            geom_type=geom_type,
            ogc_fid=FIRST_ID + fid_offset,
            wkb_hex=wkb_hex,
            **tags,
        )

    polygon_hex = to_wkb("polygon", [[box(101, 1, 102, 2)]]).hex()
    point_hex = to_wkb("point", [[[at(140, 0)]]]).hex()
    edits = [
        make_edit(0, 5, "create", "polygon", 900, polygon_hex, building="shed"),
        make_edit(1, 9, "delete", "line", 86),
        make_edit(2, 3, "modify", "line", 86, waterway=""),
        make_edit(3, 4, "delete", "point", 1),
        make_edit(
            4,
            4,
            "Delete",
            "point",
            1,
            point_hex.upper(),
            highway="stop",
            building="shed",
        ),
        make_edit(5, 1, "modify", "point", 15, point_hex[1:], highway="stop"),
        make_edit(6, 1, "modify", "point", 16, "zz" + point_hex[2:], highway="stop"),
        make_edit(7, 1, "create", "relation", 1, point_hex),
        make_edit(8, 3000, "delete", "polygon", 901),
    ]
    return edits + edits[:2]


def readings():
    rng = np.random.default_rng(2)

    def make_reading(sensor_id, minutes, pm25, delay_minutes=1):
        observed_at = START_TIME + timedelta(minutes=minutes)
        return {
            "sensor_id": sensor_id,
            "observed_at": observed_at,
            "received_at": observed_at + timedelta(minutes=delay_minutes),
            "pm25": pm25,
        }

    sensor_hours = [
        (row["sensor_id"], hour)
        for row in make_sensors()
        for hour in range(30)
        if rng.random() < 0.9
    ]
    rows = [
        make_reading(sensor_id, 60 * hour + 7, float(rng.integers(0, 45)))
        for sensor_id, hour in sensor_hours
    ]
    series = [5, 90, 5, None, NAN, -1, 1000.5, 1000, 5, *[7] * 7, 0.0, *[40] * 6, 400]
    rows += [make_reading(1, 48 * step, value) for step, value in enumerate(series)]
    rows += [
        make_reading(2, minutes, 50.0)
        for minutes in (0, 120, 240, 360.0001, 400, 660, 960, 960, 961)
    ]
    rows += [
        make_reading(2, 960, 51.0),
        make_reading(2, 1500, 9.0, 1440),
        make_reading(2, 1501, 9.0, 1440.001),
        make_reading(2, 120, 50.0, 3000),
    ]
    return rows + [
        make_reading(FIRST_ID + 1, 2000 + step / 4, float(step // 1100 * 30))
        for step in range(3000)
    ]


def write_sample_with_edge_cases(sample_dir: Path, out_dir: Path) -> None:
    layers = {
        "map_points": map_points(),
        "map_lines": map_lines(),
        "map_polygons": map_polygons(),
    }
    edge_cases_by_table = {
        **{
            name: [{"ogc_fid": FIRST_ID + n, **row} for n, row in enumerate(rows)]
            for name, rows in layers.items()
        },
        "sensor_locations": make_sensors(),
        "extra_locations": make_extra_sensors(),
        "grid_points": grid_points(),
        "location_lines": location_lines(),
        "map_edits": map_edits(),
        "pm25_readings": readings(),
    }
    for name, rows in edge_cases_by_table.items():
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)]),
            out_dir / f"{name}.parquet",
        )
