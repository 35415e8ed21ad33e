"""The sequential step of spatial thinning, applied to the sensors of a single map tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def surely_kept(sensors: pa.Table, radius: float, sphere_radius: float) -> pa.Table:
    """Return the sensors that thinning retains regardless of the outcome in other tiles.

    Sensors are processed in `sensor_id` order. One from another tile (`at_home` is false) may or may not be
    retained, so later sensors near it are marked uncertain. One flagged `hides_more` represents later sensors
    within `radius` that are omitted from the input, so its uncertainty extends to twice the radius.
    """
    sensors = sensors.sort_by("lat")
    lon, lat, in_tile, has_omitted = (
        sensors[name].to_numpy() for name in ("lon", "lat", "at_home", "hides_more")
    )
    lat_margin = np.degrees(2.01 * radius / sphere_radius)
    starts = np.searchsorted(lat, lat - lat_margin)
    stops = np.searchsorted(lat, lat + lat_margin)
    cos_lat = np.cos(np.radians(lat))
    retained, dropped, uncertain = np.zeros((3, len(sensors)), bool)
    for row in np.argsort(sensors["sensor_id"].to_numpy()):
        if dropped[row] and not has_omitted[row]:
            continue
        band = slice(starts[row], stops[row])
        hav_lat, hav_lon = (
            np.sin(np.radians(axis[band] - axis[row]) / 2) ** 2 for axis in (lat, lon)
        )
        dist = (
            2
            * sphere_radius
            * np.arcsin(
                np.sqrt(np.minimum(hav_lat + cos_lat[row] * cos_lat[band] * hav_lon, 1))
            )
        )
        if not dropped[row]:
            retained[row] = in_tile[row] and not uncertain[row]
            (dropped if retained[row] else uncertain)[band] |= dist <= radius
        if has_omitted[row]:
            uncertain[band] |= dist <= 2 * radius
    return sensors.filter(retained).select(["sensor_id", "lon", "lat"])
