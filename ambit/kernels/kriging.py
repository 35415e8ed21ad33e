"""Ordinary kriging for a batch of target locations, each with its own small set of neighbouring sensors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ambit.kernels.shapes import unnest


def semivariance(
    distance: np.ndarray, range_m: np.ndarray | float, spatial_share: np.ndarray | float
) -> np.ndarray:
    """Evaluate the exponential variogram for two distinct measurements, as a fraction of the total variance."""
    return 1 - spatial_share * np.exp(-distance / range_m)


def krige(
    neighbours: pa.Array, range_m: float, spatial_share: float, sphere_radius: float
) -> pa.Array:
    """Compute `estimate` and `variance_share` from equal-length lists of sensors (distance, lon, lat, level)."""
    _, sensors = unnest(neighbours)
    distance, lon, lat, level = (
        sensors.field(name).to_numpy().reshape(len(neighbours), -1)
        for name in ("distance", "lon", "lat", "level")
    )
    lon = np.radians(lon)[..., None]
    lat = np.radians(lat)[..., None]
    n = level.shape[1]
    haversine = (
        np.sin((lat - lat.mT) / 2) ** 2
        + np.cos(lat) * np.cos(lat).mT * np.sin((lon - lon.mT) / 2) ** 2
    )
    pairwise_dist = 2 * sphere_radius * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

    # The last row and column constrain the weights to sum to 1.
    lhs = np.ones((len(level), n + 1, n + 1))
    rhs = np.ones((len(level), n + 1))
    lhs[:, :n, :n], rhs[:, :n] = (
        semivariance(lag, range_m, spatial_share) for lag in (pairwise_dist, distance)
    )
    weights = np.linalg.solve(lhs * (1 - np.eye(n + 1)), rhs[..., None])[..., 0]
    columns = {
        "estimate": np.vecdot(weights[:, :n], level),
        "variance_share": np.vecdot(weights, rhs),
    }
    return pa.record_batch(columns).to_struct_array()
