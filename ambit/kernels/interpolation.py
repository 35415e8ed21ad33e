"""Inverse distance weighting (IDW) sums per target block, computed as a weight matrix times an hourly value matrix."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from ambit.functions.sphere import MEAN_RADIUS
from ambit.kernels.shapes import parent_indices, unnest
from ambit.kernels.vectors import as_lists

SOURCE_BATCH_SIZE = 256


def sum_column_names(powers: Sequence[int]) -> list[str]:
    weighted = (
        f"{name}_{power}"
        for power in dict.fromkeys(powers)
        for name in ("weight", "total")
    )
    return ["n_sensors", "n_here", "total_here", *weighted]


def sums_by_block(
    batches: Iterator[pa.RecordBatch],
    kept: Sequence[str],
    radius: float,
    powers: Sequence[int],
    n_slots: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the IDW sums for each block and week, along with the target columns listed in `kept`.

    Each block's targets must arrive first and are buffered. Its sources must follow, grouped by week, and are streamed.
    """
    for (_, is_source, week), group in groupby(
        _iter_keyed_batches(batches), itemgetter(0)
    ):
        chunks = map(itemgetter(1), group)
        if not is_source:
            targets = pa.concat_batches([chunk.select(kept) for chunk in chunks])
            continue
        sums = np.zeros((len(sum_column_names(powers)), len(targets), n_slots))
        for sources in chunks:
            for total, term in zip(
                sums, _iter_sum_terms(targets, sources, radius, powers, n_slots)
            ):
                total += term
        columns = [
            *targets.columns,
            pa.array(np.full(len(targets), week)),
            *map(as_lists, sums),
        ]
        yield pa.record_batch(columns, names=[*kept, "week", *sum_column_names(powers)])


def _iter_keyed_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, chunk) pairs of up to `SOURCE_BATCH_SIZE` consecutive rows sharing (site_block, is_source, week)."""
    for batch in batches:
        key_columns = ("site_block", "is_source", "week")
        keys = np.column_stack(
            [
                batch[name].cast(pa.int64()).fill_null(0).to_numpy()
                for name in key_columns
            ]
        )
        for run_start, run_end in pairwise(
            [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(batch)]
        ):
            for start in range(run_start, run_end, SOURCE_BATCH_SIZE):
                yield tuple(keys[run_start]), batch[
                    start : min(start + SOURCE_BATCH_SIZE, run_end)
                ]


def _iter_sum_terms(
    targets: pa.RecordBatch,
    sources: pa.RecordBatch,
    radius: float,
    powers: Sequence[int],
    n_slots: int,
) -> Iterator[np.ndarray]:
    """Yield the contribution of `sources` to each sum as a (target, slot) matrix, in `sum_column_names` order."""
    offsets, slots = unnest(sources["slots"])
    counts, totals = np.zeros((2, len(sources), n_slots))
    for dense, name in ((counts, "counts"), (totals, "totals")):
        dense[parent_indices(offsets), slots.to_numpy()] = unnest(sources[name])[
            1
        ].to_numpy()
    lon, lat = (targets[axis].to_numpy()[:, None] for axis in ("lon", "lat"))
    source_lon, source_lat = (sources[axis].to_numpy() for axis in ("lon", "lat"))
    hav_lat, hav_lon = (
        np.sin(np.radians(delta) * 0.5) ** 2
        for delta in (source_lat - lat, source_lon - lon)
    )
    haversine = (
        hav_lat + np.cos(np.radians(lat)) * np.cos(np.radians(source_lat)) * hav_lon
    )
    distances = 2 * MEAN_RADIUS * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
    in_radius = distances <= radius
    colocated = (lon == source_lon) & (lat == source_lat)

    yield in_radius.astype(float) @ counts
    source_mask = colocated.any(0)
    yield from (
        colocated[:, source_mask].astype(float) @ values[source_mask]
        for values in (counts, totals)
    )
    for power in dict.fromkeys(powers):
        weights = (in_radius & ~colocated) / np.maximum(distances, 1) ** power
        yield from (weights @ counts, weights @ totals)
