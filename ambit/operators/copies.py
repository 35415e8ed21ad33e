"""Deduplication of shapes that were imported more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, sha2, unhex

from ambit.functions import geometry
from ambit.functions.sql import aggregate, derive_columns
from ambit.operators.joins import balanced_join
from ambit.sources.scratch import materialize

# Sample one in this many shapes, which is enough to detect groups of a few hundred duplicates or more.
# Smaller groups may be missed; their rows are then processed individually, with the same result.
SHAPES_PER_SAMPLE = 64
MIN_SAMPLES_PER_DUPLICATE_GROUP = 3


def merge_copies(shapes: DataFrame) -> DataFrame:
    """Deduplicate large groups of rows that differ only in `ogc_fid`, adding `n_copies` as a row weight.

    Groups are detected by bounding box, which avoids shuffling the geometry of all other shapes.
    Empty shapes may be dropped.
    """
    hashed = derive_columns(
        shapes.filter("n_vertices > 0"),
        box_digest=f"xxhash64({', '.join(geometry.BBOX_COLUMNS)})",
    )
    sampled = hashed.filter(f"xxhash64(ogc_fid) % {SHAPES_PER_SAMPLE} = 0")
    duplicate_keys = aggregate(
        sampled, ["box_digest"], n="count(*)", several="min(ogc_fid) < max(ogc_fid)"
    )
    duplicate_keys = duplicate_keys.filter(
        f"several AND n >= {MIN_SAMPLES_PER_DUPLICATE_GROUP}"
    ).select("box_digest")
    if duplicate_keys.isEmpty():
        return derive_columns(shapes, n_copies="1L")
    duplicate_keys = materialize(duplicate_keys)
    candidates, unmatched = (
        balanced_join(hashed, duplicate_keys, ["box_digest"], how)
        for how in ("left_semi", "left_anti")
    )
    deduplicated = aggregate(
        candidates,
        candidates.drop("ogc_fid").columns,
        ogc_fid="min(ogc_fid)",
        n_copies="count(*)",
    )
    return (
        derive_columns(unmatched, n_copies="1L")
        .unionByName(materialize(deduplicated))
        .drop("box_digest")
    )


def with_duplicate_groups(
    shapes: DataFrame, match_columns: Sequence[str], *columns: str
) -> DataFrame:
    """Return `columns` and `ogc_fid` with the lowest id (`kept_fid`) and size (`n_copies`) of each row's duplicate group.

    Duplicates have the same vertices and `match_columns`. They are compared by a SHA-256 digest of a
    canonical encoding, so only the digests are grouped.
    """
    normalized_parts = geometry.map_coordinates(
        "parts", lambda x: f"{x} + 0D", lambda y: f"{y} + 0D"
    )
    encoded_attributes = expr(f"binary(to_json(struct({', '.join(match_columns)})))")
    digest = unhex(
        sha2(
            concat(encoded_attributes, geometry.to_wkb("geom_type", normalized_parts)),
            256,
        )
    )
    digests = materialize(shapes.select("ogc_fid", *columns, digest.alias("digest")))
    groups = aggregate(digests, ["digest"], lowest="min(ogc_fid)", n="count(*)").filter(
        "n > 1"
    )
    return balanced_join(digests, groups, ["digest"], "left").selectExpr(
        *columns,
        "ogc_fid",
        "coalesce(lowest, ogc_fid) AS kept_fid",
        "coalesce(n, 1) AS n_copies",
    )
