"""Deduplicate locations by position so that spatial operations run once per distinct position."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate, quoted
from ambit.operators.joins import balanced_join, estimate_table_bytes
from ambit.settings import get_setting
from ambit.sources.scratch import materialize

POSITION = ("lon", "lat")

_SINGLE_LOCATION_COLUMN = "lone_location"


def distinct_positions(locations: DataFrame) -> DataFrame:
    return locations.select(*POSITION).distinct()


def distinct_sites(locations: DataFrame) -> DataFrame:
    """Return distinct positions for large results. Callers must keep all returned columns until `expand_to_locations`.

    If `locations` is too large to broadcast, positions with a single location embed it as a struct column.
    Only locations that share a position then need joining, which avoids shuffling the results.
    """
    if estimate_table_bytes(locations) <= get_setting(
        locations.sparkSession, "broadcastBytes"
    ):
        return distinct_positions(locations)
    return aggregate(
        locations,
        POSITION,
        **{
            _SINGLE_LOCATION_COLUMN: f"if(count(*) = 1, first({_location_struct_sql(locations)}), NULL)"
        },
    )


def expand_to_locations(position_results: DataFrame, locations: DataFrame) -> DataFrame:
    """Replicate each position's rows for every location at that position."""
    if _SINGLE_LOCATION_COLUMN not in position_results.columns:
        return balanced_join(position_results, locations, POSITION, costly_left=True)
    shared_positions = materialize(
        aggregate(locations, POSITION, n="count(*)").filter("n > 1").drop("n")
    )
    colocated = balanced_join(locations, shared_positions, POSITION, "left_semi")
    colocated = materialize(
        colocated.selectExpr(
            *POSITION, f"{_location_struct_sql(locations)} AS sharing_location"
        )
    )
    attribute_columns = map(quoted, locations.drop(*POSITION).columns)
    return balanced_join(
        position_results, colocated, POSITION, "left", costly_left=True
    ).selectExpr(
        f"* EXCEPT ({_SINGLE_LOCATION_COLUMN}, sharing_location)",
        *(
            f"coalesce({_SINGLE_LOCATION_COLUMN}, sharing_location).{name} AS {name}"
            for name in attribute_columns
        ),
    )


def _location_struct_sql(locations: DataFrame) -> str:
    return f"struct({', '.join(map(quoted, locations.drop(*POSITION).columns or POSITION))})"


def left_join_to_locations(
    position_results: DataFrame, locations: DataFrame
) -> DataFrame:
    """Left join `locations` to per-position results on all common columns, with nulls for unmatched locations."""
    join_keys = [name for name in locations.columns if name in position_results.columns]
    all_positions = (
        locations.select(join_keys).distinct().join(position_results, join_keys, "left")
    )
    return balanced_join(all_positions, locations, join_keys, costly_left=True)
