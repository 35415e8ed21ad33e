"""Exact medians for groups of any size, with support for leave-one-out medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate, derive_columns
from ambit.operators.ordering import with_range_blocks
from ambit.sources.scratch import materialize

# Offsets from index n div 2 of the three middle values in a sorted group of size n.
_MIDDLE_OFFSETS = {"lower": -1, "middle": 0, "upper": 1}


def middle_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_values` and the three middle values of column `value` per key, using distributed ranking."""
    keys_sql = ", ".join(keys)
    blocks = materialize(
        with_range_blocks(
            aggregate(df, [*keys, "value"], copies="count(*)"), *keys, "value"
        )
    )
    block_offsets = derive_columns(
        aggregate(blocks, [*keys, "block"], n_here="sum(copies)"),
        n_values=f"sum(n_here) OVER (PARTITION BY {keys_sql})",
        n_before=f"sum(n_here) OVER (PARTITION BY {keys_sql} ORDER BY block) - n_here",
    )
    ranked = derive_columns(
        blocks.join(block_offsets, [*keys, "block"]),
        n_up_to=f"n_before + sum(copies) OVER (PARTITION BY {keys_sql}, block ORDER BY value)",
    )
    middle_exprs = {
        name: f"min(if(n_up_to > n_values div 2 + {offset}, value, NULL))"
        for name, offset in _MIDDLE_OFFSETS.items()
    }
    return aggregate(ranked, [*keys, "n_values"], **middle_exprs)


def middle_values_by_slot(
    df: DataFrame, keys: Sequence[str], small_groups: bool
) -> DataFrame:
    """Compute `middle_values` for each index (`slot`) of the equal-length arrays in `series`, ignoring nulls.

    Groups known to be small are sorted as arrays, which is much faster.
    """
    if not small_groups:
        values = df.selectExpr(*keys, "posexplode(series) AS (slot, value)").filter(
            "value IS NOT NULL"
        )
        return middle_values(values, [*keys, "slot"])
    sorted_values = (
        "sort_array(array_compact(transform(members, series -> series[slot])))"
    )
    slots = aggregate(df, keys, members="collect_list(series)").selectExpr(
        *keys,
        f"posexplode(transform(members[0], (unused, slot) -> {sorted_values})) AS (slot, sorted)",
    )
    middle_exprs = {
        name: f"get(sorted, int(size(sorted) div 2) + {offset})"
        for name, offset in _MIDDLE_OFFSETS.items()
    }
    return derive_columns(slots, n_values="bigint(size(sorted))", **middle_exprs).drop(
        "sorted"
    )


def leave_one_out_median(excluded_value: str) -> str:
    """Return a SQL expression for a group's median with one occurrence of `excluded_value` removed."""
    lower_median = f"if({excluded_value} <= lower, middle, lower)"
    upper_median = f"if({excluded_value} <= middle, upper, middle)"
    return (
        f"if(n_values % 2 = 0, {lower_median}, ({lower_median} + {upper_median}) / 2)"
    )


def exact_median(df: DataFrame, column: str) -> float | None:
    order_stats = middle_values(
        df.selectExpr("0 AS everything", f"{column} AS value"), ["everything"]
    )
    return order_stats.selectExpr(
        "max(if(n_values % 2 = 0, (lower + middle) / 2, middle))"
    ).first()[0]
