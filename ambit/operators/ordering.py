"""Order-dependent operations that do not require a whole group to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ambit.functions.sql import aggregate, derive_columns
from ambit.operators.joins import default_partition_count
from ambit.sources.scratch import materialize


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row that minimizes the `order_by` expression for each key, using map-side partial aggregation."""
    return _select_row_per_key(df, keys, "min_by", order_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    return _select_row_per_key(df, keys, "max_by", order_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_function: str, order_by: str
) -> DataFrame:
    value_columns = ", ".join(name for name in df.columns if name not in keys)
    selected = aggregate(
        df, keys, picked=f"{agg_function}(struct({value_columns}), {order_by})"
    )
    return selected.selectExpr(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def with_range_blocks(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by `order_by` and add the partition id as `block`.

    Blocks are roughly equal in size regardless of skew, so a window partitioned by block is safe
    where one partitioned by key is not.
    """
    return derive_columns(
        df.repartitionByRange(default_partition_count(df.sparkSession), *order_by),
        block="spark_partition_id()",
    )


def prefix_sum_sql(
    value_expr: str, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> str:
    """Return a window expression for the exclusive prefix sum. Use only for groups known to be small."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"sum({value_expr}) OVER ({partition_clause} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING) - {value_expr}"


def with_prefix_sum(
    df: DataFrame,
    output_column: str,
    value_expr: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of `value_expr` within each group, for groups of any size.

    Rows are range-partitioned into even blocks. Only the first group of a block can have rows in earlier
    blocks, so each block needs at most one offset.
    """
    blocks = materialize(with_range_blocks(df, *partition_by, *order_by))
    block_keys = ["block", *partition_by]
    block_totals = aggregate(blocks, block_keys, total=f"sum({value_expr})")
    block_offsets = (
        derive_columns(
            block_totals, carried=prefix_sum_sql("total", ["block"], partition_by)
        )
        .filter("carried != 0")
        .drop("total")
    )
    joined = blocks.join(broadcast(block_offsets), block_keys, "left")
    return joined.selectExpr(
        *df.columns,
        f"coalesce(carried, 0) + {prefix_sum_sql(value_expr, order_by, block_keys)} AS {output_column}",
    )
