"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate, derive_columns
from ambit.kernels.graph import local_leaders
from ambit.operators.joins import ROW_OVERHEAD_BYTES, balanced_join
from ambit.settings import get_setting
from ambit.sources.scratch import materialize, release

# Each edge adds at most two rows of two bigints to the label table.
_LABEL_BYTES_PER_LINK = 2 * (ROW_OVERHEAD_BYTES + 16)


def with_component_aggregates(
    df: DataFrame, node_column: str, edges: DataFrame, **agg_exprs: str
) -> DataFrame:
    """Add aggregates over each row's connected component, where `edges` (a, b) connect values of `node_column`.

    The graph is contracted iteratively. Each task merges the nodes connected by the edges in its
    partition, and the edges between merged nodes go to the next iteration, so the graph shrinks by a
    steady factor regardless of its diameter.
    """
    df = derive_columns(df, component=node_column)
    edges = materialize(edges.filter("a != b").select("a", "b"))
    for seed in count(1):
        if not (n_edges := edges.count()):
            break
        to_release = df, edges, (labels := _compute_component_labels(edges, seed))
        relabel = partial(
            _relabel_nodes, leaders=labels, leader_bytes=n_edges * _LABEL_BYTES_PER_LINK
        )
        df = materialize(relabel(df, "component"))
        contracted_edges = relabel(relabel(edges, "a"), "b").filter("a != b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        release(*to_release)
    return balanced_join(
        df, aggregate(df, ["component"], **agg_exprs), ["component"]
    ).drop("component")


def _compute_component_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader` from its component. Rebalancing splits a high-degree node's edges across tasks."""
    directed_edges = edges.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    ).hint("rebalance", "a")
    label_partition = partial(
        local_leaders,
        edges_at_once=get_setting(edges.sparkSession, "rowsInMemory"),
        seed=seed,
    )
    local_labels = directed_edges.mapInArrow(
        label_partition, "node bigint, leader bigint"
    )
    return materialize(
        aggregate(
            local_labels, ["node"], leader=f"min_by(leader, xxhash64(leader, {seed}))"
        )
    )


def _relabel_nodes(
    rows: DataFrame, column: str, leaders: DataFrame, leader_bytes: int
) -> DataFrame:
    joined = balanced_join(
        rows, leaders.withColumnRenamed("node", column), [column], "left", leader_bytes
    )
    return joined.selectExpr(
        *rows.drop(column).columns, f"coalesce(leader, {column}) AS {column}"
    )
