"""SimHash near-duplicate detection using a binary trie self-join over 64-bit document fingerprints.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its prefixes
exceeds the error budget. To prune early, the budget grows with depth. Treat the bits as a ring of
k + 1 blocks: if at most k bits differ, there is a starting block from which the first j blocks contain
fewer than j differences, for every j. Building one trie per starting block therefore misses no close pair.

Spark traverses the upper levels of the tries, until a node pair is small enough to finish in a single task.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame

from ambit.functions.sql import aggregate, derive_columns
from ambit.llm.kernels.fingerprints import BITS, error_budget, simhashes, spanning_links
from ambit.llm.rows import DOCUMENT_KEY, pack_documents
from ambit.llm.text import map_texts
from ambit.operators.components import with_component_aggregates
from ambit.operators.joins import balanced_join, default_partition_count
from ambit.sources.scratch import materialize
from ambit.sources.tables import union_all

# Node pairs with more fingerprints than this are split, `BITS_PER_STEP` bits at a time. Neither affects the results.
FINGERPRINTS_PER_JOB = 100_000
BITS_PER_STEP = 4


def simhash(text_col: str = "text", shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the shingle hashes, including duplicates, so a tie gives 0. A text with fewer than
    `shingle_words` words is a single shingle, and a null or empty text has the fingerprint 0.
    """
    return map_texts(
        partial(simhashes, shingle_words=shingle_words, seed=seed), "bigint", text_col
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, `fingerprint` and `component_id` for each row of `docs` (doc_id, text), including duplicates.

    Fingerprints within Hamming distance `max_distance` are linked, including those of empty texts.
    `component_id` is the smallest id in the connected component, and is null only if all its ids are null.
    """
    groups = _groups(docs, shingle_words, max_distance)
    return groups.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id (nulls last) in each of the `near_duplicate_groups`.

    Ties on id are broken by content hash. Exact duplicates are reduced to a single row.
    """
    canonical_keys = (
        _groups(docs, shingle_words, max_distance).filter("key = first").select("key")
    )
    ranked = derive_columns(
        pack_documents(docs),
        copy="row_number() OVER (PARTITION BY key ORDER BY xxhash64(string(row)))",
    )
    return (
        ranked.filter("copy = 1")
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key` and `fingerprint`, and the key of its group's canonical document as `first`."""
    keyed_docs = docs.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    fingerprints = materialize(
        keyed_docs.select("key", simhash("text", shingle_words).alias("fingerprint"))
    )
    min_key_expr = "min(struct(key.doc_id IS NULL AS nameless, key)).key"
    unique_fingerprints = materialize(
        aggregate(fingerprints, ["fingerprint"], key=min_key_expr, n_rows="count(*)")
    )
    edges = materialize(
        find_fingerprint_links(unique_fingerprints.select("fingerprint"), max_distance)
    )

    # Most documents are singletons, so exclude them from the connected components passes.
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS fingerprint", "true AS linked"
    ).distinct()
    vertices = (
        unique_fingerprints.join(endpoints, "fingerprint", "left")
        .filter("linked OR n_rows > 1")
        .select("fingerprint", "key")
    )
    canonical_keys = materialize(
        with_component_aggregates(
            vertices, "fingerprint", edges, first=min_key_expr
        ).drop("key")
    )
    joined = balanced_join(fingerprints, canonical_keys, ["fingerprint"], "left")
    return joined.selectExpr("key", "fingerprint", "coalesce(first, key) AS first")


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, job_size: int = FINGERPRINTS_PER_JOB
) -> DataFrame:
    """Find edges (a, b) between distinct fingerprints, with the same components as all pairs within `max_distance`."""
    if not 0 <= max_distance < BITS or job_size < 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and job_size at least 2"
        )
    rotations = [
        block * BITS // (max_distance + 1) for block in range(max_distance + 1)
    ]
    entries = derive_columns(
        fingerprints, turn=f"explode(array({', '.join(map(str, rotations))}))"
    )
    entries = derive_columns(
        entries,
        key=f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {BITS} - turn)",
    )

    # The error budget is zero in the first block, so at this depth each node is paired only with itself.
    depth = BITS // (max_distance + 1)
    pairs = _node_sizes(entries, depth).selectExpr(
        "turn", "node AS a", "node AS b", "size"
    )
    jobs = []
    for level in count():
        pairs = materialize(
            derive_columns(
                pairs, job=f"monotonically_increasing_id() * {BITS} + {level}"
            )
        )
        small_pairs = pairs.filter(f"size BETWEEN 2 AND {job_size}")
        large_pairs = pairs.filter(f"size > {job_size}")
        node_entries = derive_columns(entries, node=_node_prefix(depth))
        jobs.append(
            balanced_join(
                node_entries, _explode_pair_nodes(small_pairs), ["turn", "node"]
            ).select("job", "side", "key", "fingerprint")
        )
        if large_pairs.isEmpty():
            break
        nodes_to_split = (
            _explode_pair_nodes(large_pairs).select("turn", "node").distinct()
        )
        entries = materialize(
            balanced_join(
                node_entries, nodes_to_split, ["turn", "node"], "left_semi"
            ).drop("node")
        )
        step = min(BITS_PER_STEP, BITS - depth)
        depth += step
        pairs = _child_pairs(
            large_pairs,
            materialize(_node_sizes(entries, depth)),
            step,
            error_budget(depth, max_distance),
        )

    partitioned = (
        union_all(jobs)
        .repartition(default_partition_count(fingerprints.sparkSession), "job")
        .sortWithinPartitions("job")
    )
    return partitioned.mapInArrow(
        partial(spanning_links, max_distance=max_distance), "a bigint, b bigint"
    )


def _node_prefix(depth: int) -> str:
    return f"shiftrightunsigned(key, {BITS - depth})"


def _node_sizes(entries: DataFrame, depth: int) -> DataFrame:
    return aggregate(
        entries, ["turn", f"{_node_prefix(depth)} AS node"], size="count(*)"
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "turn", "job", "posexplode(array_distinct(array(a, b))) AS (side, node)"
    )


def _child_pairs(
    pairs: DataFrame, children: DataFrame, step: int, max_errors: int
) -> DataFrame:
    """Return node pairs `step` bits deeper that differ in at most `max_errors` bits. Fan-out is at most 2^step per node."""
    for side in "ab":
        side_children = children.selectExpr(
            "turn",
            f"shiftrightunsigned(node, {step}) AS {side}",
            f"node AS {side}_child",
            f"size AS {side}_size",
        )
        pairs = balanced_join(pairs, side_children, ["turn", side])
    candidates = pairs.filter(
        f"(a != b OR a_child <= b_child) AND bit_count(a_child ^ b_child) <= {max_errors}"
    )
    size_expr = "a_size + if(a_child = b_child, 0, b_size) AS size"
    return candidates.selectExpr("turn", "a_child AS a", "b_child AS b", size_expr)
