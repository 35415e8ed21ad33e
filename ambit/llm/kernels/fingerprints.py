"""SimHash fingerprints and near-duplicate search by simultaneous traversal of two binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_digest

from ambit.kernels.graph import component_roots
from ambit.kernels.shapes import parent_indices
from ambit.llm.kernels.batches import run_offsets, segment_sums, rebatch_by_key

BITS = 64
# Small enough that per-batch vote counts fit in 16 bits.
SHINGLE_BATCH_SIZE = 1 << 15
NODE_PAIR_BATCH_SIZE = 1 << 16


def simhashes(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Compute each text's SimHash as the bitwise majority vote of the XXH64 hashes of its word shingles."""
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_numpy(False)):
        # On bytes, lower() and split() only recognize A-Z and ASCII whitespace.
        words = (text or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = map(xxh64_digest, shingles, repeat(seed))
        votes = np.zeros(BITS, int)
        n_shingles = 0
        while hash_batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
            votes += bits.sum(0, np.uint16)
            n_shingles += len(bits)
        fingerprint_bits[row] = 2 * votes > n_shingles
    return pa.array(np.packbits(fingerprint_bits).view(">i8").astype(np.int64))


def error_budget(depth: int, max_distance: int) -> int:
    """Return the mismatches allowed in the first `depth` bits: 0 in the first of `max_distance + 1` blocks, then 1, etc."""
    return (depth * (max_distance + 1) - 1) // BITS


def cluster_fingerprints(
    keys: np.ndarray,
    fingerprint_ids: np.ndarray,
    node_pairs: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the lowest ID in each fingerprint's connected component, linking near-duplicates within the error budget.

    A trie node is a range of sorted, distinct `keys`. Each column of `node_pairs` holds the start and end
    of one node, followed by those of the same or a later node. The traversal is depth-first over bounded
    batches of pairs, so memory use does not depend on the number of matches. Pairs whose keys are all
    already connected are pruned, which skips most comparisons in a dense cluster.
    """

    @cache
    def get_bit_prefix_sums(depth: int) -> np.ndarray:
        bit = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
        return np.cumulative_sum(bit, dtype=np.int32, include_initial=True)

    roots = np.arange(fingerprint_ids.max() + 1)
    labels = fingerprint_ids
    run_ids = np.arange(len(keys))
    stack = [
        (0, np.vstack([node_pairs, np.zeros_like(node_pairs[0])]).astype(np.int32))
    ]
    while stack:
        depth, pairs = stack.pop()
        internally_connected = (run_ids[pairs[0]] == run_ids[pairs[1] - 1]) & (
            run_ids[pairs[2]] == run_ids[pairs[3] - 1]
        )
        pairs = pairs[:, ~internally_connected | (labels[pairs[0]] != labels[pairs[2]])]
        # Once both nodes hold a single key the tries no longer branch, so compare all remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a = pairs[0, is_leaf_pair]
        b = pairs[2, is_leaf_pair]
        if (is_match := np.bitwise_count(keys[a] ^ keys[b]) <= max_distance).any():
            roots = component_roots(
                len(roots), labels[a[is_match]], labels[b[is_match]]
            )[roots]
            run_ids = parent_indices(run_offsets(labels := roots[fingerprint_ids]))
        if is_leaf_pair.all():
            continue
        a_start, a_end, b_start, b_end, mismatches = pairs[:, ~is_leaf_pair]
        prefix_sums = get_bit_prefix_sums(depth)
        a_bounds = (a_start, a_end - prefix_sums[a_end] + prefix_sums[a_start], a_end)
        b_bounds = (b_start, b_end - prefix_sums[b_end] + prefix_sums[b_start], b_end)
        pairs = np.hstack(
            [
                [*a_bounds[i : i + 2], *b_bounds[j : j + 2], mismatches + (i ^ j)]
                for i in (0, 1)
                for j in (0, 1)
            ]
        )
        is_valid = (
            (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[0] <= pairs[2])
        )
        pairs = pairs[:, is_valid & (pairs[4] <= error_budget(depth + 1, max_distance))]
        # Visit the pairs with the fewest mismatches first, since they connect the most keys.
        pairs = pairs[:, np.argsort(-pairs[4].astype(np.int8), kind="stable")]
        for start in range(0, pairs.shape[1], NODE_PAIR_BATCH_SIZE):
            stack.append((depth + 1, pairs[:, start : start + NODE_PAIR_BATCH_SIZE]))
    return roots


def spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of edges (a, b) that span the near-duplicate clusters, with at most one edge per fingerprint.

    Input rows (job, side, key, fingerprint) must be sorted by job. Within a job, side 0 is compared with
    side 1, or with itself if side 1 is empty.
    """
    for table in rebatch_by_key(batches, "job"):
        jobs = table["job"].to_numpy()
        sides = table["side"].to_numpy()
        keys = table["key"].to_numpy().view(np.uint64)
        order = np.lexsort((keys, sides, jobs))
        offsets = run_offsets(jobs)
        starts, ends = offsets[:-1], offsets[1:]
        side_splits = ends - segment_sums(sides, offsets)
        node_pairs = np.array(
            [
                starts,
                side_splits,
                np.where(side_splits < ends, side_splits, starts),
                ends,
            ]
        )
        fingerprints, fingerprint_ids = np.unique(
            table["fingerprint"].to_numpy()[order], return_inverse=True
        )
        roots = cluster_fingerprints(
            keys[order], fingerprint_ids, node_pairs, max_distance
        )
        is_non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )
