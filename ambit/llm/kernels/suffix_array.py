"""Find long token runs repeated across pages using a suffix array over the concatenated token streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ambit.kernels.graph import HASH_MULTIPLIER
from ambit.kernels.shapes import parent_indices
from ambit.llm.kernels.batches import list_values, sizes_to_offsets, rebatch_by_key


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    The last symbol must be unique. Prefix doubling ranks substrings of length 1, 2, 4, ... until all ranks
    are distinct. The same ranks are then reused to compute the LCP array, largest step first.
    """
    ranks = [np.unique_inverse(symbols).inverse_indices]
    while ranks[-1].max() < len(symbols) - 1:
        pairs = ranks[-1] * len(symbols) + np.roll(ranks[-1], -(1 << len(ranks) - 1))
        ranks.append(np.unique_inverse(pairs).inverse_indices)
    order = np.argsort(ranks.pop())
    lcp = np.zeros(len(symbols), int)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (rank[order[1:] + lcp[1:]] == rank[order[:-1] + lcp[1:]]) << level
    return order, lcp


def repeated_runs(
    batches: Iterator[pa.RecordBatch], min_run_chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield each page's `_shortest_runs` that may also occur on other pages.

    Input rows are token streams with `shard`, `host_pages`, `counted` and `divided`, sorted by shard. A run
    spans `first` to `end`, indexing only the page's candidate (`in_question`) tokens. `n_pages` is the number of
    counted pages containing the run, and `vote` is 1 for one occurrence per such page. If a host is split
    across shards, all its runs are emitted so that Spark can sum the votes by `digest`.
    """
    for pages in rebatch_by_key(batches, "shard"):
        tokens, offsets = list_values(pages["tokens"])
        # Tokens are non-negative, so unique negative sentinels stop matches from crossing page boundaries.
        symbols = np.insert(tokens, offsets[1:], -1 - np.arange(len(pages)))
        char_offsets, candidate_offsets = (
            sizes_to_offsets(np.insert(list_values(pages[name])[0], offsets[1:], 0))
            for name in ("sizes", "in_question")
        )
        offsets = offsets + np.arange(len(offsets))

        page_indices, starts, ends = _shortest_runs(
            char_offsets, offsets, min_run_chars
        )
        run_ids = _assign_run_ids(symbols, starts, ends - starts)
        votes = np.zeros(len(run_ids), np.int64)
        first_on_page = np.unique(
            run_ids * len(pages) + page_indices, return_index=True
        )[1]
        votes[first_on_page] = pages["counted"].to_numpy()[page_indices[first_on_page]]
        n_pages = np.bincount(run_ids, votes).astype(np.int64)[run_ids]

        first, end = (
            candidate_offsets[[starts, ends]] - candidate_offsets[offsets[page_indices]]
        )
        is_split = pages["divided"].to_numpy()[page_indices]
        selected = np.flatnonzero(
            np.where(
                is_split, (first < end) | (votes > 0), (first < end) & (n_pages > 1)
            )
        )
        columns = {
            "key": pages["key"].take(page_indices[selected]),
            "host_pages": pages["host_pages"].take(page_indices[selected]),
            "first": first[selected],
            "end": end[selected],
            "n_pages": n_pages[selected],
            "vote": votes[selected],
            "digest": pa.array(
                _hash_runs(symbols, starts[selected], (ends - starts)[selected]),
                mask=~is_split[selected],
            ),
        }
        yield from pa.table(columns).to_batches()


def _shortest_runs(
    char_offsets: np.ndarray, offsets: np.ndarray, min_chars: int
) -> np.ndarray:
    """Return the page, start and end of the shortest runs of at least `min_chars` starting or ending at each token.

    Any longer token span is fully covered by the runs it contains.
    """
    page_indices = parent_indices(offsets)
    positions = np.arange(offsets[-1])
    ends = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    starts = np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    backward_runs = np.array([page_indices, starts, positions + 1])[
        :, ends[starts] != positions + 1
    ]
    page_indices, starts, ends = runs = np.hstack(
        [[page_indices, positions, ends], backward_runs]
    )
    return runs[
        :, (offsets[page_indices] <= starts) & (ends < offsets[page_indices + 1])
    ]


def _assign_run_ids(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign the same id to identical runs, whose suffixes are adjacent in the suffix array."""
    order, lcp = suffix_array(symbols)
    ranks = np.argsort(order)[starts]
    intervals = np.zeros(len(starts), int)
    for length in np.unique(lengths):
        intervals[lengths == length] = np.cumsum(lcp < length)[ranks[lengths == length]]
    return np.unique_inverse(lengths * len(symbols) + intervals).inverse_indices


def _hash_runs(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    digests = np.zeros(len(starts), np.uint64)
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        digests[active] = digests[active] * HASH_MULTIPLIER + symbols[
            starts[active] + step
        ].view(np.uint64)
    return digests.view(np.int64)
