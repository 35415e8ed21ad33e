"""Hash word shingles and match them against a Bloom filter."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ambit.kernels.shapes import parent_indices, local_indices
from ambit.llm.kernels.batches import list_array, sizes_to_offsets, split_batches
from ambit.llm.kernels.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

# Odd multiplier that makes the shingle hash sensitive to word order.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Offsets of the 6-bit hash fields that each select a bit within a filter slot. The low bits select the slot.
FILTER_SHIFTS = (40, 46, 52, 58)


class ShingleFilter(NamedTuple):
    """Bloom filter over shingles of the given `widths` in words. The number of 64-bit `slots` is a power of two."""

    slots: np.ndarray
    widths: list[int]

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.arange(len(hashes))
        slots = self.slots[hashes.view(np.int64) & (len(self.slots) - 1)]
        for shift in FILTER_SHIFTS:
            hits = np.flatnonzero(
                ((slots >> ((hashes >> shift) & 63)) & 1).astype(bool)
            )
            candidates = candidates[hits]
            slots = slots[hits]
            hashes = hashes[hits]
        return candidates


def _hashes_by_width(
    words: TokenizedTexts, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 with the shingle hash at every start position. Shingles may cross text boundaries."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )[words.codes]
    hashes = word_hashes
    for width in range(1, max_width + 1):
        hashes = (
            hashes[:-1] * HASH_MULTIPLIER + word_hashes[width - 1 :]
            if width > 1
            else word_hashes
        )
        yield width, hashes


def shingle_lists(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's shingle hashes in order. A text with 1 to `shingle_words` words yields one shingle."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    n_words = np.diff(words.offsets)
    widths = np.clip(n_words, 1, shingle_words)
    offsets = sizes_to_offsets(n_words - widths + 1)
    text_indices = parent_indices(offsets)
    starts = words.offsets[text_indices] + local_indices(offsets)
    shingles = np.zeros(offsets[-1], np.uint64)
    for width, hashes in _hashes_by_width(words, shingle_words):
        width_mask = widths[text_indices] == width
        shingles[width_mask] = hashes[starts[width_mask]]
    return list_array(shingles.view(np.int64), offsets)


def _find_matching_shingles(words: TokenizedTexts, wanted: ShingleFilter) -> np.ndarray:
    """Return the shingles that match the filter as three rows: start positions (ascending), hashes and widths."""
    columns = [np.empty((3, 0), np.int64)]
    for width, hashes in _hashes_by_width(words, max(wanted.widths, default=0)):
        if width in wanted.widths:
            hits = wanted.passing(hashes)
            starts = hits[
                hits + width
                <= words.offsets[np.searchsorted(words.offsets, hits, "right")]
            ]
            columns.append(
                [starts, hashes[starts].view(np.int64), np.full(len(starts), width)]
            )
    matches = np.hstack(columns)
    return matches.take(np.argsort(matches[0], kind="stable"), axis=1)


def shingle_counts(
    batches: Iterator[pa.RecordBatch], wanted: Callable[[], ShingleFilter]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts (shingle, n) for the shingles in the `text` column that match the filter."""
    for docs in split_batches(batches, "text"):
        shingles, n = np.unique_counts(
            _find_matching_shingles(
                split_words(docs["text"], NOT_ALPHANUMERIC), wanted()
            )[1]
        )
        yield pa.record_batch({"shingle": shingles, "n": n})


def postings(
    texts: pa.Array,
    wanted: Callable[[], ShingleFilter],
    reach: Mapping[int, tuple[int, int]],
) -> pa.Array:
    """Return each text's word count and the shingles that match the filter, with their context windows.

    `reach` maps each width to its window size: (words before the shingle, words from its first word onward).
    `context` holds the window clipped to the text boundaries; its first `n_before` words precede the shingle.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    starts, shingles, widths = _find_matching_shingles(words, wanted())
    lookback, lookahead = np.array(
        [reach.get(width, (0, 0)) for width in range(max(reach, default=0) + 1)]
    )[widths].T
    offsets = np.searchsorted(starts, words.offsets)
    text_starts = words.offsets[parent_indices(offsets)]
    text_ends = words.offsets[parent_indices(offsets) + 1]
    ctx_starts = np.maximum(starts - lookback, text_starts)
    ctx_offsets = sizes_to_offsets(
        np.minimum(starts + lookahead, text_ends) - ctx_starts
    )
    context = words.vocabulary.take(
        words.codes[
            ctx_starts[parent_indices(ctx_offsets)] + local_indices(ctx_offsets)
        ]
    ).cast(pa.binary())
    columns = {
        "shingle": shingles,
        "place": starts - text_starts,
        "n_before": starts - ctx_starts,
        "context": list_array(context, ctx_offsets),
    }
    posting_lists = list_array(pa.record_batch(columns).to_struct_array(), offsets)
    return pa.record_batch(
        {"n_words": np.diff(words.offsets), "postings": posting_lists}
    ).to_struct_array()
