"""Split texts into words or chunks directly on their UTF-8 bytes, without creating a Python object per token."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ambit.llm.kernels.batches import sizes_to_offsets

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: `codes[offsets[i]:offsets[i + 1]]` holds the `vocabulary` indices of text i."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of the texts. Nulls are treated as empty."""
    _, offset_buffer, data = (
        texts := pa.concat_arrays([texts]).cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in `byte_set`."""
    return translate_bytes(data, bytes(byte in byte_set for byte in range(256))).view(
        bool
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD. Nulls become empty strings."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(False)
    ]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Lowercase A-Z and split texts on ASCII `separators`, which include the space."""
    data, offsets = text_bytes(texts)
    data = translate_bytes(
        data,
        bytes(SPACE if byte in separators else byte for byte in range(256)).lower(),
    )
    in_word = data != SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:])
    return _dictionary_encode(
        binary_array(data[in_word], sizes_to_offsets(ends - starts + 1)),
        np.searchsorted(starts, offsets),
    )


def split_before(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> TokenizedTexts:
    """Split texts before each byte set in `split_mask`. Concatenating a text's chunks reproduces the text."""
    split_mask = np.append(split_mask, True)
    split_mask[offsets] = True
    starts = np.flatnonzero(split_mask)
    return _dictionary_encode(
        binary_array(data, starts), np.searchsorted(starts, offsets)
    )


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
    encoded = pc.dictionary_encode(words)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class ChunkCache:
    """Cache for an expensive per-chunk function. Evicts the least recently used half when it exceeds `n_bytes`."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], n_bytes: int = 32 << 20
    ):
        self._compute, self._n_bytes = compute, n_bytes
        self._known: list[pa.RecordBatch] = []
        self._last_used: list[np.ndarray] = []
        self._n_calls = 0

    def __call__(self, distinct_chunks: pa.Array) -> pa.Array:
        if sum(batch.nbytes for batch in self._known) > self._n_bytes:
            self._forget()
        self._n_calls += 1
        cached_chunks = pa.chunked_array(
            [batch["chunk"] for batch in self._known], distinct_chunks.type
        )
        input_indices = (
            pc.index_in(cached_chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        results = []
        hits = input_indices[input_indices >= 0]
        hit_masks = np.split(
            input_indices >= 0,
            sizes_to_offsets([len(batch) for batch in self._known])[1:],
        )
        for batch, last_used, hit_mask in zip(self._known, self._last_used, hit_masks):
            last_used[hit_mask] = self._n_calls
            results.append(batch["result"].filter(hit_mask))

        misses = np.setdiff1d(np.arange(len(distinct_chunks)), hits, assume_unique=True)
        results.append(self._compute(new_chunks := distinct_chunks.take(misses)))
        if len(new_chunks):
            self._known.append(
                pa.record_batch({"chunk": new_chunks, "result": results[-1]})
            )
            self._last_used.append(np.full(len(new_chunks), self._n_calls, np.int32))
        return pa.concat_arrays(results).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _forget(self) -> None:
        """Evict the least recently used entries, one batch at a time to avoid holding two copies of the cache."""
        cutoff = np.median(np.concatenate(self._last_used))
        for _ in range(len(self._known)):
            batch = self._known.pop(0)
            last_used = self._last_used.pop(0)
            if (is_recent := last_used > cutoff).any():
                self._known.append(batch.filter(is_recent))
                self._last_used.append(last_used[is_recent])
