"""Language-independent numeric features for each line of a text."""

from __future__ import annotations

from string import ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ambit.kernels.shapes import parent_indices
from ambit.kernels.vectors import as_lists
from ambit.llm.kernels.batches import list_array, list_values, sizes_to_offsets
from ambit.llm.kernels.words import (
    WHITE_SPACE,
    split_words,
    text_bytes,
    translate_bytes,
)

# Byte categories whose proportions are used as features. Lowercase letters and all other bytes form one extra category.
BYTE_KINDS = {
    "space": WHITE_SPACE,
    "upper": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "stop": b".",
    "pause": b",;:",
    "emphasis": b"!?",
    "bracket": b"\"'()[]-",
    "divider": b"|/\\_=~",
    "symbol": b"#$%&*+<>@^`{}",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
FEATURES = (
    "log_length",
    "log_word_length",
    *BYTE_KINDS,
    "stuttered_words",
    "repeated_words",
    "repeated_pairs",
    "starts_upper",
    "ends_with_stop",
    "repeated_line",
)

_BYTE_KIND_CODES = {
    byte: kind for kind, members in enumerate(BYTE_KINDS.values()) for byte in members
}
_BYTE_KIND_TABLE = bytes(
    _BYTE_KIND_CODES.get(byte, len(BYTE_KINDS)) for byte in range(256)
)


class LineFeatures(NamedTuple):
    """A row of `FEATURES` and a non-whitespace byte count for each line, with offsets that group the lines by text."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute each line's features. A null or empty text counts as one empty line."""
    line_lists = pc.split_pattern(texts.cast(pa.large_binary()).fill_null(b""), b"\n")
    lines = line_lists.flatten()
    text_offsets = sizes_to_offsets(pc.list_value_length(line_lists).to_numpy())
    data, offsets = text_bytes(lines)
    sizes = np.diff(offsets)
    kinds = translate_bytes(data, _BYTE_KIND_TABLE)
    n_kinds = len(BYTE_KINDS) + 1
    flat_indices = np.repeat(np.arange(len(lines)) * n_kinds, sizes) + kinds
    kind_counts = np.bincount(flat_indices, minlength=len(lines) * n_kinds).reshape(
        -1, n_kinds
    )
    visible_lengths = sizes - kind_counts[:, _BYTE_KIND_TABLE[ord(" ")]]

    _, word_ids, word_offsets = split_words(lines)
    line_indices = parent_indices(word_offsets)
    n_words = np.maximum(np.diff(word_offsets), 1)
    bigram_starts = np.flatnonzero(line_indices[1:] == line_indices[:-1])
    left_ids = word_ids[bigram_starts].astype(np.uint32)
    right_ids = word_ids[bigram_starts + 1].astype(np.uint32)
    consecutive_repeats = np.bincount(
        line_indices[bigram_starts[left_ids == right_ids]], minlength=len(lines)
    )
    repeated_words = _count_repeats(line_indices, word_ids, len(lines))
    repeated_bigrams = _count_repeats(
        line_indices[bigram_starts],
        left_ids * np.uint32(0x9E3779B1) + right_ids,
        len(lines),
    )

    unique_lines = np.unique_all(
        (parent_indices(text_offsets) << 32)
        | pc.dictionary_encode(lines).indices.to_numpy()
    )
    padded_kinds = np.append(kinds, np.uint8(0))
    columns = [
        np.log1p(sizes),
        np.log1p(visible_lengths / n_words),
        np.sqrt(kind_counts[:, :-1] / np.maximum(sizes, 1)[:, None]),
        np.column_stack([consecutive_repeats, repeated_words, repeated_bigrams])
        / n_words[:, None],
        (sizes > 0) & (padded_kinds[offsets[:-1]] == _BYTE_KIND_TABLE[ord("A")]),
        (sizes > 0) & (padded_kinds[offsets[1:] - 1] == _BYTE_KIND_TABLE[ord(".")]),
        unique_lines.counts[unique_lines.inverse_indices] > 1,
    ]
    return LineFeatures(
        np.column_stack(columns).astype(np.float32), visible_lengths, text_offsets
    )


def _count_repeats(
    line_indices: np.ndarray, values: np.ndarray, n_lines: int
) -> np.ndarray:
    """Count the duplicate 32-bit values in each line, excluding first occurrences."""
    sorted_keys = np.sort((line_indices << 32) | values)
    return np.bincount(
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32, minlength=n_lines
    )


def feature_lists(texts: pa.Array) -> pa.Array:
    """Return a list of per-line feature vectors for each text."""
    lines = extract_line_features(texts)
    return list_array(as_lists(lines.features), lines.offsets)


def feature_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return list_values(rows)[0].reshape(-1, len(FEATURES))
