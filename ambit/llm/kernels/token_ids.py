"""Encode texts as token ids with the `tokenizers` library, caching the result for each distinct chunk."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer

from ambit.llm.kernels.batches import (
    list_array,
    list_values,
    sizes_to_offsets,
    split_batches,
)
from ambit.llm.kernels.words import (
    SPACE,
    ChunkCache,
    byte_mask,
    decode_texts,
    split_before,
    text_bytes,
)

# Bytes that cannot start a whitespace character: visible ASCII and all UTF-8 lead bytes except C2 and E1-E3.
VISIBLE_LEAD_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])

CHUNKS_PER_CALL = 256
MAX_BATCH_BYTES = 4 << 20


class Encoder:
    """Caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Texts are split at two boundaries that byte-level tokenizers never merge across: before a space followed
    by a visible character, and between an ASCII letter and an ASCII non-letter. Texts are encoded whole if
    they contain an added token or the tokenizer is of another type.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._can_cut = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ids_of = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        data, offsets = text_bytes(texts)
        split_mask = np.zeros(len(data), bool)
        if self._can_cut:
            is_letter = byte_mask(data, ascii_letters.encode())
            split_mask[:-1] = (data[:-1] == SPACE) & byte_mask(
                data[1:], VISIBLE_LEAD_BYTES
            )
            split_mask[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_numpy():
                    split_mask[offsets[row] : offsets[row + 1]] = False
        chunks = split_before(data, offsets, split_mask)
        ids, chunk_offsets = list_values(
            self._ids_of(chunks.vocabulary).take(chunks.codes)
        )
        return ids, chunk_offsets[chunks.offsets]

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        ids = [np.empty(0, np.int32)]
        sizes = [np.empty(0, int)]
        for batch in batched(decode_texts(chunks), CHUNKS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            sizes.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return list_array(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))


def shard_rows(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition's documents (doc_id, text) into the rows of one token file."""
    shard = TaskContext.get().partitionId()
    shard_offset = 0
    for docs in split_batches(batches, "text", MAX_BATCH_BYTES):
        ids, offsets = encoder().encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "shard": np.full(len(docs), shard, np.int32),
                "shard_start": shard_offset + offsets[:-1],
                "shard_end": shard_offset + offsets[1:],
                "ids": list_array(ids, offsets),
            }
        )
        shard_offset += len(ids)


def checksums(id_lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each id list, with ids serialized as little-endian unsigned 32-bit integers."""
    ids, offsets = list_values(id_lists)
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )
