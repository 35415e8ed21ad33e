"""Count words per partition and encode texts as language model unit ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from ambit.llm.kernels.batches import list_array, split_batches, segment_sums
from ambit.llm.kernels.log_bilinear import UNIT_DTYPE
from ambit.llm.kernels.words import TokenizedTexts, binary_array, split_words

# Additive smoothing constant, so that unseen words have a nonzero probability.
SMOOTHING = 0.5
# To bound word list size, longer words are replaced by a space (which no word contains) plus their 128-bit digest.
MAX_WORD_BYTES = 32
END_OF_TEXT = b""
COUNT_BATCH_SIZE = 1 << 20


class FrequentWords(NamedTuple):
    """Words and their training counts. The first `n_modelled` each have a unit id; all other words share one."""

    words: pa.Array
    counts: np.ndarray
    n_modelled: int


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append an end-of-text token."""
    vocabulary, codes, offsets = split_words(texts)
    is_long = pc.greater(pc.binary_length(vocabulary), MAX_WORD_BYTES)
    if digests := [
        b" " + xxh3_128_digest(word) for word in vocabulary.filter(is_long).to_pylist()
    ]:
        vocabulary = pc.replace_with_mask(
            vocabulary, is_long, pa.array(digests, vocabulary.type)
        )
    full_vocab = pa.concat_arrays(
        [vocabulary, pa.array([END_OF_TEXT], vocabulary.type)]
    )
    return TokenizedTexts(
        full_vocab,
        np.insert(codes, offsets[1:], len(vocabulary)),
        offsets + np.arange(len(offsets)),
    )


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts (word, n, n_learned) over all rows (text, learned) and training rows. Words may repeat."""
    buffer = []
    for docs in split_batches(batches, "text"):
        words, codes, offsets = tokenize(docs["text"])
        is_train = np.repeat(docs["learned"].to_numpy(False), np.diff(offsets))
        n = np.bincount(codes)
        n_train = np.bincount(codes[is_train], minlength=len(words))
        buffer.append(pa.record_batch({"word": words, "n": n, "n_learned": n_train}))
        if sum(map(len, buffer)) >= COUNT_BATCH_SIZE:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    words = pc.dictionary_encode((rows := pa.concat_batches(counts))["word"])
    totals = {
        name: np.bincount(words.indices, rows[name]).astype(np.int64)
        for name in ("n", "n_learned")
    }
    return pa.record_batch({"word": words.dictionary.cast(pa.binary()), **totals})


def encoded_texts(
    texts: pa.Array, frequent_words: Callable[[], FrequentWords]
) -> pa.Array:
    """Return each text's `units`, its frequent-word aggregates, and the rare words that still need a count lookup.

    `log_counts` is the sum of the log smoothed counts. `pooled_log_counts` is the same sum restricted
    to unit 0, which pools all words without their own unit id.
    """
    frequent, (words, codes, offsets) = frequent_words(), tokenize(texts)
    vocab_indices = pc.index_in(frequent.words, words)
    ranks = pc.indices_nonzero(vocab_indices.is_valid()).to_numpy()
    matched = vocab_indices.drop_null().to_numpy()
    counts = np.full(len(words), -1)
    units = np.zeros(len(words), UNIT_DTYPE)
    counts[matched], units[matched] = frequent.counts[ranks], np.where(
        ranks < frequent.n_modelled, ranks + 1, 0
    )
    log_counts = np.log10(np.where(counts < 0, 1, counts + SMOOTHING))[codes]
    units = units[codes]
    rare_idx = np.flatnonzero((counts < 0)[codes])
    columns = {
        "units": binary_array(units, offsets * UNIT_DTYPE.itemsize).cast(pa.binary()),
        "n_tokens": np.diff(offsets),
        "n_known": segment_sums((counts > 0)[codes], offsets),
        "n_pooled": segment_sums(units == 0, offsets),
        "log_counts": segment_sums(log_counts, offsets),
        "pooled_log_counts": segment_sums(log_counts * (units == 0), offsets),
        "other_words": list_array(
            words.take(codes[rare_idx]).cast(pa.binary()),
            np.searchsorted(rare_idx, offsets),
        ),
    }
    return pa.record_batch(columns).to_struct_array()
