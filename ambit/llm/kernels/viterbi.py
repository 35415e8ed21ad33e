"""Count the pieces in a text's best (Viterbi) unigram segmentation without building the segmentation."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Mapping
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ambit.llm.kernels.batches import segment_sums
from ambit.llm.kernels.words import (
    SPACE,
    ChunkCache,
    decode_texts,
    split_before,
    text_bytes,
)

# Unigram tokenizers' space symbol, and the penalty subtracted from the lowest piece score for an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


def with_leading_space(text: str) -> str:
    return text and f" {text}"


class PieceCounter:
    """Token counter that matches the unigram model of the `tokenizers` library.

    Scores are summed in double precision. Ties between paths to the same position go to the one with the longer
    last piece. A character with no single-character piece may be treated as unknown. With `byte_fallback` it
    counts as one token per UTF-8 byte; otherwise consecutive unknown characters count as one token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = with_leading_space,
    ):
        scores = {
            piece.replace(SPACE_MARK, " "): score for piece, score in scores.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        # If no piece spans a word and its trailing spaces, every segmentation has a boundary at each word end.
        self._word_by_word = " " in scores and not any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._counts_of = ChunkCache(
            lambda chunks: pa.array(map(self._count, decode_texts(chunks)), pa.int64())
        )

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> PieceCounter:
        """Build a counter from the pieces, scores and text normalizer of a SentencePiece model."""
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = dict(zip(processor.id_to_piece(ids), processor.get_score(ids)))
        return cls(
            scores,
            any(map(processor.is_byte, range(len(processor)))),
            processor.normalize,
        )

    def count(self, texts: pa.Array) -> pa.Array:
        normalized = (
            self._normalize(text).replace(SPACE_MARK, " ")
            for text in decode_texts(texts)
        )
        data, offsets = text_bytes(pa.array(normalized, pa.large_string()))
        split_mask = np.zeros(len(data), bool)
        if self._word_by_word:
            split_mask[1:] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        chunks = split_before(data, offsets, split_mask)
        return pa.array(
            segment_sums(
                self._counts_of(chunks.vocabulary).to_numpy()[chunks.codes],
                chunks.offsets,
            )
        )

    def _count(self, chunk: str) -> int:
        # The automaton yields matches ordered by end position, longest first.
        matches = self._automaton.iter(chunk)
        if not self._alphabet.issuperset(chunk):
            unknown_matches = (
                (
                    position,
                    (
                        1,
                        self._unknown_score,
                        len(character.encode()) if self._byte_fallback else 0,
                    ),
                )
                for position, character in enumerate(chunk.replace(" ", SPACE_MARK))
                if chunk[position] not in self._alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Best path ending at each character: (score, token count, 0 if a following unknown adds no token, else 1).
        # The last entry is the empty path, which the first piece reads at index -1.
        best = [(-math.inf, 0, 1)] * len(chunk) + [(0.0, 0, 1)]
        for end, (length, score, n_tokens) in matches:
            total, count, run_start = best[end - length]
            if total + score > best[end][0]:
                best[end] = (
                    (total + score, count + n_tokens, 1)
                    if n_tokens
                    else (total + score, count + run_start, 0)
                )
        return best[len(chunk) - 1][1]
