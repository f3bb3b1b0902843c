"""Vectorised word tokenization for batches of texts within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from rollcall.llm.arrays import (
    sizes_to_offsets,
    flatten_bytes,
    mix,
    offsets_to_segment_ids,
    ranges,
    split_bytes,
)

# Predefined sets of separator bytes. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` are indices into ``vocabulary``, and ``bounds`` are per-text offsets into ``codes``.
    ``starts`` and ``ends`` are each word's byte offsets in the concatenated texts.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, sizes and per-text offsets of ``width``-word sliding windows.

        A text with at least one word but fewer than ``width`` yields a single shorter window.
        """
        n_words = np.diff(self.bounds)
        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        offsets = sizes_to_offsets(n_windows)
        return (
            ranges(self.bounds[:-1], n_windows),
            np.minimum(n_words, width)[offsets_to_segment_ids(offsets)],
            offsets,
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each sliding window, along with the per-text offsets."""
        window_starts, sizes, offsets = self.windows(width)
        word_hashes = self.hashes()
        shingle_hashes = np.zeros(len(window_starts), np.uint64)
        for i in range(width):
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes += word_hashes.take(window_starts + i, mode="clip") * (
                sizes > i
            )
        return mix(shingle_hashes), offsets


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """Split texts on runs of separator bytes, lowercasing A-Z by default. Nulls yield no words."""
    data, text_offsets = flatten_bytes(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(is_word_byte[boundaries[:-1]])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    word_bytes = raw.translate(_LOWERCASE_TABLE if fold_case else None, separators)
    words = split_bytes(word_bytes, sizes_to_offsets(ends - starts)).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        words.indices.to_numpy(), words.dictionary, offsets, starts, ends
    )
