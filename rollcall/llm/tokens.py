"""Encode text as token ids using a trained tokenizer from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rollcall.llm.arrays import (
    split_batches,
    flatten_bytes,
    split_bytes,
    slice_texts_by_size,
)
from rollcall.llm.corpus import compute_task_count, estimate_text_bytes

# Larger tasks get a higher hit rate from the word cache.
_TASK_BYTES = 256 << 20
_CACHE_BYTES = 64 << 20
# The tokenizer's output uses about 100 times as much memory as its input text.
_CALL_BYTES = 32 << 10

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Possible leading bytes of a UTF-8 whitespace or control character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and the token id appended to every document.

    Set ``by_words`` if the tokenizer always splits at the whitespace before a word and at the
    punctuation after one, as byte-level and end-of-word BPE without a prefix space do. Each task
    then caches encoded words, which produces the same ids several times faster.
    """

    definition: str
    end_id: int
    by_words: bool = False

    @classmethod
    def read(
        cls,
        file_name: str,
        end_id: int,
        by_words: bool = False,
        folder: str | None = None,
    ) -> "Vocabulary":
        """Load a tokenizer definition from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id, by_words)


def compute_encoding_task_count(docs: DataFrame) -> int:
    """Return a task count for encoding ``text`` that keeps tasks large but uses every core."""
    return compute_task_count(docs, estimate_text_bytes(docs), _TASK_BYTES)


def encode(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize ``text`` and yield each chunk of rows with its token ids and document offsets.

    Ids are little-endian uint32. A null text is treated as empty and produces only the end id.
    """
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    special_lead_bytes = [
        token.content.encode()[0]
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    encoder = _CachingEncoder(tokenizer)
    is_word_start = ~np.isin(
        np.arange(256), [*_WHITESPACE_LEAD_BYTES, *special_lead_bytes]
    )
    for chunk in split_batches(batches):
        data, text_offsets = flatten_bytes(chunk["text"])
        is_split_point = np.zeros(len(data) + 1, bool)
        if vocabulary.by_words:
            is_split_point[_find_safe_split_points(data, is_word_start)] = True
            # Don't split at trailing whitespace, even if the next document starts with a word.
            is_split_point[text_offsets - 1] = False
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = split_bytes(data, split_points).dictionary_encode()
        encoded = encoder.ids_of(pieces.dictionary).take(pieces.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_points, text_offsets)
        ]
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], vocabulary.end_id)
        yield chunk, ids.astype("<u4", copy=False), offsets + np.arange(len(offsets))
        pa.default_memory_pool().release_unused()


def _find_safe_split_points(data: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces or newlines before a word, and commas or periods after a-z."""
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    follows_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    return np.concatenate(
        [spaces[is_word_start[data[spaces + 1]]], punctuation[follows_letter]]
    )


class _CachingEncoder:
    """Encodes text pieces and caches them with their ids, up to ``_CACHE_BYTES`` (no eviction)."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known = pa.schema(
            {"piece": pa.binary(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()

    def ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._known["piece"], distinct_pieces)
        hits = input_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_pieces)), hits)
        uncached = distinct_pieces.take(misses)
        new_ids = [
            self._encode(uncached[part])
            for part in slice_texts_by_size(uncached, _CALL_BYTES)
        ]
        cached_ids = (
            self._known["ids"].filter(input_indices.is_valid()).combine_chunks()
        )
        new_entries = pa.table(
            {"piece": uncached, "ids": pa.chunked_array(new_ids, _TOKEN_IDS_TYPE)}
        ).combine_chunks()
        if self._known.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays([cached_ids, *new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _encode(self, pieces: pa.Array) -> pa.ListArray:
        # Spark already runs one task per core, so the tokenizer needs no extra threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
