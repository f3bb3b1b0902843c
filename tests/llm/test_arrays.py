"""Tests for executor-side helpers and corpus-wide count aggregation."""

import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.arrays import (
    decode_byte_planes,
    decode_varints,
    offsets_to_segment_ids,
    slice_by_size,
    encode_byte_planes,
    encode_varints,
)
from rollcall.llm.totals import with_corpus_totals
from rollcall.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from tests.llm.support import to_multiset, documents


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    encoded, offsets = encode_varints(np.array(values, np.int64))
    assert decode_varints(encoded).tolist() == values
    assert np.diff(offsets).tolist() == [
        max(1, -(-value.bit_length() // 7)) for value in values
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1)))
def test_byte_planes_round_trip(values):
    planes = encode_byte_planes(np.array(values, np.uint32))
    assert decode_byte_planes(planes, np.uint32).tolist() == values


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9é😀 \n\x0b.\x00É")))
def test_split_words_matches_regex(texts):
    words = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_ALPHANUMERIC
    )
    tokens = words.vocabulary.take(words.codes).to_pylist()
    for i, text in enumerate(texts):
        expected = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        assert tokens[words.bounds[i] : words.bounds[i + 1]] == expected


def test_shingles_match_only_for_equal_words_and_respect_text_boundaries():
    texts = pa.array(["a b c d", "b c", None, "B c d", "b c", "d c b"])
    hashes, offsets = split_words(texts, WHITE_SPACE).shingles(3)
    assert offsets.tolist() == [0, 2, 3, 3, 4, 5, 6]
    assert [hashes.tolist().index(value) for value in hashes.tolist()] == [
        0,
        1,
        2,
        1,
        2,
        5,
    ]


def test_slice_by_size_covers_all_items_including_oversized():
    slices = list(slice_by_size(np.array([3, 3, 50, 0, 1, 9, 9]), 10))
    assert [(part.start, part.stop) for part in slices] == [(0, 3), (3, 6), (6, 7)]
    assert list(slice_by_size(np.array([], int), 10)) == []


def test_with_corpus_totals_returns_global_word_counts(spark):
    texts = [f"common w{n % 7} only{n} common" for n in range(60)] + [None, ""]

    def count_words(batch):
        words = split_words(batch["text"], WHITE_SPACE)
        doc_ids = batch["doc_id"].take(offsets_to_segment_ids(words.bounds))
        return SimpleNamespace(
            keys=words.hashes(), counts=np.ones(len(doc_ids)), ids=doc_ids
        )

    totals_df = with_corpus_totals(
        documents(spark, texts),
        count_words,
        lambda block, totals: pa.table({"doc_id": block.ids, "total": totals}),
        "doc_id bigint, total bigint",
        block_bytes=40,
    )
    words = [(n, word) for n, text in enumerate(texts) for word in (text or "").split()]
    counts = Counter(word for _, word in words)
    assert to_multiset(totals_df) == Counter((n, counts[word]) for n, word in words)
