"""Test encoding, sequence packing and token files against full-text tokenization."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollcall.llm.arrays import sizes_to_offsets
from rollcall.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_minimum_slack_bins,
    pack_pieces,
)
from rollcall.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from rollcall.llm.token_files import TokenFile, read_token_files, write_token_files
from rollcall.llm.tokens import Vocabulary, encode
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_text

EDGE_CASE_CHARS = [*"      aZ.,!'s1\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u0301éΣ中😀"]
EDGE_CASE_CHARS += ["<|endoftext|>", "'ll"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request):
    return Vocabulary.read(request.param, end_id=1, by_words=True)


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 30)))
            for _ in range(5000)
        ),
    ]
    batch = pa.record_batch({"text": texts})
    actual = [
        text_ids.tolist()
        for _, ids, offsets in encode(
            [batch[:2], batch[2:900], batch[900:]], vocabulary
        )
        for text_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == reference_token_ids(vocabulary, texts)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_includes_longest_remaining_item_with_minimum_slack(lengths):
    remaining = Counter(lengths)
    for bin_items, n_bins in pack_minimum_slack_bins(Counter(lengths), 30):
        for _ in range(n_bins):
            *others, longest = sorted(remaining.elements())
            subsets = (
                subset
                for n in range(len(lengths))
                for subset in combinations(others, n)
            )
            sums = (longest + sum(subset) for subset in subsets)
            assert bin_items <= remaining and longest in bin_items
            assert sum(bin_items.elements()) == max(
                total for total in sums if total <= 30
            )
            remaining -= bin_items
    assert not remaining


def test_minimum_slack_packs_tighter_than_best_fit_decreasing():
    assert (
        sum(n for _, n in pack_minimum_slack_bins({3: 2_000_000, 2: 4_000_000}, 7))
        == 2_000_000
    )


def test_packed_sequences_contain_every_token_exactly_once(spark, vocabulary):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 20)) for _ in range(300)] + [
        None,
        "",
        generate_text(rng, 20_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    rows += [(n, "tie") for n in range(500, 650)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 as length", "2 as ids"
    )
    pieces = tokenize_and_split(docs, vocabulary, 64).selectExpr(
        "*", "7 as rank", "8 as offset"
    )
    packed_df = pack_pieces(pieces, 64)
    expected = Counter(
        (
            doc_id,
            start // 64,
            start,
            len(chunk),
            zlib.crc32(as_bytes(chunk)),
            as_bytes(chunk),
            7,
        )
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text for _, text in rows])
        )
        for start in range(0, len(ids), 64)
        for chunk in [ids[start : start + 64]]
    )
    sequences = defaultdict(list)
    for piece in sorted(packed_df.collect(), key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert (
        Counter(piece[:7] for seq_pieces in sequences.values() for piece in seq_pieces)
        == expected
    )
    assert (
        len(sequences) <= ceil(sum(row[3] * n for row, n in expected.items()) / 64) + 1
    )
    for sequence in assemble_sequences(packed_df).collect():
        seq_pieces = sequences[sequence.sequence_id]
        *offsets, size = accumulate((piece.length for piece in seq_pieces), initial=0)
        assert sequence.offsets == offsets and size <= 64
        assert sequence.ids == b"".join(piece.ids for piece in seq_pieces)


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces = spark.createDataFrame(
        [(1, 0, 9), (2, 0, None)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces, 8)


@settings(deadline=None)
@given(
    st.integers(0, 2**32), st.integers(0, 32), st.integers(0, 32), st.integers(0, 100)
)
def test_blocks_round_trip(seed, base_bits, outlier_bits, percentile):
    rng = np.random.default_rng(seed)
    size = 3 * BLOCK_SIZE
    bits = np.where(rng.random(size) < 0.1, outlier_bits, base_bits)
    values = rng.integers(0, 1 << bits).astype(np.uint32)
    data, sizes = encode_blocks(values, percentile)
    assert decode_blocks(data, sizes_to_offsets(sizes)[:-1]).tolist() == values.tolist()


def test_outlier_does_not_increase_block_bit_width():
    values = np.array(
        [50_000 + n % 16 for n in range(BLOCK_SIZE - 1)] + [2**32 - 1], np.uint32
    )
    header_bytes = 7
    packed_4bit_bytes = 64
    exception_bytes = 5
    assert encode_blocks(values, 90)[1].tolist() == [
        header_bytes + packed_4bit_bytes + exception_bytes
    ]


def test_token_files_contain_all_tokens_in_order(spark, tmp_path, vocabulary):
    rng = random.Random(3)
    long_text = generate_text(rng, 3000) * 15
    rows = [(None, "no id"), (-4, None), (0, ""), (1, "a"), (1, "a"), (1, "b")]
    rows += [
        (n, long_text if n % 10 == 0 else generate_text(rng, n)) for n in range(2, 90)
    ]
    docs = spark.createDataFrame(
        rng.sample(rows, len(rows)), DOCUMENTS_SCHEMA
    ).selectExpr("*", "1 file")
    output_dir = tmp_path / "with space"
    write_token_files(docs, str(output_dir), vocabulary)
    files = sorted((output_dir / "data").iterdir())
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "data" / "part-0000000-lost.pfor").write_bytes(
        files[0].read_bytes()[:99]
    )

    expected = reference_token_ids(vocabulary, [text for _, text in rows])
    starts = accumulate(map(len, expected), initial=0)
    assert len(files) > 1
    assert read_token_files(spark, str(output_dir)).orderBy("start").collect() == [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    with pa.OSFile(str(files[0])) as stream:
        assert (
            TokenFile(stream).ids(130, 700).tolist() == sum(expected[:15], [])[130:700]
        )


def test_empty_input_produces_no_pieces_or_tokens(spark, tmp_path, vocabulary):
    assert (
        pack_pieces(tokenize_and_split(documents(spark, []), vocabulary)).collect()
        == []
    )
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []
