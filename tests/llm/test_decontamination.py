"""Tests for the FM-index and benchmark decontamination against brute-force scans."""

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.arrays import sizes_to_offsets
from rollcall.llm.benchmark_phrases import partition_benchmark
from rollcall.llm.decontamination import (
    find_benchmark_passages,
    remove_benchmark_passages,
)
from rollcall.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    documents,
    get_physical_plan,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(text: str | None, items: list[tuple], width: int) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        phrase = split_words(item_text)
        size = min(width, len(phrase))
        ngrams = {tuple(phrase[i : i + size]) for i in range(len(phrase) - size + 1)}
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(item_ids)


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 2**20]), max_size=80))
def test_suffix_array_is_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 5]), max_size=200),
    st.lists(
        st.lists(st.sampled_from([0, 1, 1, 2, 2, 3, 5, 9]), min_size=1, max_size=4)
    ),
)
def test_fm_index_finds_all_occurrences(text, phrases):
    sizes = np.array([len(phrase) for phrase in phrases], int)
    phrase_ids, positions = FMIndex(np.array(text, int), sample_rate=7).find(
        np.array(sum(phrases, []), int), sizes_to_offsets(sizes)[:-1], sizes
    )
    assert sorted(zip(phrase_ids, positions)) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_overlap_matches_brute_force_scan(spark, part_bytes):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        words = rng.choices(["a", "B", "b", "É", "é", "7"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n, make_text(rng.randint(3, 8))) for n in range(12)]
    items += [
        (2, make_text(5)),
        items[0],
        (40, items[1][1]),
        (41, None),
        (42, "?!"),
        (None, make_text(4)),
    ]
    texts = [make_text(rng.randint(0, 40)) for _ in range(80)] + [
        None,
        "",
        make_text(30_000),
    ]
    matches_df = find_benchmark_passages(
        documents(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        4,
        500,
        part_bytes,
    )
    rows = sorted(matches_df.collect())
    assert [row[2:5] for row in rows] == [
        reference_overlap(text, items, 4) for text in texts
    ]
    for row in rows:
        words = split_words(row.text)
        for span in row.spans:
            assert (
                split_words(row.text[span.start : span.end])
                == words[span[0] : span[0] + span[1]]
            )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, ["one two", "three four"]).coalesce(1)
    matches_df = find_benchmark_passages(
        docs_df, spark.createDataFrame([(1, "two three")], ITEMS_SCHEMA)
    )
    assert [row.n_hit for row in matches_df.collect()] == [0, 0]
    assert "Exchange" not in get_physical_plan(matches_df)


def test_spans_are_not_merged_across_adjacent_documents(spark):
    docs_df = documents(
        spark, ["é one two", None, "one two one two é", "one two"]
    ).coalesce(1)
    matches_df = find_benchmark_passages(
        docs_df, spark.createDataFrame([(1, "one two")], ITEMS_SCHEMA)
    )
    expected_spans = [[(1, 2, 2, 9)], [], [(0, 4, 0, 15)], [(0, 2, 0, 7)]]
    assert [row.spans for row in matches_df.collect()] == expected_spans


def test_partitioned_benchmark_scans_documents_once(spark, tmp_path):
    rng = random.Random(3)
    items = [(n, generate_text(rng, 12)) for n in range(200)]
    texts = [
        f"{generate_text(rng, 5)} {item_text}. {items[-1 - n][1]}"
        for n, item_text in items
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents"))
    docs_df = spark.read.parquet(str(tmp_path / "documents"))
    matches_df = find_benchmark_passages(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), part_bytes=2000
    )
    assert set(matches_df.inputFiles()) == set(docs_df.inputFiles())
    assert get_physical_plan(matches_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(matches_df)
    rows = sorted(matches_df.collect())
    assert [row[2:5] for row in rows] == [
        reference_overlap(text, items, 10) for text in texts
    ]
    assert {len(row.spans) for row in rows} == {1}


def test_benchmark_partitioning_handles_skew_and_ignores_orphaned_files(spark):
    rng = random.Random(4)
    items = [(n, "the same question") for n in range(300)] + [
        (0, "the same question")
    ] * 300
    items += [(7, generate_text(rng, 3)) for _ in range(300)]
    partitions = partition_benchmark(
        spark.createDataFrame(items, ITEMS_SCHEMA), 10, part_bytes=4000
    )
    # Simulate a partially written file left behind by a lost task.
    (
        Path(partitions.folder.removeprefix("file:")) / "part-0000000-lost.arrow"
    ).write_bytes(b"ARROW1")
    sizes = [len(partition.item_ids) for partition in partitions]
    assert sum(sizes) == 600 and max(sizes) < 150


@pytest.mark.parametrize("part_bytes", [1 << 20, 10])
def test_removes_all_benchmark_passages_and_preserves_other_data(spark, part_bytes):
    item_text = generate_text(random.Random(2), 12)
    head = " ".join(item_text.split()[:6])
    tail = " ".join(item_text.split()[6:])
    rows = [
        (1, f"Héllo 😀 {item_text.upper()}, bye"),
        (2, f"so {head} {item_text} {tail}."),
        (3, item_text),
    ]
    rows += [(4, None), (5, head), (5, head), (None, "")]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 n_hit", "2 rest", "3 found"
    )
    benchmark_df = spark.createDataFrame(
        [(1, item_text), (2, None), (None, "?")], ITEMS_SCHEMA
    )
    cleaned_df = remove_benchmark_passages(docs_df, benchmark_df, part_bytes=part_bytes)
    expected = [(1, "Héllo 😀 , bye"), (2, "so ."), *rows[3:]]
    assert cleaned_df.columns == docs_df.columns
    assert to_multiset(cleaned_df) == Counter((*row, 1, 2, 3) for row in expected)


def test_removes_many_spans_from_single_document(spark):
    clean_segments = [f"é😀{n} " * (1 + n % 7 * 9) for n in range(40_000)]
    docs_df = documents(spark, ["leaked item.".join(clean_segments)])
    cleaned_df = remove_benchmark_passages(
        docs_df, spark.createDataFrame([(1, "Leaked item")], ITEMS_SCHEMA)
    )
    assert cleaned_df.first().text == ".".join(clean_segments)


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark_df = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert remove_benchmark_passages(documents(spark, []), benchmark_df).collect() == []
    matches_df = find_benchmark_passages(documents(spark, ["a b"]), empty_benchmark_df)
    assert matches_df.collect() == [(0, "a b", 2, 0, [], [])]


def test_handles_shard_without_words(spark):
    docs_df = documents(spark, [None, "", "?"])
    benchmark_df = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    matches_df = find_benchmark_passages(docs_df, benchmark_df)
    assert [row[2:] for row in matches_df.collect()] == [(0, 0, [], [])] * 3
