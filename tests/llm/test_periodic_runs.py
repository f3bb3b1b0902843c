"""Tests for periodic run detection against a brute-force search of all periods and positions."""

import random
import re
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rollcall.llm.periodic_runs import RunSettings, collapse_runs, find_runs
from rollcall.llm.queries import compute_run_digests
from rollcall.llm.run_tiles import Octave, Tiles, find_run_fragments, compute_z_values
from tests.llm.support import DOCUMENTS_SCHEMA, documents, generate_text


def split_words(text):
    return re.findall("[^ \t-\r]+", text or "")


def reference_runs(words, min_length=12):
    runs = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            run = words[start : start + size + period]
            if is_match and len(run) >= max(min_length, 2 * period):
                if not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                    runs.append((start, len(run), period))
            start += size
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapsed_text(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def generate_nested_repeats(rng, size, alphabet="abc"):
    """Generate a word sequence with nested and truncated repeats and occasional random noise."""
    words = [rng.choice(alphabet)]
    while len(words) < size:
        unit = words[-rng.randint(1, min(len(words), rng.choice([3, 20, 150]))) :]
        words += (unit * 5)[: rng.randint(0, 5 * len(unit))]
        words += rng.choices(alphabet, k=rng.randint(0, 2))
    return words[:size]


def generate_fibonacci_words(size):
    previous, current = "a", "ab"
    while len(current) < size:
        previous, current = current, current + previous
    return list(current[:size])


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.integers(2, 200), st.sampled_from(["a", "ab", "abc"]))
def test_z_values_match_longest_common_prefix_lengths(seed, size, alphabet):
    rng = random.Random(seed)
    words = np.array(
        [ord(word) for word in generate_nested_repeats(rng, size, alphabet)], np.int32
    )
    cases, expected = [], []
    for boundary in sorted(rng.sample(range(size), 2)):
        end = rng.randint(boundary + 1, size)
        for position in rng.choice([range(boundary), range(boundary + 1, end)]):
            matches = [
                a == b for a, b in zip(words[boundary:end], words[position:end])
            ] + [False]
            if matches[0]:
                cases.append((boundary, position, end))
                expected.append(matches.index(False))
    assert (
        compute_z_values(words, *np.array(cases, np.int64).reshape(-1, 3).T).tolist()
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32), st.integers(1, 260), st.sampled_from([1, 2, 5, 12, 13, 40])
)
def test_tile_fragments_exactly_cover_reference_runs(seed, size, min_length):
    words = generate_nested_repeats(random.Random(seed), size)
    codes = np.array([ord(word) for word in words], np.int32)
    covered = set()
    for bit in range(size.bit_length()):
        tiles = Tiles.over(
            np.array([0]), np.array([size]), Octave(1 << bit, min_length), 1
        )
        for _, period, start, end in zip(*find_run_fragments(codes, tiles)):
            covered |= {(period, i) for i in range(start, end)}
    runs = reference_runs(words, min_length)
    assert covered == {
        (q, i) for start, n, q in runs for i in range(start, start + n - q)
    }


@pytest.mark.parametrize(
    "chosen",
    [RunSettings(), RunSettings(tile_words=1, spread_words=150), RunSettings(4, 30, 0)],
    ids=["usual", "small tiles, some dealt out", "short runs, all dealt out"],
)
def test_runs_and_collapsed_texts_match_brute_force(spark, chosen):
    rng = random.Random(5)
    word_lists = [
        generate_nested_repeats(rng, rng.randint(1, 450), ["é", "É", "a", "A"])
        for _ in range(40)
    ]
    word_lists += [
        generate_fibonacci_words(400),
        ["x"] * 300,
        split_words(generate_text(rng, 200)),
    ]
    docs_df = documents(
        spark, [rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    )
    for row in collapse_runs(docs_df, chosen).collect():
        words = word_lists[row.doc_id]
        expected_runs = reference_runs(words, chosen.min_length)
        assert [tuple(run) for run in row.runs] == expected_runs
        assert row.collapsed == reference_collapsed_text(words, expected_runs)


def test_digests_and_longest_run_match_known_values(spark):
    tied_runs_text = "a b " * 6 + "stop " + "c " * 12
    texts = [
        tied_runs_text,
        "a " * 11,
        " x y \r\n z ",
        None,
        "1 2 3 4 5 6 7 " * 2 + "1 2",
    ]
    actual = sorted(map(tuple, compute_run_digests(documents(spark, texts)).collect()))

    def hash_texts(*texts):
        return [sha256(text.encode()).hexdigest() for text in texts]

    no_run_stats = (0, None, None, None, None)
    assert actual == [
        (0, 2, 0, 12, 2, 6000, *hash_texts("0,12,2\n13,12,1\n", "a b stop c")),
        (1, *no_run_stats, *hash_texts("", texts[1].strip())),
        (2, *no_run_stats, *hash_texts("", "x y z")),
        (3, *no_run_stats, *hash_texts("", "")),
        (4, 1, 0, 16, 7, 2285, *hash_texts("0,16,7\n", "1 2 3 4 5 6 7")),
    ]


def test_merges_runs_across_tiles_in_long_texts(spark):
    unit = " ".join(f"w{i}" for i in range(70_001))
    texts = [
        "a " * 600_000,
        f"first {unit} {unit} {unit} w0 last",
        ("ab " * 20 + "c ") * 9_000,
    ]
    actual = find_runs(documents(spark, texts)).collect()
    expected = [(0, 0, 600_000, 1), (1, 1, 210_004, 70_001), (2, 0, 189_000, 21)]
    assert sorted(actual) == sorted(
        expected + [(2, 21 * n, 20, 1) for n in range(9_000)]
    )


@pytest.mark.usefixtures("spread_out")
def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text_a, text_b = "a " * 12, "b c " * 7
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (None, text_a),
        (None, text_b),
        (2, ""),
        (3, None),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    passthrough_columns = ["document", "row", "words", "gaps", "tail", "spaced"]
    wide_df = docs_df.withColumns(
        dict.fromkeys([*passthrough_columns, "Runs", "collapsed"], lit(7))
    )
    collapsed_df = collapse_runs(wide_df)
    assert collapsed_df.columns == [
        "doc_id",
        "text",
        *passthrough_columns,
        "runs",
        "collapsed",
    ]
    expected_by_text = {text_a: ([(0, 12, 1)], "a"), text_b: ([(0, 14, 2)], "b c")}
    expected = [
        (*row, *[7] * len(passthrough_columns), *expected_by_text.get(row[1], ([], "")))
        for row in rows
    ]
    actual = [
        (*row[:-2], [*map(tuple, row.runs)], row.collapsed)
        for row in collapsed_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert find_runs(wide_df).count() == 4


def test_empty_input_returns_no_rows(spark):
    assert compute_run_digests(documents(spark, [])).collect() == []
