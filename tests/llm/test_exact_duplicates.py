"""Tests for sort-based exact deduplication against a pure-Python grouping reference."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from rollcall.llm import exact_duplicates
from rollcall.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    documents,
    get_physical_plan,
    generate_text,
)


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = sha256(content.encode()).hexdigest()
        expected.update(
            (member_id, ids[0], len(ids), i == 0, digest)
            for i, member_id in enumerate(ids)
        )
    return expected


def generate_corpus_with_duplicates(seed, size=900):
    """Generate rows where a third duplicate one text and about half the rest share a 100-byte prefix."""
    rng = random.Random(seed)
    frequent_text = generate_text(rng, 30)
    prefix = generate_text(rng, 20)
    texts = [
        rng.choice(["", prefix]) + generate_text(rng, rng.randint(0, 12))
        for _ in range(size // 4)
    ]
    sampled_texts = [
        frequent_text if i % 3 == 0 else rng.choice(texts) for i in range(size)
    ]
    whitespace_variants = [
        text.replace(" ", rng.choice([" ", "\t", " \r\n", "\v\f"]))
        for text in sampled_texts
    ]
    return list(zip(rng.sample(range(-size, size), size), whitespace_variants))


@pytest.mark.parametrize("range_bytes", [3_000, 1 << 20])
def test_duplicate_groups_match_reference_for_any_range_size(spark, range_bytes):
    rows = generate_corpus_with_duplicates(seed=1)
    result_df = find_exact_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), range_bytes
    )
    assert to_multiset(result_df) == reference_duplicate_groups(rows)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_hash = exact_duplicates._placing_hash

    def hash_with_collisions(column):
        return original_hash(lit(0) if column == "content" else column)

    monkeypatch.setattr(exact_duplicates, "_placing_hash", hash_with_collisions)
    rows = generate_corpus_with_duplicates(seed=2)
    result_df = find_exact_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), range_bytes=5_000
    )
    assert to_multiset(result_df) == reference_duplicate_groups(rows)


def test_skewed_group_is_split_across_ranges_in_one_shuffle_without_python_udfs(spark):
    docs_df = spark.createDataFrame(
        generate_corpus_with_duplicates(seed=3, size=6_000), DOCUMENTS_SCHEMA
    )
    docs_df = docs_df.withColumn("row", col("doc_id"))
    boundaries = exact_duplicates._sample_range_boundaries(docs_df, range_bytes=40_000)
    runs_df = exact_duplicates._find_duplicate_runs(
        exact_duplicates._partition_by_range(docs_df, boundaries)
    )
    assert max(Counter(row.range for row in runs_df.collect()).values()) < 6_000 / 8
    assert runs_df.where("cut_content is not null").count() <= 2 * len(boundaries)
    plan = get_physical_plan(runs_df).split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_max_ranges_caps_boundaries_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "MAX_RANGES", 3)
    rows = generate_corpus_with_duplicates(seed=4)
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    assert (
        1
        <= len(exact_duplicates._sample_range_boundaries(docs_df, range_bytes=2_000))
        <= 4
    )
    assert to_multiset(
        find_exact_duplicates(docs_df, range_bytes=2_000)
    ) == reference_duplicate_groups(rows)


@pytest.mark.parametrize("range_bytes", [50_000, exact_duplicates.RANGE_BYTES])
def test_handles_edge_case_rows(spark, range_bytes):
    long_text = "é word " * 150_000
    texts = [None, "", " ", "\n\t", "a", "A", " a", "a ", "a ", "a\0", "a\x1c", "a\x85"]
    rows = [
        *enumerate(
            [
                *texts,
                long_text,
                long_text + "x",
                long_text + "y",
                long_text.replace(" ", "\n"),
            ]
        )
    ]
    rows += [(4, "a"), (4, "b"), (None, "a"), (None, "c"), (None, "c"), (-(2**63), "b")]
    result_df = find_exact_duplicates(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), range_bytes
    )
    assert to_multiset(result_df) == reference_duplicate_groups(rows)


def test_deduplication_preserves_all_columns_despite_name_collisions(spark):
    docs_df = documents(spark, ["one  two", "one two", None, "", "three"])
    colliding_columns = [
        "range",
        "run",
        "row",
        "kept",
        "content",
        "key",
        "whole",
        "shares",
        "a.b",
    ]
    wide_df = docs_df.union(docs_df).withColumns(
        dict.fromkeys(colliding_columns, col("doc_id") + 10)
    )
    deduplicated_df = drop_exact_duplicates(wide_df, range_bytes=100)
    assert deduplicated_df.columns == wide_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        wide_df.where("doc_id in (0, 2, 4)").distinct()
    )
    assert to_multiset(find_exact_duplicates(wide_df)) == reference_duplicate_groups(
        docs_df.collect() * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
