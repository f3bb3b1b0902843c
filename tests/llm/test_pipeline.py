"""Tests for the five-stage pipeline, using a synthetic corpus with a case for each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from rollcall.files.scratch import stage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    to_multiset,
    replace_random_words,
    generate_text,
)

# The last four column names collide with the operators' internal columns.
SCHEMA = (
    "doc_id long, text string, n_chars long, kept int, score int, row int, document int"
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    item_text, texts = generate_text(rng, 20), [
        generate_text(rng, 150) for _ in range(200)
    ]
    for n in range(0, 200, 10):
        texts[n] += " you dolt"
        texts[n + 1] = texts[n + 1].replace(" ", " | ")
    texts += [
        texts[2],
        replace_random_words(rng, texts[3], 1),
        f"{generate_text(rng, 80)} {item_text}.",
    ]
    texts += [None, "", "too short"]
    rows = [
        (n, text, text and len(text) or None, 1, 2, 3, None)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 10 != 1), int(n % 10 == 0)) for n in range(150)]
    tables = {
        "documents": spark.createDataFrame(
            [*rows, rows[4], (None, *rows[5][1:])], SCHEMA
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, item_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), rows, item_text


def test_each_stage_affects_only_its_target_rows(spark, corpus):
    data_dir, rows, item_text = corpus
    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {
        None,
        *range(206),
    }
    dropped_ids_by_stage = [
        range(0, 200, 10),
        [*range(1, 200, 10), 203, 204, 205],
        [200, 201, None],
        [],
    ]
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        input_dtypes, docs_df = docs_df.dtypes, stage(
            transform(spark, docs_df, data_dir)
        )
        remaining_ids -= set(dropped_ids)
        assert docs_df.dtypes == input_dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    cleaned_text = rows[202][1].replace(item_text, "")
    expected = [rows[n] for n in sorted(remaining_ids - {202})] + [
        (202, cleaned_text, len(cleaned_text), 1, 2, 3, None)
    ]
    assert sorted(docs_df.collect()) == expected
    chunks = corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    assert sorted(chunk.doc_id for chunk in chunks) == sorted(remaining_ids)


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_downstream_stages_handle_edge_cases_normally_filtered_upstream(spark, corpus):
    data_dir, _, item_text = corpus
    long_text = generate_text(random.Random(2), 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"so {item_text}"),
        (3, f"so {item_text}"),
        (4, f"{long_text} {item_text}"),
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    assert to_multiset(
        corpus_pipeline.deduplicate(spark, docs_df, data_dir)
    ) == Counter(rows[::2])
    cleaned_rows = [*rows[:2], (3, "so "), (3, "so "), (4, f"{long_text} ")]
    assert to_multiset(
        corpus_pipeline.decontaminate(spark, docs_df, data_dir)
    ) == Counter(cleaned_rows)
    chunks = corpus_pipeline.pack(spark, docs_df, data_dir).collect()
    assert sorted(chunk.doc_id for chunk in chunks if chunk.piece == 0) == [
        1,
        2,
        3,
        3,
        4,
    ]
    assert [chunk.length for chunk in chunks if chunk.doc_id < 3] == [1, 1]
    assert sum(chunk.length for chunk in chunks if chunk.doc_id == 4) > 40_000
