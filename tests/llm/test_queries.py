"""Test the queries on the sample tables against their reference SQL and the labels."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from rollcall.llm import queries
from rollcall.llm.statements import load_sql_statement


@pytest.fixture(scope="module")
def tables(sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    ids = [
        doc_id
        for (doc_id,) in connection.sql("select doc_id from documents").fetchall()
    ]
    held_out = [doc_id for doc_id in ids if zlib.crc32(str(doc_id).encode()) % 10 == 0]
    connection.register("held_out_ids", pa.table({"doc_id": held_out}))
    return connection


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.archived_pages, "archived_pages"),
        (queries.quality_verdicts, "text_statistics"),
        (queries.language_model_scores, "unigram_scores"),
        (queries.exact_duplicate_groups, "exact_duplicate_groups"),
    ],
)
def test_leading_query_columns_match_reference_sql(
    spark, sample_dir, tables, query, name
):
    expected = tables.sql(load_sql_statement(name))
    result_df = query(spark, sample_dir)
    assert result_df.columns[: len(expected.columns)] == expected.columns
    rows = sorted(map(tuple, result_df.select(expected.columns).collect()))
    assert rows == [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in sorted(expected.fetchall())
    ]


def test_toxicity_false_positive_rate_and_recall_on_held_out_rows(
    spark, sample_dir, tables
):
    labels = dict(tables.sql("select doc_id, toxic from labels").fetchall())
    scored = (
        queries.compute_toxicity_scores(spark, sample_dir).filter("held_out").collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in scored if row.doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 0.02 * outcomes.count((0, 0))
    assert outcomes.count((1, 1)) >= outcomes.count((1, 0))
