"""Shared helpers for operators that process document DataFrames."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    xxhash64,
)

from rollcall.files.scratch import stage
from rollcall.llm.arrays import CHUNK_BYTES

_MIN_TASK_BYTES = 1 << 20
_PIECE_CHARS = 256
_LOW_FOOTPRINT_CONF = {
    # Without this, a finished query's shuffle files remain until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the Arrow batch size, since both the JVM and Python hold several copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return coalesce(column, lit("")).alias(column)


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each span's zero-based ``start`` and ``length``, in code points.

    Spark locates a code point by scanning from the start of the string. To keep the cost linear,
    the text is split into short fixed-size chunks and each span is read from the chunks it covers.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        first, count = (
            floor(span[name] / _PIECE_CHARS) for name in ("start", "length")
        )
        segment = array_join(
            F.slice(chunks, (first + 1).cast("int"), (count + 2).cast("int")), ""
        )
        return substr(segment, span["start"] % _PIECE_CHARS + 1, span["length"])

    wrapped_chunks = array(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PIECE_CHARS}}}+"), 0)
    )
    return transform(
        wrapped_chunks,
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )[0]


def unnest_row(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing fields of the same name.

    Operators nest their input in this struct to avoid name collisions with their internal columns.
    """
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: col("row")[name] for name in names} | dict(new_columns)
    return df.select(*(column.alias(name) for name, column in columns.items()))


def estimate_text_bytes(docs_df: DataFrame) -> int:
    """Estimate the in-memory size in bytes as the ``text`` size plus a small per-row overhead."""
    return docs_df.agg(F.sum(octet_length(text_or_empty()) + 32)).first()[0] or 0


def compute_task_count(df: DataFrame, total_bytes: int, task_bytes: int) -> int:
    """Return a task count that keeps each task within ``task_bytes`` and avoids idle cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, ceil(total_bytes / task_bytes), min(cores, total_bytes // _MIN_TASK_BYTES)
    )


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its ID as a string, modulo ``n_folds``."""
    return crc32(col(id_column).cast("string").cast("binary")) % n_folds


def sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, label_column: str, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents by ID hash, returning ``doc_id, label, text``.

    ``label`` is true where ``label_column`` is 1. Null IDs, null labels and IDs with conflicting
    labels are dropped. IDs with multiple texts are deduplicated by keeping the maximum text.
    """
    non_null_df = labels_df.select(
        "doc_id", (col(label_column).cast("int") == 1).alias("label")
    ).dropna()
    label_range_df = non_null_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    sampled_df = (
        label_range_df.filter("label = top")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    texts_df = docs_df.select(col("doc_id").cast("bigint"), text_or_empty())
    joined_df = texts_df.join(broadcast(sampled_df), "doc_id")
    return joined_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce executor memory and disk usage."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    try:
        for key, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def stage_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Stage the DataFrame and have Spark delete its upstream shuffle files immediately."""
    with frugal(df.sparkSession):
        return stage(df)
