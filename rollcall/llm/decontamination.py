"""Find and remove passages in training documents that overlap with benchmark items.

Documents are grouped into shards of a few megabytes, each with an FM-index built by the task that
reads it. Benchmark phrases are sent to the shards, so the corpus is never shuffled and each index
is built once, regardless of the number of benchmark partitions.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, lit, struct

from rollcall.files.scratch import stage
from rollcall.llm.arrays import (
    CHUNK_BYTES,
    flatten_bytes,
    offsets_to_segment_ids,
    mark_run_starts,
    slice_texts_by_size,
)
from rollcall.llm.benchmark_phrases import PART_BYTES, Phrases, partition_benchmark
from rollcall.llm.corpus import extract_substrings, unnest_row
from rollcall.llm.fm_index import FMIndex
from rollcall.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

WINDOW_WORDS = 10

_TEXT_END_ID = 1
_FIRST_WORD_ID = 2

_MATCHES_TYPE = (
    "struct<n_words: bigint, item_ids: array<string>, "
    "spans: array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>>"
)
_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    shard_bytes: int = CHUNK_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate rows with the overlap between their ``text`` and a benchmark of ``item_id, text``.

    Text is split into words on non-alphanumeric ASCII characters, and A-Z is lowercased. An n-gram
    is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Adds
    ``n_words``; ``n_hit``, the number of words covered by any match; ``item_ids``, the matching
    items' IDs as sorted strings; and ``spans``, each run of matched words with its ``first_word``,
    ``n_words`` and character range ``[start, end)``. All positions are zero-based.

    Null and empty texts in either input have no words, and a null item ID becomes an empty string.
    Each row is searched independently, including duplicates. Input columns are preserved unless an
    added column has the same name. A very long text gets its own shard. Empty input gives no rows.
    """
    return _add_benchmark_matches(
        docs_df, partition_benchmark(benchmark_df, ngram_size, part_bytes), shard_bytes
    )


def remove_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    length_column: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans that match the benchmark from ``text``, preserving all columns.

    Removing a span can join words into a new match, so modified texts are searched again. A row is
    dropped only if all of its words were removed; null and empty texts are left unchanged. If
    ``length_column`` is given, it is updated with the new length of each modified text. Removal is
    linear in the text length, regardless of the number of spans.
    """
    partitions = partition_benchmark(benchmark_df, ngram_size, part_bytes)
    pending_df = docs_df.select(
        "text", struct("*").withField("text", lit("")).alias("rest")
    )
    clean_dfs = []
    while True:
        matches_df = stage(_add_benchmark_matches(pending_df, partitions, CHUNK_BYTES))
        clean_dfs.append(matches_df.filter("n_hit = 0"))
        partial_match_df = matches_df.filter("n_hit between 1 and n_words - 1")
        if partial_match_df.isEmpty():
            restored_row = F.col("rest").withField("text", F.col("text")).alias("row")
            return (
                reduce(DataFrame.union, clean_dfs).select(restored_row).select("row.*")
            )
        pending_df = partial_match_df.select(_remove_spans().alias("text"), "rest")
        if length_column:
            length = F.length("text").cast(docs_df.schema[length_column].dataType)
            pending_df = pending_df.withColumn(
                "rest", F.col("rest").withField(length_column, length)
            )


def _remove_spans() -> Column:
    gaps_sql = """zip_with(array(0L) || spans.end, spans.start || array(bigint(length(text))),
        (low, high) -> named_struct('start', low, 'length', high - low))"""
    return array_join(extract_substrings(F.col("text"), F.expr(gaps_sql)), "")


def _add_benchmark_matches(
    docs_df: DataFrame, partitions: Iterable[Phrases], shard_bytes: int
) -> DataFrame:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for shard in slice_texts_by_size(texts, shard_bytes):
                yield _search_shard(texts[shard], partitions)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the result.
    matches = arrow_udf(search, _MATCHES_TYPE).asNondeterministic()("row.text")
    matches_df = docs_df.select(struct("*").alias("row")).withColumn("found", matches)
    output_exprs = {
        "n_words": "found.n_words",
        "n_hit": "aggregate(found.spans, 0L, (n, span) -> n + span.n_words)",
        "item_ids": "found.item_ids",
        "spans": "found.spans",
    }
    return unnest_row(
        matches_df, {name: F.expr(expr) for name, expr in output_exprs.items()}
    )


def _search_shard(texts: pa.Array, partitions: Iterable[Phrases]) -> pa.Array:
    """Find each text's matches. ``match_ends[i]`` is the end of the longest match from word i."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD_ID, words.bounds[1:], _TEXT_END_ID)
    )
    match_ends = np.zeros(len(words.codes), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for phrases in partitions:
        phrase_ids, text_ids, match_starts = _occurrences(index, words, phrases)
        np.maximum.at(
            match_ends, match_starts, match_starts + phrases.sizes[phrase_ids]
        )
        run_starts = np.flatnonzero(mark_run_starts(text_ids))
        for text_id, text_phrase_ids in zip(
            text_ids[run_starts].tolist(), np.split(phrase_ids, run_starts[1:])
        ):
            item_ids[text_id].update(phrases.ids_of(np.unique(text_phrase_ids)))
    columns = {
        "n_words": np.diff(words.bounds),
        "item_ids": pa.array([*map(sorted, item_ids)], pa.list_(pa.string())),
        "spans": _merge_spans(texts, words, match_ends),
    }
    return pa.record_batch(columns).to_struct_array()


def _occurrences(
    index: FMIndex, words: TokenizedTexts, phrases: Phrases
) -> tuple[np.ndarray, ...]:
    """Return each match's phrase ID, text index and start word in the shard, sorted by position."""
    codes = pc.index_in(phrases.vocabulary, words.vocabulary).fill_null(-_FIRST_WORD_ID)
    symbols = (codes.to_numpy() + _FIRST_WORD_ID)[phrases.codes]
    phrase_ids, positions = index.find(symbols, phrases.starts, phrases.sizes)
    phrase_ids = phrase_ids[np.argsort(positions)]
    positions = np.sort(positions)
    text_starts = words.bounds + np.arange(len(words.bounds))
    text_ids = np.searchsorted(text_starts, positions, "right") - 1
    return phrase_ids, text_ids, positions - text_ids


def _merge_spans(
    texts: pa.Array, words: TokenizedTexts, match_ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into spans of matched words for each text."""
    is_matched = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    text_ids = offsets_to_segment_ids(words.bounds)
    run_starts = np.flatnonzero(mark_run_starts(is_matched) | mark_run_starts(text_ids))
    first_words = run_starts[is_matched[run_starts]]
    sizes = np.diff(run_starts, append=len(match_ends))[is_matched[run_starts]]
    data, byte_offsets = flatten_bytes(texts)
    utf8_continuations = np.flatnonzero(data >> 6 == 2)
    byte_positions = (
        byte_offsets[text_ids[first_words]],
        words.starts[first_words],
        words.ends[first_words + sizes - 1],
    )
    text_starts, starts, ends = (
        pos - np.searchsorted(utf8_continuations, pos) for pos in byte_positions
    )
    columns = [
        first_words - words.bounds[text_ids[first_words]],
        sizes,
        starts - text_starts,
        ends - text_starts,
    ]
    spans = pa.StructArray.from_arrays(
        [col.astype(np.int64) for col in columns], type=_SPAN_TYPE
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans)
