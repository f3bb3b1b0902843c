"""Detect periodic runs (tandem repeats) in text and collapse each to its first period.

A *run* is a maximal range of consecutive words in which words ``period`` apart are identical. It
has no smaller period, spans at least two periods and ``min_length`` words, and cannot be extended
in either direction. Runs with different periods may overlap or nest.

For each octave of periods, a document is split into overlapping tiles that are solved
independently (``run_tiles``). The resulting fragments are shuffled by document and period, then
merged into runs. Tiles are solved map-side unless the document is long enough to justify
distributing them across the cluster; the result is the same either way.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    split,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollcall.llm.arrays import (
    sizes_to_offsets,
    split_batches,
    flatten_bytes,
    ranges,
    slice_by_size,
    split_bytes,
)
from rollcall.llm.corpus import (
    collapse_whitespace,
    stage_and_clean_shuffle,
    text_or_empty,
    unnest_row,
)
from rollcall.llm.run_tiles import Octave, Tiles, find_run_fragments
from rollcall.llm.words import WHITE_SPACE, split_words
from rollcall.operators.joins import join_skewed

# Each row is a fragment or a pending tile. For a tile, ``period`` is its octave, ``start`` and
# ``end`` delimit its boundaries, and ``words`` holds its 32-bit word codes from index ``low``.
_PIECE_SCHEMA = pa.schema(
    {
        "document": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "period": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "low": pa.int64(),
        "words": pa.binary(),
    }
)
_CODE_BYTES = 4
_WORDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class RunSettings:
    """Minimum run length and partitioning settings for run detection.

    Only ``min_length``, in words, affects the result. ``tile_words`` is the minimum tile size
    excluding overlap. Tiles of texts longer than ``spread_words`` are distributed across tasks.
    """

    min_length: int = 12
    tile_words: int = 2048
    spread_words: int = 1 << 19

    def __post_init__(self):
        if min(self.min_length, self.tile_words) < 1:
            raise ValueError("min_length and tile_words must be at least 1")


def find_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Return ``doc_id, start, length, period`` for every run, using zero-based word positions.

    Words are split on ASCII whitespace and compared exactly. Null and empty texts have no words,
    and empty input returns no rows. Runs from duplicate rows are listed once; different texts with
    the same id, or a null id, are searched separately. A text of ``n`` words takes roughly
    ``n log n`` time. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _compute_runs(docs, settings).select(
        "document.doc_id", "start", "length", "period"
    )


def collapse_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """Add each row's ``runs``, as defined by ``find_runs``, and its ``collapsed`` text.

    ``runs`` lists ``start, length, period``, sorted by start and then period. ``collapsed`` drops
    the words after the first period of each run and joins the rest with single spaces. A null or
    empty text has no runs and collapses to an empty string. All rows are returned, including
    duplicates. Other columns are preserved unless they share a name with an added column.
    """
    run_summaries = stage_and_clean_shuffle(
        _summarize_runs(_compute_runs(docs, settings))
    )
    rows = docs.select(_build_document_key(), struct("*").alias("row"))
    normalized_text = trim(collapse_whitespace(coalesce("row.text", lit(""))))
    words = when(isnotnull("runs"), split("spaced", " "))
    joined = join_skewed(rows, run_summaries, ["document"], "left").withColumn(
        "spaced", normalized_text
    )
    retained_words_sql = """concat(
        flatten(transform(gaps, gap -> slice(words, int(gap.start) + 1, int(gap.length)))),
        slice(words, int(tail) + 1, size(words)))"""
    new_columns = {
        "runs": coalesce("runs", array()),
        "collapsed": expr(
            f"if(runs is null, spaced, array_join({retained_words_sql}, ' '))"
        ),
    }
    return unnest_row(joined.withColumn("words", words), new_columns)


def _build_document_key() -> Column:
    """Build a composite key from the id and text hash, since ids may be duplicated or null."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("document")


def _compute_runs(docs: DataFrame, settings: RunSettings) -> DataFrame:
    def tile_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield from _process_chunk(chunk, settings)

    def solve_pending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _solve_pending_tiles(batch, settings)

    pieces = docs.select(_build_document_key(), text_or_empty()).mapInArrow(
        tile_documents, from_arrow_schema(_PIECE_SCHEMA)
    )
    # One shuffle both deduplicates output from duplicate rows and distributes long texts' tiles.
    return _merge_fragments(pieces.distinct().mapInArrow(solve_pending, pieces.schema))


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent fragments with the same document and period."""
    window = Window.partitionBy("document", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_run_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    marked = fragments.withColumn("opens", new_run_start)
    with_run_start = marked.withColumn("start", F.max("opens").over(window))
    return with_run_start.groupBy("document", "period", "start").agg(
        expr("max(end) + period - start as length")
    )


def _summarize_runs(runs: DataFrame) -> DataFrame:
    """Aggregate each document's ``runs`` and retained word ranges: ``gaps`` and ``tail`` onward."""
    repeats = runs.withColumns(
        {"cut": expr("start + period"), "end": expr("start + length")}
    )
    window = Window.partitionBy("document").orderBy("cut")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    gap_sql = "if(cut > resume, struct(resume as start, cut - resume as length), null)"
    return (
        repeats.withColumn(
            "resume", coalesce(F.max("end").over(preceding_rows), lit(0))
        )
        .groupBy("document")
        .agg(
            expr("sort_array(collect_list(struct(start, length, period))) as runs"),
            expr(f"sort_array(collect_list({gap_sql})) as gaps"),
            F.max("end").alias("tail"),
        )
    )


def _process_chunk(
    chunk: pa.RecordBatch, settings: RunSettings
) -> Iterator[pa.RecordBatch]:
    """Yield fragments for texts of up to ``spread_words`` words, and pending tiles for the rest."""
    words = split_words(chunk["text"], WHITE_SPACE, fold_case=False)
    starts, ends = words.bounds[:-1], words.bounds[1:]
    is_long = ends - starts > settings.spread_words
    for bit in range(int((ends - starts).max() // 2).bit_length()):
        octave = Octave(1 << bit, settings.min_length)
        tiles = Tiles.over(
            starts, np.where(is_long, starts, ends), octave, settings.tile_words
        )
        yield _solve_tiles(words.codes, tiles, chunk["document"], starts)
        tiles = Tiles.over(
            starts, np.where(is_long, ends, starts), octave, settings.tile_words
        )
        yield from _serialize_tiles(words.codes, tiles, chunk["document"], starts)


def _solve_tiles(
    codes: np.ndarray, tiles: Tiles, doc_keys: pa.Array, doc_offsets: np.ndarray
) -> pa.RecordBatch:
    """Find the tiles' run fragments. ``doc_offsets`` gives each document's start in ``codes``."""
    tile_indices, period, start, end = find_run_fragments(codes, tiles)
    doc_indices = tiles.owner[tile_indices]
    columns = [
        doc_keys.take(doc_indices),
        period,
        start - doc_offsets[doc_indices],
        end - doc_offsets[doc_indices],
    ]
    return _to_record_batch(
        *columns, pa.nulls(len(tile_indices)), pa.nulls(len(tile_indices))
    )


def _serialize_tiles(
    codes: np.ndarray, tiles: Tiles, doc_keys: pa.Array, doc_offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize each tile as a row that includes its word codes."""
    sizes = tiles.high - tiles.low
    for batch_slice in slice_by_size(sizes, _WORDS_PER_BATCH):
        doc_indices = tiles.owner[batch_slice]
        positions = (
            offsets[batch_slice] - doc_offsets[doc_indices]
            for offsets in (tiles.start, tiles.stop, tiles.low)
        )
        tile_codes = codes[ranges(tiles.low[batch_slice], sizes[batch_slice])]
        packed_codes = split_bytes(
            tile_codes, _CODE_BYTES * sizes_to_offsets(sizes[batch_slice])
        )
        octaves = np.full(len(doc_indices), tiles.octave.first)
        yield _to_record_batch(
            doc_keys.take(doc_indices), octaves, *positions, packed_codes
        )


def _solve_pending_tiles(
    pieces: pa.RecordBatch, settings: RunSettings
) -> Iterator[pa.RecordBatch]:
    """Solve pending tiles and pass existing fragments through unchanged."""
    yield pieces.filter(pieces["words"].is_null())
    pending = pieces.filter(pieces["words"].is_valid())
    for min_period in pending["period"].unique().to_pylist():
        rows = pending.filter(pc.equal(pending["period"], min_period))
        packed_codes, byte_offsets = flatten_bytes(rows["words"])
        low = byte_offsets[:-1] // _CODE_BYTES
        high = byte_offsets[1:] // _CODE_BYTES
        doc_offsets = low - rows["low"].to_numpy()
        start, stop = (doc_offsets + rows[name].to_numpy() for name in ("start", "end"))
        octave = Octave(min_period, settings.min_length)
        tiles = Tiles(octave, np.arange(len(rows)), low, start, stop, high)
        yield _solve_tiles(
            packed_codes.view(np.int32), tiles, rows["document"], doc_offsets
        )


def _to_record_batch(*columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=_PIECE_SCHEMA.names).cast(_PIECE_SCHEMA)
