"""Exact deduplication by sorting on the full text, so equality never depends on a hash.

Sampled boundaries split the normalised texts into range partitions of roughly equal byte size.
Each range is sorted, spilling to disk if needed, so that equal texts are adjacent. Each row is then
compared byte for byte with the previous row, and starts a new *run* of duplicates if they differ.

A boundary is a fixed-width key regardless of text length: a text prefix, a hash of the text, and a
hash of the id. The text hash distributes texts with a common prefix, and the id hash acts as a salt
so that a large duplicate group can span many ranges. Only runs that may cross a boundary are
compared again, using one text per range. Only built-in column expressions are used.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    expr,
    floor,
    isnull,
    lag,
    lit,
    lpad,
    octet_length,
    pmod,
    row_number,
    rpad,
    sha2,
    struct,
    substr,
    substring,
    unhex,
    when,
    xxhash64,
)

from rollcall.files.scratch import stage
from rollcall.llm.corpus import (
    collapse_whitespace,
    stage_and_clean_shuffle,
    text_or_empty,
)
from rollcall.operators.joins import broadcast_if_small, join_skewed

RANGE_BYTES = 32 << 20
# Caps the number of boundaries sent to every task. Past this, ranges grow and their sorts spill.
MAX_RANGES = 1 << 16

_PREFIX_BYTES = 24
_HASH_BYTES = 8
_KEY_BYTES = _PREFIX_BYTES + 2 * _HASH_BYTES
# Per-row sort overhead, excluding the text.
_ROW_BYTES = 64
_SAMPLES_PER_RANGE = 16
# Oversampling factor for the initial sample, so that a small corpus is still partitioned.
_EXTRA_SAMPLES = 128

_RUN_KEY = ["range", "run"]


def find_exact_duplicates(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each ``doc_id, text`` row.

    Texts are compared after collapsing consecutive ASCII whitespace to one space. They are not
    trimmed, and null is treated as empty. The digest is computed on this normalised form. Exactly
    one row per group is ``kept``: one with the smallest id, which is the group's ``keep_id``.
    Repeated rows are counted separately, and null ids sort last. Texts are compared in full
    regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    grouped = _group_duplicates(docs, col("doc_id"), range_bytes)
    return grouped.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged."""
    return (
        _group_duplicates(docs, struct("*"), range_bytes).filter("kept").select("row.*")
    )


def _group_duplicates(docs: DataFrame, payload: Column, range_bytes: int) -> DataFrame:
    """Assign each row to its duplicate group. Kept rows also include ``payload`` as ``row``."""
    rows = docs.select("doc_id", text_or_empty(), payload.alias("row"))
    runs = stage_and_clean_shuffle(
        _find_duplicate_runs(
            _partition_by_range(rows, _sample_range_boundaries(rows, range_bytes))
        )
    )
    merged_runs = broadcast_if_small(
        stage(_merge_boundary_runs(runs.filter("cut_content is not null")))
    )
    return runs.join(merged_runs, _RUN_KEY, "left").withColumns(
        {
            "keep_id": expr("if(whole is null, keep_id, whole.keep_id)"),
            "group_size": coalesce("whole.group_size", "group_size"),
            "kept": expr("leads and (whole is null or whole.leading_range = range)"),
        }
    )


def _normalize_content() -> Column:
    return collapse_whitespace("text").cast("binary")


def _placing_hash(*columns: Column | str) -> Column:
    """Return an 8-byte partitioning hash. Collisions can cause skew but not wrong results."""
    return unhex(lpad(F.hex(xxhash64(*columns)), 2 * _HASH_BYTES, "0"))


def _build_sort_key() -> Column:
    prefix = rpad("content", _PREFIX_BYTES, lit(b"\0"))
    return concat(prefix, _placing_hash("content"), _placing_hash("doc_id"))


def _sample_range_boundaries(rows: DataFrame, range_bytes: int) -> list[bytes]:
    """Return the range boundary keys, estimated from a sample weighted by byte size.

    A row's weight (``shares``) is proportional to its size and rounded stochastically. Before it
    is collected, the sample is downsampled the same way to a few keys per range.
    """
    bytes_per_share = max(1, range_bytes // (_SAMPLES_PER_RANGE * _EXTRA_SAMPLES))
    row_size = octet_length("text") + _ROW_BYTES
    weighted = rows.withColumn(
        "shares", _round_stochastically(row_size / bytes_per_share, "doc_id", "text")
    )
    sample = weighted.filter("shares > 0").withColumn("content", _normalize_content())
    sample = stage(sample.select(_build_sort_key().alias("key"), "shares"))
    n_shares = sample.agg(F.sum("shares")).first()[0] or 0
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_ranges = max(
        ceil(n_shares * bytes_per_share / range_bytes), shuffle_partitions
    )
    n_ranges = min(target_ranges, MAX_RANGES, n_shares // _SAMPLES_PER_RANGE)
    if n_ranges <= 1:
        return []
    sample_rate = n_ranges * _SAMPLES_PER_RANGE / n_shares
    n_copies = _round_stochastically(col("shares") * sample_rate, "key").cast("int")
    downsampled = sample.select(explode(array_repeat("key", n_copies)))
    keys = sorted(bytes(key) for (key,) in downsampled.collect())
    return list(dict.fromkeys(keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _round_stochastically(value: Column, *seed_columns: str) -> Column:
    """Round up with probability equal to the fractional part. Deterministic across task retries."""
    return floor(value + pmod(xxhash64(*seed_columns), lit(1 << 30)) / (1 << 30))


def _partition_by_range(rows: DataFrame, boundaries: Sequence[bytes]) -> DataFrame:
    """Add ``content`` and repartition by ``range``, found by binary search over the boundaries.

    ``is_cut`` flags rows that may have the same text as either boundary of their range.
    """
    packed_boundaries = lit(b"".join(boundaries))

    def get_boundary(index: Column, width: int = _KEY_BYTES) -> Column:
        start = (index - 1) * _KEY_BYTES + 1
        return when(
            index.between(1, len(boundaries)),
            substr(packed_boundaries, start, lit(width)),
        )

    def advance_search(index: Column, stride: Column) -> Column:
        return when(
            get_boundary(index + stride) <= col("key"), index + stride
        ).otherwise(index)

    strides = [lit(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))]
    text_key_bytes = _KEY_BYTES - _HASH_BYTES
    range_bounds = [
        get_boundary(col("range") + offset, text_key_bytes) for offset in (0, 1)
    ]
    with_range = (
        rows.withColumn("content", _normalize_content())
        .withColumn("key", _build_sort_key())
        .withColumn("range", aggregate(array(*strides, lit(0)), lit(0), advance_search))
        .withColumn("is_cut", substring("key", 1, text_key_bytes).isin(range_bounds))
    )
    return with_range.drop("text", "key").repartitionById(len(boundaries) + 1, "range")


def _find_duplicate_runs(partitioned: DataFrame) -> DataFrame:
    """Sort each range into runs of equal text. A boundary run's first row retains its text."""
    content_window = Window.partitionBy("range").orderBy(
        "content", asc_nulls_last("doc_id")
    )
    with_run_starts = partitioned.withColumns(
        {
            "place": row_number().over(content_window),
            "leads": ~equal_null(lag("content").over(content_window), "content"),
        }
    )
    compact_columns = {
        "text_sha256": sha2("content", 256),
        "cut_content": expr("if(leads and is_cut, content, null)"),
        "row": expr("if(leads, row, null)"),
    }
    cumulative_window = Window.partitionBy("range").orderBy("place")
    run_window = Window.partitionBy(*_RUN_KEY)
    return (
        with_run_starts.withColumns(compact_columns)
        .withColumn("run", F.max(expr("if(leads, place, 0)")).over(cumulative_window))
        .withColumn("keep_id", F.min("doc_id").over(run_window))
        .withColumn("group_size", count("*").over(run_window))
        .drop("content", "is_cut", "place")
    )


def _merge_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Group boundary runs by text and attach the group's summary to each run as ``whole``."""
    first_run = F.min(struct(isnull("keep_id"), "keep_id", "range"))
    group_summary = struct(
        first_run["keep_id"].alias("keep_id"),
        first_run["range"].alias("leading_range"),
        F.sum("group_size").alias("group_size"),
    )
    groups = boundary_runs.groupBy("cut_content").agg(group_summary.alias("whole"))
    return join_skewed(boundary_runs, groups, ["cut_content"]).select(
        *_RUN_KEY, "whole"
    )
