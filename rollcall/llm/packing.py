"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Bin packing depends only on piece lengths, so the plan is computed once for the whole corpus from a
length histogram. Its size depends on the capacity rather than on the corpus size. Each piece is
then assigned a slot by its rank among pieces of the same length.
"""

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
)

from rollcall.llm.arrays import ranges, split_bytes
from rollcall.llm.corpus import stage_and_clean_shuffle
from rollcall.llm.tokens import Vocabulary, encode, compute_encoding_task_count
from rollcall.operators.ordering import number_rows

MAX_SEQUENCE_LENGTH = 4096

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_SCHEMA = (
    "length bigint, first_rank bigint, n_sequences bigint, copies bigint, first_sequence bigint, "
    "first_offset bigint"
)


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` and, if ``with_ids`` is set, ``ids`` as little-endian unsigned 32-bit
    integers. A null or empty text yields one piece containing only the end token. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, token_ids, doc_offsets in encode(batches, vocabulary):
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_indices = ranges(0, n_pieces)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            packed_ids = split_bytes(token_ids, 4 * piece_offsets)
            columns = {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": [zlib.crc32(value.as_buffer()) for value in packed_ids],
            }
            yield pa.record_batch(
                {**columns, "ids": packed_ids} if with_ids else columns
            )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    schema = f"{_PIECE_SCHEMA}, ids binary" if with_ids else _PIECE_SCHEMA
    return texts.coalesce(compute_encoding_task_count(texts)).mapInArrow(
        tokenize_batches, schema
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are preserved unless they share a name with an added column. Pieces of equal length are
    assigned slots in ``doc_id, piece`` order, and each duplicate row gets its own slot.
    """
    rows = stage_and_clean_shuffle(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        list(_assign_slots(counts, capacity)), _SLOT_SCHEMA
    )
    rows = rows.select("length", struct("*").alias("row"))
    ranked = number_rows(rows, ["length", "row.doc_id", "row.piece"], "rank")
    joined = ranked.join(broadcast(slots), "length").withColumn(
        "n", expr("rank - first_rank")
    )
    return joined.filter("n between 0 and n_sequences * copies - 1").selectExpr(
        "row.*",
        "first_sequence + n div copies as sequence_id",
        "first_offset + n % copies * length as offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids`` and list its pieces' start ``offsets`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) as ids",
            "pieces.offset as offsets",
        )
    )


def pack_minimum_slack_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack ``counts[length]`` items of each length, yielding each bin pattern and its bin count.

    Each bin starts with the longest remaining item, which is the hardest to place, and is filled
    with the combination that leaves the least slack. That pattern stays optimal while its items are
    available, so it is reused as many times as possible before the next search.
    """
    remaining = Counter(counts)
    lengths = sorted(counts)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(remaining, lengths, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * n_bins
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _solve_subset_sum(remaining: Counter, lengths: list[int], capacity: int) -> Counter:
    """Select the remaining items with the largest sum up to ``capacity``, preferring long items.

    Bit ``s`` of ``reachable`` is set if some subset of the items considered so far sums to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for i in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[i]
        for _ in range(min(remaining[length], capacity // length)):
            next_reachable = reachable | reachable << length & capacity_mask
            if next_reachable == reachable:
                break
            history.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _assign_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Map rank ranges to sequences and offsets, with all pieces ranked by length starting at 1."""
    next_rank, rank = {}, 1
    for length in sorted(counts):
        next_rank[length], rank = rank, rank + counts[length]
    sequence_id = 0
    for pattern, n_bins in pack_minimum_slack_bins(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], n_bins, copies, sequence_id, offset
            next_rank[length] += n_bins * copies
            offset += length * copies
        sequence_id += n_bins
