"""Benchmark search phrases (word n-grams), split into partitions that fit in task memory.

A single-partition benchmark is serialized with the search tasks. For larger benchmarks, tasks build
the partitions and write them to shared storage, and each search reads them one at a time.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.files.scratch import new_scratch_path
from rollcall.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, ranges
from rollcall.llm.corpus import text_or_empty, estimate_text_bytes
from rollcall.llm.task_files import validate_arrow_access, create_file, open_file
from rollcall.llm.words import NOT_ALPHANUMERIC, split_words

# Approximate bytes of benchmark data a task holds in memory at a time.
PART_BYTES = 8 << 20


@dataclass(frozen=True)
class Phrases:
    """Distinct benchmark n-grams, stored as spans of word ``codes`` and mapped to their items."""

    vocabulary: pa.Array
    item_ids: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "Phrases":
        """Build n-grams of ``width`` words from ``item_id, text``. A shorter item is one n-gram."""
        words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        starts, sizes, offsets = words.windows(width)
        phrase_ids = np.zeros(len(starts), np.int64)
        for position in range(width):
            word_codes = (words.codes.take(starts + position, mode="clip") + 1) * (
                sizes > position
            )
            _, first_indices, phrase_ids = np.unique(
                phrase_ids << 32 | word_codes, True, True
            )
        return cls(
            words.vocabulary,
            items["item_id"].combine_chunks(),
            words.codes,
            starts[first_indices],
            sizes[first_indices],
            offsets_to_segment_ids(offsets)[np.argsort(phrase_ids)],
            sizes_to_offsets(np.bincount(phrase_ids)),
        )

    @classmethod
    def read(cls, folder: str, file_name: str) -> "Phrases":
        """Load a partition saved by ``write``."""
        with open_file(folder, file_name) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        vocabulary, item_ids, *numeric_columns = (
            column.values for column in batch.columns
        )
        return cls(
            vocabulary, item_ids, *(column.to_numpy() for column in numeric_columns)
        )

    def write(self, folder: str) -> str:
        """Write the partition from a task as one Arrow row of lists and return the file name."""
        fields = vars(self).items()
        batch = pa.record_batch(
            {
                field: pa.LargeListArray.from_arrays([0, len(array)], array)
                for field, array in fields
            }
        )
        file_name, stream = create_file(folder, ".arrow")
        with stream, pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write_batch(batch)
        return file_name

    def ids_of(self, phrase_ids: np.ndarray) -> list[str]:
        """Return the IDs of the items that contain any of the given phrases."""
        starts = self.item_bounds[phrase_ids]
        ends = self.item_bounds[phrase_ids + 1]
        return self.item_ids.take(
            np.unique(self.items[ranges(starts, ends - starts)])
        ).to_pylist()


@dataclass(frozen=True)
class StoredParts:
    """Partition files from successful task attempts. Files orphaned by lost tasks are ignored."""

    folder: str
    names: list[str]

    def __iter__(self) -> Iterator[Phrases]:
        return (Phrases.read(self.folder, name) for name in self.names)


def partition_benchmark(
    benchmark_df: DataFrame, ngram_size: int, part_bytes: int = PART_BYTES
) -> Iterable[Phrases]:
    """Split ``item_id, text`` rows into phrase partitions that tasks can iterate repeatedly.

    Null IDs and texts become empty strings, and duplicate rows are dropped. Rows are
    hash-partitioned on both ID and text to avoid skew from a frequent ID or a frequent text.
    """
    item_id = expr("coalesce(string(item_id), '') as item_id")
    items_df = benchmark_df.select(item_id, text_or_empty()).distinct()
    n_parts = ceil(
        estimate_text_bytes(items_df.selectExpr("item_id || text as text")) / part_bytes
    )
    if n_parts <= 1:
        return [Phrases.of(items_df.toArrow(), ngram_size)]
    folder = new_scratch_path(benchmark_df.sparkSession, "phrases").uri
    validate_arrow_access(folder)

    def write_partition(partition: pa.Table) -> pa.Table:
        return pa.table({"name": [Phrases.of(partition, ngram_size).write(folder)]})

    partitioned_df = items_df.withColumn(
        "part", expr(f"pmod(xxhash64(item_id, text), {n_parts})")
    )
    file_names_df = partitioned_df.groupBy("part").applyInArrow(
        write_partition, "name string"
    )
    return StoredParts(folder, [name for (name,) in file_names_df.collect()])
