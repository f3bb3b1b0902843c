"""Store a corpus as compressed binary files of token ids that support random access.

The output directory contains ``data/``, with one file per range of document ids, and ``manifest/``,
a Parquet table that lists those files in order. The file layout is little-endian:

- data: the concatenated token ids, encoded with ``patched_blocks``; the last block is padded;
- block index: the byte offset of each block, and of the end of the last one (8 bytes each);
- document index: each document's id (8), id validity flag (1) and token count (8);
- footer: the block count (8), the document count (8) and the magic bytes ``PFOR0001``.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rollcall.llm.arrays import sizes_to_offsets, slice_by_size, split_bytes
from rollcall.llm.corpus import frugal
from rollcall.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from rollcall.llm.task_files import validate_arrow_access, create_file, open_file
from rollcall.llm.tokens import Vocabulary, encode, compute_encoding_task_count

BIT_WIDTH_PERCENTILE = 90

_MAGIC = b"PFOR0001"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
_IDS_PER_READ = 1 << 18


def write_token_files(
    docs: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    percentile: float = BIT_WIDTH_PERCENTILE,
) -> None:
    """Tokenize ``text`` and write the token ids to a new directory, in ascending ``doc_id`` order.

    Null or empty text yields only the end token. Every row is written as a document: null ids sort
    first, and duplicate ids are ordered by text. Empty input produces an empty manifest. Other
    columns are ignored.
    """
    validate_arrow_access(directory)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            name, stream = create_file(f"{directory}/data", ".pfor")
            with stream:
                stats = _write_file(
                    stream,
                    encode(chain([first_batch], batches), vocabulary),
                    percentile,
                )
            yield pa.RecordBatch.from_pylist([{"file": name, **stats}])

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    partitioned = texts.repartitionByRange(compute_encoding_task_count(texts), "doc_id")
    manifest = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    with frugal(docs.sparkSession):
        manifest.write.parquet(f"{directory}/manifest")


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit
    integers, including the end token.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{directory}/data", entry["file"]) as stream:
                yield from TokenFile(stream).documents(entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{directory}/manifest")
    # The manifest has one row per file, and file names sort in the order of their doc_id ranges.
    start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files = manifest.select("file", start.alias("start")).repartition(
        max(1, manifest.count())
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFile:
    """Random-access reader for a single open token file."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_offset = stream.size() - _FOOTER_BYTES
        footer = stream.read_at(_FOOTER_BYTES, footer_offset)
        n_blocks, n_documents, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        index_size = 8 * (n_blocks + 1)
        metadata_size = index_size + _DOCUMENT_DTYPE.itemsize * n_documents
        metadata = stream.read_at(metadata_size, footer_offset - metadata_size)
        self._block_starts = np.frombuffer(metadata[:index_size], "<i8")
        self._documents = np.frombuffer(metadata[index_size:], _DOCUMENT_DTYPE)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)`` of the file."""
        offsets = self._block_starts[start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._stream.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in the file as record batches."""
        doc_offsets = sizes_to_offsets(self._documents["n_tokens"])
        for batch_slice in slice_by_size(self._documents["n_tokens"], _IDS_PER_READ):
            entries = self._documents[batch_slice]
            offsets = doc_offsets[batch_slice.start : batch_slice.stop + 1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": split_bytes(
                        self.ids(offsets[0], offsets[-1]), 4 * (offsets - offsets[0])
                    ),
                }
            )


def _write_file(
    stream: pa.NativeFile, encoded: Iterable[tuple], percentile: float
) -> dict:
    block_sizes = []
    documents = []
    pending_ids = np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_READ):
            data, sizes = encode_blocks(ids[start : start + _IDS_PER_READ], percentile)
            stream.write(data)
            block_sizes.append(sizes)

    for chunk, ids, doc_offsets in encoded:
        entries = np.empty(len(chunk), _DOCUMENT_DTYPE)
        entries["doc_id"] = chunk["doc_id"].fill_null(0)
        entries["has_id"] = chunk["doc_id"].is_valid()
        entries["n_tokens"] = np.diff(doc_offsets)
        documents.append(entries)
        ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        write_blocks(full_blocks)
    write_blocks(np.pad(pending_ids, (0, -len(pending_ids) % BLOCK_SIZE), "edge"))
    block_starts = sizes_to_offsets(np.concatenate(block_sizes))
    entries = np.concatenate(documents)
    stream.write(block_starts.astype("<i8").tobytes() + entries.tobytes())
    stream.write(
        struct.pack(_FOOTER_FORMAT, len(block_starts) - 1, len(entries), _MAGIC)
    )
    n_tokens = int(entries["n_tokens"].sum())
    return {"n_documents": len(entries), "n_tokens": n_tokens, "n_bytes": stream.tell()}
