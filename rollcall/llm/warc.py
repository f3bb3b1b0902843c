"""Write indexed WARC archives and read selected records by byte range.

An archive folder contains ``warc/``, the archive files, and ``index/``, a Parquet table with the
file, offset, length, URL and digest of every record. To read pages, filter the index like any other
table and pass the result to ``read_pages``.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    md5,
    regexp_replace,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.files.scratch import stage
from rollcall.llm.arrays import CHUNK_BYTES, slice_texts_by_size
from rollcall.llm.corpus import compute_task_count, text_or_empty
from rollcall.llm.task_files import validate_arrow_access, create_file, open_file
from rollcall.llm.warc_records import coalesce_ranges, decode_record, encode_record
from rollcall.operators.joins import broadcast_if_small, join_skewed

# Below this payload size, a revisit record saves no space over a second response record.
MIN_REVISIT_BYTES = 100
# Reading through a gap of this size is cheaper than another object store request.
MAX_GAP_BYTES = 256 << 10

# Target maximum number of compressed bytes read per task.
_BYTES_PER_TASK = 64 << 20
_INDEX_COLUMNS = [
    "page_id",
    "url",
    "record_type",
    "record_id",
    "payload_digest",
    "payload_bytes",
]
_INDEX_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload_digest string, "
    "payload_bytes bigint, file string, offset bigint, length bigint"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, date string, record_type string, record_id string, "
    "refers_to_record string, payload binary"
)


def write_archive(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression: int = 1,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row, plus the index, to a new folder.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a ``response`` and
    the rest become ``revisit`` records. Rows with that same id or a null id are also responses.
    A null URL is written as empty, and spaces and control characters are percent-encoded; the index
    keeps the original URL. ``fetched_at`` is a UTC timestamp, or the Unix epoch if null. Other
    columns are ignored. Pages are never split across records, and empty input gives an empty index.
    """
    validate_arrow_access(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[part]
            for batch in batches
            for part in slice_texts_by_size(batch["payload"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name, stream = create_file(f"{folder}/warc", ".warc.gz")
        with stream:
            for chunk in chain([first_chunk], chunks):
                offsets, lengths = [], []
                for page in chunk.to_pylist():
                    offsets.append(stream.tell())
                    lengths.append(stream.write(encode_record(page, compression)))
                locations = {
                    "file": [file_name] * len(chunk),
                    "offset": offsets,
                    "length": lengths,
                }
                yield pa.record_batch(
                    {column: chunk[column] for column in _INDEX_COLUMNS} | locations
                )

    rows = _prepare_records(pages, fetched_at)
    join_keys = ["page_id", "payload_digest"]
    revisits = stage(
        _find_revisits(rows.where(col("payload_bytes") >= min_revisit_bytes))
    )
    records = rows.join(broadcast_if_small(revisits), join_keys, "left").withColumn(
        "record_type", expr("if(refers_to_record is null, 'response', 'revisit')")
    )
    records.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which has one row per record, without opening any WARC files."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    index_df: DataFrame, folder: str, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the stored record for each row of ``index_df``. Revisits have an empty ``payload``."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location
            for batch in batches
            for location in zip(*batch.to_pydict().values())
        )
        spans = coalesce_ranges(locations, max_gap, CHUNK_BYTES)
        for file, file_spans in groupby(spans, attrgetter("file")):
            with open_file(f"{folder}/warc", file) as stream:
                for span in file_spans:
                    data = memoryview(stream.read_at(span.end - span.start, span.start))
                    members = (
                        data[offset - span.start :][:length]
                        for offset, length in span.records
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(decode_record, members)), schema
                    )

    # Spark would size these tasks by the index rows, which are far smaller than their records.
    locations = index_df.select("file", "offset", "length")
    n_tasks = compute_task_count(
        locations, locations.agg(F.sum("length")).first()[0] or 0, _BYTES_PER_TASK
    )
    partitioned = locations.repartitionByRange(n_tasks, "file", "offset")
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def read_pages(index_df: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id, url, date, record_type, refers_to, payload`` for each row of ``index_df``.

    A revisit gets the payload of its original response, even if that is not in ``index_df``, and
    ``refers_to`` holds the original's page id. Each original is read once for all its revisits.
    """
    columns = ["page_id", "url", "date", "record_type", "refers_to", "payload"]
    responses = read_records(index_df.where("record_type = 'response'"), folder)
    revisits = stage(read_records(index_df.where("record_type = 'revisit'"), folder))
    referenced_ids = revisits.selectExpr("refers_to_record as record_id").distinct()
    locations = read_index(index_df.sparkSession, folder).join(
        referenced_ids, "record_id", "left_semi"
    )
    originals = read_records(
        locations.dropDuplicates(["record_id"]), folder
    ).selectExpr("record_id as refers_to_record", "page_id as refers_to", "payload")
    resolved = join_skewed(
        revisits.drop("payload"), originals, ["refers_to_record"], "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(*columns)


def _prepare_records(pages: DataFrame, fetched_at: Column | None) -> DataFrame:
    """Derive the WARC record fields for each page. Identical rows get the same record id."""
    timestamp = lit(None) if fetched_at is None else fetched_at
    date = regexp_replace(
        timestamp.cast("timestamp_ntz").cast("string"), " (.*)", "T$1Z"
    )
    rows = pages.select(
        col("page_id").cast("bigint"),
        "url",
        coalesce(date, lit("1970-01-01T00:00:00Z")).alias("date"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).selectExpr(
        "*",
        "sha2(payload, 256) as payload_digest",
        "bigint(length(payload)) as payload_bytes",
    )
    record_hash = md5(
        concat_ws(" ", "payload_digest", "date", "page_id", lit("@"), "url")
    )
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return rows.withColumn("record_id", uuid)


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_digest, refers_to_record`` for duplicates of an earlier payload."""
    record_keys = stage(
        records.select("payload_digest", "page_id", "record_id").dropna()
    )
    originals = record_keys.groupBy("payload_digest").agg(
        expr("min(struct(page_id, record_id)) as first")
    )
    duplicates = join_skewed(record_keys, originals, ["payload_digest"]).where(
        "page_id > first.page_id"
    )
    return duplicates.selectExpr(
        "page_id", "payload_digest", "first.record_id as refers_to_record"
    ).distinct()
