"""Audit snapshots: dated CSV copies of the registry data as of the time each batch was sent."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from rollcall.files.paths import SharedPath
from rollcall.files.versions import (
    find_batch_partition,
    get_batch_versions,
    publish_batches,
    list_published_batches,
)
from rollcall.functions.batches import (
    format_batch_name,
    parse_batch_date,
    by_batch,
    extract_batch_date,
)
from rollcall.functions.csv_text import format_record
from rollcall.layouts import SNAPSHOT_COLUMNS, SNAPSHOT_HEADINGS, DEFAULT_LAYOUT, Layout
from rollcall.operators.extract import extract_order, format_snapshot_rows
from rollcall.operators.ordering import (
    repartition_before_sort,
    materialise_runs,
    number_runs,
)
from rollcall.sources import csv_files
from rollcall.sources.large_csv import needs_splitting, read_large_csv
from rollcall.sources.reports import write_table_by_batch
from rollcall.tables import SCHEMAS

LINE_ENDING = "\r\n"


@dataclass(frozen=True)
class SnapshotFolder:
    """A directory with one snapshot per batch, stored under the batch name."""

    path: SharedPath
    layout: Layout = DEFAULT_LAYOUT

    def save(
        self,
        extract_df: DataFrame,
        batch_date: date,
        rows_per_file: int = csv_files.ROWS_PER_FILE,
    ) -> None:
        """Sort and save an extract, replacing any existing snapshot for the batch date."""
        sorted_df = format_snapshot_rows(
            repartition_before_sort(extract_df, SNAPSHOT_COLUMNS)
        ).orderBy(*extract_order())
        is_file_start = _row_index_in_partition() % rows_per_file == 0
        text_df = sorted_df.select(_format_csv_record(is_file_start, self._headings))
        writer = text_df.write.option("maxRecordsPerFile", rows_per_file)
        versions = get_batch_versions(self.path, batch_date)
        with versions.publish() as version_dir, version_dir.staging() as staging_dir:
            writer.text(staging_dir.uri, lineSep=LINE_ENDING)
            part_files = staging_dir.glob("part-*", skip_empty=True)
            if not part_files:
                part_files = [staging_dir / "headings"]
                part_files[0].create(self._headings)
            csv_files.rename_part_files(
                part_files, version_dir, format_batch_name(batch_date)
            )

    def restore(self, archived_df: DataFrame) -> None:
        """Restore snapshot files from archived rows, writing all batches in one job."""
        first_line_numbers = dict(
            archived_df.groupBy("batch_date").min("line_no").collect()
        )
        is_batch_start = col("line_no") == by_batch(first_line_numbers, "bigint")
        text_df = archived_df.orderBy("batch_date", "line_no").select(
            "batch_date",
            _format_csv_record(
                (_row_index_in_partition() == 0) | is_batch_start, self._headings
            ),
        )
        # Override any session-level record limit, which would create extra files without headers.
        writer = text_df.write.partitionBy("batch_date").option("maxRecordsPerFile", 0)
        with publish_batches(self.path, first_line_numbers) as staging_dir:
            writer.text(staging_dir.uri, lineSep=LINE_ENDING)
            for batch_date in first_line_numbers:
                partition_dir = find_batch_partition(staging_dir, batch_date)
                csv_files.rename_part_files(
                    partition_dir.glob("part-*"),
                    partition_dir,
                    format_batch_name(batch_date),
                )

    def batch_dates(self) -> list[date]:
        """List the batch dates that have a snapshot, oldest first."""
        return list_published_batches(self.path)

    def location(self, batch_date: date) -> SharedPath:
        """Return the directory of the batch's current snapshot version."""
        return get_batch_versions(self.path, batch_date).current().path

    def read(self, *batch_dates: date) -> DataFrame:
        """Read the snapshots for the given batches."""
        return read_snapshot_files(self.path.spark, map(self.location, batch_dates))

    @property
    def _headings(self) -> str:
        return csv_files.format_header_line(
            self.layout.headed(SNAPSHOT_HEADINGS), LINE_ENDING
        )


@dataclass(frozen=True)
class ImportedSnapshots:
    """Legacy snapshots that predate these jobs, stored as a table partitioned by batch."""

    path: SharedPath

    def take_over(self, archive_dir: SharedPath) -> list[date]:
        """Import CSV files whose names contain a batch name, and return their batch dates.

        Existing data for those batches is replaced; other batches are unchanged.
        """
        files = [
            file for file in archive_dir.glob("*.csv") if parse_batch_date(file.name)
        ]
        batch_dates = sorted({parse_batch_date(file.name) for file in files})
        if files:
            write_table_by_batch(
                read_split_snapshots(archive_dir.spark, files), self.path, batch_dates
            )
        return batch_dates

    def batch_dates(self) -> list[date]:
        """List the imported batch dates, oldest first."""
        return list_published_batches(self.path)

    def location(self, batch_date: date) -> SharedPath:
        """Return the directory of the batch's current imported version."""
        return get_batch_versions(self.path, batch_date).current().path

    def read(self, *batch_dates: date) -> DataFrame:
        """Read the given batches. ``line_no`` is each record's position in its source file."""
        paths = (self.location(batch_date).uri for batch_date in batch_dates)
        return self.path.spark.read.schema(SCHEMAS["audit_snapshots"]).parquet(*paths)


def write_single_files(
    archived_df: DataFrame, folder: SharedPath, layout: Layout = DEFAULT_LAYOUT
) -> None:
    """Export each archived snapshot as ``<batch>.csv``, for tools that require a single file.

    Each file has one writer, so parallelism is one task per batch. ``restore`` has no such limit.
    """
    first_line_numbers = dict(
        archived_df.groupBy("batch_date").min("line_no").collect()
    )
    header_line = csv_files.format_header_line(
        layout.headed(SNAPSHOT_HEADINGS), LINE_ENDING
    )
    text = _format_csv_record(
        col("line_no") == by_batch(first_line_numbers, "bigint"), header_line
    )
    sorted_df = archived_df.repartition("batch_date").sortWithinPartitions(
        "batch_date", "line_no"
    )
    writer = sorted_df.select("batch_date", text).write.partitionBy("batch_date")
    with folder.staging() as staging_dir:
        writer.option("maxRecordsPerFile", 0).text(staging_dir.uri, lineSep=LINE_ENDING)
        part_files = {
            day: find_batch_partition(staging_dir, day).glob("part-*")
            for day in first_line_numbers
        }
        folder.gather(
            {
                f"{format_batch_name(day)}.csv": part
                for day, (part,) in part_files.items()
            }
        )


def read_snapshot_files(spark: SparkSession, paths: Iterable[SharedPath]) -> DataFrame:
    """Read snapshot files or directories into the ``audit_snapshots`` schema.

    The batch date is parsed from the file name, and ``line_no`` is 1-based within each batch. If
    every file fits in one task, they are read whole with no shuffle; otherwise they are split.
    """
    paths = list(paths)
    if needs_splitting(spark, paths):
        return read_split_snapshots(spark, paths)
    df = csv_files.read_csv(spark, paths, SNAPSHOT_COLUMNS, LINE_ENDING)
    dated_df = df.withColumn("batch_date", extract_batch_date("_metadata.file_name"))
    runs = materialise_runs(dated_df, csv_files.file_split())
    numbered_df = number_runs(runs, "line_no", per=["batch_date"])
    return numbered_df.select("batch_date", "line_no", *SNAPSHOT_COLUMNS)


def read_split_snapshots(spark: SparkSession, paths: Iterable[SharedPath]) -> DataFrame:
    """Read snapshots into the ``audit_snapshots`` schema, splitting files across tasks by size."""
    df = read_large_csv(spark, paths, SNAPSHOT_COLUMNS, extract_batch_date("file_name"))
    return df.withColumnsRenamed({"table": "batch_date", "record_no": "line_no"})


def _format_csv_record(is_file_start: Column, header_line: str) -> Column:
    """Format a row as a CSV record, prepending the header if it is the first row of a file.

    Records are formatted manually because Spark's CSV writer, when configured for CRLF line
    endings, also rewrites line feeds inside values.
    """
    header = when(is_file_start, header_line).otherwise("")
    return concat(header, format_record(SNAPSHOT_COLUMNS)).alias("text")


def _row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition: the lower 33 bits of Spark's row ID."""
    return monotonically_increasing_id() % 2**33
