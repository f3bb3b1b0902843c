"""Write reports and findings for multiple batches at once, with one directory per batch."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    regexp_replace,
    substring,
)

from rollcall.files.paths import SharedPath
from rollcall.files.versions import VersionedFolder, get_batch_versions, publish_batches
from rollcall.functions.batches import extract_batch_date_from_path
from rollcall.layouts import REPORTS, DEFAULT_LAYOUT, Layout, Report
from rollcall.operators.ordering import preserve_order_for_write
from rollcall.operators.reports import ReportRows, row_counts
from rollcall.session import run_concurrently
from rollcall.sources.csv_files import (
    ROWS_PER_FILE,
    csv_writer,
    read_csv,
    write_headings,
)

# Worklist columns in output order, mapped to their CSV headers.
WORKLIST_HEADERS = {
    "hospital": "Hospital",
    "place": "Place",
    "patient_id": "Registry ID",
    "category_count": "Discrepancies",
    "categories": "Categories",
}


def write_report_by_batch(
    df: DataFrame,
    report: Report,
    folder: SharedPath,
    batch_dates: Sequence[date],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Publish presorted rows as CSV per batch; empty batches get a header-only file."""
    writer = csv_writer(
        preserve_order_for_write(df, ["batch_date"]), report.headings, ["batch_date"]
    )
    write_empty = partial(write_headings, headings=report.headings)
    with publish_batches(
        folder / report.title, batch_dates, write_empty
    ) as staging_dir:
        writer.option("maxRecordsPerFile", rows_per_file).save(staging_dir.uri)


def read_report_by_batch(
    report: Report, folder: SharedPath, batch_dates: Sequence[date]
) -> DataFrame:
    """Read a published report for the given batches, including spacer rows."""
    paths = [
        get_batch_versions(folder / report.title, day).current().path
        for day in batch_dates
    ]
    df = read_csv(folder.spark, paths, report.headings)
    return df.select(
        extract_batch_date_from_path().alias("batch_date"), *report.headings
    )


@dataclass(frozen=True)
class PublishedReports:
    """Published report directories by batch date, each containing the seven report tables."""

    spark: SparkSession
    folders: Mapping[date, SharedPath]

    def read(self, report: Report) -> DataFrame:
        """Read one report across all batches, including spacer rows."""
        paths = (folder / report.title for folder in self.folders.values())
        df = read_csv(self.spark, paths, report.headings)
        return df.select(extract_batch_date_from_path().alias("batch_date"), "*")

    def row_counts(self) -> DataFrame:
        """Count the written records per batch and report in a single scan."""
        folders = self.folders.values()
        records_df = read_csv(
            self.spark, folders, ["first_field"], recursiveFileLookup=True
        )
        title_expr = "url_decode(split_part(_metadata.file_path, '/', -2)) as report"
        keys_df = records_df.select(
            extract_batch_date_from_path().alias("batch_date"), expr(title_expr)
        )
        return row_counts(keys_df, list(self.folders))


def write_all_reports(
    report_rows: ReportRows,
    folder: SharedPath,
    batch_dates: Sequence[date],
    layout: Layout = DEFAULT_LAYOUT,
) -> PublishedReports:
    """Publish each batch's seven report tables together as a single version."""
    spark = folder.spark
    reports = [layout.report(report) for report in REPORTS]

    def write_report(report: Report) -> None:
        writer = csv_writer(report_rows.table(report), report.headings, ["batch_date"])
        writer.save((staging_dir / report.title).uri)

    def publish_batch(batch_date: date) -> SharedPath:
        with get_batch_versions(folder, batch_date).publish() as version_dir:
            for report in reports:
                partition_dir = staging_dir / report.title / f"batch_date={batch_date}"
                if partition_dir.exists():
                    partition_dir.move_to(version_dir / report.title)
                else:
                    write_headings(version_dir / report.title, report.headings)
        return version_dir

    with folder.staging() as staging_dir:
        run_concurrently(spark, [partial(write_report, report) for report in reports])
        version_dirs = run_concurrently(
            spark, [partial(publish_batch, day) for day in batch_dates]
        )
    return PublishedReports(spark, dict(zip(batch_dates, version_dirs)))


def write_table_by_batch(
    df: DataFrame, folder: SharedPath, batch_dates: Sequence[date]
) -> DataFrame:
    """Publish rows as Parquet, replacing the given batches, and return the stored data."""

    def write_empty(version_dir: SharedPath) -> None:
        df.limit(0).write.parquet(version_dir.uri)

    with publish_batches(folder, batch_dates, write_empty) as staging_dir:
        # Partition by a copy of batch_date so it stays in the files and a batch can be read alone.
        df.withColumn("batch", col("batch_date")).write.partitionBy("batch").parquet(
            staging_dir.uri
        )
    paths = [get_batch_versions(folder, day).current().path.uri for day in batch_dates]
    return folder.spark.read.schema(df.schema).parquet(*paths)


def write_worklists(worklists_df: DataFrame, folder: SharedPath) -> None:
    """Publish one CSV file per hospital, so that each receives only its own patients.

    Hospital names can be long, null or unsafe in a path, so each partition is named with a
    truncated slug of the name plus an MD5 hash of the full name.
    """
    slug = substring(regexp_replace("hospital", "[^A-Za-z0-9]+", "-"), 1, 60)
    site = coalesce(concat(slug, lit("-"), md5("hospital")), lit("no-hospital"))
    partitioned_df = worklists_df.withColumn("site", site).repartition("site")
    writer = csv_writer(
        partitioned_df.sortWithinPartitions("site", "place"), WORKLIST_HEADERS, ["site"]
    )
    with VersionedFolder(folder).publish() as version_dir:
        writer.save(version_dir.uri)
