"""Input loaders and defaults shared across queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollcall.files.paths import SharedPath
from rollcall.files.scratch import new_scratch_path
from rollcall.operators.batches import latest_batch
from rollcall.operators.matching import (
    filter_accepted,
    match_responses,
    get_successful_lookups,
)
from rollcall.operators.report_order import ReportOrder, join_for_reports
from rollcall.operators.responses import parse_responses
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive

# Queries use fixed values instead of a clock or counter to keep results deterministic.
RUN_DATE = date(2025, 7, 1)
RUN_TIME = datetime(2025, 7, 1)
REQUEST_NUMBER = 1001


def resolve_output_folder(spark: SparkSession, output: str | None) -> SharedPath:
    """Return the ``output`` path if given, otherwise a new path on shared scratch storage."""
    return SharedPath(spark, output) if output else new_scratch_path(spark, "output")


def load_all_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load parsed records from all archived response files."""
    return parse_responses(Archive(spark, data_dir).response_lines(), settings.layout)


def load_all_matched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load matched records for all archived batches."""
    archive = Archive(spark, data_dir)
    return match_responses(
        archive.response_lines(), archive.snapshots(), settings.layout
    )


def load_all_matched_with_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, ReportOrder]:
    """Load matched records for all archived batches, along with their report sort order."""
    archive = Archive(spark, data_dir)
    joined, order = join_for_reports(
        archive.response_lines(), archive.snapshots(), settings.layout
    )
    return filter_accepted(joined), order


def load_latest_matched(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load matched records for the last sent batch. The result is empty if no batch was sent."""
    archive = Archive(spark, data_dir)
    batch_date = latest_batch(archive.run_log())
    lines = archive.responses_to(batch_date)
    snapshot = archive.snapshot_of(batch_date)
    return match_responses(lines, snapshot, settings.layout)


def load_successful_lookups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the latest successful lookup for each patient in each archived batch."""
    records = load_all_records(spark, data_dir, settings)
    return get_successful_lookups(records, Archive(spark, data_dir).snapshots())
