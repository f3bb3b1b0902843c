"""The request stage: land the registry, build the extract, save snapshots and send requests."""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollcall.files.scratch import checkpoint
from rollcall.files.versions import VersionedFolder
from rollcall.functions.batches import format_batch_name, by_batch
from rollcall.functions.csv_text import format_record
from rollcall.layouts import SNAPSHOT_COLUMNS
from rollcall.operators.extract import build_extract, add_extract_ordinal
from rollcall.operators.matching import get_last_snapshot_rows_with_count
from rollcall.operators.ordering import number_rows
from rollcall.operators.requests import select_request_fields, encode_request_lines
from rollcall.plans.landing import CONTROL_TOTALS, land_registry
from rollcall.plans.request import RequestJob
from rollcall.queries.common import REQUEST_NUMBER, RUN_DATE, resolve_output_folder
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.sources.csv_files import read_csv
from rollcall.sources.exchange import Exchange
from rollcall.sources.inbox import Request
from rollcall.sources.registry import FileSource
from rollcall.sources.snapshots import LINE_ENDING, SnapshotFolder
from rollcall.sources.text_files import write_lines
from rollcall.tables import Registry, table_path


def trace_request_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    request_number: int = REQUEST_NUMBER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full request stage and return the request as delivered to the service's inbox."""
    exchange = _open_exchange(spark, output, settings)
    request = Request(request_number, run_date)
    RequestJob(exchange, settings).run(Registry.read(spark, data_dir), request)
    delivered_df = exchange.inbox.read(request).withColumn(
        "batch_date", lit(format_batch_name(run_date))
    )
    return delivered_df.withColumnRenamed("batch_date", "batch_name")


def trace_request_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request_number: int = REQUEST_NUMBER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send every archived snapshot not yet logged as sent and return the inbox contents.

    To show that delivery is idempotent, a first attempt stops after one unlogged delivery.
    """
    archive = Archive(spark, data_dir)
    exchange = _open_exchange(spark, output, settings)
    exchange.log.start_from(archive.run_log())
    interrupted_job = RequestJob(exchange, settings)
    if pending_requests := interrupted_job.outstanding(request_number, archive):
        interrupted_job.deliver_once(pending_requests[0], archive)
    RequestJob(exchange, settings).resume(request_number, archive)
    return exchange.inbox.read()


def registry_landing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Copy the six registry tables to a dated landing directory and return their control totals."""
    landing_dir = land_registry(
        FileSource(data_dir), resolve_output_folder(spark, output), run_date
    )
    return spark.read.parquet(table_path(landing_dir.uri, CONTROL_TOTALS))


def cohort_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned details of every real cohort patient, numbered in snapshot order."""
    return add_extract_ordinal(build_extract(Registry.read(spark, data_dir), settings))


def snapshot_write(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the extract as the snapshot for ``run_date`` and return each record as CSV text."""
    snapshots = SnapshotFolder(resolve_output_folder(spark, output), settings.layout)
    snapshots.save(build_extract(Registry.read(spark, data_dir), settings), run_date)
    snapshot_df = read_csv(
        spark, [snapshots.location(run_date)], SNAPSHOT_COLUMNS, LINE_ENDING
    )
    record_col = format_record(SNAPSHOT_COLUMNS)
    return snapshot_df.select(
        col("patient_id").cast("bigint"), record_col.alias("record")
    )


def snapshot_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived snapshots as CSV and read back the last row per patient and batch."""
    snapshots = SnapshotFolder(resolve_output_folder(spark, output))
    snapshots.restore(Archive(spark, data_dir).snapshots())
    return get_last_snapshot_rows_with_count(snapshots.read(*snapshots.batch_dates()))


def incremental_request(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    request_number: int = REQUEST_NUMBER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Send a request for only the patients added or changed since the latest batch."""
    job = RequestJob(_open_exchange(spark, output, settings), settings)
    registry = Registry.read(spark, data_dir)
    archive = Archive(spark, data_dir)
    return job.run_incremental(registry, Request(request_number, run_date), archive)


def retrace_request(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request_number: int = REQUEST_NUMBER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retry the lookup for patients in the latest batch with no response or a not-found result."""
    job = RequestJob(_open_exchange(spark, output, settings), settings)
    return job.retrace(request_number, Archive(spark, data_dir))


def request_service_format(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    request_number: int = REQUEST_NUMBER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each archived snapshot's request as framed positional files and return their lines.

    Requests are numbered in batch order, starting at ``request_number``.
    """
    archive = Archive(spark, data_dir)
    request_numbers = dict(zip(archive.saved_batches(), count(request_number)))
    fields_df = select_request_fields(archive.snapshots(), "batch_date", "line_no")
    numbered_df = number_rows(fields_df, ["line_no"], "ordinal", per=["batch_date"])
    requests_df = numbered_df.withColumn(
        "request_number", by_batch(request_numbers, "bigint")
    )
    lines_df = checkpoint(
        encode_request_lines(requests_df, settings.rows_per_request_file)
    )
    with VersionedFolder(resolve_output_folder(spark, output)).publish() as version_dir:
        write_lines(lines_df, version_dir)
    return lines_df


def _open_exchange(
    spark: SparkSession, output: str | None, settings: Settings
) -> Exchange:
    return Exchange.at(resolve_output_folder(spark, output), settings=settings)
