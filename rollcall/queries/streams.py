"""The streaming jobs, replayed over the archived tables. Each returns its final state."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.layouts import RESPONSE_ORDER
from rollcall.operators.extract import cohort
from rollcall.queries.common import resolve_output_folder
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.streaming import registry, responses
from rollcall.streaming.job import StreamJob
from rollcall.streaming.replay import replay
from rollcall.tables import read_table, read_tables


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest response files exactly once as they arrive, quarantining incomplete records."""
    job = responses.ResponseIngest(resolve_output_folder(spark, output), settings)
    _replay_archive(job, data_dir)
    fields = ["trace_code", "patient_id", "traced_nhs_no"]
    return job.records().select(
        *RESPONSE_ORDER, "batch_date", "received_at", "status", *fields
    )


def stream_reconcile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile responses as they arrive, maintaining running counts of findings per hospital."""
    output_dir = resolve_output_folder(spark, output)
    archive = Archive(spark, data_dir)
    job = responses.LiveReconciliation(output_dir, archive, settings)
    _replay_archive(job, data_dir)
    return job.tally.read()


def stream_death_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill dates of death as responses arrive, with newer responses overriding older ones."""
    output_dir = resolve_output_folder(spark, output)
    archive = Archive(spark, data_dir)
    demographics_df = read_table(spark, data_dir, "patient_demographics")
    job = responses.LiveDeathBackfill(output_dir, archive, demographics_df, settings)
    _replay_archive(job, data_dir)
    return job.backfilled()


def stream_response_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate responses, keeping the first arrival of each."""
    job = responses.ResponseDeduplication(
        resolve_output_folder(spark, output), settings
    )
    _replay_archive(job, data_dir)
    columns = [*RESPONSE_ORDER, "batch_date", "received_at", "patient_id", "copies"]
    return job.answers.read().select(*columns)


def stream_arrival_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor counts of received, malformed and found records over a seven-day sliding window."""
    job = responses.ArrivalCounts(resolve_output_folder(spark, output), settings)
    _replay_archive(job, data_dir)
    return job.windows.read()


def stream_overdue_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Match the request and response streams to list patients with no response in seven days."""
    run_log_df = read_table(spark, data_dir, "run_log")
    job = responses.OverdueRequests(
        resolve_output_folder(spark, output), run_log_df, settings
    )
    _replay_archive(job, data_dir)
    return job.overdue()


def stream_latest_postcode(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each patient's latest manually entered postcodes, handling out-of-order addresses."""
    job = registry.LatestPostcodes(resolve_output_folder(spark, output), settings)
    _replay_archive(job, data_dir)
    return job.postcodes.read()


def stream_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh the cohort extract as patient numbers, demographics and addresses arrive."""
    cohort_df = cohort(
        *read_tables(spark, data_dir, "group_patients", "patients"), settings
    )
    groups_df = read_table(spark, data_dir, "care_groups")
    job = registry.LiveExtract(
        resolve_output_folder(spark, output), cohort_df, groups_df, settings
    )
    _replay_archive(job, data_dir)
    return job.current()


def _replay_archive(job: StreamJob, data_dir: str) -> None:
    replay(
        job, {name: read_table(job.home.spark, data_dir, name) for name in job.inputs}
    )
