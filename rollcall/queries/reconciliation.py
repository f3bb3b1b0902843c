"""The reconciliation stage: parse responses, compare them and write back dates of death."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollcall.files.scratch import checkpoint, stage
from rollcall.files.versions import VersionedFolder
from rollcall.functions.dates import date_literal
from rollcall.layouts import REPORTS, RESPONSE_ORDER
from rollcall.operators import deaths, matching, responses
from rollcall.operators.batches import latest_batch
from rollcall.operators.extract import get_current_rows
from rollcall.operators.findings import list_findings
from rollcall.plans.backfill import CatchUpBackfill, publish_backfill, stage_changes
from rollcall.plans.reconcile import ReconcileJob, SavedReports
from rollcall.queries.common import (
    RUN_TIME,
    load_all_matched,
    load_all_records,
    load_latest_matched,
    resolve_output_folder,
)
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.sources.reports import write_table_by_batch
from rollcall.sources.targets import FileTarget, RegistryTarget
from rollcall.sources.text_files import read_lines, write_lines
from rollcall.tables import Registry, read_table


def trace_reconcile_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Reconcile the latest batch end to end and return its findings in report order."""
    output_dir = resolve_output_folder(spark, output)
    job = ReconcileJob(Archive(spark, data_dir), output_dir, run_time, settings, strict)
    demographics_df = read_table(spark, data_dir, "patient_demographics")
    return job.outcome(job.run(demographics_df), demographics_df)


def trace_reconcile_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Simulate failure recovery for reconciliation and return stored row counts after each phase.

    The job is ``stopped`` between its two commits, ``restarted``, and then ``repeated`` on its own
    output. Row counts should stay constant, and the registry should change only on the restart.
    """
    job = ReconcileJob(
        Archive(spark, data_dir),
        resolve_output_folder(spark, output),
        RUN_TIME,
        settings,
    )
    original_df = read_table(spark, data_dir, "patient_demographics")
    batch_date = job.answered_batch()

    def get_row_counts(phase: str) -> DataFrame:
        saved_reports = job.saved_reports(batch_date) if batch_date else None
        counts_df = _count_stored_rows(
            saved_reports, job.current_demographics(original_df), original_df
        )
        return counts_df.select(lit(phase).alias("moment"), "*")

    if batch_date:
        job.save_reports(batch_date)
    stopped_df = get_row_counts("stopped")
    job.run(original_df)
    restarted_df = get_row_counts("restarted")
    job.run(job.current_demographics(original_df))
    return stopped_df.union(restarted_df).union(get_row_counts("repeated"))


def reconcile_all_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile every archived batch with its responses and write the findings by batch."""
    findings_df = list_findings(load_all_matched(spark, data_dir, settings))
    batches = Archive(spark, data_dir).saved_batches()
    return write_table_by_batch(
        findings_df, resolve_output_folder(spark, output), batches
    )


def extract_and_reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the latest batch's responses with the current registry to get unresolved findings."""
    archive = Archive(spark, data_dir)
    batch_date = latest_batch(archive.run_log())
    records_df = responses.parse_responses(
        archive.responses_to(batch_date), settings.layout
    )
    current_df = get_current_rows(Registry.read(spark, data_dir), settings)
    patients_df = current_df.withColumn("batch_date", date_literal(batch_date))
    return list_findings(
        matching.filter_accepted(
            matching.join_records_to_patients(records_df, patients_df)
        )
    )


def response_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restore the archived outbox as text files and parse their complete records into columns."""
    with VersionedFolder(
        resolve_output_folder(spark, output) / "outbox"
    ).publish() as outbox_dir:
        write_lines(Archive(spark, data_dir).response_lines(), outbox_dir)
    return responses.parse_numbered_records(
        read_lines(outbox_dir, skip_empty=True), settings.layout
    )


def response_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine unmatched records with a rejection reason; if ``strict``, raise if any exist."""
    archive = Archive(spark, data_dir)
    joined_df = matching.join_responses_to_snapshots(
        archive.response_lines(), archive.snapshots()
    )
    rejected_df = matching.filter_rejected(joined_df)
    if strict:
        matching.raise_on_rejects(rejected_df)
    return VersionedFolder(resolve_output_folder(spark, output)).write(rejected_df)


def traced_date_repair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw value, repaired value and validity of each traced date of birth or death."""
    return responses.build_date_repair_log(load_all_records(spark, data_dir, settings))


def death_date_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage dates of death missing from the snapshots, flagging the one selected per patient."""
    notices_df = stage(
        deaths.death_notices(load_all_matched(spark, data_dir, settings))
    )
    with VersionedFolder(resolve_output_folder(spark, output)).publish() as version_dir:
        changes_df = stage_changes(notices_df, version_dir)
    date_cols = ["traced_value", "filled", "date_of_death"]
    flagged_df = deaths.flag_records(notices_df, changes_df, "chosen")
    return flagged_df.select(
        "batch_date", *RESPONSE_ORDER, "patient_id", *date_cols, "chosen"
    )


def death_date_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish and return demographics backfilled with the latest batch's new dates of death."""
    changes_df = _get_latest_changes(spark, data_dir, settings)
    demographics_df = read_table(spark, data_dir, "patient_demographics")
    table = VersionedFolder(resolve_output_folder(spark, output))
    return publish_backfill(demographics_df, changes_df, table, run_time, settings)


def registry_death_writeback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = DEFAULTS,
    target: RegistryTarget | None = None,
) -> DataFrame:
    """Write the latest batch's new dates of death to the registry and return the write result.

    ``target`` defaults to a copy of the demographics table stored under ``output``.
    """
    if target is None:
        target = FileTarget(resolve_output_folder(spark, output))
        target.start_from(read_table(spark, data_dir, "patient_demographics"), settings)
    return target.apply(
        _get_latest_changes(spark, data_dir, settings), run_time, settings
    )


def death_backfill_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill dates of death from all batches without overwriting any, and return the journal."""
    archive = Archive(spark, data_dir)
    demographics_df = read_table(spark, data_dir, "patient_demographics")
    backfill = CatchUpBackfill(resolve_output_folder(spark, output), run_time, settings)
    backfill.run(demographics_df, archive.response_lines(), archive.snapshots())
    return backfill.journal()


def _get_latest_changes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    notices_df = deaths.death_notices(load_latest_matched(spark, data_dir, settings))
    changes_df = deaths.chosen_changes(notices_df)
    return checkpoint(
        changes_df.selectExpr("batch_date", "patient_id", "date_of_death")
    )


def _count_stored_rows(
    saved_reports: SavedReports | None, stored_df: DataFrame, original_df: DataFrame
) -> DataFrame:
    """Count the rows in each report, and the total and changed rows in the demographics table."""
    empty_df = original_df.limit(0)
    report_count_dfs = (
        (saved_reports.report(report) if saved_reports else empty_df).selectExpr(
            f"'{report.title}' as output_name",
            "count(*) as row_count",
            "null as changed_rows",
        )
        for report in REPORTS
    )
    table_counts_df = deaths.count_changed_rows(original_df, stored_df).select(
        lit("patient_demographics"), "row_count", "changed_rows"
    )
    return reduce(DataFrame.union, [*report_count_dfs, table_counts_df])
