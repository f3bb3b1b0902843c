"""Stage two: reconcile the latest batch with its responses, write reports and backfill death dates.

The job makes two commits: first the reports and staged changes, then the updated demographics,
labelled with the source report version. This guarantees that the registry never changes without a
saved report, and lets a later run resume when it finds reports with no matching backfill.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from rollcall.files.paths import SharedPath
from rollcall.files.versions import VersionedFolder, get_batch_versions
from rollcall.functions.batches import format_batch_name
from rollcall.layouts import REPORTS, Report
from rollcall.operators import deaths, matching
from rollcall.operators.batches import latest_batch
from rollcall.operators.findings import FINDING_COLUMNS, MISSING
from rollcall.operators.reports import ReportRows
from rollcall.plans.backfill import CHANGES_TABLE, publish_backfill, stage_changes
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.csv_files import csv_writer, read_csv
from rollcall.sources.exchange import BatchSource

log = logging.getLogger(__name__)

_QUARANTINE = "quarantine"
_FINDINGS = "findings"
_FINDINGS_SCHEMA = (
    "report string, row_no bigint, batch_date date, file_name string, line_no bigint, "
    "patient_id string, hospital string, category string, kind string, registry_value string, "
    "traced_value string, message string"
)


@dataclass(frozen=True)
class SavedReports:
    """The persisted outputs of one reconciliation run for a batch."""

    batch_date: date
    path: SharedPath

    @property
    def label(self) -> str:
        """The label of the demographics version derived from these reports."""
        return f"{self.batch_date.isoformat()}-reports-{self.path.name}"

    def report(self, report: Report) -> DataFrame:
        """Read one of the seven reports, excluding spacer columns."""
        df = read_csv(self.path.spark, [self.path / report.title], report.headings)
        return df.select(*report.columns)

    def findings(self) -> DataFrame:
        """Read all findings with their report and row number."""
        return self.path.spark.read.schema(_FINDINGS_SCHEMA).parquet(
            (self.path / _FINDINGS).uri
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined records that could not be matched."""
        return self.path.spark.read.parquet((self.path / _QUARANTINE).uri)

    def changes(self) -> DataFrame:
        """Read the dates of death staged for the backfill."""
        return self.path.spark.read.parquet((self.path / CHANGES_TABLE).uri)


@dataclass(frozen=True)
class ReconcileJob:
    """Reconciles batches from ``source`` and publishes the results under ``output``.

    Unmatched records are quarantined by default. With ``strict`` set, they fail the run before any
    output is written. ``run_time`` is the UTC timestamp recorded on backfilled rows.
    """

    source: BatchSource
    output: SharedPath
    run_time: datetime
    settings: Settings = DEFAULTS
    strict: bool = False

    def run(self, demographics: DataFrame) -> SavedReports | None:
        """Reconcile the latest batch, or resume its interrupted run.

        Returns ``None`` without making changes if there is no batch or it has no responses.
        """
        batch_date = self.answered_batch()
        if batch_date is None:
            return None
        reports = self.saved_reports(batch_date)
        if reports is None or self._backfills.has(reports.label):
            reports = self.save_reports(batch_date)
        else:
            log.info(
                "Finishing the interrupted run of %s", format_batch_name(batch_date)
            )
        self.commit_backfill(reports, demographics)
        return reports

    def answered_batch(self) -> date | None:
        """Return the latest batch's date if it has a response file, otherwise ``None``."""
        batch_date = latest_batch(self.source.run_log())
        if batch_date is None:
            log.warning("Nothing to reconcile: the run log names no batch")
            return None
        if not self.source.is_answered(batch_date):
            log.warning(
                "Nothing to reconcile: no response file names %s",
                format_batch_name(batch_date),
            )
            return None
        return batch_date

    def save_reports(self, batch_date: date) -> SavedReports:
        """Publish a batch's seven reports, findings, quarantine and staged changes in one commit."""
        lines = self.source.responses_to(batch_date)
        snapshot = self.source.snapshot_of(batch_date)
        layout = self.settings.layout
        rows = ReportRows.of(lines, snapshot, layout)
        if self.strict:
            matching.raise_on_rejects(rows.rejects())
        with self._reports(batch_date).publish() as version:
            writes = [
                lambda: rows.findings().write.parquet((version / _FINDINGS).uri),
                lambda: stage_changes(rows.death_notices(), version),
                lambda: rows.rejects().write.parquet((version / _QUARANTINE).uri),
                *(
                    partial(_write_report, rows, layout.report(report), version)
                    for report in REPORTS
                ),
            ]
            run_concurrently(self.output.spark, writes)
        return SavedReports(batch_date, version)

    def commit_backfill(
        self, reports: SavedReports, demographics: DataFrame
    ) -> DataFrame:
        """Apply the changes staged with the reports and publish the updated demographics."""
        changes = reports.changes()
        table = self._backfills
        return publish_backfill(
            demographics, changes, table, self.run_time, self.settings, reports.label
        )

    def saved_reports(self, batch_date: date) -> SavedReports | None:
        """Return the latest saved reports for a batch, or ``None`` if there are none."""
        versions = self._reports(batch_date).versions()
        return SavedReports(batch_date, versions[-1].path) if versions else None

    def current_demographics(self, original: DataFrame) -> DataFrame:
        """Return the latest committed backfill, falling back to ``original`` if there is none."""
        return self._backfills.read() if self._backfills.versions() else original

    def with_earlier_backfills(self, landed: DataFrame) -> DataFrame:
        """Reapply previously backfilled dates that are still missing from a newly landed table."""
        if not self._backfills.versions():
            return landed
        previous_backfills = deaths.get_previous_backfills(
            self._backfills.read(), self.settings
        )
        updated = deaths.with_changes(
            landed, previous_backfills, self.settings, keep_existing=True
        )
        return updated.drop("change")

    def outcome(
        self, reports: SavedReports | None, demographics: DataFrame
    ) -> DataFrame:
        """Return a run's findings, if any, flagging those that changed the registry as ``backfilled``."""
        if reports is None:
            return self.output.spark.createDataFrame(
                [], f"{_FINDINGS_SCHEMA}, backfilled boolean"
            )
        eligible_ids = (
            deaths.select_backfill_candidates(demographics, self.settings)
            .select("patient_id")
            .distinct()
        )
        applied = reports.changes().join(eligible_ids, "patient_id")
        flagged = deaths.flag_records(reports.findings(), applied, "is_applied")
        backfilled_expr = f"is_applied and category = 'death_date' and kind = '{MISSING}' as backfilled"
        return flagged.selectExpr("report", "row_no", *FINDING_COLUMNS, backfilled_expr)

    def _reports(self, batch_date: date) -> VersionedFolder:
        return get_batch_versions(self.output / "reports", batch_date)

    @property
    def _backfills(self) -> VersionedFolder:
        return VersionedFolder(self.output / "patient_demographics")


def _write_report(rows: ReportRows, report: Report, folder: SharedPath) -> None:
    csv_writer(rows.table(report), report.headings).save((folder / report.title).uri)
