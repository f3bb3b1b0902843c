"""Directories used to exchange files between the registry and the lookup service."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from rollcall.files.paths import SharedPath
from rollcall.functions.batches import format_batch_name, extract_batch_date
from rollcall.functions.dates import date_literal
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.inbox import Inbox, open_inbox
from rollcall.sources.run_log import RunLog
from rollcall.sources.snapshots import ImportedSnapshots, SnapshotFolder
from rollcall.sources.text_files import read_lines
from rollcall.tables import SCHEMAS


class BatchSource(Protocol):
    """Source of past batches, backed by ``Exchange`` files or ``Archive`` tables."""

    def run_log(self) -> DataFrame:
        """Return the run log lines."""

    def saved_batches(self) -> list[date]:
        """List the batch dates that have a snapshot, oldest first."""

    def snapshot_of(self, *batch_dates: date | None) -> DataFrame:
        """Return snapshot rows for the given batches, skipping any without a snapshot."""

    def snapshot_edition(self, batch_date: date) -> str:
        """Return a version identifier that changes whenever the batch's snapshot is replaced."""

    def is_answered(self, batch_date: date) -> bool:
        """Return whether a response file exists for the batch."""

    def responses_to(self, batch_date: date | None) -> DataFrame:
        """Return the batch's response lines, or an empty DataFrame for ``None``."""


@dataclass(frozen=True)
class Exchange:
    """Batch source backed by live files: snapshots, run log, and the service's inbox and outbox.

    Responses are also compared with ``imported`` snapshots, but those are never resent.
    """

    snapshots: SnapshotFolder
    log: RunLog
    inbox: Inbox
    outbox: SharedPath
    imported: ImportedSnapshots

    @classmethod
    def at(
        cls,
        base_dir: SharedPath,
        inbox: SharedPath | None = None,
        outbox: SharedPath | None = None,
        settings: Settings = DEFAULTS,
    ) -> Exchange:
        """Create an exchange under ``base_dir``, with optional inbox and outbox overrides."""
        return cls(
            SnapshotFolder(base_dir / "snapshots", settings.layout),
            RunLog(base_dir / "run_log"),
            open_inbox(inbox or base_dir / "inbox", settings),
            outbox or base_dir / "outbox",
            ImportedSnapshots(base_dir / "imported_snapshots"),
        )

    def run_log(self) -> DataFrame:
        """Return the run log lines."""
        return self.log.lines()

    def saved_batches(self) -> list[date]:
        """List the batch dates that have a snapshot, oldest first."""
        return self.snapshots.batch_dates()

    def snapshot_of(self, *batch_dates: date | None) -> DataFrame:
        """Return snapshot rows for the given batches, skipping any without a snapshot."""
        saved_dates = [day for day in self.saved_batches() if day in batch_dates]
        imported_dates = [
            day
            for day in self.imported.batch_dates()
            if day in batch_dates and day not in saved_dates
        ]
        saved_df = self.snapshots.read(*saved_dates)
        return (
            saved_df.union(self.imported.read(*imported_dates))
            if imported_dates
            else saved_df
        )

    def snapshot_edition(self, batch_date: date) -> str:
        """Return the current version identifier of the batch's snapshot."""
        if batch_date in self.saved_batches():
            return self.snapshots.location(batch_date).name
        if batch_date in self.imported.batch_dates():
            return f"imported-{self.imported.location(batch_date).name}"
        return "unsaved"

    def is_answered(self, batch_date: date) -> bool:
        """Return whether any outbox file name contains the batch name."""
        return bool(self.outbox.glob(f"*{format_batch_name(batch_date)}*"))

    def responses_to(self, batch_date: date | None) -> DataFrame:
        """Read the batch's response lines directly from the outbox."""
        if batch_date is None or not self.is_answered(batch_date):
            return self.outbox.spark.createDataFrame([], SCHEMAS["response_lines"])
        lines_df = read_lines(self.outbox, name_contains=format_batch_name(batch_date))
        return lines_df.filter(
            extract_batch_date("file_name") == date_literal(batch_date)
        )
