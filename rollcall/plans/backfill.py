"""Backfill dates of death, always by publishing a new version of the demographics table."""

import json
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from rollcall.files.paths import SharedPath
from rollcall.files.shares import BucketedTable, filter_to_buckets, share_checksums
from rollcall.files.versions import VersionedFolder
from rollcall.operators import deaths
from rollcall.operators.joins import broadcast_if_small
from rollcall.plans.refresh import DEATH_CHANGES_SPEC, IncrementalTable
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings

CHANGES_TABLE = "death_date_changes"
UNUSABLE_DATES_TABLE = "death_dates_to_check"

_CHECKSUMS_FILE = "_inputs.json"
_JOURNAL_TABLE = "journal"
_DEMOGRAPHICS_TABLE = "patient_demographics"


def stage_changes(notices: DataFrame, folder: SharedPath) -> DataFrame:
    """Write selected changes and unusable dates to separate tables, and return the stored changes."""
    changes = deaths.chosen_changes(notices)
    tables = {
        CHANGES_TABLE: changes,
        UNUSABLE_DATES_TABLE: deaths.filter_unusable_notices(notices),
    }
    writes = [
        partial(df.write.parquet, (folder / name).uri) for name, df in tables.items()
    ]
    run_concurrently(folder.spark, writes)
    return folder.spark.read.schema(changes.schema).parquet(
        (folder / CHANGES_TABLE).uri
    )


def publish_backfill(
    demographics: DataFrame,
    changes: DataFrame,
    table: VersionedFolder,
    run_time: datetime,
    settings: Settings = DEFAULTS,
    label: str | None = None,
) -> DataFrame:
    """Apply all of one batch's staged changes, then publish and return the updated demographics.

    Missing dates are identified from the snapshot alone, so a date entered after the snapshot is
    overwritten. Unchanged buckets reuse the previous version's files.
    """
    updates = broadcast_if_small(deaths.with_changed_at(changes, run_time))
    updated = deaths.with_changes(demographics, updates, settings)
    return table.write_divided(updated.drop("change"), settings.state_buckets, label)


@dataclass(frozen=True)
class CatchUpBackfill:
    """Replays changes from all batches, oldest first, without overwriting existing dates.

    Makes two commits under ``path``: first the changes derived from all response files so far, then
    the journal and updated table together. The journal and table are derived from the input
    demographics, so a late response to an old batch, or a date since entered by staff, supersedes an
    earlier backfill. Only buckets with changed inputs are replayed; the rest keep their timestamps.
    """

    path: SharedPath
    run_time: datetime
    settings: Settings = DEFAULTS

    @property
    def changes(self) -> IncrementalTable:
        """The incremental table of changes derived from responses, one per patient and batch."""
        return IncrementalTable(
            self.path / CHANGES_TABLE, DEATH_CHANGES_SPEC, self.settings
        )

    def run(
        self, demographics: DataFrame, lines: DataFrame, snapshots: DataFrame
    ) -> None:
        """Ingest new response files and replay the changes."""
        self.changes.refresh(lines, snapshots)
        self.replay(demographics)

    def replay(self, demographics: DataFrame) -> None:
        """Replay the stored changes for buckets whose inputs changed, and publish the result.

        A patient's outcome depends only on their own rows, so each version stores per-bucket
        checksums of the changes and registry rows. Buckets with matching checksums skip the join,
        shuffle and write. If all checksums match, nothing is published.
        """
        previous_version = self._replays.latest()
        num_buckets = (
            self.stored_journal().n_shares
            if previous_version
            else self.settings.state_buckets
        )
        inputs = [demographics, self.changes.read()]
        checksum_tasks = [partial(share_checksums, df, num_buckets) for df in inputs]
        checksums = [
            " ".join(pair)
            for pair in zip(*run_concurrently(self.path.spark, checksum_tasks))
        ]
        stale_buckets = _find_stale_buckets(checksums, previous_version)
        if not stale_buckets:
            return
        patients, changes = (
            filter_to_buckets(df, stale_buckets, num_buckets) for df in inputs
        )

        def write_buckets(table: BucketedTable, df: DataFrame) -> None:
            if previous_version:
                table.revise(
                    BucketedTable(previous_version, table.name), stale_buckets, df
                )
            else:
                table.store(df, num_buckets)

        with self._replays.publish() as version:
            journal = BucketedTable(version, _JOURNAL_TABLE)
            write_buckets(
                journal, deaths.replay_journal(patients, changes, self.settings)
            )
            applied = journal.read(stale_buckets).filter("outcome = 'applied'")
            updates = broadcast_if_small(deaths.with_changed_at(applied, self.run_time))
            updated = deaths.with_changes(
                patients, updates, self.settings, keep_existing=True
            )
            write_buckets(
                BucketedTable(version, _DEMOGRAPHICS_TABLE), updated.drop("change")
            )
            (version / _CHECKSUMS_FILE).create(json.dumps(checksums))

    def demographics(self) -> DataFrame:
        """Read the demographics table as of the latest commit."""
        return BucketedTable(self._replays.current().path, _DEMOGRAPHICS_TABLE).read()

    def journal(self) -> DataFrame:
        """Read the outcome of each change as of the latest commit."""
        return self.stored_journal().read()

    def stored_journal(self) -> BucketedTable:
        """Return the journal table pinned to the current version, unaffected by later commits."""
        return BucketedTable(self._replays.current().path, _JOURNAL_TABLE)

    @property
    def _replays(self) -> VersionedFolder:
        return VersionedFolder(self.path / "replays")


def _find_stale_buckets(
    checksums: list[str], previous_version: SharedPath | None
) -> set[int]:
    """Return the buckets whose input checksums differ from the previous version's."""
    has_checksums = previous_version and (previous_version / _CHECKSUMS_FILE).exists()
    previous_checksums = (
        json.loads((previous_version / _CHECKSUMS_FILE).read_text())
        if has_checksums
        else []
    )
    return {
        bucket
        for bucket, _ in {*enumerate(checksums)} - {*enumerate(previous_checksums)}
    }
