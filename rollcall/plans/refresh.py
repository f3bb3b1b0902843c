"""Incremental tables that apply each response file exactly once, including late-arriving files.

Responses to a batch arrive in several files over months, so a batch is never known to be complete.
Each table therefore tracks the files it has applied and stores *facts*: the minimal state it needs
from each patient's responses. New files are merged into the facts and the affected patients' rows
are recomputed; no other buckets are read or written. The result is equivalent to a full rebuild,
even after old batches have been removed from the archive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rollcall.analysis import timelines
from rollcall.files.paths import SharedPath
from rollcall.files.scratch import stage
from rollcall.files.shares import BucketedTable
from rollcall.files.versions import VersionedFolder
from rollcall.functions.batches import in_batches, extract_batch_date
from rollcall.operators import deaths
from rollcall.operators.batches import batch_dates
from rollcall.operators.joins import broadcast_if_small, join_skewed
from rollcall.operators.matching import match_responses
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IncrementalTableSpec:
    """The per-patient transformations that derive a table from responses.

    Attributes:
        observe: Extracts facts from matched records.
        merge: Reduces any union of facts to those still needed, regardless of input order.
        derive: Builds table rows from the complete merged facts for a set of patients.
    """

    observe: Transform
    merge: Transform
    derive: Transform = lambda facts: facts


MASTER_SPEC = IncrementalTableSpec(
    timelines.found_records, timelines.newest_found, timelines.master_view
)
LEDGER_SPEC = IncrementalTableSpec(
    timelines.record_checks, timelines.merge_checks, timelines.ledger
)
POSTCODE_HISTORY_SPEC = IncrementalTableSpec(
    timelines.postcodes_given, timelines.last_postcodes, timelines.postcode_history
)
DEATH_CHANGES_SPEC = IncrementalTableSpec(deaths.death_notices, deaths.chosen_changes)


@dataclass(frozen=True)
class IncrementalTable:
    """A table derived from responses. Each version stores its rows, facts and applied file names."""

    path: SharedPath
    digest: IncrementalTableSpec
    settings: Settings = DEFAULTS

    def refresh(self, lines: DataFrame, snapshots: DataFrame) -> None:
        """Refresh only this table. See ``refresh_tables``."""
        refresh_tables([self], lines, snapshots)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.stored().read()

    def stored(self) -> BucketedTable:
        """Return the current version's bucketed table, which later commits do not modify."""
        return BucketedTable(VersionedFolder(self.path).current().path, "rows")

    def lacking(self, files: DataFrame) -> DataFrame:
        """Filter ``files`` to rows whose ``file_name`` has not been applied to this table."""
        latest = VersionedFolder(self.path).latest()
        return (
            files.join(_read_applied_files(latest), "file_name", "left_anti")
            if latest
            else files
        )

    def take_in(self, files: DataFrame, matched: DataFrame) -> None:
        """Apply new files and their matched records in a single commit."""
        folder = VersionedFolder(self.path)
        previous_version = folder.latest()
        if previous_version and files.isEmpty():
            return
        facts = stage(self.digest.merge(self.digest.observe(matched)))
        with folder.publish() as version:
            if previous_version:
                files = files.union(_read_applied_files(previous_version))
                writes = self._extensions(facts, previous_version, version)
            else:
                writes = [
                    partial(
                        BucketedTable(version, name).store,
                        df,
                        self.settings.state_buckets,
                    )
                    for name, df in self._built(facts).items()
                ]
            writes.append(partial(files.write.parquet, (version / "files").uri))
            run_concurrently(self.path.spark, writes)

    def _built(self, facts: DataFrame) -> dict[str, DataFrame]:
        return {"facts": facts, "rows": self.digest.derive(facts)}

    def _extensions(
        self, facts: DataFrame, previous_version: SharedPath, version: SharedPath
    ) -> list[Callable[[], None]]:
        """Return deferred writes that upsert the patients in ``facts``, rewriting only their buckets."""
        facts_table = BucketedTable(previous_version, "facts")
        buckets = facts_table.shares_of(facts)
        affected_ids = broadcast_if_small(facts.select("patient_id"))
        existing_facts = facts_table.read(buckets).join(
            affected_ids, "patient_id", "left_semi"
        )
        writes = []
        for name, recomputed in self._built(
            self.digest.merge(facts.unionByName(existing_facts))
        ).items():
            previous_table = BucketedTable(previous_version, name)
            df = recomputed.unionByName(
                previous_table.read(buckets).join(
                    affected_ids, "patient_id", "left_anti"
                )
            )
            writes.append(
                partial(
                    BucketedTable(version, name).revise, previous_table, buckets, df
                )
            )
        return writes


def refresh_tables(
    tables: Sequence[IncrementalTable], lines: DataFrame, snapshots: DataFrame
) -> None:
    """Apply each table's pending files, parsing and matching every file only once.

    Tables with no pending files are unchanged. Files whose batch has no snapshot are deferred to a
    later refresh, in case the snapshot arrives. All tables must have the same ``settings.layout``.
    """
    file_names = lines.select("file_name").distinct()
    pending_dfs = (
        table.lacking(file_names).withColumn("table", lit(i))
        for i, table in enumerate(tables)
    )
    pending = stage(
        reduce(DataFrame.union, pending_dfs).withColumn(
            "batch_date", extract_batch_date("file_name")
        )
    )
    snapshots = snapshots.filter(in_batches(batch_dates(pending)))
    snapshot_dates = batch_dates(snapshots)
    if not snapshot_dates and all(
        VersionedFolder(table.path).latest() for table in tables
    ):
        return
    pending = pending.filter(in_batches(snapshot_dates))
    pending_count = pending.count()

    def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
        return join_skewed(
            df, broadcast_if_small(files, pending_count), ["file_name"], "left_semi"
        )

    def apply_pending_files(table_index: int, table: IncrementalTable) -> None:
        files = pending.filter(col("table") == table_index).select("file_name")
        table.take_in(files, filter_by_files(matched, files))

    matched = match_responses(
        filter_by_files(lines, pending), snapshots, tables[0].settings.layout
    )
    matched = stage(matched) if len(tables) > 1 else matched
    run_concurrently(
        lines.sparkSession,
        [partial(apply_pending_files, *args) for args in enumerate(tables)],
    )


def count_changes_by_patient(
    old_table: BucketedTable, new_table: BucketedTable
) -> DataFrame:
    """Return ``rows_removed`` and ``rows_added`` for each patient whose rows changed."""
    buckets = new_table.shares_changed_since(old_table)
    before = old_table.read(buckets)
    after = new_table.read(buckets)
    signed_rows = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    deltas = (
        signed_rows.groupBy(*before.columns)
        .agg(F.sum("sign").alias("gained"))
        .filter("gained <> 0")
    )
    return deltas.groupBy("patient_id").agg(
        expr("sum(greatest(-gained, 0)) as rows_removed"),
        expr("sum(greatest(gained, 0)) as rows_added"),
    )


def _read_applied_files(version: SharedPath) -> DataFrame:
    return version.spark.read.schema("file_name string").parquet(
        (version / "files").uri
    )
