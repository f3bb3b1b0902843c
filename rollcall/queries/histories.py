"""Patient history: change logs and tables maintained incrementally across batches."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rollcall.analysis import timelines
from rollcall.files.shares import BucketedTable
from rollcall.files.versions import VersionedFolder
from rollcall.operators.extract import get_current_rows
from rollcall.operators.responses import filter_arrived_before
from rollcall.plans.backfill import CatchUpBackfill
from rollcall.plans.refresh import (
    LEDGER_SPEC,
    MASTER_SPEC,
    POSTCODE_HISTORY_SPEC,
    IncrementalTable,
    IncrementalTableSpec,
    count_changes_by_patient,
    refresh_tables,
)
from rollcall.queries.common import (
    RUN_TIME,
    load_successful_lookups,
    resolve_output_folder,
)
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.tables import Registry, read_table

CUT_OFF = datetime(2024, 12, 16)

_TABLE_SPECS = {
    "findings_ledger": LEDGER_SPEC,
    "traced_postcode_history": POSTCODE_HISTORY_SPEC,
    "traced_master_upsert": MASTER_SPEC,
}


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients added or removed and the fields changed between consecutive snapshots."""
    archive = Archive(spark, data_dir)
    return timelines.build_snapshot_change_log(
        archive.snapshots(), archive.saved_batches()
    )


def traced_master_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert new response files into the table at ``output``, keeping each patient's latest record."""
    return _refresh_table(spark, data_dir, output, settings, MASTER_SPEC)


def traced_postcode_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each patient's traced postcode history, with one row per validity period (SCD type 2)."""
    return _refresh_table(spark, data_dir, output, settings, POSTCODE_HISTORY_SPEC)


def findings_ledger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a ledger of when each discrepancy appeared, how long it was open and when it resolved."""
    return _refresh_table(spark, data_dir, output, settings, LEDGER_SPEC)


def late_answer_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Apply late-arriving responses to the four stored tables and count changes by table and patient.

    The tables are first refreshed with files received by ``cut_off``, then with the entire outbox.
    """
    output_dir = resolve_output_folder(spark, output)
    archive = Archive(spark, data_dir)
    lines = archive.response_lines()
    snapshots = archive.snapshots()
    demographics = read_table(spark, data_dir, "patient_demographics")
    backfill = CatchUpBackfill(
        output_dir / "death_backfill_catch_up", RUN_TIME, settings
    )
    tables = [
        IncrementalTable(output_dir / name, spec, settings)
        for name, spec in _TABLE_SPECS.items()
    ]

    def refresh_all(response_lines: DataFrame) -> dict[str, BucketedTable]:
        refresh_tables([backfill.changes, *tables], response_lines, snapshots)
        backfill.replay(demographics)
        stored_tables = {table.path.name: table.stored() for table in tables}
        return stored_tables | {backfill.path.name: backfill.stored_journal()}

    before = refresh_all(filter_arrived_before(lines, cut_off))
    after = refresh_all(lines)
    changes = (
        count_changes_by_patient(before[name], after[name]).selectExpr(
            f"'{name}' as output_name", "*"
        )
        for name in after
    )
    return reduce(DataFrame.union, changes)


def death_retractions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find deaths the service later retracted or redated, and whether the registry has the old date."""
    demographics = read_table(spark, data_dir, "patient_demographics")
    lookups = load_successful_lookups(spark, data_dir, settings)
    return timelines.find_retracted_deaths(lookups, demographics, settings)


def best_known_record(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one record per cohort patient, filling missing registry values from lookups."""
    current_rows = get_current_rows(Registry.read(spark, data_dir), settings)
    records = timelines.fill_missing_fields(
        current_rows, load_successful_lookups(spark, data_dir, settings)
    )
    return VersionedFolder(resolve_output_folder(spark, output)).write(records)


def _refresh_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings,
    digest: IncrementalTableSpec,
) -> DataFrame:
    """Parse and apply only the pending response files, then return the refreshed table."""
    archive = Archive(spark, data_dir)
    table = IncrementalTable(resolve_output_folder(spark, output), digest, settings)
    table.refresh(archive.response_lines(), archive.snapshots())
    return table.read()
