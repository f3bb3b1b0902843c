"""Data quality checks for the registry and the lookup service's response files."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analysis import exchange_health, registry_health
from rollcall.files.versions import VersionedFolder
from rollcall.operators.batches import latest_batch, list_sent_batches
from rollcall.queries.common import (
    load_all_matched,
    load_all_records,
    resolve_output_folder,
)
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.tables import Registry, read_table, read_tables


def latest_hospital(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each patient's current hospital by latest hospital number, in or out of the cohort."""
    numbers, groups = read_tables(spark, data_dir, "patient_numbers", "care_groups")
    return registry_health.get_current_hospitals(numbers, groups, settings)


def cohort_membership(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List cohort group members with their lookup eligibility and any exclusion reason."""
    memberships, patients = read_tables(spark, data_dir, "group_patients", "patients")
    return registry_health.get_membership_status(memberships, patients, settings)


def extract_fanout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Identify the join fan-out that gives some patients multiple extract rows and lookups."""
    return registry_health.find_join_fanout(Registry.read(spark, data_dir), settings)


def registry_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a missing patient or group, which the extract silently drops."""
    return registry_health.find_orphaned_keys(Registry.read(spark, data_dir))


def nhs_number_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find manually entered NHS numbers that are blank, malformed, placeholders or fail the checksum."""
    numbers = read_table(spark, data_dir, "patient_numbers")
    return registry_health.find_invalid_nhs_numbers(numbers, settings)


def source_disagreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find field-level conflicts between manually entered data and feeds or imports."""
    tables = read_tables(spark, data_dir, "patient_demographics", "patient_addresses")
    return registry_health.find_source_conflicts(*tables, settings)


def activity_after_death(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find recorded deaths that may be incorrect because numbers or addresses were added later."""
    table_names = ("patient_demographics", "patient_numbers", "patient_addresses")
    return registry_health.find_activity_after_death(
        *read_tables(spark, data_dir, *table_names), settings
    )


def outbox_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each response file's batch and whether it is currently needed, complete or a duplicate."""
    archive = Archive(spark, data_dir)
    return exchange_health.build_file_inventory(
        archive.response_lines(), latest_batch(archive.run_log())
    )


def batch_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each batch's rejects and its patients saved, found, and with any, repeat or no responses."""
    archive = Archive(spark, data_dir)
    records = load_all_records(spark, data_dir, settings)
    return exchange_health.compute_batch_coverage(
        archive.snapshots(), records, list_sent_batches(archive.run_log())
    )


def response_turnaround(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each batch's response rate by days elapsed, to help decide when to reconcile."""
    snapshots = Archive(spark, data_dir).snapshots()
    return exchange_health.compute_daily_response_rates(
        snapshots, load_all_records(spark, data_dir, settings)
    )


def repeat_response_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find patients with multiple conflicting responses in the same batch."""
    return exchange_health.find_conflicting_responses(
        load_all_matched(spark, data_dir, settings)
    )


def unknown_response_relink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Propose a patient for each response with a corrupted ID, matching on NHS number and birth date.

    Proposals are stored for staff to confirm and do not affect any report.
    """
    snapshots = Archive(spark, data_dir).snapshots()
    records = load_all_records(spark, data_dir, settings)
    proposals = exchange_health.relink_unknown_ids(records, snapshots)
    return VersionedFolder(resolve_output_folder(spark, output)).write(proposals)
