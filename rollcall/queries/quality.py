"""Analysis of findings: trends, scorecards, likely causes, worklists and audit samples."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analysis import scorecards, triage
from rollcall.files.scratch import checkpoint
from rollcall.operators.deaths import chosen_changes, death_notices
from rollcall.queries.common import (
    load_all_matched,
    load_latest_matched,
    resolve_output_folder,
)
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.reports import write_worklists
from rollcall.tables import read_table


def findings_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rate of each finding type per batch, compared with the previous batch."""
    return scorecards.compute_finding_rates(load_all_matched(spark, data_dir, settings))


def death_notice_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how long deaths went unrecorded at each hospital before a lookup reported them."""
    notices = death_notices(load_all_matched(spark, data_dir, settings))
    return scorecards.compute_death_notification_lags(chosen_changes(notices))


def hospital_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each hospital's proportion of patients with discrepancies, by category and in total."""
    return scorecards.compute_hospital_scores(
        load_all_matched(spark, data_dir, settings)
    )


def field_agreement_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile field completeness and agreement between the registry and responses, by result code."""
    return scorecards.compute_field_agreement(
        load_all_matched(spark, data_dir, settings)
    )


def review_worklist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a worklist of each hospital's top 25 patients by discrepancy count in the latest batch."""
    worklists = checkpoint(
        triage.build_worklists(load_latest_matched(spark, data_dir, settings))
    )
    write_worklists(worklists, resolve_output_folder(spark, output))
    return worklists


def difference_triage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify differences by likely cause, so staff can skip cosmetic ones and fix typos."""
    return triage.classify_field_differences(
        load_all_matched(spark, data_dir, settings)
    )


def name_triage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify mismatches in one or both names as aliases, swaps or misspellings."""
    return triage.classify_name_differences(load_all_matched(spark, data_dir, settings))


def postcode_staleness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Determine whether the registry or the service had the stale value for each postcode mismatch."""
    addresses = read_table(spark, data_dir, "patient_addresses")
    return triage.classify_postcode_differences(
        load_all_matched(spark, data_dir, settings), addresses, settings
    )


def doubtful_death_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each batch's death dates that are impossible, imprecise or would overwrite an existing one."""
    changes = chosen_changes(death_notices(load_all_matched(spark, data_dir, settings)))
    demographics = read_table(spark, data_dir, "patient_demographics")
    return triage.find_changes_needing_review(changes, demographics, settings)


def findings_audit_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a reproducible, weighted sample of 50 flagged patients per batch and category."""
    return triage.draw_audit_sample(load_all_matched(spark, data_dir, settings))
