"""Sketch-based approximate statistics and model-based risk scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.analysis import estimates
from rollcall.files.scratch import stage
from rollcall.files.versions import VersionedFolder
from rollcall.functions.dates import date_literal
from rollcall.models.risk import RiskTarget, trace_failure_risk, unrecorded_death_risk
from rollcall.operators.batches import latest_batch
from rollcall.queries.common import RUN_DATE, load_all_records, resolve_output_folder
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.tables import read_table, read_tables


def approx_patients_per_hospital(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct patients per hospital from stored sketches."""
    table = VersionedFolder(resolve_output_folder(spark, output))
    existing_sketches = table.read() if table.versions() else None
    sketches = estimates.refresh_sketches(
        existing_sketches, Archive(spark, data_dir).snapshots()
    )
    return estimates.estimate_distinct_patients(table.write(sketches))


def approx_address_age(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the age of patients' latest addresses by source, to help set the lookup frequency."""
    return estimates.estimate_address_age_percentiles(
        read_table(spark, data_dir, "patient_addresses"), run_date
    )


def frequent_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find values too frequent to identify anyone, such as placeholders and catch-all patients."""
    table_names = ("patient_numbers", "patient_demographics", "patient_addresses")
    return estimates.find_overused_values(
        *read_tables(spark, data_dir, *table_names), settings
    )


def trace_failure_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that the service fails to find each patient in the latest batch."""
    return _train_and_score(spark, data_dir, output, trace_failure_risk(settings))


def unrecorded_death_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the probability that each patient recorded as alive in the latest batch has died."""
    return _train_and_score(spark, data_dir, output, unrecorded_death_risk(settings))


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    risk: RiskTarget,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a model on the earlier batches, then score the latest batch."""
    archive = Archive(spark, data_dir)
    latest_batch_date = date_literal(latest_batch(archive.run_log()))
    examples = stage(
        risk.examples(archive.snapshots(), load_all_records(spark, data_dir, settings))
    )
    model_store = VersionedFolder(resolve_output_folder(spark, output))
    risk.train(examples.filter(col("batch_date") < latest_batch_date), model_store)
    return risk.score(
        examples.filter(col("batch_date") == latest_batch_date), model_store
    )
