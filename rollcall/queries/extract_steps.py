"""Individual steps of the request stage, for debugging where a patient's row was added or dropped."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rollcall.operators import extract
from rollcall.operators.crowds import Suspects
from rollcall.operators.requests import file_number, select_request_fields
from rollcall.queries.common import REQUEST_NUMBER, RUN_DATE, resolve_output_folder
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.inbox import ManifestInbox, Request
from rollcall.sources.registry import FileSource, load_registry
from rollcall.tables import Registry, read_table, read_tables


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six registry tables with schema validation and return the union of their rows."""
    return _union_tables(load_registry(spark, FileSource(data_dir)).tables)


def cohort_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the membership rows for the cohort groups."""
    return extract.filter_cohort_members(
        read_table(spark, data_dir, "group_patients"), settings
    )


def source_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return manually entered patient numbers, demographics and addresses."""
    table_names = ("patient_numbers", "patient_demographics", "patient_addresses")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return _union_tables(tables).filter(extract.is_manual(settings))


def exclude_test_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort: group members known not to be test patients."""
    return extract.cohort(
        *read_tables(spark, data_dir, "group_patients", "patients"), settings
    )


def attach_identifiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the cohort to every combination of each patient's NHS, CHI and HSC numbers."""
    numbers = read_table(spark, data_dir, "patient_numbers")
    skew_candidates = Suspects.among(
        extract.filter_manual_national_numbers(numbers, settings)
    )
    identifiers = extract.get_national_numbers(numbers, settings).values()
    return extract.join_patient_facts(
        exclude_test_patients(spark, data_dir, settings), skew_candidates, *identifiers
    )


def attach_demographics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the cohort to each patient's manually entered names, dates and gender."""
    demographics = read_table(spark, data_dir, "patient_demographics")
    skew_candidates = Suspects.among(demographics.filter(extract.is_manual(settings)))
    details = extract.manual_demographics(demographics, settings)
    return extract.join_patient_facts(
        exclude_test_patients(spark, data_dir, settings), skew_candidates, details
    )


def latest_address_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest ``modified_date`` of each patient's manually entered addresses."""
    addresses = extract.filter_dated_addresses(
        read_table(spark, data_dir, "patient_addresses"), settings
    )
    return addresses.groupBy("patient_id").agg(
        F.max("modified_date").alias("modified_date")
    )


def latest_postcode(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the cohort to the postcodes of each patient's latest manually entered addresses."""
    addresses = read_table(spark, data_dir, "patient_addresses")
    skew_candidates = Suspects.among(
        extract.filter_dated_addresses(addresses, settings)
    )
    postcodes = extract.get_latest_postcodes(addresses, settings, skew_candidates)
    return extract.join_patient_facts(
        exclude_test_patients(spark, data_dir, settings), skew_candidates, postcodes
    )


def hospital_numbers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hospital numbers used to determine each patient's hospital."""
    numbers, groups = read_tables(spark, data_dir, "patient_numbers", "care_groups")
    return extract.get_hospital_numbers(numbers, groups, settings)


def distinct_extract(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the deduplicated extract before cleaning."""
    return extract.build_raw_extract(Registry.read(spark, data_dir), settings)


def strip_commas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Remove commas from the extract, which can produce duplicate rows."""
    return extract.strip_commas(distinct_extract(spark, data_dir, settings))


def snapshot_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Format the cleaned extract as the text that responses are compared with."""
    return extract.format_snapshot_rows(strip_commas(spark, data_dir, settings))


def extract_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ordinal, patient ID and request file number of each snapshot row."""
    file_no = file_number(settings.rows_per_request_file)
    numbered = extract.add_extract_ordinal(strip_commas(spark, data_dir, settings))
    return numbered.select("ordinal", "patient_id", file_no.alias("file_no"))


def request_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fields sent to the lookup service from every archived snapshot row."""
    return select_request_fields(
        read_table(spark, data_dir, "audit_snapshots"), "batch_date", "line_no"
    )


def request_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the extract as request files with a manifest and read them back, without a log entry."""
    numbered = extract.add_extract_ordinal(snapshot_text(spark, data_dir, settings))
    request_rows = select_request_fields(numbered, "ordinal")
    inbox = ManifestInbox(resolve_output_folder(spark, output))
    inbox.deliver(
        Request(REQUEST_NUMBER, RUN_DATE), request_rows, settings.rows_per_request_file
    )
    return inbox.read()


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
