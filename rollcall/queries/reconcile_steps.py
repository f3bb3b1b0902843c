"""Individual steps and rules of the reconciliation stage, for debugging a finding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rollcall.functions import dates
from rollcall.functions.text import extract_digits, upper_or_empty
from rollcall.layouts import (
    FINDING_REPORT_COLUMNS,
    NAME_FIELDS,
    REPORTS,
    RESPONSE_ORDER,
    RESPONSE_POSITIONS,
    SNAPSHOT_COLUMNS,
    SPACERS,
    TRACED_DATA,
)
from rollcall.operators import reports
from rollcall.operators.batches import latest_batch
from rollcall.operators.findings import (
    AUTOFILLED,
    DIFFERENT,
    MISSING,
    list_findings,
    get_category_rules,
)
from rollcall.operators.matching import get_last_snapshot_rows
from rollcall.operators.responses import has_all_fields, unpivot_raw_dates
from rollcall.queries.common import (
    load_all_matched,
    load_all_matched_with_order,
    load_all_records,
    load_latest_matched,
    resolve_output_folder,
)
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.sources.reports import write_all_reports


def latest_batch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response lines for the most recently sent batch."""
    archive = Archive(spark, data_dir)
    return archive.responses_to(latest_batch(archive.run_log()))


def response_field_select(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the sixteen fields parsed from each complete response record."""
    complete_df = load_all_records(spark, data_dir, settings).filter(has_all_fields())
    return complete_df.select(*RESPONSE_ORDER, *RESPONSE_POSITIONS)


def last_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots to the last row per patient and batch, as used for matching."""
    return get_last_snapshot_rows(Archive(spark, data_dir).snapshots())


def response_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the snapshot row joined to each matched response record."""
    matched_df = load_all_matched(spark, data_dir, settings)
    return matched_df.select("batch_date", *RESPONSE_ORDER, *SNAPSHOT_COLUMNS)


def date_digits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Strip non-digit characters from each traced date."""
    records_df = load_all_records(spark, data_dir, settings)
    return unpivot_raw_dates(records_df).withColumn(
        "digits", extract_digits("raw_value")
    )


def date_autofill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each traced date's digits, imputing the missing month or day of partial dates."""
    imputed_cols = {
        "completed": dates.impute_partial_date("digits"),
        "filled": dates.get_imputed_part("digits"),
    }
    return date_digits(spark, data_dir, settings).withColumns(imputed_cols)


def date_hyphenate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each traced date after every repair step, including the final hyphenation."""
    imputed_df = date_autofill(spark, data_dir, settings)
    return imputed_df.withColumn("repaired", dates.hyphenate("completed"))


def name_upper(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the four name fields of each matched record, normalised for comparison."""
    name_cols = [*NAME_FIELDS, *(f"traced_{name}" for name in NAME_FIELDS)]
    normalised_cols = (upper_or_empty(name).alias(name) for name in name_cols)
    return load_all_matched(spark, data_dir, settings).select(
        *RESPONSE_ORDER, *normalised_cols
    )


def combined_layout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the 28 columns of the combined report, including spacer columns."""
    spacer_cols = dict.fromkeys(SPACERS, lit(None).cast("string"))
    return (
        load_all_matched(spark, data_dir, settings)
        .withColumns(spacer_cols)
        .select(*TRACED_DATA.headings)
    )


def reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply all rules to all batches and return the findings without writing them."""
    return list_findings(load_all_matched(spark, data_dir, settings))


def nhs_number_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the service has an NHS number and the registry does not."""
    return _load_findings(spark, data_dir, settings, "nhs_number", MISSING)


def nhs_number_different(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the registry and service NHS numbers differ."""
    return _load_findings(spark, data_dir, settings, "nhs_number", DIFFERENT)


def birth_date_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the service has a date of birth and the registry does not."""
    return _load_findings(spark, data_dir, settings, "birth_date", MISSING)


def birth_date_different(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the registry and service dates of birth differ."""
    return _load_findings(spark, data_dir, settings, "birth_date", DIFFERENT)


def death_date_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the service has a date of death and the registry does not."""
    return _load_findings(spark, data_dir, settings, "death_date", MISSING)


def death_date_different(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the registry and service dates of death differ."""
    return _load_findings(spark, data_dir, settings, "death_date", DIFFERENT)


def gender_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the service has a gender code and the registry does not."""
    return _load_findings(spark, data_dir, settings, "gender", MISSING)


def gender_different(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the registry and service gender codes differ."""
    return _load_findings(spark, data_dir, settings, "gender", DIFFERENT)


def postcode_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the service has a postcode and the registry does not."""
    return _load_findings(spark, data_dir, settings, "postcode", MISSING)


def postcode_different(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where the registry and service postcodes differ."""
    return _load_findings(spark, data_dir, settings, "postcode", DIFFERENT)


def both_names_different(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where both the first and last names differ."""
    return _load_findings(spark, data_dir, settings, "name", DIFFERENT)


def birth_date_autofilled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where part of the service's date of birth was imputed."""
    return _load_findings(spark, data_dir, settings, "birth_date", *AUTOFILLED)


def death_date_autofilled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return findings where part of the service's date of death was imputed."""
    return _load_findings(spark, data_dir, settings, "death_date", *AUTOFILLED)


def date_findings_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all date findings; a date that was imputed and also differs produces two."""
    rules = get_category_rules("birth_date") + get_category_rules("death_date")
    return list_findings(load_all_matched(spark, data_dir, settings), rules)


def finding_layout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each finding's report row, with nulls for columns that are not in its report."""
    report_df = reports.build_report_rows(load_all_matched(spark, data_dir, settings))
    report_cols = (
        when(col("report").isin(_report_titles_with_column(column)), col(column)).alias(
            column
        )
        for column in FINDING_REPORT_COLUMNS
    )
    return report_df.select("report", "batch_date", *report_cols)


def report_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each finding's row number within its batch and report."""
    matched_df, order = load_all_matched_with_order(spark, data_dir, settings)
    columns = ["batch_date", *RESPONSE_ORDER, "kind"]
    numbered_df = reports.number_findings(
        reports.build_report_rows(matched_df), order, columns
    )
    return numbered_df.select("batch_date", "report", "row_no", *RESPONSE_ORDER, "kind")


def report_write(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all seven reports for every batch and return their row counts."""
    output_dir = resolve_output_folder(spark, output)
    archive = Archive(spark, data_dir)
    report_rows = reports.ReportRows.of(
        archive.response_lines(), archive.snapshots(), settings.layout
    )
    return write_all_reports(
        report_rows, output_dir, archive.saved_batches(), settings.layout
    ).row_counts()


def column_width_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the display width of each report column for the latest batch only."""
    return reports.compute_column_widths(load_latest_matched(spark, data_dir, settings))


def _load_findings(
    spark: SparkSession, data_dir: str, settings: Settings, category: str, *kinds: str
) -> DataFrame:
    return list_findings(
        load_all_matched(spark, data_dir, settings),
        get_category_rules(category, *kinds),
    )


def _report_titles_with_column(column: str) -> list[str]:
    return [report.title for report in REPORTS if column in report.headings]
