"""The seven reports, each written as CSV per archived batch and returned with row numbers."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from rollcall import layouts
from rollcall.operators.ordering import number_runs, build_sorted_runs
from rollcall.operators.reports import (
    ReportRows,
    compute_column_totals,
    compute_column_widths,
    build_sorted_report,
)
from rollcall.operators.requests import select_request_fields
from rollcall.queries.common import (
    load_all_matched,
    load_all_matched_with_order,
    resolve_output_folder,
)
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.sources.reports import (
    read_report_by_batch,
    write_all_reports,
    write_report_by_batch,
)


def traced_data_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each response, with its dates repaired, joined to its snapshot row."""
    return _publish_report(
        spark, data_dir, output, settings, layouts.TRACED_DATA, *layouts.RESPONSE_ORDER
    )


def nhs_number_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report NHS numbers that are missing or different in the registry."""
    return _publish_report(spark, data_dir, output, settings, layouts.NHS_NUM_DIFF)


def birth_date_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report dates of birth that were imputed, or are missing or different in the registry."""
    return _publish_report(spark, data_dir, output, settings, layouts.DOB_DIFF)


def death_date_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report dates of death that were imputed, or are missing or different in the registry."""
    return _publish_report(spark, data_dir, output, settings, layouts.DOD_DIFF)


def gender_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report gender codes that are missing or different in the registry."""
    return _publish_report(spark, data_dir, output, settings, layouts.SEX_DIFF)


def postcode_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report postcodes that are missing or different in the registry, even in case or spacing."""
    return _publish_report(spark, data_dir, output, settings, layouts.POSTCODE_DIFF)


def name_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report responses where both names differ from the registry's, with the service's aliases."""
    return _publish_report(spark, data_dir, output, settings, layouts.NAME_DIFF)


def get_report_column_widths(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the display width of each column in the seven reports across all batches."""
    return compute_column_widths(load_all_matched(spark, data_dir, settings))


def configured_layout_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Write every batch's request and reports in a configured layout and return column totals.

    ``settings_file`` defaults to ``moved_layout.toml``, the example bundled with this package.
    """
    settings = Settings.from_toml(
        settings_file or files(__package__) / "moved_layout.toml"
    )
    output_dir = resolve_output_folder(spark, output)
    archive = Archive(spark, data_dir)
    batches = archive.saved_batches()
    layout = settings.layout
    request_report = layouts.Report(
        "REQUEST", None, {name: name for name in layout.request}
    )

    def write_request() -> DataFrame:
        fields_df = select_request_fields(
            archive.snapshots(), "batch_date", "line_no", layout=layout
        )
        sorted_runs = build_sorted_runs(fields_df, ["batch_date", "line_no"])
        write_report_by_batch(
            sorted_runs,
            request_report,
            output_dir,
            batches,
            settings.rows_per_request_file,
        )
        return read_report_by_batch(request_report, output_dir, batches)

    def write_reports() -> list[tuple[layouts.Report, DataFrame]]:
        report_rows = ReportRows.of(
            archive.response_lines(), archive.snapshots(), layout
        )
        published = write_all_reports(report_rows, output_dir, batches, layout)
        return [
            (report, published.read(report))
            for report in map(layout.report, layouts.REPORTS)
        ]

    request_df, report_outputs = run_concurrently(spark, [write_request, write_reports])
    totals_df = compute_column_totals(
        [(request_report, request_df), *report_outputs], batches
    )
    return totals_df.withColumnRenamed("report", "output_name")


def _publish_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    settings: Settings,
    report: layouts.Report,
    *also: str,
) -> DataFrame:
    sorted_runs = build_sorted_report(
        *load_all_matched_with_order(spark, data_dir, settings), report
    )

    def write_report() -> None:
        output_dir = resolve_output_folder(spark, output)
        batches = Archive(spark, data_dir).saved_batches()
        write_report_by_batch(
            sorted_runs, settings.layout.report(report), output_dir, batches
        )

    _, numbered_df = run_concurrently(
        spark,
        [write_report, lambda: number_runs(sorted_runs, "row_no", ["batch_date"])],
    )
    return numbered_df.select("batch_date", "row_no", *also, *report.columns)
