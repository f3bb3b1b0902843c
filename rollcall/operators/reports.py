"""Build the seven report tables, including row ordering and column widths."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, length, lit

from rollcall.files.scratch import stage
from rollcall.functions.dates import date_literal
from rollcall.layouts import (
    DATE_FIELDS,
    DOD_DIFF,
    FINDING_REPORT_COLUMNS,
    FINDING_REPORTS,
    REPORTS,
    TRACED_DATA,
    DEFAULT_LAYOUT,
    Layout,
    Report,
)
from rollcall.operators import deaths, matching
from rollcall.operators.findings import (
    AUTOFILLED,
    FINDING_COLUMNS,
    MISSING,
    Rule,
    apply_rules,
    get_category_rules,
    standard_rules,
)
from rollcall.operators.ordering import materialise_runs, number_runs
from rollcall.operators.report_order import ReportOrder, join_for_reports
from rollcall.operators.responses import repair_dates

# Default width of a column with no heading or values, and the padding added to every column.
EMPTY_WIDTH = 5
PADDING = 2

_REJECTED = "rejected"


def build_report_rows(
    matched: DataFrame, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Apply the rules and add ``report``, ``phase`` and ``comment`` columns to the findings.

    Reports list imputed dates first (phase 0), followed by discrepancies. An imputed-date finding
    does not involve the registry, so its registry date is left blank.
    """
    report_exprs = {
        "report": _report_title_sql(),
        "phase": f"if(kind in {AUTOFILLED}, 0, 1)",
        "comment": "message",
        **{
            field: f"if(category = '{field}', registry_value, {field})"
            for field in DATE_FIELDS
        },
    }
    columns = {name: F.expr(expr) for name, expr in report_exprs.items()}
    return apply_rules(matched, rules).withColumns(columns)


def build_all_report_rows(matched: DataFrame) -> DataFrame:
    """Build the rows of all seven reports: one per record, plus one per finding."""
    return build_report_rows(matched, [_match_all_rule(), *standard_rules()])


@dataclass(frozen=True)
class ReportRows:
    """Reconciliation results for a set of response files, staged once and partitioned by report.

    Records are parsed, matched and compared in a single pass. Each downstream output reads only
    the partitions and columns it needs, and shuffles them once.
    """

    stored: DataFrame
    order: ReportOrder

    @classmethod
    def of(
        cls, lines: DataFrame, snapshots: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> "ReportRows":
        """Reconcile the response files, routing unmatched records to the rejected partition."""
        joined, order = join_for_reports(lines, snapshots, layout)
        is_matched = "is_full and is_known"
        is_record = f"report = '{TRACED_DATA.title}'"
        record_only_columns = [
            name for name in TRACED_DATA.columns if name not in FINDING_REPORT_COLUMNS
        ]
        overrides = {
            "report": f"if({is_matched}, report, '{_REJECTED}')",
            "line": f"if({is_matched}, null, line)",
            **{name: f"if({is_record}, {name}, null)" for name in record_only_columns},
        }
        df = build_all_report_rows(repair_dates(joined)).filter(
            f"{is_record} or {is_matched}"
        )
        df = df.withColumns({name: F.expr(expr) for name, expr in overrides.items()})
        return cls(stage(df, by=["report"]), order)

    def table(self, report: Report) -> DataFrame:
        """Return one report's rows, sorted by batch and then in report order."""
        return self.order.arrange(self._part(report.title), report.columns)

    def findings(self) -> DataFrame:
        """Return all findings with their ``report`` and ``row_no`` within that report."""
        finding_rows = self._part(*(report.title for report in FINDING_REPORTS))
        return number_findings(finding_rows, self.order, FINDING_COLUMNS)

    def death_notices(self) -> DataFrame:
        """Return responses with a date of death that is missing from the snapshot."""
        return deaths.death_notices(
            self._part(DOD_DIFF.title).filter(f"kind = '{MISSING}'")
        )

    def rejects(self) -> DataFrame:
        """Return unmatched records with their rejection reason."""
        return matching.filter_rejected(self._part(_REJECTED))

    def _part(self, *titles: str) -> DataFrame:
        return self.stored.filter(f"report in ({', '.join(map(repr, titles))})")


def build_sorted_report(
    matched: DataFrame, order: ReportOrder, report: Report
) -> DataFrame:
    """Sort and materialise one report's rows for all batches, ready for numbering or writing."""
    rules = (
        get_category_rules(report.category) if report.category else [_match_all_rule()]
    )
    return materialise_runs(
        order.arrange(build_report_rows(matched, rules), report.columns), col("range")
    )


def number_findings(
    report_rows: DataFrame, order: ReportOrder, columns: Sequence[str]
) -> DataFrame:
    """Number rows per batch and report, returning ``report``, ``row_no`` and the given columns."""
    sorted_rows = materialise_runs(order.arrange(report_rows, columns), col("range"))
    numbered = number_runs(sorted_rows, "row_no", per=["batch_date", "report"])
    return numbered.selectExpr("report", "row_no", *columns)


def compute_column_widths(matched: DataFrame) -> DataFrame:
    """Compute the display width of every report column in a single pass over the records."""
    report_rows = build_all_report_rows(matched)
    columns = sorted({column for report in REPORTS for column in report.columns})
    max_lengths = report_rows.groupBy("report").agg(
        *(F.expr(f"max(length({c})) as {c}") for c in columns)
    )
    lengths = max_lengths.unpivot("report", columns, "column", "length")
    content_width = coalesce(greatest(length("heading"), "length"), lit(EMPTY_WIDTH))
    return (
        list_report_columns(matched.sparkSession, REPORTS)
        .join(lengths, ["report", "column"], "left")
        .select(
            "report",
            "position",
            "heading",
            (content_width + PADDING).cast("bigint").alias("width"),
        )
    )


def list_report_columns(spark: SparkSession, reports: Sequence[Report]) -> DataFrame:
    """Return ``report, position, column, heading`` for every report column, including spacers."""
    columns = [
        {
            "report": report.title,
            "position": position,
            "column": column,
            "heading": heading or None,
        }
        for report in reports
        for position, (column, heading) in enumerate(report.headings.items(), start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(columns))


def row_counts(report_rows: DataFrame, batch_dates: Sequence[date]) -> DataFrame:
    """Return ``row_count`` per batch and report, with 0 for reports that have no data rows."""
    titles = explode(lit([report.title for report in REPORTS]))
    zeros = report_rows.sparkSession.range(0, 1, 1, 1).select(
        _explode_batch_dates(batch_dates), titles, lit(0)
    )
    ones = report_rows.selectExpr("batch_date", "report", "1 as n")
    return (
        ones.union(zeros)
        .groupBy("batch_date", "report")
        .agg(F.sum("n").alias("row_count"))
    )


def compute_column_totals(
    report_tables: Sequence[tuple[Report, DataFrame]], batch_dates: Sequence[date]
) -> DataFrame:
    """Compute row, non-null and distinct counts per batch, report and column."""
    unpivoted = (
        df.withColumn("report", lit(report.title)).unpivot(
            ["batch_date", "report"], list(report.headings), "column", "value"
        )
        for report, df in report_tables
    )
    keys = ["batch_date", "report", "column"]
    value_counts = reduce(DataFrame.union, unpivoted).groupBy(*keys, "value").count()
    totals = value_counts.groupBy(*keys).agg(
        F.expr("sum(count) as row_count"),
        F.expr("sum(if(value is null, 0, count)) as value_count"),
        F.expr("count(value) as distinct_count"),
    )
    columns = list_report_columns(
        totals.sparkSession, [report for report, _ in report_tables]
    )
    all_totals = columns.select(_explode_batch_dates(batch_dates), "*").join(
        totals, keys, "left"
    )
    return all_totals.drop("column").fillna(0)


def _explode_batch_dates(batch_dates: Sequence[date]) -> Column:
    return explode(array(*map(date_literal, batch_dates)).cast("array<date>")).alias(
        "batch_date"
    )


@cache
def _match_all_rule() -> Rule:
    return Rule("record", "listed", "", lit(True))


def _report_title_sql() -> str:
    cases = " ".join(
        f"when '{report.category}' then '{report.title}'" for report in FINDING_REPORTS
    )
    return f"case category {cases} else '{TRACED_DATA.title}' end"
