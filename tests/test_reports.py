"""Tests for ordering, storing and writing large reports."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from rollcall.files.paths import SharedPath
from rollcall.files.versions import get_batch_versions
from rollcall.layouts import REPORTS, TRACED_DATA
from rollcall.operators import report_order
from rollcall.operators.matching import filter_accepted
from rollcall.operators.report_order import join_for_reports
from rollcall.operators.reports import ReportRows, build_all_report_rows
from rollcall.queries.statements import build_statement
from rollcall.sources.archive import Archive
from rollcall.sources.reports import write_all_reports
from tests.support import (
    RECEIVED_AT,
    BATCH,
    connect_duckdb,
    make_response_record,
    make_response_file_name,
    count_shuffled_rows,
    make_snapshot_row,
    stop_at,
    write_tables,
)

EARLIER = date(2024, 1, 1)
UNANSWERED = date(2024, 2, 1)
BATCHES = [EARLIER, UNANSWERED, BATCH]
RANGE_LINES = 100


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write skewed data: uneven files, line number gaps and a third of the lines for one patient."""
    rng, lines = random.Random(6), []
    values = {
        "nhs_no": "1",
        "birth_date": "1980-03-04",
        "gender": "1",
        "first_name": 'A "B"\nC',
    }
    snapshot_rows = [
        make_snapshot_row(n, str(n), batch_date, **values)
        for batch_date in BATCHES
        for n in range(40)
    ]
    for batch_date, file_no, n_lines, step in [
        (BATCH, 2, 900, 7),
        (BATCH, 1, 5, 1),
        (EARLIER, 3, 150, 2**54),
    ]:
        for i in range(n_lines):
            response = make_response_record(
                str(rng.randrange(44) if i % 3 else 0),
                nhs_no=rng.choice("112"),
                first_name=f"N{i}",
                last_name=rng.choice(["", "X, Y"]),
                birth_date=rng.choice(["1980", "198003", "19800304", ""]),
                death_date=rng.choice(["2020", "20200102", "", ""]),
                gender=rng.choice("12"),
                postcode=rng.choice(["", f"P{i}"]),
            )
            lines.append(
                (
                    make_response_file_name(batch_date, file_no),
                    step * i - 50,
                    RECEIVED_AT,
                    response,
                )
            )
    rng.shuffle(lines)
    return write_tables(
        tmp_path_factory.mktemp("in"),
        audit_snapshots=snapshot_rows,
        response_lines=lines,
    )


@pytest.fixture(scope="module", autouse=True)
def small_ranges():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(report_order, "MOST_RANGE_LINES", RANGE_LINES)
        yield


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    archive = Archive(spark, data_dir)
    return ReportRows.of(archive.response_lines(), archive.snapshots())


def get_expected_report_rows(data_dir, report):
    """Return ordered ``(batch_date, values)`` rows from DuckDB, with nulls as empty CSV fields."""
    query_name = f"{report.category or 'traced_data'}_report"
    result = (
        connect_duckdb(data_dir)
        .sql(build_statement(query_name))
        .order("batch_date, row_no")
    )
    return [
        (row["batch_date"], [row.get(column) or "" for column in report.headings])
        for row in result.to_arrow_table().to_pylist()
    ]


def test_ordering_shuffles_once_into_balanced_ranges_without_sampling(spark, data_dir):
    archive = Archive(spark, data_dir)
    joined, order = join_for_reports(archive.response_lines(), archive.snapshots())
    matched = filter_accepted(joined).checkpoint()
    records = build_all_report_rows(matched).filter(col("report") == TRACED_DATA.title)
    ordered = order.arrange(records, TRACED_DATA.columns)
    assert count_shuffled_rows(ordered, "traced_address_1") == [matched.count()]
    assert (
        "rangepartitioning"
        not in ordered._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        max(Counter(row.range for row in ordered.collect()).values())
        < 1.2 * RANGE_LINES
    )


def test_batch_report_tables_are_published_atomically(rows, folder):
    with stop_at(SharedPath, "move_to", call=5):
        write_all_reports(rows, folder, [EARLIER])
    assert get_batch_versions(folder, EARLIER).versions() == []
