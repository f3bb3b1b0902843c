"""Tests for the reconcile stage, from response files to reports and the backfill."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from rollcall.errors import RejectedRecordsError
from rollcall.files.paths import SharedPath
from rollcall.files.versions import VersionedFolder, get_batch_versions
from rollcall.layouts import SEX_DIFF, TRACED_DATA
from rollcall.operators import deaths, report_order
from rollcall.operators.findings import Rule, list_findings, standard_rules
from rollcall.operators.matching import match_responses
from rollcall.plans.backfill import CatchUpBackfill, publish_backfill
from rollcall.plans.reconcile import ReconcileJob
from rollcall.plans.request import RequestJob
from rollcall.queries import quality, reconciliation, reports, requests
from rollcall.sources.exchange import Exchange
from rollcall.sources.inbox import Request
from rollcall.tables import Registry
from tests.support import (
    BATCH,
    to_multiset,
    read_csv_files,
    make_df,
    make_response_record,
    make_response_lines,
    make_snapshot_row,
    stop_at,
    write_outbox,
    write_tables,
)
from tests.worked_example import (
    RESPONSES,
    BACKFILLED,
    REGISTRY,
    REPORT_LINES,
    RUN_TIME,
    Y2020,
)

CHANGES_SCHEMA = "batch_date date, patient_id string, date_of_death date"


@pytest.fixture(scope="module")
def sent(spark, tmp_path_factory):
    """Return an exchange in which the worked example's request has already been sent."""
    base_dir = tmp_path_factory.mktemp("home")
    exchange = Exchange.at(SharedPath(spark, str(base_dir)))
    registry = Registry.read(spark, write_tables(base_dir / "registry", **REGISTRY))
    RequestJob(exchange).run(registry, Request(1, BATCH))
    return exchange


@pytest.fixture
def job(sent, folder):
    """Return a reconcile job on the shared exchange, with a per-test outbox and output folder."""
    return ReconcileJob(
        replace(sent, outbox=folder / "outbox"), folder / "results", RUN_TIME
    )


@pytest.fixture
def demographics(spark):
    return make_df(spark, "patient_demographics", REGISTRY["patient_demographics"])


def test_run_writes_reports_then_backfills(job, demographics):
    invalid_records = [make_response_record("001"), make_response_record("1", width=55)]
    other_batch_lines = make_response_lines(
        [make_response_record("8", gender="1")], date(2023, 1, 1)
    )
    batch_lines = make_response_lines(RESPONSES[:2]) + make_response_lines(
        [*invalid_records, RESPONSES[2]], number=2
    )
    write_outbox(job.source.outbox, batch_lines + other_batch_lines)
    saved_reports = job.run(demographics)

    for title, lines in REPORT_LINES.items():
        assert read_csv_files(saved_reports.path / title) == [
            [line.split(",") for line in lines]
        ]
    ((header, *traced_rows),) = read_csv_files(saved_reports.path / "TRACED DATA")
    assert len(header) == 28 and header[10:14] == ["Hospital", "", "", "Tracing code"]
    assert [(row[0], row[19]) for row in traced_rows] == [
        ("1", "1980-03-01"),
        ("2", "1975-01-01"),
        ("6", "1990-07-08"),
    ]
    assert to_multiset(saved_reports.quarantine().select("reason")) == to_multiset(
        [("unknown_id",), ("short_record",)]
    )
    assert to_multiset(job.current_demographics(demographics)) == to_multiset(
        BACKFILLED
    )
    outcome = job.outcome(saved_reports, demographics)
    assert (
        outcome.select("category", "kind").distinct().count()
        == len(standard_rules())
        == 15
    )
    assert to_multiset(
        outcome.filter("backfilled").select("report", "row_no")
    ) == to_multiset([("DOD DIFF", 3)])


def test_file_without_records_produces_header_only_reports(job, demographics):
    # The first and last lines look like records but are dropped by position as header and trailer.
    lines = make_response_lines(RESPONSES[:2])
    write_outbox(job.source.outbox, lines[1:-1])
    saved_reports = job.run(demographics)
    for title, (header, *_) in REPORT_LINES.items():
        assert read_csv_files(saved_reports.path / title) == [[header.split(",")]]
    assert read_csv_files(saved_reports.path / "TRACED DATA") == [
        [list(TRACED_DATA.headings.values())]
    ]


def test_run_without_responses_logs_message_and_writes_nothing(
    job, demographics, caplog
):
    assert job.run(demographics) is None
    assert "no response file names registry_audit_file_2024-03-01" in caplog.text
    assert not job.output.exists()


def test_strict_run_fails_before_writing_without_exposing_patient_ids(
    job, demographics
):
    write_outbox(
        job.source.outbox,
        make_response_lines(
            [*RESPONSES, make_response_record("98765"), "M1,1", "M1,2"]
        ),
    )
    with pytest.raises(RejectedRecordsError) as exc_info:
        replace(job, strict=True).run(demographics)
    assert (
        str(exc_info.value)
        == "response records were rejected: 2 short_record, 1 unknown_id"
    )
    assert not job.output.exists()


def test_restart_resumes_from_saved_reports(job, demographics):
    write_outbox(job.source.outbox, make_response_lines(RESPONSES))
    with stop_at(ReconcileJob, "commit_backfill"):
        job.run(demographics)
    saved_reports = job.saved_reports(BATCH)
    assert to_multiset(job.current_demographics(demographics)) == to_multiset(
        demographics
    )

    write_outbox(
        job.source.outbox,
        make_response_lines([make_response_record("8", death_date="2023")], number=2),
    )
    assert job.run(demographics) == saved_reports
    assert to_multiset(job.current_demographics(demographics)) == to_multiset(
        BACKFILLED
    )

    rerun_reports = job.run(job.current_demographics(demographics))
    assert rerun_reports.report(TRACED_DATA).count() == 4
    assert (
        job.current_demographics(demographics).filter("modified_user_id = 2518").count()
        == 2
    )


def test_matching_and_blank_responses_produce_no_findings(spark):
    values = {"nhs_no": "1", "first_name": "Ann", "last_name": "Strauß", "gender": "0"}
    snapshots = make_df(spark, "audit_snapshots", [make_snapshot_row(1, "7", **values)])
    renamed = make_response_record("7", first_name="Bo", last_name="STRAUSS")
    responses = make_response_lines(
        [make_response_record("7", **values), make_response_record("7"), renamed]
    )
    matched = match_responses(make_df(spark, "response_lines", responses), snapshots)
    assert matched.count() == 3
    assert list_findings(matched).isEmpty()


def test_custom_rule_runs_alongside_standard_rules(spark):
    snapshots = make_df(spark, "audit_snapshots", [make_snapshot_row(1, "7")])
    lines = make_df(
        spark,
        "response_lines",
        make_response_lines([make_response_record("7", code="E1", gender="1")]),
    )
    custom_rule = Rule(
        "request", "refused", "Request refused", col("trace_code") == "E1"
    )
    findings = list_findings(
        match_responses(lines, snapshots), [*standard_rules(), custom_rule]
    )
    messages = [("Gender missing in registry",), ("Request refused",)]
    assert to_multiset(findings.select("message")) == to_multiset(messages)


@pytest.mark.parametrize(
    "query",
    [
        reconciliation.trace_reconcile_run,
        requests.retrace_request,
        quality.review_worklist,
    ],
)
def test_unsent_batch_is_skipped(spark, tmp_path, query):
    assert query(spark, write_single_patient_batches(tmp_path, {BATCH: "2"})).isEmpty()


def test_backfill_overwrites_date_entered_after_snapshot_and_is_idempotent(
    spark, folder
):
    def make_row(source, death_date, user_id=1, modified_at=Y2020, patient_id=7):
        return (
            patient_id,
            source,
            "",
            None,
            None,
            death_date,
            None,
            user_id,
            modified_at,
        )

    death_date = date(2023, 1, 1)
    unchanged_rows = [
        make_row("FEED", None),
        *(make_row("MANUAL", None, patient_id=other_id) for other_id in (None, 8)),
    ]
    initial_rows = [
        make_row("MANUAL", None),
        make_row("MANUAL", None),
        make_row("MANUAL", BATCH),
        *unchanged_rows,
    ]
    changes = make_df(
        spark, CHANGES_SCHEMA, [(BATCH, "7", death_date), (BATCH, "008", death_date)]
    )
    table = make_df(spark, "patient_demographics", initial_rows)
    for _ in range(2):
        table = publish_backfill(table, changes, VersionedFolder(folder), RUN_TIME)
        assert to_multiset(table) == to_multiset(
            [make_row("MANUAL", death_date, 2518, RUN_TIME)] * 3 + unchanged_rows
        )


def test_catch_up_backfill_resumes_from_first_uncommitted_batch(
    spark, folder, demographics
):
    first_batch = date(2024, 1, 1)
    second_batch = date(2024, 2, 1)
    expected = [
        (first_batch, "1", date(2022, 1, 1), "applied", 1),
        (first_batch, "6", date(2022, 1, 2), "no_manual_row", 0),
        (second_batch, "1", date(2022, 1, 3), "already_set", 0),
        (second_batch, "2", date(2022, 1, 4), "already_set", 0),
        (second_batch, "8", date(2022, 1, 5), "applied", 1),
    ]
    snapshot_rows = [
        make_snapshot_row(i, row[1], row[0]) for i, row in enumerate(expected)
    ]
    backfill = CatchUpBackfill(folder, RUN_TIME)

    def run_backfill(changes):
        lines = []
        for file_no, (batch_date, patient_id, death_date, *_) in enumerate(changes):
            lines += make_response_lines(
                [make_response_record(patient_id, death_date=str(death_date))],
                batch_date,
                file_no,
            )
        tables = make_df(spark, "response_lines", lines), make_df(
            spark, "audit_snapshots", snapshot_rows
        )
        backfill.run(demographics, *tables)

    run_backfill(expected[:2])
    with stop_at(deaths, "with_changes"):
        run_backfill(expected)
    assert to_multiset(backfill.journal()) == to_multiset(expected[:2])
    assert to_multiset(backfill.demographics()) == to_multiset(BACKFILLED)

    for _ in range(2):
        run_backfill(expected)
        assert to_multiset(backfill.journal()) == to_multiset(expected)
    death_dates = dict(
        backfill.demographics().select("patient_id", "date_of_death").collect()
    )
    assert death_dates == {
        1: date(2022, 1, 1),
        2: date(2020, 5, 6),
        6: None,
        8: date(2022, 1, 5),
    }


def write_single_patient_batches(path, gender_by_batch):
    """Write tables with one patient per batch: gender 1 in the snapshot, as given in the response."""
    return write_tables(
        path,
        audit_snapshots=[
            make_snapshot_row(1, "7", batch_date, gender="1")
            for batch_date in gender_by_batch
        ],
        response_lines=[
            line
            for batch_date, gender in gender_by_batch.items()
            for line in make_response_lines(
                [make_response_record("7", gender=gender)], batch_date
            )
        ],
    )


def test_report_is_written_for_every_batch_even_when_empty(spark, tmp_path, folder):
    clean_batch = date(2024, 1, 1)
    data_dir = write_single_patient_batches(tmp_path, {clean_batch: "1", BATCH: "2"})
    reports.gender_report(spark, data_dir, folder.uri)
    files_by_batch = {
        batch_date: read_csv_files(
            get_batch_versions(folder / "SEX DIFF", batch_date).current().path
        )
        for batch_date in (clean_batch, BATCH)
    }
    header = list(SEX_DIFF.headings.values())
    finding = ["7", "", "", "", "", "1", "", "", "2", "Gender different"]
    assert files_by_batch == {clean_batch: [[header]], BATCH: [[header, finding]]}


def test_batch_rerun_overwrites_only_its_own_findings(spark, tmp_path, folder):
    other_batch = date(2024, 1, 1)
    for name, gender_by_batch in {
        "both": {other_batch: "2", BATCH: "2"},
        "mended": {BATCH: "1"},
    }.items():
        data_dir = write_single_patient_batches(tmp_path / name, gender_by_batch)
        reconciliation.reconcile_all_batches(spark, data_dir, folder.uri)
    assert [
        get_batch_versions(folder, batch_date).read().count()
        for batch_date in (other_batch, BATCH)
    ] == [1, 0]


@pytest.mark.usefixtures("spread_out")
def test_multi_file_report_preserves_row_order(spark, sample_dir, folder, monkeypatch):
    monkeypatch.setattr(report_order, "MOST_RANGE_LINES", 400)
    result = reports.birth_date_report(spark, sample_dir, folder.uri)
    rows = result.orderBy("batch_date", "row_no").collect()
    files = [
        file
        for batch_date in sorted({row.batch_date for row in rows})
        for file in read_csv_files(
            get_batch_versions(folder / "DOB DIFF", batch_date).current().path
        )
    ]
    written_rows = [(line[0], line[1], line[-1]) for file in files for line in file[1:]]
    assert len(files) > len({row.batch_date for row in rows})
    assert written_rows == [
        (row.patient_id, row.first_name or "", row.comment) for row in rows
    ]
