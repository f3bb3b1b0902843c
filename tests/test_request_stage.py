"""Tests for the request stage, from registry tables to files in the inbox."""

import csv
import shutil
from datetime import date

import pytest

from rollcall.files.paths import SharedPath
from rollcall.files.versions import VersionedFolder
from rollcall.functions.csv_text import parse_record
from rollcall.layouts import REQUEST_FIELDS
from rollcall.operators.batches import latest_batch, list_sent_batches
from rollcall.operators.extract import build_extract
from rollcall.operators.requests import SERVICE_POSITIONS
from rollcall.operators.responses import frame_lines, strip_header_and_trailer
from rollcall.plans.request import RequestJob
from rollcall.queries.requests import request_service_format
from rollcall.settings import Settings
from rollcall.sources.archive import Archive
from rollcall.sources.exchange import Exchange
from rollcall.sources.inbox import Inbox, ManifestInbox, Request
from rollcall.sources.run_log import RunLog
from rollcall.sources.text_files import read_lines
from rollcall.tables import Registry
from tests.support import (
    BATCH,
    to_multiset,
    read_csv_files,
    to_local_path,
    make_snapshot_row,
    spy_on,
    stop_at,
    write_tables,
)
from tests.worked_example import REGISTRY, SNAPSHOT_TEXT, Y2020


@pytest.fixture
def registry_with(spark, tmp_path_factory):
    """Return a factory that builds the worked example's registry with optional table overrides."""

    def build_registry(**overrides):
        data_dir = write_tables(tmp_path_factory.mktemp("in"), **REGISTRY | overrides)
        return Registry.read(spark, data_dir)

    return build_registry


@pytest.fixture
def job(folder):
    return RequestJob(Exchange.at(folder), Settings(rows_per_request_file=2))


def test_run_saves_snapshot_delivers_row_limited_files_and_logs_batch(
    job, registry_with
):
    request = Request(7, BATCH)
    job.run(registry_with(), request)

    (snapshot,) = to_local_path(job.exchange.snapshots.location(BATCH)).glob("*.csv")
    assert snapshot.name == "registry_audit_file_2024-03-01_0001.csv"
    assert snapshot.read_bytes() == SNAPSHOT_TEXT.encode()
    files = read_csv_files(
        job.exchange.inbox.path / "registry_audit_file_2024-03-01_to_trace_7"
    )
    assert [[row[0] for row in file] for file in files] == [
        ["id", "1", "2"],
        ["id", "2", "6"],
        ["id", "8"],
    ]
    assert files[0][:2] == [
        list(REQUEST_FIELDS),
        ["1", "4000000001", "Ann Marie", "Lee", "1980-03-04", "", "2", "BB2 2BB"],
    ]
    positions = job.exchange.inbox.read().select("file_no", "ordinal")
    assert to_multiset(positions) == to_multiset(
        [(1, 1), (1, 2), (2, 3), (2, 4), (3, 5)]
    )
    assert latest_batch(job.exchange.run_log()) == BATCH


def test_extract_fans_out_on_patient_numbers_and_keeps_duplicates_created_by_cleaning(
    registry_with,
):
    numbers = [
        (8, number, "MANUAL", group, None) for group in (120, 121) for number in "aab"
    ]
    addresses = [(8, "MANUAL", postcode, Y2020) for postcode in ("A,B", "AB", "AB")]
    extract = build_extract(
        registry_with(patient_numbers=numbers, patient_addresses=addresses)
    )
    actual = extract.filter("patient_id = 8").select("nhs_no", "chi_no", "postcode")
    assert to_multiset(actual) == to_multiset(
        [(nhs, chi, "AB") for nhs in "ab" for chi in "ab"] * 2
    )


def test_rerun_overwrites_only_its_own_batch(job, registry_with):
    earlier_batch = date(2024, 1, 1)
    job.run(registry_with(), Request(6, earlier_batch))
    job.run(registry_with(), Request(7, BATCH))
    job.run(registry_with(group_patients=[(8, 123)]), Request(7, BATCH))

    snapshot_counts = (
        job.exchange.snapshots.read(earlier_batch, BATCH).groupBy("batch_date").count()
    )
    inbox_counts = job.exchange.inbox.read().groupBy("batch_date").count()
    assert (
        to_multiset(snapshot_counts)
        == to_multiset(inbox_counts)
        == to_multiset([(earlier_batch, 5), (BATCH, 1)])
    )


def test_failure_before_delivery_leaves_inbox_and_run_log_empty(job, registry_with):
    with stop_at(Inbox, "release"):
        job.run(registry_with(), Request(7, BATCH))
    assert job.exchange.inbox.read().isEmpty()
    assert job.exchange.run_log().isEmpty()

    assert job.resume(100, job.exchange) == [Request(7, BATCH)]
    assert job.exchange.inbox.read().count() == 5


def test_resume_sends_each_batch_exactly_once_with_stable_request_number(
    spark, tmp_path, job
):
    batch_dates = [date(2024, month, 1) for month in (1, 2, 3)]
    rows = [
        make_snapshot_row(line_no, str(line_no), batch_date)
        for batch_date in batch_dates
        for line_no in (40, 9)
    ]
    archive = Archive(spark, write_tables(tmp_path / "archive", audit_snapshots=rows))
    with stop_at(RunLog, "append", call=2):
        job.resume(1001, archive)
    # Simulate the service consuming the second request before the job restarts.
    shutil.move(
        to_local_path(job.exchange.inbox.path / Request(1002, batch_dates[1]).name),
        tmp_path / "taken",
    )

    assert job.resume(1001, archive) == [
        Request(1002, batch_dates[1]),
        Request(1003, batch_dates[2]),
    ]
    assert job.resume(1001, archive) == []
    inbox = job.exchange.inbox.read().select("request_number", "ordinal", "id")
    assert to_multiset(inbox) == to_multiset(
        [(1001, 1, "9"), (1001, 2, "40"), (1003, 1, "9"), (1003, 2, "40")]
    )
    assert list_sent_batches(job.exchange.run_log()) == batch_dates
    assert to_multiset(job.exchange.run_log().select("line_no")) == to_multiset(
        [(1,), (2,), (3,)]
    )


def test_incremental_request_contains_only_new_and_changed_patients(job, registry_with):
    job.run(registry_with(), Request(7, BATCH))
    updated_registry = registry_with(
        group_patients=[(patient_id, 123) for patient_id in (1, 2, 5, 6)],
        care_groups=[(201, "Renamed", "HOSPITAL")],
        patient_addresses=[
            row for row in REGISTRY["patient_addresses"] if row[2] != "DD4 4DD"
        ],
    )
    request = Request(8, date(2024, 4, 1))
    requested = job.run_incremental(updated_registry, request, job.exchange)
    assert to_multiset(requested.select("id", "reason")) == to_multiset(
        [("2", "changed"), ("5", "new")]
    )
    assert to_multiset(job.exchange.inbox.read(request).select("id")) == to_multiset(
        [("2",), ("5",)]
    )


def test_service_files_have_header_and_trailer_and_fields_round_trip(
    spark, tmp_path, folder
):
    # Synthetic names covering every character that needs special handling in this format.
    names = ['A "B", C', " pad ", "two\r\nlines", None, "back\\"]
    rows = [
        make_snapshot_row(9 * i, f"0{i}", first_name=name)
        for i, name in enumerate(names)
    ]
    rows.append(make_snapshot_row(1, "9", date(2023, 1, 1), birth_date="1980-03-04"))
    data_dir = write_tables(tmp_path / "in", audit_snapshots=rows)
    settings = Settings(rows_per_request_file=3)
    result = request_service_format(spark, data_dir, folder.uri, 50, settings)

    written_lines = read_lines(VersionedFolder(folder).current().path)
    assert to_multiset(written_lines.drop("received_at")) == to_multiset(result)
    control_records = (
        result.filter("line rlike '^(HDR|TRL)'")
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [row.line for row in control_records] == [
        *("HDR,50,20230101", "TRL,50,1"),
        *("HDR,51,20240301", "TRL,51,3", "HDR,51,20240301", "TRL,51,2"),
    ]
    positions = {field: position for position, field in SERVICE_POSITIONS.items()}
    records = strip_header_and_trailer(frame_lines(written_lines)).select(
        parse_record("line", positions, 56).alias("r")
    )
    single_line_names = [name and name.replace("\r\n", " ") for name in names]
    expected = [(f"0{i}", name, None) for i, name in enumerate(single_line_names)]
    actual = records.filter("r.misfit is null").select(
        "r.id", "r.forename", "r.birth_date"
    )
    assert to_multiset(actual) == to_multiset([*expected, ("9", None, "1980-03-04")])


def test_multi_file_delivery_is_atomic_and_preserves_order(spark, folder):
    inbox, request = Inbox(folder), Request(1, BATCH)
    df = spark.range(1, 301).selectExpr(
        "id as ordinal", *(f"string(id) as {field}" for field in REQUEST_FIELDS)
    )
    with stop_at(SharedPath, "_rename", call=70):
        inbox.deliver(request, df, rows_per_file=2)
    assert not (folder / request.name).exists() and inbox.prepared_requests() == []

    inbox.deliver(request, df, rows_per_file=2)
    ids = [
        [int(row[0]) for row in file[1:]]
        for file in read_csv_files(folder / request.name)
    ]
    assert ids == [[n, n + 1] for n in range(1, 301, 2)]


def test_manifest_releases_files_atomically_without_listing_or_moving_them(
    spark, folder
):
    inbox = ManifestInbox(folder)
    request = Request(1, BATCH)
    df = spark.range(1, 22).selectExpr(
        "id as ordinal", *(f"string(id) as {field}" for field in REQUEST_FIELDS)
    )
    for method_name in ("create", "_rename"):
        with stop_at(SharedPath, method_name):
            inbox.deliver(request, df, rows_per_file=2)
        assert [path.name for path in to_local_path(folder).iterdir()] == ["_prepared"]

    with spy_on(SharedPath, "_rename") as rename_spy, spy_on(
        SharedPath, "glob"
    ) as glob_spy:
        inbox.deliver(request, df, rows_per_file=2)
    ((_, manifest_path),) = (call.args for call in rename_spy.mock_calls)
    assert {call.args[1] for call in glob_spy.mock_calls} == {"v*", "v*/_COMMITTED"}
    manifest = list(
        csv.DictReader(to_local_path(manifest_path).read_text().splitlines())
    )
    expected_names = [f"{request.name}_{file_no:04}.csv" for file_no in range(1, 12)]
    assert [entry["name"] for entry in manifest] == expected_names
    for first_id, entry in zip(range(1, 22, 2), manifest):
        ((_, *records),) = read_csv_files(folder / entry["folder"])
        assert [int(row[0]) for row in records] == [
            *range(first_id, first_id + int(entry["records"]))
        ]
    assert to_multiset(inbox.read().select("ordinal", "id")) == to_multiset(
        (n, str(n)) for n in range(1, 22)
    )


def test_manifest_job_overwrites_on_rerun_and_does_not_resend_on_resume(
    folder, registry_with
):
    settings = Settings(rows_per_request_file=2, release_by_manifest=True)
    job = RequestJob(Exchange.at(folder, settings=settings), settings)
    request = Request(7, BATCH)
    for registry, expected_count in (
        (registry_with(), 5),
        (registry_with(group_patients=[(8, 123)]), 1),
    ):
        with stop_at(RunLog, "append"):
            job.run(registry, request)
        assert job.exchange.inbox.read(request).count() == expected_count
    # Simulate the service consuming the manifest before the job restarts.
    shutil.move(
        to_local_path(job.exchange.inbox.path / f"{request.name}.manifest"),
        to_local_path(folder),
    )
    assert job.resume(8, job.exchange) == [request]
    assert job.exchange.inbox.read().isEmpty()
