"""Tests for streaming job state across micro-batches and restarts."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from rollcall.operators import extract
from rollcall.settings import Settings
from rollcall.sources.archive import Archive
from rollcall.streaming import registry, responses
from rollcall.streaming.job import OutboxStreamSource
from rollcall.streaming.replay import replay
from rollcall.streaming.tables import IncrementalTable, PatientTable
from rollcall.tables import Registry
from tests.support import (
    BATCH,
    to_multiset,
    make_df,
    make_response_record,
    make_response_lines,
    make_snapshot_row,
    write_outbox,
    write_tables,
)
from tests.worked_example import REGISTRY, Y2020, Y2021


@pytest.mark.parametrize("fold_every", [1, 2, 16])
def test_table_add_is_idempotent_for_any_compaction_interval(spark, folder, fold_every):
    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    table = IncrementalTable(folder, sum_by_key, fold_every)
    for batch_id in (1, 2, 2, 3, 1, 4):
        batch_df = make_df(
            spark, "key string, n bigint", [("all", batch_id), (f"only {batch_id}", 1)]
        )
        table.add(f"delivery-{batch_id}", batch_df)
    assert dict(table.read().collect()) == {"all": 10} | {
        f"only {n}": 1 for n in (1, 2, 3, 4)
    }


def test_restart_after_partial_micro_batch_does_not_lose_or_duplicate_rows(folder):
    class FailingTable(IncrementalTable):
        def add(self, batch_id, df):
            raise InterruptedError

    sources = {"response_lines": OutboxStreamSource(folder / "outbox")}
    write_outbox(
        folder / "outbox", make_response_lines([make_response_record("1"), "short"])
    )
    job = responses.ResponseIngest(folder / "job")
    job.catch_up(sources)

    old_timestamp = datetime(2001, 1, 1)
    late_file = make_response_lines(
        [make_response_record("2"), make_response_record("2"), "short"],
        number=2,
        arrived=old_timestamp,
    )
    write_outbox(folder / "outbox", late_file)
    job.quarantined = FailingTable(job.quarantined.path)
    with pytest.raises(StreamingQueryException):
        job.catch_up(sources)
    assert job.landed.read().count() == 3

    restarted_job = responses.ResponseIngest(folder / "job")
    for _ in range(2):
        restarted_job.catch_up(sources)
        assert to_multiset(
            restarted_job.records().select("line_no", "patient_id", "status")
        ) == to_multiset(
            [(2, "1", "landed"), (3, None, "quarantined")]
            + [(2, "2", "landed"), (3, "2", "landed"), (4, None, "quarantined")]
        )


def test_live_reconciliation_persists_findings_counts_and_quarantine(
    spark, tmp_path, folder
):
    snapshot_rows = [make_snapshot_row(1, "7", hospital="North")]
    archive = Archive(spark, write_tables(tmp_path, audit_snapshots=snapshot_rows))
    job = responses.LiveReconciliation(folder, archive)
    for batch_id, received_at in ((1, Y2021), (2, Y2020), (2, Y2020)):
        lines = make_response_lines(
            [make_response_record("7", gender="1"), make_response_record("8")],
            BATCH,
            batch_id,
            received_at,
        )
        job.apply(f"delivery-{batch_id}", make_df(spark, "response_lines", lines))
    assert to_multiset(job.tally.read()) == to_multiset(
        [(BATCH, "North", "gender", "missing", 2, Y2021)]
    )
    assert job.findings.read().count() == 2
    assert to_multiset(job.quarantine.read().select("patient_id", "reason")) == {
        ("8", "unknown_id"): 2
    }


def test_backfill_applies_newer_response_and_ignores_late_older_response(
    spark, tmp_path, folder
):
    batch_dates = [date(2024, month, 1) for month in (1, 2, 3)]
    snapshot_rows = [
        make_snapshot_row(line_no, patient_id, batch_date)
        for batch_date in batch_dates
        for line_no, patient_id in enumerate("126")
    ]
    original_rows = [*REGISTRY["patient_demographics"], (None,) * 9, (None,) * 9]
    archive = Archive(spark, write_tables(tmp_path, audit_snapshots=snapshot_rows))
    demographics = make_df(spark, "patient_demographics", original_rows)
    job = responses.LiveDeathBackfill(folder, archive, demographics)
    micro_batches = [
        (batch_dates[1], "2021", 2021),
        (batch_dates[2], "2022", 2022),
        (batch_dates[0], "2020", 2022),
    ]
    for batch_date, reported_year, expected_year in micro_batches:
        records = [
            make_response_record(patient_id, death_date=reported_year)
            for patient_id in "126"
        ]
        lines = make_response_lines(
            records, batch_date, arrived=datetime(int(reported_year), 6, 1)
        )
        job.apply(f"delivery-{reported_year}", make_df(spark, "response_lines", lines))
        backfilled_row = (
            *original_rows[0][:5],
            date(expected_year, 1, 1),
            2,
            2518,
            datetime(expected_year, 6, 1),
        )
        assert to_multiset(job.demographics()) == to_multiset(
            [backfilled_row, *original_rows[1:]]
        )
    assert to_multiset(job.backfilled()) == to_multiset([backfilled_row])


def test_request_is_overdue_only_once_deadline_is_reached(spark, folder):
    deadline = datetime(2024, 3, 8)
    response_lines = make_response_lines(
        [make_response_record("1")], arrived=datetime(2024, 3, 7, 23, 59)
    )
    response_lines += make_response_lines(
        [
            make_response_record("1"),
            make_response_record("2"),
            make_response_record("3", width=9),
        ],
        BATCH,
        2,
        deadline,
    )
    request_rows = [
        make_snapshot_row(line_no, patient_id)
        for line_no, patient_id in enumerate("1233")
    ]
    run_log = make_df(spark, "run_log", [(1, "registry_audit_file_2024-03-01")])
    job = responses.OverdueRequests(folder, run_log)
    for batch_id, snapshot_rows, lines in (
        ("answers-first", [], response_lines),
        ("then-requests", request_rows, []),
    ):
        input_dfs = make_df(spark, "audit_snapshots", snapshot_rows), make_df(
            spark, "response_lines", lines
        )
        job.apply(batch_id, *input_dfs)
    assert job.overdue(as_of=datetime(2024, 3, 7)).isEmpty()
    assert to_multiset(job.overdue(as_of=deadline)) == to_multiset(
        [
            (BATCH, "2", deadline, deadline, "late"),
            (BATCH, "3", deadline, None, "unanswered"),
        ]
    )


def test_latest_postcodes_use_modified_date_not_arrival_order(spark, folder):
    job = registry.LatestPostcodes(folder)
    steps = [
        (("A", Y2020), [("A", Y2020, 1)]),
        (("", Y2021), [(None, Y2021, 1)]),
        (("B", Y2020), [(None, Y2021, 1)]),
        ((None, Y2021), [(None, Y2021, 2)]),
        (("C", Y2021), [(None, Y2021, 2), ("C", Y2021, 1)]),
    ]
    for batch_id, (address, expected) in enumerate(steps):
        batch_df = make_df(spark, "patient_addresses", [(1, "MANUAL", *address)])
        job.apply(f"delivery-{batch_id}", batch_df)
        assert to_multiset(job.postcodes.read().drop("patient_id")) == to_multiset(
            expected
        )


def test_live_extract_rewrites_only_patients_in_micro_batch(spark, folder):
    cohort = make_df(spark, "patient_id bigint", [(1,), (2,)])
    job = registry.LiveExtract(
        folder, cohort, make_df(spark, "care_groups", REGISTRY["care_groups"])
    )

    def apply_micro_batch(batch_id, **tables):
        job.apply(
            batch_id,
            *(make_df(spark, table, tables.get(table, [])) for table in job.inputs),
        )
        return to_multiset(job.current().select("patient_id", "nhs_no", "postcode"))

    tied_addresses = [
        (1, "MANUAL", "A", Y2020),
        (1, "MANUAL", "B", Y2020),
        (3, "MANUAL", "C", Y2020),
    ]
    assert apply_micro_batch("first", patient_addresses=tied_addresses) == to_multiset(
        [(1, None, "A"), (1, None, "B"), (2, None, None)]
    )
    assert apply_micro_batch(
        "second",
        patient_addresses=[(1, "MANUAL", "D", Y2021)],
        patient_numbers=[(1, "42", "MANUAL", 120, None)],
    ) == to_multiset([(1, "42", "D"), (2, None, None)])
    (part_path,) = job.rows.path.glob("*-second")
    assert spark.read.parquet(part_path.uri).count() == 1


def test_state_pruning_does_not_change_live_extract(spark, awkward_dir, folder):
    tables = Registry.read(spark, awkward_dir)
    cohort_ids = extract.cohort(tables.group_patients, tables.patients)
    job = registry.LiveExtract(folder, cohort_ids, tables.care_groups, fold_every=1)
    replay(job, tables.tables, deliveries=2)
    assert to_multiset(job.current()) == to_multiset(extract.build_extract(tables))
    assert job.kept[0].read().count() < tables.patient_numbers.count()


def test_overdue_state_is_correct_after_each_micro_batch_and_restart(spark, folder):
    deadline = datetime(2024, 3, 8)
    before_deadline = datetime(2024, 3, 2)
    run_log = make_df(spark, "run_log", [(1, "registry_audit_file_2024-03-01")])
    request_rows = [
        make_snapshot_row(1, "1"),
        make_snapshot_row(2, "2"),
        make_snapshot_row(1, "3", date(2024, 4, 1)),
    ]
    steps = [
        (request_rows, [], {"1": "unanswered", "2": "unanswered"}),
        (
            [],
            make_response_lines([make_response_record("1")], arrived=deadline),
            {"1": "late", "2": "unanswered"},
        ),
        (
            [],
            make_response_lines(
                [make_response_record("1")], number=2, arrived=before_deadline
            ),
            {"2": "unanswered"},
        ),
    ]
    for batch_id, (snapshot_rows, lines, expected) in [
        *enumerate(steps),
        (2, steps[2]),
    ]:
        job = responses.OverdueRequests(folder, run_log)
        input_dfs = make_df(spark, "audit_snapshots", snapshot_rows), make_df(
            spark, "response_lines", lines
        )
        job.apply(f"delivery-{batch_id}", *input_dfs)
        assert dict(job.overdue().select("patient_id", "status").collect()) == expected
    job.compact()
    assert job.missed.read_unmerged().count() == 1


def test_only_buckets_with_accumulated_parts_are_compacted(spark, folder):
    def sum_by_patient(df):
        return df.groupBy("patient_id").sum("n").toDF("patient_id", "n")

    all_patients_df = make_df(
        spark, "patient_id bigint, n bigint", [(n, 1) for n in range(40)]
    )
    PatientTable(folder, 4, sum_by_patient).add("everyone", all_patients_df)
    # An existing table keeps the bucket count it was created with.
    table = PatientTable(folder, 9, sum_by_patient, fold_every=2)
    for batch_id in ("one", "one", "two"):
        table.add(batch_id, all_patients_df.filter("patient_id = 7"))
    assert len(folder.glob("*-folded/bucket=*")) == 1
    assert dict(table.read_unmerged().collect()) == {
        n: 3 if n == 7 else 1 for n in range(40)
    }


@pytest.mark.parametrize("kind", ["reconciliation", "backfill", "extract"])
def test_single_patient_micro_batch_reads_one_state_bucket(
    spark, tmp_path, folder, kind
):
    all_ids = range(40)
    settings = Settings(state_buckets=4)
    snapshot_rows = [make_snapshot_row(n, str(n)) for n in all_ids]
    archive = mock.Mock(
        wraps=Archive(spark, write_tables(tmp_path, audit_snapshots=snapshot_rows))
    )
    demographics = make_df(
        spark, "patient_demographics", [(n, "MANUAL", *[None] * 7) for n in all_ids]
    )
    if kind == "reconciliation":
        job = responses.LiveReconciliation(folder, archive, settings)
        read_result, is_new = (
            job.findings.read,
            "kind = 'missing' and traced_value = '2021-01-01'",
        )
    elif kind == "backfill":
        job = responses.LiveDeathBackfill(folder, archive, demographics, settings)
        read_result, is_new = job.backfilled, "year(date_of_death) = 2021"
    else:
        care_groups = make_df(spark, "care_groups", [])
        job = registry.LiveExtract(
            folder, demographics.select("patient_id"), care_groups, settings
        )
        read_result, is_new = job.current, "postcode = '2021'"

    def apply_micro_batch(patient_ids, year):
        records = [
            make_response_record(str(n), death_date=str(year)) for n in patient_ids
        ]
        rows_by_table = {
            "response_lines": make_response_lines(records, number=year),
            "patient_addresses": [
                (n, "MANUAL", str(year), datetime(year, 1, 1)) for n in patient_ids
            ],
        }
        job.apply(
            str(year),
            *(make_df(spark, name, rows_by_table.get(name, [])) for name in job.inputs),
        )

    def read_and_record_files(table, *buckets):
        df = read_unmerged(table, *buckets)
        input_files.extend(df.inputFiles())
        return df

    apply_micro_batch(all_ids, 2020)
    archive.reset_mock()
    input_files = []
    read_unmerged = PatientTable.read_unmerged
    with mock.patch.object(PatientTable, "read_unmerged", read_and_record_files):
        apply_micro_batch([7], 2021)
    archive.snapshot_of.assert_not_called()
    assert len({file.split("/")[-2] for file in input_files}) == 1
    assert [int(row.patient_id) for row in read_result().filter(is_new).collect()] == [
        7
    ]
