"""Tests that small updates to large stored tables touch only the affected buckets."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from rollcall.files.journal import Journal
from rollcall.files.paths import SharedPath
from rollcall.files.shares import BucketedTable
from rollcall.files.versions import VersionedFolder
from rollcall.operators import deaths
from rollcall.plans.backfill import CatchUpBackfill, publish_backfill
from rollcall.queries.common import RUN_TIME
from rollcall.queries.statements import build_statement
from rollcall.settings import Settings
from rollcall.sources.targets import FileTarget
from rollcall.streaming.responses import OverdueRequests
from rollcall.streaming.tables import PatientTable
from tests.support import (
    BATCH,
    to_multiset,
    make_df,
    to_local_path,
    make_run_log_row,
    make_response_record,
    make_response_lines,
    make_snapshot_row,
    spy_on,
    stop_at,
)

SETTINGS = Settings(state_buckets=4)
EARLIER, DIED = date(2024, 1, 1), date(2022, 1, 1)
DEMOGRAPHICS_ROWS = [(n, "MANUAL", *[None] * 7) for n in [*range(40), None]]
SNAPSHOT_ROWS = [
    make_snapshot_row(n, str(n), day, gender="1")
    for day in (EARLIER, BATCH)
    for n in range(40)
]


def get_written_buckets(version_path):
    """Return the names of the bucket directories this version wrote data files to."""
    return {
        file.parent.name
        for file in to_local_path(version_path).rglob("share=*/*.parquet")
    }


def expected_rows_after_deaths(*patient_ids):
    updated_values = (None, None, None, DIED, None, 2518, RUN_TIME)
    return to_multiset(
        (*row[:2], *updated_values) if row[0] in patient_ids else row
        for row in DEMOGRAPHICS_ROWS
    )


def make_change_df(spark, patient_id):
    schema = "batch_date date, patient_id string, date_of_death date"
    return make_df(spark, schema, [(BATCH, str(patient_id), DIED)])


def test_incremental_backfill_rewrites_one_bucket_atomically(spark, folder):
    table = VersionedFolder(folder)
    demographics = make_df(spark, "patient_demographics", DEMOGRAPHICS_ROWS)
    first_df = publish_backfill(
        demographics, make_change_df(spark, 3), table, RUN_TIME, SETTINGS
    )
    with stop_at(SharedPath, "create", call=2):
        publish_backfill(first_df, make_change_df(spark, 7), table, RUN_TIME)
    assert to_multiset(table.read()) == expected_rows_after_deaths(3)

    second_df = publish_backfill(first_df, make_change_df(spark, 7), table, RUN_TIME)
    assert (
        to_multiset(second_df)
        == to_multiset(table.read())
        == expected_rows_after_deaths(3, 7)
    )
    assert [len(get_written_buckets(version.path)) for version in table.versions()] == [
        4,
        1,
    ]
    assert len(set(first_df.inputFiles()) & set(second_df.inputFiles())) == 3
    assert BucketedTable(table.latest()).versions_needed() == {"v000001", "v000003"}
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.latest().uri)


def test_file_target_reads_and_writes_only_changed_bucket(spark, folder):
    target = FileTarget(folder)
    target.start_from(
        make_df(spark, "patient_demographics", DEMOGRAPHICS_ROWS), SETTINGS
    )
    with spy_on(BucketedTable, "read") as read_spy:
        target.apply(make_change_df(spark, 7), RUN_TIME)
    assert [len(call.args[1]) for call in read_spy.mock_calls] == [1]
    assert len(get_written_buckets(VersionedFolder(folder).latest())) == 1
    assert to_multiset(target.read()) == expected_rows_after_deaths(7)


def test_bucketed_write_detects_value_row_count_and_schema_changes(spark, folder):
    table = VersionedFolder(folder)
    base_schema = "patient_id bigint, a string, b string"
    for schema, rows, expected_bucket_count in [
        (base_schema, [(1, "x", None)], 1),
        (base_schema, [(1, "x", None)], 0),
        (base_schema, [(1, None, "x")], 1),
        (base_schema, [(1, None, "x")] * 2, 1),
        (base_schema, [], 0),
        ("patient_id bigint, a int", [(None, 5)], 1),
    ]:
        assert to_multiset(
            table.write_divided(make_df(spark, schema, rows), n_shares=4)
        ) == to_multiset(rows)
        assert len(get_written_buckets(table.latest())) == expected_bucket_count


def test_catch_up_replays_only_buckets_with_changed_inputs(spark, folder):
    catch_up = CatchUpBackfill(folder, RUN_TIME, SETTINGS)
    snapshots = make_df(spark, "audit_snapshots", SNAPSHOT_ROWS)
    lines = make_response_lines([make_response_record("3", death_date="20220101")])

    def run_and_count_replayed_buckets(demographics_rows):
        responses_df = make_df(spark, "response_lines", lines)
        with spy_on(deaths, "replay_journal") as replay_spy:
            catch_up.run(
                make_df(spark, "patient_demographics", demographics_rows),
                responses_df,
                snapshots,
            )
        journal = catch_up.stored_journal()
        return [len(journal.shares_of(call.args[0])) for call in replay_spy.mock_calls]

    assert run_and_count_replayed_buckets(DEMOGRAPHICS_ROWS) == [4]
    lines += make_response_lines(
        [make_response_record("7", death_date="20220101")], EARLIER
    )
    assert run_and_count_replayed_buckets(DEMOGRAPHICS_ROWS) == [1]
    assert run_and_count_replayed_buckets(DEMOGRAPHICS_ROWS[::-1]) == []
    assert run_and_count_replayed_buckets(
        [*DEMOGRAPHICS_ROWS, DEMOGRAPHICS_ROWS[-1]]
    ) == [1]
    assert to_multiset(catch_up.demographics()) == expected_rows_after_deaths(
        3, 7
    ) + to_multiset(DEMOGRAPHICS_ROWS[-1:])
    assert (
        run_and_count_replayed_buckets([]) == [0] and catch_up.demographics().isEmpty()
    )
    assert [row.outcome for row in catch_up.journal().collect()] == [
        "no_manual_row"
    ] * 2


def test_late_response_reads_one_state_bucket_of_its_own_batch(spark, folder):
    run_log = make_df(
        spark, "run_log", [make_run_log_row(1, EARLIER), make_run_log_row(2, BATCH)]
    )
    job = OverdueRequests(folder, run_log, SETTINGS)
    late_arrival = datetime(2024, 9, 1)
    read_unmerged = PatientTable.read_unmerged
    input_files = []

    def read_and_record_files(table, *buckets):
        df = read_unmerged(table, *buckets)
        input_files.extend(df.inputFiles())
        return df

    job.apply(
        "asked",
        make_df(spark, "audit_snapshots", SNAPSHOT_ROWS),
        make_df(spark, "response_lines", []),
    )
    response_df = make_df(
        spark,
        "response_lines",
        make_response_lines([make_response_record("7")], EARLIER, arrived=late_arrival),
    )
    with mock.patch.object(PatientTable, "read_unmerged", read_and_record_files):
        job.apply("answered", make_df(spark, "audit_snapshots", []), response_df)
    assert len({file.split("/")[-2] for file in input_files}) == 1
    assert {row.batch_date for row in spark.read.parquet(*input_files).collect()} == {
        EARLIER
    }
    assert to_multiset(job.overdue().groupBy("status").count()) == to_multiset(
        [("late", 1), ("unanswered", 79)]
    )


def test_journal_finds_last_entry_with_few_existence_checks(folder):
    journal = Journal(folder)
    assert journal.last() is None
    for number in range(1, 21):
        journal.append(number, {"number": number})
        assert journal.last() == {"number": number}
    with stop_at(SharedPath, "move_to"):
        journal.append(21, {})
    with spy_on(SharedPath, "exists") as exists_spy:
        assert journal.last() == {"number": 20}
    assert exists_spy.call_count <= 10
