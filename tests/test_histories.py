"""Tests for incrementally updated tables and other user-facing outputs."""

from datetime import date

import pytest

from rollcall.files.versions import VersionedFolder
from rollcall.operators import deaths
from rollcall.plans.backfill import CatchUpBackfill
from rollcall.plans.refresh import LEDGER_SPEC, IncrementalTable
from rollcall.queries import histories, quality
from rollcall.queries.common import RUN_TIME
from rollcall.queries.statements import build_statement
from tests.support import (
    to_multiset,
    read_csv_files,
    connect_duckdb,
    make_df,
    make_response_record,
    make_response_lines,
    make_snapshot_row,
    stop_at,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def run_reference_sql(name, data_dir):
    return to_multiset(connect_duckdb(data_dir).sql(build_statement(name)).fetchall())


def test_late_response_splits_ledger_entry_and_unmatched_file_does_not_block_refresh(
    spark, folder
):
    snapshot_rows = [
        make_snapshot_row(1, "7", batch_date, gender="1")
        for batch_date in (JANUARY, FEBRUARY, MARCH)
    ]
    snapshots_df = make_df(spark, "audit_snapshots", snapshot_rows)
    ledger = IncrementalTable(folder, LEDGER_SPEC)
    lines = []

    def ingest_responses(*responses):
        for batch_date, gender, file_number in responses:
            lines.extend(
                make_response_lines(
                    [make_response_record("7", nhs_no="1", gender=gender)],
                    batch_date,
                    file_number,
                )
            )
        ledger.refresh(make_df(spark, "response_lines", lines), snapshots_df)
        return to_multiset(
            ledger.read().filter("category = 'gender'").drop("patient_id", "category")
        )

    assert ingest_responses(
        (JANUARY, "2", 1), (date(2099, 1, 1), "2", 1)
    ) == to_multiset([(1, JANUARY, JANUARY, None, 1)])
    assert ingest_responses((MARCH, "1", 1)) == to_multiset(
        [(1, JANUARY, JANUARY, MARCH, 1)]
    )
    assert ingest_responses((MARCH, "2", 2)) == to_multiset(
        [(1, JANUARY, MARCH, None, 2)]
    )
    assert ingest_responses((FEBRUARY, "1", 1)) == to_multiset(
        [(1, JANUARY, JANUARY, FEBRUARY, 1), (2, MARCH, MARCH, None, 1)]
    )


def test_backfill_applies_late_responses_and_registry_changes_across_restarts(
    spark, folder
):
    snapshot_rows = [
        make_snapshot_row(n, str(n), batch_date)
        for batch_date in (JANUARY, MARCH)
        for n in (1, 2, 3)
    ]
    backfill = CatchUpBackfill(folder, RUN_TIME)
    lines = []
    registry_death_dates = {1: None, 2: None}

    def start_of_year(year):
        return date(year, 1, 1)

    def run_backfill(*responses):
        for batch_date, patient_id, traced_death_date in responses:
            lines.extend(
                make_response_lines(
                    [make_response_record(patient_id, death_date=traced_death_date)],
                    batch_date,
                    len(lines),
                )
            )
        demographic_rows = [
            (n, "MANUAL", *[None] * 3, death_date, *[None] * 3)
            for n, death_date in registry_death_dates.items()
        ]
        tables = {
            "patient_demographics": demographic_rows,
            "response_lines": lines,
            "audit_snapshots": snapshot_rows,
        }
        backfill.run(*(make_df(spark, name, rows) for name, rows in tables.items()))

    def get_stored_death_dates():
        return dict(
            backfill.demographics().select("patient_id", "date_of_death").collect()
        )

    run_backfill(
        (MARCH, "1", "2021"), (MARCH, "3", "2021"), (start_of_year(2099), "2", "2000")
    )
    with stop_at(deaths, "with_changes"):
        run_backfill((MARCH, "2", "2022"), (JANUARY, "1", "2020"))
    assert (
        get_stored_death_dates() == {1: start_of_year(2021), 2: None}
        and backfill.journal().count() == 2
    )
    run_backfill()
    assert get_stored_death_dates() == {1: start_of_year(2020), 2: start_of_year(2022)}

    registry_death_dates[2] = start_of_year(2019)
    for _ in range(2):
        run_backfill()
        assert len(VersionedFolder(folder / "replays").versions()) == 3
    assert get_stored_death_dates() == {1: start_of_year(2020), 2: start_of_year(2019)}
    assert to_multiset(backfill.journal()) == to_multiset(
        [
            (JANUARY, "1", start_of_year(2020), "applied", 1),
            (MARCH, "1", start_of_year(2021), "already_set", 0),
            (MARCH, "2", start_of_year(2022), "already_set", 0),
            (MARCH, "3", start_of_year(2021), "no_manual_row", 0),
        ]
    )


def test_new_batch_is_merged_into_stored_postcode_history(spark, tmp_path, folder):
    def refresh_history(name, postcodes):
        data_dir = write_tables(
            tmp_path / name,
            audit_snapshots=[
                make_snapshot_row(1, "7", batch_date) for batch_date in postcodes
            ],
            response_lines=[
                line
                for batch_date, postcode in postcodes.items()
                for line in make_response_lines(
                    [make_response_record("7", postcode=postcode)], batch_date
                )
            ],
        )
        return to_multiset(
            histories.traced_postcode_history(spark, data_dir, folder.uri)
        )

    assert refresh_history("first", {JANUARY: "A", FEBRUARY: "A"}) == to_multiset(
        [("7", 1, "A", JANUARY, None, 2)]
    )
    # The earlier batches are no longer archived, so their history exists only in the stored table.
    assert refresh_history("second", {MARCH: "B"}) == to_multiset(
        [("7", 1, "A", JANUARY, MARCH, 2), ("7", 2, "B", MARCH, None, 1)]
    )


def test_review_worklist_writes_one_sorted_file_per_hospital(
    spark, awkward_dir, folder
):
    worklist_rows = quality.review_worklist(spark, awkward_dir, folder.uri).collect()
    actual = {}
    for partition_dir in VersionedFolder(folder).current().path.glob("site=*"):
        ((_, *rows),) = read_csv_files(partition_dir)
        (hospital,) = {row[0] for row in rows}
        actual[hospital or None] = [row[2] for row in rows]
    expected = {}
    for row in sorted(worklist_rows, key=lambda row: row.place):
        expected.setdefault(row.hospital, []).append(row.patient_id)
    assert actual == expected
