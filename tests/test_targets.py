"""Tests for writing dates of death back to the registry."""

from datetime import date
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from rollcall.operators import deaths
from rollcall.queries.common import RUN_TIME
from rollcall.settings import DEFAULTS
from rollcall.sources import targets
from tests.support import BATCH, make_arrow_table, to_multiset, make_df, stop_at

DIED, OTHER = date(2022, 1, 1), date(2001, 1, 1)


def row(patient_id, source_type, death_date, *audit_values):
    return (
        patient_id,
        source_type,
        None,
        None,
        None,
        death_date,
        None,
        *(audit_values or (None, None)),
    )


UNCHANGED_ROWS = [
    row(1, "FEED", None),
    row(7, "MANUAL", None),
    row(None, "MANUAL", None),
]
INITIAL_ROWS = [
    *(row(1, "MANUAL", death_date) for death_date in (None, DIED, OTHER, OTHER)),
    *UNCHANGED_ROWS,
]
EXPECTED_ROWS = [*[row(1, "MANUAL", DIED, 2518, RUN_TIME)] * 4, *UNCHANGED_ROWS]
EXPECTED_RECEIPT = [
    (BATCH, "1", DIED, 4, 2),
    *((BATCH, patient_id, DIED, 0, 0) for patient_id in ("2", "007", "x")),
]


@pytest.fixture
def changes(spark):
    return make_df(
        spark,
        "batch_date date, patient_id string, date_of_death date",
        EXPECTED_RECEIPT,
    )


def test_file_target_apply_is_atomic_and_idempotent(spark, folder, changes):
    target = targets.FileTarget(folder)
    target.start_from(make_df(spark, "patient_demographics", INITIAL_ROWS))
    with stop_at(deaths, "with_changes"):
        target.apply(changes, RUN_TIME)
    assert to_multiset(target.read()) == to_multiset(INITIAL_ROWS)

    assert to_multiset(target.apply(changes, RUN_TIME)) == to_multiset(EXPECTED_RECEIPT)
    target.start_from(make_df(spark, "patient_demographics", INITIAL_ROWS))
    assert (BATCH, "1", DIED, 4, 0) in to_multiset(target.apply(changes, RUN_TIME))
    assert to_multiset(target.read()) == to_multiset(EXPECTED_ROWS)


def test_update_statements_match_file_target_despite_duplicate_staged_rows(changes):
    connection = duckdb.connect()
    staged_df = targets.build_staging_rows(changes.union(changes), RUN_TIME, DEFAULTS)
    connection.from_arrow(staged_df.toArrow()).create("staged")
    connection.from_arrow(
        make_arrow_table("patient_demographics", INITIAL_ROWS)
    ).create("people")
    for statement in targets.build_update_statements("people", "staged", DEFAULTS):
        connection.execute(statement)
    assert to_multiset(connection.table("people").fetchall()) == to_multiset(
        EXPECTED_ROWS
    )
    assert {
        (*record[:3], *record[-2:]) for record in connection.table("staged").fetchall()
    } == set(EXPECTED_RECEIPT)


def test_failed_update_rolls_back_and_drops_staging_table(changes):
    with mock.patch.object(targets, "_connection") as mock_connect:
        connection = mock_connect().__enter__()
        execute_update = connection.createStatement().executeUpdate
        execute_update.side_effect = [0, 0, InterruptedError, 0]
        with mock.patch.object(DataFrameWriter, "jdbc"), pytest.raises(
            InterruptedError
        ):
            targets.DatabaseTarget("jdbc:made-up").apply(changes, RUN_TIME)
    transaction_calls = [
        call[0] for call in connection.method_calls if call[0] in ("commit", "rollback")
    ]
    assert transaction_calls == ["rollback", "commit"]
    assert execute_update.call_args.args[0].startswith("DROP TABLE death_changes_")
