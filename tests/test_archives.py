"""Tests for importing large single-file snapshots and erasing patients from the archive."""

import csv
from datetime import date
from itertools import product

import pytest

from rollcall.cli import main
from rollcall.errors import RollcallError
from rollcall.files.versions import VersionedFolder
from rollcall.functions.batches import format_batch_name
from rollcall.layouts import SNAPSHOT_HEADINGS
from rollcall.plans import erasure
from rollcall.plans.erasure import ERASURE_RECEIPT_TABLE, erase_withdrawn
from rollcall.queries.archives import snapshot_archive_import, withdrawn_patient_erasure
from rollcall.sources import large_csv
from rollcall.sources.archive import Archive
from rollcall.sources.exchange import Exchange
from rollcall.sources.snapshots import (
    ImportedSnapshots,
    read_snapshot_files,
    write_single_files,
)
from rollcall.tables import read_table, table_path
from tests.support import (
    RECEIVED_AT,
    BATCH,
    to_multiset,
    make_df,
    to_local_path,
    make_response_record,
    make_response_file_name,
    make_snapshot_row,
    spy_on,
    stop_at,
    write_tables,
)

EARLIER = date(2024, 1, 1)
# Synthetic values: every short combination of CSV special characters, text that resembles
# records or headers, and a value that is longer than an input split.
EDGE_CASE_STRINGS = ["".join(chars) for chars in product(' 0,"\\#\r\né', repeat=3)]
EDGE_CASE_STRINGS += [
    'x"\r\n1,2,3\r\n"y',
    "\r\n".join([",".join(SNAPSHOT_HEADINGS.values())] * 2),
]
EDGE_CASE_STRINGS += ["Registry ID", "7,a,b\r\n\n" * 2_000]


def make_edge_case_rows(batch_date, values=EDGE_CASE_STRINGS):
    return [
        make_snapshot_row(n, v, batch_date, first_name=v, hospital=v)
        for n, v in enumerate(values, 1)
    ]


def write_file(folder, batch_date, rows, ending="\r\n", suffix=""):
    folder.make_folder()
    path = to_local_path(folder / f"{format_batch_name(batch_date)}{suffix}.csv")
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=ending)
        writer.writerows([SNAPSHOT_HEADINGS.values(), *(row[2:] for row in rows)])
    return path


@pytest.mark.usefixtures("spread_out")
def test_multiline_csv_is_read_losslessly_across_splits(spark, folder):
    rows = make_edge_case_rows(BATCH)
    multipart_rows = make_edge_case_rows(
        EARLIER, EDGE_CASE_STRINGS[::-9] + [None, None]
    )
    write_file(folder, BATCH, rows)
    write_file(folder, EARLIER, multipart_rows[:30], suffix="_9")
    write_file(folder, EARLIER, [], suffix="_10")
    write_file(folder, EARLIER, multipart_rows[30:], ending="\n", suffix="_11")
    with spy_on(large_csv, "_settled") as spy:
        assert to_multiset(read_snapshot_files(spark, [folder])) == to_multiset(
            rows + multipart_rows
        )
    splits = (
        large_csv._settled(*spy.call_args.args).filter(f"table = '{BATCH}'").collect()
    )
    assert len(splits) > 10 and {split.starts_quoted for split in splits} == {
        False,
        True,
    }


def test_exported_file_matches_csv_module_output(spark, folder):
    rows = make_edge_case_rows(BATCH)
    write_single_files(
        make_df(spark, "audit_snapshots", rows[::-1]).repartition(5), folder / "ours"
    )
    (actual,) = to_local_path(folder / "ours").glob("*.csv")
    expected = write_file(folder / "theirs", BATCH, rows)
    assert (actual.name, actual.read_bytes()) == (expected.name, expected.read_bytes())


def test_reimport_overwrites_only_its_batch_and_malformed_file_changes_nothing(folder):
    def run_import(name):
        return main(
            [
                "adopt",
                "--snapshots",
                (folder / name).uri,
                "--home",
                (folder / "home").uri,
            ]
        )

    old_rows = make_edge_case_rows(EARLIER, ["007", "007"])
    new_rows = make_edge_case_rows(BATCH, ["8"])
    write_file(folder / "first", EARLIER, old_rows)
    write_file(folder / "first", BATCH, make_edge_case_rows(BATCH, "123"))
    (folder / "first" / "registry_audit_file_2024-02-30.csv").create(
        "no,such\r\nday,exists\r\n"
    )
    corrected_file = write_file(folder / "second", BATCH, new_rows)
    corrected_file.write_bytes(
        b"\xef\xbb\xbf" + corrected_file.read_bytes().replace(b"\r\n", b"\r\n\r\n")[:-4]
    )
    truncated_file = write_file(
        folder / "third", BATCH, make_edge_case_rows(BATCH, ["a\nb"])
    )
    truncated_file.write_bytes(truncated_file.read_bytes()[:-4])
    assert [run_import(name) for name in ("first", "second", "absent")] == [0, 0, 0]
    exchange = Exchange.at(folder / "home")
    with pytest.raises(
        RollcallError, match="2024-03-01.csv ends inside a quoted value"
    ):
        exchange.imported.take_over(folder / "third")

    assert to_multiset(exchange.snapshot_of(EARLIER, BATCH)) == to_multiset(
        old_rows + new_rows
    )
    assert exchange.snapshot_edition(EARLIER) != exchange.snapshot_edition(BATCH)
    assert exchange.saved_batches() == []


def test_header_only_file_imports_as_empty_batch(folder):
    write_file(folder / "files", BATCH, [])
    imported = ImportedSnapshots(folder / "table")
    assert imported.take_over(folder / "files") == imported.batch_dates() == [BATCH]
    assert imported.read(BATCH).isEmpty()


@pytest.mark.parametrize("query", [snapshot_archive_import, withdrawn_patient_erasure])
def test_empty_archive_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_erasure_removes_all_withdrawn_patient_records_and_retains_others(
    spark, tmp_path, folder, capsys
):
    def make_identifiers(nhs_number):
        return {"nhs_no": nhs_number, "birth_date": "1980-03-04"}

    retained_rows = [
        make_snapshot_row(1, "1", **make_identifiers("41")),
        make_snapshot_row(5, "00"),
        make_snapshot_row(6, " 01"),
    ]
    withdrawn_rows = [
        make_snapshot_row(2, "2", **make_identifiers("42")),
        make_snapshot_row(3, "002"),
    ]
    withdrawn_rows += [make_snapshot_row(1, "3", EARLIER)]
    # Each pair holds a line before and after erasure; None means the line is deleted.
    files = {
        make_response_file_name(): [
            [make_response_record("2")] * 2,
            [make_response_record("1")] * 2,
            (make_response_record("2"), None),
            ["", ""],
            ("M1, 02 ", None),
            (make_response_record("mangled", **make_identifiers("42")), None),
            [make_response_record("3", **make_identifiers("41"))] * 2,
            [make_response_record("9")] * 2,
            ('TRL,"6,6","6",,$1', 'TRL,"6,6","3",,$1'),
        ],
        "stray.csv": [
            ["HDR"] * 2,
            ("M1,3", None),
            ("M1,2", None),
            ("TRL,7,1", "TRL,7,0"),
        ],
        "cut.csv": [["HDR"] * 2, ("M1,3", None), ["M1,2,5"] * 2],
        "untouched.csv": [["HDR"] * 2, ["M1,0"] * 2, ["TRL,7,001"] * 2],
    }
    input_lines, expected_lines = (
        [
            (name, 2 * line_idx, RECEIVED_AT, pair[pair_idx])
            for name, pairs in files.items()
            for line_idx, pair in enumerate(pairs)
            if pair[pair_idx] is not None
        ]
        for pair_idx in (0, 1)
    )
    tables = {
        "audit_snapshots": retained_rows + withdrawn_rows,
        "response_lines": input_lines,
    }
    memberships = [(1, 141), (2, 999), (None, 123)]
    data_dir = write_tables(tmp_path / "in", group_patients=memberships, **tables)
    command = [
        "erase",
        "--archive",
        data_dir,
        "--registry",
        data_dir,
        "--erased",
        folder.uri,
    ]
    with stop_at(erasure, "_receipt"):
        main(command)
    assert VersionedFolder(folder).versions() == []

    assert main(command) == 0
    erased_archive = Archive(spark, capsys.readouterr().out.strip())
    rerun_path = erase_withdrawn(
        erased_archive, read_table(spark, data_dir, "group_patients"), folder
    )
    for archive in (erased_archive, Archive(spark, rerun_path.uri)):
        assert to_multiset(archive.snapshots()) == to_multiset(retained_rows)
        assert to_multiset(archive.response_lines()) == to_multiset(expected_lines)
    assert to_multiset(
        spark.read.parquet(table_path(erased_archive.folder, ERASURE_RECEIPT_TABLE))
    ) == to_multiset(
        [
            ("audit_snapshots", format_batch_name(BATCH), 2, 3, 1, None),
            ("audit_snapshots", format_batch_name(EARLIER), 1, 0, 1, None),
            ("response_lines", make_response_file_name(), 3, 6, 1, 3),
            ("response_lines", "stray.csv", 2, 2, 2, 0),
            ("response_lines", "cut.csv", 1, 2, 1, None),
            ("response_lines", "untouched.csv", 0, 3, 0, 1),
        ]
    )
