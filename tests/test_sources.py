"""Tests for lossless file round trips, versioned folders and source validation."""

import os
from datetime import UTC, date, datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader

from rollcall.errors import NoCommittedVersionError, RollcallError, SchemaMismatchError
from rollcall.files.scratch import new_scratch_path, stage
from rollcall.files.versions import VersionedFolder
from rollcall.layouts import SNAPSHOT_HEADINGS
from rollcall.plans.landing import land_registry
from rollcall.settings import Settings
from rollcall.sources.registry import FileSource, JdbcSource, conform_to_schema
from rollcall.sources.snapshots import SnapshotFolder
from rollcall.sources.text_files import read_lines, write_lines
from rollcall.tables import Registry
from tests import worked_example
from tests.support import (
    BATCH,
    to_multiset,
    read_csv_files,
    make_df,
    to_local_path,
    make_snapshot_row,
    write_tables,
)

EDGE_CASE_STRINGS = ["".join(chars) for chars in product(' 0,"\\#\r\né', repeat=3)]


def test_failed_write_keeps_previous_version_current(spark, folder):
    table = VersionedFolder(folder)
    with pytest.raises(NoCommittedVersionError):
        table.read()
    table.write(spark.range(1))
    with pytest.raises(InterruptedError), table.publish() as version_path:
        spark.range(2).write.parquet(version_path.uri)
        raise InterruptedError
    assert table.read().count() == 1
    table.write(spark.range(3), label="retry")
    assert table.read().count() == 3
    assert [(version.number, version.label) for version in table.versions()] == [
        (1, None),
        (3, "retry"),
    ]


def test_move_does_not_overwrite_existing_file(folder):
    (folder / "a").create("first")
    (folder / "b").create("second")
    with pytest.raises(FileExistsError):
        (folder / "a").move_to(folder / "b")
    assert to_local_path(folder / "b").read_text() == "second"


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RollcallError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")


@pytest.mark.usefixtures("spread_out")
def test_archived_snapshots_round_trip_through_csv(spark, folder, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "50"})
    rows = [
        make_snapshot_row(
            line_no, text, date(2024, month, 1), first_name=text, hospital=text
        )
        for month, texts in (
            (1, EDGE_CASE_STRINGS),
            (2, EDGE_CASE_STRINGS[:1]),
            (3, EDGE_CASE_STRINGS[::-3]),
        )
        for line_no, text in enumerate(texts, start=1)
    ]
    snapshots = SnapshotFolder(folder)
    snapshots.restore(make_df(spark, "audit_snapshots", rows))
    assert to_multiset(snapshots.read(*snapshots.batch_dates())) == to_multiset(rows)


@pytest.mark.usefixtures("spread_out")
def test_large_snapshot_is_saved_sorted_with_header_in_each_file(spark, folder):
    rows = [make_snapshot_row(0, str(patient_id)) for patient_id in range(300, 0, -1)]
    snapshots = SnapshotFolder(folder)
    snapshots.save(make_df(spark, "audit_snapshots", rows), BATCH, rows_per_file=16)
    files = read_csv_files(snapshots.location(BATCH))
    assert all(
        file[0] == list(SNAPSHOT_HEADINGS.values()) and len(file) <= 17
        for file in files
    )
    assert [row[0] for file in files for row in file[1:]] == [
        str(n) for n in range(1, 301)
    ]
    assert all(
        str(row.line_no) == row.patient_id for row in snapshots.read(BATCH).collect()
    )


def test_empty_snapshot_is_saved_with_header(spark, folder):
    snapshots = SnapshotFolder(folder)
    snapshots.save(make_df(spark, "audit_snapshots", []), BATCH)
    assert read_csv_files(snapshots.location(BATCH)) == [
        [list(SNAPSHOT_HEADINGS.values())]
    ]
    assert snapshots.read(BATCH).isEmpty()


@pytest.mark.usefixtures("spread_out")
def test_line_numbers_are_correct_across_input_splits(folder):
    received_at = datetime(2024, 4, 7, 2, 30)
    files = {
        "big file+1%.csv": (
            "\r\n",
            ["" if n % 97 == 0 else f"line {n}" for n in range(4000)],
        ),
        "small.csv": ("\n", ["a\rb", "", " "]),
    }
    folder.make_folder()
    for name, (line_ending, lines) in files.items():
        to_local_path(folder / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
        os.utime(
            to_local_path(folder / name),
            (0, received_at.replace(tzinfo=UTC).timestamp()),
        )
    expected = [
        (name, line_no, received_at, line)
        for name, (_, lines) in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert to_multiset(read_lines(folder)) == to_multiset(expected)
    assert read_lines(folder, name_contains="small").count() == 3


@pytest.mark.usefixtures("spread_out")
def test_large_file_round_trips_through_part_files(spark, folder):
    rows = [("a/b é+.csv", n, f"line {n}\r") for n in range(1, 900)] + [("_007", 1, "")]
    write_lines(
        make_df(spark, "file_name string, line_no bigint, line string", rows), folder
    )
    assert len(folder.glob("*/part-*")) > 2
    assert to_multiset(read_lines(folder).drop("received_at")) == to_multiset(rows)


def test_landing_rerun_replaces_only_that_date(spark, tmp_path, folder):
    full_source = FileSource(write_tables(tmp_path / "full", **worked_example.REGISTRY))
    empty_source = FileSource(write_tables(tmp_path / "empty"))
    yesterday_path = land_registry(full_source, folder, date(2024, 2, 29))
    land_registry(full_source, folder, BATCH)
    land_registry(empty_source, folder, BATCH)
    today_path = VersionedFolder(folder / str(BATCH)).current().path
    assert Registry.read(spark, today_path.uri).patients.isEmpty()
    for name, df in Registry.read(spark, yesterday_path.uri).tables.items():
        assert to_multiset(df) == to_multiset(worked_example.REGISTRY[name])


def test_landing_fails_before_writing_on_schema_mismatch(spark, tmp_path, folder):
    file_source = FileSource(
        write_tables(tmp_path / "source", **worked_example.REGISTRY)
    )
    invalid_df = make_df(
        spark, "patient_id string, source_type string, postcode string", []
    )
    source = SimpleNamespace(
        read=lambda _, table: (
            invalid_df
            if table == "patient_addresses"
            else file_source.read(spark, table)
        )
    )
    with pytest.raises(
        SchemaMismatchError, match="patient_id is string.*modified_date is missing"
    ):
        land_registry(source, folder, BATCH)
    assert not folder.exists()


def test_narrower_source_types_are_widened_and_extra_columns_dropped(spark):
    source_df = spark.sql(
        "select 7 as PATIENT_ID, 'x' as note, 'FEED' as source_type, 'A' as postcode, "
        "timestamp'2024-06-01 12:00:00Z' as modified_date"
    )
    conformed_df = conform_to_schema(source_df, "patient_addresses")
    assert conformed_df.dtypes == make_df(spark, "patient_addresses", []).dtypes
    assert tuple(conformed_df.first()) == (7, "FEED", "A", datetime(2024, 6, 1, 12))


def capture_slice_predicates(spark, monkeypatch, df):
    """Return the partition predicates JdbcSource generates, running its queries on `df` via Spark SQL."""
    captured_predicates = []

    def fake_jdbc(_reader, _url, table, predicates=(), *, properties):
        assert properties["user"] == "reader"
        captured_predicates.extend(predicates)
        return spark.sql(f"select * from {table}")

    df.createOrReplaceTempView("issued")
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # The URL and user are placeholders; no connection is opened.
    source = JdbcSource(
        "jdbc:made-up", {"user": "reader"}, {"patient_numbers": "issued"}, 12
    )
    source.read(spark, "patient_numbers")
    assert "reader" not in repr(source)
    return captured_predicates


def make_skewed_numbers(spark, num_rows):
    """Build a skewed patient_numbers DataFrame with many null dates.

    One patient has a third of the rows, a sixth have a null ID, and the other IDs are unevenly spaced.
    """
    return spark.range(num_rows).selectExpr(
        "case when id % 3 = 0 then 1 when id % 6 > 1 then id * id * id - 999 end as patient_id",
        "'n' as number",
        "'FEED' as source_type",
        "nullif(id % 97, 0) as number_group_id",
        "if(id % 7 < 4, null, timestamp_ntz'2020-01-01' + make_dt_interval(0, int(id), 0, 0.5))"
        " as created_date",
    )


@pytest.mark.parametrize("size", [0, 5, 6_000])
def test_jdbc_partitions_are_balanced_and_cover_each_row_once(spark, monkeypatch, size):
    df = make_skewed_numbers(spark, size)
    predicates = capture_slice_predicates(spark, monkeypatch, df)
    match_count_expr = " + ".join(f"if({predicate}, 1, 0)" for predicate in predicates)
    after_inserts_df = make_skewed_numbers(spark, 9_000)
    assert after_inserts_df.selectExpr(match_count_expr).distinct().collect() == [(1,)]
    partition_sizes = df.selectExpr(
        *(f"count_if({predicate})" for predicate in predicates)
    ).first()
    assert max(partition_sizes) <= 1 + 1.2 * size / 12 and len(predicates) <= 2 * 12


def test_jdbc_source_rejects_schema_mismatch_before_partitioning(spark, monkeypatch):
    with pytest.raises(SchemaMismatchError, match="patient_id is missing"):
        capture_slice_predicates(
            spark, monkeypatch, make_skewed_numbers(spark, 5).drop("patient_id")
        )


def test_settings_are_loaded_from_toml_and_validated(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('cohort_groups = [7, 8]\nmanual_source = "STAFF"\n')
    assert Settings.from_toml(path) == Settings(
        cohort_groups=(7, 8), manual_source="STAFF"
    )
    with pytest.raises(ValueError, match="rows_per_request_file"):
        Settings(rows_per_request_file=0)
