"""End-to-end tests of the tracing cycle through the CLI."""

from datetime import date

from rollcall.cli import main
from rollcall.files.paths import SharedPath
from rollcall.files.versions import VersionedFolder
from rollcall.sources.exchange import Exchange
from rollcall.sources.inbox import Request
from rollcall.sources.targets import FileTarget
from rollcall.streaming.tables import IncrementalTable
from tests.support import (
    BATCH,
    to_multiset,
    read_csv_files,
    make_response_record,
    make_response_lines,
    write_outbox,
    write_tables,
)
from tests.worked_example import RESPONSES, BACKFILLED, REGISTRY, REPORT_LINES, RUN_TIME


def test_land_request_reconcile_and_retrace(spark, tmp_path, folder, capsys):
    def run_cli(*args, exit_code=0):
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr()

    source_dir = write_tables(tmp_path / "source", **REGISTRY)
    landed_dir = run_cli(
        "land", "--source", source_dir, "--landing", tmp_path / "landing"
    ).out.strip()
    home_args = ["--home", folder.uri]
    run_cli(
        "request",
        "--registry",
        landed_dir,
        *home_args,
        "--request-number",
        1,
        "--run-date",
        BATCH
    )
    run_cli("resume", *home_args, "--request-number", 2)
    reconcile_args = [
        "reconcile",
        "--registry",
        landed_dir,
        *home_args,
        "--run-time",
        RUN_TIME.isoformat(),
    ]
    assert "nothing to reconcile" in run_cli(*reconcile_args, exit_code=1).err

    write_outbox(folder / "outbox", make_response_lines(RESPONSES))
    reports_dir = SharedPath(spark, run_cli(*reconcile_args).out.strip())
    assert read_csv_files(reports_dir / "SEX DIFF") == [
        [row.split(",") for row in REPORT_LINES["SEX DIFF"]]
    ]
    assert to_multiset(
        VersionedFolder(folder / "patient_demographics").read()
    ) == to_multiset(BACKFILLED)

    receipt_path = run_cli(
        "writeback", *reconcile_args[1:], "--target", (folder / "registry").uri
    ).out.strip()
    assert to_multiset(FileTarget(folder / "registry").read()) == to_multiset(
        BACKFILLED
    )
    assert (
        spark.read.parquet(receipt_path).groupBy().sum("rows_updated").first()[0] == 1
    )

    run_cli("watch", *home_args)
    assert IncrementalTable(folder / "live" / "findings").read().count() == 16

    run_cli("retrace", *home_args, "--request-number", 2)
    retrace_df = Exchange.at(folder).inbox.read(Request(2, BATCH))
    assert to_multiset(retrace_df.select("id")) == to_multiset([("6",), ("8",)])


def test_named_query_accepts_settings_and_saves_output(spark, tmp_path):
    (tmp_path / "settings.toml").write_text("cohort_groups = [141, 999]")
    query_args = [
        "query",
        "exclude_test_patients",
        "--data",
        write_tables(tmp_path / "in", **REGISTRY),
    ]
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                *query_args,
                "--settings",
                str(tmp_path / "settings.toml"),
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        [(1,), (5,), (6,)]
    )
    assert main([*query_args, "--strict"]) == 1
    assert main(["query", "death_backfill_catch_up", *query_args[2:]]) == 1


def test_second_cycle_retraces_only_requested_patients_and_keeps_backfilled_deaths(
    tmp_path, folder
):
    def run_cli(*args):
        assert main([*map(str, args), "--home", folder.uri]) == 0

    april = date(2024, 4, 1)
    addresses = REGISTRY["patient_addresses"]
    new_addresses = [
        (patient_id, "MANUAL", "ZZ1 1ZZ", RUN_TIME) for patient_id in (6, 8)
    ]
    first_dir = write_tables(tmp_path / "first", **REGISTRY)
    second_dir = write_tables(
        tmp_path / "later",
        **REGISTRY | {"patient_addresses": addresses + new_addresses}
    )
    run_cli(
        "request", "--registry", first_dir, "--request-number", 1, "--run-date", BATCH
    )
    write_outbox(folder / "outbox", make_response_lines(RESPONSES))
    run_cli("reconcile", "--registry", first_dir)

    incremental_args = ["--request-number", 2, "--run-date", april, "--incremental"]
    run_cli("request", "--registry", second_dir, *incremental_args)
    response = make_response_record("8", nhs_no="4000000008", death_date="20240315")
    write_outbox(folder / "outbox", make_response_lines([response], april))
    run_cli("retrace", "--request-number", 3)
    assert to_multiset(
        Exchange.at(folder).inbox.read(Request(3, april)).select("id")
    ) == to_multiset([("6",)])

    run_cli("reconcile", "--registry", second_dir)
    published_df = VersionedFolder(folder / "patient_demographics").read()
    backfilled_df = published_df.filter("modified_user_id = 2518").select(
        "patient_id", "date_of_death"
    )
    assert to_multiset(backfilled_df) == to_multiset(
        [(1, date(2022, 1, 1)), (8, date(2024, 3, 15))]
    )


def test_settings_file_overrides_file_layouts(spark, tmp_path, folder, capsys):
    (tmp_path / "settings.toml").write_text("""
        layout.request = {id = "patient_id", surname = "last_name"}
        layout.response.traced_gender = 60
        layout.headings.Hospital = "Unit, or clinic"
        """)
    common_args = [
        "--registry",
        write_tables(tmp_path / "in", **REGISTRY),
        "--home",
        folder.uri,
    ]
    common_args += ["--settings", str(tmp_path / "settings.toml")]
    assert (
        main(
            ["request", *common_args, "--request-number", "1", "--run-date", str(BATCH)]
        )
        == 0
    )
    (request_rows,) = read_csv_files(folder / "inbox" / Request(1, BATCH).name)
    assert request_rows[:2] == [["id", "surname"], ["1", "Lee"]]

    responses = [
        make_response_record("1", width=60, gender="2") + ",9",
        make_response_record("2", gender="9"),
    ]
    write_outbox(folder / "outbox", make_response_lines(responses))
    assert main(["reconcile", *common_args]) == 0
    reports_dir = SharedPath(spark, capsys.readouterr().out.strip())
    ((header, finding),) = read_csv_files(reports_dir / "SEX DIFF")
    assert (header[3], finding[0], finding[-2]) == ("Unit, or clinic", "1", "9")
    assert (
        spark.read.parquet((reports_dir / "quarantine").uri).first().reason
        == "short_record"
    )
