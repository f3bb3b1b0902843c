"""Command-line interface. Run ``python -m rollcall <command> --help`` for usage."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from rollcall.errors import RollcallError
from rollcall.files.paths import SharedPath
from rollcall.files.versions import get_batch_versions
from rollcall.plans.erasure import erase_withdrawn
from rollcall.plans.landing import land_registry
from rollcall.plans.reconcile import ReconcileJob
from rollcall.plans.request import RequestJob
from rollcall.queries import catalog
from rollcall.session import get_session
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.sources.exchange import Exchange
from rollcall.sources.inbox import Request
from rollcall.sources.registry import FileSource, JdbcSource
from rollcall.sources.targets import DatabaseTarget, FileTarget
from rollcall.streaming.job import OutboxStreamSource
from rollcall.streaming.responses import LiveReconciliation
from rollcall.tables import Registry, read_table

log = logging.getLogger(__name__)

# Database credentials come from the environment, which keeps them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "ROLLCALL_DB_USER", "password": "ROLLCALL_DB_PASSWORD"}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.command(get_session(), options)
    except RollcallError as error:
        print(f"rollcall: {error}", file=sys.stderr)
        return 1
    return 0


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the registry's tables to a dated folder, and print that folder."""
    if options.source.startswith("jdbc:"):
        table_names = dict(options.table)
        source = JdbcSource(
            options.source, _read_credentials(), table_names, options.connections
        )
    else:
        source = FileSource(options.source, options.format)
    print(
        land_registry(
            source, SharedPath(spark, options.landing), _resolve_run_date(options)
        ).uri
    )


def request(spark: SparkSession, options: argparse.Namespace) -> None:
    """First stage: save the cohort's snapshot and deliver its request."""
    job = RequestJob(_build_exchange(spark, options), _load_settings(options))
    registry = Registry.read(spark, options.registry)
    trace_request = Request(options.request_number, _resolve_run_date(options))
    if options.incremental:
        job.run_incremental(registry, trace_request, job.exchange)
    else:
        job.run(registry, trace_request)
    log.info("Delivered %s", trace_request.name)


def resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deliver and log every saved snapshot that is not logged as sent."""
    job = RequestJob(_build_exchange(spark, options), _load_settings(options))
    resumed_batches = job.resume(options.request_number, job.exchange)
    log.info("Resumed %d batches", len(resumed_batches))


def retrace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resubmit the latest batch's patients who had no response or were not found."""
    job = RequestJob(_build_exchange(spark, options), _load_settings(options))
    requested_df = job.retrace(options.request_number, job.exchange)
    log.info("Asked again about %d patients", requested_df.count())


def reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Second stage: report on the latest batch, backfill deaths, and print the reports' folder."""
    exchange = _build_exchange(spark, options)
    home = SharedPath(spark, options.home)
    run_time = options.run_time or datetime.now(UTC)
    job = ReconcileJob(
        exchange, home, run_time, _load_settings(options), options.strict
    )
    demographics_df = read_table(spark, options.registry, "patient_demographics")
    reports = job.run(job.with_earlier_backfills(demographics_df))
    if reports is None:
        raise RollcallError("there is nothing to reconcile yet")
    print(reports.path.uri)


def writeback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the dates of death last staged by reconcile to the registry, and save a receipt."""
    home = SharedPath(spark, options.home)
    run_time = options.run_time or datetime.now(UTC)
    job = ReconcileJob(
        _build_exchange(spark, options), home, run_time, _load_settings(options)
    )
    batch_date = job.answered_batch()
    reports = batch_date and job.saved_reports(batch_date)
    if not reports:
        raise RollcallError("the latest batch has not been reconciled yet")
    if options.target.startswith("jdbc:"):
        table = dict(options.table).get("patient_demographics", "patient_demographics")
        target = DatabaseTarget(
            options.target, _read_credentials(), table, options.connections
        )
    else:
        target = FileTarget(SharedPath(spark, options.target))
        target.start_from(
            read_table(spark, options.registry, "patient_demographics"), job.settings
        )
    receipts = get_batch_versions(home / "receipts", batch_date)
    receipts.write(target.apply(reports.changes(), run_time, job.settings))
    print(receipts.current().path.uri)


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile outbox files as they arrive, writing findings and counts under home/live."""
    exchange = _build_exchange(spark, options)
    home = SharedPath(spark, options.home)
    job = LiveReconciliation(home / "live", exchange, _load_settings(options))
    sources = {"response_lines": OutboxStreamSource(exchange.outbox)}
    if options.every:
        job.start(sources, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(sources)


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a folder of historical snapshot files so that their responses can be reconciled."""
    batches = _build_exchange(spark, options).imported.take_over(
        SharedPath(spark, options.snapshots)
    )
    log.info("Imported %d batches", len(batches))


def erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the archive without the patients who have left the cohort, and print its folder."""
    archive = Archive(spark, options.archive)
    folder = SharedPath(spark, options.erased)
    members_df = read_table(spark, options.registry, "group_patients")
    print(erase_withdrawn(archive, members_df, folder, _load_settings(options)).uri)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of tables, and show or save its result."""
    query_fn = catalog()[options.name]
    parameters = inspect.signature(query_fn).parameters
    option_names = ("output", "run_date", "run_time", "strict")
    kwargs = {name: value for name in option_names if (value := getattr(options, name))}
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        raise RollcallError(f"{options.name} does not take {', '.join(unsupported)}")
    if "output" in parameters and not options.output:
        raise RollcallError(
            f"{options.name} publishes what it makes; say where with --output"
        )
    if "settings" in parameters:
        kwargs["settings"] = _load_settings(options)
    if "settings_file" in parameters:
        kwargs["settings_file"] = options.settings
    result_df = query_fn(spark, options.data, **kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _read_credentials() -> dict[str, str]:
    return {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }


def _resolve_run_date(options: argparse.Namespace) -> date:
    return options.run_date or datetime.now(UTC).date()


def _load_settings(options: argparse.Namespace) -> Settings:
    """Load the settings file, or the defaults if none is given, and apply CLI overrides."""
    cli_args = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    base = Settings.from_toml(options.settings) if options.settings else DEFAULTS
    return replace(
        base, **{name: value for name, value in cli_args.items() if value is not None}
    )


def _build_exchange(spark: SparkSession, options: argparse.Namespace) -> Exchange:
    folders = (getattr(options, name, None) for name in ("home", "inbox", "outbox"))
    paths = (SharedPath(spark, folder) if folder else None for folder in folders)
    return Exchange.at(*paths, _load_settings(options))


def _build_parser() -> argparse.ArgumentParser:
    arguments = {
        "--source": {
            "required": True,
            "help": "a jdbc: address, or a folder of tables",
        },
        "--target": {
            "required": True,
            "help": "a jdbc: address, or a folder for a copy as files",
        },
        "--format": {
            "default": "parquet",
            "help": "the format of a source folder's files",
        },
        "--table": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("OURS", "THEIRS"),
            "help": "the database's own name for a table",
        },
        "--connections": {
            "type": int,
            "default": 16,
            "help": "parallel database reads per table",
        },
        "--landing": {"required": True, "help": "the folder of dated landings"},
        "--registry": {
            "required": True,
            "help": "a folder of registry tables, as from land",
        },
        "--home": {
            "required": True,
            "help": "the folder for snapshots, the log and reports",
        },
        "--snapshots": {
            "required": True,
            "help": "a folder with a CSV file for each batch",
        },
        "--archive": {"required": True, "help": "a folder of the archive's tables"},
        "--erased": {
            "required": True,
            "help": "the folder for versions of the erased archive",
        },
        "--inbox": {"help": "the service's inbox (default: inbox under home)"},
        "--outbox": {"help": "the service's outbox (default: outbox under home)"},
        "--settings": {"help": "a TOML file of settings"},
        "--rows-per-request-file": {
            "type": int,
            "help": "the most rows in one request file",
        },
        "--audit-user": {
            "type": int,
            "help": "the user id to stamp on backfilled rows",
        },
        "--request-number": {
            "type": int,
            "required": True,
            "help": "the next unused number",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "help": "the day that the batch is of",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "help": "the audit stamp, in UTC",
        },
        "--every": {
            "help": "keep running, and look for files this often, as in '5 minutes'"
        },
        "--incremental": {
            "action": "store_true",
            "help": "request only new and changed patients",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail if any record cannot be matched",
        },
        "name": {
            "choices": sorted(catalog()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "--data": {
            "required": True,
            "help": "a folder of the registry and archive tables",
        },
        "--output": {"help": "where the query publishes its tables and files"},
        "--save": {"help": "a new folder to write the result to, as Parquet"},
    }
    db_args = ["--table", "--connections"]
    job_args = ["--home", "--outbox", "--settings"]
    request_args = [*job_args, "--inbox", "--request-number", "--rows-per-request-file"]
    run_args = ["--settings", "--run-date", "--run-time", "--strict"]
    commands: dict[Command, list[str]] = {
        land: ["--source", "--format", *db_args, "--landing", "--run-date"],
        request: ["--registry", *request_args, "--run-date", "--incremental"],
        resume: request_args,
        retrace: request_args,
        reconcile: ["--registry", *job_args, "--run-time", "--audit-user", "--strict"],
        writeback: [
            "--registry",
            *job_args,
            "--run-time",
            "--audit-user",
            "--target",
            *db_args,
        ],
        watch: [*job_args, "--every"],
        adopt: ["--snapshots", "--home", "--settings"],
        erase: ["--archive", "--registry", "--erased", "--settings"],
        query: ["name", "--data", "--output", "--save", *run_args],
    }
    parser = argparse.ArgumentParser(prog="rollcall")
    subparsers = parser.add_subparsers(required=True)
    for command, arg_names in commands.items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arguments[name])
    return parser
