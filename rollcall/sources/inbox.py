"""Deliver requests to the lookup service's inbox.

A request is first *prepared* in a hidden directory and then *released* with one atomic rename, so
the service sees all of its files or none. The hidden directory is retained as a delivery receipt,
so a restarted job can tell what was delivered even after the service has removed the files.

``Inbox`` renames the data directory; ``ManifestInbox`` renames a small manifest listing the files.
"""

import csv
import re
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, regexp_extract

from rollcall.files.paths import SharedPath
from rollcall.files.versions import VersionedFolder
from rollcall.functions.batches import BATCH_PATTERN, BATCH_PREFIX, format_batch_name
from rollcall.layouts import DEFAULT_LAYOUT, Layout
from rollcall.operators.ordering import materialise_runs, number_runs
from rollcall.operators.requests import file_number
from rollcall.settings import Settings
from rollcall.sources import csv_files

_PREPARED = "_prepared"
_SELECTED = "selected"
_REQUEST_PATTERN = f"{BATCH_PATTERN}_to_trace_([0-9]+)"
# Each task commits its own output files, so the driver does not move them all at job commit.
_COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True, order=True)
class Request:
    """A numbered lookup request for patients in one batch."""

    number: int
    batch_date: date

    @property
    def name(self) -> str:
        """The request's directory name and file name prefix."""
        return f"{format_batch_name(self.batch_date)}_to_trace_{self.number}"


@dataclass(frozen=True)
class Inbox:
    """An inbox with one subdirectory of CSV files per request."""

    path: SharedPath
    layout: Layout = DEFAULT_LAYOUT

    # The path renamed on release, its destination name template, and the data file path regex.
    _parcel: ClassVar[str] = "files"
    _released: ClassVar[str] = "{}"
    _file_pattern: ClassVar[str] = rf"{_REQUEST_PATTERN}_([0-9]+)\.csv$"

    def deliver(
        self,
        request: Request,
        df: DataFrame,
        rows_per_file: int,
        is_selection: bool = False,
    ) -> None:
        """Prepare a request and release it."""
        self.prepare(request, df, rows_per_file, is_selection)
        self.release(request)

    def prepare(
        self,
        request: Request,
        df: DataFrame,
        rows_per_file: int,
        is_selection: bool = False,
    ) -> None:
        """Stage request rows, with a 1-based ``ordinal``, in a directory hidden from the service.

        If the rows are a subset of their batch, also store their patient IDs in the receipt.
        """
        with self._receipts(request).publish() as receipt_dir:
            self._pack(request, df, rows_per_file, receipt_dir)
            if is_selection:
                df.selectExpr("id as patient_id").write.parquet(
                    (receipt_dir / _SELECTED).uri
                )

    def release(self, request: Request) -> None:
        """Make a prepared request visible to the service; a no-op if it is already released.

        Unconsumed files from an earlier release of the request are moved to the receipt directory.
        """
        receipt_dir = self._receipts(request).current().path
        if (receipt_dir / self._parcel).exists():
            released_path = self.path / self._released.format(request.name)
            if released_path.exists():
                released_path.move_to(receipt_dir / "withdrawn")
            (receipt_dir / self._parcel).move_to(released_path)

    def prepared_requests(self) -> list[Request]:
        """List all fully written requests, released or not, sorted by number."""
        names = (folder.name for folder in self.path.glob(f"{_PREPARED}/*"))
        matches = filter(None, (re.fullmatch(_REQUEST_PATTERN, name) for name in names))
        requests = (
            Request(int(match[2]), date.fromisoformat(match[1])) for match in matches
        )
        return sorted(
            request for request in requests if self._receipts(request).versions()
        )

    def asked_about(self, snapshot_df: DataFrame, batch_date: date | None) -> DataFrame:
        """Filter a snapshot to requested patients; keep all rows if the batch has no requests."""
        requests = [
            req for req in self.prepared_requests() if req.batch_date == batch_date
        ]
        selection_paths = [
            self._receipts(req).current().path / _SELECTED for req in requests
        ]
        if not selection_paths or not all(path.exists() for path in selection_paths):
            return snapshot_df
        requested_ids_df = self.path.spark.read.parquet(
            *(path.uri for path in selection_paths)
        )
        return snapshot_df.join(requested_ids_df, "patient_id", "left_semi")

    def read(self, request: Request | None = None) -> DataFrame:
        """Read the released rows of one or all requests, with source file metadata and ordinals."""
        pattern = self._released.format(request.name if request else f"{BATCH_PREFIX}*")
        folders = [
            folder for path in self.path.glob(pattern) for folder in self._unpack(path)
        ]
        batch_date, request_number, file_no = (
            regexp_extract("_metadata.file_path", self._file_pattern, group)
            for group in (1, 2, 3)
        )
        source_cols = {
            "batch_date": batch_date.cast("date"),
            "request_number": request_number.cast("bigint"),
            "file_no": file_no.cast("bigint"),
        }
        df = csv_files.read_csv(
            self.path.spark, folders, self.layout.request
        ).withColumns(source_cols)
        runs = materialise_runs(df, col("file_no"))
        numbered_df = number_runs(runs, "ordinal", per=["batch_date", "request_number"])
        return numbered_df.select(*source_cols, "ordinal", *self.layout.request)

    def _receipts(self, request: Request) -> VersionedFolder:
        return VersionedFolder(self.path / _PREPARED / request.name)

    def _writer(self, df: DataFrame, rows_per_file: int) -> DataFrameWriter:
        """Build a CSV writer partitioned by ``file_no``, with one file per partition."""
        partitioned_df = (
            df.withColumn("file_no", file_number(rows_per_file))
            .repartition("file_no")
            .sortWithinPartitions("file_no", "ordinal")
        )
        headers = {name: name for name in self.layout.request}
        writer = csv_files.csv_writer(partitioned_df, headers, ["file_no"])
        return writer.option("maxRecordsPerFile", rows_per_file)

    def _pack(
        self,
        request: Request,
        df: DataFrame,
        rows_per_file: int,
        receipt_dir: SharedPath,
    ) -> None:
        with receipt_dir.staging() as staging_dir:
            self._writer(df, rows_per_file).save(staging_dir.uri)
            csv_files.rename_part_files(
                staging_dir.glob("*/part-*"), receipt_dir / self._parcel, request.name
            )

    def _unpack(self, released_path: SharedPath) -> list[SharedPath]:
        """List the data directories of a released request."""
        return [released_path]


@dataclass(frozen=True)
class ManifestInbox(Inbox):
    """An inbox in which the service waits for ``<request>.manifest``.

    The manifest is a CSV with one row per data file: its ``name``, its number of ``records``, and
    the inbox-relative ``folder`` in which it is the only CSV file. Data files stay where the tasks
    wrote them, with no directory listing or renames. A single object appears atomically on any
    store, so the release is atomic regardless of the number of files.
    """

    _parcel: ClassVar[str] = "manifest"
    _released: ClassVar[str] = "{}.manifest"
    _file_pattern: ClassVar[str] = (
        f"{_REQUEST_PATTERN}/[^/]+/files/file_no=([0-9]+)/[^/]+$"
    )

    def _pack(
        self,
        request: Request,
        df: DataFrame,
        rows_per_file: int,
        receipt_dir: SharedPath,
    ) -> None:
        row_count = df.count()
        folder = f"{_PREPARED}/{request.name}/{receipt_dir.name}/files"
        self._writer(df, rows_per_file).save(
            (self.path / folder).uri, **_COMMIT_IN_TASKS
        )
        lines = (
            f"{request.name}_{n:04d}.csv,{min(remaining, rows_per_file)},{folder}/file_no={n}\n"
            for n, remaining in enumerate(range(row_count, 0, -rows_per_file), start=1)
        )
        (receipt_dir / self._parcel).create("name,records,folder\n" + "".join(lines))

    def _unpack(self, released_path: SharedPath) -> list[SharedPath]:
        entries = csv.DictReader(released_path.read_text().splitlines())
        return [self.path / entry["folder"] for entry in entries]


def open_inbox(path: SharedPath, settings: Settings) -> Inbox:
    """Create the inbox implementation selected by ``settings.release_by_manifest``."""
    return (ManifestInbox if settings.release_by_manifest else Inbox)(
        path, settings.layout
    )
