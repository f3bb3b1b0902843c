"""Versioned outputs that are replaced atomically, without deleting data.

An output is a folder of numbered versions: ``v000001``, ``v000002`` and so on. A version is
committed once it contains a ``_COMMITTED`` marker, and readers use the latest committed version. A
job that fails mid-write therefore leaves the previous version current, and superseded versions
remain as an audit trail. Each folder assumes a single writer.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from rollcall.errors import NoCommittedVersionError
from rollcall.files.paths import SharedPath
from rollcall.files.shares import BucketedTable
from rollcall.functions.batches import BATCH_PREFIX, format_batch_name, parse_batch_date

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v([0-9]+)(?:-(.+))?")


@dataclass(frozen=True)
class Version:
    """One version of an output. The label identifies the operation that produced it."""

    number: int
    label: str | None
    path: SharedPath


@dataclass(frozen=True)
class VersionedFolder:
    """A folder containing the versions of one output."""

    path: SharedPath

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        return _parse_versions(
            marker.parent for marker in self.path.glob(f"v*/{_COMMIT_MARKER}")
        )

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(version.label == label for version in self.versions())

    def current(self) -> Version:
        """Return the latest committed version, or raise ``NoCommittedVersionError``."""
        versions = self.versions()
        if not versions:
            raise NoCommittedVersionError(
                f"nothing has been published in {self.path.uri}"
            )
        return versions[-1]

    def latest(self) -> SharedPath | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        versions = self.versions()
        return versions[-1].path if versions else None

    @contextmanager
    def publish(self, label: str | None = None) -> Iterator[SharedPath]:
        """Yield the path of the next version, and commit it if the block exits without an error."""
        all_versions = _parse_versions(self.path.glob("v*"))
        number = all_versions[-1].number + 1 if all_versions else 1
        version = self.path / (f"v{number:06d}-{label}" if label else f"v{number:06d}")
        yield version
        (version / _COMMIT_MARKER).create()

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Publish a DataFrame as a Parquet table and read it back."""
        with self.publish(label) as version:
            df.write.parquet(version.uri)
        return self.path.spark.read.schema(df.schema).parquet(version.uri)

    def write_divided(
        self, df: DataFrame, n_shares: int, label: str | None = None
    ) -> DataFrame:
        """Publish a DataFrame as a ``BucketedTable`` hashed on ``patient_id`` and read it back."""
        base_version = self.latest()
        with self.publish(label) as version:
            BucketedTable(version).store(df, n_shares, base_version)
        return BucketedTable(version).read()

    def read(self) -> DataFrame:
        """Read the current version, whether it is a bucketed table or plain Parquet."""
        table = BucketedTable(self.current().path)
        return (
            table.read()
            if table.exists()
            else self.path.spark.read.parquet(table.version.uri)
        )


def get_batch_versions(folder: SharedPath, batch_date: date) -> VersionedFolder:
    """Return the versioned folder for one batch of a batch-partitioned output."""
    return VersionedFolder(folder / format_batch_name(batch_date))


def list_published_batches(folder: SharedPath) -> list[date]:
    """List the dates of the batches that have a committed version, oldest first."""
    days = (
        parse_batch_date(path.name) for path in folder.glob(f"{BATCH_PREFIX}????-??-??")
    )
    return [day for day in days if day and get_batch_versions(folder, day).versions()]


def find_batch_partition(folder: SharedPath, batch_date: date) -> SharedPath | None:
    """Return the partition folder for a batch date, or ``None`` if the batch had no rows."""
    return next(iter(folder.glob(f"*={batch_date.isoformat()}")), None)


@contextmanager
def publish_batches(
    folder: SharedPath,
    batch_dates: Iterable[date],
    write_empty: Callable[[SharedPath], None] = SharedPath.make_folder,
) -> Iterator[SharedPath]:
    """Publish multiple batches from one Spark job, leaving all other batches unchanged.

    The caller writes to the yielded staging path, partitioned by batch date. Each of
    ``batch_dates`` then gets a new version, created by ``write_empty`` if the batch had no rows.
    """
    with folder.staging() as staging_path:
        yield staging_path
        for batch_date in batch_dates:
            partition = find_batch_partition(staging_path, batch_date)
            with get_batch_versions(folder, batch_date).publish() as version:
                if partition:
                    partition.move_to(version)
                else:
                    write_empty(version)


def _parse_versions(folders: Iterable[SharedPath]) -> list[Version]:
    versions = [
        Version(int(match[1]), match[2], folder)
        for folder in folders
        if (match := _VERSION_NAME_PATTERN.fullmatch(folder.name))
    ]
    return sorted(versions, key=lambda version: version.number)
