"""State and output tables for streaming jobs.

A delivery is one idempotent write to a table, usually a micro-batch.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rollcall.errors import NoCommittedVersionError
from rollcall.files.journal import Journal
from rollcall.files.paths import SharedPath
from rollcall.files.versions import Version, VersionedFolder
from rollcall.operators.joins import join_skewed
from rollcall.session import run_concurrently

COMPACTION_INTERVAL = 16

_COMPACTED_SUFFIX = "-folded"
_BUCKET_COLUMN = "bucket"
# A stream only ever replays its last micro-batch, so retaining this many delivery IDs is ample.
_RECENT_DELIVERIES = 100


@dataclass(frozen=True)
class IncrementalTable:
    """A table that commits one new part per delivery.

    A delivery writes only its own rows, so its cost does not grow with the table. ``merge`` reduces
    any union of parts to the table's current rows, with the same schema; without it the table is
    append-only. Every ``fold_every`` parts, the merged rows are compacted into one part to bound
    read cost. This suits small tables; use ``PatientTable`` for large tables that need merging.
    """

    path: SharedPath
    merge: Callable[[DataFrame], DataFrame] | None = None
    fold_every: int = COMPACTION_INTERVAL

    def add(self, delivery_id: str, rows: DataFrame) -> None:
        """Commit a delivery's rows, unless an interrupted run has already committed them."""
        folder = VersionedFolder(self.path)
        versions = folder.versions()
        if any(
            version.label in (delivery_id, delivery_id + _COMPACTED_SUFFIX)
            for version in versions
        ):
            return
        parts = _versions_since_compaction(versions)
        if self.merge and len(parts) >= self.fold_every:
            rows = self.merge(self._read_parts(parts).unionByName(rows))
            delivery_id += _COMPACTED_SUFFIX
        with folder.publish(delivery_id) as part_dir:
            rows.write.parquet(part_dir.uri)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        parts = _versions_since_compaction(VersionedFolder(self.path).versions())
        if not parts:
            raise NoCommittedVersionError(
                f"nothing has been delivered to {self.path.uri}"
            )
        rows = self._read_parts(parts)
        is_compacted = parts[-1].label.endswith(_COMPACTED_SUFFIX)
        return self.merge(rows) if self.merge and not is_compacted else rows

    def _read_parts(self, parts: Sequence[Version]) -> DataFrame:
        return self.path.spark.read.parquet(*(part.path.uri for part in parts))


@dataclass(frozen=True)
class _TableManifest:
    """The metadata of a ``PatientTable`` as of one commit.

    ``parts`` maps each bucket to the parts containing its rows since it was last compacted.
    ``labels`` holds the IDs of the first delivery and the most recent ones.
    """

    commit: int
    buckets: int
    schema: dict
    deliveries: int = 0
    labels: list[str] = field(default_factory=list)
    parts: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class PatientTable:
    """An incremental table whose parts are hash-bucketed by ``patient_id``.

    Reads can be pruned to the buckets of specific patients, and a bucket is compacted only when it
    has more than ``fold_every`` parts. With ``by_batch``, each ``batch_date`` has its own set of
    buckets. ``merge`` must process each bucket's rows independently. The number of buckets is fixed
    by the first delivery.

    Each commit appends a manifest of all active parts to the table's journal, so readers never
    need to scan the delivery history.
    """

    path: SharedPath
    buckets: int
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    fold_every: int = COMPACTION_INTERVAL
    by_batch: bool = False

    def add(self, delivery_id: str, rows: DataFrame) -> None:
        """Commit a delivery's rows, unless an interrupted run has already committed them."""
        manifest = self._contents() or _TableManifest(
            0, self.buckets, rows.schema.jsonValue()
        )
        if delivery_id in manifest.labels:
            return
        labels = [
            *manifest.labels[:1],
            *manifest.labels[1:][-_RECENT_DELIVERIES:],
            delivery_id,
        ]
        self._commit(
            replace(manifest, deliveries=manifest.deliveries + 1, labels=labels),
            delivery_id,
            rows,
        )
        self.compact(self.fold_every)

    def deliveries(self) -> int:
        """Return the number of committed deliveries."""
        manifest = self._contents()
        return manifest.deliveries if manifest else 0

    def buckets_of(self, patients_df: DataFrame) -> set[int]:
        """Return the buckets for these patients, whether their IDs are numeric or strings."""
        buckets_df = patients_df.select(self._bucket(self._delivered())).distinct()
        return {bucket for (bucket,) in buckets_df.collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets, or of the whole table by default."""
        return self.merge(self.read_unmerged(buckets))

    def read_unmerged(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read without applying ``merge``, for callers that can tolerate superseded rows."""
        manifest = self._delivered()
        paths = (
            (self.path / part / f"{_BUCKET_COLUMN}={bucket}").uri
            for bucket in (manifest.parts if buckets is None else map(str, buckets))
            for part in manifest.parts.get(bucket, [])
        )
        return self.path.spark.read.schema(
            StructType.fromJson(manifest.schema)
        ).parquet(*paths)

    def compact(self, max_parts: int = 1) -> None:
        """Rewrite each bucket with more than ``max_parts`` parts as one part of current rows."""
        manifest = self._contents()
        to_compact = manifest and [
            int(bucket) for bucket, parts in manifest.parts.items() if parts[max_parts:]
        ]
        if to_compact:
            unchanged = {
                bucket: parts
                for bucket, parts in manifest.parts.items()
                if not parts[max_parts:]
            }
            self._commit(
                replace(manifest, parts=unchanged),
                "buckets" + _COMPACTED_SUFFIX,
                self.read(to_compact),
            )

    @property
    def _journal(self) -> Journal:
        return Journal(self.path / "journal")

    def _contents(self) -> _TableManifest | None:
        entry = self._journal.last()
        return _TableManifest(**entry) if entry else None

    def _delivered(self) -> _TableManifest:
        manifest = self._contents()
        if manifest is None:
            raise NoCommittedVersionError(
                f"nothing has been delivered to {self.path.uri}"
            )
        return manifest

    def _bucket(self, manifest: _TableManifest) -> Column:
        offset = (
            f"{manifest.buckets}L * unix_date(batch_date)" if self.by_batch else "0"
        )
        return expr(
            f"{offset} + pmod(xxhash64(string(patient_id)), {manifest.buckets}) as {_BUCKET_COLUMN}"
        )

    def _commit(self, manifest: _TableManifest, label: str, rows: DataFrame) -> None:
        """Write a new part, then commit a copy of the manifest that includes it."""
        commit_id = manifest.commit + 1
        parts = dict(manifest.parts)
        part_dir = self.path / f"{commit_id:06d}-{uuid4().hex[:8]}-{label}"
        bucketed_df = rows.select("*", self._bucket(manifest)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(part_dir.uri)
        for bucket_dir in part_dir.glob(f"{_BUCKET_COLUMN}=*"):
            bucket = bucket_dir.name.partition("=")[2]
            parts[bucket] = [*parts.get(bucket, []), part_dir.name]
        self._journal.append(
            commit_id, asdict(replace(manifest, commit=commit_id, parts=parts))
        )


def append_concurrently(
    delivery_id: str, *writes: tuple[IncrementalTable | PatientTable, DataFrame]
) -> None:
    """Append a delivery's rows to several tables concurrently."""
    first_table, _ = writes[0]
    actions = [partial(table.add, delivery_id, rows) for table, rows in writes]
    run_concurrently(first_table.path.spark, actions)


def newest_revisions(rows: DataFrame) -> DataFrame:
    """Merge rows by keeping only those with each patient's highest ``revision``."""
    max_revision_df = rows.groupBy("patient_id").agg(F.max("revision").alias("newest"))
    current_df = join_skewed(rows, max_revision_df, ["patient_id"], "left").filter(
        "revision <=> newest"
    )
    return current_df.select(*rows.columns)


def _versions_since_compaction(versions: list[Version]) -> list[Version]:
    compacted_indices = [
        i
        for i, version in enumerate(versions)
        if version.label.endswith(_COMPACTED_SUFFIX)
    ]
    return versions[compacted_indices[-1] :] if compacted_indices else versions
