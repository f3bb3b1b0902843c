"""Copy-on-write tables whose new versions reuse unchanged files.

A table is hash-partitioned on ``patient_id`` into *buckets* (the ``share`` partition column). Each
version writes only the buckets that changed since the previous version, plus an *index* mapping
each bucket to the version that stores it. Nothing is visible until the version is committed, so
updates remain atomic.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rollcall.files.paths import SharedPath

_BUCKET_COLUMN = "share"


@dataclass(frozen=True)
class BucketedTable:
    """A named, hash-bucketed table at a specific version of an output."""

    version: SharedPath
    name: str = "table"

    @property
    def n_shares(self) -> int:
        """The number of buckets, as set by the table's first version."""
        return self._index["n_shares"]

    def exists(self) -> bool:
        """Return whether the table exists in this version."""
        return self._index_file.exists()

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or the whole table by default."""
        entries = (
            item
            for item in self._holders.items()
            if buckets is None or item[0] in buckets
        )
        paths = (
            self._folder(self.version.parent / name, bucket).uri
            for bucket, name in entries
        )
        schema = StructType.fromJson(self._index["schema"])
        return self.version.spark.read.schema(schema).parquet(*paths)

    def shares_of(self, df: DataFrame) -> set[int]:
        """Return the buckets for the patients in ``df``. IDs may be numeric or strings."""
        return {
            bucket
            for (bucket,) in df.select(_share(self.n_shares)).distinct().collect()
        }

    def shares_changed_since(self, previous: BucketedTable) -> set[int]:
        """Return the buckets written or emptied since a previous version."""
        return {
            bucket for bucket, _ in self._holders.items() ^ previous._holders.items()
        }

    def versions_needed(self) -> set[str]:
        """Return the names of the versions that must be retained to read this one."""
        return {self.version.name, *self._holders.values()}

    def store(
        self, rows: DataFrame, n_shares: int, base_version: SharedPath | None = None
    ) -> None:
        """Replace the table's contents, writing only buckets that differ from ``base_version``.

        Buckets are compared by checksums, which are aggregated map-side. The bucket count is
        fixed by the first version.
        """
        previous = base_version and BucketedTable(base_version, self.name)
        if not (
            previous and previous.exists() and previous.read().dtypes == rows.dtypes
        ):
            self._write(rows, n_shares, {})
            return
        bucket = _share(previous.n_shares)
        hashes = rows.select(bucket, row_hash(rows).alias("hash"))
        hashes = hashes.union(previous.read().select(bucket, -row_hash(rows)))
        deltas = (
            hashes.groupBy(_BUCKET_COLUMN)
            .agg(F.sum("hash").alias("hash"))
            .filter("hash <> 0")
        )
        changed_buckets = [row[_BUCKET_COLUMN] for row in deltas.collect()]
        self.revise(
            previous, changed_buckets, rows.filter(bucket.isin(changed_buckets))
        )

    def revise(
        self, base: BucketedTable, buckets: Collection[int], rows: DataFrame
    ) -> None:
        """Replace the given buckets with ``rows`` and reuse all other buckets from ``base``."""
        unchanged = {
            bucket: ver
            for bucket, ver in base._holders.items()
            if bucket not in buckets
        }
        self._write(rows, base.n_shares, unchanged)

    def _write(self, rows: DataFrame, n_shares: int, unchanged: dict[int, str]) -> None:
        root = self._folder(self.version, "*").parent
        bucketed_df = rows.select("*", _share(n_shares)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.parquet(root.uri, partitionBy=_BUCKET_COLUMN)
        written = (
            int(path.name.partition("=")[2])
            for path in root.glob(f"{_BUCKET_COLUMN}=*")
        )
        versions = unchanged | dict.fromkeys(written, self.version.name)
        index = {
            "n_shares": n_shares,
            "schema": rows.schema.jsonValue(),
            "holders": versions,
        }
        self._index_file.create(json.dumps(index))

    def _folder(self, version: SharedPath, bucket: int | str) -> SharedPath:
        """Return a bucket's path.

        The path is hidden so that reading the version directly fails instead of returning partial
        data.
        """
        return version / f"_{self.name}" / f"{_BUCKET_COLUMN}={bucket}"

    @property
    def _index_file(self) -> SharedPath:
        return self.version / f"_{self.name}.json"

    @cached_property
    def _index(self) -> dict:
        return json.loads(self._index_file.read_text())

    @property
    def _holders(self) -> dict[int, str]:
        return {
            int(bucket): version for bucket, version in self._index["holders"].items()
        }


def row_hash(rows: DataFrame) -> Column:
    """Return a row hash for summing into a checksum, sensitive to values and null positions."""
    values = ", ".join(f"{column}, {column} is null" for column in rows.columns)
    return expr(f"cast(xxhash64({values}) as decimal(38, 0))")


def share_checksums(rows: DataFrame, n_shares: int) -> list[str]:
    """Return a checksum of each bucket's rows and schema. Only partial sums are shuffled."""
    hash_sums = dict(
        rows.groupBy(_share(n_shares)).agg(F.sum(row_hash(rows))).collect()
    )
    schema_hash = crc32(rows.schema.simpleString().encode())
    return [f"{schema_hash}:{hash_sums.get(bucket, 0)}" for bucket in range(n_shares)]


def filter_to_buckets(
    rows: DataFrame, buckets: Collection[int], n_shares: int
) -> DataFrame:
    """Filter a DataFrame to the rows whose ``patient_id`` hashes to one of the given buckets."""
    return rows.filter(_share(n_shares).isin(list(buckets)))


def _share(n_shares: int) -> Column:
    return expr(f"pmod(xxhash64(string(patient_id)), {n_shares}) as {_BUCKET_COLUMN}")
