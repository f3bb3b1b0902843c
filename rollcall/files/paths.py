"""Path operations on the cluster's shared file system."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 64
_SCHEME_AND_HOST = re.compile("(?:[^:/]+:(?://[^/]*)?)?")


@dataclass(frozen=True)
class SharedPath:
    """A path backed by the Hadoop FileSystem API, supporting any scheme Spark can write to."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        """The parent folder."""
        return SharedPath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def glob(self, pattern: str, skip_empty: bool = False) -> list[SharedPath]:
        """Return the sorted matching paths under this folder, optionally skipping empty files."""
        matches = self._files.globStatus((self / pattern)._path) or []
        matches = (match for match in matches if not skip_empty or match.getLen() > 0)
        uris = sorted(match.getPath().toString() for match in matches)
        return [SharedPath(self.spark, uri) for uri in uris]

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def largest_file(self) -> int:
        """Return the size in bytes of this file, or of the largest file directly in this folder."""
        return max(
            (entry.getLen() for entry in self._files.listStatus(self._path)), default=0
        )

    def move_to(self, target: SharedPath) -> None:
        """Rename to ``target`` on the same file system. Fails if the target exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.make_folder()
        self._rename(target)

    def gather(self, files: Mapping[str, SharedPath]) -> None:
        """Move files into this folder in parallel, under new, unused names.

        On an object store every move is a copy, so moving them sequentially would be very slow.
        """
        self.make_folder()
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    SharedPath._rename, files.values(), (self / name for name in files)
                )
            )

    def _rename(self, target: SharedPath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    @contextmanager
    def staging(self) -> Iterator[SharedPath]:
        """Yield a unique hidden staging path in this folder and delete it recursively on exit."""
        staging_path = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path._files.delete(staging_path._path, True)

    @cached_property
    def _path(self):
        return _get_path_class(self.spark.sparkContext)(self.uri)

    @property
    def _files(self):
        return _get_file_system(
            self.spark.sparkContext, _SCHEME_AND_HOST.match(self.uri)[0]
        )


@cache
def _get_path_class(context: SparkContext):
    return getattr(context._jvm, "org.apache.hadoop.fs.Path")


@cache
def _get_file_system(context: SparkContext, scheme_and_host: str):
    root = _get_path_class(context)(f"{scheme_and_host}/")
    return root.getFileSystem(context._jsc.hadoopConfiguration())
