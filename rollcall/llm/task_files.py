"""Direct file I/O from Spark tasks, in a directory shared by all executors.

Each task attempt writes to a unique file name and reports it in rows that Spark commits. Readers
open only the files listed in those rows, so orphaned files from failed or speculative attempts are
never read.
"""

from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext

_BUFFER_BYTES = 1 << 20
# Maps each supported Spark URI scheme to its Arrow equivalent.
_ARROW_SCHEMES = {
    **dict.fromkeys(("", "file"), "file"),
    **dict.fromkeys(("s3", "s3a", "s3n"), "s3"),
    **{scheme: scheme for scheme in ("abfs", "abfss", "gs", "hdfs", "viewfs")},
}


def validate_arrow_access(directory: str) -> None:
    """Fail fast if the directory's URI scheme cannot be accessed through Arrow."""
    if (scheme := urlsplit(directory).scheme) not in _ARROW_SCHEMES:
        raise ValueError(
            f"tasks cannot write to {scheme}: folders; give a mount or another store"
        )


def create_file(directory: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file for the current task, and return its name and output stream."""
    fs, path = _resolve_file_system(directory)
    name = f"part-{TaskContext.get().partitionId():07d}-{uuid4().hex}{suffix}"
    fs.create_dir(path)
    return name, fs.open_output_stream(f"{path}/{name}", None, _BUFFER_BYTES)


def open_file(directory: str, name: str) -> pa.NativeFile:
    """Open a file for reading byte ranges."""
    fs, path = _resolve_file_system(directory)
    return fs.open_input_file(f"{path}/{name}")


def _resolve_file_system(directory: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Unlike URIs, Spark paths are not percent-encoded."""
    scheme = _ARROW_SCHEMES[urlsplit(directory).scheme]
    if scheme == "file":
        return LocalFileSystem(), directory.removeprefix("file:").removeprefix("//")
    return FileSystem.from_uri(f"{scheme}:{directory.partition(':')[2]}")
