"""Streaming sources and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from rollcall.files.paths import SharedPath
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.text_files import (
    TEXT_OPTIONS,
    add_file_metadata,
    add_line_numbers,
)
from rollcall.streaming.tables import PatientTable
from rollcall.tables import SCHEMAS

# By default Spark ignores a file that is a week older than the newest it has seen.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


class StreamSource(Protocol):
    """A streaming source of the rows appended to one table."""

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame."""

    def rows(self, micro_batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch from this source to the table's schema."""


@dataclass(frozen=True)
class TableStreamSource:
    """A Parquet source where each delivery is renamed into ``folder`` as its own subdirectory.

    A micro-batch reads all available files, so it never contains a partial delivery.
    """

    table: str
    folder: SharedPath

    def stream(self) -> DataFrame:
        """Stream incoming files using the table's declared schema."""
        reader = self.folder.spark.readStream.schema(SCHEMAS[self.table]).options(
            **_NO_FILE_AGE_LIMIT
        )
        return reader.option("recursiveFileLookup", True).parquet(self.folder.uri)

    def rows(self, micro_batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch unchanged."""
        return micro_batch_df


@dataclass(frozen=True)
class OutboxStreamSource:
    """Streams ``response_lines`` from the service's outbox. Files must appear atomically."""

    folder: SharedPath

    def stream(self) -> DataFrame:
        """Stream the lines of incoming text files."""
        reader = self.folder.spark.readStream.options(
            **TEXT_OPTIONS, **_NO_FILE_AGE_LIMIT
        )
        return add_file_metadata(reader.text(self.folder.uri))

    def rows(self, micro_batch_df: DataFrame) -> DataFrame:
        """Add line numbers to the micro-batch."""
        return add_line_numbers(micro_batch_df)


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under ``home``.

    After a restart, Spark replays an unfinished micro-batch with the same ID from the checkpoint
    stored alongside the tables. The tables skip IDs they have already committed, so no rows are
    lost or duplicated.
    """

    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, home: SharedPath, settings: Settings = DEFAULTS) -> None:
        self.home = home
        self.settings = settings
        self._patient_tables: list[PatientTable] = []

    @abstractmethod
    def apply(self, delivery_id: str, *input_dfs: DataFrame) -> None:
        """Process the new rows of each table in ``inputs``. Must be idempotent per delivery ID."""

    def start(
        self, sources: Mapping[str, StreamSource], **trigger_options: object
    ) -> StreamingQuery:
        """Start the streaming query with one source per input and any Spark trigger."""
        # Read all sources in one query, so that they share a checkpoint and a commit order.
        streams = (
            sources[name].stream().select(struct("*").alias(name))
            for name in self.inputs
        )
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), streams
        )

        def process_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
            input_dfs = (
                sources[name].rows(
                    micro_batch_df.filter(isnotnull(name)).select(f"{name}.*")
                )
                for name in self.inputs
            )
            self.apply(f"delivery-{micro_batch_id}", *input_dfs)

        writer = combined_df.writeStream.option(
            "checkpointLocation", (self.home / "progress").uri
        )
        return (
            writer.trigger(**trigger_options).foreachBatch(process_micro_batch).start()
        )

    def catch_up(self, sources: Mapping[str, StreamSource]) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(sources, availableNow=True).awaitTermination()

    def compact(self) -> None:
        """Compact each ``PatientTable`` to its current rows. Call only between micro-batches."""
        run_concurrently(
            self.home.spark, [table.compact for table in self._patient_tables]
        )

    def _patient_table(
        self, name: str, *merge_args: Callable | int, **options: bool
    ) -> PatientTable:
        """Create and register a table under ``home`` with optional ``merge`` and ``fold_every``."""
        table = PatientTable(
            self.home / name, self.settings.state_buckets, *merge_args, **options
        )
        self._patient_tables.append(table)
        return table
