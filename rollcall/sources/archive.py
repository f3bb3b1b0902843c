"""Archive tables of past exchanges with the lookup service."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollcall.functions.batches import format_batch_name, in_batches, extract_batch_date
from rollcall.functions.dates import date_literal
from rollcall.operators.batches import batch_dates
from rollcall.tables import read_table


@dataclass(frozen=True)
class Archive:
    """Reader for a directory's ``audit_snapshots``, ``response_lines`` and ``run_log`` tables."""

    spark: SparkSession
    folder: str

    def run_log(self) -> DataFrame:
        """Return the job run log entries."""
        return read_table(self.spark, self.folder, "run_log")

    def snapshots(self) -> DataFrame:
        """Return the snapshot rows for all batches."""
        return read_table(self.spark, self.folder, "audit_snapshots")

    def response_lines(self) -> DataFrame:
        """Return the lines of all response files."""
        return read_table(self.spark, self.folder, "response_lines")

    def saved_batches(self) -> list[date]:
        """Return the dates of batches that have a snapshot, oldest first."""
        return batch_dates(self.snapshots())

    def snapshot_of(self, *batches: date | None) -> DataFrame:
        """Return the snapshot rows for the given batches, ignoring any without a snapshot."""
        return self.snapshots().filter(in_batches(batches))

    def snapshot_edition(self, batch_date: date) -> str:
        """Return a constant version identifier, since archived snapshots are immutable."""
        return "archived"

    def is_answered(self, batch_date: date) -> bool:
        """Return whether the batch has any responses."""
        return not self.responses_to(batch_date).isEmpty()

    def responses_to(self, batch_date: date | None) -> DataFrame:
        """Return the response lines whose file name matches the batch, or no rows for ``None``."""
        lines_df = self.response_lines()
        if batch_date is None:
            return lines_df.limit(0)
        # The date comparison implies this predicate, but only this one is pushed down to Parquet.
        contains_batch_name = col("file_name").contains(format_batch_name(batch_date))
        return lines_df.filter(
            contains_batch_name
            & (extract_batch_date("file_name") == date_literal(batch_date))
        )
