"""Job run log, used by the second stage to find the most recently sent batch."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollcall.files.paths import SharedPath
from rollcall.tables import SCHEMAS


@dataclass(frozen=True)
class RunLog:
    """An append-only Parquet table of numbered log lines."""

    path: SharedPath

    def lines(self) -> DataFrame:
        """Return all log lines, or an empty DataFrame if the log does not exist."""
        paths = [self.path.uri] if self.path.exists() else []
        return self.path.spark.read.schema(SCHEMAS["run_log"]).parquet(*paths)

    def start_from(self, lines_df: DataFrame) -> None:
        """Seed the log with the lines of an earlier log; a no-op if it already exists."""
        lines_df.write.parquet(self.path.uri, mode="ignore")

    def append(self, message: str) -> None:
        """Append a log line with a UTC timestamp."""
        line = f"INFO:{datetime.now(UTC):%Y/%m/%d %H:%M:%S} - {message}"
        next_line_no_df = self.lines().selectExpr(
            "coalesce(max(line_no), 0) + 1 as line_no"
        )
        next_line_no_df.withColumn("line", lit(line)).write.parquet(
            self.path.uri, mode="append"
        )
