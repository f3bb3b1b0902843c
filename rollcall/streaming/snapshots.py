"""Join incoming responses to their snapshots without scanning a full snapshot each time."""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from rollcall.files.paths import SharedPath
from rollcall.files.scratch import checkpoint
from rollcall.functions.batches import format_batch_name, in_batches
from rollcall.operators.batches import batch_dates
from rollcall.operators.matching import get_last_snapshot_rows, join_records_to_patients
from rollcall.operators.responses import parse_responses
from rollcall.session import run_concurrently
from rollcall.settings import Settings
from rollcall.sources.exchange import BatchSource
from rollcall.streaming.tables import PatientTable
from rollcall.tables import SCHEMAS


@dataclass(frozen=True)
class SnapshotIndex:
    """Caches each patient's last snapshot row per batch with responses, bucketed by patient."""

    path: SharedPath
    batches: BatchSource
    settings: Settings

    def pair(self, lines_df: DataFrame) -> DataFrame:
        """Join responses to their snapshots, including snapshots saved after the job started."""
        spark = self.path.spark
        records_df = checkpoint(parse_responses(lines_df, self.settings.layout))
        reads = [
            partial(self._share, batch_date, records_df)
            for batch_date in batch_dates(records_df)
        ]
        empty_df = get_last_snapshot_rows(
            spark.read.schema(SCHEMAS["audit_snapshots"]).parquet()
        ).limit(0)
        patients_df = reduce(
            DataFrame.unionByName,
            filter(None, run_concurrently(spark, reads)),
            empty_df,
        )
        return join_records_to_patients(records_df, patients_df)

    def _share(self, batch_date: date, records_df: DataFrame) -> DataFrame | None:
        """Read the snapshot buckets for a batch's records; return None if it has no snapshot yet."""
        table_dir = (
            self.path
            / format_batch_name(batch_date)
            / self.batches.snapshot_edition(batch_date)
        )
        table = PatientTable(table_dir, self.settings.state_buckets)
        if not table.deliveries():
            snapshot_df = self.batches.snapshot_of(batch_date)
            if snapshot_df.isEmpty():
                return None
            table.add("snapshot", get_last_snapshot_rows(snapshot_df))
        return table.read(table.buckets_of(records_df.filter(in_batches([batch_date]))))
