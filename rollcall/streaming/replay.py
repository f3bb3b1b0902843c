"""Replay archived tables through a streaming job to rebuild its tables from history."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from rollcall.files.paths import SharedPath
from rollcall.session import run_concurrently
from rollcall.streaming.job import StreamJob, TableStreamSource


def replay(
    job: StreamJob, tables: Mapping[str, DataFrame], deliveries: int = 3
) -> None:
    """Replay every row of the job's input tables, in deliveries of roughly equal size.

    Rows are hash-partitioned, so they arrive out of time order, but a response file is never split.
    The job stops after each delivery and resumes from its checkpoint for the next one. Its tables
    are compacted at the end.
    """
    landing_dir = job.home / "arrivals"
    sources = {name: TableStreamSource(name, landing_dir / name) for name in job.inputs}
    with landing_dir.staging() as staging_dir:
        writes = [
            partial(_write_deliveries, tables[name], staging_dir / name, deliveries)
            for name in job.inputs
        ]
        run_concurrently(job.home.spark, writes)
        for index in range(deliveries):
            for name, source in sources.items():
                partition_dir = staging_dir / name / f"delivery={index}"
                if not partition_dir.exists():
                    tables[name].limit(0).write.parquet(partition_dir.uri)
                partition_dir.move_to(source.folder / f"delivery-{index}")
            job.catch_up(sources)
    job.compact()


def _write_deliveries(rows: DataFrame, folder: SharedPath, deliveries: int) -> None:
    hash_cols = ["file_name"] if "file_name" in rows.columns else rows.columns
    deliveries_df = rows.withColumn("delivery", pmod(xxhash64(*hash_cols), deliveries))
    deliveries_df.write.partitionBy("delivery").parquet(folder.uri)
