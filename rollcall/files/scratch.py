"""Intermediate results, materialized on shared storage so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollcall.errors import RollcallError
from rollcall.files.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """An unused path under the folder that ``spark.checkpoint.dir`` names."""
    return _get_checkpoint_folder(spark) / f"{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitioning and order."""
    _get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame, by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet, partitioned on the ``by`` columns, and read it back.

    Unlike a checkpoint, this does not preserve row order. It allows column and partition pruning
    and gives Spark accurate size statistics for join planning, so it suits wide results and
    iterative jobs. ``compression`` overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "staged").uri
    rows.write.parquet(path, partitionBy=list(by) or None, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_folder(spark: SparkSession) -> SharedPath:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or _get_temporary_folder(
            context.master
        )
        context.setCheckpointDir(folder)
    return SharedPath(spark, context.getCheckpointDir())


def _get_temporary_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RollcallError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.TemporaryDirectory(prefix="rollcall-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name
