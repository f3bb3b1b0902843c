"""Collapse per-batch patient observations into validity periods (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    equal_null,
    explode,
    lag,
    lead,
    max_by,
)


def build_value_periods(observations: DataFrame) -> DataFrame:
    """Group each patient's consecutive observations containing the same ``value`` into periods.

    The input has one ``patient_id, batch_date, values`` row per patient and batch, listing all
    values that applied at the time. Each period has ``opened``, ``last_seen``, an ``observations``
    count and ``closed``: the date of the first observation without the value, or null if the
    period is still open. ``episode`` numbers the periods for each patient and value.

    Each window partition holds one patient's rows, of which there are at most a few per batch.
    """
    next_batch_date = lead("batch_date").over(
        Window.partitionBy("patient_id").orderBy("batch_date")
    )
    value_window = Window.partitionBy("patient_id", "value").orderBy("batch_date")
    return (
        observations.withColumn("closed", next_batch_date)
        .withColumn("value", explode("values"))
        .withColumn(
            "follows_gap", ~equal_null(lag("closed").over(value_window), "batch_date")
        )
        .withColumn("episode", count_if("follows_gap").over(value_window))
        .groupBy("patient_id", "value", "episode")
        .agg(
            F.min("batch_date").alias("opened"),
            F.max("batch_date").alias("last_seen"),
            max_by("closed", "batch_date").alias("closed"),
            count("*").alias("observations"),
        )
    )
