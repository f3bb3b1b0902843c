"""Helpers for listing existing and sent batches.

These functions return Python dates for selecting files and folders. There is at most one batch per
day, so the collected lists stay small regardless of how many patients a batch contains.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from rollcall.functions.batches import extract_batch_date


def batch_dates(df: DataFrame) -> list[date]:
    """Return the distinct non-null batch dates in ``df``, oldest first."""
    return sorted(
        batch_date
        for (batch_date,) in df.select("batch_date").distinct().collect()
        if batch_date
    )


def list_sent_batches(run_log: DataFrame) -> list[date]:
    """Return the batch dates that appear in the run log, oldest first."""
    return batch_dates(_parse_logged_batches(run_log))


def latest_batch(run_log: DataFrame) -> date | None:
    """Return the last batch date logged, which is not necessarily the latest date."""
    last_line = _parse_logged_batches(run_log).orderBy(desc("line_no")).first()
    return last_line.batch_date if last_line else None


def _parse_logged_batches(run_log: DataFrame) -> DataFrame:
    return run_log.select(
        "line_no", extract_batch_date("line").alias("batch_date")
    ).dropna()
