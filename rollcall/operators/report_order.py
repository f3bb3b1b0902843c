"""Sort report rows with a single shuffle and no sampling.

A global sort must first sample its input, so the upstream joins would run twice or be shuffled
twice. However, the files' line counts already give each record's position in its batch. Each row
therefore computes its own *range* id, is shuffled directly to that range's partition, and is
sorted there. The ranges are deterministic, so a retried task recomputes exactly the same rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame

from rollcall.layouts import RESPONSE_ORDER, DEFAULT_LAYOUT, Layout
from rollcall.operators.matching import join_files_to_snapshots
from rollcall.operators.responses import ResponseFiles

# Bounds on the response lines per range. Within them, ranges are sized to keep all cores busy.
MIN_LINES_PER_RANGE = 20_000
MOST_RANGE_LINES = 500_000

_SORT_COLUMNS = ("batch_date", "report", "phase", *RESPONSE_ORDER)

# Phase 0 rows are few and short, so they get only this fraction of a batch's ranges.
_FIRST_PHASE_FRACTION = 1 / 8


@dataclass(frozen=True)
class ReportOrder:
    """Range partitioning for report rows, defined by the number of consecutive ranges per batch."""

    ranges: Mapping[date, int]

    @classmethod
    def of(cls, files: ResponseFiles) -> "ReportOrder":
        """Split the files' lines into ranges of roughly equal size. No range spans two batches."""
        batch_sizes = files.batch_sizes()
        lines_per_core = (
            sum(batch_sizes.values())
            / files.lines.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_range = min(
            max(lines_per_core, MIN_LINES_PER_RANGE), MOST_RANGE_LINES
        )
        return cls(
            {
                batch_date: ceil(batch_sizes[batch_date] / lines_per_range)
                for batch_date in sorted(batch_sizes)
            }
        )

    def arrange(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Repartition rows to one ``range`` per partition and sort within partitions.

        The input must have ``report``, ``phase`` and ``progress`` columns. Reading the partitions
        in sequence yields each batch's reports in order. Only the sort columns and ``columns`` are
        shuffled.
        """
        range_counts = self.ranges.values()
        fraction = f"{_FIRST_PHASE_FRACTION}D"
        spans = zip(self.ranges, accumulate(range_counts, initial=0), range_counts)
        map_entries = ", ".join(
            f"date'{batch_date}', array({first_range}, {count})"
            for batch_date, first_range, count in spans
        )
        span = f"cast(map({map_entries}) as map<date, array<int>>)[batch_date]"
        relative_position = f"if(phase = 0, {fraction} * progress, {fraction} + (1 - {fraction}) * progress)"
        range_sql = f"{span}[0] + least(int({relative_position} * {span}[1]), {span}[1] - 1) as range"
        rows_with_range = rows.selectExpr(
            *dict.fromkeys([*_SORT_COLUMNS, *columns]), range_sql
        )
        return rows_with_range.repartitionById(
            max(1, sum(range_counts)), "range"
        ).sortWithinPartitions(*_SORT_COLUMNS)


def join_for_reports(
    lines: DataFrame, snapshots: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> tuple[DataFrame, ReportOrder]:
    """Return the responses joined to snapshots, including ``progress``, and their ``ReportOrder``."""
    files = ResponseFiles(lines)
    return join_files_to_snapshots(
        files, snapshots, layout, with_progress=True
    ), ReportOrder.of(files)
