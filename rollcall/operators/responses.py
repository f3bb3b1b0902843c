"""Parse response file lines into records and repair their dates."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, when

from rollcall.files.scratch import checkpoint
from rollcall.functions.batches import extract_batch_date
from rollcall.functions.csv_text import count_fields, parse_record
from rollcall.functions.dates import (
    get_imputed_part,
    repair_date,
    time_literal,
    try_parse_date,
)
from rollcall.functions.text import extract_digits
from rollcall.layouts import (
    DATE_FIELDS,
    RESPONSE_ORDER,
    RESPONSE_POSITIONS,
    DEFAULT_LAYOUT,
    Layout,
)
from rollcall.operators.joins import broadcast_if_small, join_skewed

# Minimum number of lines that justifies the overhead of a separate task.
_LINES_PER_TASK = 8_000


def filter_arrived_before(lines: DataFrame, cutoff: datetime) -> DataFrame:
    """Return all lines of every file whose earliest line was received before ``cutoff``."""
    files = (
        lines.filter(col("received_at") < time_literal(cutoff))
        .select("file_name")
        .distinct()
    )
    return join_skewed(lines, broadcast_if_small(checkpoint(files)), ["file_name"])


@dataclass(frozen=True)
class ResponseFiles:
    """Response file lines, with per-file statistics computed in a single aggregation."""

    lines: DataFrame

    def batch_sizes(self) -> dict[date, int]:
        """Return the number of non-empty response lines per batch."""
        return {
            batch.batch_date: batch.size for batch in self._batches if batch.batch_date
        }

    def framed(self, with_progress: bool = False) -> DataFrame:
        """Return non-empty lines with their file's ``batch_date``, ``header`` and ``trailer``.

        ``header`` and ``trailer`` are the file's first and last non-empty line numbers, joined back
        to avoid processing a whole file in one task. The optional ``progress`` column estimates the
        fraction of the batch's lines preceding each line, and is non-decreasing in response order.

        Parsing is several times more expensive than shuffling, so the lines are repartitioned when
        they are concentrated in a few input splits, which is common for a single batch.
        """
        file_stats = self._extents
        extra_exprs = ["batch_date", "header", "trailer"]
        if with_progress:
            batch_window = Window.partitionBy("batch_date")
            running_total = F.sum("size").over(batch_window.orderBy("file_name"))
            file_stats = file_stats.withColumns(
                {"so_far": running_total, "total": F.sum("size").over(batch_window)}
            )
            file_fraction = (
                "(double(line_no) - header) / (double(trailer) - header + 1)"
            )
            extra_exprs.append(
                f"(so_far - size + size * ({file_fraction})) / total as progress"
            )
        file_stats = broadcast_if_small(
            file_stats, sum(batch.files for batch in self._batches)
        )
        framed = self._filled.join(file_stats, "file_name").selectExpr(
            *self.lines.columns, *extra_exprs
        )
        num_partitions = self._useful_tasks()
        return (
            framed.repartition(num_partitions, "line_no", "file_name")
            if num_partitions
            else framed
        )

    def _useful_tasks(self) -> int:
        """Return the target partition count, or 0 if no repartitioning is needed."""
        parallelism = self.lines.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            parallelism, sum(batch.size for batch in self._batches) // _LINES_PER_TASK
        )
        split_bounds = [
            split for batch in self._batches for split in (batch.low, batch.high)
        ]
        return (
            num_tasks
            if num_tasks and num_tasks > 2 * (max(split_bounds) - min(split_bounds) + 1)
            else 0
        )

    @cached_property
    def _filled(self) -> DataFrame:
        return self.lines.filter("line <> ''")

    @cached_property
    def _extents(self) -> DataFrame:
        return checkpoint(
            self._filled.selectExpr(
                "file_name", "line_no", "spark_partition_id() as split"
            )
            .groupBy("file_name")
            .agg(
                extract_batch_date("file_name").alias("batch_date"),
                expr("min(line_no) as header"),
                expr("max(line_no) as trailer"),
                expr("count(*) as size"),
                expr("min(split) as low"),
                expr("max(split) as high"),
            )
        )

    @cached_property
    def _batches(self) -> list[Row]:
        agg_exprs = (
            "count(*) as files",
            "sum(size) as size",
            "min(low) as low",
            "max(high) as high",
        )
        return self._extents.groupBy("batch_date").agg(*map(expr, agg_exprs)).collect()


def frame_lines(lines: DataFrame) -> DataFrame:
    """Return non-empty lines with their file metadata. See ``ResponseFiles.framed``."""
    return ResponseFiles(lines).framed()


def strip_header_and_trailer(framed: DataFrame) -> DataFrame:
    """Drop headers and trailers from ``frame_lines`` output by position, regardless of content."""
    return framed.filter("header < line_no and line_no < trailer").drop(
        "header", "trailer"
    )


def parse_trailer_counts(framed: DataFrame) -> DataFrame:
    """Return each file's trailer ``line_no`` and ``declared_records`` (null if malformed)."""
    trailers = framed.filter("line_no = trailer and header < trailer")
    parsed = trailers.withColumn(
        "fields", parse_record("line", {"tag": 0, "records": 2}, width=3)
    )
    is_valid = (col("fields.tag") == "TRL") & col("fields.records").rlike(
        r"\A[0-9]{1,18}\z"
    )
    declared_count = when(is_valid, col("fields.records").try_cast("bigint"))
    return parsed.select(*RESPONSE_ORDER, declared_count.alias("declared_records"))


def parse_fields(records: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``field_count``, ``is_full`` and the layout's fields (untrimmed, null when empty)."""
    width = layout.record_width
    # The single-element explode stops Spark from inlining the parse into every filter on a field.
    fields = explode(array(parse_record("line", layout.positions, width)))
    field_count = when(isnull("fields.misfit"), width).otherwise(count_fields("line"))
    field_columns = (f"fields.{name}" for name in RESPONSE_POSITIONS)
    parsed = records.withColumn("fields", fields).select(
        "*", field_count.alias("field_count"), *field_columns
    )
    return parsed.drop("fields").withColumn("is_full", col("field_count") >= width)


def parse_responses(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse all response records, including those with too few fields."""
    return parse_fields(strip_header_and_trailer(frame_lines(lines)), layout)


def has_all_fields() -> Column:
    """Return whether a parsed record has all expected fields. Extra fields are allowed."""
    return col("is_full")


def parse_numbered_records(
    lines: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return complete records with ``record_no``, their position among all records in the file.

    ``line_no`` must number non-empty lines from 1, as ``read_lines`` does with ``skip_empty``.
    """
    numbered = strip_header_and_trailer(frame_lines(lines)).withColumn(
        "record_no", col("line_no") - 1
    )
    complete_records = parse_fields(numbered, layout).filter(has_all_fields())
    return complete_records.select(
        "file_name", "record_no", "batch_date", *RESPONSE_POSITIONS
    )


def repair_dates(records: DataFrame) -> DataFrame:
    """Repair both traced dates and record any imputed parts in the ``<field>_filled`` columns."""
    return records.withColumns(_date_repair_columns())


def unpivot_raw_dates(records: DataFrame) -> DataFrame:
    """Unpivot the non-null traced dates of complete records into ``field`` and ``raw_value``."""
    map_entries = ", ".join(f"'{field}', traced_{field}" for field in DATE_FIELDS)
    unpivot_expr = f"explode(map({map_entries})) as (field, raw_value)"
    dates = records.filter(has_all_fields()).selectExpr(*RESPONSE_ORDER, unpivot_expr)
    return dates.filter("raw_value is not null")


def build_date_repair_log(records: DataFrame) -> DataFrame:
    """Return ``unpivot_raw_dates`` rows with the repaired value, imputed part and validity flag."""
    repaired = unpivot_raw_dates(records).withColumns(
        {
            "repaired": repair_date("raw_value"),
            "filled": get_imputed_part(extract_digits("raw_value")),
        }
    )
    return repaired.withColumn("is_valid", try_parse_date("repaired").isNotNull())


@cache
def _date_repair_columns() -> dict[str, Column]:
    columns = {}
    for field in DATE_FIELDS:
        columns[f"traced_{field}"] = repair_date(f"traced_{field}")
        columns[f"{field}_filled"] = get_imputed_part(extract_digits(f"traced_{field}"))
    return columns
