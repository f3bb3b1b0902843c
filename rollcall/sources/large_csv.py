"""Read multiline CSV files of any size in parallel.

A task that starts mid-file cannot tell whether it starts inside a quoted field. However, quotes
come in pairs, including escaped (doubled) ones, so a line starts a record if and only if an even
number of quotes precede it. Each input split counts its records for both cases. One summary row per
split is then used to resolve its initial quote state and the number of preceding records.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lead,
    length,
    lit,
    sort_array,
)

from rollcall.errors import RollcallError
from rollcall.files.paths import SharedPath
from rollcall.files.scratch import checkpoint, stage
from rollcall.functions.csv_text import parse_record
from rollcall.operators.joins import broadcast_if_small

_SPLIT_KEY = ["path", "offset"]


def read_large_csv(
    spark: SparkSession,
    paths: Iterable[SharedPath],
    columns: Sequence[str],
    table: Column,
) -> DataFrame:
    """Read CSV columns by position as untrimmed strings, skipping headers; blanks become null.

    ``table`` is an expression over ``file_name`` that assigns each file to a table. It is returned
    with each row, along with ``record_no``, the 1-based record number across that table's files in
    numeric order. Records end in LF or CRLF, and empty lines between them are skipped. A file with
    an unclosed quote raises ``RollcallError``.
    """
    raw_df = spark.read.text([path.uri for path in paths], lineSep="\n")
    lines_df = stage(_count_records_per_split(raw_df))
    splits_df = _settled(lines_df, table)
    running_starts = "if(starts_quoted, starts_if_quoted, starts_if_not)"
    numbered_df = lines_df.join(splits_df, _SPLIT_KEY).selectExpr(
        "table",
        f"records_before + {running_starts} as record_no",
        f"starts_before + {running_starts} = 1 as is_heading",
        "starts_quoted <> is_flipped as continues",
        "flips",
        "struct(offset, place, line) as piece",
    )
    data_lines_df = numbered_df.filter("not is_heading")
    single_line_df = data_lines_df.filter(
        "not (continues or flips or piece.line in ('', '\r'))"
    )
    joined_lines = array_join(sort_array(collect_list("piece"))["line"], "\n")
    multiline_df = (
        data_lines_df.filter("continues or flips")
        .groupBy("table", "record_no")
        .agg(joined_lines)
    )
    records_df = single_line_df.select("table", "record_no", "piece.line").union(
        multiline_df
    )
    text = F.expr("if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    fields = parse_record(
        text, {name: index for index, name in enumerate(columns)}, len(columns)
    )
    field_cols = (f"fields.{name}" for name in columns)
    return records_df.withColumn("fields", fields).select(
        "table", "record_no", *field_cols
    )


def needs_splitting(spark: SparkSession, paths: Iterable[SharedPath]) -> bool:
    """Return whether any file at or under ``paths`` exceeds Spark's ``maxPartitionBytes``."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return any(path.largest_file() > max_partition_bytes for path in paths)


def _count_records_per_split(raw_df: DataFrame) -> DataFrame:
    """Add running counts of record starts per split, for both possible initial quote states.

    ``flips`` marks lines with an odd number of quotes, which toggle the quote state.
    """
    lines_df = raw_df.selectExpr(
        "_metadata.file_path as path",
        "_metadata.file_name as file_name",
        "_metadata.file_block_start as offset",
        "monotonically_increasing_id() as place",
        "value as line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 as flips""",
    )
    running_window = (
        Window.partitionBy(_SPLIT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_flipped = (count_if("flips").over(running_window) % 2 == 1) != col("flips")
    start_conditions = {
        "starts_if_quoted": "is_flipped",
        "starts_if_not": "not is_flipped",
    }
    return lines_df.withColumn("is_flipped", is_flipped).withColumns(
        {
            name: count_if(F.expr(f"{is_unquoted} and line not in ('', '\r')")).over(
                running_window
            )
            for name, is_unquoted in start_conditions.items()
        }
    )


def _settled(lines_df: DataFrame, table: Column) -> DataFrame:
    """Resolve each split's initial quote state and its record offsets in the file and table."""
    preceding_frame = (Window.unboundedPreceding, -1)
    file_window = Window.partitionBy("table", "path").orderBy("offset")
    table_window = Window.partitionBy("table").orderBy(
        length("file_name"), "file_name", *_SPLIT_KEY
    )

    def sum_preceding(expr: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(F.expr(expr)).over(window.rowsBetween(*preceding_frame)), lit(0)
        )

    splits_df = checkpoint(
        lines_df.groupBy(*_SPLIT_KEY, "file_name")
        .agg(
            count_if("flips").alias("flips"),
            *(
                F.max(name).alias(name)
                for name in ("starts_if_quoted", "starts_if_not")
            ),
        )
        .withColumn("table", table)
        .withColumn("is_last", lead("offset").over(file_window).isNull())
        .withColumn("starts_quoted", sum_preceding("flips", file_window) % 2 == 1)
        .withColumn(
            "starts", F.expr("if(starts_quoted, starts_if_quoted, starts_if_not)")
        )
        .withColumn("starts_before", sum_preceding("starts", file_window))
        .withColumn("headings", F.expr("int(starts > 0 and starts_before = 0)"))
        .withColumn(
            "records_before",
            sum_preceding("starts - headings", table_window) - col("headings"),
        )
    )
    ends_in_quotes = "is_last and starts_quoted <> (flips % 2 = 1)"
    split_count, malformed_file = splits_df.selectExpr(
        "count(*)", f"min(if({ends_in_quotes}, file_name, null))"
    ).first()
    if malformed_file:
        raise RollcallError(f"{malformed_file} ends inside a quoted value")
    offsets_df = splits_df.select(
        *_SPLIT_KEY, "table", "starts_quoted", "starts_before", "records_before"
    )
    return broadcast_if_small(offsets_df, split_count)
