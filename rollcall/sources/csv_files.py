"""Read and write CSV files with a header row, preserving every value exactly."""

import csv
import io
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr

from rollcall.files.paths import SharedPath
from rollcall.functions.csv_text import QUOTE_OPTIONS

# Quoted line breaks make a file costly to split, so files are kept small enough for one task.
# This also keeps each file within a spreadsheet's row limit.
ROWS_PER_FILE = 1_000_000

_WRITE_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def csv_writer(
    df: DataFrame, headings: Mapping[str, str], partition_cols: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a CSV writer for the columns in ``headings``, partitioned by ``partition_cols``.

    A column with an empty header is a spacer and is written blank. Row order is preserved if ``df``
    was just sorted with ``partition_cols`` as the leading keys; files are ordered by name.
    """
    select_exprs = (
        f"{column if header else 'string(null)'} as `{header.replace('`', '``')}`"
        for column, header in headings.items()
    )
    writer = df.selectExpr(*partition_cols, *select_exprs).write.format("csv")
    return writer.partitionBy(list(partition_cols)).options(**_WRITE_OPTIONS)


def format_header_line(headings: Mapping[str, str], line_ending: str = "\n") -> str:
    """Format ``headings`` as a CSV header line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerow(headings.values())
    return buffer.getvalue()


def write_headings(folder: SharedPath, headings: Mapping[str, str]) -> None:
    """Write a header-only CSV file for an empty table."""
    (folder / "part-00000.csv").create(format_header_line(headings))


def read_csv(
    spark: SparkSession,
    paths: Iterable[SharedPath],
    columns: Iterable[str],
    line_ending: str = "\n",
    **options: object,
) -> DataFrame:
    """Read CSV columns by position as untrimmed strings, skipping headers; empty fields are null.

    The line ending is explicit because Spark's auto-detection also rewrites those inside values.
    """
    reader = spark.read.schema(", ".join(f"{column} string" for column in columns))
    reader = reader.options(**options)
    uris = [path.uri for path in paths]
    return reader.csv(
        uris, header=True, multiLine=True, lineSep=line_ending, **QUOTE_OPTIONS
    )


def file_split() -> Column:
    """Return a key for each row's input split that sorts by file number, then block offset."""
    file_name_col = "_metadata.file_name"
    return expr(
        f"struct(length({file_name_col}), {file_name_col}, _metadata.file_block_start)"
    )


def rename_part_files(
    part_files: Iterable[SharedPath], folder: SharedPath, prefix: str
) -> None:
    """Move Spark part files into ``folder``, numbering them in order from ``<prefix>_0001.csv``."""
    numbered_files = enumerate(sorted(part_files, key=_numeric_sort_key), start=1)
    folder.gather(
        {
            f"{prefix}_{number:04d}.csv": part_file
            for number, part_file in numbered_files
        }
    )


def _numeric_sort_key(path: SharedPath) -> list[int]:
    """Return a numeric sort key; paths from one write differ only in variable-width numbers."""
    return [int(number) for number in re.findall("[0-9]+", path.uri)]
