"""Read and write text file directories, such as the service's outbox, as numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, url_decode, url_encode

from rollcall.files.paths import SharedPath
from rollcall.functions.dates import to_utc_timestamp_ntz
from rollcall.operators.ordering import materialise_runs, number_runs
from rollcall.sources.csv_files import file_split

# A file written by many tasks is a ``parts_of=<name>`` partition, with part files in name order.
_PARTS_OF = "parts_of"

# Split on line feeds only, so that a stray carriage return does not split a record.
TEXT_OPTIONS = {"lineSep": "\n"}


def write_lines(lines_df: DataFrame, output_dir: SharedPath) -> None:
    """Write ``file_name, line_no, line`` rows as text to a new directory, partitioned by file."""
    sorted_df = lines_df.withColumn(_PARTS_OF, url_encode("file_name")).orderBy(
        _PARTS_OF, "line_no"
    )
    writer = sorted_df.select(_PARTS_OF, "line").write.partitionBy(_PARTS_OF)
    writer.text(output_dir.uri, lineSep="\r\n")


def read_lines(
    input_dir: SharedPath, name_contains: str = "", skip_empty: bool = False
) -> DataFrame:
    """Read a directory of plain text files, or the output of ``write_lines``, as numbered lines.

    Only files whose name contains ``name_contains`` are opened. With ``skip_empty``, empty lines
    are dropped before numbering.
    """
    reader = input_dir.spark.read.options(**TEXT_OPTIONS)
    if input_dir.glob(f"{_PARTS_OF}=*"):
        partitioned_df = reader.schema(f"value string, {_PARTS_OF} string").text(
            input_dir.uri
        )
        raw_df = partitioned_df.filter(url_decode(_PARTS_OF).contains(name_contains))
    else:
        raw_df = reader.text(input_dir.uri, pathGlobFilter=f"*{name_contains}*")
    lines_df = add_file_metadata(raw_df)
    return add_line_numbers(lines_df.filter("line <> ''") if skip_empty else lines_df)


def add_file_metadata(raw_df: DataFrame) -> DataFrame:
    """Add the file name, modification time and input split to a batch or streaming text scan."""
    if _PARTS_OF in raw_df.columns:
        encoded_name = _PARTS_OF
    else:
        encoded_name = "replace(_metadata.file_name, '+', '%2B')"
    return raw_df.select(
        expr(f"url_decode({encoded_name}) as file_name"),
        to_utc_timestamp_ntz("_metadata.file_modification_time").alias("received_at"),
        expr(
            "if(endswith(value, '\r'), left(value, length(value) - 1), value) as line"
        ),
        file_split().alias("split"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines from ``add_file_metadata`` and return the ``response_lines`` columns.

    A large file is read by many tasks, so numbering continues from one split to the next.
    """
    splits_df = materialise_runs(lines_df, col("split"))
    numbered_df = number_runs(splits_df, "line_no", per=["file_name"])
    return numbered_df.select("file_name", "line_no", "received_at", "line")
