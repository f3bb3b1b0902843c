"""Helpers for building test data and inspecting results."""

import csv
import io
import os
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall.layouts import RECORD_WIDTH, RESPONSE_POSITIONS, SNAPSHOT_VALUES
from rollcall.tables import SCHEMAS

BATCH = date(2024, 3, 1)
RECEIVED_AT = datetime(2024, 3, 2, 9, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples. ``schema`` is a DDL string or an input table name."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark, schema, rows):
    """Build a DataFrame from tuples."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(path, **tables):
    """Write all nine tables as Parquet, empty unless rows are given, and return the directory."""
    path.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples, with floats rounded."""
    if hasattr(rows, "collect"):
        rows = rows.collect()
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def format_csv_line(fields):
    """Format fields as a single CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_response_record(patient_id, width=RECORD_WIDTH, code="M1", **traced):
    """Build a response record. Extra keywords set traced columns, minus the ``traced_`` prefix."""
    fields = [code, patient_id] + [""] * max(width, RECORD_WIDTH)
    for name, value in traced.items():
        fields[RESPONSE_POSITIONS[f"traced_{name}"]] = value
    return format_csv_line(fields[:width])


def make_response_file_name(batch_date=BATCH, number=1):
    """Return the response file name for a batch."""
    return f"reply_registry_audit_file_{batch_date}_{number:04d}.csv"


def make_response_lines(records, batch_date=BATCH, number=1, arrived=RECEIVED_AT):
    """Build the ``response_lines`` rows for a file with a valid header and trailer."""
    lines = ["HDR,1,20240301", *records, f"TRL,1,{len(records)}"]
    name = make_response_file_name(batch_date, number)
    return [
        (name, line_no, arrived, line) for line_no, line in enumerate(lines, start=1)
    ]


def make_snapshot_row(line_no, patient_id, batch_date=BATCH, **values):
    """Build an ``audit_snapshots`` row. Unspecified values default to null."""
    return (
        batch_date,
        line_no,
        patient_id,
        *(values.get(name) for name in SNAPSHOT_VALUES),
    )


def make_run_log_row(line_no, batch_date=BATCH):
    """Build a ``run_log`` row that marks a batch as sent."""
    return (
        line_no,
        f"INFO:2024/03/01 08:00:00 - registry_audit_file_{batch_date}_to_trace.csv",
    )


def to_local_path(path):
    """Convert a shared storage path to a local ``Path``."""
    return Path(path.uri.removeprefix("file:"))


def write_outbox(outbox, lines):
    """Write ``response_lines`` rows to ``outbox`` as text files. Rows must be in line order."""
    outbox.make_folder()
    for name, _, received_at, line in lines:
        with to_local_path(outbox / name).open(
            "a", newline="", encoding="utf-8"
        ) as file:
            file.write(f"{line}\r\n")
        os.utime(
            to_local_path(outbox / name),
            (0, received_at.replace(tzinfo=UTC).timestamp()),
        )


@contextmanager
def stop_at(owner, name, call=1):
    """Simulate a crash on the given call to a function, and assert that it aborts the block."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        InterruptedError
    ):
        yield


def spy_on(owner, name):
    """Return a patch that records calls to a function and delegates to the original."""
    return mock.patch.object(
        owner, name, autospec=True, side_effect=getattr(owner, name)
    )


def read_csv_files(path):
    """Read the records of each CSV file in a directory, in file name order, without Spark."""
    contents = []
    for file in sorted(to_local_path(path).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as stream:
            contents.append(list(csv.reader(stream)))
    return contents


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings."""
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            substitution_cost = previous[j] + (left_char != right_char)
            current.append(min(previous[j + 1] + 1, current[j] + 1, substitution_cost))
        previous = current
    return previous[-1]


def final_plan(rows):
    """Execute a DataFrame and return its final physical plan as text."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_plan_metrics(rows):
    """Execute a DataFrame and return ``(name, columns, metrics)`` for each physical plan node."""
    rows.toArrow()
    nodes = []
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName().strip()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            metrics = re.findall(
                r"(\w+) -> .*?value: (-?\d+)", node.metrics().toString()
            )
            columns = re.findall(r"(\w+)#", node.output().toString())
            nodes.append(
                (name, columns, {metric: int(value) for metric, value in metrics})
            )
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


def count_shuffled_rows(rows, column):
    """Execute a DataFrame and return the row count written by each shuffle containing ``column``."""
    shuffles = (
        node
        for node in collect_plan_metrics(rows)
        if node[0] == "Exchange" and column in node[1]
    )
    return [metrics["shuffleRecordsWritten"] for _, _, metrics in shuffles]


def run_examples(readme, data_dir, tmp_dir):
    """Run a README's Python examples in order on the given directories and return the namespace."""
    code = "".join(
        re.findall(r"(?s)```python\n(.*?)```", readme.read_text(encoding="utf-8"))
    )
    path_map = {'"/data/tables': data_dir, '"/data': tmp_dir, '"/exchange': tmp_dir}
    namespace = {}
    exec(
        re.sub("|".join(path_map), lambda match: f'"{path_map[match[0]]}', code),
        namespace,
    )
    return namespace
