"""Build lookup service requests for all patients, changed patients or untraced patients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, expr, format_string, regexp_replace

from rollcall.functions.batches import BATCH_PREFIX
from rollcall.functions.csv_text import format_record
from rollcall.layouts import RECORD_WIDTH, REQUEST_FIELDS, DEFAULT_LAYOUT, Layout
from rollcall.operators.joins import join_skewed
from rollcall.operators.matching import (
    PATIENT_BATCH_KEYS,
    is_traced,
    get_last_snapshot_rows,
)
from rollcall.operators.responses import has_all_fields

# Position of each request field in a service record, matching where responses echo it back.
SERVICE_POSITIONS = {
    1: "id",
    2: "nhs_no",
    28: "birth_date",
    32: "death_date",
    34: "surname",
    36: "forename",
    42: "sex",
    54: "postcode",
}


def select_request_fields(
    snapshot: DataFrame, *extra_exprs: str, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Select the request fields, converting empty strings to null, followed by ``extra_exprs``."""
    field_exprs = (
        f"nullif({column}, '') as {field}" for field, column in layout.request.items()
    )
    return snapshot.selectExpr(*field_exprs, *extra_exprs)


def file_number(rows_per_file: int) -> Column:
    """Return the 1-based request file number derived from a row's ``ordinal``."""
    return expr(f"(ordinal - 1) div {rows_per_file} + 1")


def find_changed_patients(
    current: DataFrame, previous: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return distinct request rows for patients whose set of request rows differs between snapshots.

    ``reason`` is ``new`` or ``changed``. Patients absent from the current snapshot are excluded.
    """
    current_requests = select_request_fields(
        current, "true as is_current", layout=layout
    )
    previous_requests = select_request_fields(
        previous, "false as is_current", layout=layout
    )
    presence_flags = (
        current_requests.unionByName(previous_requests)
        .groupBy(*layout.request)
        .agg(
            expr("bool_or(is_current) as in_current"),
            expr("bool_or(not is_current) as in_previous"),
        )
    )
    reasons = (
        presence_flags.groupBy("id")
        .agg(
            expr("bool_or(in_current <> in_previous) as differs"),
            expr("if(bool_or(in_previous), 'changed', 'new') as reason"),
        )
        .filter("differs")
    )
    return (
        join_skewed(current_requests, reasons, ["id"])
        .select(*layout.request, "reason")
        .distinct()
    )


def find_untraced_patients(
    snapshot: DataFrame, records: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return a request row for each patient with no successful lookup in the parsed records.

    ``reason`` is ``untraced`` if the service responded without a match, otherwise ``unanswered``.
    """
    trace_status = (
        records.filter(has_all_fields())
        .groupBy(*PATIENT_BATCH_KEYS)
        .agg(bool_or(is_traced()).alias("found"))
    )
    patients = get_last_snapshot_rows(snapshot).join(
        trace_status, list(PATIENT_BATCH_KEYS), "left"
    )
    untraced = patients.filter("found is not true")
    reason_expr = "if(found is null, 'unanswered', 'untraced') as reason"
    return select_request_fields(untraced, reason_expr, layout=layout)


def encode_request_lines(requests: DataFrame, rows_per_file: int) -> DataFrame:
    """Encode requests in the service's file format, returning ``file_name, line_no, line``.

    ``requests`` must have ``batch_date``, ``request_number``, ``ordinal`` and the request fields.
    Each file has an ``HDR,request,date`` header, positional records and a ``TRL,request,count``
    trailer. Records must fit on one line, so embedded line breaks are replaced with a space.
    """
    file_keys = ["batch_date", "request_number", "file_no"]
    single_line_fields = {
        field: regexp_replace(field, "[\r\n]+", " ") for field in REQUEST_FIELDS
    }
    df = requests.withColumns(
        {"file_no": file_number(rows_per_file), **single_line_fields}
    )
    records = df.select(
        *file_keys,
        expr(f"(ordinal - 1) % {rows_per_file} + 2 as line_no"),
        format_record(
            SERVICE_POSITIONS.get(position) for position in range(RECORD_WIDTH)
        ).alias("line"),
    )
    header = "concat_ws(',', 'HDR', request_number, replace(string(batch_date), '-'))"
    trailer = "concat_ws(',', 'TRL', request_number, count)"
    control_records = (
        df.groupBy(*file_keys)
        .count()
        .selectExpr(
            *file_keys,
            f"stack(2, 1L, {header}, count + 2, {trailer}) as (line_no, line)",
        )
    )
    file_name = format_string(
        f"{BATCH_PREFIX}%s_to_trace_%d_%04d.csv",
        expr("string(batch_date)"),
        *file_keys[1:],
    )
    return records.unionByName(control_records).select(
        file_name.alias("file_name"), "line_no", "line"
    )
