"""Match each response record to its corresponding snapshot row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from rollcall.errors import RejectedRecordsError
from rollcall.files.scratch import checkpoint
from rollcall.functions.batches import in_batches
from rollcall.layouts import (
    NAME_FIELDS,
    RESPONSE_ORDER,
    SNAPSHOT_VALUES,
    TRACED_COLUMNS,
    DEFAULT_LAYOUT,
    Layout,
)
from rollcall.operators.joins import (
    BLOOM_FILTER_CAPACITY,
    apply_bloom_filter,
    join_skewed,
)
from rollcall.operators.ordering import last_per_key
from rollcall.operators.responses import (
    ResponseFiles,
    has_all_fields,
    parse_fields,
    repair_dates,
    strip_header_and_trailer,
)
from rollcall.session import run_concurrently

# Composite key of a patient in a batch. The id is first because sorts compare the first key fastest.
PATIENT_BATCH_KEYS = ("patient_id", "batch_date")

# Above this many snapshot rows per response line, snapshots are filtered before the shuffle.
_SPARSE_RATIO = 4


def get_snapshot_patients(snapshots: DataFrame) -> DataFrame:
    """Return the distinct patients in each batch."""
    return snapshots.select(*PATIENT_BATCH_KEYS).distinct()


def get_last_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Return the last snapshot row per patient and batch, with empty strings converted to null."""
    last_rows = last_per_key(snapshots, PATIENT_BATCH_KEYS, ["line_no"]).drop("line_no")
    return last_rows.replace("", None, list(SNAPSHOT_VALUES))


def get_last_snapshot_rows_with_count(snapshots: DataFrame) -> DataFrame:
    """Return the rows of ``get_last_snapshot_rows`` with the ``row_count`` per patient and batch."""
    last_row = F.max(struct("line_no", *SNAPSHOT_VALUES)).alias("last")
    aggregated = snapshots.groupBy(*PATIENT_BATCH_KEYS).agg(
        last_row, count("*").alias("row_count")
    )
    flattened = aggregated.select(
        "batch_date", "patient_id", "last.*", "row_count"
    ).drop("line_no")
    return flattened.replace("", None, list(SNAPSHOT_VALUES))


def join_records_to_patients(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join parsed records to ``patients`` on patient id and batch date.

    Ids are compared as exact strings, so ``007`` does not match ``7``. Use ``filter_accepted`` and
    ``filter_rejected`` to split the result.
    """
    return join_skewed(
        records, patients.withColumn("is_known", lit(True)), PATIENT_BATCH_KEYS, "left"
    )


def filter_accepted(joined: DataFrame) -> DataFrame:
    """Return the complete records that match a patient, with their dates repaired."""
    matched = joined.filter(has_all_fields() & col("is_known"))
    return repair_dates(matched.drop("is_known", "is_full", "field_count", "line"))


def filter_rejected(joined: DataFrame) -> DataFrame:
    """Return the records that cannot be matched, unchanged, with the first applicable ``reason``."""
    reason = (
        when(~has_all_fields(), "short_record")
        .when(isnull("batch_date"), "no_batch")
        .when(isnull("is_known"), "unknown_id")
    )
    unmatched = joined.withColumn("reason", reason).filter("reason is not null")
    return unmatched.select(
        *RESPONSE_ORDER, "batch_date", "reason", "field_count", "patient_id", "line"
    )


def raise_on_rejects(rejects: DataFrame) -> None:
    """Raise ``RejectedRecordsError`` with a count per reason if there are any rejects."""
    counts = dict(rejects.groupBy("reason").count().collect())
    if counts:
        raise RejectedRecordsError(counts)


def join_files_to_snapshots(
    files: ResponseFiles,
    snapshots: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    with_progress: bool = False,
) -> DataFrame:
    """Parse response files and join their records to the snapshots of the same batches.

    Other batches are pruned. If the files cover only a few of the patients, as a late file does,
    the snapshots are pre-filtered to those patients with a Bloom filter during the scan.
    """
    collect_snapshot_counts = snapshots.groupBy("batch_date").count().collect
    response_counts, snapshot_counts = run_concurrently(
        snapshots.sparkSession, [files.batch_sizes, collect_snapshot_counts]
    )
    records = parse_fields(
        strip_header_and_trailer(files.framed(with_progress)), layout
    )
    batch_snapshots = snapshots.filter(in_batches(response_counts))
    n_snapshot_rows = sum(
        row_count
        for batch_date, row_count in snapshot_counts
        if batch_date in response_counts
    )
    if sum(response_counts.values()) < min(
        n_snapshot_rows / _SPARSE_RATIO, BLOOM_FILTER_CAPACITY
    ):
        records = checkpoint(records)
        batch_snapshots = apply_bloom_filter(
            batch_snapshots, records, PATIENT_BATCH_KEYS
        )
    return join_records_to_patients(records, get_last_snapshot_rows(batch_snapshots))


def join_responses_to_snapshots(
    lines: DataFrame, snapshots: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Run ``join_files_to_snapshots`` on a DataFrame of raw response lines."""
    return join_files_to_snapshots(ResponseFiles(lines), snapshots, layout)


def match_responses(
    lines: DataFrame, snapshots: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per matched response record, with both snapshot and traced columns."""
    return filter_accepted(join_responses_to_snapshots(lines, snapshots, layout))


def get_last_responses(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the traced columns of the last matched record per patient and batch, dates repaired.

    Deduplicating first makes the join one-to-one and lets it reuse the existing partitioning.
    """
    responses = records.filter(has_all_fields()).select(
        *PATIENT_BATCH_KEYS, *RESPONSE_ORDER, *TRACED_COLUMNS
    )
    last_responses = last_per_key(responses, PATIENT_BATCH_KEYS, RESPONSE_ORDER)
    return repair_dates(
        last_responses.join(get_snapshot_patients(snapshots), list(PATIENT_BATCH_KEYS))
    )


def get_successful_lookups(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the last successfully traced response per patient and batch."""
    traced_responses = get_last_responses(records.filter(is_traced()), snapshots)
    return traced_responses.select(
        *PATIENT_BATCH_KEYS, *RESPONSE_ORDER, *TRACED_COLUMNS
    )


def is_traced() -> Column:
    """Return whether the service found the patient, indicated by a non-null traced NHS number."""
    return isnotnull("traced_nhs_no")


def normalise_for_comparison(field: str, value: Column | str) -> Column | str:
    """Upper-case name fields for comparison and return other values unchanged."""
    return upper(value) if field in NAME_FIELDS else value


def field_agrees(field: str) -> Column:
    """Return whether a field's snapshot and traced values match, or null if either is blank."""
    return normalise_for_comparison(field, col(field)) == normalise_for_comparison(
        field, col(f"traced_{field}")
    )
