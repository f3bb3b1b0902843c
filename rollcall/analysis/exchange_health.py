"""Completeness, uniqueness and consistency checks for lookup service responses."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    min_by,
    struct,
    when,
)

from rollcall.files.scratch import stage
from rollcall.functions.batches import in_batches, extract_batch_date
from rollcall.functions.dates import date_literal, repair_date
from rollcall.layouts import COMPARED_FIELDS, RESPONSE_ORDER
from rollcall.operators.joins import join_skewed
from rollcall.operators.matching import (
    PATIENT_BATCH_KEYS,
    normalise_for_comparison,
    is_traced,
    join_records_to_patients,
    get_snapshot_patients,
)
from rollcall.operators.ordering import number_rows
from rollcall.operators.responses import (
    parse_trailer_counts,
    frame_lines,
    has_all_fields,
    strip_header_and_trailer,
)


def build_file_inventory(lines: DataFrame, latest_batch: date | None) -> DataFrame:
    """List each file's batch, actual and declared record counts, and any file it duplicates."""
    framed = frame_lines(lines)
    files = lines.groupBy("file_name").agg(
        expr("min(received_at) as received_at"),
        expr("greatest(count_if(line <> '') - 2, 0) as records"),
    )
    file_stats = files.join(parse_trailer_counts(framed), "file_name", "left")
    return file_stats.join(
        _find_duplicate_files(strip_header_and_trailer(framed)), "file_name", "left"
    ).select(
        "file_name",
        extract_batch_date("file_name").alias("batch_date"),
        (extract_batch_date("file_name") == date_literal(latest_batch))
        .eqNullSafe(True)
        .alias("is_latest"),
        "received_at",
        "records",
        "declared_records",
        expr("declared_records <=> records as is_complete"),
        "copy_of",
    )


def compute_batch_coverage(
    snapshots: DataFrame, records: DataFrame, sent_batches: Sequence[date]
) -> DataFrame:
    """Count each snapshot batch's patients by response outcome, along with its rejected records.

    Both sides are aggregated per patient and batch first, so the join is one-to-one.
    """
    snapshot_counts = snapshots.groupBy(*PATIENT_BATCH_KEYS).agg(
        count("*").alias("saved_rows")
    )
    response_counts = (
        records.withColumn("patient_id", when(has_all_fields(), col("patient_id")))
        .groupBy(*PATIENT_BATCH_KEYS)
        .agg(count("*").alias("answers"), bool_or(is_traced()).alias("found"))
    )
    patients = snapshot_counts.join(response_counts, list(PATIENT_BATCH_KEYS), "full")
    coverage = patients.groupBy("batch_date").agg(
        in_batches(sent_batches).alias("is_sent"),
        expr("sum(saved_rows) as snapshot_rows"),
        expr("count(saved_rows) as patients"),
        expr("count(saved_rows) filter (where answers > 0) as answered"),
        expr("count(saved_rows) filter (where found) as traced"),
        expr("count(saved_rows) filter (where answers > 1) as answered_twice"),
        expr("count(saved_rows) filter (where answers is null) as unanswered"),
        expr("sum(if(saved_rows is null, answers, 0)) as rejected_records"),
    )
    return coverage.filter("patients > 0")


def compute_daily_response_rates(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Count each batch's patients by days to first response, with the cumulative response rate."""
    first_responses = (
        records.filter(has_all_fields())
        .groupBy(*PATIENT_BATCH_KEYS)
        .agg(expr("bigint(datediff(date(min(received_at)), batch_date)) as days"))
    )
    histogram = (
        get_snapshot_patients(snapshots)
        .join(first_responses, list(PATIENT_BATCH_KEYS), "left")
        .groupBy("batch_date", "days")
        .agg(count("*").alias("patients"))
    )
    batch_window = Window.partitionBy("batch_date")
    running_total = F.sum("patients").over(batch_window.orderBy(asc_nulls_last("days")))
    rates = histogram.withColumn(
        "answered_share", running_total / F.sum("patients").over(batch_window)
    )
    return rates.filter("days is not null")


def find_conflicting_responses(matched: DataFrame) -> DataFrame:
    """Find fields whose values differ across responses for the same patient and batch."""
    normalised_fields = {
        f"traced_{f}": normalise_for_comparison(f, col(f"traced_{f}"))
        for f in COMPARED_FIELDS
    }
    id_columns = [*PATIENT_BATCH_KEYS, *RESPONSE_ORDER]
    responses = stage(matched.select(*id_columns, *normalised_fields))
    # Few patients have multiple responses, so filter to them before unpivoting.
    duplicate_keys = responses.groupBy(*PATIENT_BATCH_KEYS).count().filter("count > 1")
    unpivoted = (
        join_skewed(responses, duplicate_keys, PATIENT_BATCH_KEYS)
        .withColumns(normalised_fields)
        .unpivot(id_columns, list(normalised_fields), "field", "value")
        .filter("value is not null")
    )
    sort_key = struct(*RESPONSE_ORDER)
    summary = unpivoted.groupBy("batch_date", "patient_id", "field").agg(
        count("*").alias("answers"),
        count_distinct("value").alias("distinct_values"),
        min_by("value", sort_key).alias("earliest_value"),
        max_by("value", sort_key).alias("latest_value"),
    )
    return summary.filter("distinct_values > 1")


def relink_unknown_ids(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Link responses with unknown ids to a patient where NHS number and birth date match uniquely.

    Candidates are aggregated per join key first, so placeholder numbers cause no fan-out.
    """
    joined = join_records_to_patients(records, get_snapshot_patients(snapshots))
    unknown = joined.filter(has_all_fields()).filter(
        "batch_date is not null and is_known is null"
    )
    join_keys = ["nhs_no", "birth_date", "batch_date"]
    unmatched = unknown.select(
        *RESPONSE_ORDER,
        col("patient_id").alias("received_id"),
        col("traced_nhs_no").alias("nhs_no"),
        repair_date("traced_birth_date").alias("birth_date"),
        "batch_date",
    )
    candidates = snapshots.groupBy(*join_keys).agg(
        count_distinct("patient_id").alias("holders"),
        F.min("patient_id").alias("holder"),
    )
    return join_skewed(unmatched, candidates, join_keys, "left").selectExpr(
        "batch_date",
        *RESPONSE_ORDER,
        "received_id",
        "coalesce(holders, 0) as candidates",
        "if(holders = 1, holder, null) as patient_id",
    )


def _find_duplicate_files(records: DataFrame) -> DataFrame:
    """Find files with the same records, in the same order, as a file whose name sorts earlier.

    A cheap order-independent checksum selects candidate files. Only their records are then numbered
    and hashed with SHA-256, with the record number included in each hash.
    """
    checksums = stage(
        records.groupBy("file_name").agg(
            expr("xxhash64(count(*), bit_xor(xxhash64(line))) as checksum")
        )
    )
    shared_checksums = checksums.groupBy("checksum").count().filter("count > 1")
    candidates = stage(
        join_skewed(checksums, shared_checksums, ["checksum"]).select("file_name")
    )
    candidate_records = records.join(candidates, "file_name").select(
        *RESPONSE_ORDER, "line"
    )
    numbered = number_rows(
        candidate_records, ["line_no"], "record_no", per=["file_name"]
    )
    xor_exprs = (
        f"bit_xor(bigint(conv(substr(digest, {pos}, 15), 16, 10)))"
        for pos in (1, 16, 31, 46)
    )
    fingerprints = (
        numbered.selectExpr(
            "file_name", "sha2(concat(record_no, ':', line), 256) as digest"
        )
        .groupBy("file_name")
        .agg(expr(f"array({', '.join(xor_exprs)}) as content"))
    )
    originals = fingerprints.groupBy("content").agg(F.min("file_name").alias("copy_of"))
    duplicates = join_skewed(fingerprints, originals, ["content"]).filter(
        "copy_of < file_name"
    )
    return duplicates.select("file_name", "copy_of")
