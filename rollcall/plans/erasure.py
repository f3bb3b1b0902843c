"""Erase withdrawn patients from the archive while keeping the remaining data usable.

Matching deliberately favours removal. IDs are compared without surrounding spaces or leading zeros,
and responses with a corrupted ID are relinked to their patient by NHS number and birth date. Other
lines keep their text and line number, and trailer counts are adjusted so complete files stay valid.

The result is published as a new version. The input and earlier versions still contain the erased
patients, so delete them once the new version is in use.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, when

from rollcall.analysis.exchange_health import relink_unknown_ids
from rollcall.files.paths import SharedPath
from rollcall.files.scratch import stage
from rollcall.files.versions import VersionedFolder
from rollcall.functions.batches import BATCH_PREFIX
from rollcall.functions.csv_text import replace_numeric_field
from rollcall.layouts import RESPONSE_ORDER
from rollcall.operators.extract import filter_cohort_members
from rollcall.operators.joins import broadcast_if_small, join_skewed
from rollcall.operators.matching import PATIENT_BATCH_KEYS
from rollcall.operators.responses import (
    parse_trailer_counts,
    frame_lines,
    parse_fields,
    strip_header_and_trailer,
)
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.tables import table_path

ERASURE_RECEIPT_TABLE = "erasure_receipt"

_LINE_KEYS = list(RESPONSE_ORDER)
_SOURCE_KEYS = ["table_name", "source_name"]
_SOURCE_NAME_EXPRS = {
    "audit_snapshots": f"concat('{BATCH_PREFIX}', string(batch_date))",
    "response_lines": "file_name",
}


def erase_withdrawn(
    archive: Archive,
    group_patients: DataFrame,
    folder: SharedPath,
    settings: Settings = DEFAULTS,
) -> SharedPath:
    """Publish snapshots and responses without withdrawn patients, plus a receipt, in one commit.

    A patient is withdrawn if they appear in a snapshot but in no cohort group. Returns the version
    folder, which can be passed to ``Archive``. Rerunning on that output changes neither table.
    """
    snapshots = archive.snapshots()
    lines = archive.response_lines()
    keyed_snapshots = snapshots.withColumn("patient", _normalise_id("patient_id"))
    members = filter_cohort_members(group_patients, settings).select(
        _normalise_id("string(patient_id)")
    )
    non_members = (
        keyed_snapshots.select("patient")
        .distinct()
        .join(members.distinct(), "patient", "left_anti")
    )
    withdrawn = broadcast_if_small(stage(non_members))

    framed = frame_lines(lines)
    keyed_records = _resolve_record_patients(
        parse_fields(strip_header_and_trailer(framed), settings.layout), snapshots
    )
    removed = {
        "audit_snapshots": join_skewed(
            keyed_snapshots, withdrawn, ["patient"], "left_semi"
        ),
        "response_lines": stage(
            join_skewed(keyed_records, withdrawn, ["patient"], "left_semi")
        ),
    }
    retained = {
        "audit_snapshots": join_skewed(
            keyed_snapshots, withdrawn, ["patient"], "left_anti"
        ).drop("patient"),
        "response_lines": _remove_records(
            lines, removed["response_lines"], parse_trailer_counts(framed)
        ),
    }
    with VersionedFolder(folder).publish() as version:
        writes = [
            partial(retained[name].write.parquet, table_path(version.uri, name))
            for name in retained
        ]
        run_concurrently(folder.spark, writes)
        receipt = _receipt(removed, Archive(folder.spark, version.uri))
        receipt.write.parquet(table_path(version.uri, ERASURE_RECEIPT_TABLE))
    return version


def _normalise_id(text: str) -> Column:
    """Strip surrounding spaces, then leading zeros. Empty IDs become null and match no patient."""
    return expr(f"nullif(trim(leading '0' from trim({text})), '') as patient")


def _resolve_record_patients(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Resolve the normalised ``patient`` ID of each record, including incomplete records."""
    linkage_columns = ["is_full", "traced_nhs_no", "traced_birth_date"]
    records = stage(records.select(*_LINE_KEYS, *PATIENT_BATCH_KEYS, *linkage_columns))
    links = relink_unknown_ids(records, snapshots).selectExpr(
        *_LINE_KEYS, "patient_id as relinked"
    )
    resolved_id = _normalise_id("coalesce(relinked, patient_id)")
    return records.join(links, _LINE_KEYS, "left").select(*_LINE_KEYS, resolved_id)


def _remove_records(
    lines: DataFrame, records: DataFrame, trailers: DataFrame
) -> DataFrame:
    """Remove ``records`` from ``lines`` and decrement each file's trailer count to match."""
    removed_counts = records.groupBy("file_name").count()
    trailer_updates = trailers.filter("declared_records > 0").join(
        removed_counts, "file_name"
    )
    remaining_expr = "greatest(declared_records - count, 0) as remaining"
    trailer_updates = stage(trailer_updates.selectExpr(*_LINE_KEYS, remaining_expr))
    retained = lines.join(
        broadcast_if_small(records.select(_LINE_KEYS)), _LINE_KEYS, "left_anti"
    )
    updated_line = when(
        isnotnull("remaining"), replace_numeric_field("line", 2, col("remaining"))
    )
    joined = retained.join(broadcast_if_small(trailer_updates), _LINE_KEYS, "left")
    return joined.withColumn("line", updated_line.otherwise(col("line"))).select(
        lines.columns
    )


def _receipt(removed: dict[str, DataFrame], output_archive: Archive) -> DataFrame:
    """Count the rows removed and the rows remaining in the output, per snapshot and response file."""

    def union_with_source(tables: dict[str, DataFrame], *columns: str) -> DataFrame:
        first, second = (
            df.selectExpr(f"'{name}'", _SOURCE_NAME_EXPRS[name], *columns).toDF(
                *_SOURCE_KEYS, *columns
            )
            for name, df in tables.items()
        )
        return first.union(second)

    retained = {
        "audit_snapshots": output_archive.snapshots(),
        "response_lines": output_archive.response_lines(),
    }
    retained_counts = (
        union_with_source(retained)
        .groupBy(_SOURCE_KEYS)
        .agg(count("*").alias("rows_kept"))
    )
    removed_counts = (
        union_with_source(removed, "patient")
        .groupBy(_SOURCE_KEYS)
        .agg(
            count("*").alias("rows_removed"),
            count_distinct("patient").alias("patients_removed"),
        )
    )
    trailer_counts = parse_trailer_counts(
        frame_lines(output_archive.response_lines())
    ).selectExpr(
        "'response_lines' as table_name", "file_name as source_name", "declared_records"
    )
    counts = (
        retained_counts.join(removed_counts, _SOURCE_KEYS, "full")
        .fillna(0)
        .join(trailer_counts, _SOURCE_KEYS, "left")
    )
    count_columns = [
        "rows_removed",
        "rows_kept",
        "patients_removed",
        "declared_records",
    ]
    return counts.select(*_SOURCE_KEYS, *count_columns)
