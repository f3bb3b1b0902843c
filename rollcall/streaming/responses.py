"""Streaming jobs that process the service's response files as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    expr,
    isnull,
    lit,
    struct,
    window,
)

from rollcall.files.paths import SharedPath
from rollcall.files.scratch import checkpoint
from rollcall.functions.batches import in_batches
from rollcall.functions.dates import time_literal
from rollcall.layouts import RESPONSE_ORDER, RESPONSE_POSITIONS
from rollcall.operators import deaths, matching
from rollcall.operators.batches import list_sent_batches
from rollcall.operators.findings import FINDING_COLUMNS, apply_rules
from rollcall.operators.joins import broadcast_if_small
from rollcall.operators.matching import PATIENT_BATCH_KEYS, is_traced
from rollcall.operators.ordering import last_per_key
from rollcall.operators.responses import has_all_fields, parse_responses
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.exchange import BatchSource
from rollcall.streaming.job import StreamJob
from rollcall.streaming.snapshots import SnapshotIndex
from rollcall.streaming.tables import (
    IncrementalTable,
    append_concurrently,
    newest_revisions,
)

WINDOW_DURATION = "7 days"
SLIDE_DURATION = "1 day"
RESPONSE_DEADLINE_DAYS = 7

_ARRIVAL_COLUMNS = (*RESPONSE_ORDER, "batch_date", "received_at")


class ResponseIngest(StreamJob):
    """Writes parsed complete records to ``landed`` and raw incomplete ones to ``quarantined``."""

    inputs = ("response_lines",)

    def __init__(self, home: SharedPath, settings: Settings = DEFAULTS) -> None:
        super().__init__(home, settings)
        self.landed = IncrementalTable(home / "landed")
        self.quarantined = IncrementalTable(home / "quarantined")

    def apply(self, delivery_id: str, lines_df: DataFrame) -> None:
        """Parse the micro-batch and append each record to ``landed`` or ``quarantined``."""
        records_df = parse_responses(lines_df, self.settings.layout)
        complete_df = records_df.filter(has_all_fields()).select(
            *_ARRIVAL_COLUMNS, *RESPONSE_POSITIONS
        )
        incomplete_df = records_df.filter(~has_all_fields()).select(
            *_ARRIVAL_COLUMNS, "field_count", "line"
        )
        append_concurrently(
            delivery_id, (self.landed, complete_df), (self.quarantined, incomplete_df)
        )

    def records(self) -> DataFrame:
        """Return all ingested records with their ``status``; quarantined ones have null fields."""
        landed_df = self.landed.read().selectExpr(
            *_ARRIVAL_COLUMNS, "'landed' as status", *RESPONSE_POSITIONS
        )
        quarantined_df = self.quarantined.read().selectExpr(
            *_ARRIVAL_COLUMNS, "'quarantined' as status"
        )
        return landed_df.unionByName(quarantined_df, allowMissingColumns=True)


class LiveReconciliation(StreamJob):
    """Reconciles each response against its batch's snapshot, however late it arrives.

    Stores all findings in ``findings``, their counts by hospital and kind in ``tally``, and
    unmatched records in ``quarantine``.
    """

    inputs = ("response_lines",)

    def __init__(
        self, home: SharedPath, batch_source: BatchSource, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(home, settings)
        self.snapshots = SnapshotIndex(home / "snapshots", batch_source, settings)
        self.findings = IncrementalTable(home / "findings")
        self.tally = IncrementalTable(home / "tally", self._add_up, fold_every=1)
        self.quarantine = IncrementalTable(home / "quarantine")

    def apply(self, delivery_id: str, lines_df: DataFrame) -> None:
        """Join the micro-batch to its snapshots once and reuse the result for all three tables."""
        joined_df = checkpoint(self.snapshots.pair(lines_df))
        findings_df = apply_rules(matching.filter_accepted(joined_df)).select(
            *FINDING_COLUMNS, "received_at"
        )
        counts_df = findings_df.selectExpr(
            "*", "1L as findings", "received_at as last_received_at"
        )
        append_concurrently(
            delivery_id,
            (self.findings, findings_df),
            (self.tally, self._add_up(counts_df)),
            (self.quarantine, matching.filter_rejected(joined_df)),
        )

    @staticmethod
    def _add_up(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("batch_date", "hospital", "category", "kind").agg(
            F.sum("findings").alias("findings"),
            F.max("last_received_at").alias("last_received_at"),
        )


class LiveDeathBackfill(StreamJob):
    """Backfills missing dates of death from the latest response into a copy of the demographics.

    Each response writes a new revision of the patient's rows, ordered by the response's batch, file
    and line number. A later response therefore corrects an earlier backfill, while a late file from
    an old batch cannot revert it. Dates already in the registry are never overwritten.
    """

    inputs = ("response_lines",)
    _REVISION = (
        "struct<batch_date: date, file_name: string, line_no: bigint, delivery: string>"
    )

    def __init__(
        self,
        home: SharedPath,
        batch_source: BatchSource,
        demographics: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(home, settings)
        self.snapshots = SnapshotIndex(home / "snapshots", batch_source, settings)
        self.original = demographics
        self.copy = self._patient_table("patient_demographics", newest_revisions)

    def apply(self, delivery_id: str, lines_df: DataFrame) -> None:
        """Upsert the rows of patients whose death is reported in the micro-batch."""
        original_df = self.original.withColumn("was_undated", isnull("date_of_death"))
        self.copy.add(
            "original",
            original_df.withColumn("revision", lit(None).cast(self._REVISION)),
        )

        notices_df = deaths.death_notices(
            matching.filter_accepted(self.snapshots.pair(lines_df))
        )
        order_cols = ["batch_date", *RESPONSE_ORDER]
        latest_df = last_per_key(
            notices_df.filter("date_of_death is not null"), ["patient_id"], order_cols
        )
        changes_df = latest_df.select(
            "patient_id",
            "date_of_death",
            col("received_at").alias("changed_at"),
            struct(*order_cols, lit(delivery_id))
            .cast(self._REVISION)
            .alias("revision"),
        )
        changes_df = broadcast_if_small(checkpoint(changes_df))
        current_df = self.copy.read(self.copy.buckets_of(changes_df))
        reset_df = current_df.withColumn(
            "date_of_death", expr("if(was_undated, null, date_of_death)")
        )
        revised_df = deaths.with_changes(
            reset_df, changes_df, self.settings, keep_existing=True
        )
        updates_df = revised_df.filter("change is not null").select(
            *original_df.columns, "change.revision"
        )
        self.copy.add(delivery_id, updates_df)

    def demographics(self) -> DataFrame:
        """Return the full current demographics table."""
        return self.copy.read().select(*self.original.columns)

    def backfilled(self) -> DataFrame:
        """Return the rows whose date of death was backfilled from a response."""
        backfilled_df = self.copy.read().filter(
            "was_undated and date_of_death is not null"
        )
        return backfilled_df.select(*self.original.columns)


class ResponseDeduplication(StreamJob):
    """Deduplicates each batch's lines into ``answers``, keeping the earliest and a copy count."""

    inputs = ("response_lines",)

    def __init__(self, home: SharedPath, settings: Settings = DEFAULTS) -> None:
        super().__init__(home, settings)
        self.answers = self._patient_table("answers", self._keep_first)

    def apply(self, delivery_id: str, lines_df: DataFrame) -> None:
        """Deduplicate and append the micro-batch's complete records."""
        complete_df = parse_responses(lines_df, self.settings.layout).filter(
            has_all_fields()
        )
        records_df = complete_df.filter("batch_date is not null")
        self.answers.add(
            delivery_id, self._keep_first(records_df.withColumn("copies", lit(1)))
        )

    @staticmethod
    def _keep_first(responses_df: DataFrame) -> DataFrame:
        deduplicated_df = responses_df.groupBy("patient_id", "batch_date", "line").agg(
            F.min(struct("received_at", *RESPONSE_ORDER)).alias("first"),
            F.sum("copies").alias("copies"),
        )
        return deduplicated_df.select(
            "first.*", "batch_date", "patient_id", "copies", "line"
        )


class ArrivalCounts(StreamJob):
    """Maintains 7-day sliding counts of received, malformed and traced records in ``windows``."""

    inputs = ("response_lines",)
    _COUNTS = ("records", "short_records", "found_records")

    def __init__(self, home: SharedPath, settings: Settings = DEFAULTS) -> None:
        super().__init__(home, settings)
        self.windows = IncrementalTable(home / "windows", self._add_up, fold_every=1)

    def apply(self, delivery_id: str, lines_df: DataFrame) -> None:
        """Pre-aggregate by arrival time, so that only the counts are expanded into windows."""
        counts_df = (
            parse_responses(lines_df, self.settings.layout)
            .groupBy("received_at")
            .agg(
                count("*").alias("records"),
                count_if(~has_all_fields()).alias("short_records"),
                count_if(has_all_fields() & is_traced()).alias("found_records"),
            )
        )
        windowed_df = counts_df.withColumn(
            "window", window("received_at", WINDOW_DURATION, SLIDE_DURATION)
        )
        flattened_df = windowed_df.selectExpr(
            "*", "window.start as window_start", "window.end as window_end"
        )
        self.windows.add(delivery_id, self._add_up(flattened_df))

    @classmethod
    def _add_up(cls, counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in cls._COUNTS)
        return counts_df.groupBy("window_start", "window_end").agg(*sums)


class OverdueRequests(StreamJob):
    """Tracks overdue requests by matching sent snapshots to responses, in either arrival order.

    ``pairings`` records, per patient and batch, whether a request was made and when the first
    response arrived. It is also partitioned by batch, so a micro-batch never scans other batches.
    Each micro-batch upserts the affected requests into ``missed``; a null status means the request
    was answered on time and acts as a tombstone for any earlier row.
    """

    inputs = ("audit_snapshots", "response_lines")

    def __init__(
        self, home: SharedPath, run_log: DataFrame, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(home, settings)
        self.sent = list_sent_batches(run_log)
        self.pairings = self._patient_table("pairings", self._combine, by_batch=True)
        self.missed = self._patient_table("overdue", self._keep_standing)

    def apply(
        self, delivery_id: str, snapshots_df: DataFrame, lines_df: DataFrame
    ) -> None:
        """Store new requests and responses, then recompute the status of the affected requests."""
        requests_df = snapshots_df.selectExpr(*PATIENT_BATCH_KEYS, "true as is_asked")
        responses_df = (
            parse_responses(lines_df, self.settings.layout)
            .filter(has_all_fields())
            .dropna(subset=list(PATIENT_BATCH_KEYS))
            .selectExpr(
                *PATIENT_BATCH_KEYS,
                "false as is_asked",
                "received_at as first_received_at",
            )
        )
        events_df = checkpoint(
            self._combine(
                requests_df.unionByName(responses_df, allowMissingColumns=True)
            )
        )
        self.pairings.add(delivery_id, events_df)

        state_df = self.pairings.read_unmerged(self.pairings.buckets_of(events_df))
        affected_df = state_df.join(
            broadcast_if_small(events_df), list(PATIENT_BATCH_KEYS), "left_semi"
        )
        sent_requests_df = self._combine(affected_df).filter(
            col("is_asked") & in_batches(self.sent)
        )
        due_at = date_add("batch_date", RESPONSE_DEADLINE_DAYS).cast("timestamp_ntz")
        status_df = sent_requests_df.withColumn("due_at", due_at).selectExpr(
            "batch_date",
            "patient_id",
            "due_at",
            "first_received_at",
            "case when first_received_at is null then 'unanswered' "
            "when first_received_at >= due_at then 'late' end as status",
            f"{self.missed.deliveries()} as revision",
        )
        self.missed.add(delivery_id, status_df)

    def overdue(self, as_of: datetime | None = None) -> DataFrame:
        """Return the requests that were late or unanswered as of the last micro-batch.

        If ``as_of`` is given, requests due after it are excluded; otherwise all are returned.
        """
        overdue_df = self.missed.read().drop("revision")
        return (
            overdue_df.filter(col("due_at") <= time_literal(as_of))
            if as_of
            else overdue_df
        )

    @staticmethod
    def _combine(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*PATIENT_BATCH_KEYS).agg(
            bool_or("is_asked").alias("is_asked"),
            F.min("first_received_at").alias("first_received_at"),
        )

    @staticmethod
    def _keep_standing(status_df: DataFrame) -> DataFrame:
        return last_per_key(status_df, PATIENT_BATCH_KEYS, ["revision"]).filter(
            "status is not null"
        )
