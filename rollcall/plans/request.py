"""First pipeline stage: snapshot the registry and send a request to the lookup service.

A batch is logged only after its request reaches the inbox, so the log never lists an undelivered
batch. ``resume`` recovers from the opposite case, where a run stops before writing its log entry.
"""

from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame

from rollcall.layouts import Layout
from rollcall.operators.batches import latest_batch, list_sent_batches
from rollcall.operators.extract import build_extract
from rollcall.operators.ordering import repartition_before_sort, number_rows
from rollcall.operators.requests import (
    find_changed_patients,
    select_request_fields,
    find_untraced_patients,
)
from rollcall.operators.responses import parse_responses
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.exchange import BatchSource, Exchange
from rollcall.sources.inbox import Request
from rollcall.tables import Registry


@dataclass(frozen=True)
class RequestJob:
    """Sends requests through an exchange, using its inbox's layout.

    Methods that take ``history`` read previous batches from it. It can be the exchange itself or
    an archive of the exchange.
    """

    exchange: Exchange
    settings: Settings = DEFAULTS

    def run(self, registry: Registry, request: Request) -> None:
        """Snapshot the cohort and send a full request. A rerun overwrites that day's snapshot.

        The request is built from the saved snapshot files, so responses are compared with exactly
        the data that was sent.
        """
        snapshot = self._save_snapshot(registry, request.batch_date)
        request_rows = select_request_fields(
            snapshot, "line_no as ordinal", layout=self._layout
        )
        self.exchange.inbox.deliver(
            request, request_rows, self.settings.rows_per_request_file
        )
        self.exchange.log.append(request.name)

    def run_incremental(
        self, registry: Registry, request: Request, history: BatchSource
    ) -> DataFrame:
        """Snapshot the cohort and request only patients added or changed since the latest batch.

        Returns the requested rows with the reason for each.
        """
        previous_snapshot = history.snapshot_of(latest_batch(history.run_log()))
        snapshot = self._save_snapshot(registry, request.batch_date)
        changed = find_changed_patients(snapshot, previous_snapshot, self._layout)
        requested = self._deliver_selection(request, changed)
        self.exchange.log.append(request.name)
        return requested

    def retrace(self, request_number: int, history: BatchSource) -> DataFrame:
        """Retry lookups for patients in the latest batch who had no response or were not found.

        Patients skipped by an incremental request were never submitted and are not retried. The
        request reuses the batch's name, so its responses are grouped with the rest of that batch.
        Returns the requested rows with the reason for each.
        """
        batch_date = latest_batch(history.run_log())
        records = parse_responses(history.responses_to(batch_date), self._layout)
        requested = self.exchange.inbox.asked_about(
            history.snapshot_of(batch_date), batch_date
        )
        untraced = find_untraced_patients(requested, records, self._layout)
        if batch_date is None:
            return untraced
        return self._deliver_selection(Request(request_number, batch_date), untraced)

    def resume(self, first_number: int, history: BatchSource) -> list[Request]:
        """Send and log each saved batch missing from the log, and return the logged requests."""
        requests = self.outstanding(first_number, history)
        for request in requests:
            self.deliver_once(request, history)
            self.exchange.log.append(request.name)
        return requests

    def outstanding(self, first_number: int, history: BatchSource) -> list[Request]:
        """Return the pending request for each unsent batch, oldest first.

        Request numbers assigned by an interrupted run are reused; other batches get unused numbers.
        """
        unsent_dates = set(history.saved_batches()) - set(
            list_sent_batches(self.exchange.run_log())
        )
        prepared = self.exchange.inbox.prepared_requests()
        prepared_by_date = {request.batch_date: request for request in prepared}
        unused_numbers = count(
            max([first_number, *(request.number + 1 for request in prepared)])
        )
        return [
            prepared_by_date.get(day) or Request(next(unused_numbers), day)
            for day in sorted(unsent_dates)
        ]

    def deliver_once(self, request: Request, history: BatchSource) -> None:
        """Deliver a saved batch's request idempotently, skipping steps that already completed."""
        inbox = self.exchange.inbox
        if request not in inbox.prepared_requests():
            snapshot = history.snapshot_of(request.batch_date)
            request_rows = select_request_fields(
                snapshot, "line_no", layout=self._layout
            )
            numbered = number_rows(request_rows, ["line_no"], "ordinal")
            inbox.prepare(request, numbered, self.settings.rows_per_request_file)
        inbox.release(request)

    @property
    def _layout(self) -> Layout:
        return self.exchange.inbox.layout

    def _save_snapshot(self, registry: Registry, batch_date: date) -> DataFrame:
        self.exchange.snapshots.save(build_extract(registry, self.settings), batch_date)
        return self.exchange.snapshots.read(batch_date)

    def _deliver_selection(self, request: Request, df: DataFrame) -> DataFrame:
        sort_cols = list(self._layout.request)
        numbered = number_rows(
            repartition_before_sort(df, sort_cols), sort_cols, "ordinal"
        )
        rows_per_file = self.settings.rows_per_request_file
        self.exchange.inbox.deliver(request, numbered, rows_per_file, is_selection=True)
        return numbered.drop("ordinal")
