"""Streaming jobs that process rows appended to the registry."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rollcall.files.paths import SharedPath
from rollcall.files.scratch import checkpoint
from rollcall.functions.text import blank_to_null
from rollcall.operators import extract
from rollcall.operators.extract import is_manual
from rollcall.operators.joins import broadcast_if_small, join_skewed
from rollcall.operators.ordering import max_rows_per_key_salted
from rollcall.settings import DEFAULTS, Settings
from rollcall.streaming.job import StreamJob
from rollcall.streaming.tables import (
    COMPACTION_INTERVAL,
    append_concurrently,
    newest_revisions,
)


class LatestPostcodes(StreamJob):
    """Maintains each patient's latest manually entered postcodes in ``postcodes``, including ties.

    Rows are ranked by ``modified_date``, not arrival time, so a late-arriving old address never
    overwrites a newer one.
    """

    inputs = ("patient_addresses",)

    def __init__(self, home: SharedPath, settings: Settings = DEFAULTS) -> None:
        super().__init__(home, settings)
        self.postcodes = self._patient_table("postcodes", self._keep_latest)

    def apply(self, delivery_id: str, addresses_df: DataFrame) -> None:
        """Append each patient's latest postcodes from the micro-batch."""
        postcodes_df = extract.filter_dated_addresses(
            addresses_df, self.settings
        ).withColumns({"postcode": blank_to_null("postcode"), "row_count": lit(1)})
        self.postcodes.add(delivery_id, self._keep_latest(postcodes_df))

    @staticmethod
    def _keep_latest(postcodes_df: DataFrame) -> DataFrame:
        counts_df = postcodes_df.groupBy("patient_id", "postcode", "modified_date").agg(
            F.sum("row_count").alias("row_count")
        )
        return max_rows_per_key_salted(counts_df, ["patient_id"], "modified_date")


class LiveExtract(StreamJob):
    """Maintains the extract for a fixed cohort, so that a request can be generated at any time.

    Incoming rows are reduced to the few per patient that can still affect the extract, then stored.
    After each micro-batch, the extract rows of the affected patients are recomputed from their
    state buckets and upserted.
    """

    inputs = ("patient_numbers", "patient_demographics", "patient_addresses")

    def __init__(
        self,
        home: SharedPath,
        cohort: DataFrame,
        care_groups: DataFrame,
        settings: Settings = DEFAULTS,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        super().__init__(home, settings)
        self.cohort = cohort
        self.members = self._patient_table("cohort")
        self.care_groups = care_groups
        merge_fns = (self._thin_numbers, self._thin_demographics, self._thin_addresses)
        self.kept = [
            self._patient_table(*spec, fold_every)
            for spec in zip(self.inputs, merge_fns)
        ]
        self.rows = self._patient_table("extract", newest_revisions, fold_every)

    def apply(
        self,
        delivery_id: str,
        numbers_df: DataFrame,
        demographics_df: DataFrame,
        addresses_df: DataFrame,
    ) -> None:
        """Store the micro-batch and recompute affected patients, or all of them on initial load."""
        manual_df = demographics_df.filter(is_manual(self.settings))
        reduced_dfs = (
            self._thin_numbers(numbers_df),
            self._thin_demographics(
                manual_df.drop("modified_user_id", "modified_date")
            ),
            self._thin_addresses(
                extract.filter_dated_addresses(addresses_df, self.settings)
            ),
        )
        self.members.add("cohort", self.cohort)
        append_concurrently(delivery_id, *zip(self.kept, reduced_dfs))
        revision = self.rows.deliveries()
        if revision == 0:
            patients_df = self.members.read()
            state_dfs = [table.read_unmerged() for table in self.kept]
        else:
            id_dfs = (
                df.select("patient_id")
                for df in (numbers_df, demographics_df, addresses_df)
            )
            affected_ids_df = checkpoint(reduce(DataFrame.union, id_dfs).distinct())
            buckets = self.members.buckets_of(affected_ids_df)
            join_keys_df = broadcast_if_small(affected_ids_df)
            patients_df, *state_dfs = (
                join_skewed(table.read_unmerged(buckets), join_keys_df, ["patient_id"])
                for table in (self.members, *self.kept)
            )
        details_df = extract.build_patient_details(
            patients_df, *state_dfs, self.care_groups, self.settings
        )
        updates_df = extract.strip_commas(details_df).withColumn(
            "revision", lit(revision)
        )
        self.rows.add(delivery_id, updates_df)

    def current(self) -> DataFrame:
        """Return the current extract."""
        return self.rows.read().drop("revision")

    def _thin_numbers(self, numbers_df: DataFrame) -> DataFrame:
        """Deduplicate numbers. All but manual national numbers keep only issuer and latest date."""
        is_national = col("number_group_id").isin(
            *self.settings.national_groups.values()
        )
        is_manual_national = is_national & is_manual(self.settings)
        masked_cols = {
            name: when(is_manual_national, col(name))
            for name in ("number", "source_type")
        }
        grouped = numbers_df.withColumns(masked_cols).groupBy(
            "patient_id", *masked_cols, "number_group_id"
        )
        return grouped.agg(extract.latest_created_date())

    @staticmethod
    def _thin_demographics(demographics_df: DataFrame) -> DataFrame:
        return demographics_df.distinct()

    @staticmethod
    def _thin_addresses(addresses_df: DataFrame) -> DataFrame:
        return max_rows_per_key_salted(
            addresses_df.distinct(), ["patient_id"], "modified_date"
        )
