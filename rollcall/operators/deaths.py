"""Detect dates of death returned by the service but missing from the registry, and backfill them."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from rollcall.functions.dates import time_literal, try_parse_date
from rollcall.layouts import RESPONSE_ORDER
from rollcall.operators.extract import is_manual
from rollcall.operators.findings import MISSING, get_category_rules
from rollcall.operators.joins import join_skewed
from rollcall.operators.matching import PATIENT_BATCH_KEYS
from rollcall.operators.ordering import last_per_key
from rollcall.settings import DEFAULTS, Settings


def death_notices(matched: DataFrame) -> DataFrame:
    """Return the responses with a date of death that is missing from the snapshot.

    ``date_of_death`` is null if the text is not a valid date. Autofilled dates are treated like
    exact ones; callers can use ``filled`` to exclude them.
    """
    (missing_rule,) = get_category_rules("death_date", MISSING)
    return matched.filter(missing_rule.fires).select(
        "batch_date",
        *RESPONSE_ORDER,
        "received_at",
        "patient_id",
        "hospital",
        col("traced_death_date").alias("traced_value"),
        col("death_date_filled").alias("filled"),
        try_parse_date("traced_death_date").alias("date_of_death"),
    )


def chosen_changes(notices: DataFrame) -> DataFrame:
    """Return one change per patient and batch: the last notice with a valid date."""
    return last_per_key(
        notices.filter("date_of_death is not null"), PATIENT_BATCH_KEYS, RESPONSE_ORDER
    )


def filter_unusable_notices(notices: DataFrame) -> DataFrame:
    """Return the notices whose date cannot be backfilled and needs manual review."""
    return notices.filter("date_of_death is null")


def flag_records(rows: DataFrame, selected: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` marking rows whose response record appears in ``selected``."""
    flags = selected.select(*RESPONSE_ORDER, lit(True).alias(name))
    return rows.join(flags, list(RESPONSE_ORDER), "left").fillna({name: False})


def select_backfill_candidates(
    demographics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows eligible for backfill, with ids cast to string for joining to responses."""
    manual_rows = demographics.filter(is_manual(settings))
    return manual_rows.withColumn("patient_id", col("patient_id").cast("string"))


def with_changed_at(changes: DataFrame, run_time: datetime) -> DataFrame:
    """Select the columns needed to apply the changes, adding the run time as ``changed_at``."""
    return changes.select(
        "patient_id", "date_of_death", time_literal(run_time).alias("changed_at")
    )


def with_changes(
    demographics: DataFrame,
    changes: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    keep_existing: bool = False,
) -> DataFrame:
    """Return the full demographics table with the changes applied and audit columns updated.

    ``changes`` has at most one row per string ``patient_id``, with ``date_of_death`` and
    ``changed_at``. Each change updates all of the patient's manual rows, or only those with a null
    date if ``keep_existing`` is set. No rows are added or removed. The extra ``change`` column
    holds the patient's row from ``changes``, if any.
    """
    changes_by_patient = changes.selectExpr(
        "patient_id as text_id", "struct(*) as change"
    )
    keyed = demographics.withColumn("text_id", col("patient_id").cast("string"))
    should_update = is_manual(settings) & isnotnull("change.date_of_death")
    if keep_existing:
        should_update &= isnull("date_of_death")
    updates = {
        "date_of_death": col("change.date_of_death"),
        "modified_user_id": lit(settings.audit_user),
        "modified_date": col("change.changed_at"),
    }
    updated = join_skewed(keyed, changes_by_patient, ["text_id"], "left").withColumns(
        {
            name: when(should_update, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )
    return updated.drop("text_id")


def receipt(
    demographics: DataFrame, changes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``rows_updated`` and ``rows_overwritten`` (rows with a different date) to each change."""
    by_existing_date = select_backfill_candidates(demographics, settings).groupBy(
        "patient_id", col("date_of_death").alias("held")
    )
    changes_with_counts = changes.join(
        by_existing_date.count(), "patient_id", "left"
    ).fillna(0, ["count"])
    return changes_with_counts.groupBy(*changes.columns).agg(
        expr("sum(count) as rows_updated"),
        expr("sum(if(held <> date_of_death, count, 0)) as rows_overwritten"),
    )


def get_previous_backfills(
    backfilled: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the audit user's latest change per patient, in the schema ``with_changes`` expects."""
    audit_user_rows = select_backfill_candidates(backfilled, settings).filter(
        col("modified_user_id") == settings.audit_user
    )
    changes = audit_user_rows.selectExpr(
        "patient_id", "date_of_death", "modified_date as changed_at"
    ).dropna()
    return last_per_key(changes, ["patient_id"], ["changed_at", "date_of_death"])


def replay_journal(
    demographics: DataFrame, changes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the outcome of applying each change in batch order without overwriting any date.

    A patient's earliest change fills every null date in their manual rows, making later changes
    no-ops, so the replay takes a single pass regardless of the number of batches.
    """
    null_date_counts = (
        select_backfill_candidates(demographics, settings)
        .groupBy("patient_id")
        .agg(count_if(isnull("date_of_death")).alias("open_rows"))
    )
    is_earliest = col("batch_date") == F.min("batch_date").over(
        Window.partitionBy("patient_id")
    )
    rows_changed = coalesce(when(is_earliest, col("open_rows")), lit(0))
    outcome = (
        when(col("rows_changed") > 0, "applied")
        .when(isnull("open_rows"), "no_manual_row")
        .otherwise("already_set")
    )
    changes_with_counts = changes.join(
        null_date_counts, "patient_id", "left"
    ).withColumn("rows_changed", rows_changed)
    return changes_with_counts.select(
        "batch_date",
        "patient_id",
        "date_of_death",
        outcome.alias("outcome"),
        "rows_changed",
    )


def count_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row counting all rows in ``after`` and those that are new or changed."""
    combined = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    row_counts = combined.groupBy(*before.columns).agg(
        expr("count_if(sign > 0) as held"), expr("greatest(sum(sign), 0) as gained")
    )
    return row_counts.selectExpr(
        "coalesce(sum(held), 0) as row_count",
        "coalesce(sum(gained), 0) as changed_rows",
    )
