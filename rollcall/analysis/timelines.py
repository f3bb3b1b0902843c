"""Patient history and change tracking across batches.

Inputs are first reduced to one row per patient and batch. Per-patient window partitions are
therefore bounded by the number of batches, regardless of duplicate snapshot rows or responses.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_list,
    expr,
    flatten,
    isnull,
    lag,
    lead,
    sort_array,
    struct,
    when,
)

from rollcall.functions.batches import by_batch
from rollcall.functions.dates import try_parse_date
from rollcall.layouts import (
    COMPARED_FIELDS,
    DATE_FIELDS,
    RESPONSE_ORDER,
    SNAPSHOT_COLUMNS,
    TRACED_COLUMNS,
)
from rollcall.operators.deaths import select_backfill_candidates
from rollcall.operators.findings import CATEGORIES, has_discrepancy
from rollcall.operators.matching import (
    PATIENT_BATCH_KEYS,
    is_traced,
    get_last_snapshot_rows,
)
from rollcall.operators.ordering import last_per_key
from rollcall.operators.periods import build_value_periods
from rollcall.settings import DEFAULTS, Settings


def build_snapshot_change_log(
    snapshots: DataFrame, batches: Sequence[date]
) -> DataFrame:
    """Return the patients added or removed and fields edited between consecutive ``batches``."""
    next_date = by_batch(dict(pairwise(batches)), "date")
    previous_date = by_batch(dict(pairwise(reversed(batches))), "date")
    current_rows = get_last_snapshot_rows(snapshots).select(
        *PATIENT_BATCH_KEYS, struct(*SNAPSHOT_COLUMNS).alias("new")
    )
    previous_rows = current_rows.withColumnRenamed("new", "old").withColumn(
        "batch_date", next_date
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("edited")
    )
    changed = (
        current_rows.join(previous_rows, list(PATIENT_BATCH_KEYS), "full")
        .withColumns({"previous_date": previous_date, "change": change_type})
        .filter("previous_date is not null and old is distinct from new")
    )
    stack_args = ", ".join(
        f"'{field}', old.{field}, new.{field}" for field in SNAPSHOT_COLUMNS
    )
    stack_expr = (
        f"stack({len(SNAPSHOT_COLUMNS)}, {stack_args}) as (field, old_value, new_value)"
    )
    should_log = "if(change = 'edited', old_value is distinct from new_value, field = 'patient_id')"
    change_log = changed.selectExpr("*", stack_expr).filter(should_log)
    return change_log.replace("", None, ["old_value", "new_value"]).select(
        "batch_date",
        "previous_date",
        "patient_id",
        "field",
        "change",
        "old_value",
        "new_value",
    )


def found_records(matched: DataFrame) -> DataFrame:
    """Return the last traced response per patient and batch, as input for ``newest_found``."""
    traced = matched.filter(is_traced()).select(
        *PATIENT_BATCH_KEYS, *RESPONSE_ORDER, *TRACED_COLUMNS
    )
    latest = last_per_key(traced, PATIENT_BATCH_KEYS, RESPONSE_ORDER)
    return latest.withColumn("batch_dates", array("batch_date"))


def newest_found(rows: DataFrame) -> DataFrame:
    """Return the latest row per patient from ``found_records`` and this function's prior output.

    Each row retains its response's source position and all of the patient's batch dates, which
    makes merges idempotent and order-independent.
    """
    patient_window = Window.partitionBy("patient_id").orderBy(
        "batch_date", *RESPONSE_ORDER
    )
    with_history = rows.withColumns(
        {
            "batch_dates": collect_list("batch_dates").over(patient_window),
            "superseded_on": lead("batch_date").over(patient_window),
        }
    )
    latest = with_history.filter("superseded_on is null").drop("superseded_on")
    all_dates = sort_array(array_distinct(flatten("batch_dates")))
    return latest.withColumn("batch_dates", all_dates)


def master_view(master: DataFrame) -> DataFrame:
    """Return the master table's reporting view: each patient's batch range and latest response."""
    return master.selectExpr(
        "patient_id",
        "array_min(batch_dates) as first_batch",
        "batch_date as last_batch",
        "bigint(size(batch_dates)) as batches",
        *TRACED_COLUMNS,
    )


def postcodes_given(matched: DataFrame) -> DataFrame:
    """Select the traced postcode from every response that has one."""
    with_postcode = matched.filter("traced_postcode is not null")
    return with_postcode.select(*PATIENT_BATCH_KEYS, *RESPONSE_ORDER, "traced_postcode")


def last_postcodes(given: DataFrame) -> DataFrame:
    """Deduplicate ``postcodes_given`` output, keeping the last row per patient and batch."""
    return last_per_key(given, PATIENT_BATCH_KEYS, RESPONSE_ORDER)


def postcode_history(last: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from ``last_postcodes``, with a new version on each change."""
    return build_value_periods(
        last.withColumn("values", array("traced_postcode"))
    ).selectExpr(
        "patient_id",
        "bigint(row_number() over (partition by patient_id order by opened)) as version",
        "value as postcode",
        "opened as valid_from",
        "closed as valid_to",
        "observations as batches",
    )


def record_checks(matched: DataFrame) -> DataFrame:
    """Return a ``found`` flag and per-category discrepancy flags for each response."""
    discrepancy_flags = (
        has_discrepancy(category).alias(category) for category in CATEGORIES
    )
    return matched.select(
        *PATIENT_BATCH_KEYS, is_traced().alias("found"), *discrepancy_flags
    )


def merge_checks(checks: DataFrame) -> DataFrame:
    """Aggregate ``record_checks`` output per patient and batch, combining flags with logical OR."""
    flags = (bool_or(flag).alias(flag) for flag in ("found", *CATEGORIES))
    return checks.groupBy(*PATIENT_BATCH_KEYS).agg(*flags)


def ledger(checks: DataFrame) -> DataFrame:
    """Return the periods of consecutive merged checks in which a category had a discrepancy.

    If any response in a batch traced the patient, discrepancies from all of that patient's
    responses in the batch are counted.
    """
    flagged_sql = ", ".join(
        f"if({category}, '{category}', null)" for category in CATEGORIES
    )
    observations = checks.filter("found").withColumn(
        "values", expr(f"array_compact(array({flagged_sql}))")
    )
    return build_value_periods(observations).withColumnsRenamed(
        {"value": "category", "observations": "checks"}
    )


def find_retracted_deaths(
    lookups: DataFrame, demographics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find death dates in ``get_successful_lookups`` that a later lookup withdrew or changed.

    ``in_registry`` indicates whether the registry contains the outdated date.
    """
    patient_window = Window.partitionBy("patient_id").orderBy("batch_date")
    transitions = lookups.select(
        *PATIENT_BATCH_KEYS,
        lag("batch_date").over(patient_window).alias("previous_date"),
        lag("traced_death_date").over(patient_window).alias("old_value"),
        col("traced_death_date").alias("new_value"),
    )
    retracted = transitions.filter(
        "old_value is not null and old_value is distinct from new_value"
    )
    registry_deaths = (
        select_backfill_candidates(demographics, settings)
        .selectExpr(
            "patient_id", "string(date_of_death) as old_value", "true as is_recorded"
        )
        .distinct()
    )
    return retracted.join(
        registry_deaths, ["patient_id", "old_value"], "left"
    ).selectExpr(
        *PATIENT_BATCH_KEYS,
        "previous_date",
        "if(new_value is null, 'withdrawn', 'redated') as change",
        "old_value",
        "new_value",
        "is_recorded is not null as in_registry",
    )


def fill_missing_fields(current_rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Fill nulls in ``extract.get_current_rows`` from the latest ``get_successful_lookups`` rows.

    Existing registry values are never overwritten, and traced dates are used only if valid.
    """
    latest_lookups = last_per_key(lookups, ["patient_id"], ["batch_date"]).withColumns(
        {
            f"traced_{field}": try_parse_date(f"traced_{field}").cast("string")
            for field in DATE_FIELDS
        }
    )
    filled_flags = (
        f"bigint({f} is null and traced_{f} is not null)" for f in COMPARED_FIELDS
    )
    return current_rows.join(latest_lookups, "patient_id", "left").selectExpr(
        "bigint(patient_id) as patient_id",
        *(f"coalesce({field}, traced_{field}) as {field}" for field in COMPARED_FIELDS),
        f"{' + '.join(filled_flags)} as filled_fields",
        "batch_date as traced_on",
    )
