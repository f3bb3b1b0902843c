"""Triage of findings: classify the likely cause of each and prioritize them for review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnotnull,
    left,
    regexp_replace,
    upper,
    when,
)

from rollcall.files.scratch import stage
from rollcall.functions.dates import DAY, MONTH_DAY, try_parse_date
from rollcall.functions.text import is_one_edit_apart, upper_or_empty, remove_chars
from rollcall.layouts import DATE_FIELDS, NAME_FIELDS, RESPONSE_ORDER
from rollcall.operators.deaths import select_backfill_candidates
from rollcall.operators.extract import filter_dated_addresses
from rollcall.operators.findings import (
    COMPARISONS,
    DIFFERENT,
    apply_rules,
    get_discrepancy_rules,
    get_category_rules,
)
from rollcall.operators.joins import join_skewed
from rollcall.operators.ordering import top_per_key
from rollcall.settings import DEFAULTS, Settings

MAX_NAME_EDIT_DISTANCE = 2

_RECORD_KEY = ("batch_date", *RESPONSE_ORDER, "patient_id")


def classify_field_differences(matched_df: DataFrame) -> DataFrame:
    """Assign the most benign cause to each identifier, date, gender or postcode mismatch."""
    rules = [
        rule
        for category in COMPARISONS
        for rule in get_category_rules(category, DIFFERENT)
    ]
    category = col("category")
    registry = col("registry_value")
    traced = col("traced_value")
    is_date = category.isin(*DATE_FIELDS)
    imputed = expr("if(category = 'birth_date', birth_date_filled, death_date_filled)")
    known_length = when(imputed == MONTH_DAY, len("YYYY")).when(
        imputed == DAY, len("YYYY-MM")
    )
    swapped_date = regexp_replace(traced, "-([0-9]{2})-([0-9]{2})", "-$2-$1")
    cause = (
        when(_normalize_text(registry, " ") == _normalize_text(traced, " "), "format")
        .when(is_date & try_parse_date(traced).isNull(), "bad_date")
        .when(
            is_date & registry.startswith(left(traced, known_length)), "incomplete_date"
        )
        .when(is_date & (swapped_date == registry), "day_month_swap")
        .when((category != "gender") & is_one_edit_apart(registry, traced), "one_slip")
        .otherwise("other")
    )
    differences_df = apply_rules(matched_df, rules)
    return differences_df.select(
        *_RECORD_KEY, category, registry, traced, cause.alias("cause")
    )


def classify_name_differences(matched_df: DataFrame) -> DataFrame:
    """Classify name mismatches and compute edit distances where both traced names are present."""
    columns = [
        f"{side}{name}"
        for side in ("", "traced_", "traced_alias_")
        for name in NAME_FIELDS
    ]
    mismatches_df = (
        matched_df.filter(
            "traced_first_name is not null and traced_last_name is not null"
        )
        .withColumns({column: upper_or_empty(column) for column in columns})
        .filter("first_name <> traced_first_name or last_name <> traced_last_name")
    )
    distances = {
        "first_distance": expr("bigint(levenshtein(first_name, traced_first_name))"),
        "last_distance": expr("bigint(levenshtein(last_name, traced_last_name))"),
    }
    verdict = f"""
        case
            when first_name = '' or last_name = '' then 'registry_blank'
            when first_name = traced_last_name and last_name = traced_first_name then 'swapped'
            when first_name in (traced_first_name, traced_alias_first_name)
                and last_name in (traced_last_name, traced_alias_last_name) then 'alias'
            when greatest(first_distance, last_distance) <= {MAX_NAME_EDIT_DISTANCE} then 'near'
            else 'other'
        end as verdict
    """
    return mismatches_df.withColumns(distances).selectExpr(
        *_RECORD_KEY, *distances, verdict
    )


def classify_postcode_differences(
    matched_df: DataFrame, addresses_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Use the patient's address history to determine which side of a postcode mismatch is stale.

    Lookups are deduplicated by patient, postcode and batch before joining the history. This avoids
    join fan-out for patients with many responses and many addresses.
    """
    (mismatch_rule,) = get_category_rules("postcode", DIFFERENT)
    normalized_postcode = _normalize_text("traced_postcode", " ,")
    differences_df = stage(
        matched_df.filter(mismatch_rule.fires).select(
            *_RECORD_KEY,
            "traced_postcode",
            normalized_postcode.alias("place"),
            (_normalize_text("postcode", " ,") == normalized_postcode).alias(
                "is_alike"
            ),
        )
    )
    history_df = (
        filter_dated_addresses(addresses_df, settings)
        .filter("postcode <> ''")
        .select(
            col("patient_id").cast("string"),
            _normalize_text("postcode", " ,").alias("place"),
            "modified_date",
        )
    )
    keys = ["patient_id", "place", "batch_date"]
    seen_dates_df = (
        join_skewed(
            history_df, differences_df.select(*keys).distinct(), ["patient_id", "place"]
        )
        .withColumn("is_later", expr("date(modified_date) > batch_date"))
        .groupBy(*keys)
        .agg(
            expr("max(modified_date) filter (where not is_later) as seen_before"),
            expr("min(modified_date) filter (where is_later) as seen_after"),
        )
    )
    verdict = (
        when(col("is_alike"), "format")
        .when(isnotnull("seen_after"), "registry_behind")
        .when(isnotnull("seen_before"), "service_behind")
        .otherwise("never_recorded")
    )
    return join_skewed(differences_df, seen_dates_df, keys, "left").select(
        *_RECORD_KEY,
        "traced_postcode",
        "seen_before",
        "seen_after",
        verdict.alias("verdict"),
    )


def find_changes_needing_review(
    changes_df: DataFrame, demographics_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date of death changes that need manual review before being backfilled.

    ``doubt`` is the first reason that applies: the date is after the response was received
    (``in_future``) or before a recorded birth (``before_birth``), it would overwrite another date
    entered since the snapshot (``overwrites``), or it was imputed from a partial date
    (``inexact``).
    """
    registry_df = (
        select_backfill_candidates(demographics_df, settings)
        .groupBy("patient_id")
        .agg(
            expr("max(date_of_birth) as born"),
            expr("min(date_of_death) as first_entered"),
            expr("max(date_of_death) as last_entered"),
        )
    )
    issue = """
        case
            when date_of_death > date(received_at) then 'in_future'
            when date_of_death < born then 'before_birth'
            when date_of_death <> first_entered or date_of_death <> last_entered then 'overwrites'
            when filled is not null then 'inexact'
        end as doubt
    """
    df = changes_df.join(registry_df, "patient_id").selectExpr(
        *_RECORD_KEY, "date_of_death", issue
    )
    return df.filter("doubt is not null")


def build_worklists(matched_df: DataFrame, top_n: int = 25) -> DataFrame:
    """Return each hospital's ``top_n`` patients in a batch by number of discrepancy categories."""
    patients_df = (
        apply_rules(matched_df, get_discrepancy_rules())
        .groupBy("patient_id", "hospital")
        .agg(expr("array_sort(collect_set(category)) as flagged"))
        .selectExpr(
            "hospital",
            "patient_id",
            "bigint(size(flagged)) as category_count",
            "array_join(flagged, ',') as categories",
        )
    )
    order_by = [desc("category_count"), "patient_id"]
    ranked_df = top_per_key(patients_df, ["hospital"], order_by, top_n, "place")
    return ranked_df.select(
        "hospital", "place", "patient_id", "category_count", "categories"
    )


def draw_audit_sample(matched_df: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Draw a weighted sample of flagged patients, stratified by batch and category.

    Patients are selected in hash order, so the sample is reproducible and cannot be
    manipulated.
    """
    stratum_keys = ["batch_date", "category"]
    flagged_df = apply_rules(matched_df, get_discrepancy_rules())
    population_df = stage(flagged_df.select(*stratum_keys, "patient_id").distinct())
    sort_hash = expr(
        "sha2(concat_ws('|', string(batch_date), category, patient_id), 256)"
    )
    sample_df = top_per_key(
        population_df, stratum_keys, [sort_hash], per_stratum, "draw"
    )
    sizes_df = population_df.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = expr(f"stratum_size / least(stratum_size, {per_stratum})")
    return sample_df.join(sizes_df, stratum_keys).withColumn("weight", weight)


def _normalize_text(text: Column | str, ignored_chars: str) -> Column:
    return remove_chars(upper(text), ignored_chars)
