"""Data quality checks that need only the registry and can run before any lookup is sent."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    equal_null,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rollcall.files.scratch import checkpoint
from rollcall.functions.identifiers import get_nhs_number_error
from rollcall.functions.text import as_text, blank_to_null
from rollcall.operators import extract
from rollcall.operators.extract import is_manual
from rollcall.operators.joins import broadcast_if_small, join_skewed
from rollcall.operators.matching import normalise_for_comparison
from rollcall.operators.ordering import first_per_key
from rollcall.settings import DEFAULTS, Settings
from rollcall.tables import Registry

_DEMOGRAPHIC_FIELDS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "date_of_death",
    "gender",
)

# Referenced table -> {referencing table: foreign key column}.
_FOREIGN_KEYS = {
    "patients": {
        "group_patients": "patient_id",
        "patient_numbers": "patient_id",
        "patient_demographics": "patient_id",
        "patient_addresses": "patient_id",
    },
    "care_groups": {"group_patients": "group_id", "patient_numbers": "number_group_id"},
}


def get_current_hospitals(
    numbers: DataFrame, care_groups: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each patient's current hospital (by latest hospital number) and hospital count."""
    hospital_numbers = extract.get_hospital_numbers(numbers, care_groups, settings)
    # One row per patient and hospital, so window partitions are bounded by the hospital count.
    patient_hospitals = (
        hospital_numbers.filter("patient_id is not null")
        .groupBy("patient_id", "group_id", "hospital")
        .agg(extract.latest_created_date())
    )
    with_counts = patient_hospitals.withColumn(
        "hospitals", count("*").over(Window.partitionBy("patient_id"))
    )
    return first_per_key(with_counts, ["patient_id"], extract.hospital_recency_order())


def get_membership_status(
    group_patients: DataFrame, patients: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cohort member's groups and lookup status: included, or the exclusion reason."""
    members = (
        extract.filter_cohort_members(group_patients, settings)
        .filter("patient_id is not null")
        .groupBy("patient_id")
        .agg(
            *(
                expr(f"bool_or(group_id = {g}) as in_{g}")
                for g in settings.cohort_groups
            )
        )
    )
    status = (
        when(bool_or(~col("test")), "included")
        .when(bool_or("test"), "test_patient")
        .otherwise("flag_unset")
    )
    statuses = patients.groupBy(col("id").alias("patient_id")).agg(
        status.alias("status")
    )
    return members.join(statuses, "patient_id", "left").fillna(
        {"status": "no_patient_row"}
    )


def find_join_fanout(registry: Registry, settings: Settings = DEFAULTS) -> DataFrame:
    """Find patients that fan out to multiple extract rows, with the row count of each join input.

    The joined rows are never materialised, so this is safe to run before an extract that may
    produce too many rows.
    """
    numbers = extract.get_national_numbers(registry.patient_numbers, settings)
    inputs = {
        "nhs_numbers": numbers["nhs_no"],
        "chi_numbers": numbers["chi_no"],
        "hsc_numbers": numbers["hsc_no"],
        "demographics": extract.manual_demographics(
            registry.patient_demographics, settings
        ),
        "postcodes": extract.get_latest_postcodes(registry.patient_addresses, settings),
    }
    tagged = (
        df.selectExpr("patient_id", f"'{kind}' as kind") for kind, df in inputs.items()
    )
    counts = (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("patient_id")
        .agg(*(expr(f"count_if(kind = '{kind}') as {kind}") for kind in inputs))
        .withColumn(
            "extract_rows", expr(" * ".join(f"greatest({kind}, 1)" for kind in inputs))
        )
    )
    cohort_ids = extract.cohort(registry.group_patients, registry.patients, settings)
    return counts.filter("extract_rows > 1").join(cohort_ids, "patient_id")


def find_orphaned_keys(registry: Registry) -> DataFrame:
    """Find foreign key values with no parent row, including nulls, and count the rows for each."""
    violations = (
        _find_foreign_key_violations(registry.tables, parent, keys)
        for parent, keys in _FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.unionByName, violations)


def find_invalid_nhs_numbers(
    numbers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find manually entered NHS numbers that fail validation, with the error for each."""
    manual_numbers = numbers.filter(
        is_manual(settings) & (col("number_group_id") == settings.nhs_group)
    )
    validated = manual_numbers.select(
        "patient_id",
        blank_to_null("number").alias("number"),
        get_nhs_number_error("number").alias("problem"),
    )
    invalid = validated.filter("patient_id is not null and problem is not null")
    return invalid.groupBy(*invalid.columns).agg(count("*").alias("row_count"))


def find_source_conflicts(
    demographics: DataFrame, addresses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find fields whose latest feed or import value does not match the latest manual value."""
    latest = _get_latest_by_origin(
        demographics, _DEMOGRAPHIC_FIELDS, settings
    ).unionByName(_get_latest_by_origin(addresses, ("postcode",), settings))
    return latest.filter("other_value is not null and agrees is not true").selectExpr(
        "patient_id",
        "field",
        "if(manual_value is null, 'missing', 'different') as kind",
        "manual_value",
        "other_value",
    )


def find_activity_after_death(
    demographics: DataFrame,
    numbers: DataFrame,
    addresses: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find patients with numbers created or addresses modified after their recorded death date."""
    is_backfilled = equal_null("modified_user_id", lit(settings.audit_user))
    death_records = (
        demographics.filter(is_manual(settings))
        .select("patient_id", "date_of_death", is_backfilled.alias("backfilled"))
        .filter("date_of_death is not null")
    )
    deaths = first_per_key(
        death_records, ["patient_id"], ["date_of_death", desc("backfilled")]
    )
    activity = numbers.selectExpr(
        "patient_id", "created_date as at", "true as is_number"
    ).union(addresses.selectExpr("patient_id", "modified_date", "false"))
    return (
        join_skewed(activity, broadcast_if_small(checkpoint(deaths)), ["patient_id"])
        .filter("date(at) > date_of_death")
        .groupBy("patient_id", "date_of_death", "backfilled")
        .agg(
            expr("count_if(is_number) as number_rows"),
            expr("count_if(not is_number) as address_rows"),
            expr("max(at) as last_activity"),
        )
    )


def _find_foreign_key_violations(
    tables: Mapping[str, DataFrame], parent_table: str, foreign_keys: Mapping[str, str]
) -> DataFrame:
    references = (
        tables[table].selectExpr(
            f"'{table}' as table_name",
            f"'{column}' as column_name",
            f"{column} as missing_id",
        )
        for table, column in foreign_keys.items()
    )
    counts = (
        reduce(DataFrame.unionByName, references)
        .groupBy("table_name", "column_name", "missing_id")
        .agg(count("*").alias("row_count"))
    )
    parent_ids = tables[parent_table].select("id").distinct()
    # Avoid an anti join: Spark would push it below the aggregation, where hot keys cause skew.
    return (
        counts.join(parent_ids, expr("missing_id = id"), "left")
        .filter("id is null")
        .drop("id")
    )


def _get_latest_by_origin(
    df: DataFrame, fields: tuple[str, ...], settings: Settings
) -> DataFrame:
    """Return the latest non-blank manual and non-manual values per patient and field."""
    is_manual_row = is_manual(settings)

    def compare_sources(field: str) -> Column:
        value = as_text(field)
        dated_value = when(
            value.isNotNull(), struct("modified_date", value.alias("value"))
        )
        manual, other = (
            F.max(when(condition, dated_value))["value"]
            for condition in (is_manual_row, ~is_manual_row)
        )
        return struct(
            lit(field).alias("field"),
            manual.alias("manual_value"),
            other.alias("other_value"),
            (
                normalise_for_comparison(field, manual)
                == normalise_for_comparison(field, other)
            ).alias("agrees"),
        )

    by_patient = df.filter("patient_id is not null").groupBy("patient_id")
    latest = by_patient.agg(array(*map(compare_sources, fields)).alias("fields"))
    return latest.select("patient_id", inline("fields"))
