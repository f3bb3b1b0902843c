"""Entity resolution: find registrations and identifiers that may belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
)

from rollcall.files.scratch import stage
from rollcall.functions.identifiers import is_plausible_identifier
from rollcall.functions.text import extract_digits, is_repeated_char
from rollcall.layouts import RESPONSE_ORDER
from rollcall.operators.extract import is_manual
from rollcall.operators.findings import DIFFERENT, get_category_rules
from rollcall.operators.graphs import connected_components, resolve_chains
from rollcall.operators.joins import join_skewed
from rollcall.operators.ordering import last_per_key
from rollcall.operators.similarity import find_similar_text_pairs
from rollcall.settings import DEFAULTS, Settings

_NUMBER_KEY = ("digits", "number_group_id")

# Patients with the same name and birth date are salted across up to this many join keys.
_NAME_SALT_BUCKETS = 256


def find_shared_numbers(numbers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find national numbers, normalised to digits, that are shared by multiple patients."""
    return (
        _get_national_number_holders(numbers, settings)
        .groupBy("number_group_id", "digits")
        .agg(
            count("*").alias("patient_count"),
            count_if("is_manual").alias("manual_patients"),
            F.min("patient_id").alias("first_patient_id"),
            F.max("patient_id").alias("last_patient_id"),
        )
        .filter("patient_count > 1")
        .withColumn("is_filler", is_repeated_char("digits"))
    )


def find_duplicates_by_traced_number(lookups: DataFrame) -> DataFrame:
    """Find patients whose latest successful lookups returned the same NHS number.

    This catches duplicate registrations whose number is missing or incorrect in the registry.
    """
    latest_lookups = last_per_key(lookups, ["patient_id"], ["batch_date"])
    traced = stage(latest_lookups.select("traced_nhs_no", "patient_id", "batch_date"))
    patient_counts = traced.groupBy("traced_nhs_no").agg(
        count("*").alias("patient_count")
    )
    return join_skewed(
        traced, patient_counts.filter("patient_count > 1"), ["traced_nhs_no"]
    )


def cluster_by_shared_numbers(
    numbers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster patients linked directly or transitively by shared national numbers.

    Each patient is linked only to the smallest patient id with the same number, which yields the
    same connected components as linking every pair.
    """
    holders = _get_national_number_holders(numbers, settings).filter(
        is_plausible_identifier("digits")
    )
    representatives = (
        holders.groupBy(*_NUMBER_KEY)
        .agg(F.min("patient_id").alias("a"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_skewed(
        holders.withColumnRenamed("patient_id", "b"), representatives, _NUMBER_KEY
    )
    components = connected_components(edges)
    cluster_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    return join_skewed(components, cluster_sizes, ["component"]).selectExpr(
        "node as patient_id", "component as cluster_id", "cluster_size"
    )


def resolve_superseded_numbers(matched: DataFrame) -> DataFrame:
    """Resolve superseded NHS numbers by following the chain of the service's latest corrections."""
    (mismatch_rule,) = get_category_rules("nhs_number", DIFFERENT)
    corrections = matched.filter(mismatch_rule.fires & ~is_repeated_char("nhs_no"))
    latest = last_per_key(corrections, ["nhs_no"], ["batch_date", *RESPONSE_ORDER])
    resolved = resolve_chains(
        latest.selectExpr("nhs_no as start", "traced_nhs_no as next")
    )
    return resolved.selectExpr(
        "start as old_number",
        "next as next_number",
        "final as current_number",
        "hops",
        "final is null as in_loop",
    )


def find_similar_registrations(
    demographics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find all patient pairs with the same birth date and full names within edit distance 2.

    The search is exact and runs over distinct names. Patients are joined in afterwards, so no
    non-matching patient pairs are generated.
    """
    patient_names = stage(
        demographics.filter(is_manual(settings))
        .filter("first_name <> '' and last_name <> ''")
        .dropna(subset=["patient_id", "date_of_birth"])
        .selectExpr(
            "date_of_birth as block",
            "upper(concat(first_name, ' ', last_name)) as text",
            f"pmod(hash(patient_id), {_NAME_SALT_BUCKETS}) as salt",
            "patient_id",
        )
        .distinct()
    )
    names = stage(
        patient_names.groupBy("text", "block").agg(
            count("*").alias("bearers"), collect_set("salt").alias("salts")
        )
    )
    exact_matches = names.filter("bearers > 1").selectExpr(
        "block", "text as text_a", "text as text_b", "0 as distance"
    )
    name_pairs = find_similar_text_pairs(names.select("block", "text")).unionByName(
        exact_matches
    )

    def join_patients(df: DataFrame, text_column: str) -> DataFrame:
        joined = join_skewed(
            df.withColumnRenamed(text_column, "text"), names, ["text", "block"]
        )
        salted = joined.withColumn("salt", explode("salts")).drop("salts", "bearers")
        return salted.join(patient_names, ["text", "block", "salt"]).drop(
            "text", "salt"
        )

    left_patients = join_patients(name_pairs, "text_a").withColumnRenamed(
        "patient_id", "one"
    )
    return (
        join_patients(left_patients, "text_b")
        .filter("one <> patient_id")
        .groupBy(
            least("one", "patient_id").alias("patient_a"),
            greatest("one", "patient_id").alias("patient_b"),
        )
        .agg(expr("bigint(min(distance)) as distance"))
    )


def _get_national_number_holders(numbers: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per national number and patient, flagged if it was ever entered manually."""
    national = numbers.filter(
        col("number_group_id").isin(*settings.national_groups.values())
    )
    return (
        national.withColumn("digits", extract_digits("number"))
        .filter("patient_id is not null and digits <> ''")
        .groupBy(*_NUMBER_KEY, "patient_id")
        .agg(bool_or(is_manual(settings)).alias("is_manual"))
    )
