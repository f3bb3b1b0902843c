"""Build the cohort extract: the patients to look up and their registry details.

Every source table is deduplicated, starting map-side, before it is joined. A catch-all patient
with millions of feed rows or duplicates therefore contributes only a few rows to the joins, and
all joins share the same partitioning by patient.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_first,
    equal_null,
    expr,
    lit,
    pmod,
    xxhash64,
)

from rollcall.files.scratch import checkpoint
from rollcall.functions.text import remove_chars
from rollcall.layouts import SNAPSHOT_COLUMNS, SNAPSHOT_VALUES
from rollcall.operators.crowds import Suspects
from rollcall.operators.joins import broadcast_if_small, join_skewed
from rollcall.operators.ordering import (
    repartition_before_sort,
    first_per_key,
    last_per_key,
    number_rows,
    max_rows_per_key,
    max_rows_per_key_salted,
)
from rollcall.session import run_concurrently
from rollcall.settings import DEFAULTS, Settings
from rollcall.tables import Registry

# Approximate maximum number of extract rows per patient and salt bucket.
ROWS_PER_SALT = 2_000


def is_manual(settings: Settings = DEFAULTS) -> Column:
    """Return whether a registry row was entered manually by staff. Never null."""
    return equal_null("source_type", lit(settings.manual_source))


def filter_cohort_members(
    group_patients: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cohort group memberships. A patient in several groups appears several times."""
    return group_patients.filter(col("group_id").isin(*settings.cohort_groups))


def cohort(
    group_patients: DataFrame, patients: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return non-test member ids, excluding those with a null ``test`` flag or no patient row."""
    members = (
        filter_cohort_members(group_patients, settings).select("patient_id").distinct()
    )
    non_test_patients = (
        patients.filter("test = false").selectExpr("id as patient_id").distinct()
    )
    return members.join(non_test_patients, "patient_id")


def filter_manual_national_numbers(
    numbers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows with a manually entered NHS, CHI or HSC number."""
    group_ids = ", ".join(map(str, settings.national_groups.values()))
    return numbers.filter(is_manual(settings)).filter(
        f"number_group_id in ({group_ids})"
    )


def get_national_numbers(
    numbers: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Return patients' distinct manual numbers of each type, keyed by output column name.

    The types are aggregated into one bitmask, so a plan that uses them all scans the table once.
    """
    groups = settings.national_groups
    bits = {column: 1 << index for index, column in enumerate(groups)}
    bitmask_sql = " + ".join(
        f"if(number_group_id = {groups[name]}, {bits[name]}, 0)" for name in groups
    )
    distinct_numbers = (
        filter_manual_national_numbers(numbers, settings)
        .groupBy("patient_id", "number")
        .agg(expr(f"bit_or({bitmask_sql}) as kinds"))
    )
    return {
        column: distinct_numbers.filter(f"kinds & {bit} > 0").selectExpr(
            "patient_id", f"number as {column}"
        )
        for column, bit in bits.items()
    }


def manual_demographics(
    demographics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each patient's distinct manually entered combinations of names, dates and gender."""
    date_columns = ["date_of_birth as birth_date", "date_of_death as death_date"]
    manual_rows = demographics.filter(is_manual(settings))
    return manual_rows.selectExpr(
        "patient_id", "first_name", "last_name", *date_columns, "gender"
    ).distinct()


def filter_dated_addresses(
    addresses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the manual addresses with a non-null ``patient_id`` and ``modified_date``."""
    return addresses.filter(is_manual(settings)).dropna(
        subset=["patient_id", "modified_date"]
    )


def get_latest_postcodes(
    addresses: DataFrame,
    settings: Settings = DEFAULTS,
    skew_candidates: Suspects | None = None,
) -> DataFrame:
    """Return the distinct postcodes at each patient's latest manual address date, keeping ties.

    Most patients' addresses are ranked in one shuffle. The ``skew_candidates``, which are detected
    here if not provided, use a slower salted ranking that scales to any number of ties.
    """
    dated_addresses = filter_dated_addresses(addresses, settings).select(
        "patient_id", "postcode", "modified_date"
    )
    skew_candidates = (
        Suspects.among(dated_addresses) if skew_candidates is None else skew_candidates
    )
    latest_unskewed = max_rows_per_key(
        skew_candidates.others(dated_addresses), ["patient_id"], "modified_date"
    )
    postcodes = latest_unskewed.drop("modified_date").distinct()
    if skew_candidates:
        latest_skewed = max_rows_per_key_salted(
            skew_candidates.theirs(dated_addresses).distinct(),
            ["patient_id"],
            "modified_date",
        )
        postcodes = postcodes.unionByName(latest_skewed.drop("modified_date"))
    return postcodes


def get_hospital_numbers(
    numbers: DataFrame, care_groups: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the hospital-issued number records from any source, with the hospital name.

    If a group is listed under several names, the lexicographically smallest is used.
    """
    hospital_groups = care_groups.filter(col("type") == settings.hospital_type)
    hospitals = hospital_groups.groupBy(col("id").alias("group_id")).agg(
        F.min("name").alias("hospital")
    )
    issued_numbers = numbers.selectExpr(
        "patient_id", "number_group_id as group_id", "created_date"
    )
    hospital_numbers = issued_numbers.join(
        broadcast_if_small(hospitals, hospital_groups.count()), "group_id"
    )
    return hospital_numbers.select("patient_id", "group_id", "hospital", "created_date")


def hospital_recency_order() -> list[Column]:
    """Order hospital numbers newest first. Null dates count as newest; names break ties."""
    return [
        desc_nulls_first("created_date"),
        asc_nulls_last("hospital"),
        asc("group_id"),
    ]


def latest_created_date() -> Column:
    """Aggregate to the latest ``created_date``, treating null as the latest."""
    return expr(
        "if(bool_or(created_date is null), null, max(created_date)) as created_date"
    )


def join_patient_facts(
    patients: DataFrame, skew_candidates: Suspects, *facts: DataFrame
) -> DataFrame:
    """Left join the fact tables to patients, producing every combination of each patient's facts.

    Facts are counted only for ``skew_candidates``. Patients with too many combinations are salted:
    their rows in the fact table where they have the most are distributed across salt buckets, and
    their other rows are replicated to each bucket.
    """
    skewed_patients = (
        checkpoint(_find_skewed_patients([*map(skew_candidates.theirs, facts)]))
        if skew_candidates
        else None
    )
    if skewed_patients is None or skewed_patients.isEmpty():
        return reduce(
            lambda acc, fact: acc.join(fact, "patient_id", "left"), facts, patients
        )
    skewed_patients = broadcast_if_small(skewed_patients)
    n_partitions = int(patients.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["patient_id", "salt"]

    def assign_salt(fact_index: int, fact: DataFrame) -> DataFrame:
        salt = pmod(xxhash64(*fact.columns), "n_salts")
        joined = join_skewed(
            fact,
            skewed_patients.filter(col("largest") == fact_index),
            ["patient_id"],
            "left",
        )
        return joined.select(*fact.columns, salt.alias("salt"))

    facts = [assign_salt(fact_index, fact) for fact_index, fact in enumerate(facts)]
    used_salts = (
        reduce(DataFrame.union, (fact.select(join_keys) for fact in facts))
        .dropna()
        .distinct()
    )
    salts = broadcast_if_small(checkpoint(used_salts))

    def replicate_across_salts(df: DataFrame) -> DataFrame:
        replicated = join_skewed(
            df.filter("salt is null").drop("salt"), salts, ["patient_id"], "left"
        )
        salted = df.filter("salt is not null").unionByName(
            replicated.fillna(0, ["salt"])
        )
        return salted.repartition(n_partitions, *join_keys)

    combined = replicate_across_salts(
        patients.withColumn("salt", lit(None).cast("bigint"))
    )
    for fact in facts:
        combined = combined.join(replicate_across_salts(fact), join_keys, "left")
    return combined.drop("salt")


def build_patient_details(
    patient_ids: DataFrame,
    numbers: DataFrame,
    demographics: DataFrame,
    addresses: DataFrame,
    care_groups: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the distinct, uncleaned extract rows for the given unique patient ids.

    The facts are already distinct, so their combinations need no further deduplication.
    """

    def get_skew_candidates_and_postcodes() -> tuple[Suspects, DataFrame]:
        manual_tables = (
            table.filter(is_manual(settings)) for table in (demographics, addresses)
        )
        skew_candidates = Suspects.among(
            filter_manual_national_numbers(numbers, settings), *manual_tables
        )
        return skew_candidates, get_latest_postcodes(
            addresses, settings, skew_candidates
        )

    def join_latest_hospital() -> DataFrame:
        hospital_numbers = get_hospital_numbers(numbers, care_groups, settings)
        hospitals = first_per_key(
            hospital_numbers, ["patient_id"], hospital_recency_order()
        )
        return patient_ids.join(hospitals, "patient_id", "left")

    (skew_candidates, postcodes), patients = run_concurrently(
        patient_ids.sparkSession,
        [get_skew_candidates_and_postcodes, join_latest_hospital],
    )
    identifiers = get_national_numbers(numbers, settings).values()
    details = manual_demographics(demographics, settings)
    combined = join_patient_facts(
        patients, skew_candidates, *identifiers, details, postcodes
    )
    return combined.selectExpr(*SNAPSHOT_COLUMNS)


def build_raw_extract(registry: Registry, settings: Settings = DEFAULTS) -> DataFrame:
    """Run ``build_patient_details`` for the whole cohort."""
    return build_patient_details(
        cohort(registry.group_patients, registry.patients, settings),
        registry.patient_numbers,
        registry.patient_demographics,
        registry.patient_addresses,
        registry.care_groups,
        settings,
    )


def strip_commas(df: DataFrame) -> DataFrame:
    """Remove commas from string columns and convert empty strings to null. Does not deduplicate."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: remove_chars(name, ",") for name in string_columns}
    ).replace("", None)


def build_extract(registry: Registry, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the cleaned extract: typed, unordered, with one row per combination of details."""
    return strip_commas(build_raw_extract(registry, settings))


def extract_order() -> list[Column]:
    """Order extract rows by numeric id, then by the other columns as strings with nulls first."""
    return [
        expr("bigint(patient_id)"),
        *(expr(f"string({name})") for name in SNAPSHOT_VALUES),
    ]


def add_extract_ordinal(df: DataFrame) -> DataFrame:
    """Prepend an ``ordinal`` column with each extract row's 1-based position in the snapshot."""
    numbered = number_rows(
        repartition_before_sort(df, SNAPSHOT_COLUMNS), extract_order(), "ordinal"
    )
    return numbered.select("ordinal", *SNAPSHOT_COLUMNS)


def format_snapshot_rows(df: DataFrame) -> DataFrame:
    """Cast cleaned extract rows to the snapshot's string format: ISO dates and decimal integers."""
    return df.selectExpr(*(f"string({name}) as {name}" for name in SNAPSHOT_COLUMNS))


def get_current_rows(registry: Registry, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each cohort patient's last extract row as strings, as a new snapshot would hold it.

    The last combination consists of the last row of each fact table, so no others are computed.
    """
    hospital_numbers = get_hospital_numbers(
        registry.patient_numbers, registry.care_groups, settings
    )
    hospitals = first_per_key(
        hospital_numbers, ["patient_id"], hospital_recency_order()
    )
    current_rows = cohort(registry.group_patients, registry.patients, settings)
    for fact in (
        *get_national_numbers(registry.patient_numbers, settings).values(),
        manual_demographics(registry.patient_demographics, settings),
        get_latest_postcodes(registry.patient_addresses, settings),
    ):
        value_columns = fact.drop("patient_id").columns
        cleaned = strip_commas(
            fact.withColumns({name: col(name).cast("string") for name in value_columns})
        )
        current_rows = current_rows.join(
            last_per_key(cleaned, ["patient_id"], value_columns), "patient_id", "left"
        )
    return format_snapshot_rows(
        current_rows.join(strip_commas(hospitals), "patient_id", "left")
    )


def _find_skewed_patients(facts: list[DataFrame]) -> DataFrame:
    """Return patients that need salting, with ``n_salts`` and their ``largest`` fact's index."""
    tagged_facts = (
        fact.selectExpr("patient_id", f"{fact_index} as kind")
        for fact_index, fact in enumerate(facts)
    )
    count_columns = [f"n_{fact_index}" for fact_index in range(len(facts))]
    fact_counts = (
        reduce(DataFrame.union, tagged_facts)
        .groupBy("patient_id")
        .agg(
            *(
                expr(f"greatest(count_if(kind = {i}), 1) as {name}")
                for i, name in enumerate(count_columns)
            )
        )
    )
    counts_array = f"array({', '.join(count_columns)})"
    n_combinations = f"1D * {' * '.join(count_columns)}"
    return fact_counts.filter(f"{n_combinations} > {ROWS_PER_SALT}").selectExpr(
        "patient_id",
        f"ceil(least({n_combinations} / {ROWS_PER_SALT}, array_max({counts_array}))) as n_salts",
        f"array_position({counts_array}, array_max({counts_array})) - 1 as largest",
    )
