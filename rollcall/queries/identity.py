"""Entity resolution: shared identifiers, duplicate registrations and record linkage."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.analysis import identity
from rollcall.files.versions import VersionedFolder
from rollcall.models import linkage
from rollcall.models.match_weights import (
    estimate_response_quality,
    find_suspect_responses,
)
from rollcall.queries.common import (
    load_successful_lookups,
    load_all_matched,
    resolve_output_folder,
)
from rollcall.settings import DEFAULTS, Settings
from rollcall.tables import read_table, read_tables


def shared_national_numbers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find national numbers shared by multiple patients, which the service would resolve to one."""
    return identity.find_shared_numbers(
        read_table(spark, data_dir, "patient_numbers"), settings
    )


def duplicate_patient_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster registrations linked by shared numbers, so they can be merged or corrected."""
    return identity.cluster_by_shared_numbers(
        read_table(spark, data_dir, "patient_numbers"), settings
    )


def traced_duplicate_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find patients whose latest successful lookups resolved to the same person."""
    return identity.find_duplicates_by_traced_number(
        load_successful_lookups(spark, data_dir, settings)
    )


def nhs_number_succession(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each superseded or mistyped NHS number to the current number."""
    return identity.resolve_superseded_numbers(
        load_all_matched(spark, data_dir, settings)
    )


def fuzzy_duplicate_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find patient pairs with the same birth date and names within an edit distance of two."""
    demographics = read_table(spark, data_dir, "patient_demographics")
    return identity.find_similar_registrations(demographics, settings)


def match_weight_estimation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the service's true match rate and how well each field indicates a true match."""
    return estimate_response_quality(load_all_matched(spark, data_dir, settings))


def wrong_person_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find responses that likely refer to the wrong person, based on the estimated match weights."""
    return find_suspect_responses(load_all_matched(spark, data_dir, settings))


def probabilistic_patient_linkage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resolve registrations and traced records into persons, storing each link's confidence."""
    table_names = ("patient_numbers", "patient_demographics", "patient_addresses")
    registrations = linkage.build_registration_records(
        *read_tables(spark, data_dir, *table_names), settings
    )
    traced_records = linkage.build_traced_records(
        load_all_matched(spark, data_dir, settings), settings
    )
    result = linkage.link_records(
        registrations.unionByName(traced_records), settings=settings
    )
    VersionedFolder(resolve_output_folder(spark, output) / "links").write(result.links)
    return result.persons
