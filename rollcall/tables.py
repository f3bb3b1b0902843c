"""Schemas and readers for the nine input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "patients": "id bigint, test boolean",
    "care_groups": "id bigint, name string, type string",
    "group_patients": "patient_id bigint, group_id bigint",
    "patient_numbers": (
        "patient_id bigint, number string, source_type string, number_group_id bigint, "
        "created_date timestamp_ntz"
    ),
    "patient_demographics": (
        "patient_id bigint, source_type string, first_name string, last_name string, "
        "date_of_birth date, date_of_death date, gender bigint, modified_user_id bigint, "
        "modified_date timestamp_ntz"
    ),
    "patient_addresses": (
        "patient_id bigint, source_type string, postcode string, modified_date timestamp_ntz"
    ),
    "audit_snapshots": (
        "batch_date date, line_no bigint, patient_id string, nhs_no string, chi_no string, "
        "hsc_no string, first_name string, last_name string, birth_date string, "
        "death_date string, gender string, postcode string, hospital string"
    ),
    "response_lines": "file_name string, line_no bigint, received_at timestamp_ntz, line string",
    "run_log": "line_no bigint, line string",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a Parquet file or directory."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, in the order given."""
    return [read_table(spark, base_dir, name) for name in names]


@dataclass(frozen=True)
class Registry:
    """The registry's six tables. They have no primary keys and allow nulls and duplicate rows."""

    patients: DataFrame
    care_groups: DataFrame
    group_patients: DataFrame
    patient_numbers: DataFrame
    patient_demographics: DataFrame
    patient_addresses: DataFrame

    @classmethod
    def load(cls, read_fn: Callable[[str], DataFrame]) -> Registry:
        """Build a registry by calling ``read_fn`` with each table name."""
        return cls(**{field.name: read_fn(field.name) for field in fields(cls)})

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> Registry:
        """Read the registry from a directory of Parquet tables."""
        return cls.load(lambda name: read_table(spark, base_dir, name))

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The six tables, keyed by name."""
        return {field.name: getattr(self, field.name) for field in fields(self)}
