"""Load the registry from a relational database or a directory of files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rollcall.errors import SchemaMismatchError
from rollcall.functions.dates import to_utc_timestamp_ntz
from rollcall.sources.slices import build_slice_predicates
from rollcall.tables import SCHEMAS, Registry

# Other source types that can be converted losslessly to each declared type.
_NARROWER_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "timestamp_ntz": ("timestamp",),
}


class RegistrySource(Protocol):
    """A source of registry tables in their native column types."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its source schema."""


@dataclass(frozen=True)
class FileSource:
    """A directory with ``<table>.<format>`` for each table, in a self-describing file format."""

    folder: str
    file_format: str = "parquet"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table using the schema stored in its files."""
        return spark.read.load(
            f"{self.folder}/{table}.{self.file_format}", self.file_format
        )


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source that reads tables in parallel, in partitions of roughly equal row count.

    Each partition is read in a separate transaction, so use a replica with no concurrent writes.

    Attributes:
        url: the JDBC URL.
        properties: connection properties, such as the user and password.
        table_names: mapping from logical to database table names, where they differ.
        connections: the maximum number of concurrent reads per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table partitioned by ID, splitting skewed IDs on timestamp and integer columns."""
        db_table = self.table_names.get(table, table)
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }

        def fetch(sql: str) -> list[Row]:
            return spark.read.jdbc(
                self.url, f"({sql}) tiles", properties=properties
            ).collect()

        # Validate the schema first, so that a mismatch does not surface as a SQL error.
        key_field, *other_fields = conform_to_schema(
            spark.read.jdbc(self.url, db_table, properties=properties), table
        ).dtypes
        timestamp_cols = [
            column for column, dtype in other_fields if dtype == "timestamp_ntz"
        ]
        integer_cols = [column for column, dtype in other_fields if dtype == "bigint"]
        predicates = build_slice_predicates(
            fetch,
            db_table,
            [key_field[0], *timestamp_cols, *integer_cols],
            self.connections,
        )
        df = spark.read.jdbc(
            self.url, db_table, predicates=predicates, properties=properties
        )
        return df.coalesce(self.connections)


def load_registry(spark: SparkSession, source: RegistrySource) -> Registry:
    """Load all six tables with their declared schemas, or raise ``SchemaMismatchError``."""
    return Registry.load(
        lambda table: conform_to_schema(source.read(spark, table), table)
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate and cast columns to the table's declared schema, dropping any extra columns."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    columns, errors = [], []
    for schema_field in StructType.fromDDL(SCHEMAS[table]):
        name, expected_type = schema_field.name, schema_field.dataType.simpleString()
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] not in (
            expected_type,
            *_NARROWER_TYPES.get(expected_type, ()),
        ):
            errors.append(f"{name} is {actual_types[name]}, not {expected_type}")
        elif actual_types[name] == "timestamp":
            columns.append(to_utc_timestamp_ntz(name).alias(name))
        else:
            columns.append(expr(f"cast({name} as {expected_type}) as {name}"))
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")
    return df.select(*columns)
