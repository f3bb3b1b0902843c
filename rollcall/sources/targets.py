"""Write-back targets for dates of death: the registry database or a file-based copy of it.

A target takes one change per patient and applies them all atomically. It returns a *receipt*: each
change with ``rows_updated``, the number of manual-source rows for that patient in the target, and
``rows_overwritten``, how many of those had a different date. Rows are never inserted.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rollcall.files.paths import SharedPath
from rollcall.files.scratch import stage
from rollcall.files.shares import BucketedTable
from rollcall.files.versions import VersionedFolder
from rollcall.functions.dates import time_literal
from rollcall.operators import deaths
from rollcall.operators.joins import broadcast_if_small
from rollcall.settings import DEFAULTS, Settings

_CHANGE_COLUMNS = ["batch_date", "patient_id", "date_of_death"]
_COUNTS = ["rows_updated", "rows_overwritten"]
_TABLE = "patient_demographics"


class RegistryTarget(Protocol):
    """The demographics table updated by a write-back."""

    def apply(
        self, changes_df: DataFrame, run_time: datetime, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Apply the changes, recording the run time and audit user, and return the receipt."""


@dataclass(frozen=True)
class FileTarget:
    """A versioned file target; each version stores a receipt and the buckets it changed."""

    path: SharedPath

    def start_from(
        self, demographics: DataFrame, settings: Settings = DEFAULTS
    ) -> None:
        """Seed the target with a copy of the table; a no-op if a version already exists."""
        folder = VersionedFolder(self.path)
        if not folder.versions():
            folder.write_divided(demographics, settings.state_buckets)

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return VersionedFolder(self.path).read()

    def apply(
        self, changes_df: DataFrame, run_time: datetime, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Write the receipt to a new version, rewrite only the affected buckets, and commit."""
        folder = VersionedFolder(self.path)
        current_table = BucketedTable(folder.current().path)
        buckets = current_table.shares_of(changes_df)
        affected_df = current_table.read(buckets)
        with folder.publish() as version_dir:
            receipt_uri = (version_dir / "receipt").uri
            deaths.receipt(
                affected_df, changes_df.select(_CHANGE_COLUMNS), settings
            ).write.parquet(receipt_uri)
            receipt_df = self.path.spark.read.parquet(receipt_uri)
            new_values_df = broadcast_if_small(
                deaths.with_changed_at(receipt_df, run_time)
            )
            updated_df = deaths.with_changes(affected_df, new_values_df, settings).drop(
                "change"
            )
            BucketedTable(version_dir).revise(current_table, buckets, updated_df)
        return receipt_df


@dataclass(frozen=True)
class DatabaseTarget:
    """A database table updated in place from a staging table of changes.

    Attributes:
        url: the JDBC URL. The JDBC driver must be on Spark's classpath.
        properties: connection properties, such as the user and password.
        table: the name of the demographics table in the database.
        connections: the maximum number of tasks writing to the staging table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table: str = _TABLE
    connections: int = 16

    def apply(
        self, changes_df: DataFrame, run_time: datetime, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Stage the changes in parallel, then count and update matching rows in one transaction."""
        spark = changes_df.sparkSession
        staging_table = f"death_changes_{uuid4().hex[:16]}"
        properties = {**self.properties, "numPartitions": str(self.connections)}
        staging_df = build_staging_rows(changes_df, run_time, settings)
        with _connection(spark, self.url, self.properties) as connection:
            staging_df.limit(0).write.jdbc(
                self.url, staging_table, properties=properties
            )
            try:
                staging_df.write.jdbc(self.url, staging_table, "append", properties)
                quote = connection.getMetaData().getIdentifierQuoteString()
                _execute_in_transaction(
                    connection,
                    *build_update_statements(
                        self.table, staging_table, settings, quote
                    ),
                )
                receipt_df = spark.read.jdbc(
                    self.url, staging_table, properties=properties
                )
                # Deduplicate, since a task retried after committing inserts its rows twice.
                return stage(receipt_df.select(*_CHANGE_COLUMNS, *_COUNTS).distinct())
            finally:
                _execute_in_transaction(connection, f"DROP TABLE {staging_table}")


def build_staging_rows(
    changes_df: DataFrame, run_time: datetime, settings: Settings
) -> DataFrame:
    """Build staging rows. ``target_id`` is null unless ``patient_id`` is a canonical integer."""
    numeric_id = col("patient_id").try_cast("bigint")
    return changes_df.select(
        *_CHANGE_COLUMNS,
        when(numeric_id.cast("string") == col("patient_id"), numeric_id).alias(
            "target_id"
        ),
        lit(settings.audit_user).cast("bigint").alias("changed_by"),
        time_literal(run_time).alias("changed_at"),
        *(lit(0).cast("bigint").alias(name) for name in _COUNTS),
    )


def build_update_statements(
    table: str, staging_table: str, settings: Settings, quote: str = '"'
) -> list[str]:
    """Build standard SQL to populate the staging table's receipt counts, then update the target."""

    def staging_col(column: str) -> str:
        return f"{staging_table}.{quote}{column}{quote}"

    escaped_source = settings.manual_source.replace("'", "''")
    join_condition = f"{table}.patient_id = {staging_col('target_id')} AND {table}.source_type = '{escaped_source}'"
    count_sql = f"SELECT COUNT(*) FROM {table} WHERE {join_condition}"
    date_differs = f"{table}.date_of_death <> {staging_col('date_of_death')}"
    column_mapping = {
        "date_of_death": "date_of_death",
        "modified_user_id": "changed_by",
        "modified_date": "changed_at",
    }
    assignments = ", ".join(
        f"{target_col} = (SELECT MAX({staging_col(source_col)}) FROM {staging_table} WHERE {join_condition})"
        for target_col, source_col in column_mapping.items()
    )
    return [
        f"CREATE INDEX {staging_table}_ids ON {staging_table} ({quote}target_id{quote})",
        f"UPDATE {staging_table} SET {quote}rows_updated{quote} = ({count_sql}), "
        f"{quote}rows_overwritten{quote} = ({count_sql} AND {date_differs})",
        f"UPDATE {table} SET {assignments} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})",
    ]


@contextmanager
def _connection(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[Any]:
    java_properties = spark._jvm.java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(url, java_properties)
    try:
        connection.setAutoCommit(False)
        yield connection
    finally:
        connection.close()


def _execute_in_transaction(connection: Any, *statements: str) -> None:
    try:
        for sql in statements:
            connection.createStatement().executeUpdate(sql)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
