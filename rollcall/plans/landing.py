"""Land a validated, dated copy of the registry for all of that day's jobs to read."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from rollcall.files.paths import SharedPath
from rollcall.files.versions import VersionedFolder
from rollcall.session import run_concurrently
from rollcall.sources.registry import RegistrySource, load_registry
from rollcall.tables import Registry, table_path

CONTROL_TOTALS = "control_totals"


def land_registry(
    source: RegistrySource, folder: SharedPath, run_date: date
) -> SharedPath:
    """Copy the six registry tables with control totals, superseding any landing for the same date.

    All schemas are validated before anything is written. Returns the folder of landed tables, which
    can be passed to ``Registry.read``.
    """
    spark = folder.spark
    tables = load_registry(spark, source).tables
    with VersionedFolder(folder / run_date.isoformat()).publish() as version:
        writes = [
            partial(df.write.parquet, table_path(version.uri, name))
            for name, df in tables.items()
        ]
        run_concurrently(spark, writes)
        totals = compute_control_totals(Registry.read(spark, version.uri))
        totals.write.parquet(table_path(version.uri, CONTROL_TOTALS))
    return version


def compute_control_totals(registry: Registry) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, scanning each table once."""
    totals = (_compute_table_totals(name, df) for name, df in registry.tables.items())
    return reduce(DataFrame.unionByName, totals)


def _compute_table_totals(table_name: str, df: DataFrame) -> DataFrame:
    totals_sql = ", ".join(
        f"struct('{table_name}' as table_name, '{column}' as column_name, count(*) as row_count, "
        f"count_if({column} is null) as null_count, count(distinct {column}) as distinct_count)"
        for column in df.columns
    )
    return df.selectExpr(f"array({totals_sql}) as totals").selectExpr("inline(totals)")
