"""Archive maintenance: importing historical snapshots and erasing patient data."""

from pyspark.sql import DataFrame, SparkSession

from rollcall.files.versions import VersionedFolder
from rollcall.plans.erasure import ERASURE_RECEIPT_TABLE, erase_withdrawn
from rollcall.queries.common import resolve_output_folder
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.archive import Archive
from rollcall.sources.exchange import Exchange
from rollcall.sources.snapshots import write_single_files
from rollcall.tables import read_table, table_path


def snapshot_archive_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each archived snapshot to one CSV file, import the files and return the stored table."""
    output_dir = resolve_output_folder(spark, output)
    with VersionedFolder(output_dir / "exported_snapshots").publish() as export_dir:
        write_single_files(Archive(spark, data_dir).snapshots(), export_dir)
    imported = Exchange.at(output_dir).imported
    imported.take_over(export_dir)
    return imported.read(*imported.batch_dates()).withColumnRenamed(
        "line_no", "record_no"
    )


def withdrawn_patient_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the archive without withdrawn patients and return each file's erasure receipt."""
    memberships = read_table(spark, data_dir, "group_patients")
    output_dir = resolve_output_folder(spark, output)
    published_path = erase_withdrawn(
        Archive(spark, data_dir), memberships, output_dir, settings
    )
    return spark.read.parquet(table_path(published_path.uri, ERASURE_RECEIPT_TABLE))
