"""Named query that loads the source tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortmail.dates import TODAY
from cohortmail.sources.folders import resolve_output_folder
from cohortmail.sources.snapshots import SNAPSHOTS, load_snapshot, profile_columns
from cohortmail.sources.tables import SOURCE_TABLES, Tables


def load_sources(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate the five source tables, snapshot them for `run_date`, and profile their columns."""
    root = resolve_output_folder(spark, out_dir) / SNAPSHOTS
    snapshot = load_snapshot(Tables(spark, data_dir), root, run_date)
    return profile_columns({table: snapshot[table] for table in SOURCE_TABLES})
