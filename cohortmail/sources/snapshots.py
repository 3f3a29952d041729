"""Daily snapshots and column profiling of the input tables."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.parallel import run_concurrently
from cohortmail.sources.folders import Folder
from cohortmail.sources.schemas import ACTIVATION_MONTH, TABLE_SCHEMAS
from cohortmail.sources.stored import new_version, get_latest_version
from cohortmail.sources.tables import SOURCE_TABLES, Tables

SNAPSHOTS = "snapshots"


@contextmanager
def new_snapshot(root: Folder, day: date) -> Iterator[Tables]:
    """Yield a new snapshot for `day`, which replaces the previous one only on successful exit."""
    with new_version(root / f"snapshot_date={day}") as folder:
        yield Tables(root.spark, folder.path)


def store_table(snapshot: Tables, table: str, rows: DataFrame) -> None:
    """Write one table to a snapshot.

    Subscriptions are partitioned by activation month, since a daily run needs only two months.
    """
    writer = rows.write
    if table == "subscriptions":
        month = F.trunc(F.col("activated_at").cast("date"), "month")
        writer = rows.withColumn(ACTIVATION_MONTH, month).write.partitionBy(
            ACTIVATION_MONTH
        )
    writer.parquet(snapshot.path(table))


def load_snapshot(
    tables: Tables, root: Folder, day: date, table_names: Sequence[str] = SOURCE_TABLES
) -> Tables:
    """Validate the table schemas, then write all rows unchanged as the snapshot for `day`."""
    dfs_by_table = dict(zip(table_names, tables.validated(*table_names), strict=True))
    with new_snapshot(root, day) as snapshot:
        writes = [
            partial(store_table, snapshot, name, df)
            for name, df in dfs_by_table.items()
        ]
        run_concurrently(root.spark, writes)
    return snapshot


def read_snapshot(root: Folder, day: date) -> Tables:
    """Return the latest snapshot for `day` as `Tables` that any job can use as input."""
    return Tables(root.spark, get_latest_version(root / f"snapshot_date={day}").path)


def _profile_table(table: str, rows: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count(name)).alias("n_null"),
            F.count_if(F.col(name) == "" if dtype == "string" else F.lit(False)).alias(
                "n_empty"
            ),
            F.count_distinct(name).alias("n_distinct"),
        )
        for name, dtype in TABLE_SCHEMAS[table].items()
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def profile_columns(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, empty strings and exact distinct values per column; one scan per table."""
    return union_all(_profile_table(table, df) for table, df in dfs_by_table.items())
