"""Bucketed copies of large tables, which can be joined repeatedly without reshuffling."""

from functools import cached_property, partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.parallel import run_concurrently
from cohortmail.sources.folders import Folder, create_scratch_folder
from cohortmail.sources.sizing import tasks_for
from cohortmail.sources.tables import Sources, Tables

JOIN_KEYS = {"contacts": "user_id", "users": "user_id", "order_lines": "order_id"}

# A bucket is skewed if its row count exceeds both this threshold and the mean times the factor.
HOT_BUCKET_ROWS = 2_000_000
BUCKET_SKEW_FACTOR = 5


def bucket_count(*tables: DataFrame) -> int:
    """Size the bucket count for the largest table, using all cores if there is enough data."""
    spark = tables[0].sparkSession
    n_tasks = max(1, *map(tasks_for, tables))
    target_buckets = max(
        n_tasks, min(4 * n_tasks, spark.sparkContext.defaultParallelism)
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def has_skewed_bucket(rows: DataFrame, key: str, n_buckets: int) -> bool:
    """Check for bucket skew. Spark can split a skewed shuffle partition, but not a bucket."""
    by_bucket = rows.filter(F.col(key).isNotNull()).groupBy(
        F.pmod(F.hash(key), F.lit(n_buckets))
    )
    max_rows, total_rows = (
        by_bucket.count().agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return max_rows > max(HOT_BUCKET_ROWS, BUCKET_SKEW_FACTOR * total_rows / n_buckets)


def write_bucketed(
    rows: DataFrame, key: str, n_buckets: int, scratch: Folder
) -> DataFrame:
    """Write the rows bucketed by a bigint key, so that joins on it shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"cohortmail_{uuid4().hex}"
    # One task writes each bucket, except that null-key rows are spread across all tasks.
    repartitioned_df = rows.repartition(
        n_buckets, F.coalesce(key, F.xxhash64(*rows.columns))
    )
    writer = (
        repartitioned_df.write.format("parquet").bucketBy(n_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, path=scratch.new_child("buckets").path)
    try:
        return spark.table(table_name)
    finally:
        # Drops only metadata: the DataFrame keeps its bucket spec and the files stay in `scratch`.
        spark.sql(f"DROP TABLE {table_name}")


class BucketedSources(Sources):
    """Marker type for sources already processed by `bucket_sources`."""


def bucket_sources(sources: Sources) -> BucketedSources:
    """Return the sources with order lines, contacts and users bucketed by their join keys.

    This costs one shuffle and one copy per table. Tables with a skewed key are left unbucketed.
    """
    if isinstance(sources, BucketedSources):
        return sources
    tables = vars(sources)
    scratch = create_scratch_folder(sources.spark, "sources")
    n_buckets = bucket_count(*(tables[name] for name in JOIN_KEYS))

    def bucket_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
        if has_skewed_bucket(rows, key, n_buckets):
            return rows
        return write_bucketed(rows, key, n_buckets, scratch)

    actions = [
        partial(bucket_unless_skewed, tables[name], key)
        for name, key in JOIN_KEYS.items()
    ]
    bucketed_tables = dict(
        zip(JOIN_KEYS, run_concurrently(sources.spark, actions), strict=True)
    )
    return BucketedSources(**tables | bucketed_tables)


class BucketedTables(Tables):
    """Tables that reuse one bucketed copy of the sources across consecutive jobs."""

    @cached_property
    def sources(self) -> Sources:
        return bucket_sources(Tables(self.spark, self.data_dir).sources)

    def validated(self, *tables: str) -> list[DataFrame]:
        validated_dfs = zip(tables, super().validated(*tables), strict=True)
        return [
            vars(self.sources)[name] if name in JOIN_KEYS else df
            for name, df in validated_dfs
        ]
