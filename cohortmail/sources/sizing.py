"""Scale partition counts with table size to keep per-task memory bounded.

Spark sizes partitions by compressed shuffle bytes. IDs, dates and flags compress to a few bytes
per row, but take 30 times that in a stage's sorts and hash maps, and more once exploded into sends.
"""

from math import ceil
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame

from cohortmail.session import set_defaults
from cohortmail.sources.folders import Folder

ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_SHUFFLE_PARTITIONS_CONF = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
MIN_SHUFFLE_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
SKEW_THRESHOLD_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
MIN_SCAN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

STORED_BYTES_PER_TASK = 8 << 20
_FILE_SAMPLE_SIZE = 64


def _estimate_stored_bytes(rows: DataFrame) -> float:
    """Estimate the total size of a DataFrame's input files, sampling evenly if there are many."""
    files = [] if rows.isStreaming else sorted(rows.inputFiles())
    if not files:
        return 0
    sample = files[:: ceil(len(files) / _FILE_SAMPLE_SIZE)]
    return len(files) * fmean(
        Folder(rows.sparkSession, unquote(file)).size() for file in sample
    )


def tasks_for(*tables: DataFrame) -> int:
    """Estimate the number of tasks needed for the tables, or 0 if they are not file-backed."""
    return ceil(sum(map(_estimate_stored_bytes, tables)) / STORED_BYTES_PER_TASK)


def tune_shuffle_partitions(*tables: DataFrame) -> None:
    """Configure adaptive query execution (AQE) to shuffle the tables in fixed-size partitions.

    Lowers the advisory partition size and skew threshold unless they are already set, and raises
    the initial partition count if the tables need more. With a custom advisory size, also raises
    the minimum partition count, as Spark would otherwise coalesce to one partition per core.
    Unlike `repartition`, this still lets Spark deduplicate map-side, split skewed partitions and
    coalesce small ones.
    """
    spark = tables[0].sparkSession
    n_tasks = tasks_for(*tables)
    if n_tasks <= 1:
        return
    advisory_size = f"{STORED_BYTES_PER_TASK // 2}b"
    set_defaults(
        spark,
        {
            ADVISORY_PARTITION_SIZE_CONF: advisory_size,
            SKEW_THRESHOLD_CONF: f"{2 * STORED_BYTES_PER_TASK}b",
        },
    )
    min_partitions = (
        spark.conf.get(MIN_SHUFFLE_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    if spark.conf.get(ADVISORY_PARTITION_SIZE_CONF) != advisory_size and n_tasks > int(
        min_partitions
    ):
        spark.conf.set(MIN_SHUFFLE_PARTITIONS_CONF, n_tasks)
    initial_partitions = spark.conf.get(
        INITIAL_SHUFFLE_PARTITIONS_CONF, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    if n_tasks > int(initial_partitions):
        spark.conf.set(INITIAL_SHUFFLE_PARTITIONS_CONF, n_tasks)


def tune_scan_partitions(*tables: DataFrame) -> None:
    """Raise the minimum scan partition count so the largest table is read in fixed-size splits.

    By default Spark creates one partition per core, of up to 128 MB of files. That is millions of
    rows for a task to hold in memory while it deduplicates them or sorts them for a shuffle.
    """
    spark = tables[0].sparkSession
    n_tasks = max(map(tasks_for, tables))
    min_partitions = (
        spark.conf.get(MIN_SCAN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    )
    if n_tasks > int(min_partitions):
        spark.conf.set(MIN_SCAN_PARTITIONS_CONF, n_tasks)
