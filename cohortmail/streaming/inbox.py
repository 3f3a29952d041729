"""Landing directories where a table's new rows arrive as Parquet files."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cohortmail.sources.folders import Folder
from cohortmail.sources.schemas import get_schema_ddl

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of modification time."""
    # By default, Spark ignores files modified more than a week before the newest file.
    options = {"maxFileAge": "36500d", "recursiveFileLookup": True}
    return spark.readStream.options(maxFilesPerTrigger=files_per_batch, **options)


@contextmanager
def clearing(folder: Folder) -> Iterator[None]:
    """On success, delete the input directories this run finished writing before the block began.

    They are found by listing `folder`, so a job that is stopped and recreated still cleans them up.
    Files from other processes are kept; the job's checkpoint prevents them from being reprocessed.
    """
    completed_dirs = [
        input_dir
        for input_dir in folder.own_children()
        if (input_dir / "_SUCCESS").exists()
    ]
    yield
    for input_dir in completed_dirs:
        input_dir.remove()


class Inbox:
    """A table's streaming source directory. Any producer may add complete files at any depth."""

    def __init__(
        self, folder: Folder, table: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self.folder = folder
        self._schema = get_schema_ddl(table)
        self._files_per_batch = files_per_batch
        folder.create()

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.folder.new_child("delivery").path)

    def replay(self, history_df: DataFrame, n_batches: int = REPLAY_BATCHES) -> None:
        """Write a full table to the inbox so a new job reads it in about `n_batches` batches."""
        replay_dir = self.folder.new_child("delivery")
        partition_id = F.pmod(F.xxhash64(*history_df.columns), F.lit(n_batches))
        history_df.withColumn("part", partition_id).write.partitionBy("part").parquet(
            replay_dir.path
        )
        files = (
            self.folder.spark.read.schema(self._schema)
            .parquet(replay_dir.path)
            .inputFiles()
        )
        self._files_per_batch = max(1, ceil(len(files) / n_batches))

    def stream(self) -> DataFrame:
        reader = create_file_stream_reader(self.folder.spark, self._files_per_batch)
        return reader.schema(self._schema).parquet(self.folder.path)
