"""Start streaming jobs and resume them from checkpoints."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortmail.session import is_local, set_defaults
from cohortmail.sources.folders import Folder

# No job drops late data, so state is never evicted and must be kept off the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. Reusing a checkpoint resumes from where the previous run stopped.

    Attributes:
        result: reads the output the job has written so far.
        scope: creates a context manager that wraps a run and cleans up afterwards.
    """

    writer: DataStreamWriter
    checkpoint: Folder
    result: Callable[[], DataFrame]
    scope: Callable[[], AbstractContextManager] = nullcontext

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        spark = self.checkpoint.spark
        writer = self.writer.option("checkpointLocation", self.checkpoint.path).trigger(
            **trigger
        )
        settings = dict(STATE_STORE_SETTINGS)
        if is_local(spark):
            # State partitions are never coalesced, and the default 200 would overload one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        # A query copies the session config on start, so these settings can be unset afterwards.
        applied_keys = set_defaults(spark, settings)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Poll for new files at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> DataFrame:
        """Process all available files, then stop and return the stored result."""
        with self.scope():
            self._start(availableNow=True).awaitTermination()
        return self.result()
