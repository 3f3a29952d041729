"""Folder utilities for Hadoop-compatible file systems, and scratch space shared by executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortmail.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Embedded in generated folder names to identify the folders created by this run.
_RUN_TAG = f"-{uuid4().hex}-"


@dataclass(frozen=True)
class Folder:
    """A path or URI, with the file system operations that Spark's readers and writers lack."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of the file at this path, or of all files under it."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        file_system, path = (self / name)._resolve()
        file_system.create(path, False).close()

    def move_into(self, parent: "Folder") -> None:
        file_system, path = self._resolve()
        if not file_system.rename(path, (parent / path.getName())._resolve()[1]):
            raise OSError(f"could not move {self.path} into {parent.path}")

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder, without creating it."""
        return OwnFolder(self.spark, (self / f"{prefix}{_RUN_TAG}{uuid4().hex}").path)

    def own_children(self) -> list["OwnFolder"]:
        """List the subfolders named by `new_child` during this run, on any `Folder` instance."""
        names = [name for name in self.names() if _RUN_TAG in name]
        return [OwnFolder(self.spark, (self / name).path) for name in names]


class OwnFolder(Folder):
    """A folder created by this run. Only these folders can be deleted."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        if not file_system.delete(path, True) and file_system.exists(path):
            raise OSError(f"could not remove {self.path}")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        Path(tempfile.mkdtemp(prefix="cohortmail-")).as_uri()
    )
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new scratch folder under the cluster's checkpoint directory."""
    return Folder(spark, _shared_root(spark)).new_child(prefix)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[Folder]:
    """Yield a scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark, prefix)
    try:
        yield folder
    finally:
        folder.remove()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at `path`, or a new scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark, "output")


def materialize(rows: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    folder = (
        scratch.new_child("rows") if scratch else create_scratch_folder(spark, "rows")
    )
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
