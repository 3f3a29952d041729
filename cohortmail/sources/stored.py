"""Versioned output tables with atomic writes.

Plain Parquet has no transactions, so each write goes to a new `version=N` directory and becomes
visible only once its empty commit marker exists in `_commits`. A failed write leaves the previous
version readable, and a job can read the table it is overwriting. This module never deletes old
versions. Concurrent writers to the same table are not supported.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortmail.dates import ALL_DAYS, Days
from cohortmail.functions.logic import union_all
from cohortmail.sources.folders import Folder
from cohortmail.sources.local import create_local_df

_COMMITS = "_commits"
_VERSION_PREFIX = "version="
_FULL = "full"
_CHANGES = "changes"
_ALL_CHANGES = "all-changes"
_COMPACTION_RATIO = 0.1


class Commit(NamedTuple):
    version: int
    label: str
    path: str


def _commits(table: Folder) -> list[Commit]:
    """Return the table's commits, oldest first."""
    markers = (name.partition("_") for name in (table / _COMMITS).names())
    return sorted(
        Commit(int(version), label, (table / f"{_VERSION_PREFIX}{int(version)}").path)
        for version, _, label in markers
        if version.isdigit()
    )


@contextmanager
def new_version(table: Folder, label: str = _FULL) -> Iterator[Folder]:
    """Yield a new version directory and commit it if the block exits without an error."""
    existing = [
        name.removeprefix(_VERSION_PREFIX)
        for name in table.names()
        if name.startswith(_VERSION_PREFIX)
    ]
    version = max(map(int, existing), default=0) + 1
    yield table / f"{_VERSION_PREFIX}{version}"
    (table / _COMMITS).mark(f"{version:08d}_{label}")


def get_latest_version(table: Folder) -> Folder:
    """Return the directory of the latest committed version."""
    commits = _commits(table)
    if not commits:
        raise FileNotFoundError(f"nothing has been written to {table.path}")
    return Folder(table.spark, commits[-1].path)


class StoredTable:
    """A Parquet table that is overwritten in full on each write.

    Reads return `initial` until the first write, so existing data does not need to be copied.
    """

    def __init__(self, folder: Folder, initial: DataFrame | None = None):
        self.folder = folder
        self._initial = initial
        self._schema = None if initial is None else initial.schema

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        reader = self.folder.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*[commit.path for commit in commits])

    def _write(self, rows: DataFrame, label: str) -> None:
        with new_version(self.folder, label) as version_dir:
            rows.write.parquet(version_dir.path)

    def is_written(self) -> bool:
        return bool(_commits(self.folder))

    def read(self) -> DataFrame:
        commits = _commits(self.folder)
        if commits:
            return self._scan(commits[-1:])
        if self._initial is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return self._initial

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read back the new version."""
        self._write(rows, _FULL)
        self._schema = rows.schema
        return self.read()


class KeyedTable(StoredTable):
    """A merge-on-read table whose upsert cost scales with the new rows, not the table size.

    `merge` reduces rows to one per key. Like a grouped `max`, it must be commutative, associative
    and idempotent, which makes it safe to replay an upsert. Upserts are appended as change sets
    and merged on read, and filters on the key are still pushed down to the file scan.
    Once `max_changes` change sets accumulate, they are compacted into one. The whole table is
    rewritten only if they reach 10% of the base row count.
    """

    def __init__(
        self,
        folder: Folder,
        initial: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        max_changes: int = 30,
    ):
        super().__init__(folder, initial)
        self._merge = merge
        self._max_changes = max_changes

    def _current(self) -> tuple[DataFrame, list[Commit]]:
        """Return the latest full snapshot and the change sets to apply on top of it."""
        snapshot, changes = [], []
        for commit in _commits(self.folder):
            if commit.label == _FULL:
                snapshot, changes = [commit], []
            elif commit.label == _ALL_CHANGES:
                changes = [commit]
            else:
                changes.append(commit)
        return self._scan(snapshot) if snapshot else self._initial, changes

    def _merged(self, changes: Sequence[Commit], *other_dfs: DataFrame) -> DataFrame:
        dfs = [self._scan(changes), *other_dfs] if changes else other_dfs
        return self._merge(union_all(dfs)).select(self._schema.names)

    def read(self) -> DataFrame:
        """Return the latest full snapshot, merged with later upserts if there are any."""
        base_df, changes = self._current()
        return self._merged(changes, base_df) if changes else base_df

    def read_merged(self) -> DataFrame:
        """Return one row per key, deduplicating the initial data even if there are no upserts."""
        base_df, changes = self._current()
        return self._merged(changes, base_df)

    def upsert(self, rows: DataFrame) -> None:
        base_df, changes = self._current()
        rows = rows.select(self._schema.names)
        if len(changes) < self._max_changes:
            self._write(rows, _CHANGES)
        elif self._scan(changes).count() < base_df.count() * _COMPACTION_RATIO:
            self._write(self._merged(changes, rows), _ALL_CHANGES)
        else:
            self.rewrite(rows)

    def rewrite(self, *new_dfs: DataFrame) -> DataFrame:
        """Compact the table and any new rows into a snapshot that can be read without a shuffle."""
        base_df, changes = self._current()
        return self.replace(self._merged(changes, base_df, *new_dfs))


class DatePartitionedTable:
    """A table partitioned by `run_date`, where each write atomically overwrites a date range.

    Spark's dynamic partition overwrite would leave stale rows in a partition that is now empty,
    and could fail after overwriting only some of the partitions.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        subfolders: Sequence[str] = (),
    ):
        self.folder = folder
        self._schema = schema
        self._format = file_format
        self._options = dict(options or {})
        self._partitions = ["run_date", *subfolders]

    def replace_days(self, rows: DataFrame, days: Days) -> None:
        """Overwrite the partitions for `days` with `rows`. Dates with no rows become empty."""
        if (
            days.first is None
            or days.last is None
            or days.first > days.last
            or days.skipped
        ):
            raise ValueError(
                f"{days} is not an unbroken range from a first to a last day"
            )
        writer = rows.write.format(self._format).options(**self._options)
        with new_version(self.folder, f"{days.first}_{days.last}") as version_dir:
            writer.partitionBy(*self._partitions).save(version_dir.path)

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read each date's partition from the latest commit that covers that date."""
        paths, excluded_days = [], set(days.skipped)
        for commit in reversed(_commits(self.folder)):
            first, last = map(date.fromisoformat, commit.label.split("_"))
            commit_days = set(
                Days(max(first, days.first or first), min(last, days.last or last))
            )
            if partitions := {f"run_date={day}" for day in commit_days - excluded_days}:
                version_dir = Folder(self.folder.spark, commit.path)
                paths += [
                    (version_dir / name).path
                    for name in version_dir.names()
                    if name in partitions
                ]
            excluded_days |= commit_days
        if not paths:
            return create_local_df(self.folder.spark, [], self._schema)
        reader = self.folder.spark.read.format(self._format).schema(self._schema)
        df = reader.options(basePath=self.folder.path, **self._options).load(paths)
        return df.to(StructType.fromDDL(self._schema))
