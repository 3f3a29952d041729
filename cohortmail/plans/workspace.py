"""State that the jobs persist between runs, stored under one root folder."""

from collections.abc import Callable
from contextlib import suppress
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from cohortmail.functions.logic import union_all
from cohortmail.operators.endpoints import (
    latest_endpoints,
    merge_opt_outs,
    extract_opt_outs,
)
from cohortmail.sources.exports import ExportArchive, StagingArea
from cohortmail.sources.folders import resolve_output_folder
from cohortmail.sources.local import create_local_df
from cohortmail.sources.schemas import get_schema_ddl
from cohortmail.sources.snapshots import SNAPSHOTS, read_snapshot
from cohortmail.sources.stored import DatePartitionedTable, KeyedTable, StoredTable
from cohortmail.sources.tables import Tables

# Schema of a run attempt's per-segment outcome. `retry_no` is 0 for the day's full run.
OUTCOME_SCHEMA = (
    "run_date date, retry_no int, segment string, status string, n_recipients long, "
    "used_fallback boolean, error string"
)


class Workspace:
    """The jobs' read-only input tables and their output folder.

    The endpoint store, campaigns and registry are initialized from the corresponding input
    tables, or start empty if those are missing. Without `root`, a new scratch folder is used.

    `warehouse_registry` reads the registry in which other systems record their runs. If it is
    provided, the workspace registry starts empty.
    """

    def __init__(
        self,
        tables: Tables,
        root: str | None = None,
        warehouse_registry: Callable[[], DataFrame] | None = None,
    ):
        self._warehouse_registry = warehouse_registry
        self.spark = tables.spark
        self.tables = tables
        self.root = resolve_output_folder(tables.spark, root)
        self.staging = StagingArea(self.root)
        self.snapshots = self.root / SNAPSHOTS
        self.archive = ExportArchive(self.root / "archive")
        self.manifest = StoredTable(self.root / "export_manifest")
        self.definitions = StoredTable(self.root / "segment_definitions")
        self.plan = StoredTable(self.root / "campaign_plan")
        self.suppressions = StoredTable(self.root / "suppressions")
        self.order_history = StoredTable(self.root / "order_history")
        self.outcomes = DatePartitionedTable(self.root / "outcomes", OUTCOME_SCHEMA)
        self.audiences = DatePartitionedTable(
            self.root / "audiences",
            "run_date date, segment string, email string, greeting string",
        )

    def _input_or_empty(self, table_name: str) -> DataFrame:
        if table_name in self.tables:
            return self.tables[table_name]
        return create_local_df(self.spark, [], get_schema_ddl(table_name))

    @cached_property
    def fallback_recipients(self) -> DataFrame:
        return self._input_or_empty("fallback_recipients")

    @cached_property
    def endpoints(self) -> KeyedTable:
        initial_df = self._input_or_empty("endpoints")
        return KeyedTable(self.root / "endpoints", initial_df, latest_endpoints)

    @property
    def opt_outs(self) -> KeyedTable:
        """The full opt-out history, derived from the endpoint store until the first import."""
        initial_df = extract_opt_outs(self.endpoints.read())
        return KeyedTable(self.root / "opt_outs", initial_df, merge_opt_outs)

    @cached_property
    def campaigns(self) -> StoredTable:
        return StoredTable(self.root / "campaigns", self._input_or_empty("campaigns"))

    @cached_property
    def registry(self) -> StoredTable:
        initial_df = self._input_or_empty("run_registry")
        initial_df = initial_df.limit(0) if self._warehouse_registry else initial_df
        return StoredTable(self.root / "run_registry", initial_df)

    def known_runs(self, today: date) -> DataFrame:
        """Return the union of the workspace, live warehouse and snapshot run registries."""
        read_external_registry = self._warehouse_registry or partial(
            self._input_or_empty, "run_registry"
        )
        registry_dfs = [self.registry.read(), read_external_registry()]
        with suppress(FileNotFoundError):
            snapshot = read_snapshot(self.snapshots, today)
            registry_dfs += (
                [snapshot["run_registry"]] if "run_registry" in snapshot else []
            )
        return union_all(registry_dfs)

    @cached_property
    def quarantine(self) -> KeyedTable:
        """Records rejected during import, with their raw text and rejection reason."""
        empty_df = create_local_df(
            self.spark, [], f"{get_schema_ddl('staged_records')}, reason string"
        )
        return KeyedTable(self.root / "quarantine", empty_df, lambda df: df.distinct())
