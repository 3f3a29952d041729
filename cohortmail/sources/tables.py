"""Readers for the input tables."""

import logging
from dataclasses import dataclass, fields
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cohortmail.parallel import run_concurrently
from cohortmail.segments import Rule, Segment, get_rules_by_segment
from cohortmail.sources.catalog import CATALOG_SCHEMA, load_segments
from cohortmail.sources.folders import Folder
from cohortmail.sources.schemas import (
    ACTIVATION_MONTH,
    conform_to_schema,
    get_schema_ddl,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Sources:
    """The five source tables for audience selection, independent of how they are loaded."""

    contacts: DataFrame
    users: DataFrame
    order_lines: DataFrame
    subscriptions: DataFrame
    hard_bounces: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.contacts.sparkSession


SOURCE_TABLES = tuple(field.name for field in fields(Sources))


class Tables:
    """A directory of input tables, each a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def __contains__(self, table: str) -> bool:
        return Folder(self.spark, self.path(table)).exists()

    def _scan(self, table: str) -> DataFrame:
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self._scan(table).drop(ACTIVATION_MONTH)

    def validated(self, *tables: str) -> list[DataFrame]:
        """Read the tables and validate their file schemas, as missing columns would read as null.

        Raises:
            SchemaError: if a column is missing or has an incompatible type.
        """

        def read_and_validate(table: str) -> DataFrame:
            return conform_to_schema(self.spark.read.parquet(self.path(table)), table)

        return run_concurrently(
            self.spark, [partial(read_and_validate, table) for table in tables]
        )

    @cached_property
    def sources(self) -> Sources:
        return Sources(*map(self._scan, SOURCE_TABLES))

    @cached_property
    def segments(self) -> list[Segment]:
        catalog = self.spark.read.schema(CATALOG_SCHEMA).parquet(
            self.path("segment_catalog")
        )
        return load_segments(catalog)

    @property
    def rules(self) -> dict[str, Rule]:
        """Rules by segment key. SQL-defined segments have no rule and are logged as a warning."""
        if sql_segments := [
            segment.key for segment in self.segments if segment.sql_file is not None
        ]:
            log.warning(
                "left out, as SQL files define them: %s", ", ".join(sql_segments)
            )
        return get_rules_by_segment(self.segments)
