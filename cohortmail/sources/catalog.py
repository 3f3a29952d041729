"""The segment catalog, loaded as configuration so its rules can be pushed down as scan filters."""

from collections import Counter
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortmail.dates import Days
from cohortmail.functions.text import send_token
from cohortmail.functions.times import explode_date_range
from cohortmail.segments import Rule, Segment
from cohortmail.sources.local import create_local_df
from cohortmail.sources.schemas import get_schema_ddl

# Keeps the catalog small enough to collect and broadcast.
MAX_SEGMENTS = 1000

# `sql_file` is optional and is read as null when absent.
CATALOG_SCHEMA = f"{get_schema_ddl('segment_catalog')}, sql_file string"

_IDENTIFIER_COLUMNS = (
    "segment",
    "display_name",
    "project_id",
    "segment_id",
    "campaign_id",
    "template",
)


def _parse_segment(row: Row) -> Segment:
    missing = [name for name in (*_IDENTIFIER_COLUMNS, "age_days") if row[name] is None]
    if missing:
        raise ValueError(f"catalog entry {row.segment!r} has no {', '.join(missing)}")
    excluded = row.barred_types
    rule = Rule(
        age_days=row.age_days,
        only_type=row.only_type,
        barred_types=(
            None if excluded is None else tuple(t for t in excluded if t is not None)
        ),
        only_code=row.only_code,
        barred_code=row.barred_code,
        unless_code=row.unless_code,
    )
    return Segment(
        *(row[name] for name in _IDENTIFIER_COLUMNS), rule, row.asDict().get("sql_file")
    )


def load_segments(catalog: DataFrame) -> list[Segment]:
    """Collect the catalog and return its segments sorted by key.

    Raises:
        ValueError: if an entry is incomplete, a key is duplicated, or the table has more than
            `MAX_SEGMENTS` rows.
    """
    rows = catalog.limit(MAX_SEGMENTS + 1).collect()
    if len(rows) > MAX_SEGMENTS:
        raise ValueError(f"the catalog has more than {MAX_SEGMENTS} segments")
    segments = sorted(map(_parse_segment, rows), key=lambda segment: segment.key)
    duplicates = [
        key for key, n in Counter(segment.key for segment in segments).items() if n > 1
    ]
    if duplicates:
        raise ValueError(f"the catalog repeats {', '.join(duplicates)}")
    return segments


def read_catalog_file(spark: SparkSession, path: str) -> list[Segment]:
    """Read segments from a JSON array of objects that match the catalog schema."""
    return load_segments(
        spark.read.json(path, CATALOG_SCHEMA, multiLine=True, mode="FAILFAST")
    )


def build_catalog_df(spark: SparkSession, segments: Iterable[Segment]) -> DataFrame:
    """Build a DataFrame of delivery system identifiers, with one row per segment."""
    rows = [
        (s.key, s.display_name, s.project_id, s.segment_id, s.campaign_id, s.template)
        for s in segments
    ]
    return create_local_df(
        spark, rows, ", ".join(f"{name} string" for name in _IDENTIFIER_COLUMNS)
    )


def build_daily_catalog(
    spark: SparkSession, segments: Iterable[Segment], run_date: date
) -> DataFrame:
    """Build the catalog DataFrame with each segment's `send_token` for `run_date`."""
    token = send_token(F.lit(run_date), F.col("display_name"))
    return build_catalog_df(spark, segments).withColumn("send_token", token)


def with_daily_tokens(catalog: DataFrame, days: Days) -> DataFrame:
    """Explode `build_catalog_df` rows over each `run_date` in the range and add `send_token`."""
    daily_df = catalog.withColumn("run_date", explode_date_range(days))
    return daily_df.withColumn(
        "send_token", send_token(F.col("run_date"), F.col("display_name"))
    )
