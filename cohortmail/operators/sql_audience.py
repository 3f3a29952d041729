"""Custom audiences defined in SQL files, for cases that the catalog's rules cannot express."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import Days
from cohortmail.operators.audience import select_audience
from cohortmail.operators.eligibility import DEFAULT_OPTIONS, Options
from cohortmail.parallel import run_concurrently
from cohortmail.segments import Segment, get_rules_by_segment
from cohortmail.sources.buckets import bucket_sources
from cohortmail.sources.folders import materialize, create_scratch_folder
from cohortmail.sources.local import create_local_df
from cohortmail.sources.schemas import SchemaError, lowercase_column_names
from cohortmail.sources.tables import SOURCE_TABLES, Sources

log = logging.getLogger(__name__)

# With at least this many SQL file runs, bucketing the sources once is cheaper than shuffling them
# in every run.
MIN_RUNS_FOR_BUCKETING = 3

# Ranges of up to this many days run one query per day, so the date is a literal usable for pruning.
FEW_DAYS_THRESHOLD = 3

_TRAILING_SEMICOLON = re.compile(r";(?=(?:\s|--[^\n]*+)*+\Z)")

# Match comments, string literals and quoted identifiers in full to skip parameters inside them.
_DATE_PARAMETER = re.compile(
    r"""
    --[^\n]* | /\*.*?\*/ | `[^`]*`
    | \b[rR]'[^']*' | \b[rR]"[^"]*" | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*"
    | (?P<parameter>(?<![\w:]):run_date\b)
    """,
    re.VERBOSE | re.DOTALL,
)

_SOURCE_CTES = ", ".join(
    f"{table} AS (SELECT * FROM {{{table}}})" for table in SOURCE_TABLES
)


@dataclass(frozen=True)
class SharedSelection:
    """Materialized catalog audiences for a set of dates, with the inputs that produced them."""

    sources: Sources
    segments: tuple[Segment, ...]
    dates: frozenset[date]
    options: Options
    rows: DataFrame

    def covers(
        self,
        sources: Sources,
        segments: Sequence[Segment],
        days: Days,
        options: Options,
    ) -> bool:
        """Return whether `select_catalog` can reuse this selection for the given arguments."""
        return (
            sources is self.sources
            and (tuple(segments), options) == (self.segments, self.options)
            and None not in (days.first, days.last)
            and self.dates.issuperset(days)
        )


def _read_query(sql_file: str | Path) -> str:
    query = _TRAILING_SEMICOLON.sub(
        "", Path(sql_file).read_text(encoding="utf-8-sig"), count=1
    )
    return query.replace("{", "{{").replace("}", "}}")


def select_by_sql(sources: Sources, sql_file: str | Path, run_date: date) -> DataFrame:
    """Return `email` and `greeting` for the recipients selected by the SQL file's query.

    The query can reference the five source tables by name and the date as `:run_date`. It runs
    as a subquery, so it cannot be a command, and it does not affect the session's views.

    Raises:
        SchemaError: if the query does not return exactly the string columns `address` and `name`.
    """
    query = _read_query(sql_file)
    df = sources.spark.sql(
        f"WITH {_SOURCE_CTES} SELECT * FROM ({query}\n)",
        args={"run_date": run_date},
        **vars(sources),
    )
    df = lowercase_column_names(df)
    columns = sorted(df.dtypes)
    if columns != [("address", "string"), ("name", "string")]:
        raise SchemaError(
            f"{sql_file} must return text columns address and name, not {columns}"
        )
    return df.select(F.col("address").alias("email"), F.col("name").alias("greeting"))


def select_days_by_sql(
    sources: Sources, sql_file: str | Path, dates: Sequence[date]
) -> DataFrame:
    """Return the `select_by_sql` results for all dates in one query, tagged with `run_date`.

    The query is lateral-joined to the dates. Spark decorrelates its date predicates into joins,
    so the tables are scanned once for all dates.

    Raises:
        AnalysisException: if Spark cannot decorrelate the query, for example when the right side
            of an outer, semi or anti join depends on the date.
    """
    # Analyze the query for one date first to apply the same validation as a single-day run.
    select_by_sql(sources, sql_file, dates[0])
    query = _DATE_PARAMETER.sub(
        lambda match: "_runs._date" if match["parameter"] else match[0],
        _read_query(sql_file),
    )
    return sources.spark.sql(
        f"WITH {_SOURCE_CTES} SELECT _date AS run_date, address AS email, name AS greeting "
        f"FROM {{runs}} AS _runs JOIN LATERAL ({query}\n)",
        runs=create_local_df(sources.spark, [(day,) for day in dates], "_date date"),
        **vars(sources),
    )


def select_catalog(
    sources: Sources,
    segments: Sequence[Segment],
    days: Days,
    options: Options = DEFAULT_OPTIONS,
    shared: SharedSelection | None = None,
) -> DataFrame:
    """Return `run_date`, `segment`, `email` and `greeting` for all rule-based and SQL segments.

    Rule-based segments use `options` and share one pass for all days. SQL files are executed
    eagerly and require a bounded date range. Above FEW_DAYS_THRESHOLD days, each file also runs in
    one pass if Spark supports it. Otherwise each day gets its own query plan, because a union of
    hundreds would take longer to optimize than to execute. When there are enough per-day runs,
    they share a bucketed copy of the large tables to avoid repeated shuffles. If `shared` covers
    the request, no source is read.
    """
    if shared and shared.covers(sources, segments, days, options):
        return shared.rows.filter(F.col("run_date").isin(list(days)))
    sql_segments = [segment for segment in segments if segment.sql_file is not None]
    dates = list(days) if sql_segments else []
    if not dates:
        return select_audience(sources, get_rules_by_segment(segments), days, options)
    folder = create_scratch_folder(sources.spark, "audiences")
    output_paths = []

    def write_audience(segment: Segment, df: DataFrame) -> None:
        path = folder.new_child("run").path
        df.withColumn("segment", F.lit(segment.key)).write.parquet(path)
        output_paths.append(path)

    def try_write_all_days(segment: Segment) -> bool:
        try:
            write_audience(
                segment, select_days_by_sql(sources, segment.sql_file, dates)
            )
        except (PySparkException, Py4JJavaError):
            log.info("running %s day by day instead", segment.sql_file, exc_info=True)
            return False
        return True

    def write_day(segment: Segment, day: date) -> None:
        df = select_by_sql(sources, segment.sql_file, day)
        write_audience(segment, df.withColumn("run_date", F.lit(day)))

    if len(dates) > FEW_DAYS_THRESHOLD:
        results = run_concurrently(
            sources.spark,
            [partial(try_write_all_days, segment) for segment in sql_segments],
        )
        sql_segments = [
            segment
            for segment, succeeded in zip(sql_segments, results, strict=True)
            if not succeeded
        ]
    runs = [
        partial(write_day, segment, day) for segment in sql_segments for day in dates
    ]
    if len(runs) >= MIN_RUNS_FOR_BUCKETING:
        sources = bucket_sources(sources)
    rule_audiences = select_audience(
        sources, get_rules_by_segment(segments), days, options
    )
    run_concurrently(sources.spark, runs)
    return rule_audiences.unionByName(
        sources.spark.read.schema(rule_audiences.schema).parquet(*output_paths)
    )


def build_shared_selection(
    sources: Sources,
    segments: Sequence[Segment],
    days: Days,
    options: Options = DEFAULT_OPTIONS,
) -> SharedSelection:
    """Materialize audiences in one pass for reuse by several jobs. `days` must be bounded."""
    audiences = materialize(select_catalog(sources, segments, days, options))
    return SharedSelection(
        sources, tuple(segments), frozenset(days), options, audiences
    )
