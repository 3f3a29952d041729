"""Daily recipient selection and backfills of past audiences."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import Clock, Days
from cohortmail.functions.logic import union_all
from cohortmail.functions.text import send_token
from cohortmail.functions.times import local_date
from cohortmail.operators.audience import (
    build_fallback_rows,
    select_audience,
    with_segment_sizes,
)
from cohortmail.operators.eligibility import DEFAULT_OPTIONS, Options
from cohortmail.operators.endpoints import to_endpoints
from cohortmail.operators.registry import AUDIENCE_JOB, is_completed
from cohortmail.operators.sql_audience import (
    SharedSelection,
    select_by_sql,
    select_catalog,
)
from cohortmail.segments import Segment, get_rules_by_segment
from cohortmail.sources.catalog import build_daily_catalog
from cohortmail.sources.folders import Folder, materialize
from cohortmail.sources.local import lookup
from cohortmail.sources.stored import DatePartitionedTable
from cohortmail.sources.tables import Sources

log = logging.getLogger(__name__)

# Errors that can affect a single segment: its SQL file or export cannot be read, analysed,
# executed or written, or has the wrong columns.
_SEGMENT_ERRORS = (OSError, ValueError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class DayAudience:
    """A day's recipients, materialized once so that every output uses the same rows.

    Attributes:
        segments: the segments that have not failed.
        rows: the recipients, with columns `segment`, `email`, `greeting` and `is_fallback`.
        sizes: the row count of each segment in `segments`.
        fell_back: the keys of the segments that use the fallback recipients.
        errors: the error message of each failed segment.
    """

    run_date: date
    segments: Sequence[Segment]
    rows: DataFrame
    sizes: Mapping[str, int]
    fell_back: Sequence[str]
    errors: Mapping[str, str]

    @cached_property
    def catalog(self) -> DataFrame:
        """One row per segment with its names, `send_token` and `n_recipients`."""
        catalog_df = build_daily_catalog(
            self.rows.sparkSession, self.segments, self.run_date
        )
        return catalog_df.withColumn(
            "n_recipients", lookup(self.sizes, F.col("segment"), "bigint")
        )

    def records(self) -> DataFrame:
        """Return `segment` and the six endpoint fields for every recipient."""
        tokens = dict(self.catalog.select("segment", "send_token").collect())
        tagged_df = self.rows.withColumn(
            "send_token", lookup(tokens, F.col("segment"), "string")
        )
        return to_endpoints(tagged_df.drop("is_fallback"))

    def only(self, *keys: str) -> "DayAudience":
        return replace(
            self,
            segments=[segment for segment in self.segments if segment.key in keys],
            rows=self.rows.filter(F.col("segment").isin(*keys)),
            sizes={key: self.sizes[key] for key in keys},
        )

    def sparing_failures[T](
        self, step: Callable[["DayAudience"], T]
    ) -> tuple["DayAudience", T]:
        """Run an idempotent step, isolating per-segment failures.

        The step first runs on all segments at once. If that fails, it runs on each segment
        separately to identify the failing ones, then once more without them. An error in that
        final run is not segment-specific, so it propagates.

        Returns the audience of the successful segments and the step's result.
        """
        try:
            return self, step(self)
        except _SEGMENT_ERRORS as error:
            log.warning("trying each segment alone after: %s", _summarize_error(error))
        errors = dict(self.errors)
        for key in self.sizes:
            try:
                step(self.only(key))
            except _SEGMENT_ERRORS as error:
                errors[key] = _summarize_error(error)
                log.error("segment %s failed: %s", key, errors[key])
        remaining = replace(
            self.only(*(key for key in self.sizes if key not in errors)), errors=errors
        )
        return remaining, step(remaining)


def _summarize_error(error: Exception) -> str:
    """Return the error message without the query plan or stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def _select_by_sql_files(
    sources: Sources,
    segments: Sequence[Segment],
    run_date: date,
    scratch: Folder | None,
) -> tuple[list[DataFrame], dict[str, str]]:
    """Run each segment's SQL file; return the recipient DataFrames and errors by segment key."""
    recipient_dfs, errors = [], {}
    for segment in segments:
        if segment.sql_file is None:
            continue
        try:
            recipients_df = select_by_sql(sources, segment.sql_file, run_date)
            recipient_dfs.append(
                materialize(
                    recipients_df.withColumn("segment", F.lit(segment.key)), scratch
                )
            )
        except _SEGMENT_ERRORS as error:
            errors[segment.key] = _summarize_error(error)
            log.error("segment %s failed: %s", segment.key, errors[segment.key])
    return recipient_dfs, errors


def _apply_fallback(audience: DayAudience, fallback_df: DataFrame) -> DayAudience:
    empty_segments = [key for key, size in audience.sizes.items() if size == 0]
    n_fallback = fallback_df.count() if empty_segments else 0
    if n_fallback == 0:
        return audience
    log.warning(
        "nobody is due on %s in %s: using the fallback",
        audience.run_date,
        ", ".join(empty_segments),
    )
    fallback_rows_df = build_fallback_rows(fallback_df, empty_segments).withColumn(
        "is_fallback", F.lit(True)
    )
    sizes = {**audience.sizes, **dict.fromkeys(empty_segments, n_fallback)}
    return replace(
        audience,
        rows=audience.rows.unionByName(fallback_rows_df),
        sizes=sizes,
        fell_back=empty_segments,
    )


def select_days(
    sources: Sources,
    segments: Sequence[Segment],
    run_dates: Sequence[date],
    fallback_df: DataFrame | None = None,
    options: Options = DEFAULT_OPTIONS,
    scratch: Folder | None = None,
) -> Iterator[DayAudience]:
    """Yield the audience for each run date, using `fallback_df`, if given, for empty segments.

    All dates and rule-based segments share a single pass over the sources. Each SQL file runs
    separately, so a broken file fails only its own segment.
    """
    audience_df = select_audience(
        sources, get_rules_by_segment(segments), Days.only(*run_dates), options
    )
    rule_audience_df = materialize(audience_df, scratch)
    for run_date in run_dates:
        sql_audience_dfs, errors = _select_by_sql_files(
            sources, segments, run_date, scratch
        )
        daily_df = rule_audience_df.filter(F.col("run_date") == run_date).drop(
            "run_date"
        )
        recipients_df = union_all([daily_df, *sql_audience_dfs]).withColumn(
            "is_fallback", F.lit(False)
        )
        counts = dict(recipients_df.groupBy("segment").count().collect())
        successful_segments = [
            segment for segment in segments if segment.key not in errors
        ]
        sizes = {
            segment.key: counts.get(segment.key, 0) for segment in successful_segments
        }
        audience = DayAudience(
            run_date,
            successful_segments,
            recipients_df,
            sizes,
            fell_back=[],
            errors=errors,
        )
        yield (
            audience if fallback_df is None else _apply_fallback(audience, fallback_df)
        )


def get_catalog_with_sizes(
    sources: Sources, segments: Sequence[Segment], run_date: date
) -> DataFrame:
    """Return the daily catalog with `n_recipients` per segment, for jobs that only need counts."""
    audience_df = select_catalog(sources, segments, Days.only(run_date))
    catalog_df = build_daily_catalog(sources.spark, segments, run_date)
    return with_segment_sizes(catalog_df, audience_df.withColumn("n_rows", F.lit(1)))


def build_sql_file_endpoints(
    sources: Sources,
    sql_file: str | Path,
    display_name: str,
    run_date: date,
    fallback_df: DataFrame,
) -> DataFrame:
    """Build endpoint records for a SQL file's audience, using `fallback_df` if no rows match."""
    recipients_df = materialize(select_by_sql(sources, sql_file, run_date))
    if recipients_df.isEmpty():
        log.warning(
            "nobody is due on %s in %s: using the fallback", run_date, display_name
        )
        recipients_df = build_fallback_rows(fallback_df, [display_name]).drop("segment")
    token = send_token(F.lit(run_date), F.lit(display_name))
    return to_endpoints(recipients_df.withColumn("send_token", token))


def backfill(
    sources: Sources,
    segments: Sequence[Segment],
    days: Days,
    table: DatePartitionedTable,
    options: Options = DEFAULT_OPTIONS,
    shared: SharedSelection | None = None,
) -> DataFrame:
    """Rebuild and write the audiences for a date range, using the current source data."""
    audience_df = select_catalog(sources, segments, days, options, shared)
    # Rebalancing writes one file per low-volume day and splits high-volume days across tasks.
    table.replace_days(audience_df.hint("rebalance", "run_date"), days)
    return table.read(days)


def find_missed_days(
    attempts_df: DataFrame, clock: Clock, job: str = AUDIENCE_JOB
) -> Days:
    """Return the days without a completed run, from the job's first attempt through yesterday."""
    attempt_date = local_date(F.col("started_at"), clock.zone)
    daily_status_df = (
        attempts_df.filter(F.col("job") == job)
        .groupBy(attempt_date)
        .agg(F.bool_or(is_completed()))
    )
    completed_by_date = dict(daily_status_df.collect())
    return Days(
        first=min(completed_by_date, default=clock.today),
        last=clock.today - timedelta(1),
        skipped=frozenset(
            day for day, completed in completed_by_date.items() if completed
        ),
    )


def find_missed_sends(
    sources: Sources,
    segments: Sequence[Segment],
    attempts_df: DataFrame,
    clock: Clock,
    shared: SharedSelection | None = None,
) -> DataFrame:
    """Return the sends from days that the daily job missed, with the number of days late."""
    return select_catalog(
        sources, segments, find_missed_days(attempts_df, clock), shared=shared
    ).select(
        F.col("run_date").alias("missed_date"),
        "segment",
        "email",
        "greeting",
        F.datediff(F.lit(clock.today), "run_date").alias("days_late"),
    )
