"""Orchestration of the daily run, from the gate checks to the run registry entry."""

import logging
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortmail.dates import Clock, Days
from cohortmail.functions.times import format_iso_utc, send_time
from cohortmail.operators.campaigns import CAMPAIGN_KEY, define_segments, plan_campaigns
from cohortmail.operators.eligibility import (
    DEFAULT_OPTIONS,
    Options,
    count_null_bounces,
)
from cohortmail.operators.endpoints import SEND_KEY, get_endpoints_for_sends
from cohortmail.operators.registry import (
    AUDIENCE_JOB,
    LOAD_JOB,
    RUN,
    check_gates,
    get_job_entries,
)
from cohortmail.parallel import run_concurrently
from cohortmail.plans import delivery
from cohortmail.plans.selection import DayAudience, select_days
from cohortmail.plans.workspace import OUTCOME_SCHEMA, Workspace
from cohortmail.segments import Segment, get_rules_by_segment
from cohortmail.sources.catalog import build_daily_catalog
from cohortmail.sources.folders import temporary_folder
from cohortmail.sources.local import create_local_df
from cohortmail.sources.snapshots import read_snapshot
from cohortmail.sources.stored import StoredTable
from cohortmail.sources.tables import SOURCE_TABLES, Sources

log = logging.getLogger(__name__)

SCHEDULED = "scheduled"
PAUSED = "paused"
FAILED = "failed"
BLOCKED = "blocked"
NOT_RUN_YET = "not_run_yet"


class Step(StrEnum):
    """The steps a run completes, in execution order."""

    SELECTED = "audiences selected"
    EXPORTED = "exports staged and archived"
    IMPORTED = "endpoints imported"
    CLEARED = "staged files removed"
    PLANNED = "segments defined and campaigns updated"
    RECORDED = "run recorded"


@dataclass(frozen=True)
class SegmentOutcome:
    """The result of a run attempt for one segment."""

    segment: Segment
    status: str
    n_recipients: int | None = None
    used_fallback: bool | None = None
    error: str | None = None

    def as_row(self) -> tuple:
        return (
            self.segment.key,
            self.status,
            self.n_recipients,
            self.used_fallback,
            self.error,
        )


@dataclass(frozen=True)
class RunReport:
    """The result of a run attempt: the gate check `verdict` and an outcome per segment."""

    workspace: Workspace
    clock: Clock
    verdict: str
    outcomes: Sequence[SegmentOutcome]
    recorded: bool = False

    @property
    def n_recipients(self) -> int:
        return sum(outcome.n_recipients or 0 for outcome in self.outcomes)

    def to_frame(self) -> DataFrame:
        """Return the outcomes with each send's token, start time and stored endpoint count."""
        spark, clock = self.workspace.spark, self.clock
        outcomes_df = create_local_df(
            spark,
            [outcome.as_row() for outcome in self.outcomes],
            "segment string, status string, n_recipients long, used_fallback boolean, error string",
        )
        delivered_segments = [
            o.segment for o in self.outcomes if o.status in (SCHEDULED, PAUSED)
        ]
        sends_df = build_daily_catalog(spark, delivered_segments, clock.today).select(
            "segment", *SEND_KEY
        )
        member_counts_df = (
            get_stored_endpoints(self.workspace, sends_df).groupBy("segment").count()
        )
        start_time = format_iso_utc(send_time(F.lit(clock.now), clock.zone))
        n_members = F.when(
            F.col("send_token").isNotNull(), F.coalesce("count", F.lit(0))
        )
        return (
            outcomes_df.join(sends_df, "segment", "left")
            .join(member_counts_df, "segment", "left")
            .select(
                "segment",
                "status",
                "n_recipients",
                "used_fallback",
                "send_token",
                n_members.alias("n_members"),
                F.when(F.col("status") == SCHEDULED, start_time).alias("start_time"),
                "error",
            )
        )


def get_stored_endpoints(workspace: Workspace, sends_df: DataFrame) -> DataFrame:
    """Return the stored endpoints that match the daily catalog rows on project and send token."""
    return get_endpoints_for_sends(workspace.endpoints.read_merged(), sends_df)


def _build_outcome(segment: Segment, audience: DayAudience) -> SegmentOutcome:
    if segment.key in audience.errors:
        return SegmentOutcome(segment, FAILED, error=audience.errors[segment.key])
    size = audience.sizes[segment.key]
    return SegmentOutcome(
        segment, SCHEDULED if size else PAUSED, size, segment.key in audience.fell_back
    )


@dataclass(frozen=True)
class DailyJob:
    """The daily job for one workspace, safe to trigger repeatedly from any scheduler.

    Gate checks allow one run per local day, and only after the upstream load. Every step is
    idempotent and the run is recorded last, so an interrupted run can simply be restarted.
    A segment whose selection, export or import fails does not block the others, and can be
    rerun with `retry`.

    Attributes:
        segments: overrides the workspace's segment catalog.
        from_snapshot: read the sources from the day's snapshot instead of the input folder.
        on_step: progress callback, called after each step.
    """

    workspace: Workspace
    segments: Sequence[Segment] | None = None
    from_snapshot: bool = False
    options: Options = DEFAULT_OPTIONS
    job: str = AUDIENCE_JOB
    upstream_job: str = LOAD_JOB
    on_step: Callable[[Step], None] = log.info

    def start(self, clock: Clock, test_mode: bool = False) -> RunReport:
        """Run the job for `clock.today` if the gate checks pass. A blocked run writes nothing.

        Test mode skips the once-per-day gate and does not update the registry. Everything else,
        including campaign scheduling, runs as usual.
        """
        timer_start = time.monotonic()
        verdict = self._verdict(clock, test_mode)
        if verdict != RUN:
            return self._refusal(clock, verdict)

        staged_at = clock.now if test_mode else None
        audience = self._deliver(self._catalog, clock, staged_at)
        outcomes = [_build_outcome(segment, audience) for segment in self._catalog]
        self._schedule(audience.catalog, clock)
        self._store_outcomes(outcomes, clock)
        if not test_mode:
            self._record(
                audience, clock, timedelta(seconds=time.monotonic() - timer_start)
            )
        return RunReport(
            self.workspace, clock, verdict, outcomes, recorded=not test_mode
        )

    def retry(self, clock: Clock) -> RunReport:
        """Rerun only the segments that are still marked as failed for `clock.today`.

        Skips the once-per-day gate and does not update the registry. The report contains the
        latest outcome of every segment. If there are no failed segments, nothing is written.
        """
        stored_rows = (
            self.workspace.outcomes.read(Days.only(clock.today))
            .orderBy("retry_no")
            .collect()
        )
        verdict = self._verdict(clock, test_mode=True) if stored_rows else NOT_RUN_YET
        if verdict != RUN:
            return self._refusal(clock, verdict)

        segments_by_key = {segment.key: segment for segment in self._catalog}
        outcomes = {
            key: SegmentOutcome(segments_by_key[key], *rest)
            for _, _, key, *rest in stored_rows
            if key in segments_by_key
        }
        failed_segments = [
            outcome.segment for outcome in outcomes.values() if outcome.status == FAILED
        ]
        if failed_segments:
            preserved_keys = {row.segment for row in stored_rows} - {
                segment.key for segment in failed_segments
            }
            audience = self._deliver(
                failed_segments, clock, clock.now, beside=preserved_keys
            )
            retry_outcomes = {
                segment.key: _build_outcome(segment, audience)
                for segment in failed_segments
            }
            self._schedule(audience.catalog, clock, beside=preserved_keys)
            self._store_outcomes(retry_outcomes.values(), clock, after=stored_rows)
            outcomes |= retry_outcomes
        return RunReport(self.workspace, clock, verdict, list(outcomes.values()))

    @property
    def _catalog(self) -> Sequence[Segment]:
        return (
            self.workspace.tables.segments if self.segments is None else self.segments
        )

    def _refusal(self, clock: Clock, verdict: str) -> RunReport:
        log.warning("%s does not start on %s: %s", self.job, clock.today, verdict)
        blocked_outcomes = [
            SegmentOutcome(segment, BLOCKED) for segment in self._catalog
        ]
        return RunReport(self.workspace, clock, verdict, blocked_outcomes)

    def _verdict(self, clock: Clock, test_mode: bool) -> str:
        attempt_df = create_local_df(
            self.workspace.spark,
            [(self.job, self.upstream_job, test_mode)],
            "job string, upstream_job string, test_mode boolean",
        )
        entries_df = get_job_entries(
            self.workspace.known_runs(clock.today), self.job, self.upstream_job
        )
        return check_gates(attempt_df, entries_df, clock).first().verdict

    def _first_start(self, clock: Clock) -> datetime:
        """Return the time of the day's first attempt to pass the gates, recording it if new.

        A restart stages its records with that timestamp, so it repeats the first import exactly
        and cannot overwrite newer data, such as an opt-out.
        """
        markers_dir = self.workspace.root / "starts" / str(clock.today)
        if not markers_dir.names():
            markers_dir.mark(f"{clock.now.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}")
        return datetime.fromisoformat(markers_dir.names()[0])

    def _sources(self, clock: Clock) -> Sources:
        tables = self.workspace.tables
        if self.from_snapshot:
            tables = read_snapshot(self.workspace.snapshots, clock.today)
        return Sources(*tables.validated(*SOURCE_TABLES))

    def _deliver(
        self,
        segments: Sequence[Segment],
        clock: Clock,
        staged_at: datetime | None,
        beside: Collection[str] = (),
    ) -> DayAudience:
        """Select, export and import recipients. `staged_at=None` uses the day's first start time."""
        workspace = self.workspace
        rules = get_rules_by_segment(segments)
        sources = self._sources(clock)
        fallback_df = workspace.fallback_recipients
        staged_at = staged_at or self._first_start(clock)
        with temporary_folder(workspace.spark, "daily") as scratch:
            [audience] = select_days(
                sources, segments, [clock.today], fallback_df, self.options, scratch
            )
            # If no rule matched any recipients, check for the likely cause: null bounces.
            if all(
                key in audience.fell_back or not audience.sizes[key] for key in rules
            ):
                count_null_bounces(sources.hard_bounces)
            self.on_step(Step.SELECTED)
            export_audience = partial(delivery.export_day, workspace, beside=beside)
            audience, staged_export = audience.sparing_failures(export_audience)
            self.on_step(Step.EXPORTED)

            def validate_export(subset: DayAudience) -> DataFrame:
                validated_df = delivery.validate_staged_records(
                    subset, staged_export, staged_at
                )
                return delivery.materialize_verdicts(validated_df, scratch)

            audience, materialized_df = audience.sparing_failures(validate_export)
            delivery.merge_records(workspace, materialized_df)
        self.on_step(Step.IMPORTED)
        staged_export.remove()
        self.on_step(Step.CLEARED)
        return audience

    def _schedule(
        self, catalog_df: DataFrame, clock: Clock, beside: Collection[str] = ()
    ) -> None:
        def write_table(table: StoredTable, df: DataFrame) -> DataFrame:
            if beside:
                df = df.unionByName(table.read().filter(F.col("segment").isin(*beside)))
            return table.replace(df.coalesce(1))

        # Both tables have one row per segment, and are written before any campaign can use them.
        workspace, plan_df = self.workspace, plan_campaigns(catalog_df, clock)
        _, full_plan_df = run_concurrently(
            workspace.spark,
            [
                lambda: write_table(
                    workspace.definitions, define_segments(catalog_df, clock)
                ),
                lambda: write_table(workspace.plan, plan_df),
            ],
        )
        if beside:
            # A campaign shared with a `beside` segment must end up as if all had run together.
            plan_df = full_plan_df.join(plan_df, CAMPAIGN_KEY, "left_semi")
        delivery.update_campaigns(workspace, plan_df)
        self.on_step(Step.PLANNED)

    def _store_outcomes(
        self,
        outcomes: Collection[SegmentOutcome],
        clock: Clock,
        after: Sequence[Row] = (),
    ) -> None:
        """Overwrite the day's outcomes, or append to the `after` rows with the next `retry_no`."""
        retry_no = after[-1].retry_no + 1 if after else 0
        rows = [
            *after,
            *((clock.today, retry_no, *outcome.as_row()) for outcome in outcomes),
        ]
        outcomes_df = create_local_df(self.workspace.spark, rows, OUTCOME_SCHEMA)
        self.workspace.outcomes.replace_days(
            outcomes_df.coalesce(1), Days.only(clock.today)
        )

    def _record(self, audience: DayAudience, clock: Clock, elapsed: timedelta) -> None:
        # Record the start time, so a run that ends after midnight does not block the next one.
        comment = f"{sum(audience.sizes.values())} recipients"
        if audience.errors:
            comment += f"; failed: {', '.join(audience.errors)}"
        delivery.record_run(self.workspace.registry, self.job, clock, elapsed, comment)
        self.on_step(Step.RECORDED)
