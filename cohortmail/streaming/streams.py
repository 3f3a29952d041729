"""Build a workspace's streaming jobs from its inboxes and input tables."""

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from cohortmail.dates import Clock
from cohortmail.plans.workspace import Workspace
from cohortmail.streaming.cohorts import cohort_count_job
from cohortmail.streaming.endpoints import bounce_match_job, import_job
from cohortmail.streaming.exports import ExportQueue, export_import_job
from cohortmail.streaming.inbox import Inbox, clearing
from cohortmail.streaming.job import StreamJob
from cohortmail.streaming.sends import cancellation_job, send_queue_job

JOB_NAMES = (
    "endpoint_import",
    "export_import",
    "send_queue",
    "bounce_cancellations",
    "cohort_counts",
    "bounced_endpoints",
)


class Streams:
    """Streaming job factory. New rows land in `inbox/<table>`; each job has a state directory."""

    def __init__(self, workspace: Workspace, clock: Clock):
        self._workspace = workspace
        self._tables = workspace.tables
        self._clock = clock
        self._inboxes: dict[str, Inbox] = {}

    def inbox(self, table: str) -> Inbox:
        if table not in self._inboxes:
            self._inboxes[table] = Inbox(self._workspace.root / "inbox" / table, table)
        return self._inboxes[table]

    def replay(self, *tables: str) -> "Streams":
        """Copy the given input tables to their inboxes to backfill new jobs."""
        for table in tables:
            self.inbox(table).replay(self._tables[table])
        return self

    def _stream(self, table: str) -> DataFrame:
        return self.inbox(table).stream()

    @cached_property
    def exports(self) -> ExportQueue:
        return ExportQueue(self._workspace.root / "export_queue")

    def endpoint_import(self) -> StreamJob:
        inbox = self.inbox("staged_records")
        job = import_job(inbox.stream(), self._workspace)
        return replace(job, scope=partial(clearing, inbox.folder))

    def export_import(self) -> StreamJob:
        return export_import_job(self.exports, self._workspace)

    def send_queue(self) -> StreamJob:
        sources = replace(
            self._tables.sources, subscriptions=self._stream("subscriptions")
        )
        return send_queue_job(
            sources, self._tables.rules, self._workspace.root / "send_queue"
        )

    def bounce_cancellations(self) -> StreamJob:
        sources = replace(
            self._tables.sources, hard_bounces=self._stream("hard_bounces")
        )
        job_dir = self._workspace.root / "bounce_cancellations"
        return cancellation_job(sources, self._tables.rules, self._clock.today, job_dir)

    def cohort_counts(self) -> StreamJob:
        job_dir = self._workspace.root / "cohort_counts"
        return cohort_count_job(
            self._stream("subscriptions"), job_dir, self._clock.zone
        )

    def bounced_endpoints(self) -> StreamJob:
        job_dir = self._workspace.root / "bounced_endpoints"
        return bounce_match_job(
            self._stream("endpoints"), self._stream("hard_bounces"), job_dir
        )
