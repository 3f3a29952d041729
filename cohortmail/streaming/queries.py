"""Named queries that replay a directory of input tables through the streaming jobs.

These also serve as backfills: afterwards, a job can resume from its checkpoint under `out_dir`.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortmail.dates import AS_OF, Clock
from cohortmail.operators.endpoints import ENDPOINT_SUMMARY_COLUMNS
from cohortmail.plans.delivery import selected_days
from cohortmail.plans.workspace import Workspace
from cohortmail.sources.tables import Tables
from cohortmail.streaming.streams import Streams


def _create_streams(
    spark: SparkSession, data_dir: str, out_dir: str | None, clock: Clock
) -> Streams:
    return Streams(Workspace(Tables(spark, data_dir), out_dir), clock)


def stream_endpoint_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import staged files in micro-batches, delete them, and return the full endpoint store."""
    streams = _create_streams(spark, data_dir, out_dir, AS_OF).replay("staged_records")
    return streams.endpoint_import().catch_up().select(ENDPOINT_SUMMARY_COLUMNS)


def stream_staged_exports(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = AS_OF,
    days_back: Sequence[int] = (2, 1, 0),
    out_dir: str | None = None,
) -> DataFrame:
    """Export recent days as CSV, import each on arrival, and return the full endpoint store."""
    workspace = Workspace(Tables(spark, data_dir), out_dir)
    run_clocks = [
        replace(clock, now=clock.now - timedelta(offset)) for offset in days_back
    ]
    with selected_days(
        workspace, [run_clock.today for run_clock in run_clocks]
    ) as days:
        for run_clock, day in zip(run_clocks, days, strict=True):
            streams = Streams(workspace, run_clock)
            streams.exports.stage(day.records(), run_clock.now)
            streams.export_import().catch_up()
    return workspace.endpoints.read_merged().select(ENDPOINT_SUMMARY_COLUMNS)


def stream_send_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the send queue incrementally as orders arrive, so late orders miss no step."""
    streams = _create_streams(spark, data_dir, out_dir, AS_OF).replay("subscriptions")
    return streams.send_queue().catch_up()


def stream_bounce_cancellations(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Return the pending sends that are cancelled as bounces arrive for their addresses."""
    streams = _create_streams(spark, data_dir, out_dir, clock).replay("hard_bounces")
    return streams.bounce_cancellations().catch_up()


def stream_cohort_counts(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Incrementally count orders, and those too late for step one, by activation date."""
    streams = _create_streams(spark, data_dir, out_dir, clock).replay("subscriptions")
    return streams.cohort_counts().catch_up()


def stream_bounced_endpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find endpoints that bounced within three days of import, using a stream-stream join."""
    streams = _create_streams(spark, data_dir, out_dir, AS_OF).replay(
        "endpoints", "hard_bounces"
    )
    return streams.bounced_endpoints().catch_up()
