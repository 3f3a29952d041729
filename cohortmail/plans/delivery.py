"""Idempotent steps that export and import a day's recipients and schedule their campaigns."""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import Clock
from cohortmail.functions import times
from cohortmail.operators import campaigns, endpoints
from cohortmail.operators.registry import upsert_entries
from cohortmail.parallel import run_concurrently
from cohortmail.plans.selection import DayAudience, select_days
from cohortmail.plans.workspace import Workspace
from cohortmail.sources.exports import StagedExport
from cohortmail.sources.folders import Folder, materialize, temporary_folder
from cohortmail.sources.local import create_local_df, lookup
from cohortmail.sources.stored import StoredTable

log = logging.getLogger(__name__)

# Job metadata written to the run registry.
LANGUAGE = "PySpark"
FREQUENCY = "Diaria"


@contextmanager
def selected_days(
    workspace: Workspace, run_dates: Sequence[date], with_fallback: bool = True
) -> Iterator[Iterator[DayAudience]]:
    """Yield the workspace catalog's audience per date, materialized until the context exits."""
    sources = workspace.tables.sources
    segments = workspace.tables.segments
    fallback_df = workspace.fallback_recipients if with_fallback else None
    with temporary_folder(workspace.spark, "export") as scratch:
        yield select_days(sources, segments, run_dates, fallback_df, scratch=scratch)


def export_day(
    workspace: Workspace, day: DayAudience, beside: Collection[str] = ()
) -> StagedExport:
    """Stage the day's records as CSV and archive a copy.

    Records already archived for the segments in `beside` are preserved.
    """
    records_df = day.records()
    staged_export, _ = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.staging.stage(records_df),
            lambda: workspace.archive.keep(records_df, day.run_date, beside),
        ],
    )
    return staged_export


def archive_days(workspace: Workspace, run_dates: Sequence[date]) -> None:
    """Export each day in turn and delete its staged files, leaving only the archived copies."""
    with selected_days(workspace, run_dates) as audiences:
        for audience in audiences:
            export_day(workspace, audience).remove()


def _export_path(staged_export: StagedExport) -> Column:
    paths = {
        segment: folder.path for segment, folder in staged_export.by_segment.items()
    }
    return lookup(paths, F.col("segment"), "string")


def write_manifest(
    workspace: Workspace, day: DayAudience, staged_export: StagedExport
) -> DataFrame:
    """Write the manifest of staged exports, with sizes computed from the staged files."""
    sends_df = day.catalog.select("segment", "project_id", "send_token")
    manifest_df = sends_df.join(
        endpoints.compute_export_sizes(staged_export.read()), "segment"
    )
    return workspace.manifest.replace(
        manifest_df.withColumn("path", _export_path(staged_export))
    )


def validate_staged_records(
    day: DayAudience, staged_export: StagedExport, staged_at: datetime
) -> DataFrame:
    """Validate the staged records of the day's segments, matching `validate_records` output."""
    project_ids = {segment.key: segment.project_id for segment in day.segments}
    metadata_columns = {
        "project_id": lookup(project_ids, F.col("segment"), "string"),
        "file_name": _export_path(staged_export),
        "record_no": F.lit(None).cast("bigint"),
        "staged_at": F.lit(staged_at),
        "csv_text": endpoints.record_text(),
    }
    records_df = staged_export.read().filter(F.col("segment").isin(*project_ids))
    return endpoints.add_validation_verdict(records_df.withColumns(metadata_columns))


def materialize_verdicts(validated_df: DataFrame, scratch: Folder) -> DataFrame:
    """Materialize the data `merge_records` needs, so parsing and validation run only once."""
    raw_text = F.when(F.col("verdict") != endpoints.ACCEPTED, F.col("csv_text"))
    return materialize(validated_df.withColumn("csv_text", raw_text), scratch)


def merge_records(
    workspace: Workspace, materialized_df: DataFrame, rewrite: bool = False
) -> None:
    """Merge accepted records into the endpoint store and quarantine rejected ones.

    A merge can overwrite an opt-out, so opt-outs are saved to their ledger first. With
    `rewrite`, the whole store is rewritten; otherwise only the new records are written.
    """
    store = workspace.endpoints
    ledger = workspace.opt_outs
    accepted_df = endpoints.get_accepted_endpoints(materialized_df)
    rejected_df = endpoints.get_rejected_records(materialized_df)
    write_opt_outs = ledger.upsert if ledger.is_written() else ledger.rewrite
    write_endpoints = store.rewrite if rewrite else store.upsert

    def merge_accepted() -> None:
        write_opt_outs(endpoints.extract_opt_outs(accepted_df))
        write_endpoints(accepted_df)

    run_concurrently(
        workspace.spark,
        [merge_accepted, lambda: workspace.quarantine.upsert(rejected_df)],
    )


def import_records(
    workspace: Workspace, validated_df: DataFrame, rewrite: bool = False
) -> None:
    """Materialize the records' validation verdicts, then call `merge_records`."""
    with temporary_folder(workspace.spark, "import") as scratch:
        merge_records(workspace, materialize_verdicts(validated_df, scratch), rewrite)


def purge_endpoints(workspace: Workspace, clock: Clock) -> DataFrame:
    """Rewrite the endpoint store without the endpoints that will never be mailed again."""
    store = workspace.endpoints
    bounces_df = workspace.tables["hard_bounces"]
    campaigns_df = workspace.campaigns.read()
    return store.replace(
        endpoints.drop_obsolete_endpoints(store.read(), campaigns_df, bounces_df, clock)
    )


def update_campaigns(workspace: Workspace, plan_df: DataFrame) -> DataFrame:
    """Apply the plan to the stored campaigns, logging a warning for each missing campaign."""
    campaigns_df = workspace.campaigns.read()
    updated_df, unmatched_rows = run_concurrently(
        workspace.spark,
        [
            lambda: workspace.campaigns.replace(
                campaigns.apply_plan(campaigns_df, plan_df)
            ),
            campaigns.find_unmatched_plan_rows(plan_df, campaigns_df)
            .select("segment", "campaign_id")
            .collect,
        ],
    )
    for segment, campaign_id in unmatched_rows:
        log.warning(
            "segment %s will not be mailed: there is no campaign %s",
            segment,
            campaign_id,
        )
    return updated_df


def record_run(
    registry: StoredTable,
    job: str,
    clock: Clock,
    elapsed: timedelta = timedelta(),
    comment: str | None = None,
) -> None:
    """Upsert the job's registry entry with `clock.now` as its last run time."""
    now = F.lit(clock.now)
    entry_df = create_local_df(
        registry.folder.spark,
        [(job, LANGUAGE, FREQUENCY, comment)],
        "job string, language string, frequency string, comment string",
    ).withColumns(
        {
            "last_run_at": now,
            "elapsed": times.format_duration(now, F.lit(clock.now + elapsed)),
            "next_run_at": times.next_run_time(now, clock.zone),
        }
    )
    registry.replace(upsert_entries(registry.read(), entry_df))
