"""The daily run and its steps, exposed as named queries over a folder of tables.

Queries that write use `out_dir` as the workspace root, or a new scratch folder if it is omitted.
They read back and return the data they wrote. Input tables are never modified.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, time, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmail.dates import AS_OF, HISTORY, TODAY, ZONE, Clock, Days
from cohortmail.functions.times import RUN_TIME, is_same_local_day
from cohortmail.operators import campaigns, endpoints, history, registry
from cohortmail.plans import delivery, selection
from cohortmail.plans.daily import DailyJob, Step, get_stored_endpoints
from cohortmail.plans.workspace import Workspace
from cohortmail.sources.catalog import build_daily_catalog
from cohortmail.sources.tables import Tables

RENEWALS_SQL = Path(__file__).with_name("audiences") / "renewed_a_week_ago.sql"
RESTART_DELAY = timedelta(minutes=30)


def _workspace(spark: SparkSession, data_dir: str, out_dir: str | None) -> Workspace:
    return Workspace(Tables(spark, data_dir), out_dir)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = AS_OF,
    test_mode: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full daily job and return the outcome of each segment."""
    job = DailyJob(_workspace(spark, data_dir, out_dir))
    return job.start(clock, test_mode).to_frame().drop("error")


class RunStopped(Exception):
    """Raised to interrupt a run between two steps."""


def daily_run_restart(
    spark: SparkSession,
    data_dir: str,
    clock: Clock = AS_OF,
    stop_after: Step = Step.IMPORTED,
) -> DataFrame:
    """Test recovery by interrupting and restarting a run; return the day's stored endpoints."""

    def interrupt_run(step: Step) -> None:
        if step == stop_after:
            raise RunStopped(step)

    interrupted_workspace = _workspace(spark, data_dir, None)
    with suppress(RunStopped):
        DailyJob(interrupted_workspace, on_step=interrupt_run).start(clock)

    workspace = _workspace(spark, data_dir, interrupted_workspace.root.path)
    DailyJob(workspace).start(replace(clock, now=clock.now + RESTART_DELAY))

    members_df = get_stored_endpoints(
        workspace, build_daily_catalog(spark, workspace.tables.segments, clock.today)
    )
    last_run_at = registry.get_last_run(workspace.registry.read()).scalar()
    is_recorded = is_same_local_day(last_run_at, F.lit(clock.now), clock.zone)
    return members_df.select(
        "segment",
        "address",
        "send_token",
        "greeting",
        is_recorded.alias("run_recorded"),
    )


def fallback_audience(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Return the day's audiences, using the staff fallback recipients for empty segments."""
    tables = Tables(spark, data_dir)
    fallback_df = tables["fallback_recipients"]
    [audience] = selection.select_days(
        tables.sources, tables.segments, [run_date], fallback_df
    )
    return audience.rows


def sql_file_segment(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    sql_file: str | Path = RENEWALS_SQL,
    display_name: str = "renovados",
) -> DataFrame:
    """Return the tagged endpoints of a SQL file's audience (recent renewals by default)."""
    tables = Tables(spark, data_dir)
    endpoints_df = selection.build_sql_file_endpoints(
        tables.sources, sql_file, display_name, run_date, tables["fallback_recipients"]
    )
    return endpoints_df.select("address", "greeting", "email_md5", "send_token")


def audience_backfill(
    spark: SparkSession, data_dir: str, days: Days = HISTORY, out_dir: str | None = None
) -> DataFrame:
    """Backfill the audiences for a date range, partitioned by run date."""
    workspace = _workspace(spark, data_dir, out_dir)
    tables = workspace.tables
    return selection.backfill(
        tables.sources, tables.segments, days, workspace.audiences
    )


def subscription_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each order's state history, with validity periods, derived from its repeated loads."""
    workspace = _workspace(spark, data_dir, out_dir)
    return workspace.order_history.replace(
        history.order_history(workspace.tables["subscriptions"])
    )


def audience_replay(
    spark: SparkSession,
    data_dir: str,
    days: Days = HISTORY,
    cut_off: time = RUN_TIME,
    zone: str = ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each past day's point-in-time audience, using the orders and bounces known then."""
    tables = Tables(spark, data_dir)
    history_df = subscription_history(spark, data_dir, out_dir)
    return history.replay_audiences(
        tables.sources, history_df, tables.rules, days, cut_off, zone
    )


def missed_day_catch_up(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Return the outstanding sends from days on which the daily job never completed."""
    tables = Tables(spark, data_dir)
    return selection.find_missed_sends(
        tables.sources, tables.segments, tables["run_attempts"], clock
    )


def staged_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage each of the day's audiences as CSV endpoints tagged with its send token."""
    workspace = _workspace(spark, data_dir, out_dir)
    with delivery.selected_days(workspace, [run_date]) as [audience]:
        return workspace.staging.stage(audience.records()).read()


def audit_export(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    days_back: Sequence[int] = (2, 1, 0, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Export several days and return the archive.

    By default, exports the last three days and then re-exports yesterday.
    """
    workspace = _workspace(spark, data_dir, out_dir)
    delivery.archive_days(
        workspace, [run_date - timedelta(offset) for offset in days_back]
    )
    return workspace.archive.read()


def export_manifest(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage the day's audiences without fallback and write the manifest of exports to import."""
    workspace = _workspace(spark, data_dir, out_dir)
    with delivery.selected_days(workspace, [run_date], with_fallback=False) as [
        audience
    ]:
        return delivery.write_manifest(
            workspace, audience, workspace.staging.stage(audience.records())
        )


def staged_record_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each staged record's verdict, and quarantine rejected records with their raw text."""
    workspace = _workspace(spark, data_dir, out_dir)
    staged_df = workspace.tables["staged_records"]
    workspace.quarantine.upsert(
        endpoints.get_rejected_records(endpoints.validate_records(staged_df))
    )
    validated_df = endpoints.validate_records(staged_df.distinct())
    return validated_df.select(
        "file_name", "record_no", "verdict", "address", "greeting", "send_token"
    )


def endpoint_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the staged records into the endpoint store, and return the whole store."""
    workspace = _workspace(spark, data_dir, out_dir)
    validated_df = endpoints.validate_records(workspace.tables["staged_records"])
    delivery.import_records(workspace, validated_df, rewrite=True)
    return workspace.endpoints.read().select(endpoints.ENDPOINT_SUMMARY_COLUMNS)


def opt_out_ledger(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Run the import and the daily job, then return all opt-outs.

    `in_store` flags the opt-outs that are still present in the endpoint store.
    """
    workspace = _workspace(spark, data_dir, out_dir)
    join_keys = ["project_id", "address"]
    delivery.import_records(
        workspace, endpoints.validate_records(workspace.tables["staged_records"])
    )
    DailyJob(workspace).start(clock)
    ledger_df = workspace.opt_outs.read()
    in_store_df = (
        endpoints.extract_opt_outs(workspace.endpoints.read_merged())
        .select(join_keys)
        .distinct()
    )
    return (
        endpoints.aggregate_opt_outs_by_address(ledger_df)
        .join(in_store_df.withColumn("in_store", F.lit(True)), join_keys, "left")
        .fillna(False)
    )


def endpoint_purge(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Purge the endpoints of bounced addresses and ended campaigns, and return the rest."""
    remaining_df = delivery.purge_endpoints(_workspace(spark, data_dir, out_dir), clock)
    return remaining_df.select(
        "address", "project_id", "send_token", "opt_out", "greeting", "imported_at"
    )


def segment_definitions(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Set the stored filter of each non-empty segment to the day's send token."""
    workspace = _workspace(spark, data_dir, out_dir)
    catalog_df = selection.get_catalog_with_sizes(
        workspace.tables.sources, workspace.tables.segments, clock.today
    )
    return workspace.definitions.replace(campaigns.define_segments(catalog_df, clock))


def segment_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the addresses that each stored campaign's filter would target."""
    workspace = _workspace(spark, data_dir, out_dir)
    return endpoints.get_campaign_members(
        workspace.campaigns.read(), workspace.endpoints.read()
    )


def _store_plan(workspace: Workspace, clock: Clock) -> DataFrame:
    catalog_df = selection.get_catalog_with_sizes(
        workspace.tables.sources, workspace.tables.segments, clock.today
    )
    return workspace.plan.replace(campaigns.plan_campaigns(catalog_df, clock))


def campaign_plan(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Plan the day without fallback: schedule campaigns with recipients and pause the rest."""
    return _store_plan(_workspace(spark, data_dir, out_dir), clock).drop("send_token")


def campaign_update(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Apply the day's plan to the stored campaigns, and return all campaigns."""
    workspace = _workspace(spark, data_dir, out_dir)
    updated_df = delivery.update_campaigns(workspace, _store_plan(workspace, clock))
    base_columns = ["campaign_id", "project_id", "name", "template"]
    return updated_df.select(
        *base_columns, "is_paused", "schedule.*", "segment_id", "tokens"
    )


def registry_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each job's last completed attempt into the registry, and return the whole registry."""
    workspace = _workspace(spark, data_dir, out_dir)
    entries_df = registry.to_registry_entries(
        registry.get_last_completed_runs(workspace.tables["run_attempts"])
    )
    return workspace.registry.replace(
        registry.upsert_entries(workspace.registry.read(), entries_df)
    )
