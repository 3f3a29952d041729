"""Report entry points, exposed as named queries over a directory of tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortmail.dates import AS_OF, HISTORY, TODAY, YESTERDAY, ZONE, Clock, Days
from cohortmail.operators.audience import (
    select_sends,
    select_sequence_starts,
    select_sends_by_address,
)
from cohortmail.plans.workspace import Workspace
from cohortmail.reports import (
    audiences,
    bounces,
    campaigns,
    quality,
    reach,
    runs,
    sequences,
    store,
)
from cohortmail.reports.mailings import compute_mailing_results
from cohortmail.sources.catalog import build_catalog_df, build_daily_catalog
from cohortmail.sources.tables import Tables


def audience_sizes(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Count recipients per day and segment, including zeros, before and after the fallback."""
    tables = Tables(spark, data_dir)
    sizes = audiences.compute_daily_sizes(tables.sources, tables.rules, days)
    return audiences.add_exported_count(sizes, tables["fallback_recipients"])


def segment_overlap(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Count how often each pair of segments targets the same address on the same day."""
    tables = Tables(spark, data_dir)
    return audiences.compute_segment_overlap(tables.sources, tables.rules, days)


def duplicate_sends(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Find addresses exported more than once for the same step under different names."""
    tables = Tables(spark, data_dir)
    return audiences.find_duplicate_sends(tables.sources, tables.rules, days)


def print_exclusion_leaks(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Find print subscribers who bypass an exclusion due to case or whitespace in their address."""
    tables = Tables(spark, data_dir)
    return audiences.find_exclusion_leaks(tables.sources, tables.rules, days)


def late_order_misses(
    spark: SparkSession, data_dir: str, days: Days = HISTORY, zone: str = ZONE
) -> DataFrame:
    """Find sends missed because their orders were loaded into the warehouse after the daily run."""
    tables = Tables(spark, data_dir)
    return audiences.find_sends_missed_by_late_orders(
        tables.sources, tables.rules, days, zone
    )


def upcoming_sends(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Count known sends due after the run date, per day and domain, for send rate planning."""
    tables = Tables(spark, data_dir)
    return audiences.count_upcoming_sends_by_domain(
        tables.sources, tables.rules, run_date
    )


def skipped_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers who skip a step because no segment for that day covers their plan."""
    tables = Tables(spark, data_dir)
    return sequences.find_missing_steps(tables.sources, tables.rules)


def sequence_progress(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Report each address's progress through its latest sequence, and its next step."""
    tables = Tables(spark, data_dir)
    return sequences.get_sequence_progress(tables.sources, tables.rules, run_date)


def mail_pressure(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Compute the peak number of sends due per address in any seven-day window."""
    tables = Tables(spark, data_dir)
    return sequences.compute_peak_send_frequency(
        select_sends_by_address(tables.sources, tables.rules, days)
    )


def sequence_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address's sequences and the orders that restart a sequence in progress."""
    return sequences.group_into_sequences(
        select_sequence_starts(Tables(spark, data_dir).sources, rules={})
    )


def mailable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's mailable primary address, or the reason they have none."""
    tables = Tables(spark, data_dir)
    return reach.get_user_states(
        tables["users"], tables["contacts"], tables["hard_bounces"]
    )


def unreached_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active orders with no mailable recipient, along with the reason."""
    return reach.find_orders_without_recipient(Tables(spark, data_dir).sources)


def eligibility_funnel(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Count users dropped by each eligibility filter, from all contacts to the day's cohorts."""
    tables = Tables(spark, data_dir)
    return reach.compute_funnel(
        tables.sources, (rule.age_days for rule in tables.rules.values()), run_date
    )


def source_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned, duplicate and conflicting keys in source table relationships."""
    return quality.check_referential_integrity(Tables(spark, data_dir).sources)


def rule_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare codes in the rules with those in the data to find typos and uncovered codes."""
    tables = Tables(spark, data_dir)
    return quality.compute_code_coverage(
        tables["subscriptions"], tables["order_lines"], tables.rules
    )


def subscriber_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are linked by shared addresses, directly or transitively."""
    return quality.cluster_linked_accounts(Tables(spark, data_dir)["contacts"])


def suppression_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one entry per bounced address, flagging those that actually suppress email."""
    workspace = Workspace(Tables(spark, data_dir), out_dir)
    entries = bounces.deduplicate_bounces(workspace.tables["hard_bounces"])
    return workspace.suppressions.replace(entries)


def bounce_leaks(spark: SparkSession, data_dir: str, days: Days = HISTORY) -> DataFrame:
    """Find bounced addresses still being mailed because the bounce list spells them differently."""
    tables = Tables(spark, data_dir)
    return bounces.find_mailed_bounced_addresses(tables.sources, tables.rules, days)


def domain_bounce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of known addresses that have bounced, per email domain."""
    tables = Tables(spark, data_dir)
    return bounces.compute_bounce_rates_by_domain(
        tables["contacts"], tables["hard_bounces"]
    )


def domain_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for addresses whose domain looks like a typo of a common one."""
    return bounces.find_domain_typos(Tables(spark, data_dir)["contacts"])


def bounce_attribution(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Attribute each bounce to the latest prior send, with that send's segment and run date."""
    tables = Tables(spark, data_dir)
    catalog = build_catalog_df(spark, tables.segments)
    return bounces.attribute_bounces(
        tables["hard_bounces"], tables["endpoints"], catalog, days
    )


def delivery_report(
    spark: SparkSession, data_dir: str, days: Days = HISTORY, out_dir: str | None = None
) -> DataFrame:
    """Report the recipient count, bounce rate and opt-out rate of each past mailing."""
    tables = Tables(spark, data_dir)
    endpoint_store = Workspace(tables, out_dir).endpoints
    catalog = build_catalog_df(spark, tables.segments)
    return compute_mailing_results(
        endpoint_store.read(), tables["hard_bounces"], catalog, days
    )


def endpoint_reconciliation(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Reconcile yesterday's expected sends with the endpoints stored under yesterday's tokens."""
    tables = Tables(spark, data_dir)
    run_date = clock.today - timedelta(1)
    sends = select_sends(tables.sources, tables.rules, Days.only(run_date))
    endpoints = Workspace(tables, out_dir).endpoints.read()
    return store.reconcile(
        sends, endpoints, build_daily_catalog(spark, tables.segments, run_date)
    )


def opt_out_conflicts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Find the day's recipients who previously unsubscribed but are exported as not opted out."""
    tables = Tables(spark, data_dir)
    sends = select_sends(tables.sources, tables.rules, Days.only(run_date))
    opt_outs = Workspace(tables, out_dir).opt_outs.read()
    return store.find_opted_out_recipients(
        sends, opt_outs, build_catalog_df(spark, tables.segments)
    )


def run_checklist(
    spark: SparkSession,
    data_dir: str,
    run_date: date = YESTERDAY,
    zone: str = ZONE,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate the outcome of the latest run using only persisted state."""
    workspace = Workspace(Tables(spark, data_dir), out_dir)
    return campaigns.check_run(
        build_daily_catalog(spark, workspace.tables.segments, run_date),
        workspace.campaigns.read(),
        workspace.endpoints.read(),
        workspace.registry.read(),
        workspace.staging.segments(),
        run_date,
        zone,
    )


def recurring_resends(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Find mailings that will be resent unless a run updates or pauses their campaign."""
    workspace = Workspace(Tables(spark, data_dir), out_dir)
    return campaigns.find_upcoming_recurrences(
        workspace.campaigns.read(), workspace.endpoints.read(), clock
    )


def gate_breaches(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Find completed runs that used stale upstream data or were same-day reruns."""
    return runs.find_gate_violations(Tables(spark, data_dir)["run_attempts"], zone)


def missed_run_spans(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Find the date ranges in which each job had no completed run."""
    return runs.find_gaps_between_runs(Tables(spark, data_dir)["run_attempts"], zone)


def upstream_chains(
    spark: SparkSession, data_dir: str, clock: Clock = AS_OF
) -> DataFrame:
    """Check freshness across each job's transitive upstream dependencies and detect cycles."""
    tables = Tables(spark, data_dir)
    return runs.analyze_dependency_chains(
        tables["run_attempts"], tables["run_registry"], clock
    )
