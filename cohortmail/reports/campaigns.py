"""Reports on the current state of campaigns in the delivery system."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import Clock
from cohortmail.functions import times
from cohortmail.operators.campaigns import CAMPAIGN_KEY, FREQUENCY
from cohortmail.operators.endpoints import get_campaign_members, get_endpoints_for_sends
from cohortmail.operators.registry import get_last_run


def _get_schedule_timestamp(field: str) -> Column:
    return F.col("schedule")[field].try_cast("timestamp")


def check_run(
    catalog: DataFrame,
    campaigns: DataFrame,
    endpoints: DataFrame,
    registry: DataFrame,
    staged_segments: Collection[str],
    run_date: date,
    zone: str,
) -> DataFrame:
    """Validate the post-run state of each segment in the daily catalog.

    A segment has `passed` if the run is recorded, its staged files are removed, and its campaign
    is consistent with the endpoint store. If the day's token has members, the campaign must be
    active, rescheduled and targeting that token; otherwise it must be paused.
    """
    members = get_endpoints_for_sends(endpoints, catalog).groupBy("segment")
    checks = {
        "has_token": F.col("tokens") == F.array("send_token"),
        "is_rescheduled": times.local_date(_get_schedule_timestamp("start_time"), zone)
        >= run_date,
        "is_cleared": ~F.col("segment").isin(list(staged_segments)),
        "is_recorded": times.local_date(get_last_run(registry).scalar(), zone)
        == run_date,
    }
    is_paused = F.col("is_paused").eqNullSafe(True)
    will_send = ~is_paused & F.col("has_token") & F.col("is_rescheduled")
    is_consistent = F.when(F.col("n_members") > 0, will_send).otherwise(is_paused)
    return (
        catalog.join(campaigns, CAMPAIGN_KEY, "left")
        .join(
            members.agg(F.count_distinct("address").alias("n_members")),
            "segment",
            "left",
        )
        .withColumns(checks)
        .select("segment", "is_paused", "n_members", *checks)
        .fillna({"n_members": 0, **dict.fromkeys(checks, False)})
        .withColumn(
            "passed", is_consistent & F.col("is_cleared") & F.col("is_recorded")
        )
    )


def find_upcoming_recurrences(
    campaigns: DataFrame, endpoints: DataFrame, clock: Clock
) -> DataFrame:
    """List each active campaign's upcoming recurrences with its recipient count, even if zero.

    Campaigns are scheduled monthly for two months, assuming the next day's run will overwrite the
    schedule. If the job stops or a segment is removed from the catalog, the most recent recipients
    receive the welcome email again.
    """
    start = _get_schedule_timestamp("start_time")
    end = _get_schedule_timestamp("end_time")
    resend_at = F.col("resend_at")
    start_date, end_date = (
        times.local_date(timestamp, clock.zone) for timestamp in (start, end)
    )
    n_months = (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
    active_campaigns = campaigns.filter(
        ~F.col("is_paused") & (F.col("schedule.frequency") == FREQUENCY)
    )
    members = get_campaign_members(active_campaigns, endpoints).groupBy("campaign_id")
    return (
        active_campaigns.filter(n_months >= 1)
        .withColumn("months", F.explode(F.sequence(F.lit(1), n_months)))
        .withColumn(
            "resend_at", times.add_local_months(start, F.col("months"), clock.zone)
        )
        .filter((resend_at > F.lit(clock.now)) & (resend_at <= end))
        .select("campaign_id", resend_at)
        .join(members.agg(F.count("*").alias("n_addresses")), "campaign_id", "left")
        .fillna(0, "n_addresses")
    )
