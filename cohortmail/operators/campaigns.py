"""Build the daily segment definitions and campaign schedules for the delivery system.

`daily_catalog` has one row per segment with its names, `send_token` and `n_recipients`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import ZONE, Clock
from cohortmail.functions import times
from cohortmail.sources.exports import TOKEN_ATTRIBUTE

# The delivery system's codes for a filter that keeps matches, and for a campaign's recurrence.
MATCH_TYPE = "INCLUSIVE"
FREQUENCY = "MONTHLY"

CAMPAIGN_KEY = ["project_id", "campaign_id"]


def send_window(now: Column, zone: str = ZONE) -> dict[str, Column]:
    """Return `start_time`, `end_time` and `zone_label` for a campaign scheduled at `now`."""
    return {
        "start_time": times.format_iso_utc(times.send_time(now, zone)),
        "end_time": times.format_iso_utc(times.campaign_end(now, zone)),
        "zone_label": times.zone_label(now, zone),
    }


def define_segments(daily_catalog: DataFrame, clock: Clock) -> DataFrame:
    """Build the filter that selects the day's endpoints for each non-empty segment."""
    timestamp = times.format_local_timestamp(F.lit(clock.now), clock.zone)
    return daily_catalog.filter(F.col("n_recipients") > 0).select(
        "segment",
        "project_id",
        "segment_id",
        F.concat_ws(" ", "display_name", timestamp).alias("label"),
        F.lit(TOKEN_ATTRIBUTE).alias("attribute"),
        F.lit(MATCH_TYPE).alias("match_type"),
        "send_token",
    )


def plan_campaigns(daily_catalog: DataFrame, clock: Clock) -> DataFrame:
    """Schedule each segment's campaign, or pause it with null settings if it has no recipients."""
    window = send_window(F.lit(clock.now), clock.zone)
    settings = {
        "start_time": window["start_time"],
        "end_time": window["end_time"],
        "frequency": F.lit(FREQUENCY),
        "zone_label": window["zone_label"],
        "template": F.col("template"),
        "name": F.col("display_name"),
        "segment_id": F.col("segment_id"),
        "send_token": F.col("send_token"),
    }
    is_paused = F.col("n_recipients") == 0
    return daily_catalog.select(
        "segment",
        *CAMPAIGN_KEY,
        "n_recipients",
        is_paused.alias("is_paused"),
        *[F.when(~is_paused, value).alias(name) for name, value in settings.items()],
    )


def apply_plan(campaigns: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the stored campaigns with the plan applied. Pausing updates only `is_paused`.

    If several segments share a campaign, the one with the greatest key takes precedence.
    """
    change = F.struct(
        "is_paused",
        "name",
        "template",
        "segment_id",
        F.struct("start_time", "end_time", "frequency", "zone_label").alias("schedule"),
        F.array("send_token").alias("tokens"),
    )
    changes = plan.groupBy(CAMPAIGN_KEY).agg(
        F.max_by(change, "segment").alias("change")
    )
    is_scheduled = ~F.col("change.is_paused")
    updates = {
        name: F.when(is_scheduled, F.col("change")[name]).otherwise(F.col(name))
        for name in ("name", "template", "segment_id", "schedule", "tokens")
    }
    updates["is_paused"] = F.coalesce("change.is_paused", "is_paused")
    updated = campaigns.join(changes, CAMPAIGN_KEY, "left").withColumns(updates)
    return updated.select(campaigns.columns)


def find_unmatched_plan_rows(plan: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the plan rows that have no effect because their campaign does not exist."""
    return plan.join(campaigns, CAMPAIGN_KEY, "left_anti")
