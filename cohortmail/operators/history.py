"""Order state history (SCD Type 2) and point-in-time audience replay."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.dates import ZONE, Days
from cohortmail.functions import times
from cohortmail.functions.text import normalize_email
from cohortmail.operators.audience import KNOWN_FROM, KNOWN_UNTIL, select_audience
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.segments import Rule
from cohortmail.sources.tables import Sources

STATE_COLUMNS = (
    "doc_state",
    "activated_at",
    "status",
    "order_type",
    "subscription_type",
)

# To detect skew, orders are hashed into ORDER_GROUPS groups. A group is hot if its load count
# exceeds both HOT_GROUP_LOADS and HOT_GROUP_FACTOR times the average.
ORDER_GROUPS = 4096
HOT_GROUP_LOADS = 1000
HOT_GROUP_FACTOR = 2

_MIN_DAY_SENTINEL = -(1 << 63)


def _in_hot_group(subscriptions: DataFrame) -> Column:
    """Build a predicate for orders that may have too many loads for one task. Triggers a job."""
    group = F.pmod(F.xxhash64("order_id"), F.lit(ORDER_GROUPS))
    sizes = dict(subscriptions.groupBy(group).count().collect())
    threshold = max(
        HOT_GROUP_LOADS, HOT_GROUP_FACTOR * sum(sizes.values()) / ORDER_GROUPS
    )
    return group.isin(
        [group_id for group_id, size in sizes.items() if size > threshold]
    )


def _get_states_per_load(subscriptions: DataFrame) -> DataFrame:
    """Return the maximum `state` per order and load timestamp, which becomes `valid_from`."""
    loads = subscriptions.groupBy("order_id", F.col("loaded_at").alias("valid_from"))
    return loads.agg(F.max(F.struct(*STATE_COLUMNS)).alias("state"))


def _get_daily_changes(subscriptions: DataFrame) -> DataFrame:
    """Return each order's first load per `day`, plus that day's loads that change its `state`."""
    day = times.period_start(F.col("valid_from"), times.MICROS_PER_DAY)
    day_window = Window.partitionBy("order_id", "day").orderBy("valid_from")
    return (
        _get_states_per_load(subscriptions)
        .withColumn("day", F.coalesce(day, F.lit(_MIN_DAY_SENTINEL)))
        .withColumn(
            "is_repeat", F.lag("state").over(day_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("is_repeat"))
        .withColumn("place", F.row_number().over(day_window))
        .withColumn("next_in_day", F.lead("valid_from").over(day_window))
    )


def _add_adjacent_day_context(changes: DataFrame) -> DataFrame:
    """Return the version number offset and the next change on a later day, per order and day.

    `continues` is true if the day's first state equals the order's previous state.
    """
    is_first = F.col("place") == 1
    is_last = F.col("next_in_day").isNull()
    days = changes.groupBy("order_id", "day").agg(
        F.count("*").alias("n_changes"),
        F.max(F.when(is_first, F.struct("state", "valid_from", "next_in_day"))).alias(
            "first"
        ),
        F.max(F.when(is_last, F.col("state"))).alias("last_state"),
    )
    order_window = Window.partitionBy("order_id").orderBy("day")
    later_days_window = order_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues = F.col("continues")
    first = F.col("first")
    first_change = F.when(continues, first["next_in_day"]).otherwise(
        first["valid_from"]
    )
    cumulative_versions = F.sum(F.col("n_changes") - continues.cast("int")).over(
        order_window
    )
    unchanged = F.lag("last_state").over(order_window).eqNullSafe(F.col("first.state"))
    return days.withColumn("continues", unchanged).select(
        "order_id",
        "day",
        "continues",
        (cumulative_versions - F.col("n_changes")).alias("numbered_from"),
        F.min(first_change).over(later_days_window).alias("next_change"),
    )


def _build_history_by_day(subscriptions: DataFrame) -> DataFrame:
    """Build the history in four shuffles, sorting loads within each day and then the days."""
    changes = _get_daily_changes(subscriptions)
    return (
        changes.join(_add_adjacent_day_context(changes), ["order_id", "day"])
        .filter((F.col("place") > 1) | ~F.col("continues"))
        .select(
            "order_id",
            (F.col("numbered_from") + F.col("place")).cast("int").alias("version_no"),
            "state.*",
            "valid_from",
            F.coalesce("next_in_day", "next_change").alias("valid_to"),
        )
    )


def _build_history_by_order(subscriptions: DataFrame) -> DataFrame:
    """Build the history in one shuffle, which sends all of an order's loads to a single task."""
    order_window = Window.partitionBy("order_id").orderBy("valid_from")
    return (
        _get_states_per_load(subscriptions.repartition("order_id"))
        .withColumn(
            "is_repeat", F.lag("state").over(order_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("is_repeat"))
        .select(
            "order_id",
            F.row_number().over(order_window).alias("version_no"),
            "state.*",
            "valid_from",
            F.lead("valid_from").over(order_window).alias("valid_to"),
        )
    )


def order_history(subscriptions: DataFrame) -> DataFrame:
    """Build each order's numbered state versions, each valid from its load until the next version.

    Loads with the same timestamp resolve to the maximum state, and null timestamps sort first.
    Loads with an unchanged state do not create a version. Potentially skewed orders are also
    partitioned by day, so even a continuously reloaded order is never sorted in a single task.
    """
    loads = subscriptions.filter(F.col("order_id").isNotNull())
    is_hot = _in_hot_group(loads)
    hot_history = _build_history_by_day(loads.filter(is_hot))
    return _build_history_by_order(loads.filter(~is_hot)).unionByName(hot_history)


def replay_audiences(
    sources: Sources,
    history: DataFrame,
    rules: Mapping[str, Rule],
    days: Days,
    cutoff_time: time = times.RUN_TIME,
    zone: str = ZONE,
) -> DataFrame:
    """Rebuild each day's audience from the order states and bounces known as of that day's cutoff.

    Bounces with a null timestamp are treated as always known. All days are computed in one pass:
    each state is tagged with the run dates it was visible on, and each address with the first run
    date its bounce was visible on. Bounces are joined to contacts rather than sends, because a
    long date range has many sends per contact.
    """

    def first_visible_run_date(timestamp: Column) -> Column:
        day = times.local_date(timestamp, zone)
        return F.date_add(
            day, (timestamp > times.at_local_time(day, cutoff_time, zone)).cast("int")
        )

    bounds = {KNOWN_FROM: F.col("valid_from"), KNOWN_UNTIL: F.col("valid_to")}
    states = history.withColumns(
        {name: first_visible_run_date(ts) for name, ts in bounds.items()}
    )
    replay_sources = replace(
        sources, subscriptions=states, hard_bounces=sources.hard_bounces.limit(0)
    )

    bounced_at = F.col("bounced_at")
    known_since = F.when(
        F.bool_and(bounced_at.isNotNull()), first_visible_run_date(F.min(bounced_at))
    )
    bounces = sources.hard_bounces.groupBy("destination").agg(
        known_since.alias("since")
    )
    has_bounced = normalize_email(F.col("email")) == F.col("destination")
    always_known = F.col("destination").isNotNull() & F.col("since").isNull()
    contacts = sources.contacts.join(
        prepare_for_skew_join(bounces), has_bounced, "left"
    ).filter(~always_known)
    audience = select_audience(
        replace(replay_sources, contacts=contacts), rules, days, keep=["since"]
    )
    no_known_bounce = F.col("since").isNull() | (F.col("run_date") < F.col("since"))
    return audience.filter(no_known_bounce).drop("since")
