"""Partition pruning and data skipping filters that reduce scans without changing results.

A daily run needs only a few days of orders. Without these filters it would scan years of data.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import ALL_DAYS, Days
from cohortmail.functions.logic import any_of
from cohortmail.sources.schemas import ACTIVATION_MONTH

MAX_SPANS = 32
OPEN_PERIOD_DAYS = 30


def prune_to_due_months(
    subscriptions: DataFrame, ages: Iterable[int], days: Days
) -> DataFrame:
    """Prune subscriptions to the months that can contain due orders, if partitioned by month.

    A range filter on `activated_at` is not enough: Spark reports it as pushed down, but its
    Parquet reader cannot skip data on a timestamp without a time zone.
    """
    if ACTIVATION_MONTH not in subscriptions.columns:
        return subscriptions
    month = F.col(ACTIVATION_MONTH)
    ages = sorted(ages) or [0]
    if days.first is not None:
        earliest = days.first - timedelta(ages[-1])
        subscriptions = subscriptions.filter(month >= earliest.replace(day=1))
    if days.last is not None:
        subscriptions = subscriptions.filter(month <= days.last - timedelta(ages[0]))
    return subscriptions


def prune_lines_by_order_range(
    order_lines: DataFrame, orders: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Filter order lines to the min/max `order_id` ranges of each activation period in `orders`.

    All lines of those orders are retained regardless of how IDs are assigned. If IDs increase over
    time, the ranges are narrow and most of the largest table is neither read nor shuffled. A period
    is one day of `activation_date` when `days` is short, and grows for longer date ranges.
    Triggers a Spark job that collects at most MAX_SPANS rows.
    """
    is_unbounded = days.first is None or days.last is None
    period_days = (
        OPEN_PERIOD_DAYS
        if is_unbounded
        else 1 + abs((days.last - days.first).days) // MAX_SPANS
    )
    period = F.pmod(
        F.floor(F.unix_date("activation_date") / period_days), F.lit(MAX_SPANS)
    )
    bounds = (
        orders.groupBy(period)
        .agg(F.min("order_id"), F.max("order_id"))
        .dropna()
        .collect()
    )
    spans = []
    for low, high in sorted(row[1:] for row in bounds):
        if spans and low <= spans[-1][1] + 1:
            low, prev_high = spans.pop()
            high = max(high, prev_high)
        spans.append((low, high))
    return order_lines.filter(
        any_of(F.col("order_id").between(*span) for span in spans)
    )
