"""Delivery metrics for past mailings: recipient counts, opt-outs and bounces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.dates import Days
from cohortmail.functions.logic import union_all
from cohortmail.operators.endpoints import ENDPOINT_KEY, OPTED_OUT, SEND_KEY
from cohortmail.reports.bounces import get_last_sends_before_bounce
from cohortmail.sources.catalog import with_daily_tokens

TREND_DAYS = 7


def compute_mailing_results(
    endpoints: DataFrame, hard_bounces: DataFrame, catalog: DataFrame, days: Days
) -> DataFrame:
    """Compute address, opt-out and bounce metrics for each segment and day with stored endpoints.

    A bounce is attributed to the latest prior send, even if that send is not in the catalog.
    """
    opt_out_flags = endpoints.select(
        *ENDPOINT_KEY, (F.col("opt_out") == OPTED_OUT).alias("opted_out")
    )
    bounce_flags = get_last_sends_before_bounce(hard_bounces, endpoints).select(
        *ENDPOINT_KEY, F.lit(True).alias("bounced")
    )
    sends = (
        union_all([opt_out_flags, bounce_flags.dropna()])
        .groupBy(ENDPOINT_KEY)
        .agg(
            F.bool_or("opted_out").alias("opted_out"),
            F.bool_or("bounced").alias("bounced"),
        )
        .groupBy(SEND_KEY)
        .agg(
            F.count("*").alias("n_addresses"),
            F.count_if("opted_out").alias("n_opted_out"),
            F.count_if("bounced").alias("n_bounced"),
        )
    )
    segment_window = Window.partitionBy("segment").orderBy(F.unix_date("run_date"))
    rolling_window = segment_window.rangeBetween(1 - TREND_DAYS, 0)
    rolling_bounce_rate = F.sum("n_bounced").over(rolling_window) / F.sum(
        "n_addresses"
    ).over(rolling_window)
    return sends.join(with_daily_tokens(catalog, days), SEND_KEY).select(
        "segment",
        "run_date",
        "n_addresses",
        "n_opted_out",
        "n_bounced",
        (F.col("n_opted_out") / F.col("n_addresses")).alias("opt_out_rate"),
        (F.col("n_bounced") / F.col("n_addresses")).alias("bounce_rate"),
        rolling_bounce_rate.alias("bounce_rate_7d"),
    )
