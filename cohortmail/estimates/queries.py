"""Named queries that compute estimates from a directory of input tables.

Sketches, Bloom filters and models are written to `out_dir`, or a new scratch directory by default.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortmail.dates import HISTORY, ZONE, Days
from cohortmail.estimates import risk, screen, sketches
from cohortmail.estimates.forecast import HORIZON_DAYS, forecast_sizes
from cohortmail.estimates.matching import match_accounts
from cohortmail.operators.audience import select_sends_with_counts
from cohortmail.operators.eligibility import known_addresses
from cohortmail.reports.audiences import compute_daily_sizes
from cohortmail.sources.folders import resolve_output_folder
from cohortmail.sources.stored import StoredTable
from cohortmail.sources.tables import Tables


def approx_reach(
    spark: SparkSession, data_dir: str, days: Days = HISTORY, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct addresses emailed per segment and month, and in total."""
    tables = Tables(spark, data_dir)
    hll_sketches = sketches.reach_sketches(
        select_sends_with_counts(tables.sources, tables.rules, days)
    )
    stored_sketches = StoredTable(
        resolve_output_folder(spark, out_dir) / "reach_sketches"
    ).replace(hll_sketches)
    return sketches.merge_reach_sketches(stored_sketches)


def approx_load_delay(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Estimate the warehouse load latency of orders per month, to help schedule the daily job."""
    return sketches.estimate_load_delays(Tables(spark, data_dir)["subscriptions"], zone)


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find point-of-sale and reseller accounts with so many order lines they are emailed daily."""
    return sketches.find_heavy_recipients(Tables(spark, data_dir)["order_lines"])


def approx_bounce_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of bounced addresses and check every known address against it."""
    tables = Tables(spark, data_dir)
    filter_table = StoredTable(resolve_output_folder(spark, out_dir) / "bounce_screen")
    bloom_filter = filter_table.replace(
        screen.build_bloom_filter(tables["hard_bounces"])
    )
    return screen.apply_bloom_filter(known_addresses(tables["contacts"]), bloom_filter)


def bounce_risk_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each address's bounce probability from its text, using a 75% training split."""
    tables = Tables(spark, data_dir)
    model_dir = resolve_output_folder(spark, out_dir) / "bounce_risk"
    examples = risk.build_address_examples(tables["contacts"], tables["hard_bounces"])
    return risk.RiskModel(model_dir, risk.ADDRESS_FEATURES, "bounced").train_and_score(
        examples
    )


def cancellation_risk_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each order's cancellation probability, using an 80% training split."""
    model_dir = resolve_output_folder(spark, out_dir) / "cancellation_risk"
    examples = risk.build_order_examples(Tables(spark, data_dir)["subscriptions"])
    return risk.RiskModel(model_dir, risk.ORDER_FEATURES, "cancelled").train_and_score(
        examples
    )


def audience_size_forecast(
    spark: SparkSession,
    data_dir: str,
    days: Days = HISTORY,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return expected segment sizes over `days` and the forecast horizon, with anomalies flagged."""
    tables = Tables(spark, data_dir)
    extended_range = Days(days.first, days.last + timedelta(horizon_days))
    sizes = compute_daily_sizes(tables.sources, tables.rules, extended_range)
    return forecast_sizes(sizes, tables.rules, today=days.last)


def duplicate_subscriber_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match duplicate accounts, since each person needs the welcome sequence only once."""
    tables = Tables(spark, data_dir)
    return match_accounts(tables["users"], tables["contacts"])
