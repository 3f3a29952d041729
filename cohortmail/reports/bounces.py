"""Bounce reports: suppression list coverage, suppression gaps, and bounce attribution."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import Days
from cohortmail.functions.text import (
    domain_of,
    export_address,
    mailbox_of,
    normalize_email,
)
from cohortmail.operators.asof import join_as_of
from cohortmail.operators.audience import select_sends
from cohortmail.operators.domains import find_common_domains, nearest_domain
from cohortmail.operators.eligibility import (
    get_contact_addresses,
    flag_bounced,
    known_addresses,
)
from cohortmail.operators.endpoints import SEND_KEY
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.segments import Rule
from cohortmail.sources.catalog import with_daily_tokens
from cohortmail.sources.tables import Sources


def deduplicate_bounces(hard_bounces: DataFrame) -> DataFrame:
    """Deduplicate bounce reports by normalized address.

    An entry only suppresses email (`is_effective`) if some report uses the normalized spelling.
    """
    destination_stats = hard_bounces.groupBy("destination").agg(
        F.count("*").alias("n_reports"),
        F.min("bounced_at").alias("first"),
        F.max("bounced_at").alias("last"),
    )
    return (
        destination_stats.withColumn("address", normalize_email(F.col("destination")))
        .groupBy("address")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.count("*").alias("n_spellings"),
            F.min("first").alias("first_bounced_at"),
            F.max("last").alias("last_bounced_at"),
            F.bool_or(F.col("destination") == F.col("address")).alias("is_effective"),
        )
    )


def find_mailed_bounced_addresses(
    sources: Sources, rules: Mapping[str, Rule], days: Days
) -> DataFrame:
    """Find exported addresses that bounced under a different spelling, with their send counts."""
    bounced = (
        sources.hard_bounces.filter(F.col("destination").isNotNull())
        .groupBy(export_address(F.col("destination")).alias("address"))
        .agg(F.min("destination").alias("destination"))
    )
    contacts = sources.contacts.distinct().withColumn(
        "address", export_address(F.col("email"))
    )
    filtered_sources = replace(
        sources, contacts=contacts.join(prepare_for_skew_join(bounced), "address")
    )
    return (
        select_sends(filtered_sources, rules, days, keep=["address", "destination"])
        .groupBy("address", "destination")
        .agg(
            F.count_distinct("run_date", "segment").alias("n_sends"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
        )
    )


def compute_bounce_rates_by_domain(
    contacts: DataFrame, hard_bounces: DataFrame
) -> DataFrame:
    """Compute the fraction of known addresses that have bounced, per email domain."""
    return (
        flag_bounced(known_addresses(contacts), hard_bounces, normalize=True)
        .groupBy(domain_of(F.col("address")).alias("domain"))
        .agg(
            F.count("*").alias("n_addresses"), F.count_if("bounced").alias("n_bounced")
        )
        .withColumn("bounce_rate", F.col("n_bounced") / F.col("n_addresses"))
    )


def find_domain_typos(contacts: DataFrame) -> DataFrame:
    """Suggest corrections for addresses with a rare domain within two edits of a common one."""
    common_domains = find_common_domains(contacts)
    address = F.col("address")
    domain = F.col("domain")
    addresses = get_contact_addresses(contacts).select(
        "address", domain_of(address).alias("domain")
    )
    candidates = addresses.filter(~domain.isin(common_domains)).distinct()
    nearest_match = F.inline(
        F.array_compact(F.array(nearest_domain(domain, common_domains)))
    )
    return candidates.select("*", nearest_match).select(
        "address",
        "domain",
        F.concat(mailbox_of(address), F.lit("@"), "name").alias("suggestion"),
        "distance",
    )


def get_last_sends_before_bounce(
    hard_bounces: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return each `address` and `bounced_at` with the latest prior send's project and token."""
    bounces = hard_bounces.filter(F.col("bounced_at").isNotNull()).select(
        normalize_email(F.col("destination")).alias("address"),
        F.col("bounced_at").alias("time"),
    )
    sends = endpoints.groupBy("address", F.col("imported_at").alias("time")).agg(
        F.min(F.struct(*SEND_KEY)).alias("send")
    )
    attributed = join_as_of(bounces.distinct(), sends, "address", "time")
    return attributed.select(
        "address", F.col("time").alias("bounced_at"), "event.send.*"
    )


def attribute_bounces(
    hard_bounces: DataFrame, endpoints: DataFrame, catalog: DataFrame, days: Days
) -> DataFrame:
    """Attribute each bounce to the latest prior send, with its segment and run date if known.

    Tokens are not reversible, so they are generated for every segment and day as a lookup table.
    """
    token_groups = with_daily_tokens(catalog, days).groupBy(*SEND_KEY, "run_date")
    return (
        get_last_sends_before_bounce(hard_bounces, endpoints)
        .join(
            prepare_for_skew_join(token_groups.agg(F.min("segment").alias("segment"))),
            SEND_KEY,
            "left",
        )
        .select("address", "bounced_at", *SEND_KEY, "segment", "run_date")
    )
