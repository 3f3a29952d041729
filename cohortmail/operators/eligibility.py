"""Eligibility filters for recipients and order lines, shared by all segments.

Every source table has duplicate IDs, so each side of a join is deduplicated first. Deduplication
groups on whole rows with partial aggregation before the shuffle, so neither hot keys nor heavily
duplicated rows cause skew, and duplicates on both sides never cause join fan-out.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.functions.text import (
    contains_with_wildcards,
    is_email,
    normalize_email,
    null_to_empty,
)
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.tables import Sources

log = logging.getLogger(__name__)

# The billing system's codes. In the brand, `_` is a single-character wildcard.
YES = "Y"
EMAIL_CONTACT = "03"
PERSON_TYPES = ("N", "M")
BRAND = "PRODUCTO_MARCA"
COMPLETED = "CO"
ACTIVE = "ACTIVO"
CANCELLED = "ANULADO"
WELCOME_ORDER_TYPES = ("NUEVO", "RENOVACION")

NullBouncePolicy = Literal["strict", "ignore"]
NULL_BOUNCE_POLICIES = get_args(NullBouncePolicy)


@dataclass(frozen=True)
class Options:
    """Options for audience selection.

    Attributes:
        null_bounces: how to handle bounce entries with a null address. "strict" follows SQL
            NOT IN semantics: a single null entry makes every audience empty.
        normalize_bounces: normalize bounced addresses, so that uppercase entries also match.
        normalize_exclusion: apply `unless_code` to the normalized address. Otherwise a contact
            stored with uppercase letters or surrounding whitespace bypasses the exclusion.
        one_per_address: send one email per address and segment, rather than one per name.
        brand: pattern a product must contain to start a sequence; `_` matches any one character.
    """

    null_bounces: NullBouncePolicy = "strict"
    normalize_bounces: bool = False
    normalize_exclusion: bool = False
    one_per_address: bool = False
    brand: str = BRAND

    def __post_init__(self) -> None:
        if self.null_bounces not in NULL_BOUNCE_POLICIES:
            raise ValueError(f"null_bounces must be one of {NULL_BOUNCE_POLICIES}")


DEFAULT_OPTIONS = Options()


def is_primary_contact() -> Column:
    is_active_default = (F.col("is_active") == YES) & (F.col("is_default") == YES)
    return is_active_default & (F.col("contact_type") == EMAIL_CONTACT)


def is_person() -> Column:
    return F.col("person_type").isin(*PERSON_TYPES)


def is_brand_product(brand: str = BRAND) -> Column:
    return contains_with_wildcards(F.col("product"), brand)


def is_active_order() -> Column:
    return (F.col("doc_state") == COMPLETED) & (F.col("status") == ACTIVE)


def is_welcome_order() -> Column:
    return F.col("order_type").isin(*WELCOME_ORDER_TYPES)


def get_existing_columns(df: DataFrame, *names: str) -> list[str]:
    """Return the given column names that exist in the DataFrame, without duplicates."""
    return [name for name in dict.fromkeys(names) if name in df.columns]


def get_primary_emails(contacts: DataFrame) -> DataFrame:
    """Return valid primary email contacts with the original `raw_email` and normalized `email`."""
    email = F.col("email")
    valid_contacts = contacts.filter(is_primary_contact() & is_email(email))
    return valid_contacts.withColumns(
        {"raw_email": email, "email": normalize_email(email)}
    )


def get_contact_addresses(contacts: DataFrame) -> DataFrame:
    """Return `user_id` and normalized `address` for each contact with an email, ignoring flags."""
    with_address = contacts.filter(is_email(F.col("email")))
    return with_address.select(
        "user_id", normalize_email(F.col("email")).alias("address")
    )


def known_addresses(contacts: DataFrame) -> DataFrame:
    """Return each distinct normalized `address` in the contacts."""
    return get_contact_addresses(contacts).select("address").distinct()


def get_mailable_users(sources: Sources, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return distinct `user_id`, `raw_email` and `email` for people, including bounced addresses.

    Contact and user columns listed in `extra_cols` are passed through.
    """
    emails = get_primary_emails(sources.contacts)
    emails = emails.select(
        get_existing_columns(emails, "user_id", "raw_email", *extra_cols)
    ).distinct()
    people = sources.users.filter(is_person())
    people = people.select(
        get_existing_columns(people, "user_id", *extra_cols)
    ).distinct()
    # Contacts may already be partitioned by user. Without a new shuffle, one task would also hold
    # the buffers of the upstream operators, and receive every name on a widely shared account.
    mailable = prepare_for_skew_join(emails).join(
        prepare_for_skew_join(people), "user_id"
    )
    # `email` is never null. Making it non-nullable stops downstream joins from pushing null checks
    # down to this scan.
    return mailable.withColumn(
        "email", null_to_empty(normalize_email(F.col("raw_email")))
    )


def get_welcome_orders(subscriptions: DataFrame) -> DataFrame:
    """Return the subscription rows that start a sequence, with their `activation_date`."""
    activated_at = F.col("activated_at")
    welcome_orders = subscriptions.filter(
        is_active_order() & is_welcome_order() & activated_at.isNotNull()
    )
    return welcome_orders.withColumn("activation_date", activated_at.cast("date"))


def get_brand_order_lines(
    order_lines: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return `order_id`, `product_code` and recipient `user_id` for the brand's order lines."""
    lines = order_lines.filter(is_brand_product(options.brand))
    return lines.select(
        "order_id", F.col("recipient_id").alias("user_id"), "product_code"
    )


def get_bounced_addresses(hard_bounces: DataFrame, normalize: bool) -> DataFrame:
    """Return each distinct bounced `address`, optionally normalized."""
    destination = F.col("destination")
    address = normalize_email(destination) if normalize else destination
    return (
        hard_bounces.filter(destination.isNotNull())
        .select(address.alias("address"))
        .distinct()
    )


def flag_bounced(df: DataFrame, hard_bounces: DataFrame, normalize: bool) -> DataFrame:
    """Add a `bounced` flag indicating whether each row's `address` is in the bounce list."""
    bounced = get_bounced_addresses(hard_bounces, normalize).withColumn(
        "bounced", F.lit(True)
    )
    return df.join(prepare_for_skew_join(bounced), "address", "left").fillna(
        False, "bounced"
    )


def get_null_bounces(hard_bounces: DataFrame) -> DataFrame:
    return hard_bounces.filter(F.col("destination").isNull())


def count_null_bounces(hard_bounces: DataFrame) -> int:
    """Count the bounce entries with a null address, and warn if there are any."""
    n_entries = get_null_bounces(hard_bounces).count()
    if n_entries:
        log.warning(
            "%d bounce entries have no address; the strict policy mails nobody",
            n_entries,
        )
    return n_entries


def apply_null_bounce_policy(
    df: DataFrame, hard_bounces: DataFrame, options: Options
) -> DataFrame:
    """Drop all rows if the policy is strict and any bounce entry has a null address."""
    if options.null_bounces == "strict":
        return df.filter(~get_null_bounces(hard_bounces).exists())
    return df


def exclude_bounced(
    df: DataFrame, hard_bounces: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the rows whose `email` has not bounced.

    Spark executes NOT IN by broadcasting the list regardless of its size. A regular anti join,
    which can shuffle, plus a separate null check gives the same result.
    """
    bounced = get_bounced_addresses(hard_bounces, options.normalize_bounces).toDF(
        "email"
    )
    deliverable = df.join(prepare_for_skew_join(bounced), "email", "left_anti").select(
        df.columns
    )
    return apply_null_bounce_policy(deliverable, hard_bounces, options)


def eligible_lines(sources: Sources, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Return distinct combinations of mailable users and their active order lines for the brand."""
    orders = get_welcome_orders(sources.subscriptions)
    orders = orders.select(
        "order_id", "activation_date", "subscription_type"
    ).distinct()
    lines = (
        get_brand_order_lines(sources.order_lines, options)
        .distinct()
        .join(orders, "order_id")
    )
    mailable_users = exclude_bounced(
        get_mailable_users(sources, ["name"]), sources.hard_bounces, options
    )
    return lines.join(prepare_for_skew_join(mailable_users), "user_id").select(
        "user_id",
        "order_id",
        "raw_email",
        "email",
        "name",
        "activation_date",
        "subscription_type",
        "product_code",
    )
