"""Reports on users who cannot be mailed and the eligibility filters that exclude them."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import Days
from cohortmail.functions.logic import any_of, union_all
from cohortmail.functions.text import is_email, normalize_email
from cohortmail.operators import eligibility
from cohortmail.operators.audience import is_due
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.tables import Sources

FUNNEL_STAGES = (
    "contact",
    "address",
    "primary",
    "not_bounced",
    "person",
    "brand",
    "live",
    "order_type",
    "due",
)

# Ranked from least to most eligible for mailing.
ORDER_STATES = (
    "no_line",
    "no_brand_line",
    "no_person",
    "no_contact",
    "no_address",
    "bounced",
    "mailable",
)


def _with_bounce_flag(contacts: DataFrame, hard_bounces: DataFrame) -> DataFrame:
    return eligibility.flag_bounced(contacts.distinct(), hard_bounces, normalize=False)


def get_user_states(
    users: DataFrame, contacts: DataFrame, hard_bounces: DataFrame
) -> DataFrame:
    """Return each person's `state`: "mailable" with the `email` to use, or the exclusion reason."""
    email, address = F.col("email"), F.col("address")
    primary_contacts = contacts.filter(eligibility.is_primary_contact()).select(
        "user_id", F.when(is_email(email), normalize_email(email)).alias("address")
    )
    address_summary = (
        _with_bounce_flag(primary_contacts, hard_bounces)
        .groupBy("user_id")
        .agg(
            F.count(address).alias("n_addresses"),
            F.min(F.when(~F.col("bounced"), address)).alias("email"),
        )
    )
    state = (
        F.when(F.col("n_addresses").isNull(), "no_contact")
        .when(F.col("n_addresses") == 0, "no_address")
        .when(email.isNull(), "bounced")
        .otherwise("mailable")
    )
    people = users.filter(eligibility.is_person()).select("user_id").distinct()
    return (
        people.join(address_summary, "user_id", "left")
        .select("user_id", state.alias("state"), "n_addresses", "email")
        .fillna(0, "n_addresses")
    )


def find_orders_without_recipient(sources: Sources) -> DataFrame:
    """Find active orders with no mailable recipient; `reason` is the highest-ranked line state."""
    states = F.lit(list(ORDER_STATES))
    user_states = get_user_states(sources.users, sources.contacts, sources.hard_bounces)
    lines = sources.order_lines.select(
        "order_id",
        F.col("recipient_id").alias("user_id"),
        eligibility.is_brand_product().alias("is_brand"),
    )
    recipient_state = F.coalesce("state", F.lit("no_person"))
    line_state = F.when(F.col("is_brand"), recipient_state).otherwise("no_brand_line")
    max_state_ranks = (
        lines.distinct()
        .join(
            prepare_for_skew_join(user_states.select("user_id", "state")),
            "user_id",
            "left",
        )
        .groupBy("order_id")
        .agg(F.max(F.array_position(states, line_state)).cast("int").alias("best"))
    )
    orders = eligibility.get_welcome_orders(sources.subscriptions).groupBy("order_id")
    reason = F.element_at(states, F.coalesce("best", F.lit(1)))
    return (
        orders.agg(F.min("activation_date").alias("activation_date"))
        .join(max_state_ranks, "order_id", "left")
        .select("order_id", "activation_date", reason.alias("reason"))
        .filter(F.col("reason") != "mailable")
    )


def _count_stages_passed(*conditions: Column) -> Column:
    """Count the conditions that pass before the first failure."""
    if not conditions:
        return F.lit(0)
    return F.when(conditions[0], 1 + _count_stages_passed(*conditions[1:])).otherwise(0)


def compute_funnel(sources: Sources, ages: Iterable[int], run_date: date) -> DataFrame:
    """Count users remaining after each funnel stage, from all contacts to the day's cohorts.

    Each table contributes the maximum number of its own stages that a user passes. A single
    aggregation by user combines these, avoiding nine separate distinct counts (one per stage).
    """
    email = F.col("email")
    is_valid_primary = is_email(email) & eligibility.is_primary_contact()
    contacts = sources.contacts.select(
        "user_id",
        (1 + _count_stages_passed(is_email(email), is_valid_primary)).alias("passed"),
        F.when(is_valid_primary, normalize_email(email)).alias("address"),
    )
    is_deliverable = F.col("address").isNotNull() & ~F.col("bounced")
    contact_stages = _with_bounce_flag(contacts, sources.hard_bounces).select(
        "user_id",
        (F.col("passed") + _count_stages_passed(is_deliverable)).alias("by_contact"),
    )
    people = sources.users.filter(eligibility.is_person())
    user_stages = people.select("user_id", F.lit(1).alias("by_user"))

    is_any_due = any_of(is_due(age, Days.only(run_date)) for age in sorted(set(ages)))
    n_passed = _count_stages_passed(
        eligibility.is_active_order(), eligibility.is_welcome_order(), is_any_due
    )
    orders = sources.subscriptions.groupBy("order_id").agg(
        F.max(n_passed).alias("passed")
    )
    order_stages = (
        eligibility.get_brand_order_lines(sources.order_lines)
        .select("order_id", "user_id")
        .distinct()
        .join(prepare_for_skew_join(orders), "order_id", "left")
        .select("user_id", (1 + F.coalesce("passed", F.lit(0))).alias("by_order"))
    )

    is_mailable_person = (F.max("by_contact") == FUNNEL_STAGES.index("person")) & (
        F.max("by_user") == 1
    )
    n_later_stages = F.when(
        is_mailable_person, 1 + F.coalesce(F.max("by_order"), F.lit(0))
    ).otherwise(0)
    user_progress = (
        union_all([contact_stages, user_stages, order_stages])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg((F.max("by_contact") + n_later_stages).alias("reached"))
    )
    stage_metrics = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.count_if(F.col("reached") >= stage_no).alias("n_users"),
            F.count_if(F.col("reached") == stage_no - 1).alias("n_lost"),
        )
        for stage_no, stage in enumerate(FUNNEL_STAGES, start=1)
    ]
    return user_progress.agg(F.array(*stage_metrics).alias("stages")).select(
        F.inline("stages")
    )
