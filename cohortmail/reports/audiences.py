"""Segment reports: audience sizes, overlap, and the effects of segment rules."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortmail.dates import ZONE, Days
from cohortmail.functions import times
from cohortmail.functions.logic import union_all
from cohortmail.functions.text import domain_of, normalize_email
from cohortmail.operators.audience import (
    SEND_KEY,
    Measure,
    select_sends_with_counts,
    select_audience,
    select_sends,
    select_sends_by_address,
    with_segment_sizes,
)
from cohortmail.operators.eligibility import (
    NULL_BOUNCE_POLICIES,
    Options,
    count_null_bounces,
    get_mailable_users,
)
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.segments import Rule
from cohortmail.sources.folders import materialize
from cohortmail.sources.local import create_local_df
from cohortmail.sources.tables import Sources

_SEGMENTS_PER_WORD = 63


def _segment_keys(spark: SparkSession, *catalogs: Mapping[str, Rule]) -> DataFrame:
    keys = sorted({key for rules in catalogs for key in rules})
    # Coalesce to one partition to avoid launching a task per core for a few rows.
    return create_local_df(spark, [(key,) for key in keys], "segment string").coalesce(
        1
    )


def _combine_variants(**variants: Mapping[str, Rule]) -> dict[str, Rule]:
    """Merge rule variants into one catalog so they can be evaluated in a single scan."""
    return {
        f"{name}:{key}": rules[key] for name, rules in variants.items() for key in rules
    }


def _split_variant_key(sends: DataFrame) -> DataFrame:
    """Split the keys built by `_combine_variants` into `variant` and `segment`."""
    key_parts = F.split("segment", ":", 2)
    return sends.withColumns({"variant": key_parts[0], "segment": key_parts[1]})


def _count_segment_combinations(sends: DataFrame, segments: Iterable[str]) -> DataFrame:
    """Count how often each combination of `segments` targets the same address on the same day.

    Combinations are aggregated in place as bitmasks. Using lists would make Spark sort every send.
    """
    segments = list(segments)
    keys = F.lit(segments).cast("array<string>")
    masks = F.lit([1 << bit for bit in range(_SEGMENTS_PER_WORD)]).cast("array<bigint>")
    segment_index = (F.array_position(keys, F.col("segment")) - 1).cast("int")
    offsets = range(0, max(1, len(segments)), _SEGMENTS_PER_WORD)
    words = F.array(
        [F.bit_or(F.get(masks, F.col("place") - offset)) for offset in offsets]
    )

    def is_bit_set(_: Column, index: Column) -> Column:
        word = F.get("words", (index / _SEGMENTS_PER_WORD).cast("int"))
        return F.bit_get(word, index % _SEGMENTS_PER_WORD) == 1

    return (
        sends.withColumn("place", segment_index)
        .groupBy("run_date", "email")
        .agg(words.alias("words"))
        .groupBy("words")
        .count()
        .select(F.filter(keys, is_bit_set).alias("segments"), "count")
    )


def _count_sends_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def compute_daily_sizes(
    sources: Sources, rules: Mapping[str, Rule], days: Days
) -> DataFrame:
    """Count audience rows and distinct addresses per day and segment, including zero counts."""
    sizes = (
        select_sends_with_counts(sources, rules, days)
        .groupBy("run_date", "segment")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_addresses"))
    )
    date_spine = _segment_keys(sources.spark, rules).withColumn(
        "run_date", times.explode_date_range(days)
    )
    return date_spine.join(sizes, ["run_date", "segment"], "left").fillna(0)


def add_exported_count(sizes: DataFrame, fallback: DataFrame) -> DataFrame:
    """Add `n_exported`: the audience size, or the fallback recipient count if it is empty."""
    n_rows = F.col("n_rows")
    n_fallback = fallback.agg(F.count("*")).scalar()
    return sizes.withColumn(
        "n_exported", F.when(n_rows > 0, n_rows).otherwise(n_fallback)
    )


def compute_sizes_by_null_policy(
    sources: Sources, rules: Mapping[str, Rule], run_date: date
) -> DataFrame:
    """Compute audience sizes for `run_date` under each policy for null bounce addresses."""
    segments = _segment_keys(sources.spark, rules)
    day = Days.only(run_date)
    n_null_entries = F.lit(count_null_bounces(sources.hard_bounces)).cast("bigint")

    def compute_sizes(policy: str) -> DataFrame:
        sends = select_sends_with_counts(
            sources, rules, day, Options(null_bounces=policy)
        )
        return with_segment_sizes(segments, sends).select(
            F.lit(policy).alias("policy"), "*"
        )

    sizes = union_all(map(compute_sizes, NULL_BOUNCE_POLICIES))
    return sizes.withColumn("n_null_entries", n_null_entries)


def compute_segment_overlap(
    sources: Sources, rules: Mapping[str, Rule], days: Days
) -> DataFrame:
    """Count how often each pair of segments targets the same address on the same day.

    Sends are pre-aggregated into counts per segment combination, so only those few rows are
    compared with the catalog's segment pairs.
    """
    combinations = _count_segment_combinations(
        select_sends_by_address(sources, rules, days), rules
    )
    empty_combination = create_local_df(
        sources.spark, [([], 0)], "segments array<string>, count bigint"
    )
    exploded_segments = F.explode(F.lit(list(rules)).cast("array<string>"))
    a, b = F.col("segment_a"), F.col("segment_b")
    in_a = F.array_contains("segments", a)
    in_b = F.array_contains("segments", b)
    n_union = F.col("n_a") + F.col("n_b") - F.col("n_both")
    return (
        combinations.unionByName(empty_combination)
        .withColumn("segment_a", exploded_segments)
        .withColumn("segment_b", exploded_segments)
        .filter(a < b)
        .groupBy(a, b)
        .agg(
            _count_sends_where(in_a).alias("n_a"),
            _count_sends_where(in_b).alias("n_b"),
            _count_sends_where(in_a & in_b).alias("n_both"),
        )
        .withColumn("jaccard", F.try_divide("n_both", n_union))
    )


def find_duplicate_sends(
    sources: Sources, rules: Mapping[str, Rule], days: Days
) -> DataFrame:
    """Find sends that are exported more than once because multiple names share an address.

    Few addresses have multiple names, so contacts are filtered to those before audience selection.
    """
    name = F.struct("name")
    shared_addresses = (
        get_mailable_users(sources, ["name"])
        .groupBy(F.col("email").alias("address"))
        .agg((F.min(name) != F.max(name)).alias("has_several"))
        .filter("has_several")
    )
    join_condition = normalize_email(F.col("email")) == F.col("address")
    candidates = sources.contacts.join(
        prepare_for_skew_join(shared_addresses), join_condition, "left_semi"
    )
    audience = select_audience(replace(sources, contacts=candidates), rules, days)
    greeting_counts = audience.groupBy(*SEND_KEY, "greeting").count()
    sends = greeting_counts.groupBy(*SEND_KEY).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_greetings")
    )
    return sends.filter(F.col("n_rows") > 1)


def find_exclusion_leaks(
    sources: Sources, rules: Mapping[str, Rule], days: Days
) -> DataFrame:
    """Find sends that bypass `unless_code` because the contact's email is not normalized."""
    rules_with_exclusion = {key: rule for key, rule in rules.items() if rule.exclusion}
    combined_rules = _combine_variants(
        sent=rules_with_exclusion,
        excluded={key: rules[key].exclusion for key in rules_with_exclusion},
    )
    sends = materialize(
        _split_variant_key(
            select_sends(sources, combined_rules, days, keep=["raw_email"])
        )
    )
    excluded = sends.filter(F.col("variant") == "excluded").select(*SEND_KEY).distinct()
    return (
        sends.filter(F.col("variant") == "sent")
        .join(excluded, list(SEND_KEY))
        .groupBy(*SEND_KEY)
        .agg(F.sort_array(F.collect_list("raw_email")).alias("raw_emails"))
    )


def compute_change_impact(
    sources: Sources,
    current: Mapping[str, Rule],
    proposed: Mapping[str, Rule],
    days: Days,
) -> DataFrame:
    """Count the sends each segment would keep, gain and lose under a proposed catalog."""
    unchanged = {
        key: rule for key, rule in current.items() if proposed.get(key) == rule
    }
    rules = _combine_variants(
        both=unchanged,
        present={key: rule for key, rule in current.items() if key not in unchanged},
        proposed={key: rule for key, rule in proposed.items() if key not in unchanged},
    )

    def is_sent(variant: str) -> Column:
        return F.array_contains("segments", F.concat(F.lit(f"{variant}:"), "segment"))

    in_current, in_proposed = (
        is_sent("both") | is_sent(name) for name in ("present", "proposed")
    )
    exploded_segments = F.explode(
        F.lit(sorted({*current, *proposed})).cast("array<string>")
    )
    impact = (
        _count_segment_combinations(
            select_sends_by_address(sources, rules, days), rules
        )
        .withColumn("segment", exploded_segments)
        .groupBy("segment")
        .agg(
            _count_sends_where(in_current & in_proposed).alias("n_kept"),
            _count_sends_where(in_proposed & ~in_current).alias("n_added"),
            _count_sends_where(in_current & ~in_proposed).alias("n_removed"),
        )
    )
    return (
        _segment_keys(sources.spark, current, proposed)
        .join(impact, "segment", "left")
        .fillna(0)
    )


def find_sends_missed_by_late_orders(
    sources: Sources, rules: Mapping[str, Rule], days: Days, zone: str = ZONE
) -> DataFrame:
    """Find sends whose orders were all loaded into the warehouse after the scheduled run."""
    arrivals = sources.subscriptions.groupBy("order_id").agg(
        F.min("loaded_at").alias("arrival")
    )
    orders_with_arrival = sources.subscriptions.join(
        prepare_for_skew_join(arrivals), "order_id", "left"
    )
    first_arrival = F.col("first_arrival")
    run_date = F.col("run_date")
    sends = select_sends_by_address(
        replace(sources, subscriptions=orders_with_arrival),
        rules,
        days,
        over=["order_id", "arrival"],
        first_arrival=Measure(F.min, F.col("arrival")),
        n_orders=Measure(F.sum, F.lit(1)),
        all_timed=Measure(F.bool_and, F.col("arrival").isNotNull()),
    )
    return (
        sends.filter(
            F.col("all_timed") & (first_arrival > times.run_time(run_date, zone))
        )
        .drop("all_timed")
        .withColumn(
            "days_late", F.datediff(times.local_date(first_arrival, zone), run_date)
        )
    )


def count_upcoming_sends_by_domain(
    sources: Sources, rules: Mapping[str, Rule], today: date
) -> DataFrame:
    """Count known sends due after `today`, per day and email domain."""
    counts = materialize(
        select_sends_by_address(sources, rules, Days(first=today + timedelta(1)))
        .groupBy("run_date", domain_of(F.col("email")).alias("domain"))
        .agg(
            F.count("*").alias("n_sends"),
            F.count_distinct("email").alias("n_addresses"),
        )
    )
    # A window per domain stays small (one row per day). A day can have any number of domains,
    # so daily totals use an aggregation and a join instead.
    cumulative_window = Window.partitionBy("domain").orderBy("run_date")
    daily_totals = counts.groupBy("run_date").agg(F.sum("n_sends").alias("day_total"))
    return (
        counts.withColumn("n_cumulative", F.sum("n_sends").over(cumulative_window))
        .join(prepare_for_skew_join(daily_totals), "run_date")
        .withColumn("day_share", F.col("n_sends") / F.col("day_total"))
        .drop("day_total")
    )
