"""Select the recipients of each segment for each run date.

All rules and dates are evaluated in one pass over the sources. Each order line gets a bitmask
(`marks`) of the rules it matches, and masks are merged with `bit_or`. A recipient is therefore
shuffled as one row per activation date, regardless of how many order lines or sends it has. Only
the last step explodes that row into one row per send.

The pass starts from the orders that are due. Order lines, contacts and users are filtered by a join
to those orders before further processing, so the cost of a day scales with the size of its cohort.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import ALL_DAYS, Days
from cohortmail.functions.logic import any_of, bitwise_or, union_all
from cohortmail.functions.text import export_address, greeting, null_to_empty
from cohortmail.operators.eligibility import (
    DEFAULT_OPTIONS,
    Options,
    get_bounced_addresses,
    get_brand_order_lines,
    get_existing_columns,
    get_mailable_users,
    apply_null_bounce_policy,
    get_welcome_orders,
)
from cohortmail.operators.pruning import prune_to_due_months, prune_lines_by_order_range
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.segments import CodeFilter, Rule
from cohortmail.sources.sizing import (
    tune_scan_partitions,
    tune_shuffle_partitions,
    tasks_for,
)
from cohortmail.sources.tables import Sources

SEND_KEY = ("run_date", "segment", "email")

# Optional validity columns on subscriptions. If present, a row applies only to run dates in
# [known_from, known_until). A null bound is open-ended.
KNOWN_FROM = "known_from"
KNOWN_UNTIL = "known_until"

# A mask is a 64-bit integer with three bit fields, each with one bit per rule; larger catalogs need
# multiple passes. _MET: a line matches the rule. _EXCLUDES: a line matches the rule's exclusion.
# _EXEMPT: the rule matches through a contact whose unnormalized address the exclusion cannot match.
RULES_PER_PASS = 21
_MET = 0
_EXCLUDES = RULES_PER_PASS
_EXEMPT = 2 * RULES_PER_PASS


class Measure(NamedTuple):
    """A value and an aggregate that ignores nulls and can merge partial results, such as `sum`."""

    combine: Callable[[Column], Column]
    value: Column


def _extract_rule_bits(mask: Column, offset: int) -> Column:
    return F.shiftright(mask, offset).bitwiseAND((1 << RULES_PER_PASS) - 1)


def _has_bit(mask: Column, bit: int) -> Column:
    return F.bit_get(mask, F.lit(bit)) == 1


def _due_mask(mask: Column, excluded: Column | None = None) -> Column:
    """Return the bitmask of matched rules that are exempt or not `excluded`.

    `excluded` defaults to the exclusion bits of `mask`, which must be merged per address and date.
    """
    if excluded is None:
        excluded = _extract_rule_bits(mask, _EXCLUDES)
    return _extract_rule_bits(mask, _MET).bitwiseAND(
        F.bitwise_not(excluded).bitwiseOR(_extract_rule_bits(mask, _EXEMPT))
    )


def _evaluate_predicates[T](
    predicates: Mapping[int, T], evaluate: Callable[[T], Column]
) -> tuple[Column, Column]:
    """Return whether any predicate matches, and a mask of the matches. Duplicates run only once."""
    bits = Counter()
    for bit, predicate in predicates.items():
        bits[predicate] += 1 << bit
    results = {predicate: evaluate(predicate) for predicate in bits}
    mask = bitwise_or(
        F.when(results[predicate], bits[predicate]).otherwise(0) for predicate in bits
    )
    return any_of(results.values()), mask


def _midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def is_due(age_days: int, days: Days) -> Column:
    """Return whether `activated_at` falls `age_days` before any of the given days.

    The filter is a range on the stored column to allow predicate pushdown.
    """
    activated_at = F.col("activated_at")
    age = timedelta(age_days)
    due = F.lit(True)
    if days.first is not None:
        due &= activated_at >= _midnight(days.first - age)
    if days.last is not None:
        due &= activated_at < _midnight(days.last - age + timedelta(1))
    if days.skipped:
        skipped = ", ".join(f"DATE '{day - age}'" for day in sorted(days.skipped))
        due &= F.expr(f"CAST(activated_at AS DATE) NOT IN ({skipped})")
    return due


def _is_known(age_days: int) -> Column:
    run_date = F.date_add("activation_date", age_days)
    is_out_of_range = (run_date < F.col(KNOWN_FROM)) | (run_date >= F.col(KNOWN_UNTIL))
    return ~is_out_of_range.eqNullSafe(True)


def _rules_by_bit(rules: Iterable[Rule]) -> dict[int, Rule]:
    by_bit = {}
    for index, rule in enumerate(rules):
        by_bit[_MET + index] = rule
        if rule.exclusion:
            by_bit[_EXCLUDES + index] = rule.exclusion
    return by_bit


def _match_recipients(
    sources: Sources,
    rules: Sequence[Rule],
    days: Days,
    options: Options,
    keep: Sequence[str],
) -> DataFrame:
    """Return the merged order line `marks` per recipient `user_id` and `activation_date`."""
    by_bit = _rules_by_bit(rules).items()
    has_validity_range = KNOWN_FROM in sources.subscriptions.columns

    def is_due_at_age(age_days: int) -> Column:
        return (
            is_due(age_days, days) & _is_known(age_days)
            if has_validity_range
            else is_due(age_days, days)
        )

    any_day, day_mask = _evaluate_predicates(
        {bit: rule.age_days for bit, rule in by_bit}, is_due_at_age
    )
    any_type, type_mask = _evaluate_predicates(
        {bit: rule.type_test for bit, rule in by_bit}, CodeFilter.passes
    )
    any_code, code_mask = _evaluate_predicates(
        {bit: rule.code_test for bit, rule in by_bit}, CodeFilter.passes
    )

    def merge_masks(
        df: DataFrame, key_cols: Sequence[str], mask: Column, output_col: str
    ) -> DataFrame:
        # The filter makes even a semi join depend on the mask, so all consumers reuse one shuffle.
        grouped = df.groupBy(get_existing_columns(df, *key_cols, *keep))
        return grouped.agg(F.bit_or(mask).alias(output_col)).filter(
            F.col(output_col) != 0
        )

    subscriptions = prune_to_due_months(
        sources.subscriptions, (rule.age_days for rule in rules), days
    )
    orders = get_welcome_orders(subscriptions).filter(any_day & any_type)
    lines = get_brand_order_lines(sources.order_lines, options).filter(any_code)
    if days != ALL_DAYS:
        lines = prune_lines_by_order_range(lines, orders, days)

    order_mask = day_mask.bitwiseAND(type_mask)
    orders = merge_masks(
        orders, ["order_id", "activation_date"], order_mask, "order_marks"
    )
    # Aggregating only the orders is enough to prevent join fan-out from duplicates. Aggregating the
    # lines too would make a task hold nearly one group per line, and sort both sides twice.
    joined = lines.withColumn("line_marks", code_mask).join(
        prepare_for_skew_join(orders), "order_id"
    )
    combined_mask = F.col("order_marks").bitwiseAND(F.col("line_marks"))
    return merge_masks(
        joined.filter(combined_mask != 0),
        ["user_id", "activation_date"],
        combined_mask,
        "marks",
    )


def _match_contacts(
    sources: Sources,
    rules: Sequence[Rule],
    days: Days,
    options: Options,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `email`, `activation_date` and `marks` for each matching user and contact."""
    tune_scan_partitions(*vars(sources).values())
    tune_shuffle_partitions(*vars(sources).values())
    mask = F.col("marks")
    if any(rule.exclusion for rule in rules) and not options.normalize_exclusion:
        exempt_mask = mask.bitwiseOR(
            F.shiftleft(_extract_rule_bits(mask, _MET), _EXEMPT)
        )
        mask = F.when(F.col("raw_email") == F.col("email"), mask).otherwise(exempt_mask)
    recipients = _match_recipients(sources, rules, days, options, keep)
    contacts, users = (
        table.join(prepare_for_skew_join(recipients), "user_id", "left_semi")
        for table in (sources.contacts, sources.users)
    )
    mailable_users = get_mailable_users(
        replace(sources, contacts=contacts, users=users), keep
    )
    return recipients.join(prepare_for_skew_join(mailable_users), "user_id").withColumn(
        "marks", mask
    )


def _merge_masks_by_address(contacts: DataFrame, keep: Sequence[str]) -> DataFrame:
    return contacts.groupBy("activation_date", "email", *keep).agg(
        F.bit_or("marks").alias("marks")
    )


def _exclude_bounced(df: DataFrame, sources: Sources, options: Options) -> DataFrame:
    bounced = get_bounced_addresses(
        sources.hard_bounces, options.normalize_bounces
    ).toDF("bounced")
    # The date is never null. Referencing it stops Spark from pushing the anti join down to the
    # contacts, so the join and the aggregation share one shuffle by address.
    has_bounced = (F.col("email") == F.col("bounced")) & F.col(
        "activation_date"
    ).isNotNull()
    return df.join(prepare_for_skew_join(bounced), has_bounced, "left_anti")


def _match_addresses(
    sources: Sources,
    rules: Sequence[Rule],
    days: Days,
    options: Options,
    keep: Sequence[str],
) -> DataFrame:
    """Return the merged `marks` per `activation_date`, non-bounced `email` and `keep` columns."""
    contacts = _match_contacts(sources, rules, days, options, keep)
    return _merge_masks_by_address(_exclude_bounced(contacts, sources, options), keep)


def _apply_exclusions(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `due`: the bitmask of matched rules after exclusions per address and activation date."""
    mask = F.col("marks")
    join_key = F.struct("activation_date", "email")
    exclusion_mask = _extract_rule_bits(mask, _EXCLUDES)
    exclusions = (
        addresses.filter(exclusion_mask != 0)
        .groupBy(join_key.alias("start"))
        .agg(F.bit_or(exclusion_mask).alias("excluded"))
    )
    # A window would send all users sharing a placeholder address to one task. The join key is a
    # struct so that it is non-nullable: for nullable keys Spark adds a filter to one side of the
    # join, and then computes `addresses` twice instead of reusing the shuffle.
    joined = df.join(
        prepare_for_skew_join(exclusions), join_key == F.col("start"), "left"
    )
    return joined.withColumn("due", _due_mask(mask, F.coalesce("excluded", F.lit(0))))


def _select_due_addresses(
    sources: Sources,
    rules: Sequence[Rule],
    days: Days,
    options: Options,
    keep: Sequence[str],
) -> DataFrame:
    """Return the matched, non-bounced addresses with a bitmask of the rules that are `due`."""
    addresses = _match_addresses(sources, rules, days, options, keep)
    deliverable = apply_null_bounce_policy(addresses, sources.hard_bounces, options)
    if keep and any(rule.exclusion for rule in rules):
        return _apply_exclusions(deliverable, addresses)
    return deliverable.withColumn("due", _due_mask(F.col("marks")))


def _aggregate_by_rule(rules: Iterable[Rule], measure: Measure) -> Column:
    """Aggregate the measure over each rule's due rows, giving one array per address and date."""
    mask = F.col("marks")

    def aggregate_for_bit(bit: int) -> Column:
        return measure.combine(F.when(_has_bit(mask, bit), measure.value))

    def aggregate_for_rule(index: int, rule: Rule) -> Column:
        if not rule.exclusion:
            return aggregate_for_bit(_MET + index)
        is_excluded = _has_bit(F.bit_or(mask), _EXCLUDES + index)
        return F.when(is_excluded, aggregate_for_bit(_EXEMPT + index)).otherwise(
            aggregate_for_bit(_MET + index)
        )

    totals = [aggregate_for_rule(index, rule) for index, rule in enumerate(rules)]
    # With no rules, an unused placeholder element sets the array's type.
    return F.array(totals or [aggregate_for_bit(_MET)])


def _explode_due_rules(
    addresses: DataFrame, rules: Mapping[str, Rule], columns: Sequence[str | Column]
) -> DataFrame:
    """Return one row per set bit of `due`. `columns` may reference the rule index, `place`."""
    rule_index = F.col("place")
    segment_keys = F.lit(list(rules)).cast("array<string>")
    ages = F.lit([rule.age_days for rule in rules.values()]).cast("array<int>")
    return (
        addresses.select("*", F.posexplode(ages).alias("place", "age_days"))
        .filter(F.bit_get("due", rule_index) == 1)
        .select(
            F.date_add("activation_date", "age_days").alias("run_date"),
            segment_keys[rule_index].alias("segment"),
            "email",
            *columns,
        )
    )


def _batch_rules(rules: Mapping[str, Rule]) -> list[dict[str, Rule]]:
    return [dict(batch) for batch in batched(rules.items(), RULES_PER_PASS)] or [{}]


def select_sends(
    sources: Sources,
    rules: Mapping[str, Rule],
    days: Days = ALL_DAYS,
    options: Options = DEFAULT_OPTIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct `run_date`, `segment` and `email` the rules select on the given days.

    `keep` may include `raw_email`, `product_code` and columns of users, contacts or subscriptions.
    A send then appears once per distinct combination of those values in its source rows.
    """
    return union_all(
        _explode_due_rules(
            _select_due_addresses(sources, list(batch.values()), days, options, keep),
            batch,
            keep,
        )
        for batch in _batch_rules(rules)
    )


def select_sends_by_address(
    sources: Sources,
    rules: Mapping[str, Rule],
    days: Days,
    options: Options = DEFAULT_OPTIONS,
    over: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Return one row per send, partitioned by `email` so grouping by it needs no extra shuffle.

    Each measure adds a column aggregating the rows that `select_sends` returns for the send with
    `keep=over`. Rows are pre-aggregated to a few per activation date before repartitioning, so
    even a placeholder address has a row count proportional to the number of dates. Spark cannot
    see that rows are exploded after that shuffle, so large sources use an explicit partition count.
    Measures are aggregated before the explode, so a task holds an entry per activation, not send.
    """
    n_tasks = tasks_for(*vars(sources).values())
    is_large = n_tasks > sources.spark.sparkContext.defaultParallelism
    partial_aggs = [
        combine(value).alias(name) for name, (combine, value) in measures.items()
    ]
    final_measures = {
        name: Measure(combine, F.col(name)) for name, (combine, _) in measures.items()
    }

    def repartition_by_email(addresses: DataFrame) -> DataFrame:
        return addresses.repartition(*([n_tasks] if is_large else []), "email")

    def select_with_measures(batch: Sequence[Rule]) -> DataFrame:
        addresses = _merge_masks_by_address(
            _match_contacts(sources, batch, days, options, over), over
        )
        pre_aggregated = addresses.groupBy("activation_date", "email", "marks").agg(
            *partial_aggs
        )
        totals = [
            _aggregate_by_rule(batch, measure).alias(name)
            for name, measure in final_measures.items()
        ]
        activations = (
            repartition_by_email(
                apply_null_bounce_policy(pre_aggregated, sources.hard_bounces, options)
            )
            .groupBy("activation_date", "email")
            .agg(_due_mask(F.bit_or("marks")).alias("due"), *totals)
        )
        # Joining earlier would send all unaggregated rows for a hot address to one task.
        return _exclude_bounced(activations, sources, options)

    def select_without_measures(batch: Sequence[Rule]) -> DataFrame:
        return repartition_by_email(
            _select_due_addresses(sources, batch, days, options, ())
        )

    def process_batch(batch: Mapping[str, Rule]) -> DataFrame:
        addresses = (select_with_measures if measures else select_without_measures)(
            list(batch.values())
        )
        return _explode_due_rules(
            addresses, batch, [F.get(name, "place").alias(name) for name in measures]
        )

    return union_all(map(process_batch, _batch_rules(rules)))


def select_sends_with_counts(
    sources: Sources,
    rules: Mapping[str, Rule],
    days: Days,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return one row per send with `n_rows`, its row count in `select_audience`."""
    name_cols = [] if options.one_per_address else ["name"]
    return select_sends_by_address(
        sources, rules, days, options, name_cols, n_rows=Measure(F.sum, F.lit(1))
    )


def select_audience(
    sources: Sources,
    rules: Mapping[str, Rule],
    days: Days,
    options: Options = DEFAULT_OPTIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `run_date`, `segment`, `email` and `greeting` of emails due on the given days.

    There is one row per distinct raw name for an address, so `ANA` and `ana` produce duplicate
    rows unless `options.one_per_address` is set. `keep` adds columns, as in `select_sends`.
    """

    def process_batch(batch: Mapping[str, Rule]) -> DataFrame:
        addresses = _select_due_addresses(
            sources, list(batch.values()), days, options, ["name", *keep]
        )
        with_greeting = addresses.withColumn("greeting", greeting(F.col("name")))
        return _explode_due_rules(with_greeting, batch, ["greeting", *keep])

    audience = union_all(map(process_batch, _batch_rules(rules)))
    if options.one_per_address:
        return audience.groupBy(*SEND_KEY, *keep).agg(
            F.max("greeting").alias("greeting")
        )
    return audience


def select_sequence_starts(
    sources: Sources,
    rules: Mapping[str, Rule],
    activated: Days = ALL_DAYS,
    with_codes: bool = False,
) -> DataFrame:
    """Return each eligible `email` and `activation_date` with the `sends` it triggers, if any.

    `sends` is an array of `segment` and `age_days` structs. `with_codes` adds the sorted
    `product_codes` of all order lines for that address and date.
    """
    sources = replace(
        sources, subscriptions=sources.subscriptions.filter(is_due(0, activated))
    )
    keep = ["product_code"] if with_codes else []
    catch_all_rule = Rule(age_days=0)
    batch_matches = {
        f"due_{i}": _match_addresses(sources, batch, ALL_DAYS, DEFAULT_OPTIONS, keep)
        for i, batch in enumerate(
            batched([*rules.values(), catch_all_rule], RULES_PER_PASS)
        )
    }
    aggs = [_due_mask(F.bit_or(name)).alias(name) for name in batch_matches]
    if with_codes:
        aggs.append(F.sort_array(F.collect_set("product_code")).alias("product_codes"))
    sends = [
        F.when(
            F.bit_get(f"due_{i // RULES_PER_PASS}", F.lit(i % RULES_PER_PASS)) == 1,
            F.struct(F.lit(key), F.lit(rule.age_days)),
        )
        for i, (key, rule) in enumerate(rules.items())
    ]
    sends = F.array(*sends).cast("array<struct<segment:string,age_days:int>>")
    matches = union_all(
        df.withColumnRenamed("marks", name) for name, df in batch_matches.items()
    )
    return (
        apply_null_bounce_policy(matches, sources.hard_bounces, DEFAULT_OPTIONS)
        .groupBy("activation_date", "email")
        .agg(*aggs)
        .withColumn("sends", F.array_compact(sends))
        .drop(*batch_matches)
    )


def build_fallback_rows(recipients: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Return `segment`, `email` and `greeting` for each segment and fallback staff recipient."""
    return recipients.select(
        F.explode(F.lit(list(segments)).cast("array<string>")).alias("segment"),
        export_address(F.col("email")).alias("email"),
        null_to_empty(F.col("name")).alias("greeting"),
    )


def with_segment_sizes(catalog: DataFrame, sends: DataFrame) -> DataFrame:
    """Add `n_recipients` to the catalog: each segment's total from `select_sends_with_counts`."""
    sizes = sends.groupBy("segment").agg(F.sum("n_rows").alias("n_recipients"))
    return catalog.join(sizes, "segment", "left").fillna(0, "n_recipients")
