"""Per-address reports on the email sequence.

Windows and arrays are per address, but are built only after reducing to one row per date. This
limits skew: even the most active address contributes at most one row per calendar day to a task.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.dates import Days
from cohortmail.operators.audience import select_sequence_starts
from cohortmail.segments import SEQUENCE_DAYS, Rule
from cohortmail.sources.tables import Sources

FREQUENCY_WINDOW_DAYS = 7


def find_missing_steps(sources: Sources, rules: Mapping[str, Rule]) -> DataFrame:
    """Return the missing steps and product codes of addresses that receive only some steps."""
    all_steps = F.lit(sorted({rule.age_days for rule in rules.values()})).cast(
        "array<int>"
    )
    scheduled_steps = F.col("sends.age_days")
    return (
        select_sequence_starts(sources, rules, with_codes=True)
        .filter(F.size("sends") > 0)
        .select(
            "email",
            "activation_date",
            F.explode(F.array_except(all_steps, scheduled_steps)).alias("age_days"),
            "product_codes",
        )
    )


def get_sequence_progress(
    sources: Sources, rules: Mapping[str, Rule], today: date
) -> DataFrame:
    """Return each address's sequence progress and next sends, based on its latest activation."""
    latest_df = (
        select_sequence_starts(sources, rules, activated=Days(last=today))
        .groupBy("email")
        .agg(
            F.max_by(F.struct("activation_date", "sends"), "activation_date").alias(
                "latest"
            )
        )
        .select("email", "latest.*")
    )
    elapsed_days = F.datediff(F.lit(today), "activation_date")
    completed_steps = F.filter(
        "sends.age_days", lambda age_days: age_days <= elapsed_days
    )
    remaining_steps = F.filter(
        "sends.age_days", lambda age_days: age_days > elapsed_days
    )
    next_sends = F.filter("sends", lambda send: send.age_days == F.array_min("left"))
    return latest_df.withColumns(
        {"done": completed_steps, "left": remaining_steps}
    ).select(
        "email",
        "activation_date",
        F.size("done").cast("bigint").alias("n_done"),
        F.size("left").cast("bigint").alias("n_left"),
        F.date_add("activation_date", F.array_max("done")).alias("last_date"),
        F.date_add("activation_date", F.array_min("left")).alias("next_date"),
        F.sort_array(next_sends.segment).alias("next_segments"),
    )


def compute_peak_send_frequency(
    sends: DataFrame, window_days: int = FREQUENCY_WINDOW_DAYS
) -> DataFrame:
    """Return each address's peak send count over a rolling window, and the date it first occurs."""
    rolling_window = (
        Window.partitionBy("email").orderBy("day").rangeBetween(1 - window_days, 0)
    )
    daily_counts_df = sends.groupBy(
        "email", F.unix_date("run_date").alias("day")
    ).count()
    earliest_peak = F.max_by("day", F.struct("in_stretch", -F.col("day")))
    return (
        daily_counts_df.withColumn("in_stretch", F.sum("count").over(rolling_window))
        .groupBy("email")
        .agg(
            F.sum("count").alias("n_sends"),
            F.count("*").alias("n_days"),
            F.max("in_stretch").alias("peak_sends"),
            F.date_from_unix_date(earliest_peak).alias("peak_end"),
        )
    )


def group_into_sequences(
    starts: DataFrame, length_days: int = SEQUENCE_DAYS
) -> DataFrame:
    """Group distinct `email` and `activation_date` rows into fixed-length sequences.

    An activation within `length_days` of a sequence's start restarts the emails without extending
    the sequence. Each start depends on the previous one, so this requires a fold; a session window
    would be extended by every activation.
    """

    def build_sequence(
        start_date: Column, last_activation: Column, n_restarts: Column
    ) -> Column:
        return F.struct(
            start_date.alias("start_date"),
            last_activation.alias("last_activation"),
            n_restarts.cast("bigint").alias("n_restarts"),
        )

    def merge_activation(acc: Column, day: Column) -> Column:
        current = F.try_element_at(acc, F.lit(-1))
        with_restart = F.array_append(
            F.slice(acc, 1, F.size(acc) - 1),
            build_sequence(current.start_date, day, current.n_restarts + 1),
        )
        with_new_sequence = F.array_append(acc, build_sequence(day, day, F.lit(0)))
        is_restart = F.datediff(day, current.start_date) <= length_days
        return F.when(is_restart, with_restart).otherwise(with_new_sequence)

    initial = F.array().cast(
        "array<struct<start_date:date,last_activation:date,n_restarts:bigint>>"
    )
    sorted_dates = F.sort_array(F.collect_list("activation_date"))
    dates_df = starts.groupBy("email").agg(sorted_dates.alias("days"))
    sequences_df = dates_df.select(
        "email", F.posexplode(F.aggregate("days", initial, merge_activation))
    )
    return sequences_df.select(
        "email", (F.col("pos") + 1).alias("sequence_no"), "col.*"
    )
