"""Fixed-size sketches, aggregated map-side so that only the sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import ZONE
from cohortmail.functions import times

ALL = "all"

# 2^14 registers use 16 kB and give a standard error of 0.8%.
REACH_PRECISION = 14

# The relative rank error is at most 1/2,000. A single task merges all partial sketches for a month,
# so the number of input partitions is capped.
DELAY_ACCURACY = 2000
MAX_DELAY_SUMMARIES = 8192
DELAY_PERCENTILES = (50, 90, 99)

# Tracking 10,000 recipients bounds the count error at 0.03% of all lines. Counts are never
# underestimated, and a threshold just below 0.5% allows for that error on both sides.
TRACKED_RECIPIENTS = 10_000
HEAVY_HITTER_THRESHOLD = 0.0045
_MERGE_GROUPS = 256


def reach_sketches(sends: DataFrame) -> DataFrame:
    """Sum `n_rows` and build a HyperLogLog `sketch` of the addresses per segment and month."""
    month = times.format_month(F.col("run_date")).alias("run_month")
    return sends.groupBy("segment", month).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_agg("email", REACH_PRECISION).alias("sketch"),
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Cube row counts and estimated distinct addresses by segment and month; totals use "all"."""
    return (
        sketches.cube("segment", "run_month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"),
        )
        .filter(F.col("n_rows") > 0)
        .fillna(ALL)
    )


def estimate_load_delays(subscriptions: DataFrame, zone: str = ZONE) -> DataFrame:
    """Estimate percentiles of activation-to-load latency, in minutes, per activation month."""
    activated_at = F.col("activated_at")
    delay_seconds = times.seconds_between(
        activated_at, times.to_local_timestamp(F.col("loaded_at"), zone)
    )
    quantiles = [percentile / 100 for percentile in DELAY_PERCENTILES]
    delay_minutes = F.percentile_approx(
        F.floor(delay_seconds / 60).cast("bigint"), quantiles, DELAY_ACCURACY
    )
    percentiles = {
        f"p{p}_minutes": F.col("minutes")[i] for i, p in enumerate(DELAY_PERCENTILES)
    }
    return (
        subscriptions.filter(activated_at.isNotNull() & F.col("loaded_at").isNotNull())
        .coalesce(MAX_DELAY_SUMMARIES)
        .groupBy(times.format_month(activated_at).alias("activation_month"))
        .agg(F.count("*").alias("n_rows"), delay_minutes.alias("minutes"))
        .withColumns(percentiles)
        .drop("minutes")
    )


def find_heavy_recipients(order_lines: DataFrame) -> DataFrame:
    """Find recipients with about 0.5% or more of all lines, using a one-pass frequent-items sketch.

    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    max_tracked = F.lit(TRACKED_RECIPIENTS)
    top_k = F.lit(int(2 / HEAVY_HITTER_THRESHOLD))
    accumulate = F.call_function(
        "approx_top_k_accumulate", F.col("recipient_id"), max_tracked
    )
    combine = F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked)
    estimate = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        order_lines.filter(F.col("recipient_id").isNotNull())
        .select(
            "recipient_id",
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group"),
        )
        .groupBy("group")
        .agg(accumulate.alias("sketch"), F.count("*").alias("n_total"))
        .groupBy(F.lit(ALL))
        .agg(combine.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(F.inline(estimate).alias("recipient_id", "n_lines"), "n_total")
        .filter(F.col("n_lines") >= F.col("n_total") * HEAVY_HITTER_THRESHOLD)
    )
