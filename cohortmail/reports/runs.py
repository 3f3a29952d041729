"""Run history audits for all automated jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.dates import ZONE, Clock
from cohortmail.functions.times import local_date, is_same_local_day
from cohortmail.operators.ancestry import summarise_reachability
from cohortmail.operators.asof import join_as_of
from cohortmail.operators.registry import check_freshness, is_completed
from cohortmail.sources.folders import materialize, temporary_folder


def find_gate_violations(attempts: DataFrame, zone: str = ZONE) -> DataFrame:
    """Find runs that should have been blocked for stale upstream data or as same-day reruns."""
    run_cols = ["attempt_id", "job", "upstream_job", "started_at"]
    runs = materialize(
        attempts.filter(is_completed()).select(*run_cols, "finished_at").distinct()
    )
    started_at = F.col("started_at")
    finished_at = F.col("finished_at")
    completions = runs.groupBy(
        F.col("job").alias("of_job"), finished_at.alias("time")
    ).agg(F.count("*").alias("n_runs"))

    # A run with finished_at <= started_at can match itself in the as-of join, so also look up
    # the completion before its own.
    before_finish = F.timestamp_micros(F.unix_micros(finished_at) - 1)
    lookup_keys = F.stack(
        F.lit(3),
        *(F.lit(True), "upstream_job", started_at),
        *(F.lit(False), "job", started_at),
        *(F.lit(False), F.when(finished_at <= started_at, F.col("job")), before_finish),
    )
    lookups = runs.select("*", lookup_keys.alias("is_upstream", "of_job", "time"))
    matches = join_as_of(
        lookups.filter(F.col("of_job").isNotNull()), completions, "of_job", "time"
    )

    matched_time = F.col("event.time")
    is_upstream = F.col("is_upstream")
    is_other_run = (matched_time != finished_at) | (F.col("event.n_runs") > 1)
    is_upstream_fresh = is_same_local_day(F.col("upstream_at"), started_at, zone)
    return (
        matches.groupBy(run_cols)
        .agg(
            F.max(F.when(is_upstream, matched_time)).alias("upstream_at"),
            F.max(F.when(~is_upstream & is_other_run, matched_time)).alias(
                "previous_at"
            ),
        )
        .withColumn(
            "stale_upstream", F.col("upstream_job").isNotNull() & ~is_upstream_fresh
        )
        .withColumn(
            "ran_twice", is_same_local_day(F.col("previous_at"), started_at, zone)
        )
        .filter(F.col("stale_upstream") | F.col("ran_twice"))
        .drop("upstream_job", "started_at")
    )


def find_gaps_between_runs(attempts: DataFrame, zone: str = ZONE) -> DataFrame:
    """Find the ranges of missed days between each job's consecutive completed runs."""
    day = local_date(F.col("started_at"), zone)
    completed_days = (
        attempts.filter(is_completed()).select("job", day.alias("day")).distinct()
    )
    previous_day = F.lag("day").over(Window.partitionBy("job").orderBy("day"))
    return (
        completed_days.withColumn("previous", previous_day)
        .select(
            "job",
            F.date_add("previous", 1).alias("first_missed"),
            F.date_sub("day", 1).alias("last_missed"),
            (F.datediff("day", "previous") - 1).alias("n_days"),
        )
        .filter(F.col("n_days") > 0)
    )


def analyze_dependency_chains(
    attempts: DataFrame, registry: DataFrame, clock: Clock
) -> DataFrame:
    """Compute each job's ancestor count, dependency depth, stale ancestor count and cycle flag."""
    freshness = check_freshness(registry, clock).select(
        "job", F.col("is_fresh").cast("bigint")
    )
    with temporary_folder(attempts.sparkSession, "chains") as temp_dir:
        dependencies = materialize(
            attempts.select("job", "upstream_job").distinct(), temp_dir
        )
        edges = dependencies.toDF("source", "target")
        weights = freshness.toDF("node", "weight")
        ancestor_stats = summarise_reachability(edges, weights, temp_dir).select(
            F.col("node").alias("job"),
            F.col("n_reached").alias("n_ancestors"),
            "depth",
            (F.col("n_reached") - F.col("reached_weight")).alias("n_stale"),
            "in_cycle",
        )
        jobs = dependencies.select("job").distinct()
        return materialize(
            jobs.join(ancestor_stats, "job", "left").fillna(0).fillna(False)
        )
