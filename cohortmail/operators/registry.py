"""The run registry: run tracking, and the upstream-freshness and duplicate-run gates for jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.dates import ZONE, Clock
from cohortmail.functions import times
from cohortmail.operators.skew import prepare_for_skew_join

AUDIENCE_JOB = "daily_audiences"
LOAD_JOB = "source_load"

RUN = "run"
UPSTREAM_STALE = "upstream_stale"
ALREADY_RAN = "already_ran"

# Columns updated by a new run. A job's language and frequency keep their original values.
_UPDATE_COLUMNS = ("last_run_at", "elapsed", "next_run_at", "comment")


def is_completed() -> Column:
    """Build a predicate for attempts that count as runs: finished and not in test mode."""
    return F.col("finished_at").isNotNull() & ~F.col("test_mode")


def get_job_entries(registry: DataFrame, *jobs: str) -> DataFrame:
    """Return the registry rows for the given jobs, matched by exact name."""
    return registry.filter(F.col("job").isin(*jobs))


def get_last_run(registry: DataFrame, job: str = AUDIENCE_JOB) -> DataFrame:
    """Return a single row with the job's latest `last_run_at`, which is null if it has none."""
    return get_job_entries(registry, job).agg(F.max("last_run_at").alias("last_run_at"))


def check_freshness(registry: DataFrame, clock: Clock) -> DataFrame:
    """Return each registered `job` with `is_fresh`, true if it last ran on today's local date."""
    is_fresh = times.is_same_local_day(
        F.max("last_run_at"), F.lit(clock.now), clock.zone
    )
    return (
        registry.filter(F.col("job").isNotNull())
        .groupBy("job")
        .agg(is_fresh.alias("is_fresh"))
    )


def check_gates(
    run_requests: DataFrame, registry: DataFrame, clock: Clock
) -> DataFrame:
    """Return a `verdict` for each run request (`job`, `upstream_job`, `test_mode`).

    The upstream job must have run today. The job itself must not have, except in test mode.
    """
    freshness = prepare_for_skew_join(check_freshness(registry, clock))
    verdict = (
        F.when(~F.col("upstream_fresh"), UPSTREAM_STALE)
        .when(F.col("ran_today") & ~F.col("test_mode"), ALREADY_RAN)
        .otherwise(RUN)
    )
    return (
        run_requests.join(
            freshness.toDF("upstream_job", "upstream_fresh"), "upstream_job", "left"
        )
        .join(freshness.toDF("job", "ran_today"), "job", "left")
        .select("job", "upstream_job", "test_mode", "upstream_fresh", "ran_today")
        .fillna(False)
        .withColumn("verdict", verdict)
    )


def get_latest_entries(registry: DataFrame, clock: Clock) -> DataFrame:
    """Return each job's latest entry and how overdue its next scheduled run is, in whole minutes."""
    jobs = registry.filter(F.col("job").isNotNull()).groupBy("job")
    latest = jobs.agg(
        F.count("*").alias("n_rows"),
        F.max(F.struct("last_run_at", "next_run_at")).alias("latest"),
    )
    micros = F.unix_micros(F.lit(clock.now)) - F.unix_micros("latest.next_run_at")
    overdue = F.when(micros < 0, 0).otherwise(F.floor(micros / times.MICROS_PER_MINUTE))
    return latest.select("job", "n_rows", "latest.*", overdue.alias("overdue_minutes"))


def to_registry_entries(attempts: DataFrame, zone: str = ZONE) -> DataFrame:
    """Filter to finished attempts and add the registry's timestamp and formatted text columns."""
    finished_at = F.col("finished_at")
    return attempts.filter(finished_at.isNotNull()).withColumns(
        {
            "last_run_at": finished_at,
            "finished_text": times.format_iso_local(finished_at, zone),
            "elapsed": times.format_duration(F.col("started_at"), finished_at),
            "next_run_at": times.next_run_time(finished_at, zone),
        }
    )


def get_last_completed_runs(attempts: DataFrame) -> DataFrame:
    """Return the most recently completed run for each job."""
    sort_key = F.struct(
        "finished_at", "attempt_id", "started_at", "language", "frequency", "comment"
    )
    runs = (
        attempts.filter(is_completed()).groupBy("job").agg(F.max(sort_key).alias("run"))
    )
    return runs.select("job", "run.*")


def update_existing_entries(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all registry rows, updating those whose job appears in `entries`."""
    incoming = prepare_for_skew_join(
        entries.select("job", F.struct(*_UPDATE_COLUMNS).alias("new"))
    )
    new = F.col("new")
    updates = {
        name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
        for name in _UPDATE_COLUMNS
    }
    return (
        registry.join(incoming, "job", "left")
        .withColumns(updates)
        .select(registry.columns)
    )


def get_new_entries(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries for jobs that are not yet in the registry."""
    existing_jobs = registry.select("job").distinct()
    return entries.join(existing_jobs, "job", "left_anti").select(registry.columns)


def upsert_entries(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the registry after upserting `entries`, which must have one row per job."""
    return update_existing_entries(registry, entries).unionByName(
        get_new_entries(registry, entries)
    )
