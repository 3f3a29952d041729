"""Named queries over a directory of tables: audiences, endpoint records and registry lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmail.dates import AS_OF, TODAY, ZONE, Clock, Days
from cohortmail.functions import text
from cohortmail.functions.times import local_date
from cohortmail.operators import eligibility, registry
from cohortmail.operators.audience import select_audience
from cohortmail.operators.campaigns import send_window
from cohortmail.operators.eligibility import DEFAULT_OPTIONS, EMAIL_CONTACT, Options
from cohortmail.operators.endpoints import record_text, to_endpoints
from cohortmail.operators.sql_audience import select_catalog
from cohortmail.segments import WELCOME_RULES
from cohortmail.sources.tables import Tables

# Display name used when loading the full contact list.
EVERYONE = "todos"


def all_segments(
    spark: SparkSession,
    data_dir: str,
    run_date: date = TODAY,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Select every catalog segment's audience for `run_date` in one pass over the sources."""
    tables = Tables(spark, data_dir)
    return select_catalog(tables.sources, tables.segments, Days.only(run_date), options)


def select_normalized_audience(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Select audiences with normalized bounce and exclusion matching, deduplicated by address."""
    options = Options(
        normalize_bounces=True, normalize_exclusion=True, one_per_address=True
    )
    return all_segments(spark, data_dir, run_date, options).drop("run_date")


def _select_welcome_step(
    spark: SparkSession, data_dir: str, key: str, run_date: date
) -> DataFrame:
    sources = Tables(spark, data_dir).sources
    rules = {key: WELCOME_RULES[key]}
    return select_audience(sources, rules, Days.only(run_date)).select(
        "email", "greeting"
    )


def segment_a1(spark: SparkSession, data_dir: str, run_date: date = TODAY) -> DataFrame:
    """Select step 1 (general): activated yesterday, excluding three special subscription types."""
    return _select_welcome_step(spark, data_dir, "A1", run_date)


def segment_b1(spark: SparkSession, data_dir: str, run_date: date = TODAY) -> DataFrame:
    """Select step 1 for loyalty subscribers activated yesterday, who also get the general email."""
    return _select_welcome_step(spark, data_dir, "B1", run_date)


def segment_b2a(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Select step 2 for the digital plan without club membership."""
    return _select_welcome_step(spark, data_dir, "B2a", run_date)


def segment_b2b(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Select step 2 for the digital and club plan, excluding addresses with same-day print orders."""
    return _select_welcome_step(spark, data_dir, "B2b", run_date)


def segment_b2c(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Select step 2 for the digital, club and print plan."""
    return _select_welcome_step(spark, data_dir, "B2c", run_date)


def segment_b3(spark: SparkSession, data_dir: str, run_date: date = TODAY) -> DataFrame:
    """Select step 3: activated three days ago, on any plan."""
    return _select_welcome_step(spark, data_dir, "B3", run_date)


def segment_b4(spark: SparkSession, data_dir: str, run_date: date = TODAY) -> DataFrame:
    """Select step 4: activated four days ago, on any plan."""
    return _select_welcome_step(spark, data_dir, "B4", run_date)


def segment_b5(spark: SparkSession, data_dir: str, run_date: date = TODAY) -> DataFrame:
    """Select step 5: activated five days ago, with an order line other than the no-club plan."""
    return _select_welcome_step(spark, data_dir, "B5", run_date)


def segment_b6(spark: SparkSession, data_dir: str, run_date: date = TODAY) -> DataFrame:
    """Select step 6: activated twelve days ago, on any plan."""
    return _select_welcome_step(spark, data_dir, "B6", run_date)


def segment_b7(spark: SparkSession, data_dir: str, run_date: date = TODAY) -> DataFrame:
    """Select step 7 (final): activated nineteen days ago, on any plan."""
    return _select_welcome_step(spark, data_dir, "B7", run_date)


def eligible_lines(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the base of all segments: mailable users and their active order lines for the brand."""
    return eligibility.eligible_lines(Tables(spark, data_dir).sources, options)


def user_greetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw name, title-cased name, greeting and export-formatted greeting."""
    name = F.col("name")
    users = Tables(spark, data_dir)["users"].select("user_id", name)
    with_title_name = users.withColumn("title_name", text.title_case(name))
    with_greeting = with_title_name.withColumn("greeting", text.greeting(name))
    return with_greeting.withColumn(
        "endpoint_greeting", text.format_greeting(F.col("greeting"))
    )


def contact_endpoints(
    spark: SparkSession, data_dir: str, run_date: date = TODAY
) -> DataFrame:
    """Return all email contacts as endpoint records for a delivery system's initial load."""
    tables = Tables(spark, data_dir)
    contacts = tables["contacts"].filter(F.col("contact_type") == EMAIL_CONTACT)
    recipients = contacts.join(tables["users"], "user_id", "left").select(
        "user_id",
        "email",
        F.col("name").alias("greeting"),
        text.send_token(F.lit(run_date), F.lit(EVERYONE)).alias("send_token"),
    )
    return to_endpoints(recipients).withColumn("csv_text", record_text())


def run_gates(spark: SparkSession, data_dir: str, clock: Clock = AS_OF) -> DataFrame:
    """Check whether each dependent job may start: its upstream has run today and it has not."""
    tables = Tables(spark, data_dir)
    run_requests = (
        tables["run_attempts"].select("job", "upstream_job", "test_mode").distinct()
    )
    dependent_jobs = run_requests.filter(F.col("upstream_job").isNotNull())
    return registry.check_gates(dependent_jobs, tables["run_registry"], clock)


def latest_runs(spark: SparkSession, data_dir: str, clock: Clock = AS_OF) -> DataFrame:
    """Return each job's latest registry entry and how overdue its next scheduled run is."""
    return registry.get_latest_entries(Tables(spark, data_dir)["run_registry"], clock)


def send_windows(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Derive the run date and campaign schedule from each logged attempt's start time."""
    attempts = (
        Tables(spark, data_dir)["run_attempts"]
        .select("attempt_id", "started_at")
        .distinct()
    )
    started_at = F.col("started_at")
    schedule_cols = {
        "run_date": local_date(started_at, zone),
        **send_window(started_at, zone),
    }
    return attempts.withColumns(schedule_cols).drop("started_at")


def run_log_entries(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Return finished attempts in registry format: local finish time, duration and next run."""
    attempts = Tables(spark, data_dir)["run_attempts"]
    deduplicated = attempts.select(
        "attempt_id", "job", "started_at", "finished_at"
    ).distinct()
    entries = registry.to_registry_entries(deduplicated, zone)
    return entries.select(
        "attempt_id", "job", "finished_text", "elapsed", "next_run_at"
    )
