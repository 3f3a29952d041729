"""Local date conversions, send-time scheduling and timestamp formatting.

An *instant* is a `timestamp`; a *local timestamp* is a `timestamp_ntz`. All functions are
independent of the session time zone. `date_format`, `timestamp_diff` and casts between the two
types are avoided because they depend on it.
"""

import json
from datetime import time

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortmail.dates import Days

# Daily schedule, in local time.
RUN_TIME = time(5, 16)
SEND_TIME = time(12, 0)
LATE_SEND_DELAY_MINUTES = 30
CAMPAIGN_MONTHS = 2

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def _micros_to_timestamp_ntz(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two local timestamps."""
    return (end - start).cast("decimal(18,6)")


def to_local_timestamp(instant: Column, zone: str) -> Column:
    """Convert an instant to a local timestamp in the given time zone."""
    return _micros_to_timestamp_ntz(F.unix_micros(F.from_utc_timestamp(instant, zone)))


def from_local_timestamp(local_ts: Column, zone: str) -> Column:
    """Convert a local timestamp in the given time zone to an instant.

    Times in a DST gap shift forward; ambiguous times resolve to the earlier instant.
    """
    return F.to_utc_timestamp(
        F.timestamp_seconds(seconds_between(_epoch(), local_ts)), zone
    )


def local_date(instant: Column, zone: str) -> Column:
    return to_local_timestamp(instant, zone).cast("date")


def is_same_local_day(left: Column, right: Column, zone: str) -> Column:
    """Return whether two instants have the same local date, or false if either is null."""
    return F.coalesce(local_date(left, zone) == local_date(right, zone), F.lit(False))


def at_local_time(day: Column, time_of_day: time, zone: str) -> Column:
    """Return the instant for the given local date, hour and minute."""
    minutes = (
        F.unix_date(day).cast("long") * 24 * 60
        + time_of_day.hour * 60
        + time_of_day.minute
    )
    return F.to_utc_timestamp(F.timestamp_seconds(minutes * 60), zone)


def add_local_months(instant: Column, months: Column | int, zone: str) -> Column:
    """Add calendar months, preserving the local time and clamping to the last day of the month."""
    return from_local_timestamp(
        F.timestamp_add("MONTH", F.lit(months), to_local_timestamp(instant, zone)), zone
    )


def period_start(instant: Column, period_micros: int) -> Column:
    """Return the instant as epoch microseconds, rounded down to a multiple of `period_micros`."""
    return F.unix_micros(instant) - F.pmod(F.unix_micros(instant), F.lit(period_micros))


def explode_date_range(days: Days) -> Column:
    """Explode a date range into one row per date. The range must be bounded at both ends."""
    dates_json = json.dumps([day.isoformat() for day in days])
    return F.explode(F.from_json(F.lit(dates_json), "array<date>"))


def format_month(day: Column) -> Column:
    """Format a date or local timestamp as year and month, e.g. `2024-01`."""
    return F.substring_index(day.cast("date").cast("string"), "-", 2)


def send_time(now: Column, zone: str) -> Column:
    """Return the mail send time: local noon, or a short delay after `now` from noon onward."""
    noon = at_local_time(local_date(now, zone), SEND_TIME, zone)
    delayed = F.timestamp_micros(
        F.unix_micros(now) + LATE_SEND_DELAY_MINUTES * MICROS_PER_MINUTE
    )
    return F.when(now < noon, noon).otherwise(delayed)


def campaign_end(now: Column, zone: str) -> Column:
    return add_local_months(now, CAMPAIGN_MONTHS, zone)


def run_time(day: Column, zone: str) -> Column:
    """Return the start time of the daily run on a local date."""
    return at_local_time(day, RUN_TIME, zone)


def next_run_time(now: Column, zone: str) -> Column:
    return run_time(F.date_add(local_date(now, zone), 1), zone)


def _format_utc_offset(instant: Column, zone: str) -> Column:
    micros = F.unix_micros(F.from_utc_timestamp(instant, zone)) - F.unix_micros(instant)
    hours_and_minutes = F.substring(
        _micros_to_timestamp_ntz(F.abs(micros)).cast("string"), 12, 5
    )
    return F.concat(F.when(micros < 0, "-").otherwise("+"), hours_and_minutes)


def zone_label(now: Column, zone: str) -> Column:
    """Format the zone's UTC offset at `now`, e.g. `UTC-03`. Minutes are omitted when zero."""
    return F.concat(
        F.lit("UTC"), F.replace(_format_utc_offset(now, zone), F.lit(":00"))
    )


def _format_millis(micros: Column) -> Column:
    millis = F.floor(F.pmod(micros, F.lit(1_000_000)) / 1000)
    return F.concat(F.lit("."), F.lpad(millis.cast("string"), 3, "0"))


def format_local_timestamp(instant: Column, zone: str) -> Column:
    """Like `2024-01-31 05:16:00`."""
    return F.substring_index(to_local_timestamp(instant, zone).cast("string"), ".", 1)


def _format_iso_seconds(instant: Column, zone: str) -> Column:
    return F.replace(format_local_timestamp(instant, zone), F.lit(" "), F.lit("T"))


def format_iso_local(instant: Column, zone: str) -> Column:
    """Format an instant as ISO 8601 with the local offset, e.g. `2024-01-31T05:16:00-03:00`."""
    return F.concat(
        _format_iso_seconds(instant, zone), _format_utc_offset(instant, zone)
    )


def format_iso_utc(instant: Column) -> Column:
    """Format an instant as ISO 8601 in UTC, e.g. `2024-01-31T08:16:00.000Z`."""
    return F.concat(
        _format_iso_seconds(instant, "UTC"),
        _format_millis(F.unix_micros(instant)),
        F.lit("Z"),
    )


def format_duration(started_at: Column, finished_at: Column) -> Column:
    """Format a duration modulo 24 hours as `HH:mm:ss`, adding milliseconds if under a second."""
    micros = F.pmod(
        F.unix_micros(finished_at) - F.unix_micros(started_at), F.lit(MICROS_PER_DAY)
    )
    whole_seconds = F.substring(_micros_to_timestamp_ntz(micros).cast("string"), 12, 8)
    return F.concat(
        whole_seconds, F.when(micros < 1_000_000, _format_millis(micros)).otherwise("")
    )
