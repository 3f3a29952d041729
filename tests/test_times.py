from calendar import monthrange
from datetime import UTC, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cohortmail.dates import TODAY, ZONE, Clock, Days
from cohortmail.functions import times
from cohortmail.operators.campaigns import send_window
from cohortmail.sources.local import create_local_df
from tests.support import to_multiset, settings, utc

# A year of timestamps less than an hour apart, to cover every hour DST skips or repeats in any time zone.
INSTANTS = [
    utc("2023-01-01") + n * timedelta(minutes=47, microseconds=999)
    for n in range(12_000)
]


def compute_expected_times(now: datetime, zone: ZoneInfo) -> tuple:
    local_now = now.astimezone(zone)
    noon = datetime.combine(local_now.date(), time(12), zone)
    year, month = divmod(local_now.year * 12 + local_now.month + 1, 12)
    day = min(local_now.day, monthrange(year, month + 1)[1])
    return (
        local_now.date(),
        noon if local_now.hour < 12 else now + timedelta(minutes=30),
        local_now.replace(year=year, month=month + 1, day=day, fold=0),
        datetime.combine(local_now.date() + timedelta(1), time(5, 16), zone),
        local_now.isoformat(timespec="seconds"),
        now.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Madrid"])
@pytest.mark.parametrize("zone", [ZONE, "Australia/Adelaide"])
def test_time_functions_ignore_session_time_zone(spark, session_zone, zone):
    now = F.col("now")
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        actual_df = create_local_df(
            spark, [(instant,) for instant in INSTANTS], "now timestamp"
        ).select(
            times.local_date(now, zone),
            times.send_time(now, zone),
            times.campaign_end(now, zone),
            times.next_run_time(now, zone),
            times.format_iso_local(now, zone),
            times.format_iso_utc(now),
        )
        assert to_multiset(actual_df) == to_multiset(
            [compute_expected_times(instant, ZoneInfo(zone)) for instant in INSTANTS]
        )


@pytest.mark.parametrize(
    ("now", "start", "end", "label"),
    [
        ("2024-01-31 08:16:00", "2024-01-31T15:00:00", "2024-03-31T08:16:00", "UTC-03"),
        ("2024-01-31 14:59:59", "2024-01-31T15:00:00", "2024-03-31T14:59:59", "UTC-03"),
        ("2024-01-31 15:00:00", "2024-01-31T15:30:00", "2024-03-31T15:00:00", "UTC-03"),
        ("2024-02-01 02:45:00", "2024-02-01T03:15:00", "2024-04-01T02:45:00", "UTC-03"),
        ("2023-12-31 16:00:00", "2023-12-31T16:30:00", "2024-02-29T16:00:00", "UTC-03"),
        ("2024-03-15 08:16:00", "2024-03-15T15:00:00", "2024-05-15T09:16:00", "UTC-03"),
        ("2024-07-15 09:16:00", "2024-07-15T16:00:00", "2024-09-15T08:16:00", "UTC-04"),
    ],
)
def test_send_window(spark, now, start, end, label):
    window = spark.range(1).select(*send_window(F.lit(utc(now))).values()).first()
    assert tuple(window) == (f"{start}.000Z", f"{end}.000Z", label)


def test_zone_label_formats_utc_offsets(spark):
    zones = ["UTC", "Asia/Tokyo", "Pacific/Honolulu", "Asia/Kolkata"]
    labels_df = spark.range(1).select(
        [times.zone_label(F.lit(utc("2024-01-31")), z) for z in zones]
    )
    assert tuple(labels_df.first()) == ("UTC+00", "UTC+09", "UTC-10", "UTC+05:30")


def test_format_duration(spark):
    expected = {
        0: "00:00:00.000",
        250.9: "00:00:00.250",
        1000: "00:00:01",
        3_723_999: "01:02:03",
        86_400_250: "00:00:00.250",
        90_000_000: "01:00:00",
        -0.001: "23:59:59",
    }
    start = utc("2024-01-31 08:16")
    duration_columns = [
        times.format_duration(
            F.lit(start), F.lit(start + timedelta(milliseconds=millis))
        )
        for millis in expected
    ]
    assert list(spark.range(1).select(duration_columns).first()) == list(
        expected.values()
    )


def test_explode_date_range_excludes_skipped_days_and_is_empty_when_reversed(spark):
    first, middle, last = (TODAY + timedelta(n) for n in range(3))
    dates_df = spark.range(1).select(
        times.explode_date_range(Days(first, last, frozenset([middle])))
    )
    assert to_multiset(dates_df) == to_multiset([(first,), (last,)])
    assert spark.range(1).select(times.explode_date_range(Days(last, first))).isEmpty()


def test_clock_returns_local_date_and_rejects_naive_datetime():
    assert Clock(datetime(2024, 1, 31, 2, 59, tzinfo=UTC)).today == TODAY - timedelta(1)
    with pytest.raises(ValueError, match="no UTC offset"):
        Clock(datetime(2024, 1, 31))
