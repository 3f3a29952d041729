"""Run timestamps and date ranges for jobs.

Jobs never read the system clock or time zone; both are always passed in.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

ZONE = "America/Santiago"


@dataclass(frozen=True)
class Clock:
    """A timezone-aware timestamp and the time zone used to derive its local date."""

    now: datetime
    zone: str = ZONE

    def __post_init__(self) -> None:
        if self.now.utcoffset() is None:
            raise ValueError(f"{self.now} has no UTC offset, so it names no instant")

    @property
    def today(self) -> date:
        return self.now.astimezone(ZoneInfo(self.zone)).date()


@dataclass(frozen=True)
class Days:
    """An inclusive date range that excludes `skipped` dates. A bound of None is open-ended."""

    first: date | None = None
    last: date | None = None
    skipped: frozenset[date] = frozenset()

    @classmethod
    def only(cls, *dates: date) -> "Days":
        full_range = cls(min(dates), max(dates))
        return replace(full_range, skipped=frozenset(full_range).difference(dates))

    def __iter__(self) -> Iterator[date]:
        """Iterate over the dates in ascending order. Both bounds must be set."""
        dates = (
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        )
        return (day for day in dates if day not in self.skipped)


# Default as-of time, run dates and history range for the named queries.
AS_OF = Clock(datetime(2024, 1, 31, 8, 16, tzinfo=UTC))
TODAY = AS_OF.today
YESTERDAY = TODAY - timedelta(1)
HISTORY = Days(date(2023, 1, 1), TODAY)

ALL_DAYS = Days()
