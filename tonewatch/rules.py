"""Settings for the lookback window and tone threshold that define adverse articles."""

import calendar
from dataclasses import dataclass
from datetime import date, datetime, timezone


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Rules:
    """An article is adverse if it was loaded within ``years`` of ``as_of`` and its tone is below ``threshold``.

    ``as_of`` is an explicit date rather than the current date, so that reruns are reproducible.
    """

    as_of: date = date(2025, 7, 1)
    years: int = 5
    threshold: float = -1.0

    def years_back(self, years: int) -> datetime:
        """Return midnight UTC ``years`` calendar years before ``as_of``; 29 February falls back to the 28th."""
        year = self.as_of.year - years
        month = self.as_of.month
        return start_of_day_utc(
            date(year, month, min(self.as_of.day, calendar.monthrange(year, month)[1]))
        )

    @property
    def cutoff(self) -> datetime:
        """The inclusive start of the lookback window."""
        return self.years_back(self.years)
