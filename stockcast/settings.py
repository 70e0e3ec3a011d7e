"""Date settings for a job's history and forecast windows."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Calendar:
    """The history and forecast windows of a job.

    History runs from `history_start` through yesterday; the forecast window starts `today`.
    Stock is counted today, and the previous count was `days_since_count` days ago.
    """

    today: date = date(2026, 3, 28)
    history_start: date = date(2024, 1, 1)
    horizon_days: int = 14
    days_since_count: int = 28

    def __post_init__(self) -> None:
        if self.history_start >= self.today:
            raise ValueError(
                f"history must start before {self.today}, not {self.history_start}"
            )
        if self.horizon_days < 1:
            raise ValueError("the forecast window needs at least one day")

    @property
    def history_end(self) -> date:
        """The last day of the history window."""
        return self.days_ago(1)

    @property
    def history_length(self) -> int:
        """The number of calendar days in the history window."""
        return (self.today - self.history_start).days

    @property
    def forecast_end(self) -> date:
        """The last day of the forecast window."""
        return self.today + timedelta(days=self.horizon_days - 1)

    def days_ago(self, days: int) -> date:
        """Return the date `days` days before `today`."""
        return self.today - timedelta(days=days)

    def rewound(self, days: int) -> Calendar:
        """Return a copy with `today` shifted back by `days` days."""
        return replace(self, today=self.days_ago(days))


DEFAULT_CALENDAR = Calendar()
