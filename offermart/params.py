"""Run date and business scope parameters. Jobs never read the system clock."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]


@dataclass(frozen=True)
class Params:
    """Reporting parameters for a run, which covers data through the day before `run_date`.

    Attributes:
        run_date: Date of the morning run.
        sites: Country sites on which the catalog competition has been rolled out.
        photo: ID of the source snapshot that represents the current state.
        marketplace: Code of the main marketplace.
        launch_date: First day of the catalog competition.
        forcing_date: First day on which listings were copied into the catalog without seller opt-in.
        forcing_referrer: Referrer code of the tool that creates those forced copies.
    """

    run_date: date
    sites: tuple[str, ...] = ("MLA", "MLB", "MLM")
    photo: str = "TODATE"
    marketplace: str = "TM"
    launch_date: date = date(2019, 5, 28)
    forcing_date: date = date(2019, 12, 13)
    forcing_referrer: int = 128902916174848

    @property
    def yesterday(self) -> date:
        return self.run_date - timedelta(1)

    @property
    def since_launch(self) -> DayRange:
        return DayRange(self.launch_date, self.yesterday)

    @property
    def since_forcing(self) -> DayRange:
        return DayRange(self.forcing_date, self.yesterday)

    @property
    def month_to_date(self) -> DayRange:
        return DayRange(self.yesterday.replace(day=1), self.yesterday)

    def last_days(self, num_days: int) -> DayRange:
        """Return the range of `num_days` days ending yesterday."""
        return DayRange(self.run_date - timedelta(num_days), self.yesterday)

    def shifted(self, days: int) -> Params:
        """Return a copy with `run_date` moved forward by `days`, or backward if negative."""
        return replace(self, run_date=self.run_date + timedelta(days))


# Default parameters for queries. Jobs always take explicit parameters.
DEFAULTS = Params(run_date=date(2020, 3, 1))
