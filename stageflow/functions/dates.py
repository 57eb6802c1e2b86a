"""The run instant and the future-date clamp.

A run reads the clock once. Every date decision of that run is made against
the same instant, so the horizon and the start of the day are literals that
Catalyst folds into the plan, and the answer does not depend on the session
time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days after the run instant beyond which a document date is implausible.
HORIZON_DAYS = 28


def _utc(ts: datetime) -> datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


@dataclass(frozen=True)
class RunClock:
    """The instant a run is evaluated at, with its horizon and UTC day start."""

    as_of: datetime
    horizon_days: int = HORIZON_DAYS

    def __post_init__(self):
        object.__setattr__(self, "as_of", _utc(self.as_of))

    @classmethod
    def now(cls, horizon_days: int = HORIZON_DAYS) -> "RunClock":
        return cls(datetime.now(timezone.utc), horizon_days)

    @property
    def horizon(self) -> datetime:
        """as_of plus horizon_days of 24 hours each (no calendar or DST shifts)."""
        return self.as_of + timedelta(hours=24 * self.horizon_days)

    @property
    def today(self) -> datetime:
        """as_of truncated to its UTC day."""
        return self.as_of.replace(hour=0, minute=0, second=0, microsecond=0)

    def horizon_lit(self) -> Column:
        return F.lit(self.horizon)

    def today_lit(self) -> Column:
        return F.lit(self.today)


def is_future(c: Column | str, clock: RunClock) -> Column:
    """TRUE when the date lies strictly beyond the horizon."""
    col = F.col(c) if isinstance(c, str) else c
    return col > clock.horizon_lit()


def clamp_future(c: Column | str, clock: RunClock) -> Column:
    """Replace a date beyond the horizon with the start of the run's day.

    A date exactly on the horizon is kept, there is no lower bound, and NULL
    stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(is_future(col, clock), clock.today_lit()).otherwise(col)
