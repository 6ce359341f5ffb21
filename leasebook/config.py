"""Run settings: the reporting calendar and the fixed business labels."""

from __future__ import annotations

import calendar as _calendar
import datetime as _dt
from dataclasses import dataclass

# Month end that the sample portfolio is reported for.
DEFAULT_MONTH_END = _dt.date(2025, 3, 31)
# Day on which that month is closed.
DEFAULT_RUN_DATE = _dt.date(2025, 4, 10)


def month_end_of(day: _dt.date) -> _dt.date:
    """Last calendar day of the month holding ``day``."""
    return day.replace(day=_calendar.monthrange(day.year, day.month)[1])


def previous_month_end(day: _dt.date) -> _dt.date:
    """Last day of the month before the month holding ``day``."""
    return day.replace(day=1) - _dt.timedelta(days=1)


@dataclass(frozen=True)
class Calendar:
    """Dates and windows of one monthly run.

    ``month_end`` (M) is the reported month end, ``previous_end`` (P) the month
    end before it and ``grace_end`` (G) the last day of the grace window after
    M.  Instalments fall due every ``cycle_days`` days from a contract's start.
    The grace window length and the minor-delay band are separate rules that
    happen to share the value five.
    """

    month_end: _dt.date = DEFAULT_MONTH_END
    cycle_days: int = 30
    grace_days: int = 5
    minor_delay_days: int = 5

    def __post_init__(self):
        if month_end_of(self.month_end) != self.month_end:
            raise ValueError(f"{self.month_end} is not a month end")

    @property
    def previous_end(self) -> _dt.date:
        return previous_month_end(self.month_end)

    @property
    def grace_end(self) -> _dt.date:
        return self.month_end + _dt.timedelta(days=self.grace_days)

    @property
    def next_month_end(self) -> _dt.date:
        return month_end_of(self.month_end + _dt.timedelta(days=1))

    @classmethod
    def for_run_date(cls, run_date: _dt.date, **kw) -> "Calendar":
        """Calendar of a run started on ``run_date``: it reports last month."""
        return cls(month_end=previous_month_end(run_date), **kw)

    def months_back(self, n: int) -> _dt.date:
        """Month end ``n`` months before M (0 gives M)."""
        d = self.month_end
        for _ in range(n):
            d = previous_month_end(d)
        return d


# Labels as stored by the account system, compared after trimming and
# lower-casing.  Statuses and buckets written by the report are fixed strings.
ACTIVE = "active"
LOST = "lost"
PAIDOFF = "paidoff"
REPOSSESSED = "repossessed"
REVERSAL = "reversal"
OUTRIGHT = "outright plan"
QUALIFYING_CLASSES = ("repayment", "check")
CASH_CLASSES = ("repayment", "check", "down payment", "reversal")
KNOWN_CLASSES = ("repayment", "check", "down payment", "reversal", "bonus", "adjustment")

ONTIME_REPAYMENT = "Ontime Repayment"
DELAYED_REPAYMENT = "Delayed Repayment"
DEFAULTER = "Defaulter"
REVISED_ANNIVERSARY = "Revised Anniversary"

ONTIME = "Ontime"
MINOR_DELAY = "1-5days Delay"
MAJOR_DELAY_PAID = "> 5days Delay Paid"
MAJOR_DELAY_UNPAID = "> 5days Delay Unpaid"
UNPAID = "Unpaid"

OWNER = "Owner"
LEASE_TO_OWN = "LTO"

ON_TIME_SENTINEL = -99
