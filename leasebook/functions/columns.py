"""Column expressions for labels, day counts, cycles and money.

Every helper returns a Spark ``Column`` built from ``pyspark.sql.functions``
so that the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasebook.config import CASH_CLASSES, OUTRIGHT, PAIDOFF, QUALIFYING_CLASSES
from leasebook.schemas import MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_date(d) -> Column:
    return F.lit(d) if isinstance(d, _dt.date) else _col(d)


def trimmed(c) -> Column:
    """Text without surrounding white space of any kind."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def label(c) -> Column:
    """Label as compared: surrounding white space removed, lower case."""
    return F.lower(trimmed(c))


def label_is(c, value: str) -> Column:
    """True when the label equals ``value``; NULL (so failing) for a NULL label."""
    return label(c) == value


def label_is_not(c, value: str) -> Column:
    """True when the label differs from ``value``; NULL for a NULL label."""
    return label(c) != value


def label_in(c, values) -> Column:
    return label(c).isin(list(values))


def is_qualifying(c="payment_classification") -> Column:
    """Repayment or Check, the payments that count toward collection."""
    return label_in(c, QUALIFYING_CLASSES)


def is_cash(c="payment_classification") -> Column:
    """Classifications that move the customer's cash balance."""
    return label_in(c, CASH_CLASSES)


def day_after(day: _dt.date) -> Column:
    """Midnight at the end of ``day``, comparable with times that have no zone."""
    return F.lit(day + _dt.timedelta(days=1)).cast("timestamp_ntz")


def days_between(start, end) -> Column:
    """Signed whole days from ``start`` to ``end``; positive when ``end`` is later."""
    return F.datediff(_lit_date(end), _lit_date(start))


def cycles_elapsed(start, end, cycle_days: int = 30) -> Column:
    """Completed cycles from ``start`` to ``end``, rounding toward minus infinity."""
    return F.floor(days_between(start, end) / F.lit(cycle_days)).cast("int")


def cycle_step(anchor, end, cycle_days: int = 30, extra: int = 0) -> Column:
    """Start of the cycle running at ``end`` for a schedule anchored at ``anchor``,
    moved ``extra`` cycles on."""
    n = cycles_elapsed(anchor, end, cycle_days) + F.lit(extra)
    return F.date_add(_col(anchor), (n * F.lit(cycle_days)).cast("int"))


def periods_paid(tenure="tenure", status="status", term="ltoperiod", paid="paidperiod") -> Column:
    """Periods paid: a paid-off financed contract counts its whole term."""
    return (F.when(label_is_not(tenure, OUTRIGHT) & label_is(status, PAIDOFF), _col(term))
            .otherwise(_col(paid)))


def money(c) -> Column:
    """Cast back to the ledger's decimal(18,2)."""
    return _col(c).cast(MONEY)
