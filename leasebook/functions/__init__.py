"""Column expressions shared by the jobs; all are Spark built-ins."""

from leasebook.functions.columns import (
    label, label_is, label_is_not, label_in, days_between, cycles_elapsed,
    cycle_step, day_after, periods_paid, money, is_qualifying, is_cash, trimmed,
)

__all__ = [
    "label", "label_is", "label_is_not", "label_in", "days_between",
    "cycles_elapsed", "cycle_step", "periods_paid", "money", "is_qualifying",
    "is_cash", "day_after", "trimmed",
]
