"""Ordered classification rules: repayment status, delay buckets and ownership.

In every chain the first true rule wins and a rule whose test is NULL does
not fire, which is exactly what ``F.when`` chains do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import (
    DEFAULTER, DELAYED_REPAYMENT, LEASE_TO_OWN, MAJOR_DELAY_PAID, MAJOR_DELAY_UNPAID,
    MINOR_DELAY, ON_TIME_SENTINEL, ONTIME, ONTIME_REPAYMENT, OWNER, PAIDOFF,
    REVISED_ANNIVERSARY, UNPAID, Calendar,
)
from leasebook.functions import days_between, label_is, label_is_not

c = F.col
OPEN_STATUSES = [UNPAID, REVISED_ANNIVERSARY]


def repayment_status(cal: Calendar):
    """``current_payment_status`` from nine ordered rules.  Rules 7 and 8 give
    the default label but stop a restructured contract from reaching rule 9."""
    paid, due_n, pay, due = c("paidperiod"), c("expected_paidperiod"), c("payment_date"), c("exp_payment_date")
    paidoff = label_is("status", PAIDOFF)
    open_ = label_is_not("status", PAIDOFF)
    return (F.when((paid >= due_n) & (pay <= due), ONTIME_REPAYMENT)
            .when((paid >= due_n) & (c("previous_payment_date") > c("entry_date")), ONTIME_REPAYMENT)
            .when(c("previous_paidperiod") >= due_n, ONTIME_REPAYMENT)
            .when(paidoff & (paid == c("ltoperiod")) & (pay <= c("lto_exit_date")), ONTIME_REPAYMENT)
            .when(paidoff & (paid == c("ltoperiod")) & (pay > c("lto_exit_date")), DELAYED_REPAYMENT)
            .when((paid >= due_n) & (c("payment_count") > 0) & (pay > due), DELAYED_REPAYMENT)
            .when(open_ & (c("days_deficit") <= 0) & (paid < due_n)
                  & (c("next_status_update") <= F.lit(cal.previous_end)), DEFAULTER)
            .when(open_ & (c("days_deficit") <= 0) & (due > pay), DEFAULTER)
            .when(c("is_forgiven") & (paid < due_n) & (c("next_exp_payment_date") > F.lit(cal.month_end)),
                  REVISED_ANNIVERSARY)
            .otherwise(DEFAULTER))


def collection_interval():
    """Days late: the sentinel for on time, days from due date to payment for a
    delayed repayment, otherwise the size of the credit deficit."""
    s = c("current_payment_status")
    return (F.when(s == ONTIME_REPAYMENT, F.lit(ON_TIME_SENTINEL))
            .when(s == DELAYED_REPAYMENT, days_between("exp_payment_date", "payment_date"))
            .otherwise(F.abs(c("days_deficit"))))


def monthly_status(cal: Calendar):
    """``monthly_collection_status``: the delay bucket at month end."""
    s, i, adv = c("current_payment_status"), c("collection_interval"), c("advanced_status")
    late = days_between("exp_payment_date", "payment_date")
    band = cal.minor_delay_days
    on_time_level = (s == ONTIME_REPAYMENT) & (adv == 0)
    return (F.when((i == ON_TIME_SENTINEL) & (adv > 0), ONTIME)
            .when(on_time_level & (late <= 0), ONTIME)
            .when(on_time_level & late.between(1, band), MINOR_DELAY)
            .when(on_time_level & (late > band), MAJOR_DELAY_PAID)
            .when((s == DELAYED_REPAYMENT) & i.between(1, band), MINOR_DELAY)
            .when((s == DELAYED_REPAYMENT) & (i > band), MAJOR_DELAY_PAID)
            .when((s == DELAYED_REPAYMENT) & (i < 0), MAJOR_DELAY_PAID)
            .when(s == DEFAULTER, UNPAID)
            .otherwise(s))


def final_interval(cal: Calendar):
    """``final_collection_interval``: lateness re-measured for open rows, to
    the grace payment if it raised the periods paid, else to the window end."""
    mcs = c("monthly_collection_status")
    return (F.when(~mcs.isin(OPEN_STATUSES), c("collection_interval"))
            .when((c("paidperiod_ii") > c("paidperiod")) & c("payment_date_ii").isNotNull(),
                  days_between("exp_payment_date", "payment_date_ii"))
            .otherwise(days_between("exp_payment_date", cal.grace_end)))


def final_status(cal: Calendar):
    """``final_collection_status``: the delay bucket after the grace window.
    A grace payment cures only when it brings periods paid exactly to the
    periods due."""
    mcs, fi = c("monthly_collection_status"), c("final_collection_interval")
    late = days_between("exp_payment_date", "payment_date")
    band = cal.minor_delay_days
    revised = (mcs == REVISED_ANNIVERSARY) & (c("days_deficit") > 0)
    cured = mcs.isin(OPEN_STATUSES) & (c("paidperiod_ii") == c("expected_paidperiod")) & c("payment_date_ii").isNotNull()
    return (F.when(~mcs.isin(OPEN_STATUSES), mcs)
            .when(revised & (late <= 0), ONTIME)
            .when(revised & (late > band), MAJOR_DELAY_PAID)
            .when(revised & late.between(1, band), MINOR_DELAY)
            .when(cured & (fi <= band), MINOR_DELAY)
            .when(cured & (fi > band), MAJOR_DELAY_PAID)
            .otherwise(MAJOR_DELAY_UNPAID))


def ownership():
    """``own_status``: Owner once periods paid after grace reach the term."""
    return F.when(c("paidperiod_ii") >= c("ltoperiod"), OWNER).otherwise(LEASE_TO_OWN)


def with_final_columns(df: DataFrame, cal: Calendar) -> DataFrame:
    """Adds the grace-window interval, the reference date and the final bucket."""
    return (df.withColumns({"final_collection_interval": final_interval(cal),
                            "report_reference_date": F.lit(cal.grace_end)})
            .withColumn("final_collection_status", final_status(cal)))
