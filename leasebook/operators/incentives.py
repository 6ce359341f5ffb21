"""Collection amounts that feed the incentive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.functions import money

c = F.col


def _zero():
    return F.lit(0).cast("decimal(18,2)")


def with_amounts(df: DataFrame) -> DataFrame:
    """Adds the value paid ahead, the new advance, this month's instalment
    collected now or earlier, and the arrears recovered.

    ``paid``, ``prev``, ``E`` and ``PE`` are periods paid at M and P and due
    by M and P (capped); "paid up" is ``payment_status = 'Yes'``.
    """
    paid, prev = c("paidperiod"), c("previous_paidperiod")
    e, pe = c("expected_paidperiod"), c("prev_exp_pp")
    mp, n = c("monthly_payment"), c("payment_count")
    paid_up = c("payment_status") == "Yes"
    two_due = (e - pe) > 1
    return df.withColumns({
        "total_advance": money(F.when(paid > e, c("advanced_status") * mp).otherwise(_zero())),
        "cur_advance_count": (F.when((pe > prev) & (e > paid), 0)
                              .when(prev == paid, 0)
                              .when(two_due & (prev > pe) & (paid > prev) & (paid <= e), 0)
                              .when((prev > pe) & (paid > prev), paid - prev)
                              .when(paid - e < 0, 0)
                              .otherwise(paid - e)).cast("int"),
        "curr_month_collection": money(F.when(paid_up & (prev >= e) & (n > 0), _zero())
                                       .when(paid_up & (n > 0), mp).otherwise(_zero())),
        "prev_collection_curr_month": money(F.when(prev >= e, mp)
                                            .when(two_due & (prev > pe) & paid_up, mp).otherwise(_zero())),
        "overdue_payment": money(F.when((pe > prev) & (paid >= e), (pe - prev) * mp)
                                 .when(two_due & (n > 0) & (c("payment_status") == "No"), n * mp)
                                 .when((pe > prev) & (paid < e), c("total_charged_amount"))
                                 .otherwise(_zero())),
    })


def incentive_collection():
    """``total_incentive_collection``: one payment earns the instalment; several
    are capped at the cash received when arrears and this month exceed it."""
    n, cash = c("payment_count"), c("total_charged_amount")
    part = c("overdue_payment") + c("curr_month_collection")
    return money(F.when(n == 1, c("monthly_payment"))
                 .when((n > 1) & (part > cash), cash)
                 .otherwise(c("prev_collection_curr_month") + c("overdue_payment") + c("curr_month_collection")))


def current_for_advance():
    """Value of the periods newly paid ahead this month."""
    return money(c("cur_advance_count") * c("monthly_payment"))
