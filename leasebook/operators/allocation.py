"""Allocate each contract's cash, in payment order, to its instalments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import OUTRIGHT, Calendar
from leasebook.functions import cycles_elapsed, day_after, is_cash, label_is_not
from leasebook.sources import latest_state

K = "contract_number"
c = F.col


def _running_cash(pays: DataFrame) -> DataFrame:
    """The highest running cash per contract by each of its paid days, and by
    the day before.  Equal rows of ``pays`` count once.

    Only a day's total and its highest point within the day matter for the day
    an instalment was settled.  Both come from windows over (contract, day), so
    a contract with very many payments is ordered day by day and then by one
    small row per day, never as a whole.  Equal rows meet there as well: one
    sort serves to drop them, to add up the cash and to find the day's last row,
    which has both figures.  A task holds its payments once.
    """
    day = Window.partitionBy(K, "_day").orderBy("payment_date", "transaction_id", "amount")
    so_far = day.rowsBetween(Window.unboundedPreceding, 0)
    row = F.struct("payment_date", "transaction_id", "amount")
    days = (pays.withColumn("_day", F.to_date("payment_date"))
            .withColumns({"_copy": row.eqNullSafe(F.lag(row).over(day)), "_last": F.lead(F.lit(True)).over(day).isNull()})
            .withColumn("_total", F.sum(F.when(~c("_copy"), c("amount"))).over(so_far))
            .withColumn("_peak", F.max("_total").over(so_far)).where("_last").select(K, "_day", "_total", "_peak"))
    before = Window.partitionBy(K).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_peak", c("_peak") + F.coalesce(F.sum("_total").over(before), F.lit(0)))
    best_before = F.max("_peak").over(before)
    # ``greatest`` skips NULLs: on a contract's first day there is no earlier peak.
    return days.select(K, "_day", F.greatest("_peak", best_before).alias("_best"), best_before.alias("_best_before"))


def payment_allocation_waterfall(snapshots: DataFrame, payments: DataFrame, cal: Calendar) -> DataFrame:
    """Per kept contract and instalment due by M: the day the running cash
    first covered it and how many days after its due date that was."""
    st = (latest_state(snapshots, cal.month_end, ["created_date", "tenure", "ltoperiod", "monthly_payment"])
          .where(label_is_not("tenure", OUTRIGHT) & (c("ltoperiod") > 0) & (c("monthly_payment") > 0)
                 & c("created_date").isNotNull())
          .select(K, "created_date", "monthly_payment",
                  F.least(c("ltoperiod"), cycles_elapsed("created_date", cal.month_end, cal.cycle_days) + 1).alias("_n")))
    cutoff = day_after(cal.month_end)
    pays = (payments.where(is_cash() & c("amount").isNotNull() & (c("payment_date") < cutoff))
            .select("transaction_id", K, "payment_date", "amount"))
    run = _running_cash(pays).join(st.select(K, "monthly_payment", "_n"), K)
    # Whole cents divide without rounding: an instalment short of one cent is not covered.
    cents = lambda col: (col * 100).cast("long")
    covered = lambda col: F.least(c("_n"), F.greatest(
        F.call_function("div", cents(col), cents(c("monthly_payment"))), F.lit(0))).cast("int")
    steps = (run.withColumn("_to", covered(c("_best")))
             .withColumn("_from", F.coalesce(covered(c("_best_before")), F.lit(0)) + 1)
             .where(c("_to") >= c("_from")))
    settled = steps.select(K, F.explode(F.sequence("_from", "_to")).alias("instalment"),
                           c("_day").alias("settled_on"))
    schedule = st.where(c("_n") >= 1).select(K, "created_date", F.explode(F.sequence(F.lit(1), c("_n"))).alias("instalment"))
    due_on = F.date_add(c("created_date"), ((c("instalment") - 1) * cal.cycle_days).cast("int"))
    return (schedule.withColumn("due_on", due_on).join(settled, [K, "instalment"], "left")
            .select(K, c("instalment").cast("int"), "due_on", "settled_on",
                    F.datediff("settled_on", "due_on").alias("days_late")))


PAYMENT_ALLOCATION_WATERFALL_SQL = """
WITH st AS (SELECT * FROM snapshots WHERE report_date = DATE '2025-03-31'
            QUALIFY row_number() OVER (PARTITION BY contract_number ORDER BY loaded_at DESC) = 1),
k AS (SELECT contract_number, created_date, monthly_payment,
             least(ltoperiod, CAST(floor(date_diff('day', created_date, DATE '2025-03-31') / 30.0) AS INTEGER) + 1) AS n
      FROM st WHERE lower(trim(tenure)) <> 'outright plan' AND ltoperiod > 0 AND monthly_payment > 0
        AND created_date IS NOT NULL),
t AS (SELECT DISTINCT transaction_id, contract_number, payment_date, amount FROM payments
      WHERE lower(trim(payment_classification)) IN ('repayment', 'check', 'down payment', 'reversal')
        AND amount IS NOT NULL AND payment_date < TIMESTAMP '2025-04-01 00:00:00'),
r AS (SELECT contract_number, payment_date,
             sum(amount) OVER (PARTITION BY contract_number ORDER BY payment_date, transaction_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM t),
i AS (SELECT contract_number, created_date, monthly_payment, CAST(unnest(range(1, n + 1)) AS INTEGER) AS instalment
      FROM k WHERE n >= 1),
s AS (SELECT i.contract_number, i.instalment, CAST(min(r.payment_date) AS DATE) AS settled_on
      FROM i JOIN r ON r.contract_number = i.contract_number AND r.run >= i.instalment * i.monthly_payment
      GROUP BY 1, 2)
SELECT i.contract_number, i.instalment, CAST(i.created_date + 30 * (i.instalment - 1) AS DATE) AS due_on, s.settled_on,
       CAST(date_diff('day', CAST(i.created_date + 30 * (i.instalment - 1) AS DATE), s.settled_on) AS INTEGER) AS days_late
FROM i LEFT JOIN s ON i.contract_number = s.contract_number AND i.instalment = s.instalment
"""
