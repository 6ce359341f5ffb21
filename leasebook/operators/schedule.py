"""Instalment schedule: periods due, due dates and a contract's position on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import Calendar
from leasebook.functions import cycle_step, cycles_elapsed, periods_paid
from leasebook.operators.population import report_population

K = "contract_number"
c = F.col


def periods_due(start, on, cal: Calendar):
    """Instalments due by ``on`` for a contract started at ``start``: one at the
    start and one more every cycle, uncapped."""
    return cycles_elapsed(start, on, cal.cycle_days) + 1


def with_expected_periods(df: DataFrame, cal: Calendar) -> DataFrame:
    """Adds ``expected_paidperiod_raw`` (uncapped, due by M),
    ``expected_paidperiod`` (capped at the term) and ``prev_exp_pp`` (due by P,
    capped only above the term).  The raw count stays in its own column: the
    position rules read it, not the capped one."""
    raw = periods_due(c("entry_date"), cal.month_end, cal)
    prev_raw = periods_due(c("entry_date"), cal.previous_end, cal)
    return df.withColumns({
        "expected_paidperiod_raw": raw,
        "expected_paidperiod": F.when(raw >= c("ltoperiod"), c("ltoperiod")).otherwise(raw),
        "prev_exp_pp": F.when(prev_raw - c("ltoperiod") > 0, c("ltoperiod")).otherwise(prev_raw),
    })


def with_due_dates(df: DataFrame, cal: Calendar) -> DataFrame:
    """Adds ``exp_payment_date`` and ``next_exp_payment_date``.

    A restructured contract (one with a row in ``forgiven``, flagged by
    ``is_forgiven``) follows its new anniversary; a completed contract is due
    on its exit date; any other follows its start date.
    """
    ann, entry = c("new_anniversary_date"), c("entry_date")
    done = c("paidperiod") == c("ltoperiod")
    return df.withColumns({
        "exp_payment_date": (F.when(c("is_forgiven"), cycle_step(ann, cal.month_end, cal.cycle_days))
                             .when(done, c("lto_exit_date"))
                             .otherwise(cycle_step(entry, cal.month_end, cal.cycle_days))),
        "next_exp_payment_date": (F.when(c("is_forgiven"), cycle_step(ann, cal.month_end, cal.cycle_days, 1))
                                  .when(done, c("lto_exit_date"))
                                  .otherwise(cycle_step(entry, cal.month_end, cal.cycle_days, 1))),
    })


def with_position(df: DataFrame) -> DataFrame:
    """Adds ``advanced_status`` (periods ahead, measured against the uncapped
    count) and ``owed_period`` (periods behind; 0 once the term is paid)."""
    paid, raw, term = c("paidperiod"), c("expected_paidperiod_raw"), c("ltoperiod")
    return df.withColumns({
        "advanced_status": (F.when(paid == raw, 0).when((raw > term) & (paid >= term), 0)
                            .otherwise(paid - raw)),
        "owed_period": F.when(paid >= term, 0).otherwise(raw - paid),
    })


def with_paid_up_flag(df: DataFrame) -> DataFrame:
    """Adds ``payment_status``: Yes when the term is paid or the contract is up
    to date with the capped periods due."""
    paid = c("paidperiod")
    return df.withColumn("payment_status",
                         F.when(c("ltoperiod") == paid, "Yes")
                         .when(paid >= c("expected_paidperiod"), "Yes").otherwise("No"))


def _keyed_population(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    return (report_population(snapshots, contracts, cal)
            .withColumn("entry_date", c("created_date"))
            .withColumn("paidperiod", periods_paid()))


def arrears_states(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """The state at M of each reported contract with its position."""
    return with_paid_up_flag(with_position(with_expected_periods(_keyed_population(snapshots, contracts, cal), cal)))


def arrears_position(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Per reported contract: periods due and paid at M, periods ahead and owed,
    and the paid-up flag."""
    return arrears_states(snapshots, contracts, cal).select(
        K, "ltoperiod", "previous_paidperiod", "paidperiod", "expected_paidperiod_raw", "expected_paidperiod",
        "prev_exp_pp", "advanced_status", "owed_period", "payment_status")


def due_states(snapshots: DataFrame, contracts: DataFrame, forgiven: DataFrame, cal: Calendar) -> DataFrame:
    """The state at M of each reported contract with its due dates; a
    restructured contract has one row per distinct anniversary."""
    anniversaries = (forgiven.select(F.col("contractNumber").alias(K), "new_anniversary_date").distinct()
                     .withColumn("is_forgiven", F.lit(True)))
    df = (_keyed_population(snapshots, contracts, cal).join(anniversaries, K, "left")
          .withColumn("is_forgiven", F.coalesce(c("is_forgiven"), F.lit(False))))
    return with_due_dates(df, cal)


def due_dates(snapshots: DataFrame, contracts: DataFrame, forgiven: DataFrame, cal: Calendar) -> DataFrame:
    """Per reported contract and anniversary, the due date in the cycle running
    at M and the next one."""
    return due_states(snapshots, contracts, forgiven, cal).select(K, "exp_payment_date", "next_exp_payment_date")


# Population shared by the keyed SQL statements below: the state on a date is the row
# loaded last; labels are trimmed and lower-cased.
STATE_SQL = """
WITH st AS (
  SELECT * FROM snapshots
  WHERE report_date IN (DATE '2025-03-31', DATE '2025-02-28')
  QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1),
m AS (SELECT * FROM st WHERE report_date = DATE '2025-03-31'),
p AS (SELECT * FROM st WHERE report_date = DATE '2025-02-28'),
pop AS (
  SELECT m.*,
         CASE WHEN lower(trim(m.tenure)) <> 'outright plan' AND lower(trim(m.status)) = 'paidoff'
              THEN m.ltoperiod ELSE m.paidperiod END AS paid,
         CASE WHEN lower(trim(p.tenure)) <> 'outright plan' AND lower(trim(p.status)) = 'paidoff'
              THEN p.ltoperiod ELSE p.paidperiod END AS prev_paid,
         CAST(floor(date_diff('day', m.created_date, DATE '2025-03-31') / 30.0) AS INTEGER) + 1 AS raw,
         CAST(floor(date_diff('day', m.created_date, DATE '2025-02-28') / 30.0) AS INTEGER) + 1 AS prev_raw
  FROM m JOIN p ON m.contract_number = p.contract_number
  WHERE lower(trim(m.new_active_status)) <> 'lost' AND lower(trim(p.new_active_status)) = 'active'
    AND m.contract_number IN (SELECT contract_number FROM contracts
                              WHERE lower(trim(tenure)) <> 'outright plan' AND created_date <= DATE '2025-03-31'))
"""

ARREARS_POSITION_SQL = STATE_SQL + """
SELECT contract_number, ltoperiod, prev_paid AS previous_paidperiod, paid AS paidperiod,
       raw AS expected_paidperiod_raw,
       CASE WHEN raw >= ltoperiod THEN ltoperiod ELSE raw END AS expected_paidperiod,
       CASE WHEN prev_raw > ltoperiod THEN ltoperiod ELSE prev_raw END AS prev_exp_pp,
       CASE WHEN paid = raw THEN 0 WHEN raw > ltoperiod AND paid >= ltoperiod THEN 0 ELSE paid - raw END AS advanced_status,
       CASE WHEN paid >= ltoperiod THEN 0 ELSE raw - paid END AS owed_period,
       CASE WHEN paid = ltoperiod THEN 'Yes'
            WHEN paid >= (CASE WHEN raw >= ltoperiod THEN ltoperiod ELSE raw END) THEN 'Yes' ELSE 'No' END AS payment_status
FROM pop
"""

DUE_DATES_SQL = STATE_SQL + """,
f AS (SELECT DISTINCT contractNumber, new_anniversary_date FROM forgiven)
SELECT pop.contract_number,
  CASE WHEN f.contractNumber IS NOT NULL THEN
         f.new_anniversary_date + CAST(30 * floor(date_diff('day', f.new_anniversary_date, DATE '2025-03-31') / 30.0) AS INTEGER)
       WHEN pop.paid = pop.ltoperiod THEN pop.lto_exit_date
       ELSE pop.created_date + CAST(30 * floor(date_diff('day', pop.created_date, DATE '2025-03-31') / 30.0) AS INTEGER)
  END AS exp_payment_date,
  CASE WHEN f.contractNumber IS NOT NULL THEN
         f.new_anniversary_date + CAST(30 * floor(date_diff('day', f.new_anniversary_date, DATE '2025-03-31') / 30.0) AS INTEGER) + 30
       WHEN pop.paid = pop.ltoperiod THEN pop.lto_exit_date
       ELSE pop.created_date + CAST(30 * floor(date_diff('day', pop.created_date, DATE '2025-03-31') / 30.0) AS INTEGER) + 30
  END AS next_exp_payment_date
FROM pop LEFT JOIN f ON pop.contract_number = f.contractNumber
"""
