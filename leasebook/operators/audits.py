"""Data-quality audits over the raw inputs, run before a month is reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import OUTRIGHT, Calendar
from leasebook.functions import day_after, is_cash, label_is_not
from leasebook.sources import distinct_transactions, latest_state

K = "contract_number"
c = F.col


def _hours_floor(start, end):
    """Whole hours from ``start`` to ``end``, rounded toward minus infinity."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000)).cast("long")


def _changed_columns(columns):
    """Aggregate: ascending names of ``columns`` taking more than one value in
    the group, a NULL counting as a value."""
    some = lambda n: (F.count(c(n)) > 0) & (F.count(c(n)) < F.count(F.lit(1)))
    flags = [F.when((F.min(c(n)) != F.max(c(n))) | some(n), F.lit(n)) for n in sorted(columns)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def snapshot_gap_audit(snapshots: DataFrame, cal: Calendar) -> DataFrame:
    """Contracts missing month-end snapshots between their first month-end
    report date and M.  Expected dates are generated per contract, so the
    work grows with the number of contract-months, like the snapshots."""
    month_end = c("report_date") == F.last_day("report_date")
    present = snapshots.where(month_end).select(K, "report_date").distinct()
    first = (present.groupBy(K).agg(F.min("report_date").alias("first_report"))
             .where(c("first_report") <= F.lit(cal.month_end)))
    expected = first.select(K, "first_report", F.explode(F.sequence(
        F.trunc("first_report", "month"), F.lit(cal.month_end.replace(day=1)), F.expr("INTERVAL 1 MONTH")
    )).alias("_m")).select(K, "first_report", F.last_day("_m").alias("report_date"))
    missing = expected.join(present, [K, "report_date"], "left_anti")
    return (missing.groupBy(K, "first_report")
            .agg(F.count(F.lit(1)).cast("int").alias("missing"), F.min("report_date").alias("first_missing"))
            .select(K, "first_report", "missing", "first_missing"))


def late_posting_audit(payments: DataFrame) -> DataFrame:
    """Transactions booked in a month bucket other than the month they were
    paid in, with the hours they took to reach the ledger."""
    t = distinct_transactions(payments, "transaction_id", K, "payment_date", "posted_at", "report_date")
    paid_end = F.last_day(F.to_date("payment_date"))
    return (t.withColumn("paid_month_end", paid_end)
            .where(c("report_date") != c("paid_month_end"))
            .select("transaction_id", K, "payment_date", "posted_at", "report_date", "paid_month_end",
                    _hours_floor(c("payment_date"), c("posted_at")).alias("lag_hours"),
                    (c("report_date") > c("paid_month_end")).alias("booked_late")))


def duplicate_payment_audit(payments: DataFrame) -> DataFrame:
    """Transactions delivered more than once and the money they would double count."""
    g = (payments.groupBy("transaction_id")
         .agg(F.count(F.lit(1)).alias("copies"), F.first(K).alias(K), F.first("amount").alias("amount"))
         .where(c("copies") > 1))
    return g.select("transaction_id", K, "copies", "amount",
                    (c("amount") * (c("copies") - 1)).cast("decimal(18,2)").alias("excess_amount"))


def restatement_audit(snapshots: DataFrame) -> DataFrame:
    """Contract-dates loaded more than once with different values, and which
    columns changed."""
    rest = [n for n in snapshots.columns if n not in (K, "report_date", "loaded_at")]
    return (snapshots.distinct().groupBy(K, "report_date")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"), _changed_columns(rest).alias("changed"))
            .where(c("versions") > 1))


def master_conflicts(contracts: DataFrame) -> DataFrame:
    """Contracts whose master holds several different rows, with the fields
    that disagree and the agents involved."""
    rest = [n for n in contracts.columns if n != K]
    return (contracts.distinct().groupBy(K)
            .agg(F.count(F.lit(1)).alias("versions"), _changed_columns(rest).alias("changed"),
                 F.array_sort(F.collect_set("current_agent_id")).alias("agents"))
            .where(c("versions") > 1))


def created_date_mismatch_audit(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Payment groups whose recorded contract start matches none of the
    master's start dates."""
    pairs = (distinct_transactions(payments, "transaction_id", K, "created_date", "amount")
             .groupBy(K, "created_date")
             .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount")))
    master = (contracts.where(c("created_date").isNotNull()).groupBy(K)
              .agg(F.collect_set("created_date").alias("_dates"), F.min("created_date").alias("master_created")))
    return (pairs.join(master, K)
            .where(c("created_date").isNull() | ~F.array_contains(c("_dates"), c("created_date")))
            .select(K, "created_date", "master_created", "payments", "amount"))


def forgiven_schedule_audit(forgiven: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Restructured contracts whose anniversaries are missing, repeated,
    before the contract start or after M."""
    f = (forgiven.distinct().groupBy(c("contractNumber").alias(K))
         .agg(F.count_distinct("new_anniversary_date").alias("anniversaries"),
              F.max(c("new_anniversary_date").isNull()).alias("has_null"),
              F.max("new_anniversary_date").alias("latest")))
    m = contracts.groupBy(K).agg(F.min("created_date").alias("master_created"), F.lit(True).alias("_m"))
    j = f.join(m, K, "left")
    issue = (F.when(c("_m").isNull(), "no_master").when(c("anniversaries") == 0, "missing")
             .when(c("anniversaries") > 1, "repeated").when(c("latest") < c("master_created"), "before_start")
             .when(c("latest") > F.lit(cal.month_end), "after_month_end").otherwise("ok"))
    return j.select(K, "anniversaries", "has_null", "latest", "master_created", issue.alias("issue"))


def snapshot_freshness_audit(snapshots: DataFrame) -> DataFrame:
    """Per report date: rows and contracts received, rows loaded more than 48
    hours after the day ended, restated contracts and the longest delay."""
    day_end = F.to_timestamp_ntz(F.date_add("report_date", 1))
    per = (snapshots.distinct()
           .withColumn("_delay", _hours_floor(day_end, c("loaded_at")))
           .withColumn("_late", c("loaded_at") > day_end + F.expr("INTERVAL 48 HOURS"))
           .groupBy("report_date", K)
           .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(c("_late"), 1)).alias("_l"),
                F.max("_delay").alias("_d")))
    return (per.groupBy("report_date")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("contracts"),
                 F.sum("_l").alias("late_rows"), F.count(F.when(c("_n") > 1, 1)).alias("restated"),
                 F.max("_d").alias("max_delay_hours")))


def paidperiod_reconciliation(snapshots: DataFrame, payments: DataFrame, cal: Calendar) -> DataFrame:
    """Periods paid in the state at M against the periods the cash received
    by M covers."""
    st = (latest_state(snapshots, cal.month_end, ["tenure", "paidperiod", "full_initial_payment", "monthly_payment"])
          .where(label_is_not("tenure", OUTRIGHT) & c("paidperiod").isNotNull() & (c("monthly_payment") > 0))
          .select(K, "paidperiod", "full_initial_payment", "monthly_payment"))
    cash = (distinct_transactions(payments.where(is_cash() & (c("payment_date") < day_after(cal.month_end))),
                                  "transaction_id", K, "amount")
            .groupBy(K).agg(F.sum("amount").alias("cash")))
    j = st.join(cash, K, "left").withColumn("cash", F.coalesce(c("cash"), F.lit(0)).cast("decimal(18,2)"))
    periods = (F.floor((c("cash") - F.coalesce(c("full_initial_payment"), F.lit(0))) / c("monthly_payment")) + 1).cast("int")
    return j.select(K, "paidperiod", "cash", periods.alias("cash_periods")).withColumn(
        "gap", c("paidperiod") - c("cash_periods"))


SNAPSHOT_GAP_AUDIT_SQL = """
WITH present AS (SELECT DISTINCT contract_number, report_date FROM snapshots WHERE report_date = last_day(report_date)),
first AS (SELECT contract_number, min(report_date) AS first_report FROM present GROUP BY 1
          HAVING min(report_date) <= DATE '2025-03-31'),
expected AS (SELECT f.contract_number, f.first_report, last_day(CAST(m AS DATE)) AS report_date
             FROM first f, unnest(generate_series(CAST(date_trunc('month', f.first_report) AS TIMESTAMP),
                                                  TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS t(m))
SELECT e.contract_number, e.first_report, CAST(count(*) AS INTEGER) AS missing, min(e.report_date) AS first_missing
FROM expected e LEFT JOIN present p ON e.contract_number = p.contract_number AND e.report_date = p.report_date
WHERE p.contract_number IS NULL
GROUP BY 1, 2
"""

LATE_POSTING_AUDIT_SQL = """
SELECT DISTINCT transaction_id, contract_number, payment_date, posted_at, report_date,
       last_day(CAST(payment_date AS DATE)) AS paid_month_end,
       CAST(floor(date_diff('microsecond', payment_date, posted_at) / 3600000000.0) AS BIGINT) AS lag_hours,
       report_date > last_day(CAST(payment_date AS DATE)) AS booked_late
FROM payments WHERE report_date <> last_day(CAST(payment_date AS DATE))
"""

DUPLICATE_PAYMENT_AUDIT_SQL = """
SELECT transaction_id, any_value(contract_number) AS contract_number, count(*) AS copies,
       any_value(amount) AS amount, CAST(any_value(amount) * (count(*) - 1) AS DECIMAL(18,2)) AS excess_amount
FROM payments GROUP BY transaction_id HAVING count(*) > 1
"""


def _changed_sql(cols):
    parts = ", ".join(f"CASE WHEN count(DISTINCT {n}) + max(CASE WHEN {n} IS NULL THEN 1 ELSE 0 END) > 1 "
                      f"THEN '{n}' END" for n in sorted(cols))
    return f"list_sort(list_filter([{parts}], lambda x: x IS NOT NULL))"


_SNAP_REST = ["client_number", "system_id", "created_date", "full_initial_payment", "monthly_payment",
              "upfront_days", "new_active_status", "tenure", "status", "ltoperiod", "paidperiod",
              "total_days_activated", "last_status_update", "next_status_update", "days_deficit", "lto_exit_date"]
_CONTRACT_REST = ["current_tm", "current_agent_id", "first_name", "last_name", "customer_state",
                  "customer_district", "agent_district", "tenure", "created_date"]

RESTATEMENT_AUDIT_SQL = f"""
SELECT contract_number, report_date, count(*) AS versions, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded, {_changed_sql(_SNAP_REST)} AS changed
FROM (SELECT DISTINCT * FROM snapshots) GROUP BY contract_number, report_date HAVING count(*) > 1
"""

MASTER_CONFLICTS_SQL = f"""
SELECT contract_number, count(*) AS versions, {_changed_sql(_CONTRACT_REST)} AS changed,
       list_sort(list_distinct(list(current_agent_id) FILTER (WHERE current_agent_id IS NOT NULL))) AS agents
FROM (SELECT DISTINCT * FROM contracts) GROUP BY contract_number HAVING count(*) > 1
"""

CREATED_DATE_MISMATCH_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, contract_number, created_date, amount FROM payments),
pairs AS (SELECT contract_number, created_date, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
          FROM t GROUP BY contract_number, created_date),
m AS (SELECT contract_number, min(created_date) AS master_created FROM contracts
      WHERE created_date IS NOT NULL GROUP BY contract_number)
SELECT p.contract_number, p.created_date, m.master_created, p.payments, p.amount
FROM pairs p JOIN m ON p.contract_number = m.contract_number
WHERE p.created_date IS NULL OR NOT EXISTS (
  SELECT 1 FROM contracts c WHERE c.contract_number = p.contract_number AND c.created_date = p.created_date)
"""

FORGIVEN_SCHEDULE_AUDIT_SQL = """
WITH f AS (SELECT contractNumber AS contract_number, count(DISTINCT new_anniversary_date) AS anniversaries,
                  bool_or(new_anniversary_date IS NULL) AS has_null, max(new_anniversary_date) AS latest
           FROM (SELECT DISTINCT * FROM forgiven) GROUP BY contractNumber),
m AS (SELECT contract_number, min(created_date) AS master_created FROM contracts GROUP BY contract_number)
SELECT f.contract_number, f.anniversaries, f.has_null, f.latest, m.master_created,
       CASE WHEN m.contract_number IS NULL THEN 'no_master' WHEN f.anniversaries = 0 THEN 'missing'
            WHEN f.anniversaries > 1 THEN 'repeated' WHEN f.latest < m.master_created THEN 'before_start'
            WHEN f.latest > DATE '2025-03-31' THEN 'after_month_end' ELSE 'ok' END AS issue
FROM f LEFT JOIN m ON f.contract_number = m.contract_number
"""

SNAPSHOT_FRESHNESS_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM snapshots),
per AS (SELECT report_date, contract_number, count(*) AS n,
               count(*) FILTER (WHERE loaded_at > CAST(report_date + 1 AS TIMESTAMP) + INTERVAL 48 HOUR) AS l,
               max(CAST(floor(date_diff('microsecond', CAST(report_date + 1 AS TIMESTAMP), loaded_at) / 3600000000.0) AS BIGINT)) AS dly
        FROM d GROUP BY 1, 2)
SELECT report_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS contracts, CAST(sum(l) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE n > 1) AS restated, max(dly) AS max_delay_hours
FROM per GROUP BY report_date
"""

PAIDPERIOD_RECONCILIATION_SQL = """
WITH st AS (SELECT * FROM snapshots WHERE report_date = DATE '2025-03-31'
            QUALIFY row_number() OVER (PARTITION BY contract_number ORDER BY loaded_at DESC) = 1),
k AS (SELECT * FROM st WHERE lower(trim(tenure)) <> 'outright plan' AND paidperiod IS NOT NULL AND monthly_payment > 0),
t AS (SELECT DISTINCT transaction_id, contract_number, amount FROM payments
      WHERE lower(trim(payment_classification)) IN ('repayment', 'check', 'down payment', 'reversal')
        AND payment_date < TIMESTAMP '2025-04-01 00:00:00'),
cash AS (SELECT contract_number, sum(amount) AS cash FROM t GROUP BY 1),
j AS (SELECT k.contract_number, k.paidperiod, CAST(coalesce(cash.cash, 0) AS DECIMAL(18,2)) AS cash,
             CAST(floor((coalesce(cash.cash, 0) - coalesce(k.full_initial_payment, 0)) / k.monthly_payment) AS INTEGER) + 1 AS cash_periods
      FROM k LEFT JOIN cash ON k.contract_number = cash.contract_number)
SELECT contract_number, paidperiod, cash, cash_periods, paidperiod - cash_periods AS gap FROM j
"""
