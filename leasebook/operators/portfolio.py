"""Portfolio views at month end: balances, risk, rates, vintages and ledgers."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import LOST, OUTRIGHT, PAIDOFF, Calendar
from leasebook.functions import cycles_elapsed, is_cash, is_qualifying, label_is, label_is_not, periods_paid, trimmed
from leasebook.functions.grouping import top_k_per_group
from leasebook.operators.population import financed_master
from leasebook.sources import distinct_transactions, latest_state

K = "contract_number"
c = F.col


def _financed():
    return label_is_not("tenure", OUTRIGHT)


def _open_account():
    return label_is_not("status", PAIDOFF)


def _districts(contracts: DataFrame) -> DataFrame:
    """Each distinct customer district of a contract's master rows."""
    return contracts.select(K, "customer_district").distinct()


def _agents(contracts: DataFrame) -> DataFrame:
    return contracts.select(K, "current_agent_id").distinct()


def _remaining():
    """Financed balance still to pay on an open account; NULL when any input is."""
    gap = c("ltoperiod") - c("paidperiod")
    return F.when(gap < 0, F.lit(0)).otherwise(gap) * c("monthly_payment")


_BALANCE = ["tenure", "status", "ltoperiod", "paidperiod", "monthly_payment", "days_deficit"]


def _money_sum(col):
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(18,2)")


def agent_portfolio_summary(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Per agent at M: financed contracts held, paid off, lost, out of credit
    and the remaining financed balance."""
    st = latest_state(snapshots, cal.month_end, _BALANCE + ["new_active_status"]).where(_financed())
    j = st.join(_agents(contracts), K)
    return (j.groupBy("current_agent_id")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.count(F.when(label_is("status", PAIDOFF), 1)).alias("paid_off"),
                 F.count(F.when(label_is("new_active_status", LOST), 1)).alias("lost"),
                 F.count(F.when(_open_account() & (c("days_deficit") <= 0), 1)).alias("out_of_credit"),
                 _money_sum(F.when(_open_account(), _remaining())).alias("remaining")))


def portfolio_at_risk(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Outstanding financed balance per district and the share of it on
    accounts more than 30, 60 and 90 days out of credit."""
    st = (latest_state(snapshots, cal.month_end, _BALANCE)
          .where(_financed() & _open_account() & c("ltoperiod").isNotNull() & c("paidperiod").isNotNull()
                 & c("monthly_payment").isNotNull())
          .withColumn("_out", _remaining()))
    j = st.join(_districts(contracts), K, "left")
    total = F.sum("_out")

    def share(days):
        return F.when(total == 0, F.lit(None)).otherwise(
            F.coalesce(F.sum(F.when(c("days_deficit") < -days, c("_out"))), F.lit(0)).cast("double")
            / total.cast("double"))

    return (j.groupBy("customer_district")
            .agg(F.count(F.lit(1)).alias("contracts"), total.cast("decimal(18,2)").alias("outstanding"),
                 share(30).alias("par30"), share(60).alias("par60"), share(90).alias("par90")))


def customer_exposure(snapshots: DataFrame, cal: Calendar) -> DataFrame:
    """Per customer at M: contracts held, financed ones, remaining balance and
    whether any financed account is out of credit."""
    st = latest_state(snapshots, cal.month_end, _BALANCE + ["client_number"])
    fin_open = _financed() & _open_account()
    return (st.groupBy("client_number")
            .agg(F.count(F.lit(1)).alias("contracts"), F.count(F.when(_financed(), 1)).alias("financed"),
                 _money_sum(F.when(fin_open, _remaining())).alias("remaining"),
                 F.coalesce(F.max(F.when(fin_open & (c("days_deficit") <= 0), True)), F.lit(False)).alias("out_of_credit")))


def collection_efficiency(snapshots: DataFrame, contracts: DataFrame, payments: DataFrame, cal: Calendar) -> DataFrame:
    """Per district: instalments billable in the month against qualifying cash
    booked in it.  Cash is summed per contract before the district join."""
    billable = (latest_state(snapshots, cal.month_end, ["tenure", "status", "new_active_status", "monthly_payment"])
                .where(_financed() & _open_account() & label_is_not("new_active_status", LOST))
                .select(K, "monthly_payment"))
    cash = (distinct_transactions(payments.where(is_qualifying() & (c("report_date") == F.lit(cal.month_end))),
                                  "transaction_id", K, "amount")
            .groupBy(K).agg(F.sum("amount").alias("_cash")))
    j = billable.join(cash, K, "left").join(_districts(contracts), K, "left")
    billed = F.sum("monthly_payment").cast("decimal(18,2)")
    collected = _money_sum("_cash")
    return (j.groupBy("customer_district")
            .agg(F.count(F.lit(1)).alias("billable"), billed.alias("billed"), collected.alias("collected"))
            .withColumn("efficiency", F.when(c("billed") == 0, F.lit(None))
                        .otherwise(c("collected").cast("double") / c("billed").cast("double"))))


def collections_by_agent(payments: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Qualifying cash booked at M per agent, with payment and contract counts.
    Payments are summed per contract first, so a contract with a very large
    share of the rows reaches the agent join as one row."""
    per = (distinct_transactions(payments.where(is_qualifying() & (c("report_date") == F.lit(cal.month_end))),
                                 "transaction_id", K, "amount")
           .groupBy(K).agg(F.sum("amount").alias("_cash"), F.count(F.lit(1)).alias("_n")))
    return (per.join(_agents(contracts), K).groupBy("current_agent_id")
            .agg(F.sum("_cash").cast("decimal(18,2)").alias("collected"), F.sum("_n").alias("payments"),
                 F.count(F.lit(1)).alias("contracts")))


def cure_rate(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Per district: financed accounts out of credit at P and how many have
    credit again (or are paid off) at M."""
    start = (latest_state(snapshots, cal.previous_end, ["tenure", "status", "days_deficit"])
             .where(_financed() & _open_account() & (c("days_deficit") <= 0)).select(K))
    now = latest_state(snapshots, cal.month_end, ["status", "days_deficit"]).select(
        K, ((c("days_deficit") > 0) | label_is("status", PAIDOFF)).alias("_cured"))
    j = start.join(now, K, "left").join(_districts(contracts), K, "left")
    return (j.groupBy("customer_district")
            .agg(F.count(F.lit(1)).alias("delinquent"), F.count(F.when(c("_cured"), 1)).alias("cured"))
            .withColumn("cure_rate", (c("cured") / c("delinquent")).cast("double")))


def credit_bucket():
    """Credit bucket of a state from its status and days of credit left."""
    d = c("days_deficit")
    return (F.when(label_is("status", PAIDOFF), "paid_off").when(d.isNull(), "unknown")
            .when(d > 0, "current").when(d >= -30, "1_30").when(d >= -60, "31_60")
            .when(d >= -90, "61_90").otherwise("over_90"))


def roll_rate_matrix(snapshots: DataFrame, cal: Calendar) -> DataFrame:
    """Movement of financed contracts between credit buckets from P to M."""
    p = latest_state(snapshots, cal.previous_end, ["status", "days_deficit"]).select(K, credit_bucket().alias("from_bucket"))
    m = latest_state(snapshots, cal.month_end, ["tenure", "status", "days_deficit"]).where(_financed()).select(K, credit_bucket().alias("to_bucket"))
    g = p.join(m, K).groupBy("from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("contracts"))
    return g.withColumn("share", (c("contracts") / F.sum("contracts").over(Window.partitionBy("from_bucket"))).cast("double"))


def vintage_curve(snapshots: DataFrame) -> DataFrame:
    """Per creation month and report date, the share of financed contracts paid up."""
    st = (latest_state(snapshots, columns=["created_date", "tenure", "status", "ltoperiod", "paidperiod"])
          .where(_financed() & c("created_date").isNotNull() & c("ltoperiod").isNotNull()))
    due = F.least(cycles_elapsed("created_date", "report_date") + 1, c("ltoperiod"))
    paid = F.when(label_is("status", PAIDOFF), c("ltoperiod")).otherwise(c("paidperiod"))
    v = st.select(F.trunc("created_date", "month").alias("vintage"), "report_date", (paid >= due).alias("_up"))
    months = ((F.year("report_date") - F.year("vintage")) * 12 + F.month("report_date") - F.month("vintage")).cast("int")
    return (v.groupBy("vintage", "report_date")
            .agg(F.count(F.lit(1)).alias("contracts"), F.count(F.when(c("_up"), 1)).alias("paid_up"))
            .select("vintage", "report_date", months.alias("months_on_book"), "contracts", "paid_up",
                    (c("paid_up") / c("contracts")).cast("double").alias("paid_up_share")))


def repeat_defaulters(snapshots: DataFrame, cal: Calendar, months: int = 6, threshold: int = 3) -> DataFrame:
    """Financed contracts out of credit at ``threshold`` or more of the last
    ``months`` month ends up to M."""
    dates = [cal.months_back(i) for i in range(months)]
    st = latest_state(snapshots.where(c("report_date").isin(*[F.lit(d) for d in dates])),
                      columns=["tenure", "status", "days_deficit"])
    out = st.where(_financed() & _open_account() & (c("days_deficit") <= 0))
    return (out.groupBy(K)
            .agg(F.count(F.lit(1)).cast("int").alias("months_out"), F.min("report_date").alias("first_out"),
                 F.max("report_date").alias("last_out"), F.min("days_deficit").alias("worst_deficit"))
            .where(c("months_out") >= threshold))


def ownership_transfers(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Financed contracts that completed their term during the month."""
    m = (latest_state(snapshots, cal.month_end, ["tenure", "status", "ltoperiod", "paidperiod", "monthly_payment",
                                                 "last_status_update"])
         .where(_financed() & (c("ltoperiod") > 0) & (periods_paid() >= c("ltoperiod")))
         .select(K, "ltoperiod", "monthly_payment", F.to_date("last_status_update").alias("completed_on")))
    paid_p = periods_paid()
    done_before = (latest_state(snapshots, cal.previous_end, ["tenure", "status", "ltoperiod", "paidperiod"])
                   .where(paid_p.isNotNull() & ~F.coalesce(paid_p < c("ltoperiod"), F.lit(False))).select(K))
    district = contracts.groupBy(K).agg(F.min("customer_district").alias("customer_district"))
    return (m.join(done_before, K, "left_anti").join(district, K, "left")
            .select(K, "ltoperiod", "monthly_payment", "completed_on", "customer_district"))


def expected_collections_next_month(due: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Instalment value falling due in the month after M, per district, from
    the report population's states with their due dates."""
    nxt = c("next_exp_payment_date")
    rows = due.where((nxt > F.lit(cal.month_end)) & (nxt <= F.lit(cal.next_month_end)) & _open_account()
                     & c("monthly_payment").isNotNull()).select(K, "monthly_payment")
    return (rows.join(_districts(contracts), K, "left").groupBy("customer_district")
            .agg(F.count(F.lit(1)).alias("instalments"), F.sum("monthly_payment").cast("decimal(18,2)").alias("amount_due")))


def defaulter_worklist(arrears: DataFrame, contracts: DataFrame, cal: Calendar, size: int = 20) -> DataFrame:
    """Per agent, the ``size`` reported contracts with the largest arrears value."""
    owed = (arrears.where((c("owed_period") > 0) & c("monthly_payment").isNotNull())
            .select(K, "owed_period", (c("owed_period") * c("monthly_payment")).cast("decimal(18,2)").alias("arrears_value")))
    agents = financed_master(contracts, cal.month_end).select(K, "current_agent_id").distinct()
    ranked = top_k_per_group(owed.join(agents, K), ["current_agent_id"],
                             [c("arrears_value").desc(), c(K).asc()], size)
    return ranked.select("current_agent_id", c("rank").cast("int"), K, "owed_period", "arrears_value")


def status_history(snapshots: DataFrame) -> DataFrame:
    """Spells of unchanged account status and activity per contract."""
    st = latest_state(snapshots, columns=["status", "new_active_status"]).select(K, "report_date", F.upper(trimmed("status")).alias("status"),
                                        F.upper(trimmed("new_active_status")).alias("activity"))
    w = Window.partitionBy(K).orderBy("report_date")
    prev_s, prev_a = F.lag("status").over(w), F.lag("activity").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(c("status").eqNullSafe(prev_s) & c("activity").eqNullSafe(prev_a))
    spells = (st.withColumn("_new", changed.cast("int"))
              .withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(K, "_spell").agg(F.min("report_date").alias("valid_from"), F.first("status").alias("status"),
                                        F.first("activity").alias("activity")))
    ws = Window.partitionBy(K).orderBy("valid_from")
    return (spells.withColumn("valid_to", F.lead("valid_from").over(ws))
            .select(K, "valid_from", "valid_to", "status", "activity", c("valid_to").isNull().alias("is_current")))


def contract_ledger(payments: DataFrame) -> DataFrame:
    """Per contract and month bucket: cash-moving payments, cash and running cash."""
    t = distinct_transactions(payments.where(is_cash()), "transaction_id", K, "report_date", "payment_date", "amount")
    g = (t.groupBy(K, "report_date")
         .agg(F.count(F.lit(1)).alias("payments"), _money_sum("amount").alias("cash"),
              F.min("payment_date").alias("first_payment"), F.max("payment_date").alias("last_payment")))
    w = Window.partitionBy(K).orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(K, "report_date", "payments", "cash", F.sum("cash").over(w).cast("decimal(18,2)").alias("running_cash"),
                    "first_payment", "last_payment")


def classification_label():
    """A classification as displayed: trimmed, first letter upper case."""
    t = trimmed("payment_classification")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def monthly_collections_trend(payments: DataFrame) -> DataFrame:
    """Cash per month bucket, classification and channel over the whole history."""
    t = distinct_transactions(payments, "transaction_id", K, "report_date", "payment_classification", "channel", "amount")
    return (t.withColumn("classification", classification_label())
            .groupBy("report_date", "classification", "channel")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("amount"),
                 F.count_distinct(K).alias("contracts")))


def customer_payment_profile(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lifetime payment behaviour per customer across their contracts.

    Payments are reduced per contract (and per contract and day) before the
    join to customers, so a contract with a very large share of the rows
    does not load one task."""
    clients = snapshots.where(c("client_number").isNotNull()).select(K, "client_number").distinct()
    t = distinct_transactions(payments.where(is_qualifying()), "transaction_id", K, "payment_date", "amount", "channel")
    per = (t.groupBy(K).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_cash"),
                            F.collect_set("channel").alias("_ch"), F.min("payment_date").alias("_first"),
                            F.max("payment_date").alias("_last")))
    prof = (per.join(clients, K).groupBy("client_number")
            .agg(F.count(F.lit(1)).alias("contracts"), F.sum("_n").alias("payments"),
                 F.sum("_cash").cast("decimal(18,2)").alias("cash"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("_ch")))).alias("channels"),
                 F.min("_first").alias("first_payment"), F.max("_last").alias("last_payment")))
    days = (t.select(K, F.to_date("payment_date").alias("_day")).distinct().join(clients, K)
            .select("client_number", "_day").distinct())
    w = Window.partitionBy("client_number").orderBy("_day")
    gaps = (days.withColumn("_gap", F.datediff(c("_day"), F.lag("_day").over(w)))
            .groupBy("client_number").agg(F.percentile(c("_gap"), 0.5).alias("median_gap_days")))
    return prof.join(gaps, "client_number", "left").select(
        "client_number", "contracts", "payments", "cash", "channels", "first_payment", "last_payment",
        c("median_gap_days").cast("double"))


def _state_sql(dates: str) -> str:
    return f"""st AS (SELECT * FROM snapshots WHERE report_date IN ({dates})
   QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1)"""


_M = "DATE '2025-03-31'"
_P = "DATE '2025-02-28'"
_FIN = "lower(trim(tenure)) <> 'outright plan'"
_OPEN = "lower(trim(status)) <> 'paidoff'"
_REM = "CASE WHEN ltoperiod - paidperiod < 0 THEN 0 ELSE ltoperiod - paidperiod END * monthly_payment"
_QUAL = "lower(trim(payment_classification)) IN ('repayment', 'check')"

AGENT_PORTFOLIO_SUMMARY_SQL = f"""
WITH {_state_sql(_M)},
a AS (SELECT DISTINCT contract_number, current_agent_id FROM contracts)
SELECT a.current_agent_id, count(*) AS contracts,
       count(*) FILTER (WHERE lower(trim(status)) = 'paidoff') AS paid_off,
       count(*) FILTER (WHERE lower(trim(new_active_status)) = 'lost') AS lost,
       count(*) FILTER (WHERE {_OPEN} AND days_deficit <= 0) AS out_of_credit,
       CAST(coalesce(sum({_REM}) FILTER (WHERE {_OPEN}), 0) AS DECIMAL(18,2)) AS remaining
FROM st JOIN a ON st.contract_number = a.contract_number
WHERE {_FIN}
GROUP BY a.current_agent_id
"""

PORTFOLIO_AT_RISK_SQL = f"""
WITH {_state_sql(_M)},
k AS (SELECT contract_number, days_deficit, {_REM} AS o FROM st
      WHERE {_FIN} AND {_OPEN} AND ltoperiod IS NOT NULL AND paidperiod IS NOT NULL AND monthly_payment IS NOT NULL),
d AS (SELECT DISTINCT contract_number, customer_district FROM contracts)
SELECT d.customer_district, count(*) AS contracts, CAST(sum(o) AS DECIMAL(18,2)) AS outstanding,
       CASE WHEN sum(o) = 0 THEN NULL ELSE CAST(coalesce(sum(o) FILTER (WHERE days_deficit < -30), 0) AS DOUBLE) / CAST(sum(o) AS DOUBLE) END AS par30,
       CASE WHEN sum(o) = 0 THEN NULL ELSE CAST(coalesce(sum(o) FILTER (WHERE days_deficit < -60), 0) AS DOUBLE) / CAST(sum(o) AS DOUBLE) END AS par60,
       CASE WHEN sum(o) = 0 THEN NULL ELSE CAST(coalesce(sum(o) FILTER (WHERE days_deficit < -90), 0) AS DOUBLE) / CAST(sum(o) AS DOUBLE) END AS par90
FROM k LEFT JOIN d ON k.contract_number = d.contract_number
GROUP BY d.customer_district
"""

CUSTOMER_EXPOSURE_SQL = f"""
WITH {_state_sql(_M)}
SELECT client_number, count(*) AS contracts, count(*) FILTER (WHERE {_FIN}) AS financed,
       CAST(coalesce(sum({_REM}) FILTER (WHERE {_FIN} AND {_OPEN}), 0) AS DECIMAL(18,2)) AS remaining,
       coalesce(bool_or({_FIN} AND {_OPEN} AND days_deficit <= 0), false) AS out_of_credit
FROM st GROUP BY client_number
"""

COLLECTION_EFFICIENCY_SQL = f"""
WITH {_state_sql(_M)},
b AS (SELECT contract_number, monthly_payment FROM st
      WHERE {_FIN} AND {_OPEN} AND lower(trim(new_active_status)) <> 'lost'),
t AS (SELECT DISTINCT transaction_id, contract_number, amount FROM payments WHERE {_QUAL} AND report_date = {_M}),
cash AS (SELECT contract_number, sum(amount) AS cash FROM t GROUP BY 1),
d AS (SELECT DISTINCT contract_number, customer_district FROM contracts),
g AS (SELECT d.customer_district, count(*) AS billable, CAST(sum(b.monthly_payment) AS DECIMAL(18,2)) AS billed,
             CAST(coalesce(sum(cash.cash), 0) AS DECIMAL(18,2)) AS collected
      FROM b LEFT JOIN cash ON b.contract_number = cash.contract_number
             LEFT JOIN d ON b.contract_number = d.contract_number
      GROUP BY d.customer_district)
SELECT customer_district, billable, billed, collected,
       CASE WHEN billed = 0 THEN NULL ELSE CAST(collected AS DOUBLE) / CAST(billed AS DOUBLE) END AS efficiency
FROM g
"""

COLLECTIONS_BY_AGENT_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, contract_number, amount FROM payments WHERE {_QUAL} AND report_date = {_M}),
a AS (SELECT DISTINCT contract_number, current_agent_id FROM contracts)
SELECT a.current_agent_id, CAST(sum(t.amount) AS DECIMAL(18,2)) AS collected, count(*) AS payments,
       count(DISTINCT t.contract_number) AS contracts
FROM t JOIN a ON t.contract_number = a.contract_number
GROUP BY a.current_agent_id
"""

CURE_RATE_SQL = f"""
WITH {_state_sql(_M + ", " + _P)},
s AS (SELECT contract_number FROM st WHERE report_date = {_P} AND {_FIN} AND {_OPEN} AND days_deficit <= 0),
m AS (SELECT contract_number, (days_deficit > 0 OR lower(trim(status)) = 'paidoff') AS cured FROM st WHERE report_date = {_M}),
d AS (SELECT DISTINCT contract_number, customer_district FROM contracts)
SELECT d.customer_district, count(*) AS delinquent, count(*) FILTER (WHERE m.cured) AS cured,
       CAST(count(*) FILTER (WHERE m.cured) AS DOUBLE) / count(*) AS cure_rate
FROM s LEFT JOIN m ON s.contract_number = m.contract_number LEFT JOIN d ON s.contract_number = d.contract_number
GROUP BY d.customer_district
"""

_BUCKET_SQL = """CASE WHEN lower(trim(status)) = 'paidoff' THEN 'paid_off' WHEN days_deficit IS NULL THEN 'unknown'
  WHEN days_deficit > 0 THEN 'current' WHEN days_deficit >= -30 THEN '1_30' WHEN days_deficit >= -60 THEN '31_60'
  WHEN days_deficit >= -90 THEN '61_90' ELSE 'over_90' END"""

ROLL_RATE_MATRIX_SQL = f"""
WITH {_state_sql(_M + ", " + _P)},
p AS (SELECT contract_number, {_BUCKET_SQL} AS b FROM st WHERE report_date = {_P}),
m AS (SELECT contract_number, {_BUCKET_SQL} AS b FROM st WHERE report_date = {_M} AND {_FIN}),
g AS (SELECT p.b AS from_bucket, m.b AS to_bucket, count(*) AS contracts FROM p JOIN m ON p.contract_number = m.contract_number GROUP BY 1, 2)
SELECT from_bucket, to_bucket, contracts, CAST(contracts AS DOUBLE) / sum(contracts) OVER (PARTITION BY from_bucket) AS share FROM g
"""

VINTAGE_CURVE_SQL = f"""
WITH st AS (SELECT * FROM snapshots
   QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1),
k AS (SELECT CAST(date_trunc('month', created_date) AS DATE) AS vintage, report_date,
             (CASE WHEN lower(trim(status)) = 'paidoff' THEN ltoperiod ELSE paidperiod END)
               >= least(CAST(floor(date_diff('day', created_date, report_date) / 30.0) AS INTEGER) + 1, ltoperiod) AS up
      FROM st WHERE {_FIN} AND created_date IS NOT NULL AND ltoperiod IS NOT NULL)
SELECT vintage, report_date,
       CAST((year(report_date) - year(vintage)) * 12 + month(report_date) - month(vintage) AS INTEGER) AS months_on_book,
       count(*) AS contracts, count(*) FILTER (WHERE up) AS paid_up,
       CAST(count(*) FILTER (WHERE up) AS DOUBLE) / count(*) AS paid_up_share
FROM k GROUP BY vintage, report_date
"""

REPEAT_DEFAULTERS_SQL = f"""
WITH {_state_sql("DATE '2025-03-31', DATE '2025-02-28', DATE '2025-01-31', DATE '2024-12-31', DATE '2024-11-30', DATE '2024-10-31'")}
SELECT contract_number, CAST(count(*) AS INTEGER) AS months_out, min(report_date) AS first_out,
       max(report_date) AS last_out, min(days_deficit) AS worst_deficit
FROM st WHERE {_FIN} AND {_OPEN} AND days_deficit <= 0
GROUP BY contract_number HAVING count(*) >= 3
"""

_PAID_SQL = "CASE WHEN lower(trim(tenure)) <> 'outright plan' AND lower(trim(status)) = 'paidoff' THEN ltoperiod ELSE paidperiod END"

OWNERSHIP_TRANSFERS_SQL = f"""
WITH {_state_sql(_M + ", " + _P)},
m AS (SELECT * FROM st WHERE report_date = {_M} AND {_FIN} AND ltoperiod > 0 AND {_PAID_SQL} >= ltoperiod),
p AS (SELECT contract_number, {_PAID_SQL} AS paid, ltoperiod FROM st WHERE report_date = {_P}),
d AS (SELECT contract_number, min(customer_district) AS customer_district FROM contracts GROUP BY 1)
SELECT m.contract_number, m.ltoperiod, m.monthly_payment, CAST(m.last_status_update AS DATE) AS completed_on,
       d.customer_district
FROM m LEFT JOIN p ON m.contract_number = p.contract_number LEFT JOIN d ON m.contract_number = d.contract_number
WHERE p.contract_number IS NULL OR p.paid IS NULL OR p.paid < p.ltoperiod
"""

CONTRACT_LEDGER_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, contract_number, report_date, payment_date, amount FROM payments
           WHERE lower(trim(payment_classification)) IN ('repayment', 'check', 'down payment', 'reversal')),
g AS (SELECT contract_number, report_date, count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS cash,
             min(payment_date) AS first_payment, max(payment_date) AS last_payment FROM t GROUP BY 1, 2)
SELECT contract_number, report_date, payments, cash,
       CAST(sum(cash) OVER (PARTITION BY contract_number ORDER BY report_date) AS DECIMAL(18,2)) AS running_cash,
       first_payment, last_payment
FROM g
"""

MONTHLY_COLLECTIONS_TREND_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, contract_number, report_date, payment_classification, channel, amount FROM payments)
SELECT report_date, upper(substr(trim(payment_classification), 1, 1)) || lower(substr(trim(payment_classification), 2)) AS classification,
       channel, count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount, count(DISTINCT contract_number) AS contracts
FROM t GROUP BY 1, 2, 3
"""

CUSTOMER_PAYMENT_PROFILE_SQL = f"""
WITH cl AS (SELECT DISTINCT contract_number, client_number FROM snapshots WHERE client_number IS NOT NULL),
t AS (SELECT DISTINCT transaction_id, contract_number, payment_date, amount, channel FROM payments WHERE {_QUAL}),
j AS (SELECT cl.client_number, t.* FROM t JOIN cl ON t.contract_number = cl.contract_number),
days AS (SELECT DISTINCT client_number, CAST(payment_date AS DATE) AS d FROM j),
gaps AS (SELECT client_number, date_diff('day', lag(d) OVER (PARTITION BY client_number ORDER BY d), d) AS gap FROM days),
med AS (SELECT client_number, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap_days FROM gaps GROUP BY 1)
SELECT j.client_number, count(DISTINCT contract_number) AS contracts, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(18,2)) AS cash,
       list_sort(list_distinct(list(channel) FILTER (WHERE channel IS NOT NULL))) AS channels,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment, any_value(med.median_gap_days) AS median_gap_days
FROM j LEFT JOIN med ON j.client_number = med.client_number
GROUP BY j.client_number
"""

DEFAULTER_WORKLIST_SQL_TAIL = """,
ap AS (SELECT contract_number, CASE WHEN paid >= ltoperiod THEN 0 ELSE raw - paid END AS owed_period, monthly_payment FROM pop),
o AS (SELECT contract_number, owed_period, CAST(owed_period * monthly_payment AS DECIMAL(18,2)) AS arrears_value
      FROM ap WHERE owed_period > 0 AND monthly_payment IS NOT NULL),
a AS (SELECT DISTINCT contract_number, current_agent_id FROM contracts
      WHERE lower(trim(tenure)) <> 'outright plan' AND created_date <= DATE '2025-03-31'),
r AS (SELECT a.current_agent_id, o.*, row_number() OVER (PARTITION BY a.current_agent_id
                                                      ORDER BY o.arrears_value DESC, o.contract_number) AS rk
      FROM o JOIN a ON o.contract_number = a.contract_number)
SELECT current_agent_id, CAST(rk AS INTEGER) AS rank, contract_number, owed_period, arrears_value FROM r WHERE rk <= 20
"""

EXPECTED_COLLECTIONS_SQL_TAIL = """,
f AS (SELECT DISTINCT contractNumber, new_anniversary_date FROM forgiven),
dd AS (SELECT pop.contract_number, pop.monthly_payment, pop.status,
  CASE WHEN f.contractNumber IS NOT NULL THEN
         f.new_anniversary_date + CAST(30 * floor(date_diff('day', f.new_anniversary_date, DATE '2025-03-31') / 30.0) AS INTEGER) + 30
       WHEN pop.paid = pop.ltoperiod THEN pop.lto_exit_date
       ELSE pop.created_date + CAST(30 * floor(date_diff('day', pop.created_date, DATE '2025-03-31') / 30.0) AS INTEGER) + 30
  END AS nxt
  FROM pop LEFT JOIN f ON pop.contract_number = f.contractNumber),
d AS (SELECT DISTINCT contract_number, customer_district FROM contracts)
SELECT d.customer_district, count(*) AS instalments, CAST(sum(dd.monthly_payment) AS DECIMAL(18,2)) AS amount_due
FROM dd LEFT JOIN d ON dd.contract_number = d.contract_number
WHERE dd.nxt > DATE '2025-03-31' AND dd.nxt <= DATE '2025-04-30'
  AND lower(trim(dd.status)) <> 'paidoff' AND dd.monthly_payment IS NOT NULL
GROUP BY d.customer_district
"""

STATUS_HISTORY_SQL = """
WITH st AS (SELECT contract_number, report_date, upper(trim(status)) AS status, upper(trim(new_active_status)) AS activity
            FROM snapshots
            QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1),
f AS (SELECT *, CASE WHEN (lag(status) OVER w IS NOT DISTINCT FROM status)
                      AND (lag(activity) OVER w IS NOT DISTINCT FROM activity)
                      AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS new_spell
      FROM st WINDOW w AS (PARTITION BY contract_number ORDER BY report_date)),
s AS (SELECT *, sum(new_spell) OVER (PARTITION BY contract_number ORDER BY report_date) AS spell FROM f),
g AS (SELECT contract_number, spell, min(report_date) AS valid_from, any_value(status) AS status,
             any_value(activity) AS activity FROM s GROUP BY 1, 2)
SELECT contract_number, valid_from, lead(valid_from) OVER (PARTITION BY contract_number ORDER BY valid_from) AS valid_to,
       status, activity, lead(valid_from) OVER (PARTITION BY contract_number ORDER BY valid_from) IS NULL AS is_current
FROM g
"""


def _with_population(tail: str) -> str:
    from leasebook.operators.schedule import STATE_SQL
    return STATE_SQL + tail


DEFAULTER_WORKLIST_SQL = _with_population(DEFAULTER_WORKLIST_SQL_TAIL)
EXPECTED_COLLECTIONS_NEXT_MONTH_SQL = _with_population(EXPECTED_COLLECTIONS_SQL_TAIL)
