"""The month's payment facts per financed contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import Calendar
from leasebook.functions import is_qualifying
from leasebook.operators.population import financed_master
from leasebook.sources import distinct_transactions

K = "contract_number"


def contract_month_facts(payments: DataFrame) -> DataFrame:
    """Per contract, recorded contract start and month bucket: the number of
    distinct qualifying transactions, their cash (NULL when every amount is
    NULL) and the first and last payment day.

    The table is additive by month, so a deployment can keep it and append
    each new month instead of re-reading the whole payment history; the
    payment summary of any month is an exact aggregate of it.
    """
    txns = distinct_transactions(payments.where(is_qualifying()),
                                 "transaction_id", K, "created_date", "report_date", "payment_date", "amount")
    day = F.to_date("payment_date")
    return (txns.groupBy(K, "created_date", "report_date")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("cash"),
                 F.min(day).alias("first_day"), F.max(day).alias("last_day")))


def payment_summary(payments: DataFrame, contracts: DataFrame, cal: Calendar,
                    month_facts: DataFrame | None = None) -> DataFrame:
    """Per financed contract created by P and recorded contract start: latest
    payment day booked by P and by M, first day booked at M, the cash and
    count booked at M.

    Only ``report_date`` selects the month.  The two "latest" columns look
    back without limit, so the history cannot be pruned to one month; it is
    first reduced to ``contract_month_facts`` (pass a stored copy as
    ``month_facts``), with map-side partial aggregation, so a contract with a
    very large share of the rows costs one row per task in the shuffle.
    """
    facts = month_facts if month_facts is not None else contract_month_facts(payments)
    ids = financed_master(contracts, cal.previous_end).select(K)
    at_m = F.col("report_date") == F.lit(cal.month_end)
    return (facts.join(ids, K, "left_semi").groupBy(K, "created_date")
            .agg(F.max(F.when(F.col("report_date") <= F.lit(cal.previous_end), F.col("last_day"))).alias("previous_payment_date"),
                 F.max(F.when(F.col("report_date") <= F.lit(cal.month_end), F.col("last_day"))).alias("last_payment_date"),
                 F.min(F.when(at_m, F.col("first_day"))).alias("min_payment_date"),
                 F.sum(F.when(at_m, F.col("cash"))).cast("decimal(18,2)").alias("total_charged_amount"),
                 F.coalesce(F.sum(F.when(at_m, F.col("payments"))), F.lit(0)).alias("payment_count")))


PAYMENT_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, contract_number, created_date, report_date, payment_date, amount
           FROM payments WHERE lower(trim(payment_classification)) IN ('repayment', 'check')),
ids AS (SELECT DISTINCT contract_number FROM contracts
        WHERE lower(trim(tenure)) <> 'outright plan' AND created_date <= DATE '2025-02-28')
SELECT contract_number, created_date,
       max(CAST(payment_date AS DATE)) FILTER (WHERE report_date <= DATE '2025-02-28') AS previous_payment_date,
       max(CAST(payment_date AS DATE)) FILTER (WHERE report_date <= DATE '2025-03-31') AS last_payment_date,
       min(CAST(payment_date AS DATE)) FILTER (WHERE report_date = DATE '2025-03-31') AS min_payment_date,
       CAST(sum(amount) FILTER (WHERE report_date = DATE '2025-03-31') AS DECIMAL(18,2)) AS total_charged_amount,
       count(*) FILTER (WHERE report_date = DATE '2025-03-31') AS payment_count
FROM t WHERE contract_number IN (SELECT contract_number FROM ids)
GROUP BY contract_number, created_date
"""
