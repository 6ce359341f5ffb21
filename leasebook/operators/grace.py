"""The five-day grace window after month end: capture, merge and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import LEASE_TO_OWN, OWNER, Calendar
from leasebook.functions import day_after, is_qualifying, periods_paid
from leasebook.operators.population import report_population
from leasebook.sources import distinct_transactions, latest_state

K = "contract_number"
c = F.col


def grace_capture(payments: DataFrame, snapshots: DataFrame, cal: Calendar) -> DataFrame:
    """Contracts paying in the window (M, G]: the first payment day in it and
    the periods paid in the state at G.  A contract with no state at G has no
    row.  Only ``payment_date`` places a payment in the window."""
    ts = c("payment_date")
    window = (ts >= day_after(cal.month_end)) & (ts < day_after(cal.grace_end))
    first = (distinct_transactions(payments.where(is_qualifying() & window), K, "payment_date")
             .groupBy(K).agg(F.to_date(F.min("payment_date")).alias("payment_date")))
    at_g = latest_state(snapshots, cal.grace_end, ["tenure", "status", "ltoperiod", "paidperiod"]).select(K, periods_paid().alias("paidperiod"))
    return first.join(at_g, K).select(K, "paidperiod", "payment_date")


def grace_rows(grace: DataFrame) -> DataFrame:
    """The grace table with exact repeats removed, renamed for the merge."""
    return grace.select(K, c("paidperiod").alias("grace_paidperiod"), c("payment_date").alias("payment_date_ii")).distinct()


def merged_periods(variant: str = "cte"):
    """``paidperiod_ii``: the larger of month-end and grace periods paid.

    ``cte`` keeps the month-end value when the grace value is missing;
    ``staged`` yields the grace value, NULL included, unless the month-end
    value is larger.  Neither equals ``greatest``, which skips NULLs.
    """
    g, paid = c("grace_paidperiod"), c("paidperiod")
    if variant == "cte":
        return F.when(g.isNotNull() & (g > paid), g).otherwise(paid)
    if variant == "staged":
        return F.when(paid > g, paid).otherwise(g)
    raise ValueError(f"unknown variant {variant!r}")


def grace_merge(snapshots: DataFrame, contracts: DataFrame, grace: DataFrame, cal: Calendar,
                variant: str = "cte") -> DataFrame:
    """Per reported contract and distinct grace row: periods paid after grace
    and ownership."""
    pop = report_population(snapshots, contracts, cal).select(K, periods_paid().alias("paidperiod"), "ltoperiod")
    df = pop.join(grace_rows(grace), K, "left").withColumn("paidperiod_ii", merged_periods(variant))
    return df.select(K, "paidperiod", "grace_paidperiod", "paidperiod_ii", "payment_date_ii",
                     F.when(c("paidperiod_ii") >= c("ltoperiod"), OWNER).otherwise(LEASE_TO_OWN).alias("own_status"))


def ageing_variant_diff(snapshots: DataFrame, contracts: DataFrame, grace: DataFrame, cal: Calendar) -> DataFrame:
    """Reported contracts where the two merge rules disagree on periods paid
    after grace or on ownership."""
    pop = report_population(snapshots, contracts, cal).select(K, periods_paid().alias("paid"), "ltoperiod")
    g = grace.select(K, c("paidperiod").alias("grace_paidperiod")).distinct()
    df = (pop.join(g, K, "left")
          .withColumn("cte_paidperiod_ii", F.when(c("grace_paidperiod") > c("paid"), c("grace_paidperiod")).otherwise(c("paid")))
          .withColumn("staged_paidperiod_ii", F.when(c("paid") > c("grace_paidperiod"), c("paid")).otherwise(c("grace_paidperiod"))))
    return (df.where(~c("cte_paidperiod_ii").eqNullSafe(c("staged_paidperiod_ii")))
            .select(K, "paid", "grace_paidperiod", "cte_paidperiod_ii", "staged_paidperiod_ii",
                    F.coalesce(c("cte_paidperiod_ii") >= c("ltoperiod"), F.lit(False)).alias("owner_cte"),
                    F.coalesce(c("staged_paidperiod_ii") >= c("ltoperiod"), F.lit(False)).alias("owner_staged")))


def grace_reconciliation(grace: DataFrame, built: DataFrame) -> DataFrame:
    """Contract-by-contract comparison of a given grace table with one rebuilt
    from payments and snapshots."""
    given = grace.groupBy(K).agg(F.max("paidperiod").alias("given_paidperiod"),
                                 F.min("payment_date").alias("given_payment_date"))
    b = built.select(K, c("paidperiod").alias("built_paidperiod"), c("payment_date").alias("built_payment_date"),
                     F.lit(True).alias("_b"))
    j = given.withColumn("_g", F.lit(True)).join(b, K, "full")
    outcome = (F.when(c("_b").isNull(), "only_given").when(c("_g").isNull(), "only_built")
               .when(c("given_paidperiod").eqNullSafe(c("built_paidperiod"))
                     & c("given_payment_date").eqNullSafe(c("built_payment_date")), "agree")
               .otherwise("differ"))
    return j.select(K, "given_paidperiod", "given_payment_date", "built_paidperiod", "built_payment_date",
                    outcome.alias("outcome"))


GRACE_CAPTURE_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, contract_number, payment_date FROM payments
           WHERE lower(trim(payment_classification)) IN ('repayment', 'check')
             AND payment_date >= TIMESTAMP '2025-04-01 00:00:00' AND payment_date < TIMESTAMP '2025-04-06 00:00:00'),
f AS (SELECT contract_number, CAST(min(payment_date) AS DATE) AS payment_date FROM t GROUP BY contract_number),
g AS (SELECT contract_number,
             CASE WHEN lower(trim(tenure)) <> 'outright plan' AND lower(trim(status)) = 'paidoff'
                  THEN ltoperiod ELSE paidperiod END AS paidperiod
      FROM snapshots WHERE report_date = DATE '2025-04-05'
      QUALIFY row_number() OVER (PARTITION BY contract_number ORDER BY loaded_at DESC) = 1)
SELECT f.contract_number, g.paidperiod, f.payment_date FROM f JOIN g ON f.contract_number = g.contract_number
"""

GRACE_MERGE_SQL_TAIL = """,
gr AS (SELECT DISTINCT contract_number, paidperiod, payment_date FROM grace)
SELECT pop.contract_number, pop.paid AS paidperiod, gr.paidperiod AS grace_paidperiod,
       CASE WHEN gr.paidperiod IS NOT NULL AND gr.paidperiod > pop.paid THEN gr.paidperiod ELSE pop.paid END AS paidperiod_ii,
       gr.payment_date AS payment_date_ii,
       CASE WHEN (CASE WHEN gr.paidperiod IS NOT NULL AND gr.paidperiod > pop.paid THEN gr.paidperiod ELSE pop.paid END)
                 >= pop.ltoperiod THEN 'Owner' ELSE 'LTO' END AS own_status
FROM pop LEFT JOIN gr ON pop.contract_number = gr.contract_number
"""

VARIANT_DIFF_SQL_TAIL = """,
gr AS (SELECT DISTINCT contract_number, paidperiod FROM grace),
v AS (SELECT pop.contract_number, pop.paid, pop.ltoperiod, gr.paidperiod AS g,
             CASE WHEN gr.paidperiod > pop.paid THEN gr.paidperiod ELSE pop.paid END AS cte,
             CASE WHEN pop.paid > gr.paidperiod THEN pop.paid ELSE gr.paidperiod END AS staged
      FROM pop LEFT JOIN gr ON pop.contract_number = gr.contract_number)
SELECT contract_number, paid, g AS grace_paidperiod, cte AS cte_paidperiod_ii, staged AS staged_paidperiod_ii,
       coalesce(cte >= ltoperiod, false) AS owner_cte, coalesce(staged >= ltoperiod, false) AS owner_staged
FROM v WHERE cte IS DISTINCT FROM staged
"""

GRACE_RECONCILIATION_SQL = GRACE_CAPTURE_SQL.replace(
    "SELECT f.contract_number, g.paidperiod, f.payment_date FROM f JOIN g ON f.contract_number = g.contract_number",
    """, built AS (SELECT f.contract_number, g.paidperiod, f.payment_date FROM f JOIN g ON f.contract_number = g.contract_number),
given AS (SELECT contract_number, max(paidperiod) AS paidperiod, min(payment_date) AS payment_date FROM grace GROUP BY contract_number)
SELECT coalesce(given.contract_number, built.contract_number) AS contract_number,
       given.paidperiod AS given_paidperiod, given.payment_date AS given_payment_date,
       built.paidperiod AS built_paidperiod, built.payment_date AS built_payment_date,
       CASE WHEN built.contract_number IS NULL THEN 'only_given'
            WHEN given.contract_number IS NULL THEN 'only_built'
            WHEN given.paidperiod IS NOT DISTINCT FROM built.paidperiod
             AND given.payment_date IS NOT DISTINCT FROM built.payment_date THEN 'agree'
            ELSE 'differ' END AS outcome
FROM given FULL OUTER JOIN built ON given.contract_number = built.contract_number""")


def _with_population(tail: str) -> str:
    from leasebook.operators.schedule import STATE_SQL
    return STATE_SQL + tail


GRACE_MERGE_SQL = _with_population(GRACE_MERGE_SQL_TAIL)
VARIANT_DIFF_SQL = _with_population(VARIANT_DIFF_SQL_TAIL)
