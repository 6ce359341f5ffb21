"""Who is reported: the active cohort, the financed contract master and their join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import ACTIVE, LOST, OUTRIGHT, Calendar
from leasebook.functions import cycles_elapsed, label_is, label_is_not, periods_paid
from leasebook.sources.state import states_on

K = "contract_number"

COHORT_COLUMNS = ["contract_number", "client_number", "created_date", "system_id",
                  "full_initial_payment", "monthly_payment", "upfront_days"]
PROFILE_SOURCE_COLUMNS = ["contract_number", "current_tm", "current_agent_id", "first_name",
                          "last_name", "customer_state", "customer_district", "agent_district"]


def financed_master(contracts: DataFrame, created_by) -> DataFrame:
    """Master rows of financed (not outright) contracts created on or before
    ``created_by``.  A NULL tenure or start date fails the test."""
    return contracts.where(label_is_not("tenure", OUTRIGHT) & (F.col("created_date") <= F.lit(created_by)))


def active_cohort(snapshots: DataFrame, cal: Calendar) -> DataFrame:
    """Raw snapshot rows at M not Lost whose contract was Active at P, with the
    uncapped number of instalments due by M.  One row per distinct value set."""
    cur = snapshots.where((F.col("report_date") == F.lit(cal.month_end)) & label_is_not("new_active_status", LOST))
    prior = (snapshots.where((F.col("report_date") == F.lit(cal.previous_end)) & label_is("new_active_status", ACTIVE))
             .select(K))
    return (cur.join(prior, K, "left_semi")
            .select(K, "client_number", F.col("created_date").alias("entry_date"), "system_id",
                    "full_initial_payment", "monthly_payment", "upfront_days",
                    (cycles_elapsed("created_date", cal.month_end, cal.cycle_days) + 1).alias("expected_paidperiod"))
            .distinct())


def contract_profile(contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Financed contracts created by M with customer name, agent and territory.
    A contract reassigned to another agent keeps one row per agent."""
    return (financed_master(contracts, cal.month_end)
            .select(K, F.col("current_tm").alias("tm_name"), "current_agent_id",
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
                    "customer_state", "customer_district", "agent_district")
            .distinct())


def eligible_contracts(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """Contracts on both sides of the report's population join, with the rows
    each side contributes and so the rows the contract has in the report."""
    cur = snapshots.where((F.col("report_date") == F.lit(cal.month_end)) & label_is_not("new_active_status", LOST))
    prior = (snapshots.where((F.col("report_date") == F.lit(cal.previous_end)) & label_is("new_active_status", ACTIVE))
             .select(K))
    cohort = (cur.join(prior, K, "left_semi").select(*COHORT_COLUMNS).distinct()
              .groupBy(K).agg(F.count(F.lit(1)).alias("cohort_rows")))
    profile = (financed_master(contracts, cal.month_end).select(*PROFILE_SOURCE_COLUMNS).distinct()
               .groupBy(K).agg(F.count(F.lit(1)).alias("profile_rows")))
    return (cohort.join(profile, K)
            .select(K, "cohort_rows", "profile_rows", (F.col("cohort_rows") * F.col("profile_rows")).alias("report_rows")))


def report_population(snapshots: DataFrame, contracts: DataFrame, cal: Calendar,
                      require_master: bool = True) -> DataFrame:
    """State at M of every contract the report covers, one row per contract.

    The contract must not be Lost in its state at M, must be Active in its
    state at P and must have a financed master row created by M.  Adds
    ``previous_paidperiod`` from the state at P.  Both states come from one
    scan and one grouping by contract, so the result is hash-partitioned by
    contract for the joins that follow.  Callers that inner-join the master
    themselves pass ``require_master=False``.
    """
    prior_cols = ["new_active_status", "tenure", "status", "ltoperiod", "paidperiod"]
    st = states_on(snapshots, {"_m": cal.month_end, "_p": cal.previous_end}, {"_p": prior_cols})
    m_cols = [n for n in snapshots.columns if n not in (K, "report_date", "loaded_at")]
    prev = periods_paid("_p.tenure", "_p.status", "_p.ltoperiod", "_p.paidperiod")
    pop = (st.where(label_is_not("_m.new_active_status", LOST) & label_is("_p.new_active_status", ACTIVE))
           .select(K, F.lit(cal.month_end).alias("report_date"), *[F.col(f"_m.{n}").alias(n) for n in m_cols],
                   F.col("_m.loaded_at").alias("loaded_at"), prev.alias("previous_paidperiod")))
    if not require_master:
        return pop
    return pop.join(financed_master(contracts, cal.month_end).select(K), K, "left_semi")


def exclusion_audit(snapshots: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """For every contract with a snapshot at M, the first reason it stays out
    of the report, or ``included``."""
    at = (snapshots.where(F.col("report_date").isin(F.lit(cal.month_end), F.lit(cal.previous_end)))
          .groupBy(K)
          .agg(F.count(F.when(F.col("report_date") == F.lit(cal.month_end), 1)).alias("m_rows"),
               F.count(F.when(F.col("report_date") == F.lit(cal.previous_end), 1)).alias("p_rows"),
               F.max(F.when((F.col("report_date") == F.lit(cal.month_end))
                            & label_is_not("new_active_status", LOST), 1)).alias("m_ok"),
               F.max(F.when((F.col("report_date") == F.lit(cal.previous_end))
                            & label_is("new_active_status", ACTIVE), 1)).alias("p_ok"))
          .where(F.col("m_rows") > 0))
    financed = label_is_not("tenure", OUTRIGHT)
    master = (contracts.groupBy(K)
              .agg(F.max(F.when(financed, 1)).alias("financed"),
                   F.max(F.when(financed & (F.col("created_date") <= F.lit(cal.month_end)), 1)).alias("created_ok"),
                   F.lit(1).alias("has_master")))
    j = at.join(master, K, "left")
    reason = (F.when(F.col("m_ok").isNull(), "lost_at_month_end")
              .when(F.col("p_ok").isNull(), "not_active_before")
              .when(F.col("has_master").isNull(), "no_master")
              .when(F.col("financed").isNull(), "outright_or_unknown_tenure")
              .when(F.col("created_ok").isNull(), "created_after_month_end")
              .otherwise("included"))
    return j.select(K, reason.alias("reason"), "m_rows", "p_rows")


ACTIVE_COHORT_SQL = """
SELECT DISTINCT a.contract_number, a.client_number, a.created_date AS entry_date, a.system_id,
       a.full_initial_payment, a.monthly_payment, a.upfront_days,
       CAST(floor(date_diff('day', a.created_date, DATE '2025-03-31') / 30.0) AS INTEGER) + 1 AS expected_paidperiod
FROM snapshots a
WHERE a.report_date = DATE '2025-03-31'
  AND lower(trim(a.new_active_status)) <> 'lost'
  AND a.contract_number IN (SELECT b.contract_number FROM snapshots b
                            WHERE b.report_date = DATE '2025-02-28' AND lower(trim(b.new_active_status)) = 'active')
"""

CONTRACT_PROFILE_SQL = """
SELECT DISTINCT contract_number, current_tm AS tm_name, current_agent_id,
       first_name || ' ' || last_name AS customer_name, customer_state, customer_district, agent_district
FROM contracts
WHERE lower(trim(tenure)) <> 'outright plan' AND created_date <= DATE '2025-03-31'
"""

ELIGIBLE_CONTRACTS_SQL = """
WITH cohort AS (
  SELECT contract_number, count(*) AS cohort_rows FROM (
    SELECT DISTINCT a.contract_number, a.client_number, a.created_date, a.system_id,
           a.full_initial_payment, a.monthly_payment, a.upfront_days
    FROM snapshots a
    WHERE a.report_date = DATE '2025-03-31' AND lower(trim(a.new_active_status)) <> 'lost'
      AND EXISTS (SELECT 1 FROM snapshots b WHERE b.contract_number = a.contract_number
                  AND b.report_date = DATE '2025-02-28' AND lower(trim(b.new_active_status)) = 'active')
  ) GROUP BY contract_number),
profile AS (
  SELECT contract_number, count(*) AS profile_rows FROM (
    SELECT DISTINCT contract_number, current_tm, current_agent_id, first_name, last_name,
           customer_state, customer_district, agent_district
    FROM contracts WHERE lower(trim(tenure)) <> 'outright plan' AND created_date <= DATE '2025-03-31'
  ) GROUP BY contract_number)
SELECT c.contract_number, c.cohort_rows, p.profile_rows, c.cohort_rows * p.profile_rows AS report_rows
FROM cohort c JOIN profile p ON c.contract_number = p.contract_number
"""

EXCLUSION_AUDIT_SQL = """
WITH m AS (
  SELECT contract_number,
         count(*) FILTER (WHERE report_date = DATE '2025-03-31') AS m_rows,
         count(*) FILTER (WHERE report_date = DATE '2025-02-28') AS p_rows,
         bool_or(report_date = DATE '2025-03-31' AND coalesce(lower(trim(new_active_status)) <> 'lost', false)) AS m_ok,
         bool_or(report_date = DATE '2025-02-28' AND coalesce(lower(trim(new_active_status)) = 'active', false)) AS p_ok
  FROM snapshots WHERE report_date IN (DATE '2025-03-31', DATE '2025-02-28')
  GROUP BY contract_number HAVING count(*) FILTER (WHERE report_date = DATE '2025-03-31') > 0),
c AS (
  SELECT contract_number,
         bool_or(coalesce(lower(trim(tenure)) <> 'outright plan', false)) AS fin,
         bool_or(coalesce(lower(trim(tenure)) <> 'outright plan' AND created_date <= DATE '2025-03-31', false)) AS cr
  FROM contracts GROUP BY contract_number)
SELECT m.contract_number,
       CASE WHEN NOT m.m_ok THEN 'lost_at_month_end'
            WHEN NOT m.p_ok THEN 'not_active_before'
            WHEN c.contract_number IS NULL THEN 'no_master'
            WHEN NOT c.fin THEN 'outright_or_unknown_tenure'
            WHEN NOT c.cr THEN 'created_after_month_end'
            ELSE 'included' END AS reason,
       m.m_rows, m.p_rows
FROM m LEFT JOIN c ON m.contract_number = c.contract_number
"""
