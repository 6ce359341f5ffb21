"""Account snapshots that never arrived, rebuilt from those around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.functions import is_qualifying
from leasebook.sources import distinct_transactions, latest_state

K = "contract_number"
c = F.col


def _open_gaps(snapshots: DataFrame) -> DataFrame:
    """A row per contract and missing report date between two of its states, with these as ``earlier`` and ``later``."""
    dates = [day for (day,) in snapshots.select("report_date").distinct().collect()]  # a few a year
    states = latest_state(snapshots)
    whole = F.struct(*states.columns)
    around = states.select(K, whole.alias("earlier"), F.lead(whole).over(Window.partitionBy(K).orderBy("report_date")).alias("later"))
    missing = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"),
                       lambda day: (day > c("earlier.report_date")) & (day < c("later.report_date")))
    return around.select(K, "earlier", "later", F.explode(missing).alias("gap"))


def missing_snapshots(snapshots: DataFrame, payments: DataFrame) -> DataFrame:
    """The missing rows with all columns of ``snapshots``, and ``source``.

    Where the later state's last update is no later than the gap, nothing changed in between and the gap takes the
    later state (source ``after``).  Otherwise it takes the earlier one (``before``) and counts the instalments that
    cash covered since then.  Payments are summed per contract and day before they meet the gaps.
    """
    gaps = _open_gaps(snapshots).withColumn("source", F.when(F.to_date("later.last_status_update") <= c("gap"), "after").otherwise("before"))
    before = gaps.where("source = 'before'").select(K, "gap", c("earlier.report_date").alias("since"))
    daily = (distinct_transactions(payments.where(is_qualifying()), "transaction_id", K, "payment_date", "amount")
             .groupBy(K, F.to_date("payment_date").alias("day")).agg(F.sum("amount").alias("cash")))
    cash = (before.join(daily, K).where((c("day") > c("since")) & (c("day") <= c("gap"))).groupBy(K, "gap").agg(F.sum("cash").alias("cash")))
    covered = F.floor(F.try_divide("cash", "monthly_payment"))
    n = F.coalesce(F.greatest(F.when((c("ltoperiod") - c("paidperiod")) >= covered, covered)
                              .when((c("ltoperiod") - c("paidperiod")) < covered, c("ltoperiod") - c("paidperiod")), F.lit(0)), F.lit(0)).cast("int")
    state = F.when(c("source") == "after", c("later")).otherwise(c("earlier"))
    rows = gaps.join(cash, [K, "gap"], "left").select("gap", "source", "cash", state.alias("state")).select("gap", "source", "cash", "state.*")
    periods = F.when(c("source") == "before", n).otherwise(0)
    filled = rows.withColumn("_n", periods).withColumns({
        "report_date": c("gap"), "paidperiod": c("paidperiod") + c("_n"),
        "next_status_update": c("next_status_update") + F.make_dt_interval(c("_n") * 30)})
    return filled.withColumn("days_deficit", F.datediff("next_status_update", "gap")).select(*snapshots.columns, "source")


def snapshot_gap_fill(snapshots: DataFrame, payments: DataFrame, folder: str) -> DataFrame:
    """Write ``completed``, all snapshots and the missing ones, under ``folder`` and return what was filled in.  Reports read
    the completed table through ``Sources(..., paths={"snapshots": ...})``."""
    spark = snapshots.sparkSession
    rows = missing_snapshots(snapshots, payments)
    rows.write.parquet(f"{folder}/filled")
    filled = spark.read.schema(rows.schema).parquet(f"{folder}/filled")
    snapshots.unionByName(filled.drop("source")).write.parquet(f"{folder}/completed")
    return filled.select(K, "report_date", "source", "paidperiod", "next_status_update", "days_deficit", "new_active_status", "status")


SNAPSHOT_GAP_FILL_SQL = """
WITH st AS (SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1),
gaps AS (SELECT DISTINCT k.contract_number, d.report_date AS gap
         FROM (SELECT contract_number, min(report_date) AS a, max(report_date) AS b FROM st GROUP BY 1) AS k
         JOIN (SELECT DISTINCT report_date FROM snapshots) AS d ON d.report_date > k.a AND d.report_date < k.b
         ANTI JOIN st ON st.contract_number = k.contract_number AND st.report_date = d.report_date),
b AS (SELECT gap, st.* FROM gaps JOIN st ON st.contract_number = gaps.contract_number AND st.report_date < gap
      QUALIFY row_number() OVER (PARTITION BY gaps.contract_number, gap ORDER BY st.report_date DESC) = 1),
a AS (SELECT gap, st.* FROM gaps JOIN st ON st.contract_number = gaps.contract_number AND st.report_date > gap
      QUALIFY row_number() OVER (PARTITION BY gaps.contract_number, gap ORDER BY st.report_date) = 1),
t AS (SELECT DISTINCT transaction_id, contract_number, payment_date, amount FROM payments
      WHERE lower(trim(payment_classification)) IN ('repayment', 'check')),
p AS (SELECT b.*, greatest(0, least(ltoperiod - paidperiod, CAST(floor(CAST((SELECT sum(amount) FROM t WHERE t.contract_number = b.contract_number
          AND CAST(payment_date AS DATE) > b.report_date AND CAST(payment_date AS DATE) <= gap) AS DOUBLE) / nullif(monthly_payment, 0)) AS INTEGER))) AS n0 FROM b),
q AS (SELECT *, CASE WHEN ltoperiod IS NULL OR paidperiod IS NULL OR monthly_payment IS NULL OR monthly_payment = 0
                          OR NOT EXISTS (SELECT 1 FROM t WHERE t.contract_number = p.contract_number AND amount IS NOT NULL
                                         AND CAST(payment_date AS DATE) > p.report_date AND CAST(payment_date AS DATE) <= gap) THEN 0 ELSE n0 END AS n FROM p),
r AS (SELECT a.contract_number, a.gap AS report_date, 'after' AS source, a.paidperiod, a.next_status_update, a.new_active_status, a.status
      FROM a WHERE CAST(a.last_status_update AS DATE) <= a.gap
      UNION ALL
      SELECT q.contract_number, q.gap, 'before', q.paidperiod + n, q.next_status_update + to_days(CAST(30 * n AS INTEGER)), q.new_active_status, q.status
      FROM q JOIN a ON a.contract_number = q.contract_number AND a.gap = q.gap WHERE coalesce(CAST(a.last_status_update AS DATE) > a.gap, true))
SELECT contract_number, report_date, source, CAST(paidperiod AS INTEGER) AS paidperiod, next_status_update,
       CAST(CAST(next_status_update AS DATE) - report_date AS INTEGER) AS days_deficit, new_active_status, status FROM r
"""
