"""How long contracts stay out of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import OUTRIGHT, PAIDOFF, Calendar
from leasebook.functions import label_is_not
from leasebook.sources import latest_state

K = "contract_number"
c = F.col


def default_free_curve(snapshots: DataFrame, cal: Calendar, deficit_days: int = 30) -> DataFrame:
    """Share of financed contracts not yet in default, by term and months since their start.

    A contract counts at each age at which it was watched: after the first age it was seen at, up to its first
    default or the last age it was seen at.  So contracts that still run, or were first seen late, weigh only where
    something is known of them.  The product over ages is the Kaplan-Meier estimate.  Contracts are counted by first
    and last age before the ages between are spelled out.
    """
    months = lambda day: F.year(day) * 12 + F.month(day)
    is_default = (c("days_deficit") < -deficit_days) & label_is_not("status", PAIDOFF)
    up_to_m = snapshots.where((c("report_date") <= F.lit(cal.month_end)) & (c("report_date") == F.last_day("report_date")))
    states = latest_state(up_to_m, columns=["created_date", "tenure", "status", "ltoperiod", "days_deficit"])
    spans = (states.where(label_is_not("tenure", OUTRIGHT) & c("created_date").isNotNull())
             .withColumn("age", months("report_date") - months("created_date")).groupBy(K)
             .agg(F.max_by("ltoperiod", "report_date").alias("ltoperiod"), F.min("age").alias("seen"), F.max("age").alias("last"),
                  F.min(F.when(is_default, c("age"))).alias("default"))
             .groupBy("ltoperiod", "seen", "default", F.coalesce("default", "last").alias("end")).agg(F.count(F.lit(1)).alias("contracts"))
             .where("seen < end"))
    ages = spans.select("ltoperiod", "contracts", "default", F.explode(F.sequence(c("seen") + 1, "end")).alias("age"))
    by_age = ages.groupBy("ltoperiod", "age").agg(
        F.sum("contracts").alias("at_risk"),
        F.coalesce(F.sum(F.when(c("default") == c("age"), c("contracts"))), F.lit(0)).alias("defaults"))
    so_far = Window.partitionBy("ltoperiod").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return by_age.withColumn("default_free_share", F.product(1 - c("defaults") / c("at_risk")).over(so_far))


DEFAULT_FREE_CURVE_SQL = """
WITH st AS (SELECT * FROM snapshots WHERE report_date <= DATE '2025-03-31' AND report_date = last_day(report_date)
            QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1),
aged AS (SELECT *, date_diff('month', created_date, report_date) AS age,
                coalesce(days_deficit < -30 AND lower(trim(status)) <> 'paidoff', false) AS bad
         FROM st WHERE lower(trim(tenure)) <> 'outright plan' AND created_date IS NOT NULL),
k AS (SELECT contract_number, arg_max(struct_pack(t := ltoperiod), report_date).t AS ltoperiod, min(age) AS seen, max(age) AS last_age,
             min(age) FILTER (bad) AS failed FROM aged GROUP BY 1),
n AS (SELECT ltoperiod, g.age, count(*) AS at_risk, count(*) FILTER (failed = g.age) AS defaults
      FROM k, range(0, 1000) AS g(age) WHERE g.age > seen AND g.age <= coalesce(failed, last_age) GROUP BY 1, 2)
SELECT ltoperiod, CAST(age AS INTEGER) AS age, at_risk, defaults,
       (SELECT product(1 - p.defaults / p.at_risk) FROM n AS p WHERE p.ltoperiod IS NOT DISTINCT FROM n.ltoperiod AND p.age <= n.age) AS default_free_share
FROM n
"""
