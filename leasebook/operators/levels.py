"""Changes of level in daily collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import Calendar
from leasebook.functions import day_after, is_qualifying
from leasebook.sources import distinct_transactions

K = "contract_number"
AGENT = "current_agent_id"
c = F.col


def agent_level_shifts(payments: DataFrame, contracts: DataFrame, cal: Calendar) -> DataFrame:
    """The day on which each agent's daily collections changed level, with the mean before and from then on.

    The change lies where the running total is furthest from a straight line.  Between two days with payments that
    distance peaks at either end, so days without any need no rows.  Distances are compared as whole cents.  Sums
    per contract and day are made before agents join, so a contract with very many payments weighs no more than others.
    """
    cents = F.round(c("amount") * 100).cast("long")
    counted = payments.where(is_qualifying() & c("amount").isNotNull() & (c("payment_date") < day_after(cal.month_end)))
    daily = (distinct_transactions(counted, "transaction_id", K, "payment_date", "amount")
             .groupBy(K, F.to_date("payment_date").alias("day")).agg(F.sum(cents).alias("cents")))
    agents = contracts.where(c(AGENT).isNotNull()).select(K, AGENT).distinct()
    series = daily.join(agents, K).groupBy(AGENT, "day").agg(F.sum("cents").alias("cents"))

    every, in_order = Window.partitionBy(AGENT), Window.partitionBy(AGENT).orderBy("day")
    first, days = F.min("day").over(every), F.datediff(F.max("day").over(every), F.min("day").over(every)) + 1
    points = series.select(
        AGENT, "cents", days.alias("n"), F.sum("cents").over(every).alias("total"), F.sum("cents").over(in_order).alias("so_far"),
        first.alias("first"), (F.datediff("day", first) + 1).alias("k"), (F.datediff(F.lead("day").over(in_order), first)).alias("before_next"))
    distance = F.abs(c("n") * c("so_far").cast("decimal(28,0)") - c("at") * c("total").cast("decimal(28,0)"))
    ends = (points.select(AGENT, "first", "n", "total", "so_far", F.explode(F.array("k", "before_next")).alias("at")).where("at < n")
            .groupBy(AGENT, "first", "n", "total")
            .agg(F.max(F.struct(distance.alias("distance"), (-c("at")).alias("less_k"), "so_far")).alias("change")))
    mean = c("total") / c("n")
    spread = points.groupBy(AGENT).agg(
        F.sum(F.pow(c("cents") - mean, 2)).alias("squares"), F.count(F.lit(1)).alias("paid_days"),
        F.min("cents").alias("least"), F.max("cents").alias("most"), F.max(mean).alias("mean"), F.max("n").alias("all_days"))
    varies = (c("least") < c("most")) | ((c("paid_days") < c("all_days")) & (c("most") != 0))
    deviation = F.sqrt((c("squares") + (c("all_days") - c("paid_days")) * F.pow("mean", F.lit(2))) / c("all_days"))
    k = -c("change.less_k")
    return (ends.join(spread.where(varies), AGENT).select(
        AGENT, F.date_add("first", k).alias("changed_on"), (c("change.so_far") / k / 100).alias("before"),
        ((c("total") - c("change.so_far")) / (c("n") - k) / 100).alias("after"),
        (c("change.distance").cast("double") / c("n") / (F.sqrt("n") * deviation)).alias("score")))


AGENT_LEVEL_SHIFTS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, contract_number, CAST(payment_date AS DATE) AS day, CAST(amount * 100 AS HUGEINT) AS cents
           FROM payments WHERE lower(trim(payment_classification)) IN ('repayment', 'check') AND amount IS NOT NULL
                           AND payment_date < DATE '2025-04-01'),
a AS (SELECT DISTINCT contract_number, current_agent_id FROM contracts WHERE current_agent_id IS NOT NULL),
paid AS (SELECT current_agent_id, day, sum(cents) AS cents FROM t JOIN a USING (contract_number) GROUP BY 1, 2),
every AS (SELECT current_agent_id, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM paid GROUP BY 1),
s AS (SELECT current_agent_id, day, CAST(coalesce(cents, 0) AS HUGEINT) AS x FROM every LEFT JOIN paid USING (current_agent_id, day)),
r AS (SELECT *, row_number() OVER o AS k, CAST(sum(x) OVER o AS HUGEINT) AS sk, count(*) OVER w AS n, CAST(sum(x) OVER w AS HUGEINT) AS total,
             stddev_pop(CAST(x AS DOUBLE)) OVER w AS sd, min(x) OVER w AS lo, max(x) OVER w AS hi
      FROM s WINDOW w AS (PARTITION BY current_agent_id), o AS (PARTITION BY current_agent_id ORDER BY day))
SELECT current_agent_id, day + 1 AS changed_on, sk / k / 100 AS before, (total - sk) / (n - k) / 100 AS after,
       abs(n * sk - k * total) / n / (sqrt(n) * sd) AS score
FROM r WHERE k < n AND lo < hi
QUALIFY row_number() OVER (PARTITION BY current_agent_id ORDER BY abs(n * sk - k * total) DESC, k) = 1
"""
