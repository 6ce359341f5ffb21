"""Money and devices that come back: repossessed contracts and reversed payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import REPOSSESSED, REVERSAL
from leasebook.functions import is_qualifying, label_is, label_is_not, money
from leasebook.sources import distinct_transactions, latest_state

K = "contract_number"
c = F.col


def repossession_outcomes(snapshots: DataFrame, payments: DataFrame) -> DataFrame:
    """Per contract ever repossessed, counted from its first repossession: the
    balance left, the qualifying cash still collected, when the customer got
    the device back and which contract got it next.

    Cash is summed per contract and day before it meets the repossessions, so
    a contract with very many payments brings one row a day to the join.
    """
    states = latest_state(snapshots, columns=["status", "system_id", "ltoperiod", "paidperiod", "monthly_payment"])
    left = F.when(c("ltoperiod") > c("paidperiod"), c("ltoperiod") - c("paidperiod")).when(c("ltoperiod") <= c("paidperiod"), 0)
    lost = (states.where(label_is("status", REPOSSESSED))
            .groupBy(K).agg(F.min_by(F.struct(c("report_date").alias("repossessed_on"), "system_id",
                                              money(left * c("monthly_payment")).alias("balance")), "report_date").alias("_first"))
            .select(K, "_first.*"))
    since = lost.select(K, "repossessed_on")

    recovered = (states.where(label_is_not("status", REPOSSESSED)).select(K, "report_date").join(since, K)
                 .where(c("report_date") > c("repossessed_on")).groupBy(K).agg(F.min("report_date").alias("recovered_on")))
    daily = (distinct_transactions(payments.where(is_qualifying()), "transaction_id", K, "payment_date", "amount")
             .groupBy(K, F.to_date("payment_date").alias("_day")).agg(F.sum("amount").alias("_cash")))
    cash = (daily.join(since, K).where(c("_day") > c("repossessed_on"))
            .groupBy(K).agg(money(F.sum("_cash")).alias("cash_after")))
    holders = (snapshots.where(c("system_id").isNotNull()).groupBy("system_id", c(K).alias("_holder"))
               .agg(F.min("report_date").alias("_from")))
    # Of the contracts that got a device on the same date, the first by number can be the next holder, or the second
    # if the first is the repossessed one.  So a device number shared by very many contracts brings two rows a date.
    by_number = F.row_number().over(Window.partitionBy("system_id", "_from").orderBy("_holder"))
    holders = holders.withColumn("_place", by_number).where("_place <= 2")
    reissued = (lost.select(K, "repossessed_on", "system_id").join(holders, "system_id")
                .where((c("_holder") != c(K)) & (c("_from") > c("repossessed_on")))
                .groupBy(K).agg(F.min(F.struct("_from", "_holder")).alias("_next")))
    return (lost.join(cash, K, "left").join(recovered, K, "left").join(reissued, K, "left")
            .select(K, "repossessed_on", "system_id", "balance",
                    money(F.coalesce("cash_after", F.lit(0))).alias("cash_after"), "recovered_on",
                    c("_next._holder").alias("reissued_to"), c("_next._from").alias("reissued_on")))


def reversal_matching(payments: DataFrame) -> DataFrame:
    """Match each reversal to the payment it takes back: the contract's latest
    earlier payment of the same amount that no earlier reversal took.

    In time order, payments of one contract and amount open brackets and
    reversals close them.  A running sum gives each bracket's depth, and a
    reversal's payment is the row before it at the same depth.  Only amounts
    that were ever reversed on a contract are sorted, and these day by day:
    sums of the days before come from one row per day, so a contract with very
    many equal payments is not ordered by one task.
    """
    reversal = F.coalesce(label_is("payment_classification", REVERSAL), F.lit(False))
    rows = payments.withColumns({"_reversal": reversal, "_size": F.abs("amount")}).where(
        F.when(c("_reversal"), c("amount") < 0).otherwise(c("amount") > 0))
    reversed_amounts = rows.where("_reversal").select(K, "_size").distinct()
    events = distinct_transactions(rows.join(reversed_amounts, [K, "_size"], "left_semi"), "transaction_id", K, "_size",
                                   "_reversal", "amount", "payment_date", "report_date", "payment_classification")
    events = events.withColumns({"_day": F.to_date("payment_date"), "_step": F.when(c("_reversal"), -1).otherwise(1)})
    order = ["payment_date", "_reversal", "transaction_id"]
    earlier = Window.partitionBy(K, "_size").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (events.groupBy(K, "_size", "_day").agg(F.sum("_step").alias("_net"))
            .select(K, "_size", "_day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_opening")))
    today = Window.partitionBy(K, "_size", "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    depth = c("_opening") + c("_today") + c("_reversal").cast("int")
    before = F.lag(F.struct("_reversal", "transaction_id", "report_date", is_qualifying().alias("counted"))).over(
        Window.partitionBy(K, "_size", "_depth").orderBy(*order))
    paid = F.when(~c("_before._reversal"), c("_before"))
    return (events.withColumn("_today", F.sum("_step").over(today)).join(days, [K, "_size", "_day"])
            .withColumn("_depth", depth).withColumn("_before", before).where("_reversal").withColumn("_paid", paid)
            .select(c("transaction_id").alias("reversal_id"), K, "amount", c("report_date").alias("reversal_month"),
                    c("_paid.transaction_id").alias("payment_id"), c("_paid.report_date").alias("payment_month"),
                    F.coalesce("_paid.counted", F.lit(False)).alias("counted")))
