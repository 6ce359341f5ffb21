"""Closing a month: its tables, an account of its payments and later true-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import Calendar
from leasebook.functions import day_after, is_qualifying, money
from leasebook.operators.population import financed_master
from leasebook.operators.schedule import arrears_position
from leasebook.plans.publish import write_stages
from leasebook.plans.report import ageing_report
from leasebook.plans.summaries import agent_incentive_payout
from leasebook.sources import Sources

K = "contract_number"
AGENT = ["current_agent_id", "tm_name"]
c = F.col


def month_end_close(src: Sources, cal: Calendar, folder: str) -> DataFrame:
    """Write the month's report tables and say what became of every payment
    booked in the month."""
    write_stages(src, cal, src.grace_history(cal.month_end), "cte", folder)
    return payment_fates(src.snapshots, src.contracts, src.payments, cal)


def payment_fates(snapshots: DataFrame, contracts: DataFrame, payments: DataFrame, cal: Calendar) -> DataFrame:
    """Rows, contracts and money booked at M by what the report does with them:
    the first of repeat, not_qualifying, not_in_population, not_summarised and
    reported that applies.  All fates add up to everything booked.

    Payments are summed per contract before any join, so a contract with very
    many of them weighs no more than others.
    """
    booked = (payments.where(c("report_date") == F.lit(cal.month_end))
              .groupBy("transaction_id", K, "amount", F.coalesce(is_qualifying(), F.lit(False)).alias("_qualifies"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    per_contract = booked.groupBy(K, "_qualifies").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_amount"),
        F.sum(c("_copies") - 1).alias("_repeats"), F.sum((c("_copies") - 1) * c("amount")).alias("_repeated"))
    population = arrears_position(snapshots, contracts, cal).select(K, F.lit(True).alias("_reported"))
    summarised = financed_master(contracts, cal.previous_end).select(K, F.lit(True).alias("_summarised")).distinct()
    fate = (F.when(~c("_qualifies"), "not_qualifying").when(c("_reported").isNull(), "not_in_population")
            .when(c("_summarised").isNull(), "not_summarised").otherwise("reported"))
    parts = F.array(F.struct(F.lit("repeat").alias("fate"), c("_repeats").alias("rows"), money("_repeated").alias("amount")),
                    F.struct(fate.alias("fate"), c("_rows").alias("rows"), money("_amount").alias("amount")))
    return (per_contract.join(population, K, "left").join(summarised, K, "left").select(K, F.inline(parts))
            .where("rows > 0").groupBy("fate")
            .agg(F.sum("rows").alias("rows"), F.count_distinct(K).alias("contracts"),
                 money(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"))
            .select(F.lit(cal.month_end).alias("month_end"), "fate", "rows", "contracts", "amount"))


def incentive_true_up(src: Sources, cal: Calendar) -> DataFrame:
    """Per agent and territory manager, the payout as known when the month
    closed at the end of G, as known now, and the difference to settle."""
    closing = day_after(cal.grace_end)

    def payout(snapshots: DataFrame, payments: DataFrame, side: str) -> DataFrame:
        report = ageing_report(snapshots, src.contracts, payments, src.forgiven, src.grace_of(cal.month_end), cal)
        return agent_incentive_payout(report).select(*AGENT, c("incentive_collection").alias(f"{side}_collection"),
                                                     c("advance_value").alias(f"{side}_advance"))

    closed = payout(src.snapshots.where(c("loaded_at") < closing), src.payments.where(c("posted_at") < closing), "closed")
    current = payout(src.snapshots, src.payments, "current")
    amounts = ["closed_collection", "current_collection", "closed_advance", "current_advance"]
    sides = closed.unionByName(current, allowMissingColumns=True).groupBy(*AGENT).agg(
        *(money(F.coalesce(F.sum(name), F.lit(0))).alias(name) for name in amounts))
    return sides.withColumn("true_up", money(c("current_collection") - c("closed_collection")))
