"""Roll-ups of the ageing report for payouts and management summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import MAJOR_DELAY_PAID, MAJOR_DELAY_UNPAID, MINOR_DELAY, ONTIME, OWNER
from leasebook.functions import money

c = F.col


def agent_incentive_payout(ageing: DataFrame) -> DataFrame:
    """Per agent and territory manager: reported rows, incentive-eligible
    collection and the value of periods newly paid ahead, summed over the
    report's rows (a reassigned contract counts for each of its agents, as it
    does in the report)."""
    return (ageing.groupBy("current_agent_id", "tm_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("contract_number").alias("contracts"),
                 F.coalesce(F.sum("total_incentive_collection"), F.lit(0)).cast("decimal(18,2)").alias("incentive_collection"),
                 F.coalesce(F.sum("current_for_advance"), F.lit(0)).cast("decimal(18,2)").alias("advance_value"),
                 F.count(F.when(c("total_incentive_collection").isNull(), 1)).alias("rows_without_amount")))


def final_status_summary(ageing: DataFrame) -> DataFrame:
    """Per customer district and final delay bucket: contracts, rows and their
    instalment value."""
    return (ageing.groupBy("customer_district", "final_collection_status")
            .agg(F.count_distinct("contract_number").alias("contracts"), F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("monthly_payment"), F.lit(0)).cast("decimal(18,2)").alias("instalment_value")))


def incentive_cash_gap(ageing: DataFrame) -> DataFrame:
    """Reported rows whose incentive-eligible collection exceeds the cash
    booked for the contract in the month, with the gap, for payout review.

    A single payment earns the whole instalment whatever its size, and a
    prepaid instalment counts without new cash, so the incentive can exceed
    the money received; rows without any cash this month count their whole
    incentive as the gap."""
    cash = F.coalesce(c("total_charged_amount"), F.lit(0)).cast("decimal(18,2)")
    gap = (c("total_incentive_collection") - cash).cast("decimal(18,2)")
    return (ageing.where(c("total_incentive_collection") > cash)
            .select("contract_number", "current_agent_id", "tm_name", "customer_district", "monthly_payment",
                    "payment_count", cash.alias("cash_booked"), "total_incentive_collection",
                    gap.alias("gap"), "current_payment_status", "final_collection_status"))


_BUCKETS = {"ontime": ONTIME, "minor_delay": MINOR_DELAY, "late_paid": MAJOR_DELAY_PAID, "unpaid": MAJOR_DELAY_UNPAID}
DASHBOARD_KEYS = ["report_reference_date", "level", "customer_state", "customer_district"]


def ageing_dashboard(history: DataFrame) -> DataFrame:
    """Delay buckets, ownership and incentive collection of every reported month for the portfolio, each state and
    each district, with the change in the unpaid share since the month before.

    Rows are first reduced to one per month, district and contract, then to one per group and contract, so counting
    distinct contracts needs no list of them.
    """
    flags = {**{name: c("final_collection_status") == label for name, label in _BUCKETS.items()}, "owners": c("own_status") == OWNER}
    state, district, none = c("customer_state"), c("customer_district"), F.lit(None).cast("string")
    levels = F.array(*(F.struct(F.lit(name).alias("level"), x.alias("customer_state"), y.alias("customer_district"))
                       for name, x, y in (("portfolio", none, none), ("state", state, none), ("district", state, district))))
    once = lambda df, keys, of: df.groupBy(*keys, "contract_number").agg(
        *(F.max(of(name)).alias(name) for name in flags), F.sum("total_incentive_collection").alias("total_incentive_collection"))
    per_contract = once(history, ["report_reference_date", "customer_state", "customer_district"], lambda name: F.coalesce(flags[name], F.lit(False)))
    grouped = once(per_contract.select("report_reference_date", "contract_number", *flags, "total_incentive_collection", F.inline(levels)),
                   DASHBOARD_KEYS, c)
    totals = grouped.groupBy(*DASHBOARD_KEYS).agg(
        F.count(F.lit(1)).alias("contracts"), *(F.count_if(name).alias(name) for name in flags),
        money(F.coalesce(F.sum("total_incentive_collection"), F.lit(0))).alias("incentive_collection"))
    by_month = Window.partitionBy("level", "customer_state", "customer_district").orderBy("report_reference_date")
    # Reference dates are the same day of each month.
    follows = F.lag("report_reference_date").over(by_month) == F.add_months("report_reference_date", -1)
    share = totals.withColumn("unpaid_share", c("unpaid") / c("contracts"))
    return share.withColumn("unpaid_change", F.when(follows, c("unpaid_share") - F.lag("unpaid_share").over(by_month)))
