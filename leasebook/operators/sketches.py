"""Short answers for dashboards and audits: payer counts, quantiles, heavy
hitters and seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import OUTRIGHT, PAIDOFF, Calendar
from leasebook.functions import is_qualifying, label_is_not
from leasebook.functions.grouping import top_k_per_group
from leasebook.sources import distinct_transactions, latest_state

K = "contract_number"
c = F.col


def approx_distinct_payers(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct paying contracts per district and month bucket.

    A contract must meet its district once per month, not once per payment, so
    payments are reduced to (contract, month) pairs first.  Counting these pairs
    is then exact and costs less than a sketch of them.
    """
    pairs = payments.where(is_qualifying()).select(K, "report_date").distinct()
    districts = contracts.select(K, "customer_district").distinct()
    return (pairs.join(districts, K, "left").groupBy("customer_district", "report_date")
            .agg(F.count(F.lit(1)).cast("double").alias("payers_estimate")))


def approx_deficit_quantiles(snapshots: DataFrame, contracts: DataFrame, cal: Calendar,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days out of credit per
    district over open financed accounts at M; the account count is exact.
    ``percentile_approx`` returns observed values with rank error at most
    1/``accuracy`` of the group."""
    st = (latest_state(snapshots, cal.month_end, ["tenure", "status", "days_deficit"])
          .where(label_is_not("tenure", OUTRIGHT) & label_is_not("status", PAIDOFF) & c("days_deficit").isNotNull())
          .select(K, (-c("days_deficit")).alias("_x")))
    j = st.join(contracts.select(K, "customer_district").distinct(), K, "left")
    q = F.percentile_approx("_x", [0.5, 0.9, 0.99], accuracy)
    return (j.groupBy("customer_district").agg(F.count(F.lit(1)).alias("accounts"), q.alias("_q"))
            .select("customer_district", "accounts", c("_q")[0].cast("int").alias("p50"),
                    c("_q")[1].cast("int").alias("p90"), c("_q")[2].cast("int").alias("p99")))


def heavy_hitter_contracts(payments: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Contracts holding at least ``report_share`` of all distinct transactions.

    Counts are exact.  Spark counts within each task first, so even a contract
    with a large share of the payments costs one row a task in the shuffle.
    """
    counts = distinct_transactions(payments, "transaction_id", K).groupBy(K).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return (counts.where(c("_n") >= F.lit(report_share) * total)
            .select(K, c("_n").cast("double").alias("payments_estimate"), (c("_n") / total).alias("share_estimate")))


def payment_audit_sample(payments: DataFrame, cal: Calendar, seed: int = 7, per_channel: int = 100) -> DataFrame:
    """A uniform sample without replacement of ``per_channel`` qualifying
    transactions booked at M per channel (all of them if fewer).

    Each transaction gets a pseudo-random key from a hash of its id and the
    seed; the smallest keys of a channel form the sample, so the same seed
    gives the same sample.  The selection ranks inside hash buckets first,
    so a channel with most of the rows is not sorted by one task.
    """
    cols = ["transaction_id", K, "payment_date", "amount", "payment_classification", "channel", "narration"]
    pop = distinct_transactions(
        payments.where(is_qualifying() & (c("report_date") == F.lit(cal.month_end))), *cols)
    keyed = pop.withColumn("_key", F.xxhash64(c("transaction_id"), F.lit(seed)))
    picked = top_k_per_group(keyed, ["channel"], [c("_key"), c("transaction_id")], per_channel,
                             salt_col="transaction_id")
    return picked.select(*cols)

