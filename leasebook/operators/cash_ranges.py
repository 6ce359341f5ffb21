"""Ranges for a district's monthly cash, given how unevenly its contracts pay."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import Calendar
from leasebook.functions import is_qualifying, money
from leasebook.sources import distinct_transactions

K = "contract_number"
DISTRICT = "customer_district"
c = F.col

REPLICATES = 4000
BLOCKS = 64


def _draw_sums(replicates: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Each block's share of every replicate.

    How many of a district's draws fall on each block comes from a generator
    seeded by the district, so all its blocks agree on it without meeting.
    A block then divides its draws among its own amounts.
    """
    def draw(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in blocks:
            for row in frame.itertuples(index=False):
                sizes = np.array([size for _, size in sorted((b["block"], b["size"]) for b in row.blocks)])
                at = sorted(b["block"] for b in row.blocks).index(row.block)
                shared = np.random.default_rng(row.seed)
                draws = shared.multinomial(sizes.sum(), sizes / sizes.sum(), replicates)[:, at]
                cents = np.array([a["cents"] for a in row.amounts], dtype=np.int64)
                held = np.array([a["held"] for a in row.amounts], dtype=np.int64)
                own = np.random.default_rng([row.seed, row.block])
                sums = np.zeros(replicates, dtype=np.int64)
                left, remaining = draws.copy(), held.sum()
                for value, count in zip(cents, held):
                    taken = own.binomial(left, min(1.0, count / remaining))
                    sums += taken * value
                    left -= taken
                    remaining -= count
                yield pd.DataFrame({"group": row.group, "replicate": np.arange(replicates), "cents": sums})
    return draw


def cash_range(payments: DataFrame, snapshots: DataFrame, contracts: DataFrame, cal: Calendar,
               replicates: int = REPLICATES) -> DataFrame:
    """Per district, the month's cash and the 5th and 95th percentile of what as
    many contracts, drawn at random from its own with replacement, would pay.

    Contracts that paid the same amount are counted together.  A district's
    amounts are spread over ``BLOCKS`` blocks, which are drawn from apart and
    added up per replicate, so no task holds a whole district.  Reruns agree.
    A contract without a master row belongs to the NULL district, one with
    several districts to each of them.
    """
    held = snapshots.where(c("report_date") == F.lit(cal.month_end)).select(K).distinct()
    paid = (distinct_transactions(payments.where(is_qualifying() & c("amount").isNotNull() & (c("report_date") == F.lit(cal.month_end))),
                                  "transaction_id", K, "amount")
            .groupBy(K).agg((F.sum("amount") * 100).cast("long").alias("cents")))
    amounts = (held.join(paid, K, "left").join(contracts.select(K, DISTRICT).distinct(), K, "left")
               .groupBy(DISTRICT, F.coalesce("cents", F.lit(0)).alias("cents")).agg(F.count(F.lit(1)).alias("held"))
               .withColumn("group", F.to_json(F.struct(DISTRICT))))
    blocks = (amounts.groupBy("group", F.pmod(F.xxhash64("cents"), F.lit(BLOCKS)).cast("int").alias("block"))
              .agg(F.sum("held").alias("size"), F.sort_array(F.collect_list(F.struct("cents", "held"))).alias("amounts")))
    together = blocks.groupBy("group").agg(F.collect_list(F.struct("block", "size")).alias("blocks"))
    seed = F.crc32(c("group").cast("binary")).alias("seed")
    sums = (blocks.select("group", "block", "amounts").join(together, "group").select("*", seed)
            .mapInPandas(_draw_sums(replicates), "group string, replicate int, cents long")
            .groupBy("group", "replicate").agg(F.sum("cents").alias("cents")))
    bounds = sums.groupBy("group").agg(
        *(money(F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY cents)").cast("decimal(20,0)") / 100).alias(name)
          for name, p in (("low", 0.05), ("high", 0.95))))
    totals = amounts.groupBy("group", DISTRICT).agg(
        F.sum("held").alias("contracts"), money(F.sum(c("cents") * c("held")).cast("decimal(20,0)") / 100).alias("cash"))
    return totals.join(bounds, "group").select(DISTRICT, "contracts", "cash", "low", "high")
