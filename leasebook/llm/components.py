"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.llm.common import saved

c = F.col


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.union(links.select(c("low").alias("high"), c("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(c("node"), F.min("other")).alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(c("other").alias("high"), c("least").alias("low")))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(c("low").alias("high"), c("least").alias("low"))
    return moved.union(least.select("high", c("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of a link that is not the
    smallest of its component; ``component`` is that smallest node.

    ``links`` has two columns of one ordered type.  Null ends, self-links and
    repeats are ignored.  Each round is written to the shared folder; rounds
    go on until one changes nothing, about the logarithm of the longest chain.
    """
    a, b = (c(f"`{x}`") for x in links.columns)
    now = saved(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    mark = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")))
    seen = now.agg(*mark).first()
    while seen[0]:
        now = saved(_hang_smaller(_hang_larger(now)), "links")
        last, seen = seen, now.agg(*mark).first()
        if last == seen:
            break
    return now.select(c("high").alias("node"), c("low").alias("component"))
