"""Skew-safe grouping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int | Column, rank_col: str = "rank",
                    salt_buckets: int = 64, salt_col: str = "contract_number") -> DataFrame:
    """The first ``k`` rows of every group under ``order_cols``, with their rank.
    ``k`` may be a column that is constant within a group.

    A group that holds a large share of all rows would be sorted by one task
    if ranked directly.  The rows are first ranked inside ``salt_buckets``
    sub-groups (by a hash of ``salt_col``); only each sub-group's first ``k``
    rows can be in the group's first ``k``, so the second ranking sees at most
    ``k * salt_buckets`` rows per group.  The result is exact.
    """
    group_cols = list(group_cols)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    cand = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (cand.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
            .drop("_salt", "_r"))
