"""Devices held by several contracts at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasebook.config import LOST, REPOSSESSED
from leasebook.functions import label_is
from leasebook.sources import latest_state

K = "contract_number"
c = F.col


def holdings(snapshots: DataFrame) -> DataFrame:
    """The days from ``held_from`` to ``held_to`` on which a contract holds a device: from the contract's start to the
    day before the device was first seen lost or repossessed, or else to the last report date that shows it."""
    states = latest_state(snapshots, columns=["system_id", "created_date", "new_active_status", "status"])
    gone = label_is("new_active_status", LOST) | label_is("status", REPOSSESSED)
    return (states.where(c("system_id").isNotNull()).groupBy("system_id", K)
            .agg(F.min("created_date").alias("held_from"),
                 F.coalesce(F.date_sub(F.min(F.when(gone, c("report_date"))), 1), F.max("report_date")).alias("held_to"))
            .where("held_from <= held_to"))


def device_overlaps(snapshots: DataFrame) -> DataFrame:
    """One row per device and unbroken run of days on which two or more contracts hold it, with all contracts that
    hold it then and the most on one day.

    Starts and ends are first counted per device and day.  The sweep over them then meets one row per day, so a
    placeholder serial number shared by very many contracts costs no more than the days it spans.
    """
    changes = holdings(snapshots).select("system_id", F.inline(F.array(
        F.struct(c("held_from").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.date_add("held_to", 1).alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    in_order = Window.partitionBy("system_id").orderBy("day")
    days = (changes.groupBy("system_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
            .select("system_id", "day", F.lead("day").over(in_order).alias("until"),
                    F.sum("starts").over(in_order).alias("started"), F.sum("ends").over(in_order).alias("ended"))
            .withColumn("holders", c("started") - c("ended")))
    begins = (c("holders") > 1) & (F.coalesce(F.lag("holders").over(in_order), F.lit(0)) < 2)
    runs = days.withColumn("run", F.sum(begins.cast("int")).over(in_order)).where("holders > 1")
    return runs.groupBy("system_id", "run").agg(
        F.min("day").alias("overlap_from"), F.date_sub(F.max("until"), 1).alias("overlap_to"),
        (F.max("started") - F.min("ended")).alias("contracts"), F.max("holders").alias("peak")).drop("run")


DEVICE_OVERLAPS_SQL = """
WITH st AS (SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1),
held AS (SELECT system_id, contract_number, min(created_date) AS a, coalesce(
             min(report_date) FILTER (lower(trim(new_active_status)) = 'lost' OR lower(trim(status)) = 'repossessed') - 1, max(report_date)) AS b
         FROM st WHERE system_id IS NOT NULL GROUP BY ALL),
daily AS (SELECT system_id, contract_number, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM held WHERE a <= b),
shared AS (SELECT system_id, day, count(*) AS n, day - CAST(row_number() OVER (PARTITION BY system_id ORDER BY day) AS INTEGER) AS run
           FROM daily GROUP BY system_id, day HAVING count(*) > 1)
SELECT system_id, min(s.day) AS overlap_from, max(s.day) AS overlap_to, count(DISTINCT contract_number) AS contracts, max(n) AS peak
FROM shared AS s JOIN daily USING (system_id, day) GROUP BY system_id, run
"""
