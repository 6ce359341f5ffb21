"""Alerts for contracts that stopped paying, raised by the feed's clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leasebook.config import PAIDOFF, QUALIFYING_CLASSES, Calendar
from leasebook.functions import label_in, label_is
from leasebook.schemas import PAYMENTS
from leasebook.streaming.feeds import Feed, Place
from leasebook.streaming.tables import create_table, read_batch, read_batches, run_available, write_batch

K = "contract_number"
c = F.col

PAID_DAYS = T.StructType([
    T.StructField(K, T.StringType()), T.StructField("payment_day", T.DateType()),
    T.StructField("first_at", T.TimestampNTZType()), T.StructField("last_at", T.TimestampNTZType())])
ALERTS = T.StructType([
    T.StructField(K, T.StringType()), T.StructField("last_payment", T.TimestampNTZType()),
    T.StructField("alert_at", T.TimestampNTZType())])
CLOCK = T.StructType([T.StructField("paid_until", T.TimestampNTZType()), T.StructField("reaches_back_to", T.DateType())])


def _unfollowed(days: DataFrame, wait_days: int) -> DataFrame:
    """Payments after which the contract paid nothing for ``wait_days``.

    Only a day's last payment can be one, and only the next paid day's first
    payment can follow it, so a contract is ordered by days, not by payments."""
    days = days.groupBy(K, "payment_day").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    following = F.lead("first_at").over(Window.partitionBy(K).orderBy("payment_day"))
    return (days.select(K, c("last_at").alias("last_payment"), following.alias("_next"),
                        (c("last_at") + F.make_dt_interval(F.lit(wait_days))).alias("alert_at"))
            .where(c("_next").isNull() | (c("_next") > c("alert_at"))).drop("_next"))


def _without_credit(alerts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Leave out contracts that were paid off or, by their last state before the alert, still had credit."""
    states = (snapshots.groupBy(c(K).alias("_of"), "report_date")
              .agg(F.max_by("next_status_update", "loaded_at").alias("_credit"),
                   F.bool_or(label_is("status", PAIDOFF)).alias("_paid_off")))
    known = (c(K) == c("_of")) & (c("report_date") <= F.to_date("alert_at"))
    return (alerts.join(states, known, "left").groupBy(*ALERTS.fieldNames())
            .agg(F.max_by("_credit", "report_date").alias("_credit"), F.bool_or("_paid_off").alias("_paid_off"))
            .where(~F.coalesce(c("_paid_off"), F.lit(False)) & ~F.coalesce(c("_credit") > c("alert_at"), F.lit(False)))
            .select(*ALERTS.fieldNames()))


def stream_missed_payments(spark: SparkSession, feed: Feed, snapshots: DataFrame, cal: Calendar, place: Place) -> DataFrame:
    """Alert when a contract without credit paid nothing for an instalment cycle and the grace days.

    The clock is the latest payment time in the feed, so an alert comes due
    without any new row of its contract.  A micro-batch stores its paid days,
    moves the clock and appends the alerts that came due to ``alerts``, each
    once.  It looks back one waiting time from the clock, or from its own oldest
    payment if files arrive out of order.  A payment that arrives after its
    alert disproves it: the alert stays in the log and is left out of the result.
    """
    wait = cal.cycle_days + cal.grace_days

    def sink(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        counted = rows.where(label_in("payment_classification", (*QUALIFYING_CLASSES, "down payment")))
        write_batch(counted.groupBy(K, F.to_date("payment_date").alias("payment_day"))
                    .agg(F.min("payment_date").alias("first_at"), F.max("payment_date").alias("last_at")), place.table("days"), batch)
        before = read_batch(spark, place.table("clock"), CLOCK, batch - 1)
        times = before.select("paid_until", c("paid_until").alias("_from")).unionByName(
            rows.select(c("payment_date").alias("paid_until"), c("payment_date").alias("_from")))
        write_batch(times.agg(F.max("paid_until").alias("paid_until"),
                              F.date_sub(F.to_date(F.min("_from")), wait + 1).alias("reaches_back_to")), place.table("clock"), batch)
        rows.unpersist()
        now, back_to = read_batch(spark, place.table("clock"), CLOCK, batch).select(
            c("paid_until").cast("string"), "reaches_back_to").first()
        recent = read_batches(spark, place.table("days"), PAID_DAYS).where((c("batch") <= batch) & (c("payment_day") >= F.lit(back_to)))
        due = _unfollowed(recent, wait).where(c("alert_at") <= F.lit(now).cast("timestamp_ntz"))
        sent = read_batches(spark, place.table("alerts"), ALERTS).where((c("batch") < batch) & (c("alert_at") >= F.lit(back_to)))
        write_batch(_without_credit(due.join(sent, [K, "alert_at"], "left_anti"), snapshots), place.table("alerts"), batch)

    for name, schema in (("days", PAID_DAYS), ("clock", CLOCK), ("alerts", ALERTS)):
        create_table(spark, place.table(name), schema)
    run_available(feed.read(spark, PAYMENTS).writeStream.foreachBatch(sink), place.checkpoint)
    standing = _unfollowed(read_batches(spark, place.table("days"), PAID_DAYS), wait)
    return (read_batches(spark, place.table("alerts"), ALERTS).join(standing, [K, "alert_at"], "left_semi")
            .select(*ALERTS.fieldNames()))


STREAM_MISSED_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT contract_number, payment_date FROM payments
           WHERE lower(trim(payment_classification)) IN ('repayment', 'check', 'down payment')),
a AS (SELECT contract_number, payment_date AS last_payment, payment_date + INTERVAL 35 DAY AS alert_at FROM p
      QUALIFY coalesce(lead(payment_date) OVER (PARTITION BY contract_number ORDER BY payment_date) > payment_date + INTERVAL 35 DAY, true)),
d AS (SELECT * FROM a WHERE alert_at <= (SELECT max(payment_date) FROM payments)),
s AS (SELECT d.contract_number, d.alert_at, s.status, s.next_status_update,
             row_number() OVER (PARTITION BY d.contract_number, d.alert_at ORDER BY s.report_date DESC, s.loaded_at DESC) AS age
      FROM d JOIN snapshots s ON s.contract_number = d.contract_number AND s.report_date <= CAST(d.alert_at AS DATE))
SELECT * FROM d WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE s.contract_number = d.contract_number AND s.alert_at = d.alert_at
      AND (lower(trim(s.status)) = 'paidoff' OR (s.age = 1 AND s.next_status_update > d.alert_at)))
"""
