"""Small hand-worked cases where rounding, white space or time zones could change a result."""

import datetime as dt
from decimal import Decimal

import pytest

from leasebook import jobs
from leasebook.config import Calendar
from leasebook.functions import label_is
from leasebook.operators.allocation import payment_allocation_waterfall
from leasebook.operators.audits import restatement_audit
from leasebook.operators.grace import grace_capture
from leasebook.schemas import PAYMENTS, SNAPSHOTS


def row(schema, **values):
    return tuple(values.get(name) for name in schema.fieldNames())


def state(day, paid=3, payment="25000.00", **more):
    return row(SNAPSHOTS, contract_number="A", report_date=day, created_date=dt.date(2025, 3, 1), tenure="12 months",
               status="ENABLED", ltoperiod=12, paidperiod=paid, monthly_payment=Decimal(payment),
               loaded_at=dt.datetime(2025, 4, 6), **more)


def payment(number, at, amount):
    return row(PAYMENTS, transaction_id=number, contract_number="A", payment_date=at, amount=Decimal(amount),
               payment_classification="Repayment", report_date=at.date(), posted_at=at)


def test_labels_ignore_any_surrounding_white_space(spark):
    frame = spark.createDataFrame([("Repayment\t",), ("\n repayment ",), ("re payment",)], "x string")
    assert [r[0] for r in frame.select(label_is("x", "repayment")).collect()] == [True, True, False]


def test_an_instalment_short_of_a_cent_is_not_settled(spark):
    states = spark.createDataFrame([state(dt.date(2025, 3, 31))], SNAPSHOTS)
    for amount, settled in (("24999.99", None), ("25000.00", dt.date(2025, 3, 2))):
        pays = spark.createDataFrame([payment(1, dt.datetime(2025, 3, 2), amount)], PAYMENTS)
        first = payment_allocation_waterfall(states, pays, Calendar()).where("instalment = 1").first()
        assert first["settled_on"] == settled


def test_repeated_payments_count_once_without_a_table_of_all_transactions(spark):
    """Made-up payments: a day's peak settles an instalment although the day ends below it."""
    states = spark.createDataFrame([state(dt.date(2025, 3, 31))], SNAPSHOTS)
    first, peak, back = (payment(n, dt.datetime(2025, 3, day, n), amount) for n, day, amount in
                         ((1, 2, "20000.00"), (2, 5, "5000.00"), (3, 5, "-9000.00")))
    for pays, settled in (([first, first, back], None), ([first, back, peak, first, peak], dt.date(2025, 3, 5))):
        plan = payment_allocation_waterfall(states, spark.createDataFrame(pays, PAYMENTS), Calendar())
        assert plan.where("instalment = 1").first()["settled_on"] == settled
        assert "keys=[transaction_id" not in plan._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_the_grace_window_does_not_depend_on_the_session_zone(spark, zone):
    states = spark.createDataFrame([state(dt.date(2025, 4, 5))], SNAPSHOTS)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for at, inside in ((dt.datetime(2025, 3, 31, 23, 59), 0), (dt.datetime(2025, 4, 1), 1),
                           (dt.datetime(2025, 4, 5, 23, 59), 1), (dt.datetime(2025, 4, 6), 0)):
            pays = spark.createDataFrame([payment(1, at, "5.00")], PAYMENTS)
            assert grace_capture(pays, states, Calendar()).count() == inside
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_restatements_name_columns_that_turn_null(spark):
    day = dt.date(2025, 3, 31)
    states = spark.createDataFrame([state(day), state(day, paid=None), state(day)], SNAPSHOTS)
    audit = restatement_audit(states)
    assert "paidperiod" in str(audit.first()) and "Expand" not in audit._jdf.queryExecution().toString()


@pytest.mark.parametrize("job", [jobs.stream_contract_month_totals, jobs.stream_late_arrivals, jobs.stream_grace_capture])
def test_streams_read_a_table_stored_as_a_folder(spark, small_dir, tmp_path, job):
    for name in ("payments", "snapshots", "contracts"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    from_folder, from_file = (job(spark, where) for where in (str(tmp_path), small_dir))
    assert from_folder.count() > 0
    assert from_folder.exceptAll(from_file).count() == 0 and from_file.exceptAll(from_folder).count() == 0
