"""Every ordered rule fires on a small frame, and the report keeps its
invariants across month ends (year change, February, a leap year).

The rows below are made up for the test; each exercises one rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leasebook import jobs
from leasebook.config import Calendar
from leasebook.operators import status
from leasebook.sources import Sources

D = dt.date
CAL = Calendar(D(2025, 3, 31))

RULE_COLUMNS = ("paidperiod int, expected_paidperiod int, previous_paidperiod int, ltoperiod int, payment_count long, "
                "payment_date date, exp_payment_date date, previous_payment_date date, entry_date date, status string, "
                "lto_exit_date date, days_deficit int, next_status_update date, is_forgiven boolean, "
                "next_exp_payment_date date")

# One row per rule of the repayment status, in rule order, with the label it must give.
REPAYMENT_CASES = [
    ((5, 5, 4, 12, 1, D(2025, 3, 8), D(2025, 3, 10), None, D(2024, 11, 10), "ENABLED", None, 10, None, False, None), "Ontime Repayment"),
    ((5, 5, 4, 12, 1, D(2025, 3, 20), D(2025, 3, 10), D(2025, 2, 1), D(2024, 11, 10), "ENABLED", None, 10, None, False, None), "Ontime Repayment"),
    ((4, 5, 5, 12, 0, None, D(2025, 3, 10), None, D(2024, 11, 10), "ENABLED", None, 10, None, False, None), "Ontime Repayment"),
    ((12, 13, 11, 12, 1, D(2025, 3, 1), D(2025, 3, 20), None, D(2024, 1, 10), "PaidOff ", D(2025, 3, 20), 10, None, False, None), "Ontime Repayment"),
    ((12, 13, 11, 12, 1, D(2025, 3, 25), D(2025, 3, 20), None, D(2024, 1, 10), "PAIDOFF", D(2025, 3, 20), 10, None, False, None), "Delayed Repayment"),
    ((5, 5, 4, 12, 1, D(2025, 3, 13), D(2025, 3, 10), None, D(2024, 11, 10), "ENABLED", None, 10, None, False, None), "Delayed Repayment"),
    ((3, 5, 3, 12, 0, D(2025, 2, 1), D(2025, 3, 10), None, D(2024, 11, 10), "ENABLED", None, -5, D(2025, 2, 20), True, D(2025, 4, 14)), "Defaulter"),
    ((3, 5, 3, 12, 0, D(2025, 2, 1), D(2025, 3, 10), None, D(2024, 11, 10), "ENABLED", None, -5, D(2025, 3, 26), True, D(2025, 4, 14)), "Defaulter"),
    ((3, 5, 2, 12, 1, D(2025, 3, 17), D(2025, 3, 15), None, D(2024, 11, 10), "ENABLED", None, 14, D(2025, 4, 14), True, D(2025, 4, 14)), "Revised Anniversary"),
    ((3, 5, 3, 12, 0, None, D(2025, 3, 10), None, D(2024, 11, 10), "ENABLED", None, 5, None, False, D(2025, 4, 9)), "Defaulter"),
]


def test_every_repayment_rule_fires(spark):
    df = spark.createDataFrame([r for r, _ in REPAYMENT_CASES], RULE_COLUMNS)
    got = [r[0] for r in df.select(status.repayment_status(CAL)).collect()]
    assert got == [label for _, label in REPAYMENT_CASES]


MONTHLY_CASES = [
    # current status, interval, advanced, due, paid on -> bucket
    (("Ontime Repayment", -99, 2, D(2025, 3, 10), D(2025, 3, 20)), "Ontime"),
    (("Ontime Repayment", -99, 0, D(2025, 3, 10), D(2025, 3, 10)), "Ontime"),
    (("Ontime Repayment", -99, 0, D(2025, 3, 10), D(2025, 3, 15)), "1-5days Delay"),
    (("Ontime Repayment", -99, 0, D(2025, 3, 10), D(2025, 3, 16)), "> 5days Delay Paid"),
    (("Delayed Repayment", 5, 0, D(2025, 3, 10), D(2025, 3, 15)), "1-5days Delay"),
    (("Delayed Repayment", 6, 0, D(2025, 3, 10), D(2025, 3, 16)), "> 5days Delay Paid"),
    (("Delayed Repayment", -3, 0, D(2025, 3, 10), D(2025, 3, 7)), "> 5days Delay Paid"),
    (("Defaulter", 20, -2, D(2025, 3, 10), None), "Unpaid"),
    (("Revised Anniversary", 3, -1, D(2025, 3, 15), D(2025, 3, 17)), "Revised Anniversary"),
    (("Ontime Repayment", -99, 0, D(2025, 3, 10), None), "Ontime Repayment"),
]


def test_every_monthly_rule_fires(spark):
    df = spark.createDataFrame([r for r, _ in MONTHLY_CASES],
                               "current_payment_status string, collection_interval int, advanced_status int, "
                               "exp_payment_date date, payment_date date")
    got = [r[0] for r in df.select(status.monthly_status(CAL)).collect()]
    assert got == [label for _, label in MONTHLY_CASES]


FINAL_CASES = [
    # monthly, deficit, due, paid on, paid, paid after grace, due periods, grace day -> (interval, final bucket)
    (("Ontime", 5, D(2025, 3, 10), D(2025, 3, 8), 5, 5, 5, None, -99), (-99, "Ontime")),
    (("Revised Anniversary", 14, D(2025, 3, 15), D(2025, 3, 15), 3, 3, 5, None, 0), (21, "Ontime")),
    (("Revised Anniversary", 14, D(2025, 3, 15), D(2025, 3, 25), 3, 3, 5, None, 10), (21, "> 5days Delay Paid")),
    (("Revised Anniversary", 14, D(2025, 3, 15), D(2025, 3, 17), 3, 3, 5, None, 2), (21, "1-5days Delay")),
    (("Unpaid", -3, D(2025, 3, 31), None, 4, 5, 5, D(2025, 4, 3), 3), (3, "1-5days Delay")),
    (("Unpaid", -3, D(2025, 3, 10), None, 4, 5, 5, D(2025, 4, 2), 3), (23, "> 5days Delay Paid")),
    (("Unpaid", -3, D(2025, 3, 31), None, 4, 6, 5, D(2025, 4, 3), 3), (3, "> 5days Delay Unpaid")),
    (("Unpaid", -3, D(2025, 3, 10), None, 3, 3, 5, None, 26), (26, "> 5days Delay Unpaid")),
]


def test_every_final_rule_fires(spark):
    df = spark.createDataFrame([r for r, _ in FINAL_CASES],
                               "monthly_collection_status string, days_deficit int, exp_payment_date date, "
                               "payment_date date, paidperiod int, paidperiod_ii int, expected_paidperiod int, "
                               "payment_date_ii date, collection_interval int")
    rows = status.with_final_columns(df, CAL).select("final_collection_interval", "final_collection_status").collect()
    assert [tuple(r) for r in rows] == [want for _, want in FINAL_CASES]


@pytest.mark.parametrize("month_end", [D(2025, 3, 31), D(2025, 1, 31), D(2024, 2, 29), D(2024, 4, 30)])
def test_report_invariants(spark, sf_dir, month_end):
    cal = Calendar(month_end)
    cte = jobs.ageing_report(spark, sf_dir, month_end).cache()
    staged = jobs.ageing_report(spark, sf_dir, month_end, variant="staged")
    assert cte.count() > 0
    assert cte.where(F.col("expected_paidperiod") > F.col("ltoperiod")).count() == 0
    assert cte.where(F.col("final_collection_status").isNull()
                     | F.col("final_collection_status").isin("Unpaid", "Revised Anniversary")).count() == 0
    assert cte.where(F.col("report_reference_date") != F.lit(cal.grace_end)).count() == 0
    plain = cte.where(~F.col("contract_number").isin(
        [r[0] for r in Sources(spark, sf_dir).forgiven.select("contractNumber").distinct().collect()])
                      & (F.col("paidperiod") != F.col("ltoperiod")) & F.col("entry_date").isNotNull())
    assert plain.where((F.col("exp_payment_date") > F.lit(month_end))
                       | (F.date_add("exp_payment_date", 30) <= F.lit(month_end))).count() == 0
    rest = [c for c in cte.columns if c not in ("paidperiod_ii", "own_status", "final_collection_interval",
                                                "final_collection_status")]
    with_paid = cte.where(F.col("paidperiod").isNotNull())
    assert with_paid.select(*rest).exceptAll(staged.where(F.col("paidperiod").isNotNull()).select(*rest)).count() == 0
