"""Hand-worked contracts run through the whole report.

Every contract, payment and date below is made up for the test: a 12-period
contract paying 100 per 30-day period, reported for March 2025 (P is
2025-02-28, M is 2025-03-31, the grace window ends 2025-04-05).
"""

import datetime as dt
from decimal import Decimal

import pytest

from leasebook.config import Calendar
from leasebook.plans import summaries
from leasebook.plans.report import ageing_report
from leasebook.schemas import CONTRACTS, FORGIVEN, GRACE, PAYMENTS, SNAPSHOTS

D = dt.date
P, M = D(2025, 2, 28), D(2025, 3, 31)
STARTS = {"A": D(2024, 11, 10), "B": D(2024, 12, 1), "Z": D(2024, 1, 10)}

# case: (start, prev, paid, March payments [(amount, day)], options)
CASES = {
    "T1": ("A", 4, 5, [(100, 8)], {}),
    "T2": ("A", 4, 5, [(100, 15)], {}),
    "T3": ("A", 4, 5, [(100, 16)], {}),
    "T4": ("A", 4, 5, [(100, 13)], {"earlier": False}),
    "T5": ("A", 4, 7, [(100, 5)] * 3, {}),
    "T6": ("A", 5, 5, [], {}),
    "T7": ("A", 3, 5, [(60, 9)] * 2, {}),
    "T8": ("A", 3, 3, [], {}),
    "T9": ("B", 4, 4, [], {"grace": (5, D(2025, 4, 3))}),
    "T10": ("A", 4, 4, [], {"grace": (5, D(2025, 4, 2))}),
    "T11": ("B", 4, 4, [], {"grace": (6, D(2025, 4, 3))}),
    "T12": ("A", 2, 3, [(40, 17)], {"anniversary": D(2025, 3, 15), "next_update": D(2025, 4, 14)}),
    "T13": ("Z", 11, 11, [(100, 18)], {"status": "PAIDOFF", "exit": D(2025, 3, 20)}),
    "T14": ("A", 5, 5, [], {"earlier": False}),
    "T15": ("Z", 10, 10, [], {}),
    "T16": ("B", 3, 4, [(50, 2)] * 2, {}),
    "T17": ("A", 5, 6, [(100, 20)], {}),
    "T18": ("B", 4, 5, [(100, 25)] * 2, {}),
}

# case: (current status, incentive, final interval, final status)
EXPECTED = {
    "T1": ("Ontime Repayment", 100, -99, "Ontime"),
    "T2": ("Ontime Repayment", 100, -99, "1-5days Delay"),
    "T3": ("Ontime Repayment", 100, -99, "> 5days Delay Paid"),
    "T4": ("Delayed Repayment", 100, 3, "1-5days Delay"),
    "T5": ("Ontime Repayment", 100, -99, "Ontime"),
    "T6": ("Ontime Repayment", 100, -99, "Ontime"),
    "T7": ("Ontime Repayment", 120, -99, "Ontime"),
    "T8": ("Defaulter", None, 26, "> 5days Delay Unpaid"),
    "T9": ("Defaulter", 0, 3, "1-5days Delay"),
    "T10": ("Defaulter", 0, 23, "> 5days Delay Paid"),
    "T11": ("Defaulter", 0, 3, "> 5days Delay Unpaid"),
    "T12": ("Revised Anniversary", 100, 21, "1-5days Delay"),
    "T13": ("Ontime Repayment", 100, -99, "Ontime"),
    "T14": ("Ontime Repayment", 100, -99, "Ontime Repayment"),
    "T15": ("Defaulter", None, 31, "> 5days Delay Unpaid"),
    "T16": ("Defaulter", 100, 5, "> 5days Delay Unpaid"),
    "T17": ("Ontime Repayment", 100, -99, "Ontime"),
    "T18": ("Ontime Repayment", 200, -99, "Ontime"),
}


def _ts(d):
    return dt.datetime.combine(d, dt.time(10, 0))


def build_inputs(spark, cases):
    snaps, masters, pays, forgiven, grace = [], [], [], [], []
    txn = 1
    for i, (name, (start, prev, paid, march, opt)) in enumerate(sorted(cases.items())):
        k = f"LC{i + 1:010d}"
        entry = STARTS[start]
        mp = Decimal("100.00")
        for day, periods, status in ((P, prev, "ENABLED"), (M, paid, opt.get("status", "ENABLED"))):
            nxt = opt.get("next_update") if day == M and "next_update" in opt else entry + dt.timedelta(days=30 * periods)
            exit_date = opt.get("exit", entry + dt.timedelta(days=330))
            snaps.append((k, day, f"CL{i:010d}", f"SHS-{i}", entry, Decimal("200.00"), mp, 30, "Active",
                          "12 months", status, 12, periods, 30 * periods, _ts(nxt - dt.timedelta(days=30)), _ts(nxt),
                          (nxt - day).days, exit_date, _ts(day + dt.timedelta(days=1))))
        masters.append((k, "TM-1", "AG00001", "Ama", "Owusu", "ST-1", "D-1", "D-1", "12 months", entry))
        if opt.get("earlier", True):
            pays.append((txn, k, entry, P, _ts(D(2025, 2, 10)), mp, "Repayment", "mobile_money", "ref", _ts(D(2025, 2, 10))))
            txn += 1
        for amount, day in march:
            pays.append((txn, k, entry, M, _ts(D(2025, 3, day)), Decimal(amount), "Repayment", "mobile_money", "ref",
                         _ts(D(2025, 3, day))))
            txn += 1
        if "anniversary" in opt:
            forgiven.append((k, opt["anniversary"]))
        if "grace" in opt:
            grace.append((k, *opt["grace"]))
    mk = spark.createDataFrame
    return (mk(snaps, SNAPSHOTS), mk(masters, CONTRACTS), mk(pays, PAYMENTS), mk(forgiven, FORGIVEN), mk(grace, GRACE))


@pytest.fixture(scope="module")
def reports(spark):
    inputs = build_inputs(spark, CASES)
    names = {f"LC{i + 1:010d}": n for i, n in enumerate(sorted(CASES))}
    out = {}
    for variant in ("cte", "staged"):
        rows = ageing_report(*inputs, Calendar(M), variant).collect()
        out[variant] = {names[r.contract_number]: r for r in rows}
    return out


@pytest.mark.parametrize("case", sorted(CASES))
def test_golden_case(reports, case):
    r = reports["cte"][case]
    status, incentive, interval, final = EXPECTED[case]
    assert r.current_payment_status == status
    assert (r.total_incentive_collection is None and incentive is None) or r.total_incentive_collection == incentive
    assert r.final_collection_interval == interval
    assert r.final_collection_status == final


def test_extra_amounts(reports):
    r = reports["cte"]
    assert (r["T5"].total_advance, r["T5"].cur_advance_count) == (200, 2)
    assert (r["T17"].total_advance, r["T17"].cur_advance_count) == (100, 1)
    assert (r["T18"].total_advance, r["T18"].cur_advance_count) == (0, 0)
    assert r["T6"].payment_count == 0 and r["T14"].payment_count is None
    assert r["T7"].overdue_payment == 100 and r["T16"].overdue_payment == 200
    assert (r["T15"].owed_period, r["T15"].advanced_status) == (5, -5)


def test_variants_differ_only_where_grace_is_missing(reports):
    cte, staged = reports["cte"], reports["staged"]
    assert cte["T13"].paidperiod == 12
    assert cte["T13"].own_status == "Owner" and staged["T13"].own_status == "LTO"
    for case in CASES:
        if case != "T13":
            assert cte[case].own_status == "LTO"
        if case in ("T9", "T10", "T11"):
            assert cte[case].paidperiod_ii == staged[case].paidperiod_ii
        else:
            assert staged[case].paidperiod_ii is None


def test_population_exclusions(spark):
    base = dict(CASES)
    inputs = list(build_inputs(spark, {"T1": base["T1"]}))
    snaps, masters = inputs[0], inputs[1]
    from pyspark.sql import functions as F

    lost = snaps.withColumn("new_active_status", F.when(F.col("report_date") == M, "Lost ").otherwise(F.col("new_active_status")))
    assert ageing_report(lost, *inputs[1:], Calendar(M)).count() == 0
    inactive = snaps.withColumn("new_active_status", F.when(F.col("report_date") == P, "Inactive").otherwise(F.col("new_active_status")))
    assert ageing_report(inactive, *inputs[1:], Calendar(M)).count() == 0
    outright = masters.withColumn("tenure", F.lit("outright plan "))
    assert ageing_report(snaps, outright, *inputs[2:], Calendar(M)).count() == 0
    no_last = masters.withColumn("last_name", F.lit(None).cast("string"))
    rows = ageing_report(snaps, no_last, *inputs[2:], Calendar(M)).collect()
    assert len(rows) == 1 and rows[0].customer_name is None
    two_grace = inputs[4].unionByName(spark.createDataFrame([("LC0000000001", 5, D(2025, 4, 2)), ("LC0000000001", 6, D(2025, 4, 3))], GRACE))
    assert ageing_report(snaps, masters, inputs[2], inputs[3], two_grace, Calendar(M)).count() == 2


def test_incentive_cash_gap_flags_single_small_payment(spark):
    inputs = build_inputs(spark, {"T12": CASES["T12"], "T1": CASES["T1"]})
    rows = summaries.incentive_cash_gap(ageing_report(*inputs, Calendar(M))).collect()
    # T12 pays 40 once and earns the full instalment of 100; T1 pays exactly 100.
    assert [(r.cash_booked, r.total_incentive_collection, r.gap) for r in rows] == [(40, 100, 60)]


def test_roll_ups_add_up_the_report(spark):
    rows = [("c1", "a1", "t", "d", "Ontime", 5, 7, 10), ("c1", "a1", "t", "d", "Ontime", 5, None, 10),
            ("c2", "a1", "t", None, "Unpaid", None, 1, 20), ("c3", None, "t", "d", "Unpaid", None, None, None)]
    report = spark.createDataFrame(rows, "contract_number string, current_agent_id string, tm_name string,"
                                   " customer_district string, final_collection_status string, total_incentive_collection int,"
                                   " current_for_advance int, monthly_payment int")
    payout = {tuple(r) for r in summaries.agent_incentive_payout(report).collect()}
    assert payout == {("a1", "t", 3, 2, 10, 8, 1), (None, "t", 1, 1, 0, 0, 1)}
    buckets = {tuple(r) for r in summaries.final_status_summary(report).collect()}
    assert buckets == {("d", "Ontime", 1, 2, 20), (None, "Unpaid", 1, 1, 20), ("d", "Unpaid", 1, 1, 0)}
