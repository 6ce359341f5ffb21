"""Month-end close, payment facts, repossessions and reversals on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from leasebook import jobs
from leasebook.config import Calendar
from leasebook.operators.payments import payment_summary
from leasebook.operators.recoveries import repossession_outcomes, reversal_matching
from leasebook.plans.facts import payment_facts_load
from leasebook.plans.report import ageing_report
from leasebook.plans.summaries import agent_incentive_payout
from leasebook.schemas import PAYMENTS, SNAPSHOTS
from leasebook.sources import Sources

D = dt.date


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def payment(number, amount, day, kind="Repayment", contract="A", month=D(2025, 3, 31)):
    paid = dt.datetime.combine(day, dt.time(9))
    return {"transaction_id": number, "contract_number": contract, "report_date": month, "payment_date": paid,
            "posted_at": paid, "amount": None if amount is None else Decimal(amount), "payment_classification": kind}


def test_reversals_take_the_latest_free_payment(spark):
    pick = random.Random(3)
    kinds = ["Repayment", " check\t", "Bonus", None, "Reversal", "reversal "]
    rows = []
    for number in range(400):
        kind = pick.choice(kinds)
        amount = pick.choice([5, 5, 7, None, -5])
        if kind and kind.strip().lower() == "reversal" and amount:
            amount = -amount
        rows.append(payment(number, amount, D(2025, 3, pick.randint(1, 28)), kind, pick.choice("ABC")))

    def is_reversal(r):
        return (r["payment_classification"] or "").strip().lower() == "reversal"

    expected, taken = {}, set()
    for r in sorted((r for r in rows if is_reversal(r) and r["amount"] and r["amount"] < 0),
                    key=lambda r: (r["payment_date"], r["transaction_id"])):
        free = [p for p in rows if not is_reversal(p) and p["contract_number"] == r["contract_number"]
                and p["amount"] == -r["amount"] and p["payment_date"] <= r["payment_date"] and p["transaction_id"] not in taken]
        best = max(free, key=lambda p: (p["payment_date"], p["transaction_id"]), default=None)
        taken.add(best and best["transaction_id"])
        counts = bool(best) and (best["payment_classification"] or "").strip().lower() in ("repayment", "check")
        expected[r["transaction_id"]] = (best and best["transaction_id"], counts)
    found = reversal_matching(table(spark, PAYMENTS, rows + rows[:50])).collect()
    assert len(found) == len(expected)
    assert {r.reversal_id: (r.payment_id, r.counted) for r in found} == expected
    assert {None} < {p for p, _ in expected.values()}


def test_repossession_outcomes(spark):
    def state(contract, day, status, system="S1", paid=4, loaded=1):
        return {"contract_number": contract, "report_date": day, "status": status, "system_id": system, "ltoperiod": 10,
                "paidperiod": paid, "monthly_payment": Decimal(100), "loaded_at": dt.datetime(2025, 4, loaded)}
    jan, feb, mar = D(2025, 1, 31), D(2025, 2, 28), D(2025, 3, 31)
    snapshots = table(spark, SNAPSHOTS, [
        state("A", jan, "Repossessed "), state("A", feb, None), state("A", mar, "ENABLED"),
        state("C", feb, "ENABLED"), state("B", feb, "ENABLED"), state("D", jan, "ENABLED"),
        state("E", jan, "REPOSSESSED", None, None), state("F", jan, "REPOSSESSED", "S2"), state("F", jan, "ENABLED", "S2", loaded=2)])
    payments = table(spark, PAYMENTS, [payment(1, 30, jan), payment(2, 20, D(2025, 2, 1)), payment(2, 20, D(2025, 2, 1)),
                                       payment(3, 9, feb, "Bonus"), payment(4, None, feb)])
    found = {r[0]: tuple(r)[1:] for r in repossession_outcomes(snapshots, payments).collect()}
    assert found == {"A": (jan, "S1", Decimal(600), Decimal(20), mar, "B", feb),
                     "E": (jan, None, None, Decimal(0), None, None, None)}


def test_payment_facts_do_not_depend_on_the_loads(spark, small_dir, tmp_path):
    src = Sources(spark, small_dir)
    once = payment_facts_load(src.payments, f"{tmp_path}/once").collect()
    part = F.pmod(F.xxhash64("transaction_id", "narration"), F.lit(3))
    for number in (2, 0, 0, 1):
        stored = payment_facts_load(src.payments.where((part == number) | (F.col("transaction_id") % 7 == 0)), f"{tmp_path}/parts")
    assert sorted(map(str, stored.collect())) == sorted(map(str, once)) and once
    plain = payment_summary(src.payments, src.contracts, Calendar())
    assert sorted(map(str, payment_summary(src.payments, src.contracts, Calendar(), stored).collect())) == sorted(map(str, plain.collect()))


def test_close_accounts_for_every_payment(spark, small_dir):
    fates = {r.fate: r for r in jobs.month_end_close(spark, small_dir).collect()}
    booked = Sources(spark, small_dir).payments.where(F.col("report_date") == F.lit(D(2025, 3, 31)))
    rows, amount, distinct = booked.agg(F.count("*"), F.sum("amount"), F.count_distinct("transaction_id")).first()
    assert sum(f.rows for f in fates.values()) == rows and sum(f.amount for f in fates.values()) == amount
    assert fates["repeat"].rows == rows - distinct
    report = jobs.ageing_report(spark, small_dir).select("contract_number", "entry_date", "payment_count").distinct()
    assert fates["reported"].contracts == report.where("payment_count > 0").select("contract_number").distinct().count()


def test_true_up_is_the_change_since_the_close(spark, small_dir):
    now = {(r.current_agent_id, r.tm_name): r.incentive_collection for r in jobs.agent_incentive_payout(spark, small_dir).collect()}
    rows = jobs.incentive_true_up(spark, small_dir).collect()
    assert {(r.current_agent_id, r.tm_name): r.current_collection for r in rows if r.current_collection} == {k: v for k, v in now.items() if v}
    assert all(r.true_up == r.current_collection - r.closed_collection for r in rows)
    src, cal, close = Sources(spark, small_dir), Calendar(), "2025-04-06"
    then = agent_incentive_payout(ageing_report(src.snapshots.where(F.col("loaded_at") < close), src.contracts,
                                                src.payments.where(F.col("posted_at") < close), src.forgiven,
                                                src.grace_of(cal.month_end), cal)).collect()
    assert ({(r.current_agent_id, r.tm_name): r.closed_collection for r in rows if r.closed_collection}
            == {(r.current_agent_id, r.tm_name): r.incentive_collection for r in then if r.incentive_collection})


def test_reversals_reach_back_over_days_without_payments(spark):
    rows = [payment(1, 5, D(2025, 1, 3)), payment(2, 5, D(2025, 2, 3)), payment(3, -5, D(2025, 3, 1), "Reversal"),
            payment(4, -5, D(2025, 3, 9), "Reversal"), payment(5, -5, D(2025, 3, 9), "Reversal"), payment(6, 5, D(2025, 3, 9))]
    found = {r.reversal_id: r.payment_id for r in reversal_matching(table(spark, PAYMENTS, rows)).collect()}
    assert found == {3: 2, 4: 6, 5: 1}
