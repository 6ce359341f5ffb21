"""Quality of the forward-looking jobs, idempotent writes and plan shape."""

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pyspark.sql import functions as F

from leasebook import jobs
from leasebook.config import Calendar
from leasebook.operators.payments import contract_month_facts as facts_of
from leasebook.plans import publish
from leasebook.plans.report import ageing_report
from leasebook.schemas import GRACE_HISTORY, INPUTS
from leasebook.sources import Sources, loaders
from tests.oracle import duck


def test_markov_shares_sum_to_one(spark, small_dir):
    rows = jobs.delinquency_markov_projection(spark, small_dir).collect()
    by_step = {}
    for r in rows:
        by_step.setdefault(r.step, []).append(r.share)
    assert sorted(by_step) == [1, 2, 3, 4, 5, 6]
    for shares in by_step.values():
        assert len(shares) == 7 and abs(sum(shares) - 1) < 1e-9


def test_publish_replaces_only_its_month(spark, small_dir):
    src = Sources(spark, small_dir)
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ageing")
    march = publish.ageing_publish(src, Calendar(), table).count()
    feb = publish.ageing_publish(src, Calendar(Calendar().previous_end), table).count()
    again = publish.ageing_publish(src, Calendar(), table).count()
    assert march == again
    all_rows = spark.read.parquet(table)
    assert all_rows.count() == march + feb
    assert all_rows.select("report_reference_date").distinct().count() == 2


def test_loads_are_idempotent(spark, small_dir):
    src = Sources(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    a = loaders.payments_load(spark, src.path("payments"), f"{root}/payments").count()
    b = loaders.payments_load(spark, src.path("payments"), f"{root}/payments").count()
    assert a == b == src.payments.select("transaction_id").distinct().count()
    s1 = loaders.snapshots_load(spark, src.path("snapshots"), f"{root}/snapshots", f"{root}/stage1").count()
    s2 = loaders.snapshots_load(spark, src.path("snapshots"), f"{root}/snapshots", f"{root}/stage2").count()
    assert s1 == s2 == src.snapshots.select("contract_number", "report_date").distinct().count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_jvm_only_and_pruned(spark, sf_dir):
    plan = _plan(jobs.ageing_report(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "report_date,2025-03-31" in plan or "report_date, 2025-03-31" in plan or "2025-03-31" in plan
    payments_scan = [line for line in plan.splitlines() if "payments.parquet" in line or "narration" in line]
    assert not any("narration" in line for line in payments_scan)


def test_export_round_trip_keeps_types_and_nulls(spark, small_dir):
    src = Sources(spark, small_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    back = publish.ageing_export(src, Calendar(), out)
    direct = jobs.ageing_report(spark, small_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


AWKWARD = [" before", "after ", "two\nlines", "two\r\nlines", "\r", 'say "so"', '"', "back\\slash\\", '\\"', "a,b", "", " ", "\t", "#", "NULL", None]


def test_export_keeps_awkward_text(spark, small_dir, tmp_path):
    """Names made up for this test hold blanks, line breaks, quotes and backslashes."""
    rows = [(i, x, y, dt.date(2025, 1, 1)) for i, (x, y) in enumerate((x, y) for x in AWKWARD for y in AWKWARD)]
    table = spark.createDataFrame(rows, "id int, first string, last string, day date")
    publish.write_export(table, f"{tmp_path}/table")
    assert sorted(map(tuple, publish.read_export(spark, table.schema, f"{tmp_path}/table").collect())) == rows

    names = F.array(*(F.lit(text) for text in AWKWARD))
    pick = lambda seed: F.element_at(names, 1 + F.pmod(F.hash("contract_number", F.lit(seed)), F.lit(len(AWKWARD))))
    contracts = Sources(spark, small_dir).contracts.withColumns({"first_name": pick(1), "last_name": pick(2), "current_tm": pick(3)})
    contracts.write.parquet(f"{tmp_path}/contracts.parquet")
    src = Sources(spark, small_dir, paths={"contracts": f"{tmp_path}/contracts.parquet"})
    cal = Calendar()
    direct = ageing_report(src.snapshots, src.contracts, src.payments, src.forgiven, src.grace, cal)
    back = publish.ageing_export(src, cal, f"{tmp_path}/report")
    assert back.count() == direct.count() > 0
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_a_run_date_reports_the_month_before(spark, small_dir):
    february = jobs.ageing_report(spark, small_dir, run_date=dt.date(2025, 3, 9))
    assert {r[0] for r in february.select("report_reference_date").distinct().collect()} == {dt.date(2025, 3, 5)}


def test_backfill_month_matches_the_single_month_report(spark, small_dir, tmp_path):
    src, cal = Sources(spark, small_dir), Calendar()
    facts = facts_of(src.payments)
    hist = publish.ageing_backfill(src, f"{tmp_path}/history", facts, months=[cal.previous_end, cal.month_end])
    march = hist.where(F.col("report_reference_date") == F.lit(cal.grace_end))
    direct = jobs.ageing_report(spark, small_dir)
    assert march.exceptAll(direct).count() == 0 and direct.exceptAll(march).count() == 0
    february = hist.where(F.col("report_reference_date") == F.lit(Calendar(cal.previous_end).grace_end))
    published = jobs.ageing_publish(spark, small_dir, month_end=cal.previous_end)
    assert february.exceptAll(published).count() == 0 and published.exceptAll(february).count() == 0
    assert hist.select("report_reference_date").distinct().count() == 2


def test_backfill_empties_months_that_lost_their_snapshots(spark, small_dir, tmp_path):
    src, cal = Sources(spark, small_dir), Calendar()
    recent = src.snapshots.where(F.col("report_date") >= F.lit(cal.months_back(2)))
    recent.write.parquet(f"{tmp_path}/all.parquet")
    recent.where(F.col("report_date") != F.lit(cal.month_end)).write.parquet(f"{tmp_path}/less.parquet")
    recent.where("false").write.parquet(f"{tmp_path}/none.parquet")
    months = []
    for name in ("all", "less", "none"):
        part = Sources(spark, small_dir, paths={"snapshots": f"{tmp_path}/{name}.parquet"})
        hist = publish.ageing_backfill(part, f"{tmp_path}/history", facts_of(src.payments))
        months.append({r[0] for r in hist.select("report_reference_date").distinct().collect()})
    assert months == [{dt.date(2025, 3, 5), dt.date(2025, 4, 5)}, {dt.date(2025, 3, 5)}, set()]


def test_backfill_of_empty_inputs_is_an_empty_table(spark, tmp_path):
    for name, schema in {**INPUTS, "grace_history": GRACE_HISTORY}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    hist = jobs.ageing_backfill(spark, str(tmp_path))
    assert hist.count() == 0 and len(hist.columns) == 48


def test_a_rerun_without_rows_empties_its_month_only(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([("a", "x")], "contract_number string, day string")
    for day in (3, 4):
        publish.publish_month(rows, table, "day", dt.date(2025, 4, day))
    publish.publish_month(rows.where("false"), table, "day", dt.date(2025, 4, 3))
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("a", dt.date(2025, 4, 4))]


def test_anomaly_flags_follow_their_rules(spark, sf_dir):
    rows = jobs.payment_anomaly_flags(spark, sf_dir).collect()
    assert all(r.reasons for r in rows)
    timing = {r.transaction_id for r in rows if r.timing_flag}
    _, late = duck("""SELECT DISTINCT transaction_id FROM payments
                      WHERE posted_at > payment_date + INTERVAL 7 DAY OR posted_at < payment_date""", sf_dir)
    _, boundary = duck("""SELECT DISTINCT transaction_id FROM payments
                          WHERE date_diff('hour', payment_date, posted_at) = 168
                             OR date_diff('hour', payment_date, posted_at) = 0""", sf_dir)
    assert {t for (t,) in late} - {t for (t,) in boundary} <= timing <= {t for (t,) in late} | {t for (t,) in boundary}
    _, non_positive = duck("""SELECT DISTINCT transaction_id FROM payments WHERE amount <= 0
                              AND lower(trim(payment_classification)) IN ('repayment', 'check')""", sf_dir)
    assert {t for (t,) in non_positive} <= {r.transaction_id for r in rows if r.amount_flag}
    assert len(rows) < 0.05 * Sources(spark, sf_dir).payments.count()
