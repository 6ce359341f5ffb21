"""Runnable jobs: each reads the inputs under ``source_dir`` and returns a DataFrame.

Every job takes ``(spark, source_dir)`` plus optional settings, opens the
five inputs lazily with their fixed schemas and hands them to the operators.
Jobs that write tables keep them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from leasebook.config import DEFAULT_MONTH_END, DEFAULT_RUN_DATE, Calendar
from leasebook.operators import allocation as _allocation
from leasebook.operators import audits as _audits
from leasebook.operators import cash_ranges as _cash_ranges
from leasebook.operators import devices as _devices
from leasebook.operators import gaps as _gaps
from leasebook.operators import grace as _grace
from leasebook.operators import graph as _graph
from leasebook.operators import levels as _levels
from leasebook.operators import lookalikes as _lookalikes
from leasebook.operators import models as _models
from leasebook.operators import payments as _payments
from leasebook.operators import population as _population
from leasebook.operators import portfolio as _portfolio
from leasebook.operators import recoveries as _recoveries
from leasebook.operators import schedule as _schedule
from leasebook.operators import sketches as _sketches
from leasebook.operators import survival as _survival
from leasebook.operators import visits as _visits
from leasebook.plans import closing as _closing
from leasebook.plans import facts as _facts
from leasebook.plans import publish as _publish
from leasebook.plans import report as _report
from leasebook.plans import summaries as _report_summaries
from leasebook.sources import Sources
from leasebook.sources import loaders as _loaders
from leasebook.sources.storage import fresh_dir, source_tag, work_dir
from leasebook.streaming import feeds as _feeds
from leasebook.streaming import missed as _missed

K = "contract_number"


def _open(spark: SparkSession, source_dir: str, month_end: _dt.date, run_date: _dt.date | None = None):
    """The inputs and the calendar of a month; with ``run_date``, of the month before that day."""
    return Sources(spark, source_dir), Calendar.for_run_date(run_date) if run_date else Calendar(month_end)


def active_cohort(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _population.active_cohort(s.snapshots, cal)


def contract_profile(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _population.contract_profile(s.contracts, cal)


def eligible_contracts(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _population.eligible_contracts(s.snapshots, s.contracts, cal)


def exclusion_audit(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _population.exclusion_audit(s.snapshots, s.contracts, cal)


def payment_summary(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _payments.payment_summary(s.payments, s.contracts, cal)


def arrears_position(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _schedule.arrears_position(s.snapshots, s.contracts, cal)


def due_dates(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _schedule.due_dates(s.snapshots, s.contracts, s.forgiven, cal)


def grace_merge(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _grace.grace_merge(s.snapshots, s.contracts, s.grace_of(month_end), cal)


def ageing_variant_diff(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _grace.ageing_variant_diff(s.snapshots, s.contracts, s.grace_of(month_end), cal)


def grace_reconciliation(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _grace.grace_reconciliation(s.grace_of(month_end), _grace.grace_capture(s.payments, s.snapshots, cal))


def incentive_base(spark, source_dir, month_end=DEFAULT_MONTH_END, run_date=None) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end, run_date)
    return _report.incentive_base(s.snapshots, s.contracts, s.payments, s.forgiven, cal)


def ageing_report(spark, source_dir, month_end=DEFAULT_MONTH_END, variant="cte", use_stored_facts=False,
                  run_date=None) -> DataFrame:
    """The monthly report of ``month_end``, or of the month before ``run_date``.
    With ``use_stored_facts`` it reads the table that ``payment_facts_load``
    keeps instead of the whole payment history."""
    s, cal = _open(spark, source_dir, month_end, run_date)
    facts = _facts.stored_facts(spark, _facts_root(spark, source_dir)) if use_stored_facts else None
    return _report.ageing_report(s.snapshots, s.contracts, s.payments, s.forgiven, s.grace_of(cal.month_end), cal, variant, facts)


def repayment_status(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    """Per reported row: the inputs of the nine rules and the status they give."""
    return incentive_base(spark, source_dir, month_end).select(*_report.REPAYMENT_STATUS_COLUMNS)


def collection_amounts(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    """Per reported row: value paid ahead, new advance, this month's instalment
    collected now or earlier, arrears recovered, incentive and interval."""
    return incentive_base(spark, source_dir, month_end).select(*_report.COLLECTION_AMOUNT_COLUMNS)


def monthly_status(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    return incentive_base(spark, source_dir, month_end).select(*_report.MONTHLY_STATUS_COLUMNS)


def final_status(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    return ageing_report(spark, source_dir, month_end).select(*_report.FINAL_STATUS_COLUMNS)


def snapshot_gap_audit(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _audits.snapshot_gap_audit(s.snapshots, cal)


def late_posting_audit(spark, source_dir) -> DataFrame:
    return _audits.late_posting_audit(Sources(spark, source_dir).payments)


def duplicate_payment_audit(spark, source_dir) -> DataFrame:
    return _audits.duplicate_payment_audit(Sources(spark, source_dir).payments)


def restatement_audit(spark, source_dir) -> DataFrame:
    return _audits.restatement_audit(Sources(spark, source_dir).snapshots)


def master_conflicts(spark, source_dir) -> DataFrame:
    return _audits.master_conflicts(Sources(spark, source_dir).contracts)


def created_date_mismatch_audit(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _audits.created_date_mismatch_audit(s.payments, s.contracts)


def forgiven_schedule_audit(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _audits.forgiven_schedule_audit(s.forgiven, s.contracts, cal)


def snapshot_freshness_audit(spark, source_dir) -> DataFrame:
    return _audits.snapshot_freshness_audit(Sources(spark, source_dir).snapshots)


def paidperiod_reconciliation(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _audits.paidperiod_reconciliation(s.snapshots, s.payments, cal)


def agent_portfolio_summary(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.agent_portfolio_summary(s.snapshots, s.contracts, cal)


def portfolio_at_risk(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.portfolio_at_risk(s.snapshots, s.contracts, cal)


def customer_exposure(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.customer_exposure(s.snapshots, cal)


def collection_efficiency(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.collection_efficiency(s.snapshots, s.contracts, s.payments, cal)


def collections_by_agent(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.collections_by_agent(s.payments, s.contracts, cal)


def cure_rate(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.cure_rate(s.snapshots, s.contracts, cal)


def roll_rate_matrix(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.roll_rate_matrix(s.snapshots, cal)


def vintage_curve(spark, source_dir) -> DataFrame:
    return _portfolio.vintage_curve(Sources(spark, source_dir).snapshots)


def repeat_defaulters(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.repeat_defaulters(s.snapshots, cal)


def ownership_transfers(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _portfolio.ownership_transfers(s.snapshots, s.contracts, cal)


def expected_collections_next_month(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    due = _schedule.due_states(s.snapshots, s.contracts, s.forgiven, cal)
    return _portfolio.expected_collections_next_month(due, s.contracts, cal)


def defaulter_worklist(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    arrears = _schedule.arrears_states(s.snapshots, s.contracts, cal)
    return _portfolio.defaulter_worklist(arrears, s.contracts, cal)


def status_history(spark, source_dir) -> DataFrame:
    return _portfolio.status_history(Sources(spark, source_dir).snapshots)


def contract_ledger(spark, source_dir) -> DataFrame:
    return _portfolio.contract_ledger(Sources(spark, source_dir).payments)


def monthly_collections_trend(spark, source_dir) -> DataFrame:
    return _portfolio.monthly_collections_trend(Sources(spark, source_dir).payments)


def customer_payment_profile(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _portfolio.customer_payment_profile(s.payments, s.snapshots)


def approx_distinct_payers(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _sketches.approx_distinct_payers(s.payments, s.contracts)


def approx_deficit_quantiles(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _sketches.approx_deficit_quantiles(s.snapshots, s.contracts, cal)


def heavy_hitter_contracts(spark, source_dir) -> DataFrame:
    return _sketches.heavy_hitter_contracts(Sources(spark, source_dir).payments)


def payment_audit_sample(spark, source_dir, month_end=DEFAULT_MONTH_END, seed=7) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _sketches.payment_audit_sample(s.payments, cal, seed)


def device_reuse_components(spark, source_dir) -> DataFrame:
    return _graph.device_reuse_components(Sources(spark, source_dir).snapshots)


def payment_allocation_waterfall(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _allocation.payment_allocation_waterfall(s.snapshots, s.payments, cal)


def ageing_report_staged(spark, source_dir, month_end=DEFAULT_MONTH_END, run_date=None) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end, run_date)
    return _publish.ageing_report_staged(s, cal, work_dir(spark, "tables", source_tag(source_dir), "staged"))


def ageing_publish(spark, source_dir, month_end=DEFAULT_MONTH_END, run_date=None) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end, run_date)
    return _publish.ageing_publish(s, cal, work_dir(spark, "tables", source_tag(source_dir), "ageing"))


def ageing_export(spark, source_dir, month_end=DEFAULT_MONTH_END, run_date=None) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end, run_date)
    return _publish.ageing_export(s, cal, fresh_dir(spark, "exports", source_tag(source_dir), f"ageing-{cal.month_end}"))


def ageing_backfill(spark, source_dir) -> DataFrame:
    """The report of all months.  Payments not seen before join the stored facts first."""
    return _publish.ageing_backfill(Sources(spark, source_dir), work_dir(spark, "tables", source_tag(source_dir), "ageing_history"),
                                    payment_facts_load(spark, source_dir))


def ageing_dashboard(spark, source_dir) -> DataFrame:
    return _publish.write_dashboard(ageing_backfill(spark, source_dir), work_dir(spark, "tables", source_tag(source_dir), "dashboard"))


def grace_capture(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _publish.write_grace_table(s, cal, work_dir(spark, "tables", source_tag(source_dir), "grace"))


def _facts_root(spark, source_dir: str) -> str:
    return work_dir(spark, "tables", source_tag(source_dir), "payment_facts")


def payment_facts_load(spark, source_dir) -> DataFrame:
    return _facts.payment_facts_load(Sources(spark, source_dir).payments, _facts_root(spark, source_dir))


def month_end_close(spark, source_dir, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Close the month before ``run_date``."""
    return _closing.month_end_close(Sources(spark, source_dir), Calendar.for_run_date(run_date),
                                    work_dir(spark, "tables", source_tag(source_dir), "closed"))


def incentive_true_up(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    return _closing.incentive_true_up(*_open(spark, source_dir, month_end))


def repossession_outcomes(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _recoveries.repossession_outcomes(s.snapshots, s.payments)


def reversal_matching(spark, source_dir) -> DataFrame:
    return _recoveries.reversal_matching(Sources(spark, source_dir).payments)


def device_overlaps(spark, source_dir) -> DataFrame:
    return _devices.device_overlaps(Sources(spark, source_dir).snapshots)


def default_free_curve(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _survival.default_free_curve(s.snapshots, cal)


def agent_level_shifts(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _levels.agent_level_shifts(s.payments, s.contracts, cal)


def snapshot_gap_fill(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _gaps.snapshot_gap_fill(s.snapshots, s.payments, fresh_dir(spark, "completed", source_tag(source_dir)))


def customer_lookalikes(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _lookalikes.customer_lookalikes(s.contracts, s.snapshots)


def source_validation(spark, source_dir) -> DataFrame:
    return _loaders.source_validation(Sources(spark, source_dir), fresh_dir(spark, "validated", source_tag(source_dir)))


def payments_load(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _loaders.payments_load(spark, s.path("payments"), work_dir(spark, "tables", source_tag(source_dir), "payments"))


def snapshots_load(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    tag = source_tag(source_dir)
    return _loaders.snapshots_load(spark, s.path("snapshots"), work_dir(spark, "tables", tag, "snapshots"),
                                   fresh_dir(spark, "staging", tag, "snapshots"))


def _feed(spark, source_dir: str, table: str) -> _feeds.Feed:
    """A table as a stream: its own folder, or the one file that holds it."""
    source = Sources(spark, source_dir)
    if any(file.endswith(f"/{table}.parquet") for file in source.table(table).inputFiles()):
        return _feeds.Feed(folder=source_dir, pattern=f"{table}.parquet")
    return _feeds.Feed(folder=source.path(table))


def _place(spark, source_dir: str, name: str) -> _feeds.Place:
    return _feeds.Place(work_dir(spark, "streams", source_tag(source_dir), name))


def payment_stream_ingest(spark, source_dir) -> DataFrame:
    return _feeds.payment_stream_ingest(spark, _feed(spark, source_dir, "payments"), _place(spark, source_dir, "payments"))


def stream_contract_month_totals(spark, source_dir) -> DataFrame:
    return _feeds.stream_contract_month_totals(spark, _feed(spark, source_dir, "payments"),
                                               _place(spark, source_dir, "contract_month_totals"))


def stream_agent_collections(spark, source_dir) -> DataFrame:
    return _feeds.stream_agent_collections(spark, _feed(spark, source_dir, "payments"), Sources(spark, source_dir).contracts,
                                           _place(spark, source_dir, "agent_collections"))


def stream_daily_collections(spark, source_dir) -> DataFrame:
    return _feeds.stream_daily_collections(spark, _feed(spark, source_dir, "payments"),
                                           _place(spark, source_dir, "daily_collections"))


def stream_late_arrivals(spark, source_dir) -> DataFrame:
    return _feeds.stream_late_arrivals(spark, _feed(spark, source_dir, "payments"), _place(spark, source_dir, "late_arrivals"))


def stream_grace_capture(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _feeds.stream_grace_capture(spark, _feed(spark, source_dir, "payments"), s.snapshots, cal,
                                       _place(spark, source_dir, f"grace-{month_end}"))


def stream_current_state(spark, source_dir) -> DataFrame:
    return _feeds.stream_current_state(spark, _feed(spark, source_dir, "snapshots"), _place(spark, source_dir, "current_state"))


def stream_credit_alerts(spark, source_dir) -> DataFrame:
    return _feeds.stream_credit_alerts(spark, _feed(spark, source_dir, "snapshots"), _place(spark, source_dir, "credit_alerts"))


def stream_lapse_recoveries(spark, source_dir) -> DataFrame:
    return _feeds.stream_lapse_recoveries(spark, _feed(spark, source_dir, "snapshots"), _feed(spark, source_dir, "payments"),
                                          _place(spark, source_dir, "lapse_recoveries"))


def stream_missed_payments(spark, source_dir) -> DataFrame:
    return _missed.stream_missed_payments(spark, _feed(spark, source_dir, "payments"), Sources(spark, source_dir).snapshots,
                                          Calendar(), _place(spark, source_dir, "missed_payments"))


def cash_range(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _cash_ranges.cash_range(s.payments, s.snapshots, s.contracts, cal)


def visit_plan(spark, source_dir, month_end=DEFAULT_MONTH_END, limit: int = 10) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _visits.visit_plan(s.snapshots, s.contracts, cal, limit)


def delinquency_markov_projection(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _models.delinquency_markov_projection(s.snapshots, cal)


def delinquency_risk_model(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _models.delinquency_risk_model(s.snapshots, s.payments, cal)


def collections_forecast(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _models.collections_forecast(s.payments, s.contracts, cal)


def payment_anomaly_flags(spark, source_dir) -> DataFrame:
    s = Sources(spark, source_dir)
    return _models.payment_anomaly_flags(s.payments, s.snapshots)


def agent_incentive_payout(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _report_summaries.agent_incentive_payout(
        _report.ageing_report(s.snapshots, s.contracts, s.payments, s.forgiven, s.grace_of(month_end), cal))


def final_status_summary(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _report_summaries.final_status_summary(
        _report.ageing_report(s.snapshots, s.contracts, s.payments, s.forgiven, s.grace_of(month_end), cal))


def incentive_cash_gap(spark, source_dir, month_end=DEFAULT_MONTH_END) -> DataFrame:
    s, cal = _open(spark, source_dir, month_end)
    return _report_summaries.incentive_cash_gap(
        _report.ageing_report(s.snapshots, s.contracts, s.payments, s.forgiven, s.grace_of(month_end), cal))
