"""The monthly incentive base and ageing report as one lazy Spark plan.

Grain: one row per reported contract and master row (a contract reassigned to
another agent appears once per agent), per group of its payments by recorded
contract start, and per distinct anniversary and grace row.  Account state
comes from each contract's last-loaded snapshot at M and at P, payments are
counted once per transaction and labels are compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasebook.config import Calendar
from leasebook.functions import periods_paid
from leasebook.operators import incentives, schedule, status
from leasebook.operators.grace import grace_rows, merged_periods
from leasebook.operators.payments import payment_summary
from leasebook.operators.population import contract_profile, report_population

K = "contract_number"
c = F.col

BASE_COLUMNS = [
    "contract_number", "client_number", "entry_date", "tm_name", "current_agent_id", "customer_name",
    "system_id", "full_initial_payment", "monthly_payment", "upfront_days", "prev_exp_pp",
    "expected_paidperiod", "previous_paidperiod", "ltoperiod", "paidperiod", "total_days_activated",
    "last_status_update", "next_status_update", "days_deficit", "exp_payment_date",
    "previous_payment_date", "payment_count", "total_charged_amount", "payment_date",
    "next_payment_date", "payment_status", "current_payment_status", "advanced_status", "owed_period",
    "customer_state", "customer_district", "agent_district", "total_advance", "cur_advance_count",
    "curr_month_collection", "prev_collection_curr_month", "overdue_payment", "collection_interval",
    "total_incentive_collection", "current_for_advance", "monthly_collection_status",
]
GRACE_COLUMNS = ["paidperiod_ii", "payment_date_ii"]
LOG_COLUMNS = ["final_collection_interval", "report_reference_date", "final_collection_status"]
AGEING_COLUMNS = BASE_COLUMNS + GRACE_COLUMNS + LOG_COLUMNS + ["status", "own_status"]

# The 32 columns of the classified layer; rows equal on them collapse.
_CLASSIFIED = BASE_COLUMNS[:32]


def contract_facts(snapshots: DataFrame, contracts: DataFrame, payments: DataFrame,
                   forgiven: DataFrame, cal: Calendar, month_facts: DataFrame | None = None) -> DataFrame:
    """One wide row per reported contract, master row, payment group and
    anniversary.  All joins are equi-joins on the contract number.  A stored
    ``contract_month_facts`` table may replace the raw payments."""
    pop = report_population(snapshots, contracts, cal, require_master=False)
    profile = contract_profile(contracts, cal)
    summary = payment_summary(payments, contracts, cal, month_facts).drop("created_date")
    anniversaries = (forgiven.select(c("contractNumber").alias(K), "new_anniversary_date").distinct()
                     .withColumn("is_forgiven", F.lit(True)))
    df = (pop.join(profile, K).join(summary, K, "left").join(anniversaries, K, "left"))
    return df.select(
        K, "client_number", c("created_date").alias("entry_date"), "tm_name", "current_agent_id",
        "customer_name", "system_id", "full_initial_payment", "monthly_payment", "upfront_days", "status",
        "ltoperiod", periods_paid().alias("paidperiod"), "previous_paidperiod", "total_days_activated",
        F.to_date("last_status_update").alias("last_status_update"),
        F.to_date("next_status_update").alias("next_status_update"), "days_deficit", "lto_exit_date",
        "previous_payment_date", "min_payment_date", "last_payment_date", "payment_count",
        "total_charged_amount", "new_anniversary_date",
        F.coalesce(c("is_forgiven"), F.lit(False)).alias("is_forgiven"),
        "customer_state", "customer_district", "agent_district")


def classify(facts: DataFrame, cal: Calendar) -> DataFrame:
    """Schedule, position, paid-up flag and repayment status; then the rows
    are made distinct on the classified columns (plus the account status,
    which is fixed per contract and needed at the end)."""
    df = schedule.with_position(schedule.with_due_dates(schedule.with_expected_periods(facts, cal), cal))
    df = df.withColumns({
        "payment_date": F.coalesce(c("min_payment_date"), c("last_payment_date")),
        "next_payment_date": F.coalesce(c("next_exp_payment_date"), c("next_status_update")),
    })
    df = schedule.with_paid_up_flag(df).withColumn("current_payment_status", status.repayment_status(cal))
    return df.select(*_CLASSIFIED, "status").distinct()


def incentive_base_from_facts(facts: DataFrame, cal: Calendar, keep_status: bool = False) -> DataFrame:
    df = incentives.with_amounts(classify(facts, cal)).withColumn("collection_interval", status.collection_interval())
    df = df.withColumns({
        "total_incentive_collection": incentives.incentive_collection(),
        "current_for_advance": incentives.current_for_advance(),
        "monthly_collection_status": status.monthly_status(cal),
    })
    return df.select(*BASE_COLUMNS, *(["status"] if keep_status else []))


def incentive_base(snapshots: DataFrame, contracts: DataFrame, payments: DataFrame,
                   forgiven: DataFrame, cal: Calendar, keep_status: bool = False,
                   month_facts: DataFrame | None = None) -> DataFrame:
    """The 41-column base table: periods, due dates, payment facts, collection
    amounts and the month-end delay bucket."""
    facts = contract_facts(snapshots, contracts, payments, forgiven, cal, month_facts)
    return incentive_base_from_facts(facts, cal, keep_status)


def merge_grace(base: DataFrame, grace: DataFrame, variant: str = "cte") -> DataFrame:
    """Adds ``paidperiod_ii`` and ``payment_date_ii`` from the grace table."""
    return (base.join(grace_rows(grace), K, "left")
            .withColumn("paidperiod_ii", merged_periods(variant))
            .drop("grace_paidperiod"))


def ageing_report(snapshots: DataFrame, contracts: DataFrame, payments: DataFrame, forgiven: DataFrame,
                  grace: DataFrame, cal: Calendar, variant: str = "cte",
                  month_facts: DataFrame | None = None) -> DataFrame:
    """The 48-column ageing report as one plan.

    The population is built from each contract's state at M, so every row
    already matches the snapshot at M and its ``status`` is carried through
    instead of joining the snapshots a sixth time.
    """
    base = incentive_base(snapshots, contracts, payments, forgiven, cal, keep_status=True, month_facts=month_facts)
    df = status.with_final_columns(merge_grace(base, grace, variant), cal)
    return df.withColumn("own_status", status.ownership()).select(*AGEING_COLUMNS)


# Views of the report used as their own tables: the inputs and result of one
# group of rules per reported row.
REPAYMENT_STATUS_COLUMNS = [
    "contract_number", "current_agent_id", "expected_paidperiod", "previous_paidperiod", "paidperiod",
    "payment_count", "exp_payment_date", "payment_date", "previous_payment_date", "days_deficit",
    "current_payment_status"]
COLLECTION_AMOUNT_COLUMNS = [
    "contract_number", "current_agent_id", "monthly_payment", "payment_count", "total_charged_amount",
    "total_advance", "cur_advance_count", "current_for_advance", "curr_month_collection",
    "prev_collection_curr_month", "overdue_payment", "total_incentive_collection", "collection_interval"]
MONTHLY_STATUS_COLUMNS = [
    "contract_number", "current_agent_id", "current_payment_status", "advanced_status", "collection_interval",
    "exp_payment_date", "payment_date", "monthly_collection_status"]
FINAL_STATUS_COLUMNS = [
    "contract_number", "current_agent_id", "monthly_collection_status", "paidperiod", "paidperiod_ii",
    "payment_date_ii", "final_collection_interval", "report_reference_date", "final_collection_status"]
