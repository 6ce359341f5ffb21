"""Loading raw files into the tables the reports read.

All readers use the fixed input schemas.  Loads are idempotent: rerunning
one, or rerunning after an interrupted attempt, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from leasebook.config import KNOWN_CLASSES
from leasebook.functions import label_in
from leasebook.schemas import INPUTS, PAYMENTS, SNAPSHOTS
from leasebook.sources.state import latest_state
from leasebook.sources.tables import Sources

c = F.col
QUARANTINE_COLUMNS = ["source_table", "row_key", "row_date", "transaction_id", "reason"]


def _reasons(name: str):
    """First failing check of a row of table ``name``, or NULL for a usable row."""
    if name == "payments":
        return (F.when(c("amount").isNull(), "missing_amount")
                .when(c("payment_classification").isNull() | ~label_in("payment_classification", KNOWN_CLASSES),
                      "unknown_classification"))
    if name == "snapshots":
        return (F.when(c("new_active_status").isNull(), "missing_activity")
                .when(c("paidperiod").isNull(), "missing_paidperiod")
                .when(c("monthly_payment").isNull(), "missing_instalment"))
    if name == "contracts":
        return F.when(c("tenure").isNull(), "missing_tenure").when(c("created_date").isNull(), "missing_created_date")
    if name == "forgiven":
        return F.when(c("new_anniversary_date").isNull(), "missing_anniversary")
    if name == "grace":
        return F.when(c("paidperiod").isNull(), "missing_paidperiod")
    raise ValueError(name)


def _quarantine_row(name: str):
    key = c("contractNumber") if name == "forgiven" else c("contract_number")
    date = c("report_date") if name in ("payments", "snapshots") else F.lit(None).cast("date")
    txn = c("transaction_id") if name == "payments" else F.lit(None).cast("long")
    return [F.lit(name).alias("source_table"), key.alias("row_key"), date.alias("row_date"),
            txn.alias("transaction_id"), c("_reason").alias("reason")]


def source_validation(src: Sources, out_dir: str) -> DataFrame:
    """Check the five inputs, write clean copies of each and one quarantine
    table with one reason per rejected row (repeats kept), and return the
    quarantine table."""
    rejected = []
    for name in INPUTS:
        tagged = src.table(name).withColumn("_reason", _reasons(name))
        tagged.where(c("_reason").isNull()).drop("_reason").write.mode("errorifexists").parquet(f"{out_dir}/clean/{name}")
        rejected.append(tagged.where(c("_reason").isNotNull()).select(*_quarantine_row(name)))
    q = rejected[0]
    for r in rejected[1:]:
        q = q.unionByName(r)
    q.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return src.spark.read.parquet(f"{out_dir}/quarantine").select(*QUARANTINE_COLUMNS)


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def _report_dates(rows: DataFrame) -> list:
    """The report dates in ``rows``, a few values a year.  As literals they let
    Spark skip all other partitions of a stored table."""
    return [r[0] for r in rows.select("report_date").distinct().collect()]


def read_months(spark: SparkSession, table_path: str, schema, like: DataFrame) -> DataFrame:
    """The rows of a stored table whose report date occurs in ``like``."""
    return spark.read.schema(schema).parquet(table_path).where(c("report_date").isin(_report_dates(like)))


def append_new(incoming: DataFrame, table_path: str) -> None:
    """Append the distinct transactions that a table partitioned by
    ``report_date`` does not hold yet.  A rerun appends nothing, and a restart after an interrupted
    attempt only what is missing.  Rows are gathered by date first, in pieces
    of a sensible file size."""
    stored = _read_or_none(incoming.sparkSession, table_path, incoming.schema)
    if stored is not None:
        keys = stored.where(c("report_date").isin(_report_dates(incoming))).select("report_date", "transaction_id")
        incoming = incoming.join(keys, ["report_date", "transaction_id"], "left_anti")
    incoming.distinct().hint("rebalance", "report_date").write.mode("append").partitionBy("report_date").parquet(table_path)


def payments_load(spark: SparkSession, raw_path: str, table_path: str) -> DataFrame:
    """Add raw payment files to the payments table, each transaction once.
    Copies of a transaction are identical rows."""
    append_new(spark.read.schema(PAYMENTS).parquet(raw_path), table_path)
    return spark.read.schema(PAYMENTS).parquet(table_path).select(*PAYMENTS.fieldNames())


def snapshots_load(spark: SparkSession, raw_path: str, table_path: str, staging_dir: str) -> DataFrame:
    """Upsert raw snapshot rows into the account-state table keyed by
    (contract_number, report_date), where the latest ``loaded_at`` wins.

    Only the report dates present in the input are re-merged.  The merge is
    written to a new staging folder first, because a partition cannot be
    overwritten while it is being read, and then replaces those partitions
    with dynamic partition overwrite.  The winner of a key does not depend on
    the order or batching of the input, so reruns give the same table.
    """
    incoming = spark.read.schema(SNAPSHOTS).parquet(raw_path)
    existing = _read_or_none(spark, table_path, SNAPSHOTS)
    rows = incoming
    if existing is not None:
        rows = incoming.unionByName(existing.where(c("report_date").isin(_report_dates(incoming))))
    latest_state(rows).write.mode("errorifexists").parquet(staging_dir)
    (spark.read.schema(SNAPSHOTS).parquet(staging_dir).hint("rebalance", "report_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(table_path))
    return spark.read.schema(SNAPSHOTS).parquet(table_path).select(*SNAPSHOTS.fieldNames())


SOURCE_VALIDATION_SQL = """
SELECT 'payments' AS source_table, contract_number AS row_key, report_date AS row_date, transaction_id,
       CASE WHEN amount IS NULL THEN 'missing_amount' ELSE 'unknown_classification' END AS reason
FROM payments
WHERE amount IS NULL OR payment_classification IS NULL
   OR lower(trim(payment_classification)) NOT IN ('repayment', 'check', 'down payment', 'reversal', 'bonus', 'adjustment')
UNION ALL
SELECT 'snapshots', contract_number, report_date, CAST(NULL AS BIGINT),
       CASE WHEN new_active_status IS NULL THEN 'missing_activity' WHEN paidperiod IS NULL THEN 'missing_paidperiod'
            ELSE 'missing_instalment' END
FROM snapshots WHERE new_active_status IS NULL OR paidperiod IS NULL OR monthly_payment IS NULL
UNION ALL
SELECT 'contracts', contract_number, CAST(NULL AS DATE), CAST(NULL AS BIGINT),
       CASE WHEN tenure IS NULL THEN 'missing_tenure' ELSE 'missing_created_date' END
FROM contracts WHERE tenure IS NULL OR created_date IS NULL
UNION ALL
SELECT 'forgiven', contractNumber, CAST(NULL AS DATE), CAST(NULL AS BIGINT), 'missing_anniversary'
FROM forgiven WHERE new_anniversary_date IS NULL
UNION ALL
SELECT 'grace', contract_number, CAST(NULL AS DATE), CAST(NULL AS BIGINT), 'missing_paidperiod'
FROM grace WHERE paidperiod IS NULL
"""

PAYMENTS_LOAD_SQL = """
SELECT DISTINCT transaction_id, contract_number, created_date, report_date, payment_date, amount,
       payment_classification, channel, narration, posted_at
FROM payments
"""

SNAPSHOTS_LOAD_SQL = """
SELECT contract_number, report_date, client_number, system_id, created_date, full_initial_payment, monthly_payment,
       upfront_days, new_active_status, tenure, status, ltoperiod, paidperiod, total_days_activated,
       last_status_update, next_status_update, days_deficit, lto_exit_date, loaded_at
FROM snapshots
QUALIFY row_number() OVER (PARTITION BY contract_number, report_date ORDER BY loaded_at DESC) = 1
"""
